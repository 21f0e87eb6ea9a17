"""Tests for data quality checks, freshness and quarantine, using synthetic invalid data."""

from datetime import datetime

import pytest

from lullcast import schemas
from lullcast.quality.data_tests import find_lead_time_violations, run_data_tests
from lullcast.quality.diagnostics import check_pull_completeness, repeated_keys
from lullcast.quality.freshness import freshness
from lullcast.quality.quarantine import split_weather
from lullcast.warehouse.actuals import latest_actuals
from lullcast.warehouse.matching import match_forecasts
from lullcast.warehouse.weather import national_weather
from tests.samples import (
    MICROSECOND,
    at,
    cell_hour,
    make_dataframe,
    generation,
    reading,
    weather,
)
from tests.support import assert_rows


def models(weather_df, generation_df):
    national_df = national_weather(weather_df)
    return {
        "staging_weather": weather_df,
        "staging_generation": generation_df,
        "weather_national": national_df,
        "forecast_vs_actual": match_forecasts(
            national_df, latest_actuals(generation_df)
        ),
    }


def test_empty_models_pass_all_19_tests(spark):
    results_df = run_data_tests(models(weather(spark, []), generation(spark, [])))
    assert_rows(results_df, "failures passed", [(0, True)] * 19)


def test_each_violation_fails_corresponding_data_test(spark):
    late_ingest_ts = at(24) + MICROSECOND
    forecasts_df = weather(
        spark, [cell_hour(0, 24), cell_hour(0, late_ingest_ts), *[cell_hour(None)] * 3]
    )
    zones = ["DE", "FR", "de", None]
    generation_df = generation(
        spark, [reading(hour, zone=zone) for zone in zones for hour in (0, 1)]
    )
    assert_rows(
        run_data_tests(models(forecasts_df, generation_df)).filter("not passed"),
        "model test_name column_name failures",
        [
            ("staging_weather", "not_null", "valid_time", 3),
            (
                "staging_weather",
                "unique_combination",
                "zone,valid_time,ingest_ts,lat,lon",
                1,
            ),
            ("staging_generation", "not_null", "zone", 2),
            ("staging_generation", "accepted_values", "zone", 2),
            ("weather_national", "not_null", "valid_time", 1),
            ("forecast_vs_actual", "lead_time_floor", "lead_seconds", 1),
        ],
    )
    violations_df = find_lead_time_violations(forecasts_df, generation_df)
    assert_rows(violations_df, "ingest_ts lead_seconds", [(late_ingest_ts, -86401)])


def test_freshness_status_changes_only_above_thresholds(spark):
    pulls = {
        "a": at(-26),
        "b": at(-26) - MICROSECOND,
        "c": at(-50),
        "d": at(-50) - MICROSECOND,
    }
    rows = [cell_hour(None, ingest_ts, zone) for zone, ingest_ts in pulls.items()]
    assert_rows(
        freshness(weather(spark, rows), at(0)),
        "zone status",
        [(None, "pass"), ("a", "pass"), ("b", "warn"), ("c", "warn"), ("d", "error")],
    )


def test_freshness_reports_error_for_empty_source(spark):
    assert_rows(
        freshness(weather(spark, [])),
        "zone age_seconds status",
        [(None, None, "error")],
    )
    with pytest.raises(ValueError, match="timezone-aware"):
        freshness(weather(spark, []), datetime(2026, 10, 1))


def test_distinguishes_exact_duplicates_from_conflicts(spark):
    rows = [cell_hour(0), *[cell_hour(None)] * 3, cell_hour(1), cell_hour(1, wind=None)]
    duplicates_df = repeated_keys(weather(spark, rows), schemas.CELL_VERSION_KEY)
    assert_rows(
        duplicates_df, "valid_time row_count variants", [(None, 3, 1), (at(1), 2, 2)]
    )


def test_pull_completeness_counts_gaps_duplicates_and_missing_cells(spark):
    first_pull = [
        *[cell_hour(0)] * 2,
        cell_hour(1, lat=51.0),
        cell_hour(None, lat=52.0, sun=None),
    ]
    assert_rows(
        check_pull_completeness(
            weather(spark, [*first_pull, cell_hour(0, pulled=900)])
        ),
        "ingest_ts cells hour_count missing_slots surplus_rows null_values lost_cells",
        [(at(0), 3, 2, 4, 1, 3, 0), (at(900), 1, 1, 0, 0, 0, 2)],
    )


def test_quarantine_accounts_for_every_row(spark, tmp_path):
    rows = [
        *[cell_hour(-24, wind=300.0, sun=None)] * 3,
        *[cell_hour(None)] * 2,
        cell_hour(None, zone="de"),
        cell_hour(-25, wind=999.0),
        cell_hour(1, wind=999.0),
        cell_hour(1),
        cell_hour(2, diffuse_radiation=-0.1),
    ]
    zones_df = make_dataframe(spark, schemas.BIDDING_ZONES_SCHEMA, [("DE", "DE_LU")])
    split = split_weather(weather(spark, rows), zones_df, str(tmp_path))
    assert_rows(
        split.clean, "valid_time wind_speed_10m copies_dropped", [(at(-24), 300.0, 2)]
    )
    reasons = ["unknown_zone", "stale", "conflict", "conflict", "out_of_range"]
    expected = [("null_valid_time", 1), *((reason, 0) for reason in reasons)]
    assert_rows(split.quarantine, "verdict copies_dropped", expected)
