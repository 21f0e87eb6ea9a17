"""Tests for warehouse model logic, using datasets small enough to verify by hand."""

from lullcast.derived import DerivedTables
from lullcast.warehouse.actuals import (
    get_actuals_as_of_pull,
    latest_actuals,
    build_version_history,
)
from lullcast.warehouse.matching import match_interpolated_forecasts, match_forecasts
from lullcast.warehouse.store import Warehouse
from lullcast.warehouse.weather import national_weather
from tests.samples import at, cell_hour, generation, reading, weather
from tests.support import assert_rows, data_folder


def test_national_means_are_weighted_by_technology_capacity(spark):
    rows = [
        cell_hour(0, wind=10.0, sun=100.0, wind_mw=3.0, solar_mw=0.0),
        cell_hour(0, wind=30.0, sun=300.0, wind_mw=1.0, solar_mw=5.0),
        cell_hour(1, wind=None, sun=None),
        cell_hour(1, wind=4.0, sun=None),
        cell_hour(None, wind_mw=0.0),
    ]
    assert_rows(
        national_weather(weather(spark, rows)),
        "valid_time wind_speed_80m_weighted direct_radiation_weighted total_wind_mw",
        [(at(0), 15.0, 300.0, 4.0), (at(1), 2.0, None, 4.0), (None, None, 100.0, 0.0)],
    )


def test_latest_actuals_uses_entire_latest_row_including_nulls(spark):
    rows = [
        reading(0, pulled=48, offshore=2.0),
        reading(1, pulled=48),
        reading(1, pulled=72, onshore=None, offshore=2.0, solar=None),
        reading(2, onshore=1.0, solar=9.0),
        reading(2, onshore=2.0, solar=None),
        reading(None),
    ]
    assert_rows(
        latest_actuals(generation(spark, rows)),
        "valid_time actual_wind_mw actual_solar_mw",
        [(at(0), 12.0, 5.0), (at(1), None, None), (at(2), 2.0, None)],
    )


def test_all_forecast_versions_join_to_actuals_on_zone_and_valid_time(spark):
    forecasts = [
        cell_hour(3, 0),
        cell_hour(4, 0, wind=40.0),
        cell_hour(3, 30),
        cell_hour(None),
    ]
    national_df = national_weather(
        weather(spark, [*forecasts, cell_hour(3, zone="de")])
    )
    readings = [reading(3), reading(3), reading(3.25), reading(4.5), reading(None)]
    actuals_df = latest_actuals(generation(spark, readings))
    assert_rows(
        match_forecasts(national_df, actuals_df),
        "valid_time ingest_ts lead_seconds actual_wind_mw",
        [(at(3), at(0), 3 * 3600, 10.0), (at(3), at(30), -27 * 3600, 10.0)],
    )
    assert_rows(
        match_interpolated_forecasts(national_df, actuals_df),
        "valid_time ingest_ts is_interpolated wind_speed_120m_weighted",
        [
            (at(3), at(0), False, 20.0),
            (at(3), at(30), False, 20.0),
            (at(3.25), at(0), True, 25.0),
        ],
    )


def test_history_adds_version_only_when_value_changes_beyond_tolerance(spark):
    values = [1.0, 1.0 + 1e-9, None, None, 1.0]
    rows = [
        reading(0, ingest_hour, onshore=value)
        for ingest_hour, value in enumerate(values)
    ]
    assert_rows(
        build_version_history(generation(spark, rows)),
        "version_no known_from known_to pulls actual_wind_mw",
        [
            (1, at(0), at(2), 2, 1.0),
            (2, at(2), at(4), 2, None),
            (3, at(4), None, 1, 1.0),
        ],
    )


def test_actuals_as_of_pull_exclude_later_revisions_and_future_readings(spark):
    pulls_df = weather(
        spark, [cell_hour(0, ingest_hour) for ingest_hour in (4, 5, 9, 2000)]
    )
    readings = [
        reading(1, 5, onshore=1.0),
        reading(1, 6, onshore=2.0),
        reading(10, 5, onshore=3.0),
    ]
    assert_rows(
        get_actuals_as_of_pull(pulls_df, generation(spark, readings)),
        "ingest_ts actual_wind_mw",
        [(at(4), None), (at(5), 1.0), (at(9), 2.0), (at(2000), 3.0)],
    )


def test_late_and_replayed_batches_never_overwrite_newer_generation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    newer = [reading(0, 72, solar=None)]
    older = [reading(0, 48), reading(500, 48), reading(None)]
    for batch in (newer, older, [], older):
        warehouse.merge_generation(generation(spark, batch))
    assert_rows(
        warehouse.current_generation.read(),
        "valid_time ingest_ts solar_mw",
        [(at(0), at(72), None), (at(500), at(48), 5.0)],
    )


def test_join_prunes_columns_and_pushes_down_filters(spark, capsys):
    DerivedTables(spark, data_folder("sf0.001")).matched.explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    scans = [line for line in plan if line.startswith("ReadSchema")]
    assert len(scans) == 2
    assert not any("fossil" in scan or "lat:" in scan for scan in scans)
    assert all(
        "IsNotNull(valid_time)" in line
        for line in plan
        if line.startswith("PushedFilters")
    )
