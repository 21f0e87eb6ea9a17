"""Test power forecasts and skill scores on inputs small enough to verify by hand."""

from lullcast.forecasts import skill, versions
from lullcast.forecasts.cells import (
    get_latest_cell_forecasts,
    compute_wind_error_by_cell,
)
from lullcast.forecasts.power import power_forecast
from lullcast.warehouse.weather import national_weather
from tests.samples import MICROSECOND, at, cell_hour, factors, weather
from tests.support import assert_rows


def forecasts(spark, *rows):
    """Build solar-only power forecasts from (valid hour, ingest hour, capacity factor) tuples."""
    cells = [
        cell_hour(hour, ingest_hour, sun=factor * 1000, wind_mw=0.0)
        for hour, ingest_hour, factor in rows
    ]
    return power_forecast(weather(spark, cells))


def test_turbines_run_between_cut_in_and_cut_out(spark):
    factor_by_speed = {
        9.9: 0.0,
        10.0: (10 / 45) ** 3,
        22.5: 0.125,
        45.0: 1.0,
        90.0: 1.0,
        90.1: 0.0,
    }
    rows = [
        cell_hour(hour, wind=speed, sun=-5.0)
        for hour, speed in enumerate(factor_by_speed)
    ]
    invalid_rows = [
        cell_hour(7, sun=None),
        cell_hour(8, wind_mw=0.0, solar_mw=0.0),
        cell_hour(None),
    ]
    assert_rows(
        power_forecast(weather(spark, rows + invalid_rows)),
        "valid_time wind_factor capacity_factor",
        [
            (at(hour), factor, factor / 2)
            for hour, factor in enumerate(factor_by_speed.values())
        ],
    )


def test_day_ahead_noon_cutoff_is_inclusive(spark):
    noon = at(10)
    rows = [
        cell_hour(hour, ingest_time)
        for hour in (21, 22)
        for ingest_time in (0, noon, noon + MICROSECOND)
    ]
    day_ahead_df = versions.select_day_ahead_forecasts(
        national_weather(weather(spark, rows))
    )
    assert_rows(day_ahead_df, "valid_time cutoff_ts ingest_ts", [(at(22), noon, noon)])


def test_older_cell_versions_do_not_fill_nulls_or_serve_as_error_reference(spark):
    rows = [
        cell_hour(50, 0, wind=9.0),
        cell_hour(50, 30, wind=5.0),
        cell_hour(50, 40, wind=None),
    ]
    history_df = weather(spark, [*rows, cell_hour(90, 0), cell_hour(90, 30)])
    assert_rows(
        get_latest_cell_forecasts(history_df),
        "valid_time versions wind_speed_120m",
        [(at(50), 3, None), (at(90), 2, 20.0)],
    )
    assert_rows(
        compute_wind_error_by_cell(history_df), "lead_day pairs bias", [(2, 1, 4.0)]
    )


def test_revisions_and_ensembles_ignore_forecasts_ingested_after_valid_time(spark):
    values = [0.5, 0.05, 0.05, 0.3, 0.1, 0.2, 0.9]
    power_df = forecasts(
        spark, *((5, ingest_hour, factor) for ingest_hour, factor in enumerate(values))
    )
    assert_rows(
        versions.compute_revision_stats(power_df),
        "versions first_factor last_factor total_change max_change flips",
        [(6, 0.5, 0.2, 1.0, 0.45, 2)],
    )
    latest_df = versions.build_lagged_ensemble(power_df).filter(
        "ingest_ts = valid_time"
    )
    assert_rows(
        latest_df,
        "members mean_factor max_factor low_probability",
        [(5, 0.14, 0.3, 0.4)],
    )


def test_bias_correction_uses_two_to_eight_day_lookback(spark):
    power_df = forecasts(spark, *((day * 24, day * 24, 0.5) for day in (0, 1, 2, 8, 9)))
    corrected_df = skill.apply_bias_correction(power_df, factors(spark, {"DE": [0.2]}))
    expected = {0: 0.5, 1: 0.5, 2: 0.2, 8: 0.2, 9: 0.5}
    assert_rows(
        corrected_df,
        "ingest_ts corrected_factor",
        [(at(day * 24), factor) for day, factor in expected.items()],
    )


def test_persistence_baseline_uses_same_hour_two_days_before_ingestion(spark):
    actuals_df = factors(spark, {"DE": [0.9, 0.6, *[None] * 71, 0.2]})
    scores_df = skill.score_against_persistence(
        forecasts(spark, (73, 50, 0.4)), actuals_df
    )
    assert_rows(
        scores_df,
        "lead_day forecast_mse persistence_mse skill",
        [(0, 0.04, 0.16, 0.75)],
    )
