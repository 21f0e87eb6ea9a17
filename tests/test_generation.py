"""Test hourly generation metrics and fault handling on inputs small enough to verify by hand."""

from datetime import date

from lullcast.generation.extremes import find_steepest_drops, find_lowest_output_windows
from lullcast.generation.faults import fill_gaps, detect_flatlines
from lullcast.generation.hourly import compute_energy_mix, compute_hourly_means
from lullcast.warehouse.actuals import current_generation, latest_actuals
from tests.samples import at, factors, generation, reading
from tests.support import assert_rows


def wind_actuals(spark, mw_by_hour: dict):
    rows = [reading(hour, onshore=mw, solar=None) for hour, mw in mw_by_hour.items()]
    return latest_actuals(generation(spark, rows))


def test_interpolates_six_hour_gaps_but_not_seven_hour_gaps(spark):
    filled_df = fill_gaps(
        wind_actuals(spark, {0: -1.0, 0.5: 1.0, 3: None, 7: 7.0, 15: 15.0})
    )
    expected = [(at(hour), float(hour), "observed") for hour in (0, 7, 15)]
    expected += [(at(hour), float(hour), "interpolated") for hour in range(1, 7)]
    expected += [(at(hour), None, "missing") for hour in range(8, 15)]
    assert_rows(filled_df, "hour_start mw fill_kind", expected)


def test_flatline_requires_four_consecutive_hours_of_constant_positive_output(spark):
    values = [2.0] * 4 + [2.0000001] + [3.0] * 4 + [0.0] * 6 + [4.0] * 6
    flatlines_df = detect_flatlines(
        wind_actuals(spark, dict(enumerate(values)) | {17.5: None})
    )
    assert_rows(
        flatlines_df, "first_time last_time readings wind_mw", [(at(0), at(4), 5, 2.0)]
    )


def test_energy_mix_covers_25_hours_on_dst_fall_back_day(spark):
    quarter_hour_rows = [reading(574 + quarter / 4) for quarter in range(4 * 26)]
    mix_df = compute_energy_mix(
        compute_hourly_means(current_generation(generation(spark, quarter_hour_rows)))
    )
    assert_rows(
        mix_df.filter("grain in ('day', 'all')"),
        "local_day total_mwh fossil_mwh wind_solar_share",
        [
            (date(2026, 10, 25), 25 * 15.0, 0.0, 1.0),
            (date(2026, 10, 26), 15.0, 0.0, 1.0),
            (None, 26 * 15.0, 0.0, 1.0),
        ],
    )


def test_lowest_output_window_is_assigned_to_its_start_month(spark):
    hourly_factors = [*[0.5] * 741, 0.0, None, 0.1, 0.1, 0.3, 0.1]
    assert_rows(
        find_lowest_output_windows(
            factors(spark, {"DE": hourly_factors}), window_hours=[2]
        ),
        "month_start start_time mean_factor",
        [(date(2026, 10, 1), at(743), 0.1), (date(2026, 11, 1), at(744), 0.2)],
    )


def test_steepest_drops_break_ties_by_time_and_exclude_increases(spark):
    drops_df = find_steepest_drops(
        factors(spark, {"DE": [0.5, None, 0.1, 0.3, 0.9, 0.4, 0.1, 0.2]})
    )
    expected = [(1, at(4), 70.0), (2, at(0), 20.0), (3, at(3), 20.0)]
    assert_rows(drops_df, "drop_rank hour_start drop_mw", expected)
