"""Test reports on small synthetic inputs with hand-computed results: boundaries, nulls and ties."""

import math
from datetime import date

import pytest

from lullcast import schemas
from lullcast.cli import find_reports
from tests.awkward import write_tables
from tests.samples import MICROSECOND, SOLAR, at, cell_hour, reading, unit_xml
from tests.support import assert_rows

REPORTS = find_reports()
CALM, RATED = 0.0, 45.0


@pytest.fixture
def report(spark, tmp_path):
    """Return a report runner. By default, DE and FR are neighbours with 100 MW of wind each."""

    def run_report(name, weather=(), generation=(), **tables):
        generation_rows = [
            {schemas.plain_name(key): mw for key, mw in row.items()}
            for row in generation
        ]
        default_tables = {
            "raw_weather": weather,
            "raw_generation": generation_rows,
            "grid_cells": [(zone, 0, 50.0, 8.0, 100.0, 0.0) for zone in ("DE", "FR")],
            "bidding_zones": [("DE", "DE_LU", "FR"), ("FR", "FR", None)],
        }
        return REPORTS[name](spark, write_tables(tmp_path, default_tables | tables))

    return run_report


def output(megawatts, zone="DE", first_hour=0) -> list[dict]:
    """Build hourly wind readings with zero solar output; None marks an unreported hour."""
    hours = enumerate(megawatts, first_hour)
    return [
        reading(hour, zone=zone, onshore=mw, solar=0.0)
        for hour, mw in hours
        if mw is not None
    ]


def forecast(speeds, pulled=0, first_hour=0) -> list[dict]:
    """Build one pull's hourly wind forecast for a single cell with no solar capacity."""
    hours = enumerate(speeds, first_hour)
    return [cell_hour(hour, pulled, wind=speed, solar_mw=0.0) for hour, speed in hours]


def make_register_records(*xml_texts) -> list[tuple]:
    """Build register records for one unit ID, choosing each file name by technology."""
    files = {True: "EinheitenWind.xml", False: "EinheitenSolar_1.xml"}
    return [
        (record_id, 7, files["EinheitWind" in text], text)
        for record_id, text in enumerate(xml_texts)
    ]


def test_capacity_factors_use_complete_readings_and_exclusive_low_threshold(report):
    rows = [
        reading(0, onshore=4.0, offshore=1.0, solar=1.0),
        reading(0.75, onshore=11.0, solar=3.0),
        reading(0.5, onshore=99.0, solar=None),
        *output([9.99999999, 9.999999, 150.0], first_hour=1),
        *output([1.0], zone="de"),
    ]
    assert_rows(
        report("capacity_factors", generation=rows),
        "hour_start readings wind_factor solar_factor capacity_factor is_low",
        [
            (at(0), 2, 0.08, None, 0.1, False),
            (at(1), 1, 0.1, None, 0.1, False),
            (at(2), 1, 0.09999999, None, 0.09999999, True),
            (at(3), 1, 1.5, None, 1.5, False),
        ],
    )


def test_hourly_generation_includes_negative_and_excludes_superseded_values(report):
    rows = [
        reading(0, 24),
        reading(0, 48, onshore=-2.0, solar=None),
        reading(0.25, solar=0.0),
    ]
    expected = [("solar", 1, 0.0), ("wind_onshore", 2, 4.0)]
    assert_rows(
        report("hourly_generation", generation=rows),
        "series readings mean_mw",
        expected,
    )


def test_duration_curve_rounds_ranks_up_and_counts_ties(report):
    curve_df = report(
        "duration_curve", generation=output([30, 10, 10, 20]) + output([90], "FR")
    )
    assert_rows(
        curve_df.filter(
            "percentile_no in (0, 50, 51, 81) and zone is distinct from 'FR'"
        ),
        "zone percentile_no capacity_factor",
        [("DE", 0, 0.1), ("DE", 50, 0.1), ("DE", 51, 0.2), ("DE", 81, 0.3)]
        + [(None, 0, 0.1), (None, 50, 0.2), (None, 51, 0.2), (None, 81, 0.9)],
    )


def test_reweighting_sums_duplicate_cells_and_keeps_weight_of_null_values(report):
    rows = [
        cell_hour(0, wind=wind, lat=lat)
        for wind, lat in [(8.0, 50), (None, 51), (99.0, 52)]
    ]
    cells = [
        ("DE", n, lat, 8, mw, 0)
        for n, (lat, mw) in enumerate([(50, 1), (50, 2), (51, 1)])
    ]
    assert_rows(
        report("forecast_reweighting", rows, grid_cells=cells),
        "wind_speed_10m_weighted direct_radiation_weighted total_wind_mw unmatched_rows",
        [(6.0, None, 4.0, 1)],
    )


def test_single_point_breaks_capacity_ties_by_highest_wind_speed(report):
    speeds = {0: (1.0, 1.0), 1: (0.0, 2.0), 2: (3.0, -1.0), 24: (0.0, 0.0)}
    rows = [
        cell_hour(hour, wind=speed) for hour, pair in speeds.items() for speed in pair
    ]
    assert_rows(
        report("weighting_gain", rows, output(range(25))),
        "method pairs correlation",
        [("plain", 3, None), ("single_point", 3, 1.0), ("weighted", 3, None)],
    )


def test_correlation_by_height_requires_three_pairs_and_nonzero_variance(report):
    rows = forecast([9.0, 1.0, 2.0, 3.0], first_hour=-1) + forecast(
        [1.0, 2.0], first_hour=24
    )
    actuals = output([0, 10, 30, 20], first_hour=-1) + output([1, 2], first_hour=24)
    result_df = report(
        "hub_height_correlation", [row | {"solar_mw": 1.0} for row in rows], actuals
    )
    assert_rows(
        result_df.filter("variable_name in ('wind_speed_80m', 'direct_radiation')"),
        "variable_name lead_day pairs correlation",
        [("direct_radiation", 0, 3, None), ("direct_radiation", 1, 2, None)]
        + [("wind_speed_80m", 0, 3, 0.5), ("wind_speed_80m", 1, 2, None)],
    )


def test_skill_uses_forecast_minus_actual_and_excludes_negative_lead_times(report):
    rows = forecast([RATED, RATED, CALM], first_hour=-1) + forecast(
        [CALM], first_hour=24
    )
    actuals = output([0, 70, 40], first_hour=-1) + output([20], first_hour=24)
    expected_by_day = [(0, 2, -0.05, 0.35, math.sqrt(0.125)), (1, 1, -0.2, 0.2, 0.2)]
    assert_rows(
        report("skill_by_lead_day", rows, actuals),
        "technology lead_day pairs bias mae rmse",
        [
            (technology, *row)
            for technology in ("wind", "combined")
            for row in expected_by_day
        ],
    )


def test_hit_rates_are_null_without_low_output_hours(report):
    rows = forecast([CALM, CALM, CALM, RATED, RATED]) + forecast([RATED], first_hour=24)
    assert_rows(
        report("lull_hit_rates", rows, output([9, 10, 50, 9] + [50] * 21)),
        "lead_day hits misses false_alarms correct_negatives "
        "hit_rate false_alarm_ratio threat_score",
        [(0, 1, 1, 2, 1, 0.5, 2 / 3, 0.25), (1, 0, 0, 0, 1, None, None, None)],
    )


def test_forecast_lull_requires_24_future_hours_and_is_superseded_by_any_later_pull(
    report,
):
    rows = forecast([CALM] * 24) + forecast([CALM] * 24, at(0) + MICROSECOND)
    assert_rows(
        report("forecast_lull_windows", rows),
        "ingest_ts start_time end_time duration_hours is_current",
        [(at(0), at(0), at(24), 24, False)],
    )


def test_warning_must_overlap_lull_and_be_issued_before_it(report):
    starts = {0: 24, 10.5: 25, 20: 40, 48: 48}
    rows = [
        row
        for ingest_hour, start in starts.items()
        for row in forecast([CALM] * 24, ingest_hour, start)
    ]
    actuals = output([5] * 24, first_hour=48) + output([5] * 24, first_hour=200)
    assert_rows(
        report("lull_warning_lead", rows, actuals),
        "start_time warning_pulls warning_hours best_overlap_hours",
        [(at(48), 2, 37.5, 16.0), (at(200), 0, None, None)],
    )


def test_sweep_ends_lull_at_threshold_or_missing_hour(report):
    rows = output([5] * 6 + [10] * 6 + [None] + [5] * 7)
    sweep_df = report("lull_definition_sweep", generation=rows)
    assert sweep_df.count() == 20
    assert_rows(
        sweep_df.filter("threshold_percent < 20 and min_hours < 24"),
        "threshold_percent min_hours event_count total_hours longest_hours",
        [(5, 6, 0, 0, 0), (5, 12, 0, 0, 0), (10, 6, 2, 13, 7), (10, 12, 0, 0, 0)]
        + [(15, 6, 2, 19, 12), (15, 12, 1, 12, 12)],
    )


def test_backup_mix_treats_lull_end_as_exclusive(report):
    rows = output([5] * 24 + [50]) + output([50], "FR")
    for hour, mw in ((0, 30.0), (23, 50.0)):
        rows[hour]["Fossil Gas - Actual Aggregated"] = mw
    assert_rows(
        report("lull_backup_mix", generation=rows).filter("series != 'solar'"),
        "zone series lull_hours other_hours lull_mean_mw other_mean_mw lull_peak_mw",
        [
            ("DE", "fossil_gas", 2, 0, 40, None, 50),
            ("DE", "wind_onshore", 24, 1, 5, 50, 5),
        ],
    )


def test_duplicate_entries_do_not_make_a_link_mutual(report):
    zones = [("a", "", " B ,B,,a,b"), ("B", "", "C"), ("C", "", "B\t"), ("D", "", None)]
    expected = [("B", "C", True), ("B", "a", False)]
    assert_rows(
        report("zone_links", bidding_zones=zones), "zone_a zone_b is_mutual", expected
    )


def test_overlap_counts_shared_hours_and_pools_their_output(report):
    rows = output([5, 5, 5, 50, 5]) + output([5, 14, 15, 50], "FR")
    assert_rows(
        report("cross_zone_lull_overlap", generation=rows),
        "shared_hours low_a_hours low_b_hours both_low_hours pooled_low_hours overlap_share",
        [(4, 3, 1, 1, 2, 1 / 3)],
    )


def test_lagging_zone_correlation_peaks_at_positive_lag(report):
    wind_mw = [10, 40, None, 20]
    result_df = report(
        "cross_zone_lag_correlation",
        generation=output(wind_mw) + output(wind_mw, "FR", 12),
    )
    expected = [(9, 1, None), (10, 1, None), (11, 1, None), (12, 3, 1.0)]
    assert_rows(result_df, "lag_hours pairs correlation", expected)


def test_solar_fit_requires_ten_examples_and_non_collinear_features(report):
    cases = {
        "DE": [(direct, 5) for direct in range(10)],
        "few": [(direct, 5) for direct in range(9)],
    }
    cases["alike"] = [(direct, 2 * direct) for direct in range(10)]
    rows, actuals = [], []
    for zone, examples in cases.items():
        for hour, (direct, diffuse) in enumerate(examples):
            rows.append(
                cell_hour(
                    hour, zone=zone, direct_radiation=direct, diffuse_radiation=diffuse
                )
            )
            actuals.append(reading(hour, zone=zone, solar=2 * direct + 3 * diffuse))
    assert_rows(
        report("solar_yield_fit", rows, actuals),
        "zone example_count direct_yield diffuse_yield",
        [("DE", 10, 2.0, 3.0), ("few", 9, None, None), ("alike", 10, None, None)],
    )


def test_power_curve_pools_decreasing_bins_weighted_by_count(report):
    rows = forecast([10.0, 10.9, 10.9999999, 89.9, 90.0])
    assert_rows(
        report("zone_power_curve", rows, output([20, 40, 0, 50, 1])),
        "speed_bin example_count mean_mw fitted_mw",
        [(10, 2, 30.0, 20.0), (11, 1, 0.0, 20.0), (89, 1, 50.0, 50.0)],
    )


def test_analog_distance_ties_prefer_latest_hours_before_pull(report):
    rows = forecast([CALM] * 12 + [RATED, CALM]) + forecast(
        [CALM], pulled=13, first_hour=50
    )
    assert_rows(
        report("analog_forecast", rows, output(range(14))),
        "valid_time analogs predicted_factor low_probability",
        [(at(50), 10, 0.065, 0.8)],
    )


def test_row_violating_both_key_rules_is_counted_for_each(report):
    rows = [cell_hour(None, zone="DE "), *[cell_hour(0, zone="DE ")] * 2, cell_hour(0)]
    assert_rows(
        report("key_rule_violations", rows, [reading(None), reading(0)]),
        "source_name rule_name bad_rows pull_rows",
        [("raw_generation", "null_valid_time", 1, 2)]
        + [
            ("raw_weather", "null_valid_time", 1, 3),
            ("raw_weather", "unaccepted_zone", 3, 3),
        ],
    )


def test_weight_drift_compares_only_latest_pull_to_grid(report):
    rows = [cell_hour(0, 1, lat=lat) for lat in (50, 51, 53)] + [
        cell_hour(0, 0, lat=52)
    ]
    cells = [("DE", lat, lat, 8.0, 2.0, mw) for lat, mw in [(50, 2), (51, 3), (52, 2)]]
    result_df = report(
        "grid_weight_drift", rows, grid_cells=[*cells, ("FR", 0, 1, 1, 1, 1)]
    )
    expected = [(51, "other_weights"), (52, "not_pulled"), (53, "not_in_grid")]
    assert_rows(result_df, "lat drift", expected)


def test_settling_ends_with_the_last_pull_that_changes_a_value(report):
    revised = [
        reading(0, ingest_hour, onshore=mw)
        for ingest_hour, mw in [(24, 10), (30, 7), (99, 7)]
    ]
    confirmed = [reading(1, 24), reading(1, 48, onshore=10.0000001)]
    assert_rows(
        report("actuals_settling", generation=[*revised, *confirmed, reading(2)]),
        "instants pulled_again revised mean_wind_change_mw max_settling_hours",
        [(3, 2, 1, 3.0, 6.0)],
    )


def test_rejections_report_first_reason_and_treat_window_end_as_exclusive(report):
    start = "2026-10-01T00:00:00+02:00"
    end = "2026-10-02T00:00:00+02:00"
    rows = [
        ("DE", start, "Solar"),
        ("DE", start, ""),
        *[("DE", end, "")] * 2,
        ("de", "n/a", ""),
    ]
    reports = [
        (zone, at(30), time, production_type)
        for zone, time, production_type in [*rows, ("DE", start[:19], "")]
    ]
    assert_rows(
        report("generation_rejections", generation_reports=reports),
        "reason row_count first_valid_time",
        [("bad_time", 1, None), ("empty_header", 1, at(-2))]
        + [("outside_window", 2, at(22)), ("unknown_zone", 1, None)],
    )


def test_schema_drift_counts_pulls_per_case_sensitive_header(report):
    rows = [(1, "Solar"), (1, "Solar"), (2, "solar")]
    reports = [
        ("DE", at(ingest_hour), None, production_type, "Actual Aggregated")
        for ingest_hour, production_type in rows
    ]
    drift_df = report(
        "generation_schema_drift", generation_reports=[*reports, ("DE", at(3))]
    )
    assert drift_df.count() == 18
    assert_rows(
        drift_df.filter("pulls_with > 0"),
        "header is_staged pulls_with pulls_without last_seen",
        [(SOLAR, True, 1, 2, at(1)), ("solar - Actual Aggregated", False, 1, 2, at(2))],
    )


def test_share_is_null_for_a_technology_without_capacity(report):
    exact_coords = {"lat": "50", "lon": "8"}
    zero_capacity_unit = unit_xml("EinheitWind", kw="0", **exact_coords)
    units = [unit_xml(kw="3000", **exact_coords), unit_xml(plz="1"), zero_capacity_unit]
    tables = {
        "register_records": make_register_records(*units),
        "postcode_centroids": [(1, "1", 50.0, 8.0)],
    }
    assert_rows(
        report("capacity_by_location_source", **tables),
        "technology location_source units capacity_share",
        [
            ("solar", "exact", 1, 0.75),
            ("solar", "plz_centroid", 1, 0.25),
            ("wind", "exact", 1, None),
        ],
    )


def test_units_without_valid_commissioning_date_are_counted_first(report):
    date_template = "<Inbetriebnahmedatum>{}</Inbetriebnahmedatum>"
    unit_template = unit_xml(lat="50", lon="8").replace("><", f">{date_template}<", 1)
    units = map(
        unit_template.format, ["2020-02-01", "2020-02-29", "2020-03-01", "2021-02-29"]
    )
    assert_rows(
        report(
            "installed_capacity_by_month",
            register_records=make_register_records(*units),
        ),
        "start_month units installed_mw",
        [(None, 1, 1.0), (date(2020, 2, 1), 2, 3.0), (date(2020, 3, 1), 1, 4.0)],
    )


def test_unit_on_cell_boundary_is_misplaced_only_at_upper_bound(report):
    cases = [("50.25", "1", "2000"), ("49.75", "1", "1000"), ("60", "2", "1000")]
    units = [unit_xml(lat=lat, lon="8", plz=plz, kw=kw) for lat, plz, kw in cases]
    tables = {
        "register_records": make_register_records(*units),
        "postcode_centroids": [(1, "1", 50.0, 8.0)],
    }
    assert_rows(
        report("postcode_fallback_error", **tables),
        "units mean_error_km misplaced_units misplaced_mw",
        [(2, 6371 * math.radians(0.25), 1, 2.0)],
    )
