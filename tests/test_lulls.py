"""Tests for single-zone and cross-zone lull analysis."""

import math
import random
from collections import Counter
from datetime import timedelta

import pytest

from lullcast import schemas
from lullcast.derived import DerivedTables
from lullcast.forecasts.cells import get_latest_cell_forecasts
from lullcast.forecasts.power import power_forecast
from lullcast.forecasts.queries import latest_cell_forecast
from lullcast.lulls import climate, queries
from lullcast.lulls.backup import compute_required_storage
from lullcast.lulls.calm import find_calm_regions
from lullcast.lulls.events import find_observed_lulls
from lullcast.lulls.return_periods import (
    HOURS_PER_YEAR,
    TAIL_HOURS,
    estimate_return_levels,
)
from lullcast.zones.comovement import lull_systems
from lullcast.zones.links import line_limits
from lullcast.zones.queries import cross_zone_relief_dispatch, nearest_relief_zone
from lullcast.zones.relief import lull_adequacy, relief_dispatch
from tests import brute_force
from tests.samples import at, cell_hour, factors, make_dataframe, weather
from tests.support import assert_rows, data_folder, collect_sorted_rows

LOW, NORMAL = 0.05, 0.3


def test_lull_requires_24_consecutive_low_hours(spark):
    series = [LOW] * 24 + [0.1] + [LOW] * 23 + [None] + [LOW] * 1500 + [0.02]
    assert_rows(
        find_observed_lulls(factors(spark, {"DE": series})),
        "start_time end_time duration_hours min_factor",
        [(at(0), at(24), 24, LOW), (at(49), at(1550), 1501, 0.02)],
    )


def test_required_storage_matches_hourly_simulation(spark):
    rng = random.Random(3)
    series = {
        zone: [rng.choice([None, rng.uniform(0, max_factor)]) for _ in range(4000)]
        for zone, max_factor in (("short", 0.19), ("balanced", 0.2), ("ample", 0.3))
    }
    series["never low"] = [NORMAL] * 5

    def simulate(zone):
        deficit = peak = 0.0
        for factor in filter(None, series[zone]):
            deficit = max(0.0, deficit + 10 - factor * 100)
            peak = max(peak, deficit)
        return zone, peak, deficit

    storage_df = compute_required_storage(factors(spark, series))
    assert_rows(storage_df, "zone storage_mwh final_deficit_mwh", map(simulate, series))


def test_return_levels_match_known_distribution(spark):
    spell_count, mean_excess, spacing = 150, 20, 250
    series = []
    # Spell durations are evenly spaced quantiles of an exponential tail.
    for spell in range(spell_count):
        hours = TAIL_HOURS + round(-mean_excess * math.log((spell + 0.5) / spell_count))
        series += [LOW] * hours + [NORMAL] * (spacing - hours)
    levels = estimate_return_levels(
        factors(spark, {"DE": series, "new": [NORMAL] * 50})
    ).collect()
    assert len(levels) == 4
    for level in levels:
        spells_in_period = level.return_years * HOURS_PER_YEAR / spacing
        expected_hours = TAIL_HOURS + mean_excess * math.log(spells_in_period)
        assert level.duration_hours == pytest.approx(expected_hours, rel=0.03)
        assert level.deficit_mwh == pytest.approx(5 * expected_hours, rel=0.03)
        if level.zone == "DE":
            assert level.duration_error_hours < 0.1 * expected_hours
        else:
            assert (
                level.long_spells == 0
                and level.duration_error_hours > 0.4 * expected_hours
            )


def test_return_levels_are_null_without_any_long_spell(spark):
    levels = estimate_return_levels(
        factors(spark, {"DE": [LOW] * TAIL_HOURS + [None, LOW, NORMAL]})
    )
    assert_rows(levels, "longest_seen_hours duration_hours", [(TAIL_HOURS, None)] * 2)


def regions_by_brute_force(latest_forecasts):
    points = set(
        collect_sorted_rows(
            latest_forecasts.filter("wind_speed_120m < 15"), "valid_time", "lat", "lon"
        )
    )
    edges = [
        ((time, lat, lon), neighbour)
        for time, lat, lon in points
        for neighbour in (
            (time + timedelta(hours=1), lat, lon),
            (time, lat + 0.5, lon),
            (time, lat, lon + 0.5),
        )
        if neighbour in points
    ]
    return sorted(
        (
            *min(region),
            max(region)[0],
            len(region),
            len({point[1:] for point in region}),
            max(Counter(point[0] for point in region).values()),
        )
        for region in brute_force.components(points, edges)
    )


def test_calm_regions_match_brute_force_on_irregular_grid(spark):
    rng = random.Random(2)
    rows = [
        cell_hour(
            hour,
            rng.randrange(2),
            zone,
            rng.choice([3.0, 15.0, None]),
            lat=lat,
            lon=lon,
        )
        for zone in ("DE", "DE", "DE", "FR")
        for hour in (*range(-12, 12), 0.5)
        for lat in (47.5, 47.75, 48.0, 48.5)
        for lon in (-0.5, 0.0, 0.5, 1.5)
    ]
    weather_df = weather(spark, rows)
    assert collect_sorted_rows(find_calm_regions(weather_df)) == regions_by_brute_force(
        get_latest_cell_forecasts(weather_df)
    )


def test_calm_regions_match_brute_force_on_sample_data(spark):
    folder = data_folder("sf0.01")
    expected = regions_by_brute_force(latest_cell_forecast(spark, folder))
    assert collect_sorted_rows(queries.calm_regions(spark, folder)) == expected


def test_nearest_relief_zone_matches_brute_force_on_sample_data(spark):
    tables = DerivedTables(spark, data_folder("sf0.01"))
    states = collect_sorted_rows(
        tables.factors.selectExpr("hour_start", "zone", "not is_low")
    )
    expected = brute_force.nearest_sources(
        states, collect_sorted_rows(tables.links, "zone_a", "zone_b")
    )
    relief = nearest_relief_zone(spark, tables.folder)
    assert_rows(relief, "hour_start zone hops relief_zone", expected)


def test_lull_systems_connect_only_overlapping_lulls_in_linked_zones(spark):
    starts = {"a": 0, "b": 23, "c": 46, "d": 70, "unlinked": 0}
    series = {zone: [NORMAL] * start + [LOW] * 24 for zone, start in starts.items()}
    links = make_dataframe(spark, "zone_a string, zone_b string", ["ab", "bc", "cd"])
    assert_rows(
        lull_systems(find_observed_lulls(factors(spark, series)), links),
        "zone system_zone system_end system_zones",
        [(zone, "a", at(70), 3) for zone in "abc"]
        + [("d", "d", at(94), 1), ("unlinked", "unlinked", at(24), 1)],
    )


def test_dispatch_allocates_surplus_from_neighbouring_zones(spark):
    factor_by_zone = {
        "a": 0.06,
        "b": 0.0,
        "hub": 0.13,
        "c": 0.09,
        "rich": 0.9,
        "island": 0.05,
    }
    factors_df = factors(
        spark, {zone: [factor] * 24 for zone, factor in factor_by_zone.items()}
    )
    link_schema = "zone_a string, zone_b string, limit_mw double"
    links = [
        ("a", "hub", None),
        ("b", "hub", 2.0),
        ("a", "b", None),
        ("c", "rich", None),
    ]
    assert_rows(
        relief_dispatch(factors_df, make_dataframe(spark, link_schema, links)),
        "zone shortfall_mwh relief_mwh ceiling_mwh covered_hours",
        [
            ("a", 24 * 4.0, 24 * 2.0, 24 * 3.0, 0),
            ("b", 24 * 10.0, 24 * 1.0, 24 * 2.0, 0),
            ("c", 24 * 1.0, 24 * 1.0, 24 * 1.0, 24),
            ("island", 24 * 5.0, 0.0, 0.0, 0),
        ],
    )


def test_dispatch_returns_one_row_per_lull_with_relief_within_bounds(spark):
    folder = data_folder("sf0.01")
    dispatch = cross_zone_relief_dispatch(spark, folder).collect()
    assert len(dispatch) == queries.lull_events(spark, folder).count()
    assert any(lull.relief_mwh > 0 for lull in dispatch)
    for lull in dispatch:
        assert (
            0 <= lull.relief_mwh <= lull.ceiling_mwh + 1e-6 <= lull.shortfall_mwh + 2e-6
        )
        assert lull.relief_mwh + lull.unmet_mwh == pytest.approx(lull.shortfall_mwh)


def test_dispatch_maximizes_total_relief_when_zones_share_a_supplier(spark):
    factor_by_zone = {"a": 0.06, "b": 0.06, "hub": 0.14, "rich": 0.9}
    factors_df = factors(
        spark, {zone: [factor] * 24 for zone, factor in factor_by_zone.items()}
    )
    pairs = [("a", "hub"), ("b", "hub"), ("a", "rich")]
    links = make_dataframe(spark, "zone_a string, zone_b string", pairs)
    expected = [("a", 96.0, 24), ("b", 96.0, 24)]
    assert_rows(
        relief_dispatch(factors_df, links), "zone relief_mwh covered_hours", expected
    )


def test_demand_is_met_by_local_generation_before_imports(spark):
    factors_df = factors(
        spark, {"a": [0.05] * 24, "b": [0.5] * 24, "unknown": [0.05] * 24}
    )
    loads = {0: 40.0, 1: 58.0, 2: 70.0, 3: None}
    demand = [("a", at(hour), at(99), load, 50.0) for hour, load in loads.items()]
    demand += [(zone, at(hour), at(98), 90.0, 50.0) for zone in "ab" for hour in loads]
    interconnectors = [
        (1, "a", "b", 3.0),
        (2, "b", "a", 3.0),
        (3, "a", "b", None),
        (4, "a", "a", 9.0),
    ]
    limits = line_limits(
        make_dataframe(spark, schemas.INTERCONNECTORS_SCHEMA, interconnectors)
    )
    assert_rows(
        lull_adequacy(
            factors_df,
            make_dataframe(spark, schemas.ZONE_DEMAND_SCHEMA, demand),
            limits,
        ),
        "zone judged_hours covered_hours shortfall_mwh relief_mwh peak_unmet_mw",
        [("a", 3, 2, 18.0, 9.0, 9.0), ("unknown", 0, 0, None, None, None)],
    )


def test_outlook_ranks_complete_days_against_same_month_history(spark):
    last_year = -365 * 24
    mw_by_day_start = {
        last_year: 25.0,
        last_year + 24: 50.0,
        last_year - 365 * 24: 90.0,
        last_year + 31 * 24: 1.0,
        last_year + 48: 1.0,
    }
    hourly_mw = [
        (day + hour, mw) for day, mw in mw_by_day_start.items() for hour in range(24)
    ]
    history = [("DE", at(hour), at(0), mw, 0.0, 100.0) for hour, mw in hourly_mw]
    history.append(("DE", at(last_year + 48), at(1), 1.0, None, 100.0))
    pulls = [("DE", -24), ("DE", 1), ("FR", 1)]
    rows = [
        cell_hour(n, pull_hour, zone, 45.0, 0.0)
        for zone, pull_hour in pulls
        for n in range(71)
    ]
    outlook = climate.compare_outlook_to_climate(
        power_forecast(climate.get_latest_pulls(weather(spark, rows))),
        climate.compute_archive_factors(
            make_dataframe(spark, schemas.GENERATION_HISTORY_SCHEMA, history)
        ),
    )
    day = at(24).date()
    expected = [
        ("DE", day, at(1), 0.5, 3, 0.55, 1 / 3),
        ("FR", day, at(1), 0.5, 0, None, None),
    ]
    assert_rows(outlook, " ".join(outlook.columns), expected)
