"""Test that sketch-based estimates match the exact results within their error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from lullcast.forecasts.queries import cell_wind_quantiles, forecast_error_bands
from lullcast.quality.queries import landing_coverage_estimate
from lullcast.statements import build_statement
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import data_folder, connect_duckdb_tables


@pytest.fixture(scope="module", params=["awkward", "sf0.01"])
def tables(request, spark, tmp_path_factory):
    if request.param == "awkward":
        return write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=3)
        )
    return data_folder(request.param)


def assert_quantiles(rows, values_by_group, quantiles):
    """Assert that each group has an exact count and quantile estimates within 1% rank error."""
    assert len(rows) == len(values_by_group)
    for *group_key, count, lower, median, upper in rows:
        values = np.array(values_by_group[tuple(group_key)])
        assert count == len(values)
        assert values.min() - 1e-9 <= lower <= median <= upper <= values.max() + 1e-9
        for quantile, estimate in zip(quantiles, (lower, median, upper)):
            assert (values < estimate - 1e-9).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate + 1e-9).sum() >= (quantile - 0.01) * count - 1


def test_wind_quantiles_are_within_rank_tolerance(spark, tables):
    speeds_by_group = defaultdict(list)
    sql = "select zone, lat, lon, wind_speed_120m as speed from raw_weather where speed is not null"
    for zone, lat, lon, speed in connect_duckdb_tables(tables).sql(sql).fetchall():
        speeds_by_group[zone, lat, lon].append(speed)
        speeds_by_group[zone, None, None].append(speed)
    assert_quantiles(
        cell_wind_quantiles(spark, tables).collect(), speeds_by_group, (0.05, 0.5, 0.95)
    )


def test_error_bands_are_within_rank_tolerance(spark, tables):
    errors_by_group = defaultdict(list)
    sql = (
        f"select zone, lead_day, combined from ({build_statement('forecast_outcomes')})"
    )
    for zone, lead_day, error in connect_duckdb_tables(tables).sql(sql).fetchall():
        errors_by_group[zone, lead_day].append(error)
        errors_by_group[None, lead_day].append(error)
    assert_quantiles(
        forecast_error_bands(spark, tables).collect(), errors_by_group, (0.1, 0.5, 0.9)
    )


def test_coverage_estimate_approximates_exact_distinct_counts(spark, tables):
    sql = """
        select zone, ingest_date, count(*), count(distinct (zone, lat, lon, valid_time))
        from raw_weather
        where valid_time is not null
        group by rollup (zone, ingest_date)
    """
    exact_counts = {
        row[:2]: row[2:] for row in connect_duckdb_tables(tables).sql(sql).fetchall()
    }
    for row in landing_coverage_estimate(spark, tables).collect():
        row_count, cell_hours = exact_counts.pop((row.zone, row.ingest_date))
        assert row.grain == (
            "day" if row.ingest_date else "zone" if row.zone else "all"
        )
        assert row.row_count == row_count
        assert row.cell_hours == pytest.approx(cell_hours, rel=0.05, abs=2)
    assert not exact_counts
