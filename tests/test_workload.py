"""Tests for shuffle counts and partition sizing in jobs that process all forecast cells."""

import re

import pytest
from pyspark.sql import DataFrame

from lullcast.forecasts.cells import get_latest_cell_forecasts
from lullcast.operators import spread
from lullcast.plans.withdrawal import find_failing_pulls
from lullcast.quality.data_tests import count_keys
from lullcast.quality.quarantine import split_weather
from lullcast.schemas import BIDDING_ZONES_SCHEMA, CELL_VERSION_KEY, VERSION_KEY
from lullcast.session import temporary_settings
from lullcast.sources import stored
from lullcast.streaming.models import NationalWeatherJob
from lullcast.warehouse.store import Warehouse
from lullcast.warehouse.weather import national_weather
from tests.samples import cell_hour, make_dataframe, generation, reading, weather
from tests.support import assert_rows, read_parquet_bytes, stage_sizes


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in a DataFrame's physical plan, excluding those of cached inputs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange ", plan.partition("InMemoryRelation")[0]))


@pytest.fixture
def write_shuffles(monkeypatch):
    """Record the shuffle count for each stored table write."""
    shuffle_counts = []
    original_named_writer = stored.named_writer

    def named_writer_spy(df):
        shuffle_counts.append(count_shuffles(df))
        return original_named_writer(df)

    monkeypatch.setattr(stored, "named_writer", named_writer_spy)
    return shuffle_counts


def test_streaming_aggregation_and_write_use_one_shuffle(
    spark, tmp_path, write_shuffles
):
    job = NationalWeatherJob(spark, str(tmp_path))
    for batch_id, wind in enumerate([10.0, 30.0]):
        batch_df = weather(
            spark, [cell_hour(hour, wind=wind) for hour in (None, 1, 400)]
        )
        job.apply(batch_df.selectExpr("*", f"'file:/{batch_id}' as file"), batch_id)
    assert write_shuffles == [1, 1]
    assert_rows(job.read(), "wind_speed_10m_weighted total_wind_mw", [(20.0, 4.0)] * 3)


@pytest.fixture
def ten_tasks_of_cells(spark, monkeypatch):
    """Return forecasts for two cells over 49 hours, with the first hour duplicated."""
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    hours = [0, *range(49)]
    return weather(
        spark, [cell_hour(hour, lat=lat) for hour in hours for lat in (50.0, 51.0)]
    )


def test_streaming_aggregation_scales_tasks_with_input_size(
    spark, ten_tasks_of_cells, tmp_path
):
    job = NationalWeatherJob(spark, str(tmp_path))
    job.apply(ten_tasks_of_cells.selectExpr("*", "'file:/a' as file"), 0)
    assert len(read_parquet_bytes(tmp_path)) >= 10
    assert_rows(job.read(), "total_wind_mw", [(8.0,), *[(4.0,)] * 48])


@pytest.fixture
def unmatched(spark, tmp_path):
    """Return a warehouse with a forecast and an actual for each of 50 hours in one partition."""
    warehouse = Warehouse(spark, str(tmp_path))
    hours = range(50)
    warehouse.weather_national.replace(
        national_weather(weather(spark, [*map(cell_hour, hours)]))
    )
    warehouse.merge_actuals(generation(spark, [*map(reading, hours)]))
    return warehouse


def test_rematch_writes_join_output_without_extra_shuffle(
    spark, unmatched, tmp_path, write_shuffles
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    with temporary_settings(spark, settings):
        unmatched.rematch(unmatched.weather_national.parts())
    assert write_shuffles == [2]
    assert len(read_parquet_bytes(tmp_path / "forecast_vs_actual")) == 1
    assert_rows(unmatched.forecast_vs_actual.read(), "actual_wind_mw", [(10.0,)] * 50)


def test_rematch_splits_large_partition_across_tasks(unmatched, tmp_path, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    unmatched.rematch(unmatched.weather_national.parts())
    assert len(read_parquet_bytes(tmp_path / "forecast_vs_actual")) > 4
    assert_rows(unmatched.forecast_vs_actual.read(), "actual_wind_mw", [(10.0,)] * 50)


def test_cell_key_count_scales_tasks_with_input_size(ten_tasks_of_cells):
    counts_df = count_keys(ten_tasks_of_cells, CELL_VERSION_KEY)
    assert count_shuffles(counts_df) == 1
    assert counts_df.rdd.getNumPartitions() == 10
    assert_rows(counts_df, "copies repeated_keys", [(4, 2), *[(2, 0)] * 48])


def test_quarantine_deduplication_scales_tasks_with_input_size(
    spark, ten_tasks_of_cells, tmp_path
):
    zones_df = make_dataframe(spark, BIDDING_ZONES_SCHEMA, [("DE", "DE_LU")])
    with stage_sizes(spark) as task_counts:
        split = split_weather(ten_tasks_of_cells, zones_df, str(tmp_path))
    assert 10 in task_counts
    assert_rows(split.summary(), "verdict row_count copies_dropped", [("clean", 98, 2)])


def test_latest_cell_forecasts_use_one_shuffle(spark, ten_tasks_of_cells):
    revision_df = weather(spark, [cell_hour(0, pulled=1, wind=None)])
    latest_df = get_latest_cell_forecasts(ten_tasks_of_cells.union(revision_df))
    assert count_shuffles(latest_df) == 1
    assert_rows(latest_df, "versions wind_speed_10m", [(2, None), *[(1, 20.0)] * 97])


def test_find_failing_pulls_scales_tasks_with_input_size(spark, ten_tasks_of_cells):
    zones_df = make_dataframe(spark, BIDDING_ZONES_SCHEMA, [("DE", "DE_LU")])
    with stage_sizes(spark) as task_counts:
        failing_df = find_failing_pulls(
            ten_tasks_of_cells, generation(spark, []), zones_df
        )
    assert max(task_counts) >= 10
    assert_rows(failing_df, "zone reason", [("DE", "repeated_key")])


def test_generation_key_count_scales_tasks_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 10)
    hours = [None, None, 0, 0, *range(96)]
    counts_df = count_keys(generation(spark, [*map(reading, hours)]), VERSION_KEY)
    assert count_shuffles(counts_df) == 1
    assert counts_df.rdd.getNumPartitions() == 10
    assert_rows(counts_df, "copies repeated_keys", [(2, 1), (3, 1), *[(1, 0)] * 95])
