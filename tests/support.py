"""Helpers for comparing Spark results with DuckDB queries and hand-written expected rows."""

import itertools
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "raw_weather",
    "raw_generation",
    "forecast_payloads",
    "generation_reports",
    "register_records",
    "register_updates",
    "grid_cells",
    "bidding_zones",
    "postcode_centroids",
    "interconnectors",
    "zone_demand",
    "generation_history",
)


def data_folder(name: str) -> str:
    """Return the path of the named dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb_tables(folder: str):
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    connection.execute("set timezone = 'UTC'")
    for table in TABLES:
        connection.execute(f"create view {table} as from '{folder}/{table}.parquet'")
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, connection, sql: str) -> None:
    """Assert schema and rows match the SQL result, in any row order and within float tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = pa.table(connection.sql(sql))
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """The result as sorted tuples, nulls first, with timezone-aware timestamps."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated `columns` match `expected`, ignoring row order."""
    expected_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in _sort_rows(expected)
    ]
    assert collect_sorted_rows(df, *columns.split()) == expected_rows


def read_parquet_bytes(folder: Path) -> dict[Path, bytes]:
    """Return the raw bytes of every Parquet file under a folder, keyed by path."""
    return {file: file.read_bytes() for file in folder.rglob("*.parquet")}


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage the block ran."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts.extend(stage.numTasks for stage in stages if stage)


class Stop(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stop_at(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Patch `method` to raise `Stop` once `after` calls are made; assert the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def inject_failure(*args):
        if next(call_counter) >= after:
            raise Stop
        return original(*args)

    with patch.object(owner, method, inject_failure), pytest.raises(Stop):
        yield


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
