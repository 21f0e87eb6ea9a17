"""CSV I/O for postcodes and grids. Line order is significant, so readers add line numbers.

If a directory contains several files, lines are numbered in file name order.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from lullcast.operators.prefix import sum_before
from lullcast.operators.reuse import materialize
from lullcast.schemas import (
    CELL_COLUMNS,
    GRID_CELLS_SCHEMA,
    GRID_CSV_SCHEMA,
    POSTCODE_CSV_SCHEMA,
)
from lullcast.session import single_listing_job
from lullcast.sources.files import Location, named_writer
from lullcast.sources.stored import create_empty_df
from lullcast.sources.swap import FolderSwap, finish_pending_swaps


def read_postcodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a postcode file as (line_no, plz, lat, lng), matching columns by position, not name."""
    lines = _add_line_numbers(_read_lines(spark, path, POSTCODE_CSV_SCHEMA), within=[])
    return lines.select("line_no", "plz", "lat", "lng")


def read_grids(spark: SparkSession, path: str) -> DataFrame:
    """Read the current grid cells of all zones from the CSV files in zone=<zone> partitions."""
    root = Location(spark, path)
    finish_pending_swaps(root)
    if not root.exists():
        raise FileNotFoundError(path)
    if not root.names():
        return create_empty_df(spark, GRID_CELLS_SCHEMA)
    return _to_grid_cells(_read_lines(spark, path, f"{GRID_CSV_SCHEMA}, zone string"))


def read_grid(spark: SparkSession, path: str, zone: str) -> DataFrame:
    """Read one zone's cells from a grid file or the directory that contains it."""
    FolderSwap(Location(spark, path)).finish()
    return _to_grid_cells(
        _read_lines(spark, path, GRID_CSV_SCHEMA).withColumn("zone", lit(zone))
    )


def write_grid(cells: DataFrame, output_dir: str) -> None:
    """Overwrite the grid CSV in `output_dir`, sorted by `cell_no`."""
    _overwrite_csv(
        cells.orderBy("cell_no").select(*CELL_COLUMNS), output_dir, r".*\.csv"
    )


def write_grids(cells: DataFrame, output_dir: str) -> None:
    """Overwrite all grids in `output_dir` with one CSV per zone, sorted by `cell_no`."""
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    sorted_cells = cells.repartition(parallelism, "zone").sortWithinPartitions(
        "zone", "cell_no"
    )
    lines = sorted_cells.select("zone", *CELL_COLUMNS)
    _overwrite_csv(lines, output_dir, "zone=.*", "zone")


def _overwrite_csv(
    lines: DataFrame, output_dir: str, name_pattern: str, *partitions: str
) -> None:
    swap = FolderSwap(Location(lines.sparkSession, output_dir))
    with swap.staging() as staging_dir:
        if not all(re.fullmatch(name_pattern, name) for name in swap.target.names()):
            raise FileExistsError(f"{output_dir} holds something other than a grid")
        named_writer(lines).partitionBy(*partitions).csv(staging_dir.uri, header=True)
        swap.commit(staging_dir)


def _to_grid_cells(lines: DataFrame) -> DataFrame:
    cell_no = col("line_no").cast("int").alias("cell_no")
    return (
        _add_line_numbers(lines, within=["zone"])
        .select("zone", cell_no, *CELL_COLUMNS)
        .fillna("")
    )


def _read_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    with single_listing_job(spark):
        lines = spark.read.csv(path, schema, header=True, mode="FAILFAST")
    return lines.withColumn(
        "_split", struct("_metadata.file_name", "_metadata.file_block_start")
    )


def _add_line_numbers(lines: DataFrame, within: list[str]) -> DataFrame:
    """Add a zero-based `line_no` that is independent of file splits and read order.

    The generated ID only orders lines within a split, which a task always reads sequentially.
    """
    lines_with_id = materialize(
        lines.withColumn("_order", monotonically_increasing_id())
    )
    return sum_before(
        lines_with_id, lit(1), "line_no", within, col("_split"), ["_order"]
    )
