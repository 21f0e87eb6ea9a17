"""Small-file compaction for landing datasets."""

import math
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    least,
    lit,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lullcast.operators.reuse import materialize
from lullcast.schemas import PARTITION_KEY
from lullcast.session import single_listing_job
from lullcast.sources.folders import Selection, append_files, scan_partitions
from lullcast.sources.landing import COMPACTED, LandingDataset

TARGET_FILE_BYTES = 128 * 1024 * 1024

_FILE_COLUMNS = ("_folder", "_file", "_file_size", "_row_index")


class CompactionError(RuntimeError):
    """Raised when row counts differ after compaction. The original files remain in use."""


@dataclass(frozen=True)
class CompactionStats:
    """Totals across the compacted partitions."""

    folders: int = 0
    rows: int = 0
    files_before: int = 0
    files_after: int = 0


def compact(
    landing: LandingDataset,
    first_day: date | None = None,
    last_day: date | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> CompactionStats:
    """Compact partitions that have too many files, then validate and commit the new files.

    The new files go in the same partition directories and use the merged schema of the old ones.
    Only the files that were read are replaced, so files added concurrently by another tool are
    preserved. If the commit is interrupted, the next reader or writer using this library completes
    it. Partitions that are already compact are skipped.
    """
    landing.finish_interrupted()
    folders = Selection(None, first_day, last_day).folders(landing.location)
    if not folders:
        return CompactionStats()
    schema = _read_merged_schema(landing, folders)
    df = _with_file_metadata(scan_partitions(landing.location, folders, schema))
    target_file_count = least(ceil(col("_bytes") / target_bytes), "_files")
    partition_stats = _folder_sizes(df).withColumn("_wanted", target_file_count)
    before = materialize(partition_stats.filter("_files > _wanted"))
    ingest_dates, row_count, files_before, total_bytes = before.agg(
        collect_set("_folder.ingest_date"), *map(F.sum, ("_rows", "_files", "_bytes"))
    ).first()
    if not ingest_dates:
        return CompactionStats()

    num_tasks = max(
        landing.spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / target_bytes),
    )
    repartitioned = _repartition_by_folder(
        df.filter(col("ingest_date").isin(ingest_dates)), before, num_tasks
    )
    with landing.compactions.staging() as staging_dir:
        append_files(
            repartitioned, staging_dir, COMPACTED, order=("ingest_ts", "valid_time")
        )
        compacted = scan_partitions(staging_dir, [staging_dir.uri], landing.schema)
        after = materialize(_folder_sizes(_with_file_metadata(compacted)))
        check_same_rows(before, after)
        partition_paths = after.select("_folder", col("_path").alias("_staged")).join(
            before, "_folder"
        )
        replaced_files = {}
        for new_path, old_path, file_names in partition_paths.select(
            "_staged", "_path", "_names"
        ).collect():
            # Another tool may have escaped the partition directory name differently from Spark.
            if new_path != old_path:
                (staging_dir / unquote(new_path)).move_to(
                    staging_dir / unquote(old_path)
                )
            replaced_files[unquote(old_path)] = [unquote(name) for name in file_names]
        landing.compactions.commit(staging_dir, replaced_files)
    return CompactionStats(
        len(replaced_files),
        row_count,
        files_before,
        after.agg(F.sum("_files")).first()[0],
    )


def check_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise CompactionError if any partition's row count changed during compaction."""
    signed_counts = before.select("_folder", -col("_rows")).union(
        after.select("_folder", "_rows")
    )
    count_deltas = (
        signed_counts.toDF("folder", "rows")
        .groupBy("folder")
        .agg(F.sum("rows").alias("gained"))
    )
    if mismatch := count_deltas.filter(col("gained") != 0).first():
        raise CompactionError(f"row counts differ after compaction: {mismatch}")


def _repartition_by_folder(
    df: DataFrame, folders: DataFrame, num_tasks: int
) -> DataFrame:
    """Distribute each partition directory across consecutive tasks, one per target file.

    Rows are hashed by source file and row index rather than by value, so even duplicate rows are
    spread out. `folders` is smaller than the file listing the application already holds, so it is
    broadcast and the rows are shuffled only once.
    """
    file_index = pmod(xxhash64("_file", "_row_index"), "_wanted")
    task_id = pmod(F.hash("_folder") + file_index, lit(num_tasks)).cast("int")
    return (
        df.join(broadcast(folders.select("_folder", "_wanted")), "_folder")
        .withColumn("_task", task_id)
        .drop("_wanted", *_FILE_COLUMNS)
        .repartitionById(num_tasks, "_task")
        .drop("_task")
    )


def _read_merged_schema(landing: LandingDataset, folders: list[str]) -> StructType:
    """Read the merged schema from the Parquet footers, including undeclared columns."""
    with single_listing_job(landing.spark):
        df = landing.spark.read.parquet(
            *folders, mergeSchema=True, recursiveFileLookup=True
        )
    return (
        df.drop(*PARTITION_KEY).schema.add("zone", "string").add("ingest_date", "date")
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    # Wrap the partition key in a struct so joins still match when the zone is read as null.
    return df.select(
        "*",
        struct(*PARTITION_KEY).alias("_folder"),
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_size").alias("_file_size"),
        col("_metadata.row_index").alias("_row_index"),
    )


def _folder_sizes(df: DataFrame) -> DataFrame:
    """Return the `_path`, file `_names` and row, file and byte totals per zone and ingest date.

    Partitions that span more than one directory are excluded.
    """
    partition_path = substring_index(substring_index("_file", "/", -3), "/", 2)
    return (
        df.groupBy(*PARTITION_KEY, "_file", "_file_size")
        .agg(count("*").alias("_rows"))
        .groupBy(struct(*PARTITION_KEY).alias("_folder"))
        .agg(
            F.sum("_rows").alias("_rows"),
            count("*").alias("_files"),
            F.sum("_file_size").alias("_bytes"),
            when(
                F.min(partition_path) == F.max(partition_path), F.min(partition_path)
            ).alias("_path"),
            collect_list(substring_index("_file", "/", -1)).alias("_names"),
        )
        .dropna(subset="_path")
    )
