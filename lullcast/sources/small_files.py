"""Write many small Parquet files to a mounted file system from Arrow batches on the executors.

Without its native library, Hadoop spawns a `chmod` process for every local directory, file and
checksum file, which takes far longer than writing the hundred rows of a zone's daily partition.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lullcast.schemas import PARTITION_KEY
from lullcast.sources.files import Location, StagingFolder

# Spark's placeholder for an empty partition value, which it reads back as null.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Approximate limit on the rows a task buffers, regardless of partition size.
ROW_GROUP_ROWS = 500_000

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_SUPPORTED_CODECS = ("snappy", "gzip", "zstd")
_SUPPORTED_TYPES = (
    "boolean",
    "int",
    "bigint",
    "float",
    "double",
    "string",
    "date",
    "timestamp",
)
# The characters that Spark escapes in partition directory names.
_ESCAPES = {code: f"%{code:02X}" for code in (*range(32), 127, *b"\"#%'*/:=?\\{[]^")}
_MANIFEST_FILE = "places.json"


def can_write(df: DataFrame, output_dir: Location) -> bool:
    """Return whether the output is mounted and the column types and codec are Arrow-compatible."""
    return (
        output_dir.mounted_path is not None
        and all(dtype in _SUPPORTED_TYPES for _, dtype in df.dtypes)
        and df.sparkSession.conf.get(_CODEC_SETTING) in _SUPPORTED_CODECS
    )


def write(df: DataFrame, output_dir: Location, prefix: str, rows_per_file: int) -> int:
    """Append rows, already sorted by partition key within each task, and return the row count.

    Each task attempt writes to its own staging directory. A second job commits only the attempts
    that Spark accepted, so failed or duplicate attempts add no rows.
    """
    spark = df.sparkSession
    root = output_dir.mounted_path
    staging = StagingFolder(output_dir, "_drafts")
    staging_dir = staging.location.mounted_path
    codec = spark.conf.get(_CODEC_SETTING)

    def commit_attempt(attempt_dir: str) -> None:
        with open(f"{attempt_dir}/{_MANIFEST_FILE}") as manifest:
            relative_paths = json.load(manifest)
        for file_index, relative_path in enumerate(relative_paths):
            target = f"{root}/{relative_path}"
            os.makedirs(os.path.dirname(target), exist_ok=True)
            with suppress(FileNotFoundError):
                os.rename(f"{attempt_dir}/{file_index}", target)
            if not os.path.exists(target):
                raise FileNotFoundError(f"the draft of {target} is gone")

    os.makedirs(staging_dir)
    try:
        write_staged_files = _make_staging_writer(
            staging_dir, df.columns, prefix, rows_per_file, codec
        )
        # `mapInArrow` would interpret a dot in a source header as struct field access.
        renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
        task_results = renamed_df.mapInArrow(
            write_staged_files, "attempt string, row_count bigint"
        ).collect()
        attempt_dirs = [row.attempt for row in task_results if row.row_count]
        if attempt_dirs:
            spark.sparkContext.parallelize(attempt_dirs, len(attempt_dirs)).foreach(
                commit_attempt
            )
    finally:
        staging.discard()
    return sum(row.row_count for row in task_results)


def _make_staging_writer(
    staging_dir: str, columns: list[str], prefix: str, rows_per_file: int, codec: str
) -> Callable:
    """Build the per-task writer from closures, so executors need not import this package."""

    def iter_partition_bounds(batch: pa.RecordBatch) -> Iterator[tuple[str, int]]:
        """Yield the path and exclusive end offset of each partition in a batch."""
        run_ends = (
            pc.run_end_encode(batch[key]).run_ends.to_pylist() for key in PARTITION_KEY
        )
        end_offsets = sorted(set().union(*run_ends))
        last_indices = pa.array([end - 1 for end in end_offsets], pa.int32())
        key_values = (
            batch[key].take(last_indices).cast("string").to_pylist()
            for key in PARTITION_KEY
        )
        for end, *values in zip(end_offsets, *key_values):
            escaped = (
                value.translate(_ESCAPES) if value else HIVE_DEFAULT_PARTITION
                for value in values
            )
            yield "/".join(map("{}={}".format, PARTITION_KEY, escaped)), end

    def iter_file_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Yield batch slices keyed by partition path and output file index."""
        current_partition, rows_seen = None, 0
        for raw_batch in batches:
            batch = pa.RecordBatch.from_arrays(raw_batch.columns, names=columns)
            data_batch = batch.drop_columns(list(PARTITION_KEY))
            start = 0
            for partition_path, end in iter_partition_bounds(batch):
                if partition_path != current_partition:
                    current_partition, rows_seen = partition_path, 0
                while start < end:
                    file_index, rows_in_file = (
                        divmod(rows_seen, rows_per_file) if rows_per_file else (0, 0)
                    )
                    length = min(end - start, (rows_per_file or end) - rows_in_file)
                    yield (partition_path, file_index), data_batch.slice(start, length)
                    start = start + length
                    rows_seen = rows_seen + length

    def iter_row_groups(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer, buffered_rows = [], 0
        for batch_slice in slices:
            buffer.append(batch_slice)
            buffered_rows += len(batch_slice)
            if buffered_rows >= ROW_GROUP_ROWS:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.Table.from_batches(buffer)

    def write_file(path: str, row_groups: Iterator[pa.Table]) -> int:
        options = {
            "compression": codec,
            "store_schema": False,
            "write_page_checksum": True,
        }
        row_group, row_count = next(row_groups), 0
        with pa.OSFile(path, "wb") as sink, pq.ParquetWriter(
            sink, row_group.schema, **options
        ) as writer:
            while row_group is not None:
                writer.write_table(row_group)
                row_count += len(row_group)
                row_group = next(row_groups, None)
        return row_count

    def write_staged_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex
        relative_paths = []
        row_count = 0
        attempt_dir = f"{staging_dir}/{attempt_id}"
        # This fails on an executor that does not share the driver's mount.
        os.mkdir(attempt_dir)
        for (partition_path, _), file_slices in groupby(
            iter_file_slices(batches), itemgetter(0)
        ):
            row_groups = iter_row_groups(batch_slice for _, batch_slice in file_slices)
            row_count += write_file(f"{attempt_dir}/{len(relative_paths)}", row_groups)
            relative_paths.append(
                f"{partition_path}/{prefix}-{attempt_id}-c{len(relative_paths):03}.{codec}.parquet"
            )
        with open(f"{attempt_dir}/{_MANIFEST_FILE}", "w") as manifest:
            json.dump(relative_paths, manifest)
        yield pa.record_batch({"attempt": [attempt_dir], "row_count": [row_count]})

    return write_staged_files
