"""Shared operator helpers for reading text, keying rows and materializing intermediate tables."""

import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from lullcast.operators.reuse import materialize
from lullcast.session import temporary_settings
from lullcast.sources.files import Location, StagingFolder
from lullcast.sources.workspace import ensure_checkpoint_dir

Materializer = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def to_valid_utf8(column: str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid bytes with U+FFFD, as Python needs valid UTF-8."""
    return make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build `key`, a join key that identifies a document without carrying its text.

    The key is never null. The hash only distinguishes different texts with the same `doc_id`.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("version")).alias("key")


def join_on_document_key(documents: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join `attributes`, which must have at most one row per `key`, onto the documents."""
    key_col = temp_column_name()
    added_cols = [name for name in attributes.columns if name != "key"]
    keyed = documents.withColumn(key_col, document_key()).drop(*added_cols)
    return keyed.join(
        attributes.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def apply_preserving_columns(
    documents: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    uses: Collection[str] = ("doc_id", "text"),
) -> DataFrame:
    """Apply a transform that reads only the columns in `uses`; return exactly the input columns.

    Other columns pass through under temporary names, so the transform cannot overwrite them.
    """
    aliases = [
        name if name in uses else temp_column_name() for name in documents.columns
    ]
    return transform(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda uses it for every element."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def hash_sample(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Sample the `size` rows with the smallest hash, so the result is independent of row order.

    Pre-filtering to about twice that many rows keeps the final top-k task small.
    """
    num_buckets = 1 << 52
    bucket = pmod(hash_col, lit(num_buckets))
    fraction = min((2 * size + 64) / max(df.count(), 1), 1)
    return df.filter(bucket < int(fraction * num_buckets)).orderBy(bucket).limit(size)


def sample_by_label(
    documents: DataFrame, labels: DataFrame, sizes: Mapping[int, int]
) -> DataFrame:
    """Return a stratified sample of `text` and `label`, with up to `sizes[label]` rows per label.

    `labels` has `doc_id` and `label`. Ids with missing or conflicting labels are excluded. Only the
    sampled ids (at most the sum of the sizes) are broadcast, and only their texts are shuffled.
    """
    label = col("label").cast("int")
    consistent_labels = materialize(
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    samples = (
        hash_sample(consistent_labels.filter(label == value), xxhash64("doc_id"), size)
        for value, size in sizes.items()
    )
    return (
        documents.select("doc_id", to_valid_utf8().alias("text"))
        .join(broadcast(reduce(DataFrame.union, samples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches sent to Python at a few megabytes rather than 10,000 rows."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    These tables survive executor loss and give Spark accurate sizes for join planning. They are
    deleted on exit, so the final result must be materialized inside the `with` block.
    """
    staging = StagingFolder(Location(spark, ensure_checkpoint_dir(spark)), purpose)

    def stage_table(df: DataFrame) -> DataFrame:
        path = staging.location.fresh_child("table").uri
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        with limit_arrow_batch_size(spark):
            yield stage_table
    finally:
        staging.discard()
