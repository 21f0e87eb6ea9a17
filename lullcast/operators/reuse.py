"""Helpers to avoid recomputing DataFrames and column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct

from lullcast.sources.workspace import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, evaluating each only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expressions in a generator prevents this.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(values)))
