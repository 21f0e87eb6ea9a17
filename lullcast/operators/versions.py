"""Deduplicate to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the keys and `order_cols` of each key's maximum row by `order_cols`, nulls lowest.

    List the version column first, then the value columns, so ties are broken deterministically.
    Partial aggregation shuffles at most one row per key and task, regardless of key skew.
    """
    max_rows = df.groupBy(*keys).agg(F.max(struct(*order_cols)).alias("_best"))
    return max_rows.select(*keys, "_best.*")
