"""Detect rare duplicate keys without shuffling the full dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from lullcast.operators.reuse import materialize
from lullcast.operators.spread import repartition_by_key

# Maximum number of key hashes to broadcast: about 50 MB as a hash table.
MAX_BROADCAST_HASHES = 1_000_000


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], max_broadcast_hashes: int = MAX_BROADCAST_HASHES
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique key and duplicate candidates.

    The candidates include every row of each duplicated key. Only a 64-bit hash of each key is
    shuffled. Hash collisions can add false positives, so check candidates against the actual key.
    Falls back to a sort-merge join if there are too many duplicate hashes to broadcast.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    hashes = repartition_by_key(hashed.select("_hash"), ["_hash"])
    duplicate_hashes = materialize(
        hashes.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    join_strategy = (
        "broadcast" if duplicate_hashes.count() <= max_broadcast_hashes else "merge"
    )
    unique_rows, duplicate_candidates = (
        hashed.join(duplicate_hashes.hint(join_strategy), "_hash", how).drop("_hash")
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, duplicate_candidates
