"""Exact deduplication by deterministic block ID assignment (Karp-Miller-Rosenberg naming).

Texts are split into fixed-size blocks, which are sorted and assigned rank-based IDs. Adjacent IDs
are paired, and the pairs are ranked in turn, until each text is reduced to a single ID. Two texts
get the same ID at the same level if and only if they are identical: hashes are only used to
partition the values, and equality is decided by comparing the values themselves.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from lullcast.llm.documents import (
    Materializer,
    join_on_document_key,
    document_key,
    bind_once,
    scratch_tables,
    text_or_empty,
)
from lullcast.operators.reuse import materialize

BLOCK_BYTES = 1024

# Number of window partitions (sort runs), so that no single task has to rank all values.
_MAX_SORT_RUNS = 1 << 24
# A value is frequent if it makes up more than 1 / _MAX_FREQUENT_VALUES of the sample, which bounds
# the broadcast size. Both settings only mitigate skew: the IDs do not depend on the values picked.
_MAX_FREQUENT_VALUES = 4096
_SAMPLE_FRACTION = 1 / 64


def mark_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, marking the largest `doc_id` per text as kept.

    Null and empty texts form one group. Rows with the same ID and text each count towards
    `group_size` and get the same result. A null ID is kept only if its group has no non-null ID.
    Other columns pass through unless an output column overwrites them. Empty input returns no rows.
    """
    with scratch_tables(documents.sparkSession, "block-names") as store:
        content_ids = store(compute_content_ids(documents, store, block_bytes))
        # Materialize before the join so that Spark can split skewed partitions.
        groups = store(
            content_ids.groupBy("identity").agg(
                F.max("key.doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
            )
        )
        dedup_results = materialize(
            content_ids.join(groups, "identity").drop("identity", "rows")
        )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return join_on_document_key(documents, dedup_results).withColumn("kept", is_kept)


def compute_content_ids(
    documents: DataFrame, store: Materializer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the row count (`rows`) and content ID (`identity`) for each document `key`.

    Only identical texts share an ID. IDs depend only on the set of texts, not on row order or
    partitioning. Only the first level shuffles text; each later level processes half as many
    integers and skips texts that are already reduced to a single ID.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    levels = [_assign_value_ids(_split_into_blocks(documents, block_bytes), store)]
    max_blocks = levels[0].agg(F.max("parts")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _assign_value_ids(_pair_adjacent_ids(levels[-1].filter("parts > 1")), store)
        )

    final_ids_by_level = (
        block_ids.filter("parts = 1").withColumn("level", lit(level))
        for level, block_ids in enumerate(levels)
    )
    return (
        reduce(DataFrame.unionByName, final_ids_by_level)
        .groupBy("key", struct("level", "name").alias("identity"))
        .agg(F.sum("rows").alias("rows"))
    )


def _split_into_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block with its `value`, index (`place`) and block count (`parts`)."""

    def count_blocks(content: Column) -> Column:
        return greatest(ceil(octet_length(content) / block_bytes), lit(1)).cast("int")

    def split_content(content: Column) -> Column:
        starts = sequence(lit(1), count_blocks(content) * block_bytes, lit(block_bytes))
        return transform(starts, lambda start: substring(content, start, block_bytes))

    texts = documents.select(
        document_key(),
        count_blocks(text_or_empty()).alias("parts"),
        bind_once(text_or_empty().cast("binary"), split_content).alias("blocks"),
    )
    row_count = lit(1).cast("bigint").alias("rows")
    return texts.select(
        "key", "parts", row_count, posexplode("blocks").alias("place", "value")
    )


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to halve each text's sequence, padding odd-length sequences with null."""
    is_left = col("place") % 2 == 0
    left, right = (F.max(when(side, col("name"))) for side in (is_left, ~is_left))
    return block_ids.groupBy(
        "key",
        shiftright(col("parts") + 1, 1).alias("parts"),
        shiftright("place", 1).alias("place"),
    ).agg(
        F.sum(when(is_left, col("rows"))).alias("rows"),
        struct(left.alias("left"), right.alias("right")).alias("value"),
    )


def _assign_value_ids(blocks: DataFrame, store: Materializer) -> DataFrame:
    """Replace `value` with an ID (`name`) derived from its sort run and its rank in that run.

    Frequent values would cause partition skew, so each is ranked through one representative row.
    The original rows have their value nulled, are spread evenly across partitions, and then get
    the representative's ID from a broadcast join.
    """
    value_counts = blocks.sample(_SAMPLE_FRACTION, seed=0).groupBy("value").count()
    sampled_values = store(
        value_counts.withColumn("stand_in", monotonically_increasing_id())
    )
    sample_size = sampled_values.agg(F.sum("count")).first()[0] or 0
    frequent_values = sampled_values.filter(
        col("count") > max(sample_size // _MAX_FREQUENT_VALUES, 1)
    ).drop("count")
    value = col("value")
    partition_hash = when(value.isNull(), xxhash64("key", "place")).otherwise(
        xxhash64(value)
    )
    rank = dense_rank().over(Window.partitionBy("run").orderBy(value.asc_nulls_last()))
    ranked_df = store(
        blocks.join(broadcast(frequent_values), "value", "left")
        .withColumn("value", when(isnull("stand_in"), value))
        .unionByName(frequent_values, allowMissingColumns=True)
        .withColumn("run", pmod(partition_hash, lit(_MAX_SORT_RUNS)))
        .withColumn("name", rank.cast("bigint") * _MAX_SORT_RUNS + col("run"))
        .drop("value", "run")
    )
    representative_ids = ranked_df.filter("place is null").select(
        "stand_in", col("name").alias("shared")
    )
    return (
        ranked_df.filter("place is not null")
        .join(broadcast(representative_ids), "stand_in", "left")
        .select(
            "key", "parts", "rows", "place", coalesce("shared", "name").alias("name")
        )
    )
