"""Pack tokenized documents into a small number of fixed-capacity sequences with minimal splitting.

Spark aggregates piece counts by length, which yields at most `capacity` rows. A single packing plan
is built from those counts, and each piece is assigned a slot by its rank within its length.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from lullcast.llm.documents import limit_arrow_batch_size, to_valid_utf8
from lullcast.llm.packing_plan import Pattern, plan_sequences
from lullcast.llm.tokenizing import END_ID, ID_TYPE, make_batch_tokenizer
from lullcast.operators.reuse import materialize

SEQUENCE_CAPACITY = 2048

# Rank same-length pieces in blocks of about this size to avoid skew, as one length may dominate.
_PIECES_PER_BLOCK = 1024

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split, and only their first piece can be shorter than
    `capacity`. Null or empty text yields one piece containing `end_id`. Duplicate rows and null IDs
    are processed like any other row. Other columns are dropped. Empty input yields empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    bytes_per_token = ID_TYPE.itemsize
    n_tokens = (octet_length("ids") / bytes_per_token).cast("int")

    def build_piece(stop: Column, piece_index: Column) -> Column:
        start = greatest(stop - capacity, lit(0))
        return struct(
            piece_index.alias("piece"),
            start.cast("bigint").alias("start"),
            (stop - start).cast("bigint").alias("length"),
            substring(
                "ids", start * bytes_per_token + 1, (stop - start) * bytes_per_token
            ).alias("ids"),
        )

    stops = sequence((n_tokens - 1) % capacity + 1, n_tokens, lit(capacity))
    tokenize = make_batch_tokenizer(documents.sparkSession, tokenizer_path, end_id)
    texts = documents.select(
        col("doc_id").cast("bigint"), to_valid_utf8().alias("text")
    )
    encoded = texts.mapInArrow(tokenize, "doc_id bigint, ids binary")
    return encoded.select("doc_id", inline(transform(stops, build_piece)))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add a zero-based `sequence_id` and the piece's `offset` within that sequence.

    `pieces` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; a null or out-of-range
    length raises an error. Same-length pieces are interchangeable and are ordered by hash, then by
    ID. Each duplicate row gets its own position. The input is computed once and shuffled once.
    Other columns are preserved unless an output column of the same name overwrites them. Empty
    input yields empty output.
    """
    length = coalesce(col("length").cast("bigint"), lit(0)).alias("length")
    wrapped = pieces.drop("sequence_id", "offset").select(
        length, struct("*").alias("row")
    )
    with limit_arrow_batch_size(pieces.sparkSession):
        materialized = materialize(wrapped)
    length_counts = dict(materialized.groupBy("length").count().collect())
    slots = _build_slots_by_length(
        pieces.sparkSession, plan_sequences(length_counts, capacity)
    )

    rank = col("rank")
    slot = element_at(F.filter("slots", lambda slot: slot["first_rank"] <= rank), -1)
    rank_in_slot = rank - col("slot.first_rank")
    repeat_index = call_function("div", rank_in_slot, col("slot.per_sequence"))
    offset = col("slot.first_offset") + rank_in_slot % col("slot.per_sequence") * col(
        "length"
    )
    return (
        _rank_within_length(materialized, length_counts, capacity)
        .join(broadcast(slots), "length")
        .withColumn("slot", slot)
        .select(
            "row.*",
            (col("slot.first_sequence") + repeat_index).alias("sequence_id"),
            offset.alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id`: `length`, `ids`, `doc_ids` and `offsets`."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: dict[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based `rank` per length: the block's offset plus the position within the block."""
    block_counts = (
        length_counts.get(length, 0) // _PIECES_PER_BLOCK + 1
        for length in range(capacity + 1)
    )
    n_blocks = expr(f"array({', '.join(map(str, block_counts))})")[
        col("length").cast("int")
    ]
    salted = pieces.withColumn(
        "block", pmod(xxhash64("row.doc_id", "row.piece"), n_blocks)
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("block"))
    block_sizes = salted.groupBy("length", "block").count()
    block_offsets = block_sizes.withColumn("earlier", running_total - col("count"))
    block_window = Window.partitionBy("length", "block").orderBy(
        "row.doc_id", "row.piece"
    )
    return salted.join(block_offsets, ["length", "block"]).select(
        "length",
        "row",
        (col("earlier") + row_number().over(block_window) - 1).alias("rank"),
    )


def _build_slots_by_length(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Build a lookup table from length to its `slots` in the plan, each covering a range of ranks.

    There is at most one row per length, and the plan's size also depends only on the capacity.
    """
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            slot = length, next_rank[length], sequence_id, per_sequence, offset
            slots.append(dict(zip(_SLOT_COLUMNS, slot)))
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        sequence_id += n_sequences
    table = pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
    sorted_slots = array_sort(collect_list(struct(*_SLOT_COLUMNS[1:])))
    return (
        spark.createDataFrame(table).groupBy("length").agg(sorted_slots.alias("slots"))
    )
