"""Byte-level BPE encoding and decoding from a file of token ranks.

A segment tree over a piece's byte positions stores the merge rank of each adjacent token pair.
The root leads to the leftmost pair with the lowest rank, and a merge updates three leaves. A
piece of n bytes therefore takes O(n log n) time, versus O(n^2) with a linear scan per merge.
"""

import base64
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lullcast.llm.arrays import to_binary_array, to_bytes_and_offsets, iter_slices
from lullcast.llm.documents import temp_column_name, to_valid_utf8
from lullcast.llm.tokenizing import (
    ENCODED_SLICE_BYTES,
    ID_TYPE,
    Encode,
    CachedWordEncoder,
    broadcast_encoder,
)

# Pre-tokenization pattern expected by the published rank files. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = Mapping[bytes, int]

_NO_PAIR = (1 << 30) - 1


def read_ranks(path: str) -> Ranks:
    """Read a rank file. Each line has a Base64-encoded token and its rank, which is also its id."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single bytes")
    return ranks


def encode(documents: DataFrame, ranks: Ranks, text_col: str = "text") -> DataFrame:
    """Tokenize each row's text into an `ids` array column, without a shuffle.

    Null or empty text gives an empty array, and there are no special tokens. On rank ties, the
    leftmost pair merges first. Invalid UTF-8 is treated as U+FFFD. Duplicate rows are preserved.
    Other columns pass through, but an existing `ids` is replaced. Empty input gives empty output.
    """
    get_encoder = broadcast_encoder(
        documents.sparkSession, _make_text_encoder, dict(ranks)
    )

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, get_encoder)

    return documents.withColumn("ids", encode_texts(to_valid_utf8(text_col)))


def decode(df: DataFrame, ranks: Ranks, ids_col: str = "ids") -> DataFrame:
    """Decode token ids into a `decoded` column; null if the ids are null or any id is unknown.

    The result is binary, because a token sequence may end inside a multi-byte character.
    """
    vocab = df.sparkSession.sparkContext.broadcast(_spellings(ranks))

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_id_lists(id_lists, vocab.value)

    return df.withColumn("decoded", decode_ids(col(ids_col).cast("array<int>")))


def encode_and_decode(
    documents: DataFrame, ranks: Ranks, text_col: str = "text"
) -> DataFrame:
    """Combine `encode` and `decode` in one UDF, using one Python worker per task instead of two."""
    spark = documents.sparkSession
    struct_col = temp_column_name()
    get_encoder = broadcast_encoder(spark, _make_text_encoder, dict(ranks))
    vocab = spark.sparkContext.broadcast(_spellings(ranks))

    @arrow_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, get_encoder):
            decoded = _decode_id_lists(ids, vocab.value)
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    output_cols = {name: col(struct_col)[name] for name in ("ids", "decoded")}
    with_struct = documents.withColumn(struct_col, round_trip(to_valid_utf8(text_col)))
    return with_struct.withColumns(output_cols).drop(struct_col)


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Apply BPE merges to one match of `SPLIT_PATTERN` and return its token ids."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    first_leaf = 1 << (size - 1).bit_length()
    tree = [_NO_PAIR] * (2 * first_leaf)
    tree[first_leaf : first_leaf + size - 1] = [
        get_rank(piece[i : i + 2], _NO_PAIR) for i in range(size - 1)
    ]
    for node in range((first_leaf + size - 2) >> 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    # Linked list indexed by start offset: each token's end and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    while (min_rank := tree[1]) != _NO_PAIR:
        node = 1
        while node < first_leaf:
            node = 2 * node if tree[2 * node] == min_rank else 2 * node + 1
        start = node - first_leaf
        right_start = ends[start]
        stop = ends[start] = ends[right_start]
        prev_starts[stop] = start
        next_rank = (
            get_rank(piece[start : ends[stop]], _NO_PAIR) if stop < size else _NO_PAIR
        )
        _update_min_tree(tree, first_leaf + right_start, _NO_PAIR)
        if start:
            prev = prev_starts[start]
            _update_min_tree(
                tree, first_leaf + prev, get_rank(piece[prev:stop], _NO_PAIR)
            )
        _update_min_tree(tree, node, next_rank)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


def _update_min_tree(tree: list[int], node: int, rank: int) -> None:
    """Set a leaf and propagate the minimum upward, stopping at the first unchanged node."""
    while node and tree[node] != rank:
        tree[node] = rank
        if tree[node ^ 1] < rank:
            rank = tree[node ^ 1]
        node >>= 1


def encode_words(words: pa.Array, ranks: Ranks) -> pa.Array:
    """Return each word's token ids as binary, merging each `SPLIT_PATTERN` match independently."""
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    ids, offsets = [], [0]
    for word in words.cast(pa.large_string()).to_pylist():
        for piece in pretokenize(word):
            ids += merge_piece(piece.encode(), ranks)
        offsets.append(len(ids))
    return to_binary_array(np.array(ids, ID_TYPE), np.array(offsets))


def _make_text_encoder(ranks: Ranks) -> Encode:
    return CachedWordEncoder(partial(encode_words, ranks=ranks)).encode


def _encode_batches(
    batches: Iterator[pa.Array], get_encoder: Callable[[], Encode]
) -> Iterator[pa.Array]:
    for batch in batches:
        for texts in iter_slices(batch, ENCODED_SLICE_BYTES):
            id_bytes, offsets = to_bytes_and_offsets(get_encoder()(texts))
            yield pa.ListArray.from_arrays(
                offsets // ID_TYPE.itemsize, id_bytes.view("<i4")
            )


def _spellings(ranks: Ranks) -> pa.Array:
    """Build the id-to-bytes lookup table, with a trailing null entry for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_id_lists(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    unknown_id = len(vocab) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
    tokens = vocab.take(np.minimum(ids, unknown_id))
    offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
    )
