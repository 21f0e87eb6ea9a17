"""Test that sequence packing preserves all tokens, respects capacity and uses few sequences."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lullcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from lullcast.llm.packing_plan import pack_best_fit_decreasing, plan_sequences
from lullcast.llm.tokenizing import TOKENIZER_FILE, vocabulary_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)
from tests.samples import make_dataframe
from tests.support import assert_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def sequence_lengths(packed_df) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in plan_sequences(counts, 40).items():
        assert sum(pattern) <= 40 and repeats > 0
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(counts)


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        bin_loads = [
            *(Counter(bin_loads) - Counter([best_load])).elements(),
            best_load + length,
        ]
    assert sorted(
        map(sum, pack_best_fit_decreasing(Counter(lengths), 30).elements())
    ) == sorted(bin_loads)


def test_complementary_lengths_use_fewer_sequences_than_best_fit():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert plan_sequences(counts, 100) == {(51, 26, 23): 6, (27, 27, 23, 23): 3}
    assert pack_best_fit_decreasing(counts, 100).total() == 11


def test_skewed_lengths_pack_near_lower_bound_regardless_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(4, 0.9)) + 1, 256) for _ in range(6000)] + [
        70
    ] * 3000
    pieces_df = make_dataframe(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    packed_df = pack_pieces(pieces_df, 256)
    packed_lengths = sequence_lengths(packed_df)
    assert max(packed_lengths) == 256 and sum(packed_lengths) == sum(lengths)
    assert (
        len(packed_lengths)
        <= 1.002 * sum(lengths) / 256
        < pack_best_fit_decreasing(Counter(lengths), 256).total()
    )
    assert collect_sorted_rows(
        pack_pieces(pieces_df.repartition(7), 256)
    ) == collect_sorted_rows(packed_df)


def test_edge_case_rows_split_remainder_first_and_pack_losslessly(spark):
    expected = []
    for (doc_id, _), ids in zip(
        make_edge_case_rows(),
        reference_token_ids(text for _, text in make_edge_case_rows()),
    ):
        num_tokens = len(ids) // 4
        for piece, stop in enumerate(
            range((num_tokens - 1) % 12 + 1, num_tokens + 1, 12)
        ):
            start = max(stop - 12, 0)
            expected.append(
                (doc_id, piece, start, stop - start, ids[4 * start : 4 * stop])
            )
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "length"
    )
    pieces_df = split_into_pieces(df, vocabulary_path(TOKENIZER_FILE), capacity=12)
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), capacity=12)
    assert_conflicting_columns_preserved(packed_df)
    assert_rows(packed_df, "doc_id piece start length ids", expected)
    assert max(sequence_lengths(packed_df)) == 12

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="lengths"):
        pack_pieces(make_dataframe(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=8)
