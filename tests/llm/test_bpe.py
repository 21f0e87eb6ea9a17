"""Test the segment-tree encoder against tiktoken, and per-word against full-text encoding."""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lullcast.llm import bpe, tokenizing
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.samples import make_dataframe
from tests.support import assert_rows

RANKS = bpe.read_ranks(tokenizing.vocabulary_path(tokenizing.RANKS_FILE))
TIKTOKEN = tiktoken.Encoding(
    "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'.1éa日🙂",
    "  ",
    " ",
    " the",
    "'s",
    "'ll",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_cached_word_encoder_matches_tiktoken(texts):
    small_cache_encoder = tokenizing.CachedWordEncoder(
        partial(bpe.encode_words, ranks=RANKS), max_bytes=100
    )
    for _ in range(2):
        encoded = small_cache_encoder.encode(pa.array(texts, pa.string())).to_pylist()
        ids = [np.frombuffer(buffer, "<u4").tolist() for buffer in encoded]
        assert ids == [TIKTOKEN.encode_ordinary(text) for text in texts]


@pytest.mark.parametrize("file", [tokenizing.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_text_encoder_matches_reference_tokenizer(file):
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, size % 20)) for size in range(4000)
    ]
    encode = tokenizing.text_encoder(
        Path(tokenizing.vocabulary_path(file)).read_text("utf-8")
    )
    actual = [ids + bytes(4) for ids in encode(pa.array(texts)).to_pylist()]
    assert actual == reference_token_ids(texts, file)


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aaaa": 4}
    assert bpe.merge_piece(b"aaa", ranks) == [3, 0]
    assert bpe.merge_piece(b"aab", ranks) == [0, 2]
    assert bpe.merge_piece(b"a" * 100_003, ranks) == [4] * 25_000 + [3, 0]


def test_edge_case_rows_round_trip(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "decoded"
    )
    decoded_df = bpe.decode(bpe.encode(df, RANKS), RANKS)
    assert_conflicting_columns_preserved(decoded_df)
    assert "Exchange" not in get_physical_plan(decoded_df)
    texts = [text or "" for _, text in make_edge_case_rows()]
    expected = [(TIKTOKEN.encode_ordinary(text), text.encode()) for text in texts]
    assert_rows(decoded_df, "ids decoded", expected)
    assert_rows(bpe.encode_and_decode(df, RANKS), "ids decoded", expected)


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("select cast(x'61ff' as string) as text")
    assert_rows(
        bpe.decode(bpe.encode(invalid_df, RANKS), RANKS),
        "decoded",
        [("a\ufffd".encode(),)],
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[RANKS[b"\xe6"]], None, [], [5, 10**6], [-1], [None]]
    decoded_df = bpe.decode(
        make_dataframe(spark, "n int, ids array<int>", enumerate(id_lists)).coalesce(1),
        RANKS,
    )
    assert_rows(
        decoded_df, "n decoded", enumerate([b"\xe6", None, b"", None, None, None])
    )
