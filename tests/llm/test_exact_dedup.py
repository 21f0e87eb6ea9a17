"""Tests for exact deduplication: texts share a content id if and only if they are identical."""

import itertools
import random
from collections import Counter

import pytest

from lullcast.llm.documents import scratch_tables
from lullcast.llm.exact_dedup import compute_content_ids, mark_exact_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import assert_rows, collect_sorted_rows


@pytest.mark.parametrize("block_bytes", [1, 3])
def test_distinct_short_texts_get_distinct_content_ids(spark, block_bytes):
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("a\0é", repeat=n)
    ]
    rows = list(enumerate(texts + texts[::3]))
    max_ids = {text: doc_id for doc_id, text in rows}
    group_sizes = Counter(text for _, text in rows)
    assert_rows(
        mark_exact_duplicates(documents(spark, rows), block_bytes),
        "doc_id keep_id group_size kept",
        [
            (doc_id, max_ids[text], group_sizes[text], doc_id == max_ids[text])
            for doc_id, text in rows
        ],
    )


def test_content_ids_are_independent_of_row_order_and_duplicate_count(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 8) for _ in range(50)]
    skewed_df = documents(spark, enumerate(texts + texts[:1] * 3000)).repartition(5)
    with scratch_tables(spark, "names") as store:
        baseline_ids, skewed_ids = (
            collect_sorted_rows(
                compute_content_ids(df, store, 16), "key.doc_id", "identity.*"
            )
            for df in (documents(spark, enumerate(texts)), skewed_df)
        )
    assert skewed_ids[:50] == baseline_ids
    assert {row[1:] for row in skewed_ids[50:]} == {baseline_ids[0][1:]}


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [(1, None), (2, ""), (3, "x"), (3, "x"), (3, "X"), (None, "x"), (None, "x ")]
    marked_df = mark_exact_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "keep_id")
    )
    assert_conflicting_columns_preserved(marked_df)
    assert_rows(
        marked_df,
        "doc_id text keep_id group_size kept",
        [
            (1, None, 2, 2, False),
            (2, "", 2, 2, True),
            *[(3, "x", 3, 3, True)] * 2,
            (3, "X", 3, 1, True),
            (None, "x", 3, 3, False),
            (None, "x ", None, 1, True),
        ],
    )
