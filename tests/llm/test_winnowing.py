"""Test winnowing against a reference implementation and verify its matching guarantees."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from lullcast.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingConfig,
    add_fingerprints,
    format_fingerprint,
    jaccard_similarity,
    window_minima,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.samples import make_dataframe
from tests.support import assert_rows


def gram_hash(tokens: list[str], k: int) -> int:
    """Hash a k-gram directly from its tokens to expose any errors in the rolling hash."""
    hash_value = 0
    for position, token in enumerate(tokens):
        shifted_hash = xxhash.xxh64_intdigest(token.encode(), seed=42) << (
            k - 1 - position
        )
        hash_value ^= shifted_hash % 2**64 | shifted_hash >> 64
    return hash_value - 2**64 * (hash_value >= 2**63)


def winnow(tokens: list[str], k: int, window: int) -> list[tuple[int, int]]:
    starts = range(max(len(tokens) - k + 1, bool(tokens)))
    hashes = [gram_hash(tokens[start : start + k], k) for start in starts]
    num_windows = max(len(starts) - window + 1, bool(tokens))
    windows = (starts[i : i + window] for i in range(num_windows))
    selected_positions = {
        min(positions, key=lambda i: (hashes[i], -i)) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize(("k", "window"), [(3, 8), (1, 1), (5, 4), (2, 11)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rng = random.Random(k)
    texts = [generate_text(rng, num_words) for num_words in [*range(30), 3000]]
    texts += [
        " ".join(rng.choices("ab", k=60)),
        "same " * 40,
        "Mixed\tCASE\n and  blanks",
    ]
    result_df = add_fingerprints(
        documents(spark, enumerate(texts)), settings=WinnowingConfig(k, window)
    )
    for row in result_df.collect():
        assert row.fingerprint == winnow(row.text.lower().split(), k, window)


def test_supports_character_level_tokens(spark):
    docs_df = documents(
        spark, [(1, "A do run run run, a do run run"), (2, "漢字と かな")]
    )
    for row in add_fingerprints(
        docs_df, settings=WinnowingConfig(5, 4, CHARACTER_PATTERN)
    ).collect():
        assert row.fingerprint == winnow([*row.text.lower().replace(" ", "")], 5, 4)
    default_fingerprint = (
        add_fingerprints(docs_df.filter("doc_id = 2")).first().fingerprint
    )
    assert default_fingerprint == winnow([*"漢字とかな"], 3, 8)


def test_window_minima_break_ties_by_rightmost_position(spark):
    hashes = [77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98]
    df = make_dataframe(spark, "hashes array<bigint>", [(hashes,)])
    (minima,) = df.select(window_minima(col("hashes"), 4)).first()
    assert minima == [(17, 3), (17, 6), (8, 8), (39, 11), (17, 15)]


def test_shared_token_sequence_is_detected_at_any_offset(spark):
    rng, config = random.Random(1), WinnowingConfig()
    shared_tokens = [f"shared{n}" for n in range(config.window + config.k - 1)]
    rows = [
        (
            offset,
            f"{generate_text(rng, offset)} {' '.join(shared_tokens)} {generate_text(rng, 20)}",
        )
        for offset in range(40)
    ]
    aligned_fingerprints = [
        {(gram.hash, gram.position - row.doc_id) for gram in row.fingerprint}
        for row in add_fingerprints(documents(spark, rows)).collect()
    ]
    assert set.intersection(*aligned_fingerprints)


def test_jaccard_similarity_reflects_text_overlap(spark):
    rng = random.Random(2)
    first, second, third = (generate_text(rng, 1000) for _ in range(3))
    pairs = [(first, first.upper()), (first, second), (None, " "), (first, "")]
    pairs_df = make_dataframe(
        spark, "a string, b string", [*pairs, (f"{first} {second}", f"{first} {third}")]
    )
    similarity = jaccard_similarity(
        *(WinnowingConfig().fingerprint(col(column)) for column in "ab")
    )
    actual = [value for (value,) in pairs_df.select(similarity).collect()]
    assert actual == [
        1,
        pytest.approx(0, abs=0.02),
        1,
        0,
        pytest.approx(1 / 3, abs=0.05),
    ]


def test_fingerprints_edge_cases_without_shuffle_or_python_udf(spark):
    docs_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "fingerprint"
    )
    result_df = add_fingerprints(docs_df)
    assert_conflicting_columns_preserved(result_df)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    formatted_df = result_df.select(
        "doc_id", format_fingerprint(col("fingerprint")).alias("text")
    )
    assert_rows(formatted_df.filter("text = ''"), "doc_id", [(1,), (2,), (3,)])
    assert formatted_df.filter("doc_id = 5").distinct().count() == 1
    assert result_df.filter("doc_id = 7").first().fingerprint[-1].position > 29_980
    assert add_fingerprints(docs_df.limit(0)).isEmpty()
