"""Tests for importance resampling: weights, sampling and filtering of held-out documents."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from lullcast.llm import quality
from lullcast.llm.documents import sample_by_label, read_table
from lullcast.llm.words import split_tokens
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.samples import make_dataframe
from tests.support import assert_rows, data_folder, collect_sorted_rows


def test_splits_text_into_words_and_symbol_runs():
    result = split_tokens(pa.array(["“Größe”, 3x!!", "", "a¿b"]), with_symbols=True)
    spans = zip(result.owners, result.starts, result.lengths)
    tokens = [
        (text_index, bytes(result.content[start : start + length]).decode())
        for text_index, start, length in spans
    ]
    assert tokens == [*zip([0] * 5 + [2] * 3, "“ Größe ”, 3x !! a ¿ b".split())]


def test_filters_held_out_documents_by_quality(spark):
    data_dir = data_folder("sf0.01")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_df = quality.sample_target_examples(
        corpus_df, labels_df.filter("doc_id % 2 = 0")
    )
    holdout_df = quality.mark_quality(corpus_df, target_df).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        collect_sorted_rows(
            holdout_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.05


def test_keeps_high_quality_text_duplicated_in_a_third_of_rows(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 100) for _ in range(1600)] + [
        generate_text(rng, 100)
    ] * 1000
    low_quality_texts = [generate_text(rng, 100).upper() for _ in range(400)]
    corpus_df = documents(spark, enumerate(texts + low_quality_texts))
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, int(n < len(texts))) for n in range(0, 3000, 2)]
    )
    filtered_df = quality.mark_quality(
        corpus_df, quality.sample_target_examples(corpus_df, labels_df)
    ).filter("kept")
    assert_rows(filtered_df, "doc_id", zip(range(len(texts))))


def test_log_weight_is_log_likelihood_ratio_of_target_to_full_corpus(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 200) for _ in range(30)] + ["BUY!! " * 300] * 10

    def count_ngrams(text: str) -> np.ndarray:
        buckets = np.concatenate(
            [hashes for _, hashes in quality.hash_ngrams(pa.array([text]))]
        )
        return np.bincount(buckets, minlength=quality.NUM_BUCKETS)

    log_ratios = quality.compute_log_ratios(
        sum(map(count_ngrams, texts[:10])), sum(map(count_ngrams, texts))
    )
    corpus_df = documents(spark, enumerate(texts)).repartition(3)
    marked_df = quality.mark_quality(corpus_df, corpus_df.filter("doc_id < 10"))
    expected = [
        (n, float(count_ngrams(text) @ log_ratios), n < 30)
        for n, text in enumerate(texts)
    ]
    assert_rows(marked_df, "doc_id log_weight kept", expected)


def test_sampling_is_proportional_to_weights(spark):
    corpus_df = documents(spark, enumerate(["good", "poor"] * 20_000))
    target_df = documents(spark, enumerate(["good", "good", "good", "poor"] * 5000))
    sampled_df = quality.mark_quality(corpus_df, target_df, keep=2000).filter("kept")
    counts = collect_sorted_rows(sampled_df.groupBy("text", "log_weight").count())
    (_, good_log_weight, good_count), (_, poor_log_weight, poor_count) = counts
    assert good_count + poor_count == 2000
    assert good_count / poor_count == pytest.approx(
        math.exp(good_log_weight - poor_log_weight), rel=0.15
    )


def test_kth_largest_is_exact(spark):
    rng = random.Random(2)
    values = [rng.gauss(0, 1) for _ in range(3000)] + [0.5] * 1500 + [-1e9, 1e12]
    df = make_dataframe(spark, "x double", zip(values))
    values_desc = sorted(values, reverse=True)
    for k in (1, 2, 1200, 4000, len(values)):
        assert quality.kth_largest(df, "x", k) == values_desc[k - 1]
    assert [quality.kth_largest(df, "x", k) for k in (0, 10**9)] == [math.inf, -1e9]


def test_sample_is_bounded_and_skips_null_or_conflicting_labels(spark):
    corpus_df = documents(
        spark, [(n, f"text {n}") for n in range(500)] + [(None, "no id")]
    )
    invalid_labels = [(0, 0), (0, 1), (1, None), (None, 0)]
    valid_labels = [(2, 0)] * 2 + [(n, 1) for n in range(3, 500)]
    labels_df = make_dataframe(
        spark, "doc_id bigint, label int", invalid_labels + valid_labels
    )
    sample = collect_sorted_rows(
        sample_by_label(corpus_df, labels_df, {0: 20, 1: 20}), "label", "text"
    )
    assert sample[0] == (0, "text 2") and [label for label, _ in sample[1:]] == [1] * 20
    resampled_df = sample_by_label(
        corpus_df.repartition(3), labels_df.repartition(5), {0: 20, 1: 20}
    )
    assert collect_sorted_rows(resampled_df, "label", "text") == sample


def test_handles_edge_case_rows_and_empty_target(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "kept", "log_weight", "sampling_key"
    )
    marked_df = quality.mark_quality(df, df.limit(0))
    assert_conflicting_columns_preserved(marked_df)
    assert "Exchange" not in get_physical_plan(marked_df)
    expected = [(doc_id, 0.0, bool(text)) for doc_id, text in make_edge_case_rows()]
    assert_rows(marked_df, "doc_id log_weight kept", expected)
    duplicates_df = quality.mark_quality(df.filter("doc_id = 5"), df, keep=1)
    assert_rows(duplicates_df, "kept", [(True,), (True,)])
