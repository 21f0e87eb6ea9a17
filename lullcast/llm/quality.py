"""Select documents that resemble a target sample using importance resampling (Xie et al., 2023).

Two hashed bag-of-n-grams models are fitted, one to the target and one to the full raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k gives a weighted sample of k documents without replacement.

The features are token unigrams, token bigrams and token-shape bigrams. Shape features capture
all-caps and repeated words even when the words are too rare to have statistics of their own.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exp,
    least,
    lit,
    log,
    shiftrightunsigned,
    when,
    width_bucket,
    xxhash64,
)

from lullcast.llm.arrays import splitmix64_mix, iter_slices
from lullcast.llm.documents import (
    sample_by_label,
    scratch_tables,
    to_valid_utf8,
    text_or_empty,
)
from lullcast.llm.words import Tokens, split_tokens

MAX_TARGET_EXAMPLES = 20_000
NUM_BUCKETS = 1 << 14
# Additive smoothing for each bucket of both models, so low-count buckets have a ratio near 1.
SMOOTHING = 500.0

_SELECTION_BINS = 4096
_NUM_TOKEN_SHAPES = 16


def mark_quality(
    documents: DataFrame, target: DataFrame, keep: int | None = None, seed: int = 0
) -> DataFrame:
    """Add `log_weight`, `sampling_key` (log weight plus Gumbel noise) and a `kept` flag.

    `kept` is true for the top `keep` rows by sampling key. `target` holds one positive example per
    row in its `text` column. `keep` defaults to the number of target-like documents in the corpus,
    estimated as the sum of the weights, each capped at 1.

    Null and empty texts get a log weight of 0 and a null key, and are never kept. An empty target
    makes all weights 1. The noise is a hash of `seed`, ID and text, so it is deterministic across
    task retries. Duplicate rows tie and are kept together, even if that exceeds `keep`. Other
    columns are preserved unless an output column of the same name overwrites them. Empty input
    yields empty output. The texts are scanned three times and never shuffled.
    """
    log_ratios = compute_log_ratios(
        count_ngrams_by_bucket(target), count_ngrams_by_bucket(documents)
    )
    sampling_key = when(text_or_empty() != "", col("log_weight") + _gumbel_noise(seed))
    weighted = documents.withColumn("log_weight", log_weight(log_ratios))
    weighted = weighted.withColumn("sampling_key", sampling_key)
    with scratch_tables(documents.sparkSession, "importance") as write_scratch:
        scores = write_scratch(weighted.select("log_weight", "sampling_key")).dropna()
        if keep is None:
            expected_count = scores.agg(
                F.sum(exp(least("log_weight", lit(0.0))))
            ).first()[0]
            keep = round(expected_count or 0)
        threshold = kth_largest(scores, "sampling_key", keep)
    is_selected = coalesce(col("sampling_key") >= threshold, lit(False))
    return weighted.withColumn("kept", is_selected)


def sample_target_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_TARGET_EXAMPLES
) -> DataFrame:
    """Sample the texts of up to `max_examples` documents whose only `labels.quality` value is 1.

    Duplicates are counted, as in the raw corpus, so duplication does not lower a text's weight.
    """
    quality_labels = labels.select("doc_id", col("quality").alias("label"))
    return sample_by_label(documents, quality_labels, {1: max_examples}).select("text")


def count_ngrams_by_bucket(documents: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task emits only its partial counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                for _, buckets in hash_ngrams(texts):
                    counts += np.bincount(buckets, minlength=NUM_BUCKETS)
        if counts.any():
            yield pa.record_batch({"bucket": np.arange(NUM_BUCKETS), "count": counts})

    texts = documents.select(to_valid_utf8().alias("text"))
    totals = (
        texts.mapInArrow(count_partition, "bucket bigint, count bigint")
        .groupBy("bucket")
        .sum("count")
    )
    counts_by_bucket = dict(totals.collect())
    return np.array([counts_by_bucket.get(bucket, 0) for bucket in range(NUM_BUCKETS)])


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw corpus probability for each bucket.

    The larger set of counts is scaled down to the smaller, so smoothing affects both equally.
    """
    common_total = min(target_counts.sum(), raw_counts.sum())
    smoothed_target, smoothed_raw = (
        counts * (common_total / max(counts.sum(), 1)) + SMOOTHING
        for counts in (target_counts, raw_counts)
    )
    return np.log(smoothed_target / smoothed_raw)


def log_weight(log_ratios: np.ndarray) -> Column:
    """Return the sum of `log_ratios` over all n-grams in the `text` column."""

    def sum_log_ratios(texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(text_indices, log_ratios[buckets], len(texts))
            for text_indices, buckets in hash_ngrams(texts)
        )

    @arrow_udf("double")
    def log_weight_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([sum_log_ratios(texts) for texts in iter_slices(batch)]),
            pa.float64(),
        )

    return log_weight_udf(to_valid_utf8())


def hash_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text indices, hash buckets) for unigrams, bigrams and token-shape bigrams."""
    tokens = split_tokens(texts, with_symbols=True)
    hashes = tokens.hashes()
    shapes = _encode_token_shapes(tokens, hashes)
    same_text = tokens.owners[1:] == tokens.owners[:-1]
    bigram_text_indices = tokens.owners[1:][same_text]
    shape_buckets = _bucket(
        splitmix64_mix(np.arange(1, _NUM_TOKEN_SHAPES**2 + 1, dtype=np.uint64))
    )
    return [
        (tokens.owners, _bucket(hashes)),
        (
            bigram_text_indices,
            _bucket((hashes[:-1] >> 16) + (hashes[1:] >> 32))[same_text],
        ),
        (
            bigram_text_indices,
            shape_buckets[(shapes[:-1] * _NUM_TOKEN_SHAPES + shapes[1:])[same_text]],
        ),
    ]


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value, or the minimum if there are fewer than k values.

    Return infinity if k <= 0 or there are no values. Each pass builds a 4096-bin histogram and
    narrows the search to one bin, which avoids sorting the data.
    """
    value = col(column)
    aggregates = (
        count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    candidate = df.agg(*aggregates).first()
    k = min(k, candidate.size)
    if k <= 0:
        return float("inf")
    while candidate.low < candidate.high and k < candidate.size:
        bin_id = width_bucket(
            value, lit(candidate.low), lit(candidate.high), _SELECTION_BINS
        )
        bins = (
            df.filter(value.between(candidate.low, candidate.high))
            .groupBy(bin_id)
            .agg(*aggregates)
            .collect()
        )
        for candidate in sorted(bins, key=lambda row: -row.low):
            if k <= candidate.size:
                break
            k -= candidate.size
    return candidate.low


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NUM_BUCKETS - 1)).view(np.int64)


def _encode_token_shapes(tokens: Tokens, hashes: np.ndarray) -> np.ndarray:
    """Encode four flags per token: word, starts uppercase, ends uppercase, repeats a recent word."""
    first_byte = tokens.content[tokens.starts]
    last_byte = tokens.content[tokens.starts + tokens.lengths - 1]
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        same_text = tokens.owners[lag:] == tokens.owners[:-lag]
        is_repeat[lag:] |= same_text & (hashes[lag:] == hashes[:-lag])
    flags = (
        tokens.is_word,
        first_byte - ord("A") < 26,
        last_byte - ord("A") < 26,
        is_repeat & tokens.is_word,
    )
    return sum(flag.view(np.uint8) << shift for shift, flag in enumerate(flags))


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 12)
    return -log(-log((bits + 0.5) / 2.0**52))
