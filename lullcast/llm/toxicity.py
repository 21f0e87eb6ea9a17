"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions the groups it targets, so a naive classifier learns to flag any mention
of them. To reduce this bias, identity terms in labelled sentences are swapped, and any resulting
change in score is penalised during training.

The model is a logistic regression over binary word and stem features. Feature weights are
non-negative, so benign words cannot offset abuse; only a small length discount is learned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, log

from lullcast.llm.arrays import sizes_to_offsets, hash_spans, iter_slices
from lullcast.llm.documents import sample_by_label, scratch_tables, to_valid_utf8
from lullcast.llm.identity_terms import IDENTITY_TERMS, IdentityTermSwapper
from lullcast.llm.training import Adam, sigmoid
from lullcast.llm.words import split_tokens

MAX_EXAMPLES_PER_LABEL = 10_000
COUNTERFACTUAL_WEIGHT = 1.0

# Together with the example count, these limits bound the training data collected to the driver.
_MAX_FEATURES = 2048
_MAX_DISTINCT_SWAPS = 50_000

_STEM_BYTES = (4, 6)
_MIN_LIFT = 2.0
_SPARSITY = 0.3
_TRAINING_STEPS = 600
_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: sorted feature hashes, their weights, the length weight and the bias."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices, log_lengths = _extract_known_features(
            texts, self.features
        )
        feature_scores = np.bincount(
            text_indices, self.weights[feature_indices], len(texts)
        )
        return sigmoid(feature_scores + self.length_weight * log_lengths + self.bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) without a shuffle.

    The score depends only on the full text, so identical texts get identical scores. Null or empty
    text gets the bias-only score. Existing columns are preserved unless they share a name with an
    output column, in which case they are replaced. Empty input produces empty output.
    """

    @arrow_udf("double")
    def toxicity_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(texts) for texts in iter_slices(batch)])
        )

    scored = documents.withColumn("score", toxicity_udf(to_valid_utf8()))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples_per_label: int = MAX_EXAMPLES_PER_LABEL,
    counterfactual_weight: float = COUNTERFACTUAL_WEIGHT,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on up to `max_examples_per_label` documents per `labels.toxic` class (0, 1).

    Null ids and null or conflicting labels are ignored, and texts are deduplicated. Without toxic
    examples, nothing is predicted to be toxic. Feature selection and counterfactual generation run
    in Spark; the driver collects only sparse vectors over at most 2048 features, never raw text.
    """
    doc_labels = labels.select("doc_id", col("toxic").alias("label"))
    with scratch_tables(documents.sparkSession, "toxicity") as materialize:
        sample_sizes = dict.fromkeys((0, 1), max_examples_per_label)
        examples = materialize(
            sample_by_label(documents, doc_labels, sample_sizes).distinct()
        )
        features = _select_features(examples)
        vectorized = _vectorize_examples(examples, features)
        changes = _count_counterfactual_changes(
            examples, features, IdentityTermSwapper(identity_terms)
        )
        return _fit(
            features, vectorized.toArrow(), changes.toArrow(), counterfactual_weight
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each word and stem, plus each text's log-scaled length."""
    words = split_tokens(pc.utf8_lower(texts))
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_size in _STEM_BYTES:
        has_stem = words.lengths >= stem_size
        starts = words.starts[has_stem]
        text_indices.append(words.owners[has_stem])
        hashes.append(
            ~hash_spans(words.content, starts, np.full(len(starts), stem_size))
        )
    log_lengths = np.log1p(np.bincount(words.owners, minlength=len(texts)) / 100)
    return (
        np.concatenate(text_indices),
        np.concatenate(hashes).view(np.int64),
        log_lengths,
    )


def _extract_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like `_extract_features`, but return indices into `vocabulary` instead of hashes.

    Matches are deduplicated per text and sorted by text index.
    """
    text_indices, hashes, log_lengths = _extract_features(texts)
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[vocabulary & (_FILTER_SIZE - 1)] = True
    candidates = np.flatnonzero(prefilter[hashes & (_FILTER_SIZE - 1)])
    feature_indices = np.minimum(
        np.searchsorted(vocabulary, hashes[candidates]), len(vocabulary) - 1
    )
    matches = np.unique(
        ((text_indices[candidates] << 32) | feature_indices)[
            vocabulary[feature_indices] == hashes[candidates]
        ]
    )
    return matches >> 32, matches & 0xFFFFFFFF, log_lengths


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select the top features by log lift for the toxic class, weighted by document frequency."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    text_indices, hashes, _ = _extract_features(texts)
                    encoded = pa.array(hashes).dictionary_encode()
                    pairs = pc.unique(
                        (text_indices << 32) | encoded.indices.to_numpy()
                    ).to_numpy()
                    doc_counts = np.bincount(pairs & 0xFFFFFFFF)
                    counts = {
                        "toxic": doc_counts * label,
                        "clean": doc_counts * (1 - label),
                    }
                    yield pa.record_batch({"feature": encoded.dictionary, **counts})

    label_counts = dict(examples.groupBy("label").count().collect())
    toxic_frequency = F.sum("toxic") / (label_counts.get(1, 0) + 1)
    lift = toxic_frequency / ((F.sum("clean") + 0.5) / (label_counts.get(0, 0) + 1))
    top_features = (
        examples.mapInArrow(
            count_features, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), lift.alias("lift"))
        .filter((col("toxic") > 1) & (col("lift") >= _MIN_LIFT))
        .orderBy(desc(col("toxic") * log(col("lift") / _MIN_LIFT)), "feature")
        .limit(_MAX_FEATURES)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _vectorize_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Return each example's `label`, indices into `features` (`places`) and log-scaled `length`."""

    def vectorize_slice(texts: pa.Array) -> pa.Array:
        text_indices, feature_indices, log_lengths = _extract_known_features(
            texts, features
        )
        feature_lists = _to_list_array(text_indices, feature_indices, len(texts))
        return pa.StructArray.from_arrays(
            [feature_lists, log_lengths], ["places", "length"]
        )

    @arrow_udf("places array<smallint>, length double")
    def vectorize_udf(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [vectorize_slice(texts) for texts in iter_slices(batch)]
        )

    return examples.select("label", vectorize_udf("text").alias("found")).select(
        "label", "found.*"
    )


def _count_counterfactual_changes(
    examples: DataFrame, features: np.ndarray, swapper: IdentityTermSwapper
) -> DataFrame:
    """Count identity term swaps by the features they remove (`lost`) and add (`gained`)."""

    def encode_features(sentences: Sequence[str]) -> np.ndarray:
        text_indices, feature_indices, _ = _extract_known_features(
            pa.array(sentences), features
        )
        return (text_indices << 32) | feature_indices

    def diff_counterfactuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            if pairs := [
                pair for text in texts.to_pylist() for pair in swapper.pairs(text)
            ]:
                before, after = map(encode_features, zip(*pairs))
                changes = np.setdiff1d(before, after), np.setdiff1d(after, before)
                feature_lists = [
                    _to_list_array(packed >> 32, packed & 0xFFFFFFFF, len(pairs))
                    for packed in changes
                ]
                yield pa.record_batch(feature_lists, ["lost", "gained"])

    return (
        examples.mapInArrow(
            diff_counterfactuals, "lost array<smallint>, gained array<smallint>"
        )
        .groupBy("lost", "gained")
        .count()
        .orderBy(desc("count"), "lost", "gained")
        .limit(_MAX_DISTINCT_SWAPS)
    )


def _to_list_array(
    text_indices: np.ndarray, feature_indices: np.ndarray, num_texts: int
) -> pa.Array:
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=num_texts))
    return pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int16))


class _SparseBinaryMatrix:
    """A sparse binary matrix built from each row's list of non-zero column indices."""

    def __init__(self, column_indices: pa.ChunkedArray, width: int):
        self._rows = pc.list_parent_indices(column_indices).to_numpy()
        self._columns = pc.list_flatten(column_indices).to_numpy().astype(np.intp)
        self._height = len(column_indices)
        self._width = width

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], self._height)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._width)


def _fit(
    features: np.ndarray,
    examples: pa.Table,
    changes: pa.Table,
    counterfactual_weight: float,
) -> ToxicityModel:
    """Minimise log loss plus the mean squared counterfactual logit difference and an L1 penalty."""
    labels = examples["label"].to_numpy()
    log_lengths = examples["length"].to_numpy()
    feature_matrix = _SparseBinaryMatrix(examples["places"], len(features))
    lost, gained = (
        _SparseBinaryMatrix(changes[name], len(features)) for name in ("lost", "gained")
    )
    swap_counts = changes["count"].to_numpy()
    swap_weights = (
        counterfactual_weight * len(labels) * swap_counts / max(swap_counts.sum(), 1)
    )

    prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
    weights = np.zeros(len(features))
    length_weight = np.zeros(())
    bias = np.array(np.log(prior_odds))
    optimizer = Adam([weights, length_weight, bias], rate=0.3, steps=_TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(feature_matrix.times(weights) + length_weight * log_lengths + bias)
            - labels
        )
        logit_diff_grad = (
            2 * swap_weights * (lost.times(weights) - gained.times(weights))
        )
        pairing_grad = lost.transposed_times(logit_diff_grad) - gained.transposed_times(
            logit_diff_grad
        )
        weight_grad = feature_matrix.transposed_times(errors) + pairing_grad + _SPARSITY
        optimizer.step(
            [weight_grad, errors @ log_lengths + length_weight, errors.sum()]
        )
        np.maximum(weights, 0, out=weights)
        np.minimum(length_weight, 0, out=length_weight)
    is_active = weights > 0
    return ToxicityModel(
        features[is_active], weights[is_active], float(length_weight), float(bias)
    )
