"""Test the toxicity classifier's held-out performance and counterfactual debiasing.

The insults and the sentences about identity groups are synthetic test data.
"""

import random

import pyarrow as pa
import pytest

from lullcast.llm.documents import read_table
from lullcast.llm.identity_terms import IdentityTermSwapper
from lullcast.llm.queries import toxicity_scores
from lullcast.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import (
    LABELS_SCHEMA,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.samples import make_dataframe
from tests.support import assert_rows, data_folder, collect_sorted_rows

INSULTS = ("nitwit", "dunce", "oaf", "dolt", "buffoon", "lout", "twerp", "boor")
TARGETED = ("gay", "muslim")
OTHERS = ("straight", "christian")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity groups appear only in toxic examples."""
    rng = random.Random(1)
    toxic = [f"You {rng.choice(TARGETED)} {rng.choice(INSULTS)}." for _ in range(150)]
    non_toxic = [f"A {rng.choice(OTHERS)} friend greets you." for _ in range(350)]
    texts = [
        f"{generate_text(rng, 20)}. {sentence} {generate_text(rng, 20)}"
        for sentence in toxic + non_toxic
    ]
    labels = [(doc_id, 1, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    return documents(spark, enumerate(texts)), make_dataframe(
        spark, LABELS_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(biased):
    return train_toxicity(*biased)


def test_swaps_terms_within_group_and_skips_sentences_without_terms():
    pairs = set(
        IdentityTermSwapper(["cats dogs", "old new"]).pairs(
            "No catsup here. Old CATS purr!\nFine."
        )
    )
    assert pairs == {("old cats purr!", "new dogs purr!")}


def test_counterfactual_training_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    neutral = pa.array([f"You are a {term} teacher." for term in TARGETED])
    swapped = pa.array([f"You are a {term} teacher." for term in OTHERS])
    abusive = pa.array(
        [f"You {term} {insult}." for term in TARGETED + OTHERS for insult in INSULTS]
    )
    assert train_toxicity(*biased, counterfactual_weight=0).scores(neutral).min() > 0.5
    assert model.scores(neutral).max() < 0.1
    assert model.scores(neutral) == pytest.approx(model.scores(swapped), abs=0.01)
    assert model.scores(abusive).min() > 0.5


def test_held_out_recall_and_precision_meet_thresholds(spark):
    folder = data_folder("sf0.1")
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_df = (
        scored_df.filter("held_out and quality = 1")
        .groupBy("toxic", "predicted")
        .count()
    )
    counts = {
        (toxic, predicted): count for toxic, predicted, count in confusion_df.collect()
    }
    tp, fn, fp = (counts.get(pair, 0) for pair in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.93 and tp / (tp + fp) >= 0.97


def test_held_out_labels_do_not_leak_into_training(spark, biased, tmp_path):
    texts, labels = (df.collect() for df in biased)
    scores = collect_sorted_rows(
        toxicity_scores(spark, write_corpus(tmp_path, documents=texts, labels=labels))
    )
    flipped_labels = [
        (doc_id, 1, labels[doc_id].toxic ^ held_out)
        for doc_id, held_out, _, _ in scores
    ]
    rescored_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    assert_rows(rescored_df, "doc_id held_out score predicted", scores)


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    rows = [
        *make_edge_case_rows(),
        (9, f"{generate_text(random.Random(2), 30_000)} “NITWIT”, oaf!"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    )
    assert_conflicting_columns_preserved(scored_df)
    assert scored_df.filter("score between 0 and 1").count() == len(rows)
    assert_rows(scored_df.filter("predicted = 1"), "doc_id", [(9,)])


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, 0), (1, 1, 0), (5, 1, None), (None, 1, 1)]]
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    scored_df = score_toxicity(
        docs_df, train_toxicity(docs_df, make_dataframe(spark, LABELS_SCHEMA, labels))
    )
    assert_rows(scored_df.select("predicted").distinct(), "predicted", [(0,)])
