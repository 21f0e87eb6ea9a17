"""Test that every pipeline stage takes effect. The low-quality and toxic texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows

FOOTER = "Brought to you by the same footer."


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a test corpus; return its directory and the 60 clean texts expected as sole output."""
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(60)]
    texts_by_label = {
        (1, 0): [
            f"{text}\n{FOOTER}" if n < 30 else text
            for n, text in enumerate(clean_texts)
        ],
        (0, 0): [
            generate_text(rng, 150).upper().replace(" ", "!! ") for _ in range(30)
        ],
        (1, 1): [
            f"{generate_text(rng, 75)} nitwit {generate_text(rng, 75)} dunce"
            for _ in range(30)
        ],
        (None, None): [
            clean_texts[0],
            clean_texts[40],
            f"{clean_texts[41]} ta",
            f"{FOOTER}\n" * 20,
        ],
    }
    rows = list(
        enumerate(
            (text, label) for label, texts in texts_by_label.items() for text in texts
        )
    )
    tables = {
        "documents": [
            (n, text, f"site {n % 15}", "xx", len(text)) for n, (text, _) in rows
        ],
        "labels": [(n, *label) for n, (_, label) in rows if n % 2],
    }
    return write_corpus(tmp_path_factory.mktemp("planted"), **tables), clean_texts


def test_packs_only_clean_texts_without_duplicates(spark, planted):
    data_dir, clean_texts = planted
    assert_rows(
        corpus_pipeline.run(spark, data_dir),
        "doc_id ids",
        enumerate(reference_token_ids(clean_texts)),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns_for_edge_case_rows(spark, planted, name, stage):
    output_columns = (
        "kept",
        "score",
        "predicted",
        "log_weight",
        "removed_lines",
        "component_id",
    )
    input_df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), *output_columns
    )
    result_df = stage(spark, input_df, planted[0])
    assert result_df.dtypes == input_df.dtypes, name
    assert_conflicting_columns_preserved(result_df)
    assert_rows(
        result_df.select(*output_columns).distinct(),
        " ".join(output_columns),
        [("mine",) * len(output_columns)],
    )


def test_strip_boilerplate_updates_n_chars_and_drops_only_newly_blank_documents(spark):
    rows = [(n, f"é{n}\n{FOOTER}", f"site {n}", None, 99) for n in range(10)]
    rows += [(10, f"{FOOTER}\n "), (11, None, None, None, 7), (12, "")]
    assert_rows(
        corpus_pipeline.strip_boilerplate(spark, documents(spark, rows), "unused"),
        "doc_id text n_chars",
        [(n, f"é{n}", 2) for n in range(10)] + [(11, None, 7), (12, "", None)],
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert not corpus_pipeline.run(spark, write_corpus(tmp_path)).collect()
