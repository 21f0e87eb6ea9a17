"""Tests for boilerplate line removal by distinct site count, which is exact at the threshold."""

from lullcast.llm.documents import scratch_tables
from lullcast.llm.line_dedup import (
    explode_and_hash_lines,
    remove_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
)
from tests.support import assert_rows, collect_sorted_rows


def test_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (1, "own\n menu\r\n\nbody", "a"),
        (1, "own\n menu\r\n\nbody", "a"),
        (2, "own\nown\ntwo sites\n", "a"),
        (3, "menu\n\ntwo sites\nmenu", "b"),
        (None, "menu", "c"),
        (4, "Menu\ntwo sites\n\nmenu", None),
        (5, "two sites", ""),
        (6, None, "d"),
        (7, "", "e"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows), "removed_lines")
    cleaned_df = remove_boilerplate_lines(input_df, min_sites=3)
    assert_conflicting_columns_preserved(cleaned_df)
    assert_rows(
        cleaned_df,
        "doc_id text removed_lines",
        [
            *[(1, "own\n\nbody", 1)] * 2,
            (2, "own\nown\ntwo sites\n", 0),
            (3, "\ntwo sites", 2),
            (None, "", 1),
            (4, "Menu\ntwo sites\n", 1),
            (5, "two sites", 0),
            (6, None, 0),
            (7, "", 0),
        ],
    )


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [5, *range(380, 421), 2000]
    rows = [
        (
            site,
            "\n".join(f"on {count} sites" for count in site_counts if site < count),
            f"s{site}",
        )
        for site in range(2000)
    ]
    corpus_df = documents(spark, rows).repartition(3)
    cleaned_df = remove_boilerplate_lines(
        corpus_df, min_sites=400, sketch_bits=6
    ).filter("doc_id = 0")
    assert cleaned_df.first().text.split("\n") == [
        f"on {n} sites" for n in site_counts if n < 400
    ]
    with scratch_tables(spark, "lines") as store:
        boilerplate_df = find_boilerplate_lines(
            explode_and_hash_lines(corpus_df, "source"), store, 400, 6
        )
        actual = collect_sorted_rows(boilerplate_df, "exact", "sites")
    assert [sites for exact, sites in actual if exact] == list(range(400, 421))
    assert sum(not exact for exact, _ in actual) == 1


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    rows = [(1, "\nfooter\n".join(unique_lines), "a"), (2, "footer", "b")]
    cleaned_df = remove_boilerplate_lines(documents(spark, rows), min_sites=2)
    assert_rows(
        cleaned_df, "text removed_lines", [("\n".join(unique_lines), 49_999), ("", 1)]
    )
