"""Test near-duplicate groups against brute force, and sketches against exact Jaccard similarity."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lullcast.llm import near_dedup, odd_sketches
from lullcast.llm.documents import scratch_tables
from lullcast.llm.group_links import linked_components
from lullcast.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.samples import make_dataframe
from tests.support import assert_rows, collect_sorted_rows


def shingles(text: str) -> set[tuple]:
    words = re.findall(rb"\S+", text.encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


@settings(deadline=None)
@given(st.lists(st.text("aAbÄä\0\x1c\xa0 \t\n\v", max_size=40), min_size=2, max_size=5))
def test_hashed_shingles_preserve_intersection_sizes(texts):
    hash_sets = [
        set(hashes) for hashes in odd_sketches.compute_shingle_sets(pa.array(texts), 5)
    ]
    for i, j in itertools.product(range(len(texts)), repeat=2):
        expected = shingles(texts[i]) & shingles(texts[j])
        assert len(hash_sets[i] & hash_sets[j]) == len(expected)


@pytest.mark.parametrize(
    ("union", "percent"), [(20, 85), (20, 80), (1000, 85), (1000, 98)]
)
def test_pairs_at_threshold_pass_lsh_and_sketch_filters(union, percent):
    elements = np.random.default_rng(union).integers(0, 2**64, (1500, union), np.uint64)
    num_unshared = union * (100 - percent) // 100
    left, right = (
        odd_sketches.compute_minhash_samples(list(side))
        for side in (
            elements[:, num_unshared // 2 :],
            elements[:, : union - (num_unshared + 1) // 2],
        )
    )
    banding = odd_sketches.Banding.for_similarity(percent / 100)
    assert (banding.buckets(left) == banding.buckets(right)).any(axis=1).all()
    distances = odd_sketches.hamming_distance(
        *map(odd_sketches.odd_sketches, (left, right))
    )
    estimates = odd_sketches.estimate_jaccard_similarity(distances)
    cutoff = odd_sketches.similarity_estimate_cutoff(percent / 100)
    assert estimates.mean() == pytest.approx(percent / 100, abs=0.003)
    assert estimates.min() > cutoff and estimates.mean() - 5 * estimates.std() > cutoff


@pytest.mark.parametrize(("percent", "tile_rows"), [(85, 256), (80, 6)])
def test_groups_match_all_pairs_comparison(spark, percent, tile_rows):
    rng = random.Random(percent)
    template = generate_text(rng, 200)
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], rng.choice([2, 3, 3, 4, 5])))
    texts = chain + [
        apply_random_edits(rng, template, rng.randrange(7)) for _ in range(120)
    ]
    texts += [
        f"{template} {generate_text(rng, num_words)}" for num_words in (30, 40, 50, 300)
    ]
    unique_words = [f"w{i}" for i in range(104)]
    texts += map(
        " ".join,
        [unique_words, unique_words[: percent + 4], unique_words[101 - percent :]],
    )
    rng.shuffle(texts)

    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    groups = brute_force.components(range(len(shingle_sets)), edges)
    assert_rows(
        mark_near_duplicates(
            documents(spark, enumerate(texts)), percent, tile_rows=tile_rows
        ),
        "doc_id n_shingles component_id kept",
        [
            (n, len(shingle_sets[n]), min(group), n == min(group))
            for group in groups
            for n in group
        ],
    )


def test_skips_pairwise_comparison_for_texts_sharing_only_a_passage(spark, monkeypatch):
    rng, candidate_counts = random.Random(4), []
    passage = generate_text(rng, 200)
    texts = [passage + "".join(f" own{n}-{i}" for i in range(30)) for n in range(2000)]

    def spy_linked_components(members, *args, **kwargs):
        candidate_counts.append(members.count())
        return linked_components(members, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "linked_components", spy_linked_components)
    assert (
        mark_near_duplicates(documents(spark, enumerate(texts)))
        .filter("not kept")
        .isEmpty()
    )
    marked_df = mark_near_duplicates(
        documents(spark, enumerate([*texts, f"{texts[7]} more"])), 90
    )
    assert_rows(marked_df.filter("not kept"), "doc_id component_id", [(2000, 7)])
    assert candidate_counts == [0, 2]


def test_finds_isolated_edges_in_multi_tile_group(spark):
    values = [0] * 150 + [1, *range(10, 400, 10), 201, 391]
    member_rows = [(7, node, 0.1) for node in range(len(values))]
    members_df = make_dataframe(
        spark, "group bigint, node bigint, load double", member_rows
    )
    features_df = make_dataframe(spark, "node bigint, value bigint", enumerate(values))

    def make_pair_predicate(batch):
        node_values = batch["value"].to_numpy()
        return lambda left, right: abs(node_values[left] - node_values[right]) <= 1

    with scratch_tables(spark, "links") as store:
        node_labels = collect_sorted_rows(
            linked_components(members_df, features_df, make_pair_predicate, store)
        )
    groups = {
        tuple(values[n] for n, other in node_labels if other == label)
        for _, label in node_labels
    }
    assert groups == {(0,) * 150 + (1,), (200, 201), (390, 391)}


def test_handles_edge_case_rows(spark):
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "kept", "component_id"
    )
    marked_df = mark_near_duplicates(df)
    assert_conflicting_columns_preserved(marked_df)
    assert_rows(
        marked_df.filter("doc_id is null or doc_id between 1 and 8"),
        "doc_id component_id kept",
        [
            *((doc_id, doc_id, True) for doc_id in (1, 2, 3, 4, 5, 5, 6, 6, 7, None)),
            (None, 4, False),
            (8, 7, False),
        ],
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text(random.Random(3), 300)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} more"),
        (9, text),
        (None, text),
        (1, ""),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert_rows(deduplicated_df, "doc_id kept", [(1, "mine"), (2, "mine"), (5, "mine")])
