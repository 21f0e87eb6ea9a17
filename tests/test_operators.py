"""Test generic operators against brute force on random data with ties, nulls and hot keys."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor

from lullcast.functions.clock import HOUR
from lullcast.operators.components import connected_components
from lullcast.operators.flows import allocate_max_flow
from lullcast.operators.hops import find_nearest_sources
from lullcast.operators.intervals import overlap_join
from lullcast.operators.isotonic import isotonic_fit
from lullcast.operators.neighbours import GridPyramid, knn_join
from lullcast.operators.percentiles import compute_exact_percentiles
from lullcast.operators.prefix import max_before, sum_before
from lullcast.operators.repeats import split_duplicate_candidates
from lullcast.operators.runs import find_runs
from lullcast.operators.subtotals import rollup_subtotals
from lullcast.operators.versions import get_max_per_key
from tests import brute_force
from tests.samples import at, make_dataframe
from tests.support import assert_rows, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(7)


def test_max_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, 9.0),
        ("a", 2, None),
        ("b", 1, None),
        ("b", 1, -3.0),
        (None, None, 1.0),
    ]
    result = get_max_per_key(
        make_dataframe(spark, "k string, v int, x double", rows), ["k"], ["v", "x"]
    )
    assert_rows(result, "k v x", [("a", 2, None), ("b", 1, -3.0), (None, None, 1.0)])


def test_running_aggregates_span_block_boundaries(spark, rng):
    rows = [
        (key, position, rng.choice([None, rng.randrange(-9, 99)]))
        for key in ("a", None)
        for position in rng.sample(range(-200, 200), 60)
    ]
    df = make_dataframe(spark, "key string, place int, value int", rows)
    for prefix_scan, output_col in ((sum_before, "total"), (max_before, "peak")):
        block = floor(col("place") / 9)
        df = prefix_scan(df, col("value"), output_col, ["key"], block, ["place"])

    def build_expected_row(key, position, _):
        preceding_values = [
            v for k, p, v in rows if k == key and p < position and v is not None
        ]
        return key, position, sum(preceding_values), max(preceding_values, default=None)

    assert_rows(df, "key place total peak", itertools.starmap(build_expected_row, rows))


@pytest.mark.parametrize("block_hours", [1, 5, 1000])
def test_runs_are_independent_of_block_size(spark, rng, block_hours):
    rows, expected = [], []
    for key in "ab":
        hour, state = 0, None
        for _ in range(300):
            step = rng.choice([1] * 9 + [2, 3])
            previous_state = state
            hour += step
            state = rng.choice([state] * 8 + [None, 1, 2])
            rows.append((key, at(hour), state, float(hour)))
            if state is not None and (state != previous_state or step > 2):
                expected.append((key, state, []))
            if state is not None:
                expected[-1][2].append(float(hour))
    series = make_dataframe(
        spark, "key string, time timestamp, label int, x double", rows
    )
    runs = find_runs(
        series,
        ["key"],
        "time",
        series.label,
        series.x,
        lambda gap: gap <= 2 * HOUR,
        block_hours * HOUR,
    )
    assert_rows(
        runs,
        "key state first_time last_time readings mean_value min_value",
        [
            (k, s, at(x[0]), at(x[-1]), len(x), sum(x) / len(x), x[0])
            for k, s, x in expected
        ],
    )


def test_overlap_join_returns_each_pair_once(spark, rng):
    def make_intervals():
        starts = (rng.randrange(0, 400, 12) for _ in range(30))
        return [
            (rng.choice("ab"), at(s), at(s + rng.randrange(12, 200, 12)))
            for s in starts
        ]

    left, right = make_intervals(), make_intervals()
    pairs = overlap_join(
        make_dataframe(spark, "key string, a timestamp, b timestamp", left),
        make_dataframe(spark, "key string, c timestamp, d timestamp", right),
        ["key"],
        ("a", "b"),
        ("c", "d"),
    )
    expected = [
        (key, a, b, c, d)
        for key, a, b in left
        for k, c, d in right
        if k == key and a < d and c < b
    ]
    assert_rows(pairs, "key a b c d", expected)


def test_percentiles_are_exact(spark, rng):
    groups = {
        "one": [0.3],
        "hot": [0.0] * 100 + [rng.gauss(0, 1) for _ in range(137)] + [1e300, -1e-300],
        None: [1 + rng.random() / 1e6 for _ in range(200)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result = compute_exact_percentiles(
        make_dataframe(spark, "key string, x double", rows), ["key"], "x"
    )
    assert set(collect_sorted_rows(result)) == {
        (
            key,
            p,
            len(values),
            sorted(values)[max(1, math.ceil(p * len(values) / 100)) - 1],
        )
        for key, values in groups.items()
        for p in range(101)
    }


def test_isotonic_fit_matches_pool_adjacent_violators(spark, rng):
    bins = [
        (position, position / 9 + rng.gauss(0, 2), rng.randrange(1, 30))
        for position in range(60)
    ]
    pools = []
    for position, mean, weight in bins:
        total, positions = mean * weight, [position]
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, positions = (
                a + b for a, b in zip(pools.pop(), (total, weight, positions))
            )
        pools.append((total, weight, positions))
    curve = make_dataframe(spark, "place int, mean double, weight int", bins)
    fitted = isotonic_fit(curve, [], "place", "mean", "weight", "fit")
    assert_rows(
        fitted,
        "place fit",
        [(p, total / n) for total, n, positions in pools for p in positions],
    )


@pytest.mark.parametrize("edges_per_chunk", [25, 100_000])
def test_connected_components_handle_long_chains_and_hubs(spark, rng, edges_per_chunk):
    nodes = rng.sample(range(-(10**15), 10**15), 700)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], leaf) for leaf in nodes[300:450]),
        *(tuple(rng.choices(nodes[450:], k=2)) for _ in range(120)),
    ]
    labelled_nodes = connected_components(
        make_dataframe(spark, "node bigint", zip(nodes)),
        make_dataframe(
            spark,
            "a bigint, b bigint, neighbourhood int",
            rng.sample(edges, len(edges)),
        ),
        edges_per_chunk,
    )
    components = labelled_nodes.groupBy("component").agg(collect_list("node")).collect()
    assert sum(len(members) for _, members in components) == len(nodes)
    assert {frozenset(members) for _, members in components} == brute_force.components(
        nodes, edges
    )


def test_nearest_sources_match_brute_force(spark, rng):
    edges = [*itertools.pairwise("aBcÄefg"), ("B", "f"), ("x", "y")]
    states = [
        (snapshot, node, rng.random() < 0.3)
        for snapshot in range(40)
        for node in rng.sample("aBcÄefgxyz", 6)
    ]
    result = find_nearest_sources(
        make_dataframe(
            spark, "snapshot bigint, node string, is_source boolean", states
        ),
        make_dataframe(spark, "a string, b string", edges),
    )
    assert_rows(
        result, "snapshot node hops source", brute_force.nearest_sources(states, edges)
    )


@pytest.mark.parametrize("count", [1, 10])
def test_nearest_neighbours_are_exact(spark, rng, count):
    def sample_point():
        lattice_point = (rng.randrange(5) / 4, rng.randrange(5) / 4)
        random_point = (rng.gauss(0.5, 0.6), rng.random())
        return rng.choice(
            [(0.0, 0.0), (rng.random() ** 3, 0.0), lattice_point, random_point]
        )

    sizes = {"many": 500, "few": 3, "none": 0}
    candidates = [
        (key, n, *sample_point()) for key, size in sizes.items() for n in range(size)
    ]
    targets = [(key, n, *sample_point()) for key in sizes for n in range(80)]
    targets.append(("many", -1, -1e6, -1e6))
    result = knn_join(
        make_dataframe(spark, "key string, target int, x double, y double", targets),
        make_dataframe(
            spark,
            "key string, id int, candidate_x double, candidate_y double",
            candidates,
        ),
        ["key"],
        count,
        ["id"],
        GridPyramid(0.0, 1.0, (1, 3, 6, 20)),
        decimals=9,
    )

    def find_nearest_ids(key, *target):
        key_candidates = (
            candidate[1:] for candidate in candidates if candidate[0] == key
        )
        ranked = sorted(
            (round(math.dist(target, point), 9), point_id)
            for point_id, *point in key_candidates
        )
        return [point_id for _, point_id in ranked[:count]]

    expected = [
        (key, n, point_id)
        for key, n, x, y in targets
        for point_id in find_nearest_ids(key, x, y)
    ]
    assert_rows(result, "key target id", expected)


@pytest.mark.parametrize("max_broadcast_hashes", [0, 1000])
def test_every_repeated_key_is_a_duplicate_candidate(spark, rng, max_broadcast_hashes):
    rows = [
        (rng.choice([None, 0, rng.randrange(200)]), row_id) for row_id in range(300)
    ]
    key_counts = Counter(key for key, _ in rows)
    df = make_dataframe(spark, "k int, n int", rows)
    unique_df, candidates_df = split_duplicate_candidates(
        df, ["k"], max_broadcast_hashes
    )
    assert_rows(unique_df, "k n", [row for row in rows if key_counts[row[0]] == 1])
    assert_rows(candidates_df, "k n", [row for row in rows if key_counts[row[0]] > 1])


def test_subtotals_always_have_a_grand_total(spark):
    def compute_rollup(*rows):
        grains = {"zone": "zone", "day": "day"}
        total = F.sum("n").alias("n")
        return rollup_subtotals(
            make_dataframe(spark, "zone string, day int, n int", rows), grains, [total]
        )

    assert_rows(compute_rollup(), "grain zone day n", [("all", None, None, None)])
    assert_rows(
        compute_rollup(("a", 1, 2), ("a", 2, 3)),
        "grain zone day n",
        [
            ("all", None, None, 5),
            ("zone", "a", None, 5),
            ("day", "a", 1, 2),
            ("day", "a", 2, 3),
        ],
    )


def test_max_flow_equals_min_cut(spark, rng):
    edges, min_cuts = [], []
    for snapshot in range(60):
        node_capacities = {node: rng.uniform(0.1, 5) for node in "abcdeVWXYZ"}
        pairs = rng.sample([*itertools.product("abcde", "VWXYZ")], 10)
        edge_capacities = {pair: rng.uniform(0, 4) for pair in pairs}
        edges += [
            (snapshot, *pair, *map(node_capacities.get, pair), edge_capacities[pair])
            for pair in pairs
        ]
        cut_capacities = [
            sum(
                node_capacities[receiver]
                for receiver in "abcde"
                if receiver not in sink_side
            )
            + sum(
                min(
                    node_capacities[s],
                    sum(edge_capacities.get((r, s), 0) for r in sink_side),
                )
                for s in "VWXYZ"
            )
            for size in range(6)
            for sink_side in itertools.combinations("abcde", size)
        ]
        min_cuts.append((snapshot, min(cut_capacities)))
    schema = "snapshot bigint, taker string, giver string, need double, spare double, limit double"
    totals = (
        allocate_max_flow(make_dataframe(spark, schema, edges))
        .groupBy("snapshot")
        .agg(F.sum("received"))
    )
    assert_rows(totals.toDF("snapshot", "total"), "snapshot total", min_cuts)
