"""Test the operators against brute-force results on random rows with nulls, duplicates and skewed keys."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from claimloom.operators import (
    graph,
    groups,
    joins,
    ordering,
    picking,
    similarity,
    skew,
)
from claimloom.operators.skew import SKEW_THRESHOLD_CONF, find_skewed_keys
from tests.helpers import assert_rows_equal, make_df, settings

KEYS = [None, "", "a", "b", *["hot"] * 4]


@pytest.fixture(autouse=True)
def several_tasks(spark):
    """Prevent AQE from coalescing these small shuffles into one partition, which would mask bugs."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 4,
        },
    ):
        yield


@pytest.fixture(params=[1_000, 3], ids=["calm", "crowded"])
def any_crowding(spark, request):
    with settings(spark, {SKEW_THRESHOLD_CONF: request.param}):
        yield


def keyed_rows(count, seed=0):
    rng = Random(seed)
    return [
        (rng.choice(KEYS), number, rng.choice([None, 1, 2]))
        for number in rng.sample(range(999), count)
    ]


def test_joins_match_null_to_null_but_not_to_empty_string(spark):
    left_df = make_df(spark, "key string, ours int", [(None, 1), ("", 2), ("a", 3)])
    right_df = make_df(
        spark, "key string, theirs int", [(None, 4), ("a", 5), ("a", 6), ("z", 7)]
    )
    matches = [(None, 1, 4), ("a", 3, 5), ("a", 3, 6)]
    assert_rows_equal(
        joins.null_safe_join(left_df, right_df, ["key"], "inner"), matches
    )
    assert_rows_equal(
        joins.null_safe_join(left_df, right_df, ["key"]), [*matches, ("", 2, None)]
    )
    assert_rows_equal(
        joins.null_safe_join(left_df, right_df, ["key"], "full"),
        [*matches, ("", 2, None), ("z", None, 7)],
    )
    assert_rows_equal(
        joins.semi_join(left_df, right_df, ["key"]), [(None, 1), ("a", 3)]
    )
    assert_rows_equal(joins.anti_join(left_df, right_df, ["key"]), [("", 2)])
    assert_rows_equal(
        joins.with_match_flag(left_df, right_df, ["key"], "found"),
        [(None, 1, True), ("", 2, False), ("a", 3, True)],
    )


def test_skew_join_matches_left_join(spark, any_crowding):
    left_rows = [(key, number) for number, key in enumerate([*KEYS, "lonely"])]
    right_rows = [(key, value) for key, _, value in keyed_rows(80)] + [
        ("unwanted", 1)
    ] * 9
    expected = [
        (key, left, right)
        for key, left in left_rows
        for right in [v for k, v in right_rows if k == key] or [None]
    ]
    input_dfs = make_df(spark, "key string, ours int", left_rows), make_df(
        spark, "key string, theirs int", right_rows
    )
    assert_rows_equal(joins.skew_join(*input_dfs, ["key"]), expected)


def test_skewed_keys_get_enough_salt_buckets(spark):
    df = make_df(spark, "key string", [(None,)] * 7 + [("hot",)] * 4 + [("calm",)] * 3)
    assert find_skewed_keys(df, ["key"]) is None
    with settings(spark, {SKEW_THRESHOLD_CONF: 3}):
        assert_rows_equal(find_skewed_keys(df, ["key"]), [(None, 3), ("hot", 2)])


def test_skewed_key_is_detected_in_small_file(spark, tmp_path):
    spark.range(300_000).selectExpr("'hot' AS key").write.parquet(f"{tmp_path}/keys")
    assert_rows_equal(
        find_skewed_keys(spark.read.parquet(f"{tmp_path}/keys"), ["key"]), [("hot", 3)]
    )


def test_key_is_skewed_once_cumulative_join_fan_out_exceeds_threshold(spark):
    right_dfs = [
        make_df(
            spark,
            f"key string, {name} int",
            [("a", 1), *(("hot", n % 3) for n in range(4))],
        )
        for name in "xyz"
    ]
    left_df = make_df(spark, "key string", [("a",), ("hot",), ("none",)])
    unsalted_df = joins.skew_join_all(left_df, right_dfs, ["key"])
    with settings(spark, {SKEW_THRESHOLD_CONF: 10}):
        skewed_keys = [
            keys_df and keys_df.collect()
            for keys_df in skew.find_skewed_join_keys(right_dfs, ["key"])
        ]
        assert skewed_keys == [None, [("hot", 2)], [("hot", 4)]]
        assert_rows_equal(joins.skew_join_all(left_df, right_dfs, ["key"]), unsalted_df)


def test_reaching_salting_limits_is_logged(spark, monkeypatch, caplog):
    monkeypatch.setattr(skew, "MOST_CROWDED_KEYS", 1)
    monkeypatch.setattr(skew, "MOST_SLICES", 2)
    with settings(spark, {SKEW_THRESHOLD_CONF: 1}):
        assert_rows_equal(
            find_skewed_keys(make_df(spark, "key string", zip("aaabb")), ["key"]),
            [("a", 2)],
        )
    assert (
        "Only the 1 heaviest" in caplog.text and "no more than 2 tasks" in caplog.text
    )


def test_deduplication_preserves_whole_rows(spark):
    rows = [*keyed_rows(40), ("once", 1000, None)]
    df = make_df(spark, "key string, number int, value int", rows)
    by_key = [
        sorted((row for row in rows if row[0] == key), key=lambda row: row[1])
        for key in {*KEYS, "once"}
    ]
    assert_rows_equal(
        picking.first_per_key(df, ["key"], "number"), [group[0] for group in by_key]
    )
    assert_rows_equal(
        picking.last_per_key(df, ["key"], "number", size="count(*)"),
        [(*g[-1], len(g)) for g in by_key],
    )
    assert_rows_equal(picking.drop_repeated_keys(df, ["key"]), [("once", 1000, None)])


def test_with_group_aggregates(spark, any_crowding):
    rows = [*keyed_rows(60), ("calm", 1000, 1)]
    aggregates = {(): {"lowest": "min(number)"}, ("value",): {"alike": "count(*)"}}
    counts = Counter((key, value) for key, _, value in rows)
    expected = [
        (
            *row,
            min(other[1] for other in rows if other[0] == row[0]),
            counts[row[0], row[2]],
        )
        for row in rows
    ]
    df = make_df(spark, "key string, number int, value int", rows)
    assert_rows_equal(groups.with_group_aggregates(df, ["key"], aggregates), expected)


def test_rollup_distinguishes_null_values_from_subtotals(spark):
    df = make_df(
        spark,
        "scheme string, year int, claims int",
        [(None, 1, 1), ("a", None, 2), ("a", 1, 4)],
    )
    expected = [
        (2, None, 1, 1),
        (2, "a", None, 2),
        (2, "a", 1, 4),
        (1, None, None, 1),
        (1, "a", None, 6),
    ]
    assert_rows_equal(
        groups.rollup_subtotals(df, ["scheme", "year"], claims="sum(claims)"),
        [*expected, (0, None, None, 7)],
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    values = Random(1).sample(range(10_000), 500)
    ranked_df = ordering.with_global_row_number(
        make_df(spark, "value int", zip(values)), [F.desc("value")], "place"
    )
    assert_rows_equal(ranked_df, zip(sorted(values, reverse=True), range(1, 501)))


@pytest.mark.parametrize("how", [sum, max])
def test_running_aggregate_accumulates_across_buckets(spark, how):
    rows = [(key, number - 500, number % 13) for key, number, _ in keyed_rows(200)]
    expected = [
        (
            *row,
            how(
                value
                for key, position, value in rows
                if key == row[0] and position <= row[1]
            ),
        )
        for row in rows
    ]
    df = make_df(spark, "key string, place int, value int", rows)
    assert_rows_equal(
        ordering.with_running_aggregate(
            df, ["key"], "place", 60, how.__name__, so_far="value"
        ),
        expected,
    )


def test_concat_ordered_preserves_order_across_partitions(spark):
    rows = [(key, number, f"v{number % 7}") for key, number, _ in keyed_rows(300)]
    sorted_rows = sorted(rows, key=lambda row: row[1])
    expected = [
        (key, ",".join(text for row_key, _, text in sorted_rows if row_key == key))
        for key in set(KEYS)
    ]
    df = make_df(spark, "key string, number int, text string", rows)
    assert_rows_equal(
        ordering.concat_ordered(df, ["key"], "text", "number", "listed"), expected
    )


def test_ordered_chunks_are_identical_with_and_without_skew(spark, any_crowding):
    rows = [(key, number, f"v{number % 7}") for key, number, _ in keyed_rows(300)] + [
        ("calm", 1000, "v")
    ]
    expected = []
    for key in {*KEYS, "calm"}:
        texts = [
            text
            for row_key, _, text in sorted(rows, key=lambda row: row[1])
            if row_key == key
        ]
        chunks = enumerate(batched(texts, 20), 1)
        expected += [
            (key, len(texts), len(set(texts)), number, ",".join(chunk))
            for number, chunk in chunks
        ]
    df = make_df(spark, "key string, number int, text string", rows)
    chunks_df = ordering.collect_ordered_chunks(df, ["key"], "text", "number", 20)
    assert_rows_equal(
        chunks_df.withColumn("listed", F.array_join("listed", ",")), expected
    )


def random_periods(count, seed, lengths):
    rng = Random(seed)
    starts = [date(2019, 1, 1) + timedelta(rng.randrange(400)) for _ in range(count)]
    return [
        (rng.choice("ab"), start, start + timedelta(rng.choice(lengths)))
        for start in starts
    ]


@cache
def edits(one, other):
    if not one or not other:
        return len(one) + len(other)
    return min(
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_find_similar_texts_returns_all_pairs_within_edit_distance(spark, max_edits):
    rng = Random(max_edits)
    probes, targets = (
        {
            (rng.randrange(2), "".join(rng.choices("aé😀", k=rng.randrange(10))))
            for _ in range(150)
        }
        for _ in range(2)
    )
    expected = [
        (probe_key, probe, target, edits(probe, target))
        for probe_key, probe in probes
        for target_key, target in targets
        if probe_key == target_key and edits(probe, target) <= max_edits
    ]
    input_dfs = (
        make_df(spark, "key int, text string", [*rows, (None, "a"), (0, None)])
        for rows in (probes, targets)
    )
    assert_rows_equal(
        similarity.find_similar_texts(*input_dfs, ["key"], max_edits), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(5)
    nodes = [
        f"{rng.choice('aé😀')}{number}" for number in rng.sample(range(9_999), 900)
    ]
    chain_nodes = nodes[:400]
    star_nodes = nodes[400:600]
    random_nodes = nodes[600:]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [rng.sample(random_nodes, 2) for _ in range(170)]
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    components_df = graph.connected_components(
        make_df(spark, "node string, parent string", [*edges, *edges[:50]])
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize("length", [3, 4, 15, 70])
def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, length):
    chain_edges = [(f"n{i}", f"n{i - 1}") for i in range(1, length + 1)]
    cycle_edges = [("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    expected = [(f"n{hops}", "n0", hops) for hops in range(1, length + 1)] + [
        (node, None, None) for node, _ in cycle_edges
    ]
    assert_rows_equal(
        graph.resolve_chains(
            make_df(spark, "node string, target string", chain_edges + cycle_edges)
        ),
        expected,
    )
