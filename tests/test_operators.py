"""Tests for skew-aware operators against brute-force results, with and without hot keys."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from macrofolio.operators.components import connected_components
from macrofolio.operators.frames import max_row_per_key, create_literal_df
from macrofolio.operators.groups import with_group_aggregates
from macrofolio.operators.hot_keys import find_hot_keys, with_row_id
from macrofolio.operators.joins import LookupTable, skew_join
from macrofolio.operators.neighbours import nearest_neighbours
from macrofolio.operators.ordered import OrderedScan
from tests.support import assert_rows_equal, group_by_key, plan_of, collect_sorted_rows


@pytest.fixture(params=["roomy", "crowded"])
def either_route(request):
    if request.param == "crowded":
        request.getfixturevalue("crowded")


def make_keyed_rows(row_counts: dict) -> list[tuple]:
    """Generate the given number of rows for each key, with repeating values."""
    return [(key, i % 7) for key, count in row_counts.items() for i in range(count)]


def test_find_hot_keys_returns_only_keys_above_threshold(spark, crowded):
    df = create_literal_df(
        spark, make_keyed_rows({"hot": 90, "mild": 20}), "key string, value int"
    )
    assert collect_sorted_rows(find_hot_keys(df, ["key"]).table, "key") == [("hot",)]
    assert find_hot_keys(df.filter("key = 'mild'"), ["key"]) is None


def test_row_ids_are_unique_and_independent_of_input_order(spark):
    rows = make_keyed_rows({"a": 30, None: 5})

    def assign_row_ids(input_rows: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            with_row_id(
                create_literal_df(spark, input_rows, "k string, v int").coalesce(1)
            )
        )

    assert assign_row_ids(rows) == assign_row_ids(rows[::-1])
    assert len(set(assign_row_ids(rows))) == len(rows)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_skew_join_matches_nested_loop_join(spark, crowded, how):
    left = make_keyed_rows(
        {"both": 30, "wide": 2, "tall": 50, "left": 45, "mild": 2, "l": 1, None: 25}
    )
    right = make_keyed_rows(
        {"both": 25, "wide": 60, "tall": 1, "right": 45, "mild": 3, "r": 1, None: 25}
    )
    expected = [
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key and left_key == right_key
    ]
    matched_keys = {key for key, _, _ in expected}
    if how in ("left", "full"):
        expected += [(key, a, None) for key, a in left if key not in matched_keys]
    if how in ("right", "full"):
        expected += [(key, None, b) for key, b in right if key not in matched_keys]

    left_df = create_literal_df(spark, left, "key string, a int")
    right_df = create_literal_df(spark, right, "key string, b int")
    assert_rows_equal(skew_join(left_df, right_df, ["key"], how), expected)


def test_skew_join_distributes_duplicate_rows_across_partitions(spark, crowded):
    left_df = create_literal_df(spark, [("hot", 1)] * 600, "key string, a int")
    right_df = create_literal_df(spark, [("hot", 2)] * 3, "key string, b int")
    joined_df = skew_join(left_df, right_df, ["key"], "full")
    partition_sizes = Counter(
        collect_sorted_rows(joined_df.select(spark_partition_id()))
    )
    assert partition_sizes.total() == 1800
    assert max(partition_sizes.values()) < 1800 / 3
    assert plan_of(joined_df).count("LeftAnti") == 2


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, request):
    df = create_literal_df(
        spark,
        make_keyed_rows({"hot": 40, "other": 1, None: 1}),
        "key string, value int",
    )
    lookup_df = create_literal_df(
        spark, [("hot", "x"), ("unused", "y")], "key string, label string"
    )
    broadcast_join_df = LookupTable(lookup_df, ["key"]).attach(df)
    assert "SortMergeJoin" not in plan_of(broadcast_join_df)

    request.getfixturevalue("crowded")
    large_lookup = LookupTable(lookup_df, ["key"])
    assert "SortMergeJoin" in plan_of(large_lookup.attach(df))
    assert_rows_equal(large_lookup.attach(df), broadcast_join_df)
    assert_rows_equal(large_lookup.restrict(df), make_keyed_rows({"hot": 40}))


def test_ordered_scan_computes_lag_lead_and_running_sum_per_group(spark, either_route):
    rng = random.Random(0)
    row_counts = {"hot": 150, "warm": 45, "mild": 6, "single": 1}
    rows, expected = [], []
    for key, count in row_counts.items():
        values = [rng.choice([None, 1, 2, 3]) for _ in range(count)]
        padded = [None, *values, None]
        running_sums = list(accumulate(range(count)))
        for i, value in enumerate(values):
            rows.append((key, i, value))
            expected.append((key, i, value, padded[i], padded[i + 2], running_sums[i]))
    rng.shuffle(rows)

    df = create_literal_df(spark, rows, "key string, at int, value int")
    value = col("value")
    scan = OrderedScan(
        ["key"], ["at"], {"lag": value}, {"lead": value}, {"sum": col("at")}
    )
    assert_rows_equal(scan.apply(df, find_hot_keys(df, ["key"])), expected)


def test_ordered_scan_assigns_distinct_row_numbers_to_duplicates(spark, crowded):
    duplicates_df = create_literal_df(spark, [("hot", 1)] * 100, "key string, at int")
    scan = OrderedScan(["key"], ["at"], running={"nth": lit(1)})
    numbered_df = scan.apply(duplicates_df, find_hot_keys(duplicates_df, ["key"]))
    assert sorted(row.nth for row in numbered_df.collect()) == list(range(1, 101))


def test_group_aggregates_are_added_to_every_row(spark, either_route):
    row_counts = {"hot": 70, "mild": 3}
    df = create_literal_df(spark, make_keyed_rows(row_counts), "key string, value int")
    actual_df = with_group_aggregates(
        df, ["key"], find_hot_keys(df, ["key"]), size=F.count("*")
    )
    assert_rows_equal(
        actual_df,
        [(key, value, row_counts[key]) for key, value in make_keyed_rows(row_counts)],
    )


def test_max_row_per_key_breaks_ties_by_code_point_with_nulls_lowest(spark):
    rows = [
        ("a", "z", 1),
        ("a", None, 2),
        ("a", "Ａ", 2),
        ("a", "😀", 2),
        ("b", None, None),
    ]
    df = create_literal_df(spark, rows, "key string, name string, stamp int")
    assert_rows_equal(
        max_row_per_key(df, ["key"], ["stamp"]), [("a", "😀", 2), ("b", None, None)]
    )


def test_connected_components_handles_chain_and_star_graphs(spark, either_route):
    chain = random.Random(0).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, leaf) for leaf in range(100, 150))]
    edges += [(300, 301), (301, 300), (300, 301), (400, 400)]
    components = [range(40), [*range(100, 150), 199], [300, 301]]
    actual_df = connected_components(
        create_literal_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert_rows_equal(
        actual_df,
        [(node, min(nodes), len(nodes)) for nodes in components for node in nodes],
    )


@pytest.mark.parametrize("size", [0, 1, 3, 400])
def test_nearest_neighbours_match_brute_force(spark, crowded, size):
    rng = random.Random(size)
    points = {
        f"p{i}": (1.0, 1.0) if i % 3 == 0 else (rng.gauss(0, 1), rng.paretovariate(1))
        for i in range(size)
    }
    rows = [(point_id, *point) for point_id, point in points.items()]
    points_df = create_literal_df(spark, rows, "id string, x double, y double")
    neighbours_by_id = group_by_key(
        collect_sorted_rows(nearest_neighbours(points_df, 5))
    )

    for point_id, point in points.items():
        distances = {
            other_id: math.dist(point, other)
            for other_id, other in points.items()
            if other_id != point_id
        }
        neighbours = sorted(neighbours_by_id.get(point_id, []))
        assert [d for _, _, d in neighbours] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert all(
            d == pytest.approx(distances[other_id]) for _, other_id, d in neighbours
        )
        assert len({other_id for _, other_id, _ in neighbours}) == len(neighbours)
