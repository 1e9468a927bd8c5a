"""Tests for the generic operators against brute-force results, with the large-data code paths forced on."""

import itertools
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, spark_partition_id

from tests.support import final_plan, values
from tillworks.operators.components import connected_components
from tillworks.operators.cube import cube_totals
from tillworks.operators.huber import fit_huber_line
from tillworks.operators.joins import lookup_join
from tillworks.operators.keys import surrogate_key
from tillworks.operators.quantile import exact_quantile
from tillworks.operators.ranking import with_rank_stats

few_examples = settings(max_examples=15, deadline=None, derandomize=True, database=None)
amounts = st.one_of(st.integers(-3, 3), st.integers(-(10**18) + 1, 10**18 - 1)).map(
    lambda n: Decimal(n).scaleb(-4)
)


@few_examples
@given(
    st.lists(amounts, min_size=1, max_size=30),
    st.sampled_from(["0", "0.5", "0.75", "1"]),
)
@example(
    [Decimal(f"99999999999999.000{n}") for n in range(6)]
    + [Decimal("99999000000000")] * 2,
    "0.75",
)
@example([Decimal(5)] * 10 + [Decimal("5.0001")] * 4, "0.75")
def test_exact_quantile_interpolates_between_sorted_values(spark, numbers, quantile):
    df = spark.createDataFrame([(n,) for n in [None, *numbers]], "v decimal(18,4)")
    sorted_values = sorted(numbers) + [max(numbers)]
    index, weight = divmod(Decimal(quantile) * (len(numbers) - 1), 1)
    low, high = sorted_values[int(index) : int(index) + 2]
    assert exact_quantile(df, "v", Decimal(quantile)) == low + (high - low) * weight


def test_exact_quantile_handles_dense_integers_empty_input_and_invalid_quantile(spark):
    df = spark.range(10**15, 10**15 + 200_002)
    assert exact_quantile(df, "id", Decimal("0.75")) == 10**15 + Decimal("150000.75")
    assert exact_quantile(df.filter("id < 0"), "id", Decimal("0.75")) is None
    with pytest.raises(ValueError):
        exact_quantile(df, "id", Decimal(75))


@pytest.mark.parametrize("within", [["team"], []])
def test_rank_stats_match_brute_force(spark, within):
    rng = random.Random(4)
    scores = [
        None,
        7,
        7,
        7,
        0,
        *(rng.randrange(-50, 50) for _ in range(5)),
        *range(10**6, 10**6 + 5),
    ]
    rows = [
        (index, rng.choice(["a", "b", None]), rng.choice(scores))
        for index in range(600)
    ]

    def compute_rank_stats(row):
        group_scores = [
            r[2] for r in rows if r[2] is not None and (not within or r[1] == row[1])
        ]
        score = float("-inf") if row[2] is None else row[2]
        return (
            1 + sum(v > score for v in group_scores),
            sum(v for v in group_scores if v >= score),
            sum(group_scores),
        )

    ranked_df = with_rank_stats(
        spark.createDataFrame(rows, "id int, team string, score bigint"),
        "score",
        within,
    )
    assert values(ranked_df) == [(*row, *compute_rank_stats(row)) for row in rows]


@pytest.mark.parametrize("how, hot", [("inner", "0"), ("left", "0"), ("left", "NULL")])
def test_lookup_join_splits_hot_key_without_changing_result(spark, configure, how, hot):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(9000).selectExpr(
        "id", f"CASE WHEN id % 2 = 0 THEN {hot} WHEN id % 3 > 0 THEN id END AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "id * 10 AS found")
    joined_df = lookup_join(df, lookup_df, "key", spread_by="id", how=how)
    assert values(joined_df, "id", "found") == values(
        df.join(lookup_df, "key", how), "id", "found"
    )
    partition_sizes = values(
        joined_df.groupBy(spark_partition_id().alias("task")).count(), "count"
    )
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_connected_components_finds_long_chain_star_and_pairs(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chain = [f"c{n}" for n in random.Random(5).sample(range(300), 300)]
    star = ["hub", *(f"s{n}" for n in range(100))]
    pairs = [(f"a{n}", f"b{n}") for n in range(20)]
    edges = [
        *itertools.pairwise(chain),
        *(("hub", leaf) for leaf in star[1:]),
        *pairs,
        *pairs,
    ]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(spark.createDataFrame(edges)).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )
    assert all(label == min(nodes) for label, nodes in nodes_by_component.items())


def test_component_labels_are_independent_of_edge_order(spark):
    edges = [("d", "c"), ("b", "a"), ("c", "b"), ("y", "x")]
    labels = [
        values(connected_components(spark.createDataFrame(rows).coalesce(1)))
        for rows in (edges, edges[::-1])
    ]
    assert labels[0] == labels[1] == list(zip("abcdxy", "aaaaxx"))


def test_surrogate_keys_are_unique_even_when_hashes_collide(spark):
    rows = [("x", None), (None, "x"), (None, None), ("", ""), ("ab", "c"), ("a", "bc")]
    rows += [(str(i), "") for i in range(200)]
    dimension_df = spark.createDataFrame(rows, "a string, b string")
    for bits in (11, 64):
        keys = values(
            dimension_df.select(
                surrogate_key(dimension_df, ["a", "b"], bits).alias("key")
            ),
            "key",
        )
        assert len(set(keys) - {None}) == len(rows)


def test_cube_counts_distinct_ids_per_cell(spark):
    rng = random.Random(6)
    rows = [
        (
            *(rng.choice(["x", "y", None]) for _ in "abc"),
            rng.choice([None, *range(25)]),
            2,
        )
        for _ in range(120)
    ]
    ids_by_cell = defaultdict(list)
    for *labels, identifier, _ in rows:
        for cell in itertools.product(*({label, None} for label in labels)):
            ids_by_cell[cell].append(identifier)
    df = spark.createDataFrame(rows, "a string, b string, c string, id int, amount int")
    cube = cube_totals(df, ["a", "b", "c"], ["amount"], {"ids": "id"}).collect()
    assert len(cube) == len(ids_by_cell)
    expected = {
        cell: (2 * len(ids), len(set(ids) - {None}))
        for cell, ids in ids_by_cell.items()
    }
    assert {row[:3]: row[3:] for row in cube} == expected


def huber_loss(x, y, slope, intercept):
    abs_residual = np.abs(y - slope * x - intercept)
    return np.where(
        abs_residual <= 10, abs_residual**2 / 2, 10 * (abs_residual - 5)
    ).mean()


def min_huber_loss(x, y):
    """Find the minimum Huber loss by nested ternary search, which is valid because the loss is convex."""

    def minimize(objective, bound):
        low, high = -bound, bound
        for _ in range(110):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: huber_loss(x, y, slope, intercept), 1e10
        ),
        1e8,
    )


@pytest.mark.parametrize(
    "size, noise", [(2, 1), (3, 500), (7, 5000), (40, 1e5), (400, 8), (400, 300)]
)
def test_huber_fit_minimizes_loss_with_extreme_outliers(spark, size, noise):
    rng = np.random.default_rng(size)
    x = np.append(rng.choice([0.0, 10.0, 20.0, 80.0], size - 1), 1500.0)
    y = 30 - 1.5 * x + rng.normal(0, noise, size) + (rng.random(size) < 0.05) * 1e7
    y[-1] = 25
    fit = fit_huber_line(
        spark.createDataFrame(np.column_stack([x, y]), ["x", "y"]).coalesce(2).cache(),
        10.0,
    )
    assert huber_loss(x, y, *fit) <= min_huber_loss(x, y) * (1 + 1e-7) + 1e-12


def test_huber_fit_requires_two_distinct_x_values(spark):
    points_df = spark.createDataFrame([(1.0, 2.0), (1.0, 5.0)], "x double, y double")
    assert fit_huber_line(points_df, 10.0) is None
    assert fit_huber_line(points_df.limit(0), 10.0) is None


def test_rank_stats_scan_input_once(spark):
    grouped = spark.range(1000).groupBy((col("id") % 50).alias("key"))
    totals_df = grouped.agg(F.sum("id").alias("v"), avg("id").alias("m"))
    assert final_plan(with_rank_stats(totals_df, "v")).count("Range (") == 1
