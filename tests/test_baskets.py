"""Tests that product pair counts are exact and task sizes are bounded, using synthetic baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.runs import recorded
from tillworks.plans.insights import baskets


@pytest.mark.parametrize("least, broadcast_bytes", [(1, 10**7), (2, -1), (3, 10**7)])
def test_counts_are_exact_with_bounded_pairs_per_task(
    spark, configure, monkeypatch, tmp_path, least, broadcast_bytes
):
    monkeypatch.setattr(baskets, "PAIRS_PER_TASK", 2_000, raising=False)
    monkeypatch.setattr(baskets, "PRODUCTS_PER_BLOCK", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    product_ids = [f"P{i}" for i in range(600)]
    orders = [
        random.Random(seed).sample(product_ids, 30 + seed) for seed in range(40)
    ] + [["P1", "P2"]] * 2_100
    rows = [
        (str(order_id), product_id, 1)
        for order_id, order in enumerate(orders)
        for product_id in order
    ]
    lines_df = spark.createDataFrame(
        rows, "order_id string, product_id string, quantity int"
    )
    with recorded(spark, tmp_path) as metrics:
        actual = baskets.products_bought_together(lines_df, least).collect()

    product_counts = Counter(product_id for _, product_id, _ in rows)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    expected = [
        (a, b, count, product_counts[a], product_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= least
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        0
        < metrics.most_rows_in_a_task(r"HashAggregate\(keys=\[product_a.*count\(1\)")
        < 3_000
    )
