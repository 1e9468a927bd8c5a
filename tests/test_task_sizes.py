"""Tests that high-cardinality aggregations scale task count, not task size, with input. Uses synthetic data."""

from datetime import date

import pytest
from pyspark.sql.functions import collect_set, count, expr, lit, spark_partition_id

from tests.runs import recorded
from tests.support import line
from tillworks.operators import partitions
from tillworks.plans.batch.fact import enrich
from tillworks.plans.insights import orders


@pytest.mark.parametrize("small_orders, hot_lines", [(10_000, 0), (20_000, 20_000)])
def test_order_totals_bounds_rows_per_task(
    spark, monkeypatch, tmp_path, small_orders, hot_lines
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2_000, raising=False)
    id_columns = {
        "order_id": expr(f"if(id < {2 * small_orders}, string(id DIV 2), 'hot')"),
        "product_id": expr("string(id % 7)"),
    }
    columns = {name: lit(value) for name, value in line(0).items()} | id_columns
    fact_df = enrich(spark.range(2 * small_orders + hot_lines).withColumns(columns))
    with recorded(spark, tmp_path) as run:
        rows = orders.order_totals(fact_df).collect()

    sizes = {**dict.fromkeys(map(str, range(small_orders)), 2), "hot": hot_lines}
    dates = date(2024, 3, 5), date(2024, 3, 8)
    expected = [
        (order, *dates, n, min(n, 7), 2 * n, 100 * n, 20 * n, 20, False)
        for order, n in sizes.items()
        if n
    ]
    assert sorted(rows) == sorted(expected)
    assert 0 < run.most_rows_in_a_task("HashAggregate") < 3_000


def test_hot_keys_are_pre_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 2_000)
    skewed_df = spark.range(0, 30_000, 1, 10).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )

    def collect_tasks_by_key(df):
        return (
            df.withColumn("task", spark_partition_id())
            .groupBy("key")
            .agg(count("*"), collect_set("task"))
        )

    rows = partitions.aggregate_high_cardinality(
        skewed_df, "key", collect_tasks_by_key
    ).collect()
    assert len(rows) == 10_002
    assert {key: (size, len(tasks)) for key, size, tasks in rows if size > 1} == {
        -1: (10_000, 10),
        None: (10_000, 10),
    }
