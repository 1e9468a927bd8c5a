"""Tests for physical plans: column pruning, predicate pushdown and disallowed operators."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.runs import ALL_PAIRS_OPERATORS, PYTHON_OPERATORS, recorded
from tests.support import QUERIES
from tillworks.operators.partitions import ensure_min_parallelism
from tillworks.plans.batch.fact import enrich
from tillworks.plans.batch.reports import REPORTS
from tillworks.plans.batch.summary import executive_summary
from tillworks.session import session_defaults
from tillworks.sources.tables import order_lines

FILTER_COLUMNS = {"order_date", "region", "category", "segment", "ship_mode"}


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, data_root, explain):
    return lambda name: explain(QUERIES[name](spark, data_root / "sf0.001"))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("flag_high_value", {"row_id", "sales"}),
        ("duplicate_lines", {"row_id", "order_id", "product_id"}),
        ("product_concentration", {"product_name", "sales"}),
        (
            "mart_state_performance",
            {"order_id", "state", "region", "sales", "quantity", "profit"},
        ),
        ("segment_revenue", FILTER_COLUMNS | {"sales"}),
        ("ship_mode_summary", FILTER_COLUMNS | {"order_id", "ship_date"}),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(name))
    assert {
        column for schema in schemas for column in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    "name, condition",
    [
        ("stg_orders", "IsNotNull(quantity)"),
        ("mart_lookup", "EqualTo(category,Technology)"),
        ("filter_slice", "GreaterThanOrEqual(order_date,2022-01-01)"),
        ("kpi_labels", "GreaterThanOrEqual(order_date,2023-01-01)"),
        ("revenue_forecast", "LessThanOrEqual(order_date,2024-12-31)"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(plan_of, name, condition):
    plan = plan_of(name)
    pushed_filters = [
        filters
        for filters in re.findall(r"PushedFilters: (.*)", plan)
        if condition in filters
    ]
    assert len(pushed_filters) == plan.count("ReadSchema") > 0


@pytest.mark.parametrize(
    "name", ["flag_anomalies", "flag_high_value", "int_sales_enriched", "filter_slice"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_top_customers_uses_partial_window_group_limit(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_customers"))


@pytest.mark.parametrize("report", [*REPORTS.values(), executive_summary])
def test_published_reports_avoid_cross_joins_and_python_operators(
    spark, data_root, explain, report
):
    plan = explain(report(enrich(order_lines(spark, data_root / "sf0.001"))))
    assert not re.search(f"{ALL_PAIRS_OPERATORS}|{PYTHON_OPERATORS}", plan)


def test_recorded_run_captures_write_job_operators(spark, tmp_path):
    mapped_df = spark.range(2).mapInPandas(lambda batches: batches, "id long")
    with recorded(spark, tmp_path) as run:
        mapped_df.crossJoin(spark.range(2).toDF("b")).write.parquet(f"{tmp_path}/t")
    assert run.operators(ALL_PAIRS_OPERATORS) and run.operators(PYTHON_OPERATORS) == {
        "MapInPandas"
    }


def test_repartitions_only_below_default_parallelism(spark, explain):
    parallelism = spark.sparkContext.defaultParallelism
    make_partitioned_df = partial(spark.range, 0, 100, 1)
    assert (
        ensure_min_parallelism(make_partitioned_df(1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in explain(
        ensure_min_parallelism(make_partitioned_df(parallelism))
    )


def test_session_defaults_apply_only_to_unset_keys_and_revert_on_exit(spark, configure):
    configure("trial.chosen", "mine")
    with session_defaults(spark, {"trial.chosen": "default", "trial.open": "default"}):
        assert (spark.conf.get("trial.chosen"), spark.conf.get("trial.open")) == (
            "mine",
            "default",
        )
    assert (spark.conf.get("trial.chosen"), spark.conf.get("trial.open", None)) == (
        "mine",
        None,
    )
