"""Tests that shuffle partitions stay balanced with a third of the rows on one key and auto-broadcast disabled."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from tillworks.operators.upsert import newest_versions
from tillworks.plans.batch import reports
from tillworks.plans.batch.fact import enrich
from tillworks.plans.dashboard import kpis, panels
from tillworks.plans.dashboard.selections import Selection
from tillworks.plans.dashboard.slices import Slices
from tillworks.plans.insights import backlog, customers, growth, orders, products
from tillworks.plans.models.intermediate import int_sales_enriched
from tillworks.plans.models.marts import mart_product_performance
from tillworks.plans.models.staging import deduplicate, stg_orders
from tillworks.plans.models.star import write_star_schema
from tillworks.plans.quality.prices import price_outliers
from tillworks.plans.quality.validation import duplicate_lines
from tillworks.schema import MONEY_TYPE
from tillworks.sources.tables import order_lines
from tillworks.sources.workspace import new_staging_path, stage

# With eight partitions, an even share is 1/8; a partition holding the entire hot key gets about 2/5.
MAX_PARTITION_SHARE = 0.25

JOBS = {
    "duplicate_lines": duplicate_lines,
    "price_outliers": price_outliers,
    "product_performance": reports.product_performance,
    "segment_performance": reports.segment_performance,
    "order_totals": orders.order_totals,
    "customer_cohorts": customers.customer_cohorts,
    "customer_history": customers.customer_history,
    "customer_movement": growth.customer_movement,
    "product_concentration": products.product_concentration,
    "product_identity_groups": products.product_identity_groups,
    "shipping_backlog": backlog.shipping_backlog,
    "kpi_cube": kpis.kpi_cube,
    "kpi_deltas": lambda df: kpis.kpi_deltas(Slices(df, [Selection()])),
    "top_customers": lambda df: panels.top_customers(Slices(df, [Selection()])),
    "deduplicate": lambda df: deduplicate(stg_orders(df)),
    "product_mart": lambda df: mart_product_performance(
        int_sales_enriched(stg_orders(df))
    ),
    "star_join": lambda df: write_star_schema(
        stg_orders(df), new_staging_path(df.sparkSession, "star")
    ).joined(),
    "newest_versions": lambda df: newest_versions(
        df.withColumns({"change_id": col("row_id"), "row_id": xxhash64("order_id")})
    ),
}


@pytest.fixture(scope="module")
def skewed_fact(spark, data_root):
    """Build a skewed fact table from sample order lines with synthetic IDs.

    A third of the rows share an order, product ID, customer and order date. Another third share a product
    name and category.
    """
    row_id = col("row_id")

    def make_skewed_key(hot_bucket: int, prefix: str):
        return concat(
            lit(prefix),
            when(row_id % 3 == hot_bucket, "hot").otherwise(F.hex(F.hash(row_id))),
        )

    lines_df = order_lines(spark, data_root / "sf0.01").withColumns(
        {
            **{
                name: make_skewed_key(0, name)
                for name in ("order_id", "product_id", "customer_id", "customer_name")
            },
            "order_date": when(
                row_id % 3 == 0, lit("2024-05-05").cast("date")
            ).otherwise(col("order_date")),
            "product_name": make_skewed_key(1, "name"),
            "category": lit("Technology"),
        }
    )
    return stage(enrich(lines_df), new_staging_path(spark, "skewed"))


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def shuffle_partition_sizes(node) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle under an executed plan node."""
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        yield list(node.mapStats().get().bytesByPartitionId())
    if node.nodeName().endswith("QueryStage"):
        yield from shuffle_partition_sizes(node.plan())
    for index in range(node.children().size()):
        yield from shuffle_partition_sizes(node.children().apply(index))


def largest_partition_share(df: DataFrame) -> float:
    """Execute the query and return the largest partition of any shuffle as a fraction of the largest shuffle."""
    df.toArrow()
    sizes = list(
        shuffle_partition_sizes(df._jdf.queryExecution().executedPlan().executedPlan())
    )
    return max(map(max, sizes)) / max(map(sum, sizes))


def test_plain_repartition_is_skewed(skewed_fact):
    assert (
        largest_partition_share(skewed_fact.repartition("customer_id"))
        > MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("name", JOBS)
def test_hot_key_does_not_skew_partitions(skewed_fact, name):
    assert largest_partition_share(JOBS[name](skewed_fact)) < MAX_PARTITION_SHARE


@pytest.mark.parametrize(
    "name", ["product_performance", "product_concentration", "product_mart"]
)
def test_product_revenue_ties_do_not_skew_partitions(skewed_fact, name):
    tied_df = skewed_fact.withColumn("sales", lit(5).cast(MONEY_TYPE)).withColumn(
        "revenue", col("sales")
    )
    assert largest_partition_share(JOBS[name](tied_df)) < MAX_PARTITION_SHARE
