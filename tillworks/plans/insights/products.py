"""Product catalogue analyses: revenue concentration and entity resolution of product ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillworks.functions.measures import money_total, total
from tillworks.functions.numbers import percent
from tillworks.operators.components import connected_components
from tillworks.operators.joins import lookup_join
from tillworks.operators.ranking import with_rank_stats
from tillworks.sources.workspace import checkpoint


def product_concentration(fact: DataFrame) -> DataFrame:
    """Rank product names by revenue, with each one's revenue share and cumulative share (including ties)."""
    products = (
        fact.dropna(subset="product_name")
        .groupBy("product_name")
        .agg(total("revenue").alias("revenue"))
    )
    revenue = col("revenue")
    total_revenue = col("group_total")
    return with_rank_stats(products, "revenue").select(
        "product_name",
        revenue.cast("double"),
        col("rank").alias("revenue_rank"),
        percent(revenue, total_revenue).alias("share_pct"),
        percent(col("running_total"), total_revenue).alias("cumulative_share_pct"),
    )


def product_identity_groups(fact: DataFrame) -> DataFrame:
    """Group product ids that are transitively linked by shared names, with each group's size and revenue.

    The reports count products by id but rank them by name; these groups show where the two differ.
    Each id is linked only to its name's minimum id (the anchor), not pairwise, so the edge count grows linearly.
    """
    product_lines = fact.dropna(subset="product_id")
    id_name_pairs = checkpoint(
        product_lines.groupBy("product_id", "product_name").agg(
            F.sum("revenue").alias("revenue")
        )
    )
    named_pairs = id_name_pairs.dropna(subset="product_name")
    anchors = named_pairs.groupBy("product_name").agg(
        F.min("product_id").alias("anchor")
    )
    edges = lookup_join(
        named_pairs, anchors, "product_name", spread_by="product_id"
    ).select("product_id", "anchor")
    components = connected_components(edges).withColumnRenamed("node", "product_id")

    # Assign each name to its anchor id so that it is counted only once.
    anchor_names = anchors.select(
        col("anchor").alias("product_id"), lit(1).alias("names")
    )
    products = (
        id_name_pairs.unionByName(anchor_names, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.sum("revenue").alias("revenue"), count("names").alias("names"))
    )
    members = checkpoint(
        products.join(components, "product_id", "left").withColumn(
            "component", coalesce("component", "product_id")
        )
    )
    group_stats = members.groupBy("component").agg(
        F.min("product_id").alias("group_id"),
        count("*").alias("group_ids"),
        F.sum("names").alias("group_names"),
        money_total("revenue").alias("group_revenue"),
    )
    member_ids = members.select("component", "product_id")
    return lookup_join(
        member_ids, group_stats, "component", spread_by="product_id"
    ).drop("component")
