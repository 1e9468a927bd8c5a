"""Market basket analysis for cross-selling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillworks.functions.measures import total
from tillworks.functions.numbers import ratio
from tillworks.operators.joins import Lookup, lookup_join
from tillworks.operators.partitions import repartition_by_keys
from tillworks.sources.workspace import checkpoint

MIN_BASKETS = 2
PRODUCTS_PER_BLOCK = 256
# Results in a hash table of about 130 MB per task.
PAIRS_PER_TASK = 1_000_000


def products_bought_together(
    fact: DataFrame, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return support, confidence and lift for product pairs that occur in at least ``min_baskets`` orders.

    A basket is the set of products with a positive quantity in an order. The number of pairs is quadratic in basket
    size, so infrequent products are pruned first. The largest ``min_baskets`` - 1 baskets are excluded from pair
    generation: any qualifying pair must also occur in another basket, so their counts are added later by lookup.
    The remaining baskets are self-joined in blocks to spread large baskets across tasks.
    """
    if min_baskets < 1:
        raise ValueError("A pair shares at least one basket")
    purchases = (
        fact.filter(col("quantity") > 0).select("order_id", "product_id").dropna()
    )
    items = checkpoint(purchases.distinct())
    basket_count = items.select("order_id").distinct().count()
    frequent_products = checkpoint(
        items.groupBy("product_id").count().filter(col("count") >= min_baskets)
    )
    items = checkpoint(
        lookup_join(
            items, frequent_products, "product_id", spread_by="order_id", stored=True
        )
    )

    basket_sizes = checkpoint(
        items.groupBy("order_id").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    largest_basket_ids = [
        row.order_id
        for row in basket_sizes.orderBy(desc("size"), "order_id").take(min_baskets - 1)
    ]
    is_excluded = col("order_id").isin(largest_basket_ids)
    excluded_by_product = checkpoint(
        items.filter(is_excluded)
        .groupBy("product_id")
        .agg(collect_set("order_id").alias("ids"))
    )
    excluded_basket_ids = coalesce("ids", array())
    enriched_items = lookup_join(
        items,
        excluded_by_product,
        "product_id",
        spread_by="order_id",
        how="left",
        stored=True,
    )
    pairs = _count_pairs(
        enriched_items.withColumn("spare", F.size(excluded_basket_ids)),
        basket_sizes.filter(~is_excluded),
        min_baskets,
    )

    product_stats = (
        frequent_products.join(excluded_by_product, "product_id", "left")
        .withColumn("largest", excluded_basket_ids)
        .drop("ids")
    )
    lookup = Lookup(checkpoint(product_stats), "product_id", items, stored=True)
    for side, other_side in ("ab", "ba"):
        joined = lookup.join(
            pairs.withColumnRenamed(f"product_{side}", "product_id"),
            spread_by=f"product_{other_side}",
        )
        renames = {
            "product_id": f"product_{side}",
            "count": f"orders_{side}",
            "largest": f"largest_{side}",
        }
        pairs = joined.withColumnsRenamed(renames)

    orders_together = col("elsewhere") + F.size(
        array_intersect("largest_a", "largest_b")
    )
    orders_a = col("orders_a")
    orders_b = col("orders_b")
    return pairs.filter(orders_together >= min_baskets).select(
        "product_a",
        "product_b",
        orders_together.alias("orders_together"),
        orders_a,
        orders_b,
        ratio(orders_together, lit(basket_count)).alias("support"),
        ratio(orders_together, orders_a).alias("confidence_a_to_b"),
        ratio(orders_together, orders_b).alias("confidence_b_to_a"),
        ratio(
            orders_together.cast("double") * basket_count,
            orders_a.cast("double") * orders_b,
        ).alias("lift"),
    )


def _count_pairs(
    items: DataFrame, basket_sizes: DataFrame, min_baskets: int
) -> DataFrame:
    """Count product pairs in the baskets listed in ``basket_sizes``, returning (product_a, product_b, elsewhere).

    Each task generates and counts about ``PAIRS_PER_TASK`` pairs. Most pairs are then pruned because they cannot
    reach ``min_baskets`` even with their products' excluded baskets, which are counted in ``spare``.
    """
    size = col("size")
    num_tasks = (
        basket_sizes.agg(total(size * (size - 1) / 2)).first()[0] / PAIRS_PER_TASK
    )
    items_with_size = lookup_join(
        items, basket_sizes, "order_id", spread_by="product_id", stored=True
    )
    num_blocks = ceil(size / PRODUCTS_PER_BLOCK)
    join_keys = ["order_id", "block"]
    pair_keys = ["product_a", "product_b"]

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        df = items_with_size.select("order_id", block, "product_id", "count", "spare")
        return repartition_by_keys(
            df.toDF(
                *join_keys, f"product_{suffix}", f"count_{suffix}", f"spare_{suffix}"
            ),
            join_keys,
            num_tasks,
        )

    replicated_items = build_join_side("a", explode(sequence(lit(0), num_blocks - 1)))
    pairs = replicated_items.join(
        build_join_side("b", pmod(xxhash64("product_id"), num_blocks)), join_keys
    ).filter("product_a < product_b")

    # Salt popular pairs that may have too many baskets for one task. Their partial counts must not be pruned.
    num_salts = ceil(least("count_a", "count_b") / PAIRS_PER_TASK)
    salt = when(num_salts > 1, pmod(xxhash64("order_id"), num_salts)).alias("share")
    salted_pairs = repartition_by_keys(
        pairs.select(*pair_keys, salt, least("spare_a", "spare_b").alias("spare")),
        [*pair_keys, "share"],
        num_tasks,
    )
    partial_counts = salted_pairs.groupBy(*pair_keys, "share").agg(
        count("*").alias("baskets"), F.max("spare").alias("spare")
    )
    candidates = partial_counts.filter(
        isnotnull("share") | (col("baskets") + col("spare") >= min_baskets)
    )
    return candidates.groupBy(*pair_keys).agg(F.sum("baskets").alias("elsewhere"))
