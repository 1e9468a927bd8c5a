"""K-means customer clustering on recency, frequency and monetary (RFM) features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log1p, stddev_pop, unix_date

from tillworks.functions.measures import distinct_count, money_total
from tillworks.functions.numbers import round_for_comparison
from tillworks.operators.kmeans import fit_centres, nearest_centre
from tillworks.sources.workspace import checkpoint

NUM_CLUSTERS = 4
RFM_FEATURES = ("recency_days", "orders", "revenue")


def compute_rfm_features(fact: DataFrame) -> DataFrame:
    """Compute days since last order, order count and revenue per customer, using lines with positive sales."""
    purchases = fact.filter(col("sales") > 0).dropna(
        subset=["customer_id", "order_id", "order_date"]
    )
    customers = checkpoint(
        purchases.groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"),
            distinct_count("order_id").alias("orders"),
            money_total("sales").alias("revenue"),
        )
    )
    as_of_day = lit(customers.agg(F.max(unix_date("last_order"))).first()[0]).cast(
        "int"
    )
    return customers.withColumn(
        "recency_days", as_of_day - unix_date("last_order")
    ).select("customer_id", *RFM_FEATURES)


def customer_clusters(fact: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Add a ``cluster`` label to the output of :func:`compute_rfm_features`; cluster 0 is the most recently active.

    Features are log-transformed and standardised so that neither outliers nor differences in scale
    dominate the clustering.
    """
    customers = compute_rfm_features(fact)
    features = _standardise_features(
        customers, {f"_{name}": log1p(name) for name in RFM_FEATURES}
    )
    scaled = customers.withColumns(features)
    centres = fit_centres(scaled, list(features), num_clusters)
    return scaled.select(
        *customers.columns, nearest_centre(list(features), centres).alias("cluster")
    )


def _standardise_features(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale each feature to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = df.agg(
        *(
            array(round_for_comparison(avg(v)), round_for_comparison(stddev_pop(v)))
            for v in features.values()
        )
    ).first()
    return {
        name: (feature - mean) / stddev if stddev else lit(0.0)
        for (name, feature), (mean, stddev) in zip(features.items(), moments)
    }
