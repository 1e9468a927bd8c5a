"""Data quality tests for the staged order lines and the dimensions derived from them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from tillworks.functions.measures import total
from tillworks.plans.models.staging import DIMENSIONS, dedup_key

NATURAL_KEYS = {
    "product": "product_id",
    "customer": "customer_id",
    "geography": "postal_code",
}


def audit_models(staged: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Run the data quality tests and return one row per test with its checked count, failure count and status."""
    results = [
        _run_line_tests(staged, state_codes),
        _run_uniqueness_test(staged.select(dedup_key().alias("row_hash")), "row_hash"),
        *(
            _run_uniqueness_test(staged.select(*DIMENSIONS[name]).distinct(), key)
            for name, key in NATURAL_KEYS.items()
        ),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("failures") == 0
    )


def _run_line_tests(staged: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Run the row-level tests. Counts are pre-aggregated by state to keep the lookup join small."""
    failure_conditions: dict[str, Column] = {
        "order_date_present": isnull("order_date"),
        "profit_present": isnull("profit"),
        "ship_days_not_negative": col("ship_days") < 0,
    }
    state_counts = staged.groupBy("state").agg(
        count("*").alias("lines"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
    )
    is_unknown_state = isnotnull("state") & isnull("state_abbrev")
    counts = state_counts.join(state_codes, "state", "left").agg(
        total("lines").alias("checked"),
        *(total(name).alias(name) for name in failure_conditions),
        total(when(is_unknown_state, col("lines"))).alias("state_known"),
    )
    return counts.unpivot("checked", None, "test_name", "failures").select(
        "test_name", "checked", "failures"
    )


def _run_uniqueness_test(df: DataFrame, key: str) -> DataFrame:
    """Check that non-null values of ``key`` are unique, counting one failure per duplicated value."""
    key_counts = df.dropna(subset=key).groupBy(key).count()
    return key_counts.agg(
        lit(f"{key}_unique").alias("test_name"),
        count("*").alias("checked"),
        count_if(col("count") > 1).alias("failures"),
    )
