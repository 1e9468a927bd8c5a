"""Break down how a change feed restates previously reported revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when, zeroifnull

from tillworks.functions.dates import month_label, month_start
from tillworks.functions.measures import money_total
from tillworks.operators.upsert import newest_versions

RESTATEMENT_COMPONENTS = (
    "stored_revenue",
    "new_lines",
    "corrections",
    "moved_in",
    "moved_out",
)


def monthly_restatements(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Return each order month's post-merge sales (``restated_revenue``) and the five components that sum to it.

    ``corrections`` is the sales change for lines that stay in the same month. If a line changes month, its old
    sales are subtracted from the old month (a negative ``moved_out``) and its new sales are added to the new month.
    Undated lines are grouped under a null month. Nothing is written, so this can be used to preview a merge.
    """
    columns = ["row_id", month_start().alias("month"), "sales"]
    stored_lines = lines.select(*columns)
    latest_changes = newest_versions(feed.select(*columns, "change_id"))
    # An inner join lets Spark broadcast a small feed. It only returns matches, so every changed line is first
    # counted as an insert, and that entry is reversed for lines that match a stored row.
    updated_lines = stored_lines.toDF("row_id", "old_month", "old_sales").join(
        latest_changes, "row_id"
    )
    old_sales = zeroifnull("old_sales")
    new_sales = zeroifnull("sales")
    is_same_month = col("month").eqNullSafe(col("old_month"))
    adjustments = array(
        _restatement_entry("month", "new_lines", -new_sales),
        _restatement_entry(
            "month", "corrections", when(is_same_month, new_sales - old_sales)
        ),
        _restatement_entry("month", "moved_in", when(~is_same_month, new_sales)),
        _restatement_entry("old_month", "moved_out", when(~is_same_month, -old_sales)),
    )
    entries = (
        updated_lines.select(explode(adjustments).alias("entry"))
        .union(
            stored_lines.select(
                _restatement_entry("month", "stored_revenue", col("sales"))
            )
        )
        .union(
            latest_changes.select(
                _restatement_entry("month", "new_lines", col("sales"))
            )
        )
        .select("entry.*")
    )
    monthly_totals = entries.groupBy("month").agg(
        *(
            money_total(when(col("cause") == cause, col("amount"))).alias(cause)
            for cause in RESTATEMENT_COMPONENTS
        ),
        money_total("amount").alias("restated_revenue"),
    )
    return monthly_totals.select(
        month_label("month").alias("order_month"),
        *RESTATEMENT_COMPONENTS,
        "restated_revenue",
    )


def _restatement_entry(month_column: str, cause: str, amount: Column) -> Column:
    return struct(
        col(month_column).alias("month"),
        lit(cause).alias("cause"),
        amount.alias("amount"),
    )
