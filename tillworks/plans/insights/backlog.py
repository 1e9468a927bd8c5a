"""Compute the daily shipping backlog.

Instead of being exploded into one row per open day, each line contributes an opening and a closing delta. The backlog
is the running sum of the daily deltas, so window partitions hold one row per day regardless of the number of lines.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    unix_date,
)

from tillworks.functions.measures import total
from tillworks.operators.rollups import alias_columns

LANE_KEYS = ("region", "ship_mode")
_BACKLOG_METRICS = ("open_lines", "no_ship_date_lines", "open_orders", "open_revenue")


def shipping_backlog(fact: DataFrame) -> DataFrame:
    """Return open lines, orders, revenue and the longest wait for each day, region and ship mode with a backlog.

    A line is open from its order date (inclusive) to its ship date (exclusive). Without a ship date, it stays open
    through the latest order date in the dataset. Null regions and ship modes form their own groups.
    """
    start = unix_date("order_date")
    end_exclusive = fact.agg(unix_date(F.max("order_date")) + 1).first()[0]
    line_intervals = fact.withColumns(
        {"start": start, "end": least(unix_date("ship_date"), lit(end_exclusive))}
    )
    open_lines = line_intervals.filter(col("start") < col("end"))

    interval_totals = open_lines.groupBy(*LANE_KEYS, "start", "end").agg(
        count("*").alias("open_lines"),
        count_if(isnull("ship_date")).alias("no_ship_date_lines"),
        total("sales").alias("open_revenue"),
    )
    order_intervals = _oldest_open_intervals(
        open_lines.dropna(subset="order_id"), *LANE_KEYS, "order_id"
    ).withColumn("open_orders", lit(1))
    open_days = _oldest_open_intervals(open_lines, *LANE_KEYS).select(
        *LANE_KEYS, explode(sequence("start", col("end") - 1)).alias("day"), "ordered"
    )
    delta_dfs = [
        _intervals_to_deltas(
            interval_totals, "open_lines", "no_ship_date_lines", "open_revenue"
        ),
        _intervals_to_deltas(order_intervals, "open_orders"),
    ]
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        delta_dfs,
        open_days,
    )
    daily_deltas = events.groupBy(*LANE_KEYS, "day").agg(
        F.min("ordered").alias("ordered"),
        *alias_columns({n: total(n) for n in _BACKLOG_METRICS}),
    )

    running_window = Window.partitionBy(*LANE_KEYS).orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in _BACKLOG_METRICS}
    ).dropna(subset="ordered")
    return running_totals.withColumn(
        "open_revenue", col("open_revenue").cast("double")
    ).select(
        date_from_unix_date("day").alias("backlog_date"),
        *LANE_KEYS,
        *_BACKLOG_METRICS,
        (col("day") - col("ordered")).alias("longest_wait_days"),
    )


def _oldest_open_intervals(lines: DataFrame, *keys: str) -> DataFrame:
    """Return disjoint backlog intervals per group, with the order day of the oldest open line as ``ordered``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("ordered")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = lines.groupBy(*keys, col("start").alias("ordered")).agg(
        F.max("end").alias("end")
    )
    return intervals.withColumn(
        "start", greatest("ordered", F.max("end").over(preceding_window))
    ).filter("start < end")


def _intervals_to_deltas(intervals: DataFrame, *metrics: str) -> DataFrame:
    """Convert each interval to two deltas that add its ``metrics`` at the start and subtract them at the end."""

    def build_delta(day_column: str, values: list[Column]) -> Column:
        return struct(
            col(day_column).alias("day"), *alias_columns(dict(zip(metrics, values)))
        )

    increments = [col(name) for name in metrics]
    decrements = [-col(name) for name in metrics]
    return intervals.select(
        *LANE_KEYS,
        inline(array(build_delta("start", increments), build_delta("end", decrements))),
    )
