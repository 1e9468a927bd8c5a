"""Monitoring jobs that process each distinct change once, including superseded versions of an order line."""

from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from tillworks.functions.dates import SECONDS_PER_HOUR, utc_date, utc_hour
from tillworks.functions.measures import money_total
from tillworks.functions.rules import RULES, rule_violation_flags, is_anomaly
from tillworks.functions.text import strip_column
from tillworks.plans.batch.fact import flag_high_value
from tillworks.schema import MONEY_TYPE, MONEY_TOTAL_TYPE, build_schema
from tillworks.sources import storage
from tillworks.streaming.job import StreamJob, AggregationJob, deduplicate_changes

BOOKING_WINDOW_DAYS = 7
LATE_AFTER_HOURS = 24


class QualityMonitor(AggregationJob):
    """Count deliveries, distinct changes and violations of each rule by UTC arrival hour."""

    COUNTERS = ("deliveries", "changes", *RULES, "anomalies")

    totals_schema = build_schema(
        received_date=DateType(),
        received_hour=IntegerType(),
        **{name: LongType() for name in COUNTERS},
    )

    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        hour_cols = {
            "received_date": utc_date("received_at"),
            "received_hour": utc_hour("received_at"),
        }
        flag_cols = {
            "changes": lit(True),
            **rule_violation_flags(),
            "anomalies": is_anomaly(),
        }
        deliveries_df = stream_df.withColumns(
            {**hour_cols, **flag_cols, "deliveries": lit(True)}
        )
        changes_df = deduplicate_changes(
            deliveries_df.select("change_id", *hour_cols, *flag_cols)
        )
        combined_df = deliveries_df.select(*hour_cols, "deliveries").unionByName(
            changes_df, allowMissingColumns=True
        )
        yield self.committing(
            combined_df.groupBy(*hour_cols).agg(
                *(count_if(name).alias(name) for name in self.COUNTERS)
            )
        )


class StateBookings(AggregationJob):
    """Aggregate newly booked revenue per state over sliding seven-day windows starting at each UTC midnight.

    Lines that arrive more than a day after booking are counted separately. The stream maintains daily totals
    that are rolled up into windows on read, so each line is aggregated once instead of seven times.
    """

    totals_schema = build_schema(
        day=DateType(),
        state=StringType(),
        line_count=LongType(),
        revenue=MONEY_TOTAL_TYPE,
        late_lines=LongType(),
    )

    def __init__(self, spark: SparkSession, folder: str, state_codes: DataFrame):
        super().__init__(spark, folder)
        self.state_codes = state_codes

    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        delay_micros = unix_micros("received_at") - unix_micros("changed_at")
        bookings_df = stream_df.filter(col("change_type") == "insert").select(
            "change_id",
            utc_date("changed_at").alias("day"),
            strip_column("state").alias("state"),
            (delay_micros > LATE_AFTER_HOURS * SECONDS_PER_HOUR * 1_000_000).alias(
                "is_late"
            ),
            "sales",
        )
        is_on_time = ~col("is_late")
        daily_groups = deduplicate_changes(
            bookings_df.dropna(subset=["day", "state"])
        ).groupBy("day", "state")
        yield self.committing(
            daily_groups.agg(
                count_if(is_on_time).alias("line_count"),
                F.sum(when(is_on_time, col("sales"))).alias("revenue"),
                count_if("is_late").alias("late_lines"),
            )
        )

    def result(self) -> DataFrame:
        exploded_df = (
            super()
            .result()
            .withColumn("age", explode(lit(list(range(BOOKING_WINDOW_DAYS)))))
        )
        window_totals_df = exploded_df.groupBy(
            date_sub("day", "age").alias("window_start"), "state"
        ).agg(
            F.sum("line_count").alias("line_count"),
            money_total("revenue").alias("revenue"),
            F.sum("late_lines").alias("late_lines"),
        )
        enriched_df = window_totals_df.join(self.state_codes, "state", "left")
        return enriched_df.select(
            "window_start",
            "state",
            "state_abbrev",
            "line_count",
            "revenue",
            "late_lines",
        )


class HighValueAlerts(StreamJob):
    """Append an alert for each change whose sales exceed a fixed threshold. A ``None`` threshold disables alerts."""

    ALERT = build_schema(
        change_id=LongType(),
        row_id=LongType(),
        order_id=StringType(),
        sales=MONEY_TYPE,
        threshold=DoubleType(),
        is_loss=BooleanType(),
    )

    def __init__(self, spark: SparkSession, folder: str, threshold: Decimal | None):
        super().__init__(spark, folder)
        self.threshold = threshold
        self.path = storage.join_path(folder, "alerts")

    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        high_value_df = flag_high_value(stream_df, self.threshold).filter(
            "is_high_value_order"
        )
        alerts_df = high_value_df.withColumn(
            "is_loss", (col("profit") < 0).eqNullSafe(True)
        ).select(*self.ALERT.names)
        yield deduplicate_changes(alerts_df).writeStream.format("parquet").option(
            "path", self.path
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.ALERT).parquet(self.path)
