"""Incrementally update the repeat-customer rate per segment as new order lines arrive."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when, year
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from tillworks.functions.measures import repeat_rate
from tillworks.functions.text import strip_text
from tillworks.schema import build_schema
from tillworks.sources import storage
from tillworks.streaming.job import AggregationJob

GROUP = build_schema(segment=StringType(), year=IntegerType())
MILESTONE_SCHEMA = build_schema(
    GROUP, customer_id=StringType(), is_repeat=BooleanType()
)


class RepeatCustomers(AggregationJob):
    """Count total customers and repeat customers (two or more orders) within each segment and year.

    A customer has multiple orders exactly when their min and max order IDs differ, so the state is two IDs per
    customer regardless of order volume. The first query maintains that state and logs two milestones: first order
    and repeat order. Spark does not support chained aggregations in update mode, so a second query deduplicates
    and counts the milestones. Both queries read only new data.
    """

    totals_schema = build_schema(
        GROUP, total_customers=LongType(), repeat_customers=LongType()
    )

    def writers(self, stream: DataFrame) -> Iterator[DataStreamWriter]:
        log_path = storage.join_path(self.folder, "milestones")
        storage.make_folder(self.spark, log_path)

        def append_milestones(batch_df: DataFrame, _: int) -> None:
            batch_df.write.parquet(log_path, mode="append")

        yield self._milestones(stream).writeStream.outputMode("update").foreachBatch(
            append_milestones
        )

        milestones = (
            self.spark.readStream.schema(MILESTONE_SCHEMA)
            .parquet(log_path)
            .dropDuplicates()
        )
        yield self.committing(
            milestones.groupBy(*GROUP.names).agg(
                count_if(~col("is_repeat")).alias("total_customers"),
                count_if("is_repeat").alias("repeat_customers"),
            )
        )

    def result(self) -> DataFrame:
        rate = repeat_rate(col("repeat_customers"), col("total_customers"))
        return super().result().withColumn("repeat_customer_rate", rate)

    @staticmethod
    def _milestones(feed: DataFrame) -> DataFrame:
        group_keys = [*GROUP.names, "customer_id"]
        new_lines = strip_text(feed.filter(col("change_type") == "insert")).withColumn(
            "year", year("order_date")
        )
        is_repeat = F.min("order_id") != F.max("order_id")
        milestone_flags = when(is_repeat, lit([False, True])).otherwise(lit([False]))
        customers = (
            new_lines.dropna(subset=group_keys)
            .groupBy(*group_keys)
            .agg(milestone_flags.alias("reached"))
        )
        return customers.select(*group_keys, explode("reached").alias("is_repeat"))
