"""Streaming jobs that upsert order lines from the change feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StringType

from tillworks.functions.dates import month_label
from tillworks.functions.measures import total
from tillworks.functions.numbers import percent, decimals_to_doubles
from tillworks.functions.text import strip_column
from tillworks.operators.upsert import planned_upsert
from tillworks.schema import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    VERSIONED_LINE_SCHEMA,
    build_schema,
)
from tillworks.sources.snapshots import Partitions, SnapshotStore
from tillworks.streaming.job import SnapshotJob


class LatestLines(SnapshotJob):
    """Maintain a table of the latest raw version of each order line in the feed."""

    schemas = {"lines": VERSIONED_LINE_SCHEMA}

    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        yield self.committing(stream_df.select(*VERSIONED_LINE_SCHEMA.names))

    def apply(self, store: SnapshotStore, batch_df: DataFrame) -> dict[str, Partitions]:
        with planned_upsert(store, "lines", batch_df) as upsert:
            return {"lines": upsert.write(store, "lines")} if upsert else {}

    def result(self) -> DataFrame:
        return self.open_store().read("lines")


class LiveMonthlyTrend(SnapshotJob):
    """Incrementally maintain totals by month and region as order lines are corrected or change group.

    Each line's contribution is stored alongside the totals. A newer version adds its contribution and
    retracts the previous one. Exact decimal arithmetic prevents drift, so the totals never need recomputing.
    Replays are idempotent, because a replayed version is no newer than the stored one.
    """

    GROUP = ("order_month", "region")
    SUMS = {
        "total_revenue": "sales",
        "total_profit": "profit",
        "total_units": "quantity",
    }

    _group = build_schema(order_month=StringType(), region=StringType())
    schemas = {
        "contributions": build_schema(
            _group,
            row_id=LongType(),
            change_id=LongType(),
            sales=MONEY_TYPE,
            profit=MONEY_TYPE,
            quantity=IntegerType(),
        ),
        "totals": build_schema(
            _group,
            line_count=LongType(),
            total_revenue=MONEY_TOTAL_TYPE,
            total_profit=MONEY_TOTAL_TYPE,
            total_units=LongType(),
        ),
    }

    def writers(self, stream_df: DataFrame) -> Iterator[DataStreamWriter]:
        keyed_df = stream_df.withColumns(
            {"order_month": month_label("order_date"), "region": strip_column("region")}
        )
        yield self.committing(keyed_df.select(*self.schemas["contributions"].names))

    def apply(self, store: SnapshotStore, batch_df: DataFrame) -> dict[str, Partitions]:
        with planned_upsert(
            store, "contributions", batch_df, recall=[*self.GROUP, *self.SUMS.values()]
        ) as upsert:
            if upsert is None:
                return {}
            totals_df = self._adjusted(store.read("totals"), upsert.accepted)
            return {
                "contributions": upsert.write(store, "contributions"),
                "totals": store.write("totals", totals_df),
            }

    def result(self) -> DataFrame:
        totals_df = self.open_store().read("totals")
        return decimals_to_doubles(
            totals_df.withColumn(
                "margin_pct", percent(col("total_profit"), col("total_revenue"))
            )
        )

    def _adjusted(self, totals_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        return (
            totals_df.unionByName(self._signed(accepted_df, 1))
            .unionByName(self._signed(accepted_df.select("replaced.*"), -1))
            .groupBy(*self.GROUP)
            .agg(*(total(name).alias(name) for name in ["line_count", *self.SUMS]))
            .filter(col("line_count") > 0)
        )

    def _signed(self, lines_df: DataFrame, sign: int) -> DataFrame:
        factor = lit(sign).cast("bigint")
        signed_amounts = (
            (col(column) * factor).alias(name) for name, column in self.SUMS.items()
        )
        return lines_df.dropna(subset=self.GROUP).select(
            *self.GROUP, factor.alias("line_count"), *signed_amounts
        )
