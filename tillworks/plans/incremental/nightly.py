"""Incrementally load the change feed to update stored order lines and a monthly report."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, last_day, lit
from pyspark.sql.types import DoubleType, LongType, StringType

from tillworks.functions.dates import month_label, utc_date
from tillworks.functions.measures import distinct_count, total
from tillworks.functions.numbers import percent_change, decimals_to_doubles
from tillworks.functions.text import strip_column
from tillworks.operators.periods import previous_period
from tillworks.operators.upsert import PartitionLayout, planned_upsert
from tillworks.schema import MONEY_TOTAL_TYPE, VERSIONED_LINE_SCHEMA, build_schema
from tillworks.sources.snapshots import PARTITION, Partitions, SnapshotStore

LINES_TABLE = "lines"
REPORT_TABLE = "monthly_report"
UNDATED_PARTITION = "undated"

MONTHLY_REPORT_SCHEMA = build_schema(
    order_month=StringType(),
    total_revenue=MONEY_TOTAL_TYPE,
    total_profit=MONEY_TOTAL_TYPE,
    total_orders=LongType(),
    total_units=LongType(),
    mom_revenue_growth_pct=DoubleType(),
)


class NightlyRefresh:
    """Maintain order lines, partitioned by order month, and their monthly report in ``folder``.

    Each load commits its lines, report and cutoff atomically, so an interrupted job resumes from the
    last successful load.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = SnapshotStore(
            spark,
            folder,
            {LINES_TABLE: VERSIONED_LINE_SCHEMA, REPORT_TABLE: MONTHLY_REPORT_SCHEMA},
        )

    @property
    def loaded_until(self) -> datetime | None:
        """The high watermark: the cutoff of the last successful load, if any."""
        cutoff = self.store.progress.get("loaded_until")
        return datetime.fromisoformat(cutoff) if cutoff else None

    def start_from(self, lines: DataFrame) -> None:
        """Write the initial lines and their report if the store has not been initialized."""
        if not self.store.version:
            # Rebalance so that small months are written as one file and large months are split across tasks.
            initial_lines = lines.withColumns(
                {"change_id": lit(None), PARTITION: _month_partition_key()}
            )
            self.store.commit(
                self._with_report(
                    self.store.write(
                        LINES_TABLE, initial_lines.hint("rebalance", PARTITION)
                    )
                )
            )

    def load(self, feed: DataFrame, cutoff: datetime) -> None:
        """Apply changes received since the last load and before ``cutoff``. Naive datetimes are treated as UTC.

        Only affected month partitions, including those that a line moves out of, are rewritten and reaggregated.
        A cutoff at or before the high watermark is a no-op.
        """
        cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
        if watermark := self.loaded_until:
            if cutoff <= watermark:
                return
            feed = feed.filter(col("received_at") >= watermark)
        changes = feed.filter(col("received_at") < cutoff).select(
            *VERSIONED_LINE_SCHEMA.names
        )

        with planned_upsert(
            self.store, LINES_TABLE, changes, lay_out=_monthly_partition_layout
        ) as upsert:
            tables = (
                self._with_report(upsert.write(self.store, LINES_TABLE))
                if upsert
                else {}
            )
        self.store.commit(tables, loaded_until=cutoff.isoformat())

    def lines(self) -> DataFrame:
        """Return the current order lines."""
        return self.store.read(LINES_TABLE)

    def report(self) -> DataFrame:
        """Return monthly totals and revenue growth relative to the previous month with data."""
        return decimals_to_doubles(self.store.read(REPORT_TABLE))

    def _with_report(self, partitions: Partitions) -> dict[str, Partitions]:
        """Write the report, reaggregating only changed months, and return both tables' partitions to commit."""
        changed_months = {
            month
            for month, _ in partitions.items()
            ^ self.store.partitions[LINES_TABLE].items()
        } - {UNDATED_PARTITION}
        lines = self.store.read(
            LINES_TABLE,
            {month: partitions[month] for month in changed_months & partitions.keys()},
        )
        lines = lines.withColumns(
            {
                "order_month": _month_partition_key(),
                "order_id": strip_column("order_id"),
            }
        )
        updated_totals = lines.groupBy("order_month").agg(
            total("sales").alias("total_revenue"),
            total("profit").alias("total_profit"),
            distinct_count("order_id").alias("total_orders"),
            total("quantity").alias("total_units"),
        )
        unchanged_totals = (
            self.store.read(REPORT_TABLE)
            .filter(~col("order_month").isin(changed_months))
            .select(*updated_totals.columns)
        )
        growth = percent_change(
            col("total_revenue"), previous_period("total_revenue", "order_month")
        )
        report = updated_totals.union(unchanged_totals).withColumn(
            "mom_revenue_growth_pct", growth
        )
        return {
            LINES_TABLE: partitions,
            REPORT_TABLE: self.store.write(REPORT_TABLE, report),
        }


def monthly_cutoffs(feed: DataFrame) -> list[datetime]:
    """Return sorted backfill cutoffs: the exclusive end of each UTC month in which changes were received."""
    cutoff_dates = feed.select(
        date_add(last_day(utc_date("received_at")), 1).alias("day")
    ).distinct()
    return sorted(
        datetime(row.day.year, row.day.month, 1, tzinfo=UTC)
        for row in cutoff_dates.collect()
    )


def _monthly_partition_layout(
    changes: DataFrame, stored: Partitions
) -> PartitionLayout:
    """Return a monthly layout that scans all partitions, since changes do not include a line's previous month."""
    return PartitionLayout(_month_partition_key(), stored)


def _month_partition_key() -> Column:
    return coalesce(month_label("order_date"), lit(UNDATED_PARTITION))
