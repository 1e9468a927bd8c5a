"""Aggregates for the reports and the summary, computed on demand per output or precomputed once and shared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from tillworks.functions.dates import month_start
from tillworks.functions.measures import distinct_count, total
from tillworks.operators.rollups import alias_columns, materialize_rollups
from tillworks.plans.quality.validation import FAULT_PATTERN_COLUMN, fault_pattern
from tillworks.schema import LINE_COLUMNS
from tillworks.session import run_concurrently
from tillworks.sources.workspace import Stager

LABELS = ("month", "region", "category", "segment", "state")
PRODUCT_KEYS = ("category", "sub_category", "product_name")
SEGMENT_YEAR_KEYS = ("segment", "year")
# Grouping sets with shared distinct counts. At the month grain, only orders are counted.
GROUPING_SETS = ((), ("month",), ("region", "year"), SEGMENT_YEAR_KEYS)

_GROUPING_KEYS = ("month", "year", "region", "segment")
_DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_id",
}


class Totals:
    """Aggregates computed directly from the fact table. Spark prunes any metrics the caller does not use."""

    def __init__(self, fact: DataFrame):
        self.lines = fact.withColumns(
            {"month": month_start(), "year": col("order_year")}
        )

    @staticmethod
    def of(source: "DataFrame | Totals") -> "Totals":
        """Wrap a fact DataFrame in ``Totals``, or return an existing instance unchanged."""
        return source if isinstance(source, Totals) else Totals(source)

    def by(self, *keys: str) -> DataFrame:
        """Return sums, date range and distinct order, customer and product counts by ``keys``, excluding null keys."""
        count_aggs = {
            name: distinct_count(column)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        }
        return (
            self.lines.dropna(subset=keys)
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    _sum_aggregates() | _date_range_aggregates() | count_aggs
                )
            )
        )

    def by_product(self) -> DataFrame:
        """Return sums and distinct order counts by ``PRODUCT_KEYS``, including null keys."""
        return self.lines.groupBy(*PRODUCT_KEYS).agg(
            *alias_columns(_sum_aggregates()),
            distinct_count("order_id").alias("orders"),
        )

    def by_labels(self, *dimensions: str) -> DataFrame:
        """Return sums grouped by ``dimensions``, including null keys."""
        return self.lines.groupBy(*dimensions).agg(*alias_columns(_sum_aggregates()))

    def by_labels_or_name(self) -> DataFrame:
        """Return sums for two grouping sets, ``LABELS`` and ``product_name``. Each set covers all order lines."""
        return self.lines.groupingSets(
            [list(LABELS), ["product_name"]], *LABELS, "product_name"
        ).agg(*alias_columns(_sum_aggregates()))

    def loyalty(self) -> DataFrame:
        """Count distinct customers (``buyers``) and repeat customers (``repeat_buyers``) per segment and year."""
        customers_df = self.lines.groupBy(*SEGMENT_YEAR_KEYS, "customer_id").agg(
            _has_multiple_orders().alias("repeats")
        )
        repeat_customer_id = when(col("repeats"), col("customer_id"))
        return customers_df.groupBy(*SEGMENT_YEAR_KEYS).agg(
            count("customer_id").alias("buyers"),
            count(repeat_customer_id).alias("repeat_buyers"),
        )


class SharedTotals(Totals):
    """All aggregates for a batch run, materialized in three passes. Each ID is shuffled once for all ``GROUPING_SETS``.

    ``patterns`` holds row counts per fault pattern, for the validation summary.
    """

    def __init__(self, fact: DataFrame, stager: Stager):
        super().__init__(fact)
        flagged_df, products_df = (
            self.lines.withColumn(FAULT_PATTERN_COLUMN, fault_pattern(LINE_COLUMNS)),
            super().by_product(),
        )
        jobs = {
            "sums": lambda: materialize_rollups(
                flagged_df,
                [(*LABELS, "year"), [FAULT_PATTERN_COLUMN]],
                _sum_aggregates() | _date_range_aggregates(),
                stager,
            ),
            "counts": lambda: stager(_distinct_counts(self.lines)),
            "products": lambda: stager(products_df),
        }
        (self.cells, self.patterns), self.counts, self.products = run_concurrently(
            fact.sparkSession, jobs
        ).values()

    def by(self, *keys: str) -> DataFrame:
        counts_df = self.counts.filter(col("scope") == GROUPING_SETS.index(keys))
        partials_df = self.cells.unionByName(
            counts_df, allowMissingColumns=True
        ).dropna(subset=keys)
        sum_aggs = {
            name: total(name) for name in [*_sum_aggregates(), *_DISTINCT_COUNT_COLUMNS]
        }
        date_aggs = {"first_date": F.min("first_date"), "last_date": F.max("last_date")}
        return partials_df.groupBy(*keys).agg(*alias_columns(sum_aggs | date_aggs))

    def by_product(self) -> DataFrame:
        return self.products

    def by_labels_or_name(self) -> DataFrame:
        return self.cells.unionByName(
            self.products.select("product_name", *_sum_aggregates()),
            allowMissingColumns=True,
        )

    def loyalty(self) -> DataFrame:
        counts_df = self.counts.filter(
            col("scope") == GROUPING_SETS.index(SEGMENT_YEAR_KEYS)
        )
        return counts_df.select(
            *SEGMENT_YEAR_KEYS, col("customers").alias("buyers"), "repeat_buyers"
        )


def _sum_aggregates() -> dict[str, Column]:
    return {
        "lines": count("*"),
        "revenue": total("revenue"),
        "profit": total("profit"),
        "units": total("quantity"),
        "margin_sum": total("margin_pct"),
        "margins": count("margin_pct"),
        "revenue_of_orders": total(when(isnotnull("order_id"), col("revenue"))),
        "days": total("ship_days"),
        "shipped": count("ship_days"),
    }


def _date_range_aggregates() -> dict[str, Column]:
    return {"first_date": F.min("order_date"), "last_date": F.max("order_date")}


def _has_multiple_orders() -> Column:
    return F.min("order_id") != F.max("order_id")


def _distinct_counts(lines_df: DataFrame) -> DataFrame:
    """Return distinct counts, with one row per group in each grouping set.

    Collects the few key combinations each ID occurs in, then counts the ID once in every matching group.
    Repeat customers are defined per segment and year, so their deduplication key also includes those columns.
    """
    null_month = lit(None).cast("date")

    def build_id_struct(
        kind: str, id_col: str, month: Column, track_repeats: bool = False
    ) -> Column:
        key_struct = struct(month.alias("month"), "year", "region", "segment")
        repeat_cols = when(lit(track_repeats), struct(*SEGMENT_YEAR_KEYS)), when(
            lit(track_repeats), col("order_id")
        )
        fields = {
            "kind": lit(kind),
            "id": col(id_col),
            "cell": key_struct,
            "within": repeat_cols[0],
            "order_id": repeat_cols[1],
        }
        return struct(*alias_columns(fields))

    def expand_grouping_sets(key_struct: Column) -> Column:
        def project_keys(grouping_set: tuple[str, ...]) -> list[Column]:
            return alias_columns(
                {
                    key: when(lit(key in grouping_set), key_struct[key])
                    for key in _GROUPING_KEYS
                }
            )

        return array(
            *(
                struct(lit(i).alias("scope"), *project_keys(keys))
                for i, keys in enumerate(GROUPING_SETS)
            )
        )

    id_structs = array(
        build_id_struct("orders", "order_id", col("month")),
        build_id_struct("customers", "customer_id", null_month),
        build_id_struct("products", "product_id", null_month),
        build_id_struct("buyers", "customer_id", null_month, track_repeats=True),
    )
    grouped_by_id = lines_df.select(inline(id_structs)).groupBy("kind", "id", "within")
    distinct_ids_df = grouped_by_id.agg(
        collect_set("cell").alias("cells"), _has_multiple_orders().alias("repeats")
    )
    exploded_df = distinct_ids_df.select(
        "*", inline(array_distinct(flatten(transform("cells", expand_grouping_sets))))
    )
    return exploded_df.groupBy("scope", *_GROUPING_KEYS).agg(
        *(
            count(when(col("kind") == kind, col("id"))).alias(kind)
            for kind in _DISTINCT_COUNT_COLUMNS
        ),
        count(when(col("repeats"), col("id"))).alias("repeat_buyers"),
    )
