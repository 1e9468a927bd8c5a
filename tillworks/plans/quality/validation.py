"""Checks for nulls, duplicate order-product pairs and business rule violations. Text should already be stripped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    concat,
    explode,
    expr,
    format_string,
    getbit,
    inline,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    struct,
    transform,
    when,
)

from tillworks.functions.measures import total
from tillworks.functions.rules import (
    MAX_DISCOUNT,
    RULES,
    rule_violation_flags,
    is_anomaly,
)
from tillworks.operators.rollups import alias_columns

FLAGGED_SAMPLE_SIZE = 10
FAULT_PATTERN_COLUMN = "fault_pattern"
TOTAL_COLUMNS = (
    "total_anomalies",
    "total_rows",
    "clean_rows",
    "rule_hits",
    "rows_minus_hits",
)

# The title and severity of each counter in the quality report.
CHECKS = {
    "duplicate_order_product": ("Duplicate Order ID + Product ID", "Info"),
    "sales_lte_zero": ("Sales <= 0", "Anomaly"),
    "discount_out_of_range": (f"Discount outside 0–{MAX_DISCOUNT}", "Anomaly"),
    "quantity_lte_zero": ("Quantity <= 0", "Anomaly"),
    "profit_exceeds_sales": ("Profit > Sales (impossible margin)", "Anomaly"),
}
NULL_CHECK_PREFIX = "Null values — "


def flag_anomalies(lines: DataFrame) -> DataFrame:
    """Add a violation flag per rule and ``is_anomaly``. Requires only sales, quantity, discount and profit."""
    return lines.withColumns({**rule_violation_flags(), "is_anomaly": is_anomaly()})


def flagged_sample(lines: DataFrame, size: int = FLAGGED_SAMPLE_SIZE) -> DataFrame:
    """Return the first ``size`` anomalous lines, ordered by ``row_id``."""
    columns = [
        "row_id",
        "order_id",
        "product_name",
        "sales",
        "profit",
        "discount",
        "quantity",
        "is_anomaly",
    ]
    return (
        flag_anomalies(lines)
        .filter("is_anomaly")
        .select(*columns)
        .orderBy(asc_nulls_last("row_id"))
        .limit(size)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls in each column that has any."""
    counts = df.agg(
        _null_counts({name: F.count_if(isnull(name)) for name in df.columns})
    )
    return counts.select(explode("null_counts").alias("column_name", "null_count"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return the order-product pairs that occur on more than one line. Null IDs are treated as equal."""
    pairs = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("line_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return pairs.filter(col("line_count") > 1)


def quality_totals(lines: DataFrame) -> DataFrame:
    """Return the flagged and clean totals as a single row, without shuffling the lines.

    ``total_anomalies`` counts a flagged line once. ``rule_hits`` counts it once per violated rule, so
    ``rows_minus_hits`` undercounts the clean lines and can be negative.
    """
    return quality_counters(lines).select(*TOTAL_COLUMNS)


def validation_summary(
    lines: DataFrame, pattern_counts: DataFrame | None = None
) -> DataFrame:
    """Return one row with null, duplicate and per-rule violation counts, plus the :func:`quality_totals`."""
    formatted_counts = transform(
        map_entries("null_counts"),
        lambda entry: format_string("%s=%d", entry.key, entry.value),
    )
    return quality_counters(lines, pattern_counts).withColumn(
        "null_counts", array_join(formatted_counts, ",")
    )


def quality_report(fact: DataFrame) -> DataFrame:
    """Return a warning per column with nulls, followed by the duplicate and rule checks, including zero counts."""
    return report_of(quality_counters(fact))


def report_of(counters: DataFrame) -> DataFrame:
    """Build the :func:`quality_report` from the output of :func:`quality_counters`."""

    def build_report_row(title: Column, count: Column, severity: str) -> Column:
        return struct(
            title.alias("check_name"),
            count.alias("row_count"),
            lit(severity).alias("severity"),
        )

    null_warnings = transform(
        map_entries("null_counts"),
        lambda entry: build_report_row(
            concat(lit(NULL_CHECK_PREFIX), entry.key), entry.value, "Warning"
        ),
    )
    check_results = array(
        *(
            build_report_row(lit(title), col(name), severity)
            for name, (title, severity) in CHECKS.items()
        )
    )
    return counters.select(inline(concat(null_warnings, check_results)))


def fault_pattern(columns: Sequence[str]) -> Column:
    """Encode a line's failed checks as a bitmask: one bit per rule, then one null bit for each of ``columns``."""
    failure_conditions = [*RULES.values(), *(f"`{name}` IS NULL" for name in columns)]
    return expr(
        " + ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(failure_conditions)
        )
    )


def quality_counters(
    lines: DataFrame, pattern_counts: DataFrame | None = None
) -> DataFrame:
    """Return all quality counters as a single row. Only the two ID columns are shuffled, to count duplicates.

    The other counters need a separate scan unless ``pattern_counts`` has a ``lines`` count per :func:`fault_pattern`.
    """
    if pattern_counts is None:
        source = lines
        count_if = F.count_if
        anomaly_flag = is_anomaly()
        failure_conditions = [
            *rule_violation_flags().values(),
            *map(isnull, lines.columns),
        ]
    else:
        source = pattern_counts
        anomaly_flag = col(FAULT_PATTERN_COLUMN) % 2 ** len(RULES) > 0
        failure_conditions = [
            getbit(FAULT_PATTERN_COLUMN, lit(bit)) == 1
            for bit in range(len(RULES) + len(lines.columns))
        ]

        def count_if(condition: Column) -> Column:
            return total(when(condition, col("lines")))

    counts = list(map(count_if, failure_conditions))
    rule_hits = sum(counts[: len(RULES)])
    row_count = count_if(lit(True))
    anomaly_count = count_if(anomaly_flag)
    duplicate_count = (
        lines.groupBy("order_id", "product_id")
        .count()
        .filter(col("count") > 1)
        .agg(total("count"))
    )
    return source.agg(
        _null_counts(dict(zip(lines.columns, counts[len(RULES) :]))),
        duplicate_count.scalar().alias("duplicate_order_product"),
        *alias_columns(dict(zip(RULES, counts))),
        *alias_columns(
            dict(
                zip(
                    TOTAL_COLUMNS,
                    [
                        anomaly_count,
                        row_count,
                        row_count - anomaly_count,
                        rule_hits,
                        row_count - rule_hits,
                    ],
                )
            )
        ),
    )


def _null_counts(counts: dict[str, Column]) -> Column:
    """Build a map of column name to null count, in schema order, omitting columns without nulls."""
    counts_by_column = map_from_arrays(lit(list(counts)), array(*counts.values()))
    return map_filter(counts_by_column, lambda _, count: count > 0).alias("null_counts")
