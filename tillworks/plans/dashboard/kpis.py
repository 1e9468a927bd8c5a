"""Dashboard KPIs: year-over-year changes per slice, display labels and a precomputed cube."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    format_number,
    inline,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from tillworks.functions.measures import headline_margin, total
from tillworks.functions.numbers import (
    percent,
    percent_change,
    ratio,
    ratio_difference,
    rounded_ratio,
    decimals_to_doubles,
)
from tillworks.operators.cube import cube_totals
from tillworks.plans.dashboard.selections import FILTERS
from tillworks.plans.dashboard.slices import Slices


def slice_overview(slices: Slices, whole: DataFrame | None = None) -> DataFrame:
    """Return each selection's coverage of the fact table, including selections that match no rows.

    ``whole`` optionally supplies the precomputed (total_rows, total_customers) of the full fact table.
    """
    monthly_df = slices.totals("order_month").select(
        "selection_id", "order_month", "lines"
    )
    if whole is None:
        whole = slices.fact.agg(count("*"), count_distinct("customer_id")).toDF(
            "total_rows", "total_customers"
        )
    grand_totals_df = whole.withColumn("selection_id", explode(slices.ids))
    return (
        monthly_df.unionByName(grand_totals_df, allowMissingColumns=True)
        .groupBy("selection_id")
        .agg(
            F.max("total_rows").alias("total_rows"),
            F.max("total_customers").alias("total_customers"),
            total("lines").alias("slice_rows"),
            count("order_month").alias("slice_months"),
            (total("lines") == 0).alias("is_empty"),
        )
    )


def kpi_deltas(slices: Slices) -> DataFrame:
    """Return the five KPIs and their year-over-year changes for each non-empty slice."""
    current, prior = col("now"), col("prior")
    deltas_df = _totals_with_prior_year(slices).select(
        "selection_id",
        "now.revenue",
        "now.profit",
        headline_margin(current.profit, current.revenue).alias("margin_pct"),
        "now.orders",
        current.mean_ship_days.alias("avg_ship_days"),
        percent_change(current.revenue, prior.revenue).alias("revenue_delta_pct"),
        percent_change(current.profit, prior.profit).alias("profit_delta_pct"),
        _margin_change(current, prior).alias("margin_delta_pp"),
        percent_change(current.orders, prior.orders).alias("orders_delta_pct"),
        (current.mean_ship_days - prior.mean_ship_days).alias("ship_days_delta"),
    )
    return decimals_to_doubles(deltas_df)


def kpi_labels(slices: Slices) -> DataFrame:
    """Format the labels of the five metric cards for each non-empty slice, using half-even rounding."""
    current = col("now")
    prior = col("prior")
    one = lit(1)

    def format_integer(metric: str, prefix: str = "") -> Column:
        magnitude = format_number(bround(F.abs(current[metric])), 0)
        return concat(lit(prefix), _sign_prefix(current[metric], ""), magnitude)

    def format_ratio(
        numerator: Column, denominator: Column, unit: str, plus: str = ""
    ) -> Column:
        rounded = rounded_ratio(numerator, denominator, 1, half_even=True)
        return _format_one_decimal(rounded, ratio(numerator, denominator), unit, plus)

    def format_growth(metric: str) -> Column:
        return format_ratio(
            (current[metric] - prior[metric]) * 100, prior[metric], "%", plus="+"
        )

    def format_delta(
        current_ratio: tuple[Column, Column],
        prior_ratio: tuple[Column, Column],
        unit: str,
    ) -> Column:
        delta_array = array(ratio_difference(current_ratio, prior_ratio, 1))
        return transform(
            delta_array, lambda x: _format_one_decimal(bround(x, 1), x, unit, plus="+")
        )[0]

    margin_label = coalesce(
        format_ratio(current.profit * 100, current.revenue, "%"),
        format_ratio(lit(0), one, "%"),
    )
    is_zero_revenue = current.revenue == 0
    margin_delta_label = format_delta(
        (
            when(is_zero_revenue, 0).otherwise(current.profit * 100),
            when(is_zero_revenue, 1).otherwise(current.revenue),
        ),
        (prior.profit * 100, when(prior.revenue > 0, prior.revenue)),
        "pp",
    )
    cards = {
        "Total Revenue": (format_integer("revenue", "$"), format_growth("revenue")),
        "Total Profit": (format_integer("profit", "$"), format_growth("profit")),
        "Avg Margin %": (margin_label, margin_delta_label),
        "Total Orders": (format_integer("orders"), format_growth("orders")),
        "Avg Ship Days": (
            format_ratio(current.ship_days_sum, current.ship_days_count, ""),
            format_delta(
                *(
                    (period.ship_days_sum, period.ship_days_count)
                    for period in (current, prior)
                ),
                " days",
            ),
        ),
    }
    card_structs = [
        struct(
            lit(metric).alias("metric"),
            value.alias("value_label"),
            concat(delta, lit(" vs prior yr")).alias("delta_label"),
        )
        for metric, (value, delta) in cards.items()
    ]
    return _totals_with_prior_year(slices).select(
        "selection_id", inline(array(*card_structs))
    )


def kpi_cube(fact: DataFrame) -> DataFrame:
    """Compute a KPI cube over all filter dimensions. A null dimension value means that dimension is unfiltered."""
    dimensions = list(FILTERS.values())
    lines_df = fact.withColumns(
        {"line_count": lit(1), "shipped": isnotnull("ship_days").cast("int")}
    )
    cube_df = cube_totals(
        lines_df,
        dimensions,
        sums=["line_count", "revenue", "profit", "ship_days", "shipped"],
        distinct={"orders": "order_id", "customers": "customer_id"},
    )
    kpis_df = cube_df.select(
        *dimensions,
        "line_count",
        "revenue",
        "profit",
        headline_margin(col("profit"), col("revenue")).alias("margin_pct"),
        "orders",
        "customers",
        ratio(col("ship_days"), col("shipped")).alias("avg_ship_days"),
    )
    return decimals_to_doubles(kpis_df)


def _totals_with_prior_year(slices: Slices) -> DataFrame:
    """Return each non-empty slice's totals in ``now`` and its prior-year totals in ``prior`` (null if no data)."""
    totals_df = slices.with_prior_years().totals(orders=True)
    metrics = struct(*totals_df.columns)
    is_prior = col("is_prior")
    paired_df = totals_df.groupBy("selection_id").agg(
        F.max(when(~is_prior, metrics)).alias("now"),
        F.max(when(is_prior, metrics)).alias("prior"),
    )
    return paired_df.filter(isnotnull("now"))


def _margin_change(current: Column, prior: Column) -> Column:
    """Return the margin change in percentage points, or null if prior revenue is not positive (no valid baseline)."""
    return when(
        prior.revenue > 0,
        headline_margin(current.profit, current.revenue)
        - percent(prior.profit, prior.revenue),
    )


def _sign_prefix(value: Column, plus: str) -> Column:
    return when(value < 0, "-").otherwise(plus)


def _format_one_decimal(
    rounded: Column, unrounded: Column, unit: str, plus: str
) -> Column:
    """Format to one decimal place. The sign comes from the unrounded value, so a small negative renders as -0.0."""
    return concat(
        _sign_prefix(unrounded, plus),
        F.abs(rounded).cast("decimal(38,1)").cast("string"),
        lit(unit),
    )
