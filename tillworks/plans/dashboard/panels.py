"""Build the trend, product, regional and customer panel tables. Rows with a null grouping key are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    get,
    grouping,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tillworks.functions.measures import HIGH_MARGIN, MEDIUM_MARGIN
from tillworks.functions.numbers import (
    percent,
    ratio,
    rounded_percent,
    round_for_comparison,
    decimals_to_doubles,
)
from tillworks.operators.ranking import top_n_per_group
from tillworks.plans.dashboard.slices import Slices

LEADERBOARD_SIZE = 10
# Treat a mean this close to a tier boundary as equal to it; floating-point summation order could put it on either side.
TIER_TOLERANCE = 1e-9
SUBCATEGORY_KEYS = ("category", "sub_category")
CUSTOMER_KEYS = ("customer_name", "segment")


def monthly_trend(slices: Slices) -> DataFrame:
    """Return revenue, profit, order count and overall margin (total profit / total revenue) by month."""
    monthly_df = slices.breakdown("order_month", orders=True)
    monthly_df = monthly_df.withColumn("margin", percent(col("profit"), col("revenue")))
    aliases = {
        "total_revenue": "revenue",
        "total_profit": "profit",
        "total_orders": "orders",
        "margin_pct": "margin",
    }
    return _select_panel_columns(monthly_df, "order_month", **aliases).orderBy(
        "selection_id", "order_month"
    )


def region_revenue(slices: Slices) -> DataFrame:
    """Return revenue by region, with a profit tier derived from mean margin that sets the bar colour."""
    margin = col("mean_margin")
    tier = (
        when(margin < -TIER_TOLERANCE, "Loss")
        .when(margin < MEDIUM_MARGIN - TIER_TOLERANCE, "Low")
        .when(margin <= HIGH_MARGIN + TIER_TOLERANCE, "Medium")
        .otherwise("High")
    )
    regions_df = slices.breakdown("region").withColumn("tier", tier)
    panel_df = _select_panel_columns(
        regions_df,
        "region",
        total_revenue="revenue",
        avg_margin="mean_margin",
        tier="tier",
    )
    return panel_df.orderBy("selection_id", "total_revenue", "region")


def category_share(slices: Slices) -> DataFrame:
    """Return each category's share of categorised revenue, along with the slice's total revenue in millions."""
    revenue = col("revenue")
    slice_window = Window.partitionBy("selection_id")
    categories_df = slices.totals("category").withColumns(
        {
            "share_pct": percent(
                revenue, F.sum(when(isnotnull("category"), revenue)).over(slice_window)
            ),
            "total_millions": ratio(F.sum(revenue).over(slice_window), lit(1_000_000)),
        }
    )
    panel_df = _select_panel_columns(
        categories_df.dropna(subset="category"),
        "category",
        "revenue",
        "share_pct",
        "total_millions",
    )
    return panel_df.orderBy("selection_id", desc("revenue"), "category")


def segment_revenue(slices: Slices) -> DataFrame:
    """Return revenue by customer segment."""
    panel_df = _select_panel_columns(slices.breakdown("segment"), "segment", "revenue")
    return panel_df.orderBy("selection_id", desc("revenue"), "segment")


def subcategory_performance(slices: Slices) -> DataFrame:
    """Return revenue, profit, units and mean margin by sub-category."""
    return _select_panel_columns(
        slices.breakdown(*SUBCATEGORY_KEYS),
        *SUBCATEGORY_KEYS,
        total_revenue="revenue",
        total_profit="profit",
        total_units="units",
        avg_margin_pct="mean_margin",
    )


def category_hierarchy(slices: Slices) -> DataFrame:
    """Build treemap nodes at sub-category, category and grand total level. Parent margins are revenue-weighted."""
    revenue = col("revenue")
    margin = col("mean_margin")
    is_leaf = grouping("sub_category") == 0
    weighted_margin = ratio(
        F.sum(margin * revenue.cast("double")), F.sum(when(margin.isNotNull(), revenue))
    )
    level = (
        when(is_leaf, "sub_category")
        .when(grouping("category") == 0, "category")
        .otherwise("all")
    )
    group_keys = ["selection_id", *SUBCATEGORY_KEYS]
    nodes_df = (
        slices.breakdown(*SUBCATEGORY_KEYS)
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            F.sum(revenue).alias("revenue"),
            F.sum("units").alias("units"),
            when(is_leaf, F.max(margin)).otherwise(weighted_margin).alias("margin_pct"),
        )
    )
    return _select_panel_columns(
        nodes_df, "level", *SUBCATEGORY_KEYS, "revenue", "units", "margin_pct"
    )


def top_subcategories(slices: Slices, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``count`` sub-categories by revenue."""
    return _top_by_revenue(slices.breakdown(*SUBCATEGORY_KEYS), SUBCATEGORY_KEYS, count)


def bottom_subcategories(slices: Slices, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the bottom ``count`` sub-categories by mean margin, flagging negative margins."""
    margin = round_for_comparison(col("mean_margin"))
    sort_keys = [margin.asc_nulls_last(), *SUBCATEGORY_KEYS]
    bottom_df = top_n_per_group(
        slices.breakdown(*SUBCATEGORY_KEYS), count, sort_keys, ["selection_id"]
    )
    flagged_df = bottom_df.withColumn("loses", (margin < 0).eqNullSafe(True))
    return _select_panel_columns(
        flagged_df,
        "position",
        *SUBCATEGORY_KEYS,
        avg_margin_pct="mean_margin",
        is_negative="loses",
    )


def top_customers(slices: Slices, count: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``count`` customers by revenue. Customers with the same name and segment are grouped together."""
    return _top_by_revenue(
        slices.breakdown(*CUSTOMER_KEYS, numerous=True), CUSTOMER_KEYS, count
    )


def ship_mode_summary(slices: Slices) -> DataFrame:
    """Return order count and mean days to ship by ship mode."""
    ship_modes_df = slices.breakdown("ship_mode", orders=True)
    panel_df = _select_panel_columns(
        ship_modes_df, "ship_mode", order_count="orders", avg_ship_days="mean_ship_days"
    )
    return panel_df.orderBy("selection_id", desc("order_count"), "ship_mode")


def state_revenue(slices: Slices, state_codes: DataFrame) -> DataFrame:
    """Return revenue and mean margin by state, with the state code used by the map (null for unknown states)."""
    states_df = slices.breakdown("state").join(state_codes, "state", "left")
    return _select_panel_columns(
        states_df,
        "state",
        total_revenue="revenue",
        avg_margin_pct="mean_margin",
        state_abbrev="state_abbrev",
    )


def region_year_revenue(slices: Slices) -> DataFrame:
    """Return revenue by year and region."""
    keys = ("order_year", "region")
    return _select_panel_columns(
        slices.breakdown(*keys), *keys, total_revenue="revenue"
    ).orderBy("selection_id", *keys)


def region_year_pivot(slices: Slices, years: Sequence[int] | None = None) -> DataFrame:
    """Pivot regional revenue into one column per year, e.g. ``y2023``. ``years`` defaults to those in the data."""
    grouped = slices.breakdown("order_year", "region").groupBy("selection_id", "region")
    pivoted_df = grouped.pivot(
        "order_year", None if years is None else list(years)
    ).sum("revenue")
    return decimals_to_doubles(
        pivoted_df.withColumnsRenamed(
            {year: f"y{year}" for year in pivoted_df.columns[2:]}
        )
    )


def yoy_growth(slices: Slices) -> DataFrame:
    """Return regional revenue growth between successive years in each slice; null if the region lacks either year.

    The denominator is the absolute value of the earlier revenue, so an increase from a negative base is positive.
    """
    slice_years = sort_array(
        collect_set("order_year").over(Window.partitionBy("selection_id"))
    )
    regions_df = (
        slices.breakdown("order_year", "region")
        .withColumn("years", slice_years)
        .groupBy("selection_id", "region", "years")
        .agg(
            map_from_entries(collect_list(struct("order_year", "revenue"))).alias(
                "revenue_in"
            )
        )
    )
    year_pairs_df = regions_df.select(
        "*", posexplode("years").alias("step", "new_year")
    ).filter(col("step") > 0)
    prior_year = get("years", col("step") - 1)
    current_year = col("new_year")
    prior_revenue = try_element_at("revenue_in", prior_year)
    current_revenue = try_element_at("revenue_in", current_year)
    return year_pairs_df.select(
        "selection_id",
        "region",
        concat_ws("→", prior_year, current_year).alias("year_pair"),
        rounded_percent(
            current_revenue - prior_revenue, F.abs(prior_revenue), 1, half_even=True
        ).alias("growth_pct"),
    )


def growth_matrix(growth_df: DataFrame, selection_id: int) -> DataFrame:
    """Pivot one selection's :func:`yoy_growth` into one row per region and one column per year pair."""
    grouped = growth_df.filter(col("selection_id") == selection_id).groupBy("region")
    return grouped.pivot("year_pair").max("growth_pct").orderBy("region")


def _top_by_revenue(totals: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    top_df = top_n_per_group(totals, count, [desc("revenue"), *keys], ["selection_id"])
    return _select_panel_columns(top_df, "position", *keys, total_revenue="revenue")


def _select_panel_columns(totals: DataFrame, *kept: str, **aliases: str) -> DataFrame:
    """Select ``selection_id``, ``kept`` and ``aliases`` (given as ``alias=source``), casting decimals to doubles."""
    aliased_columns = [col(column).alias(alias) for alias, column in aliases.items()]
    return decimals_to_doubles(totals.select("selection_id", *kept, *aliased_columns))
