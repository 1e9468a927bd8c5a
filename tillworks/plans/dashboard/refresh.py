"""Dashboard refresh job: read the published fact table and write one table per panel."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from tillworks.functions.measures import money_total
from tillworks.operators.rollups import materialize_rollups
from tillworks.plans.batch.fact import fact_format, read_fact
from tillworks.plans.batch.summary import read_summary
from tillworks.plans.dashboard import discounts, kpis, panels
from tillworks.plans.dashboard.selections import (
    FILTERS,
    Selection,
    filter_options,
    selection_batches,
)
from tillworks.plans.dashboard.slices import (
    Slices,
    additive_aggregates,
    build_order_count_rollup,
)
from tillworks.plans.quality import validation
from tillworks.schema import MONEY_TOTAL_TYPE
from tillworks.session import run_concurrently
from tillworks.sources import storage
from tillworks.sources.published import publication, publish
from tillworks.sources.us_states import us_state_codes
from tillworks.sources.workspace import Stager, staging

DASHBOARD_FOLDER = "dashboard"
METRIC_CARDS_PANEL = "metric_cards"

PanelBuilders = dict[str, Callable[[], DataFrame]]

# Panels built directly from a slice's order lines, mapped to their revenue column (None if they have none).
REVENUE_COLUMNS = {
    "kpis": "revenue",
    "months": "total_revenue",
    "regions": "total_revenue",
    "categories": "revenue",
    "segments": "revenue",
    "states": "total_revenue",
    "region_years": "total_revenue",
    "subcategories": "total_revenue",
    "top_subcategories": "total_revenue",
    "top_customers": "total_revenue",
    "bottom_subcategories": None,
    "ship_modes": None,
    "scatter": None,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dashboard:
    """The result of a refresh: the published panel tables and the IDs of selections that match no rows."""

    tables: dict[str, DataFrame]
    empty_selections: list[int]

    def control_totals(self) -> DataFrame:
        """Return row count and revenue per non-empty slice and ``REVENUE_COLUMNS`` panel, including empty panels."""
        expected_df = self.tables["kpis"].select(
            "selection_id",
            explode(lit(list(REVENUE_COLUMNS))).alias("panel"),
            lit(0).alias("rows"),
        )
        panel_dfs = [
            self.tables[panel].select(
                "selection_id",
                lit(panel).alias("panel"),
                lit(1).alias("rows"),
                expr(column or "NULL").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            )
            for panel, column in REVENUE_COLUMNS.items()
        ]
        has_revenue = col("panel").isin(
            [panel for panel, column in REVENUE_COLUMNS.items() if column]
        )
        return (
            reduce(DataFrame.union, panel_dfs)
            .unionByName(expected_df, allowMissingColumns=True)
            .groupBy("selection_id", "panel")
            .agg(
                F.sum("rows").alias("row_count"),
                when(has_revenue, money_total("revenue")).alias("total_revenue"),
            )
        )


def refresh_dashboard(
    spark: SparkSession,
    published_folder: str,
    selections: Sequence[Selection],
    state_codes: DataFrame | None = None,
    output_folder: str | None = None,
) -> Dashboard:
    """Write every panel table as Parquet, by default under ``dashboard`` in the published folder.

    Raises ``NotPublishedError`` if the batch job has not published its fact and summary tables. A CSV fact table
    is parsed only once, and most panels are aggregated from small rollups of it. ``state_codes`` defaults to the
    US postal abbreviations.
    """
    return _refresh(spark, published_folder, [selections], state_codes, output_folder)


def refresh_saved_selections(
    published_folder: str,
    selections_df: DataFrame,
    state_codes: DataFrame | None = None,
    output_folder: str | None = None,
) -> Dashboard:
    """Like :func:`refresh_dashboard`, but process a table of saved selections in batches, with one table per panel."""
    return _refresh(
        selections_df.sparkSession,
        published_folder,
        selection_batches(selections_df),
        state_codes,
        output_folder,
    )


def _refresh(
    spark: SparkSession,
    published_folder: str,
    batches: Iterable[Sequence[Selection]],
    state_codes: DataFrame | None,
    output_folder: str | None,
) -> Dashboard:
    """Refresh the panel tables. The first batch of selections overwrites them and later batches append."""
    fact = read_fact(spark, published_folder)
    summary_df = read_summary(spark, published_folder)
    state_codes = us_state_codes(spark) if state_codes is None else state_codes
    output_folder = output_folder or storage.join_path(
        published_folder, DASHBOARD_FOLDER
    )
    tables = {}

    def publish_panel(name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        return publish(builder(), output_folder, name, "parquet", append=name in tables)

    with staging(spark, "dashboard") as stage:
        if fact_format(spark, published_folder) == "csv":
            fact = stage(fact)
        rollup_tasks = {
            "sums": partial(_build_rollups_and_counters, fact, stage),
            "shapes": lambda: stage(build_order_count_rollup(fact)),
        }
        (rollups, counters_df), order_rollup_df = run_concurrently(
            spark, rollup_tasks
        ).values()
        grand_totals_df = counters_df.select(
            "total_rows",
            summary_df.select("total_customers").scalar().alias("total_customers"),
        )
        unfiltered_builders = {
            "summary": lambda: summary_df,
            "filter_options": partial(filter_options, rollups[0]),
            "quality_report": partial(validation.report_of, counters_df),
            "quality_totals": partial(counters_df.select, *validation.TOTAL_COLUMNS),
            "flagged_lines": partial(_flagged_lines, fact, rollups[0]),
        }
        with publication(spark, output_folder):
            for batch in batches:
                builders = _panel_builders(
                    Slices(fact, batch, rollups, order_rollup_df),
                    state_codes,
                    grand_totals_df,
                )
                builders |= {} if tables else unfiltered_builders
                tables |= run_concurrently(
                    spark,
                    {
                        name: partial(publish_panel, name, builder)
                        for name, builder in builders.items()
                    },
                )
            tables["scatter_trend"] = publish_panel(
                "scatter_trend", partial(discounts.sample_trend_line, tables["scatter"])
            )

    empty_selection_ids = sorted(
        row.selection_id for row in tables["overview"].filter("is_empty").collect()
    )
    if empty_selection_ids:
        log.warning("No line matches the selections %s", empty_selection_ids)
    return Dashboard(tables, empty_selection_ids)


def _build_rollups_and_counters(
    fact: DataFrame, keep: Stager
) -> tuple[list[DataFrame], DataFrame]:
    """Build the quality counters and three rollups (by the five filter columns plus extra keys) from a shared scan."""
    bucket_key = discounts.sample_bucket_key()
    keyed_df = fact.withColumns(
        {
            **bucket_key,
            validation.FAULT_PATTERN_COLUMN: validation.fault_pattern(fact.columns),
        }
    )
    grouping_sets = [
        [*FILTERS.values(), *keys]
        for keys in (["order_month"], ["state", "sub_category"], bucket_key)
    ]
    first_anomaly = F.min(when(col("is_anomaly"), col("row_id")))
    aggregates = {
        **additive_aggregates(),
        **discounts.moment_aggregates(),
        "first_anomaly": first_anomaly,
    }
    *rollups, fault_patterns_df = materialize_rollups(
        keyed_df, [*grouping_sets, [validation.FAULT_PATTERN_COLUMN]], aggregates, keep
    )
    return rollups, keep(validation.quality_counters(fact, fault_patterns_df))


def _flagged_lines(fact: DataFrame, rollup: DataFrame) -> DataFrame:
    """Sample flagged lines, using the rollup to bound ``row_id`` so Parquet predicate pushdown can skip later rows."""
    sample_size = validation.FLAGGED_SAMPLE_SIZE
    first_anomalies = (
        rollup.select("first_anomaly")
        .dropna()
        .orderBy("first_anomaly")
        .take(sample_size)
    )
    return validation.flagged_sample(
        fact.filter(col("row_id") <= first_anomalies[-1][0])
        if len(first_anomalies) == sample_size
        else fact
    )


def _panel_builders(
    slices: Slices, state_codes: DataFrame, grand_totals_df: DataFrame
) -> PanelBuilders:
    """Return a builder for each panel. The two that must scan the fact table are listed first so they start first."""
    return {
        "scatter": partial(discounts.scatter_sample, slices),
        "top_customers": partial(panels.top_customers, slices),
        "kpis": partial(kpis.kpi_deltas, slices),
        METRIC_CARDS_PANEL: partial(kpis.kpi_labels, slices),
        "months": partial(panels.monthly_trend, slices),
        "ship_modes": partial(panels.ship_mode_summary, slices),
        "overview": partial(kpis.slice_overview, slices, grand_totals_df),
        "discount_trend": partial(discounts.trend_line, slices),
        "regions": partial(panels.region_revenue, slices),
        "categories": partial(panels.category_share, slices),
        "segments": partial(panels.segment_revenue, slices),
        "states": partial(panels.state_revenue, slices, state_codes),
        "region_years": partial(panels.region_year_revenue, slices),
        "growth_matrix": partial(panels.yoy_growth, slices),
        "subcategories": partial(panels.subcategory_performance, slices),
        "category_hierarchy": partial(panels.category_hierarchy, slices),
        "top_subcategories": partial(panels.top_subcategories, slices),
        "bottom_subcategories": partial(panels.bottom_subcategories, slices),
    }
