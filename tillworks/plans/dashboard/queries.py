"""Dashboard queries that run against a data directory for each of its saved selections."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.fact import build_fact, enrich, write_fact
from tillworks.plans.batch.summary import write_summary
from tillworks.plans.dashboard import discounts, kpis, panels, selections
from tillworks.plans.dashboard.refresh import (
    METRIC_CARDS_PANEL,
    DASHBOARD_FOLDER,
    refresh_saved_selections,
)
from tillworks.plans.dashboard.selections import FILTERS, Selection
from tillworks.plans.dashboard.slices import Slices
from tillworks.session import run_concurrently
from tillworks.sources import storage
from tillworks.sources.published import publication, publish
from tillworks.sources.tables import order_lines, read_table
from tillworks.sources.workspace import new_staging_path

REPORTING_YEARS = (2021, 2022, 2023, 2024)
DEFAULT_SELECTION = Selection(
    years=(2023, 2024),
    regions=("North-East", "Delta Coast"),
    categories=(),
    ship_modes=("Ground Saver", "Priority"),
)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the fact and summary tables, refresh all panels, and return control totals per selection and panel."""
    lines_df, folder = order_lines(spark, data_dir), folder or new_staging_path(
        spark, "published"
    )
    write_tasks = {
        "fact": lambda: write_fact(build_fact(lines_df), folder, "parquet"),
        "summary": lambda: write_summary(enrich(lines_df), folder),
    }
    with publication(spark, folder):
        run_concurrently(spark, write_tasks)
    selections_df = read_table(spark, data_dir, "filter_selections")
    state_codes = read_table(spark, data_dir, "state_codes")
    return refresh_saved_selections(folder, selections_df, state_codes).control_totals()


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values for each of the five filters."""
    return selections.filter_options(_load_fact(spark, data_dir))


def filter_slice(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the order lines matching a selection or its prior-year comparison."""
    lines_df = selections.lines_with_prior_year(_load_fact(spark, data_dir), selection)
    return lines_df.select(
        "row_id", *FILTERS.values(), "sales", "profit", "in_current", "in_prior"
    )


def slice_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each selection's data coverage and whether it is empty."""
    return _build_panel(spark, data_dir, kpis.slice_overview)


def kpi_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each selection's five KPIs with the prior year."""
    return _build_panel(spark, data_dir, kpis.kpi_deltas)


def kpi_labels(
    spark: SparkSession, data_dir: str, year: int = REPORTING_YEARS[-1]
) -> DataFrame:
    """Return one year's KPIs and year-over-year changes, formatted for display."""
    return kpis.kpi_labels(
        Slices(_load_fact(spark, data_dir), [Selection(years=[year])])
    ).drop("selection_id")


def metric_cards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish only the metric cards panel of a full refresh: five cards per saved selection."""
    dashboard_path = storage.join_path(
        folder or new_staging_path(spark, "published"), DASHBOARD_FOLDER
    )
    return publish(
        _build_panel(spark, data_dir, kpis.kpi_labels),
        dashboard_path,
        METRIC_CARDS_PANEL,
        "parquet",
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for every combination of single filter values."""
    return kpis.kpi_cube(_load_fact(spark, data_dir))


def slice_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, order count and overall margin by month."""
    return _build_panel(spark, data_dir, panels.monthly_trend)


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, mean margin and profit tier by region."""
    return _build_panel(spark, data_dir, panels.region_revenue)


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and revenue share by category."""
    return _build_panel(spark, data_dir, panels.category_share)


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer segment."""
    return _build_panel(spark, data_dir, panels.segment_revenue)


def subcategory_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, units and mean margin by sub-category."""
    return _build_panel(spark, data_dir, panels.subcategory_performance)


def category_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and margin by sub-category, by category and overall."""
    return _build_panel(spark, data_dir, panels.category_hierarchy)


def top_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sub-categories by revenue."""
    return _build_panel(spark, data_dir, panels.top_subcategories)


def bottom_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom ten sub-categories by mean margin."""
    return _build_panel(spark, data_dir, panels.bottom_subcategories)


def ship_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and mean days to ship by ship mode."""
    return _build_panel(spark, data_dir, panels.ship_mode_summary)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return _build_panel(spark, data_dir, panels.top_customers)


def region_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by year and region."""
    return _build_panel(spark, data_dir, panels.region_year_revenue)


def region_year_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] | None = REPORTING_YEARS
) -> DataFrame:
    """Pivot regional revenue into one column per year; ``years=None`` uses the years in the data."""
    return _build_panel(spark, data_dir, partial(panels.region_year_pivot, years=years))


def yoy_growth_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regional revenue growth between successive years in each slice."""
    return _build_panel(spark, data_dir, panels.yoy_growth)


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and mean margin by state, with the state code used by the map."""
    state_codes = read_table(spark, data_dir, "state_codes")
    return _build_panel(
        spark, data_dir, partial(panels.state_revenue, state_codes=state_codes)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 2,000 lines per selection, with a linear fit of margin on discount."""
    return _build_panel(spark, data_dir, discounts.scatter_sample)


def scatter_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 evenly spaced points on the regression line of each selection's sample, for the scatter plot."""
    return discounts.sample_trend_line(scatter_sample(spark, data_dir))


def discount_margin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of margin on discount over each full slice."""
    return _build_panel(spark, data_dir, discounts.margin_fit)


def discount_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 50 evenly spaced points on each slice's regression line."""
    return _build_panel(spark, data_dir, discounts.trend_line)


def _load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(order_lines(spark, data_dir))


def _build_panel(
    spark: SparkSession, data_dir: str, builder: Callable[[Slices], DataFrame]
) -> DataFrame:
    fact = _load_fact(spark, data_dir)
    selections_df = read_table(spark, data_dir, "filter_selections")
    return selections.map_selection_batches(
        selections_df, lambda batch: builder(Slices(fact, batch))
    )
