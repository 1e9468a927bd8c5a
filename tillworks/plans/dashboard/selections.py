"""Dashboard filter options, selections and their row predicates."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from tillworks.sources.workspace import checkpoint

# Maps each Selection filter field to the fact table column it filters.
FILTERS = {
    "years": "order_year",
    "regions": "region",
    "categories": "category",
    "segments": "segment",
    "ship_modes": "ship_mode",
}
SELECTIONS_PER_SCAN = 500


@dataclass(frozen=True)
class Selection:
    """Filters combined with AND. A missing or empty filter matches all rows; otherwise nulls never match."""

    selection_id: int = 0
    years: Sequence[int | None] | None = None
    regions: Sequence[str | None] | None = None
    categories: Sequence[str | None] | None = None
    segments: Sequence[str | None] | None = None
    ship_modes: Sequence[str | None] | None = None
    is_prior: bool = False

    def admitted(self) -> dict[str, list]:
        """Return the allowed values for each filtered column."""
        values_by_column = {
            column: getattr(self, name) for name, column in FILTERS.items()
        }
        return {
            column: sorted(set(values) - {None})
            for column, values in values_by_column.items()
            if values
        }

    def prior_year(self) -> "Selection":
        """Return this selection shifted back one year. The two overlap if the years are consecutive or unset."""
        years = [None if year is None else year - 1 for year in self.years or ()]
        return replace(self, years=years, is_prior=True)

    def predicate(self) -> Column:
        """Return a predicate that is true for matching fact rows and false or null otherwise."""
        conditions = [
            col(column).isin(values) for column, values in self.admitted().items()
        ]
        return reduce(and_, conditions, lit(True))


def filter_to_selected_years(
    fact: DataFrame, selections: Sequence[Selection]
) -> DataFrame:
    """Filter to the date range covering all selections. Unlike a year filter, it is pushed down to the scan."""
    year_filters = [selection.admitted().get("order_year") for selection in selections]
    years = [year for year_filter in year_filters for year in year_filter or ()]
    if (
        None in year_filters
        or not years
        or min(years) < MINYEAR
        or max(years) > MAXYEAR
    ):
        return fact
    start_date = date(min(years), 1, 1)
    end_date = date(max(years), 12, 31)
    return fact.filter(f"order_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'")


def selection_batches(selections_df: DataFrame) -> Iterator[list[Selection]]:
    """Yield saved selections in batches of ``SELECTIONS_PER_SCAN``, since they become literals in the query plan.

    Always yields at least one batch, even if it is empty.
    """
    yield (batch := _collect_first_batch(selections_df))
    while len(batch) == SELECTIONS_PER_SCAN:
        if batch := _collect_first_batch(
            selections_df.filter(col("selection_id") > batch[-1].selection_id)
        ):
            yield batch


def map_selection_batches(
    selections_df: DataFrame, process_batch: Callable[[list[Selection]], DataFrame]
) -> DataFrame:
    """Apply ``process_batch`` to each batch of selections and union the results, checkpointing all but the first."""
    batch_dfs = map(process_batch, selection_batches(selections_df))
    return reduce(
        lambda acc, df: acc.unionByName(checkpoint(df), allowMissingColumns=True),
        batch_dfs,
    )


def _collect_first_batch(selections_df: DataFrame) -> list[Selection]:
    return [
        Selection(**row.asDict())
        for row in selections_df.orderBy("selection_id").take(SELECTIONS_PER_SCAN)
    ]


def lines_with_prior_year(fact: DataFrame, selection: Selection) -> DataFrame:
    """Return lines matching a selection or its prior-year comparison, with ``in_current`` and ``in_prior`` flags."""
    prior_selection = selection.prior_year()
    in_current = selection.predicate()
    in_prior = prior_selection.predicate()
    lines_df = filter_to_selected_years(fact, [selection, prior_selection]).filter(
        in_current | in_prior
    )
    return lines_df.withColumns(
        {
            "in_current": in_current.eqNullSafe(True),
            "in_prior": in_prior.eqNullSafe(True),
        }
    )


def filter_options(fact: DataFrame) -> DataFrame:
    """Return each filter's distinct values with their sort position. Years sort numerically, labels by code point."""
    combinations_df = fact.select(*FILTERS.values()).distinct()
    string_values_df = combinations_df.withColumn(
        "year", col("order_year").cast("string")
    ).drop("order_year")
    options_df = (
        string_values_df.unpivot([], None, "dimension", "value").dropna().distinct()
    )
    year = when(col("dimension") == "year", col("value").try_cast("int"))
    return options_df.withColumn(
        "position",
        row_number().over(Window.partitionBy("dimension").orderBy(year, "value")),
    )
