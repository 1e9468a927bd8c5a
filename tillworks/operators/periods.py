"""Window functions for reports that have one row per calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql.functions import asc_nulls_last, lag


def previous_period(
    value_col: str, period_col: str, within: Sequence[str] = ()
) -> Column:
    """Return ``value_col`` from the previous available period, skipping gaps. Null periods sort last.

    Use this after aggregating, so that each window partition has at most one row per month or year.
    """
    return lag(value_col).over(
        Window.partitionBy(*within).orderBy(asc_nulls_last(period_col))
    )
