"""Calendar labels, and UTC date and hour extraction independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    pmod,
    quarter,
    trunc,
    unix_seconds,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def month_start() -> Column:
    """Truncate ``order_date`` to the month. Grouping by this before formatting is cheaper than formatting every row."""
    return trunc("order_date", "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label that sorts chronologically, such as 2023-11."""
    return date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label for display, such as Q4 2023."""
    return concat(
        lit("Q"),
        quarter(date_col).cast("string"),
        lit(" "),
        year(date_col).cast("string"),
    )


def ship_days() -> Column:
    """Return the days from ``order_date`` to ``ship_date``; negative if the ship date is earlier."""
    return datediff("ship_date", "order_date")


def utc_date(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return floor(
        pmod(unix_seconds(timestamp_col), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")
