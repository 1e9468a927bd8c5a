"""Exact quantiles computed without sorting the values or collecting them on one node."""

from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from tillworks.functions.numbers import magnitude_band

BAND_RESOLUTION = 256
BINS_PER_PASS = 32_768


def exact_quantile(df: DataFrame, column: str, quantile: Decimal) -> Decimal | None:
    """Return the linearly interpolated quantile of a decimal or integer column, or None if it has no values.

    Spark's ``percentile`` merges every distinct value in one task. This instead builds a histogram of
    bounded size, finds the bin containing the target position, and subdivides that bin until the
    two neighbouring values are known. Each pass scans one column; sales amounts usually need two passes.
    """
    if not 0 <= quantile <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {quantile}")
    value = col(column)
    bins = banded_histogram(df, column)
    if not bins:
        return None
    position, weight = divmod(quantile * (sum(row.size for row in bins) - 1), 1)

    next_value = bins[-1].high
    while True:
        index, position = _locate_bin(bins, position)
        target_bin = bins[index]
        if index + 1 < len(bins):
            next_value = bins[index + 1].low
        if position == target_bin.size - 1:
            return _interpolate(target_bin.high, next_value, weight)
        if target_bin.low == target_bin.high or target_bin.size == 2:
            return _interpolate(target_bin.low, target_bin.high, weight)
        offset = (value - lit(target_bin.low)).cast("double") / float(
            target_bin.high - target_bin.low
        )
        bins = _histogram(
            df.filter(value.between(target_bin.low, target_bin.high)),
            value,
            floor(offset * BINS_PER_PASS),
        )


def banded_histogram(df: DataFrame, column: str) -> list[Row]:
    """Return (low, high, size) for each non-empty magnitude band, ascending. There are at most 45,000 bands."""
    value = col(column)
    return _histogram(
        df.filter(value.isNotNull()), value, magnitude_band(value, BAND_RESOLUTION)
    )


def _histogram(df: DataFrame, value: Column, bin_number: Column) -> list[Row]:
    bins_df = df.groupBy(bin_number).agg(
        count("*").alias("size"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    return sorted(bins_df.select("low", "high", "size").collect())


def _locate_bin(bins: list[Row], position: Decimal) -> tuple[int, Decimal]:
    """Return the index of the bin containing ``position`` in sort order, and the offset within that bin."""
    index = 0
    while position >= bins[index].size:
        position -= bins[index].size
        index += 1
    return index, position


def _interpolate(low: Decimal, high: Decimal, weight: Decimal) -> Decimal:
    with localcontext(prec=38):
        return low + (high - low) * weight
