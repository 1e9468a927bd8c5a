"""Ranks, running totals and top-N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from tillworks.functions.numbers import magnitude_band

BAND_RESOLUTION = 2048
TIE_SALTS = 256


def with_rank_stats(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add per-group rank statistics by descending ``value_col``, for groups too large for one task.

    ``rank`` is 1 plus the number of rows with a greater value, ``running_total`` sums the values greater than or
    equal to the row's, and ``group_total`` sums the whole group. Null values sort last; null keys form groups.

    A plain window would sort a whole group in one task. Instead, values are bucketed into narrow bands that are
    sorted independently and offset by the totals of the higher bands, and tied rows are salted. The plan
    contains only aggregates, unions and windows keyed by ``within``: it is lazy, so it can back a view,
    and filters on the group keys are pushed down to the scan.
    """
    salted_df = df.withColumn("_salt", pmod(_row_fingerprint(df), lit(TIE_SALTS)))
    tie_keys = [*within, value_col, "_salt"]
    value_totals_df = (
        salted_df.groupBy(*tie_keys)
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_amount"))
        .withColumn("_band", magnitude_band(col(value_col), BAND_RESOLUTION))
    )

    group_window = Window.partitionBy(*within).orderBy(desc("_band"))
    higher_bands_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets_df = (
        value_totals_df.groupBy(*within, "_band")
        .agg(F.sum("_rows").alias("_band_rows"), F.sum("_amount").alias("_band_amount"))
        .select(
            *within,
            "_band",
            F.sum("_band_rows").over(higher_bands_window).alias("_rows"),
            F.sum("_band_amount").over(higher_bands_window).alias("_amount"),
            F.sum("_band_amount").over(all_bands_window).alias("_group_amount"),
        )
    )

    is_value_row = col("_salt").isNotNull()
    band_window = Window.partitionBy(*within, "_band").orderBy(
        is_value_row, desc(value_col)
    )
    peer_window = band_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank_stats = struct(
        (F.sum("_rows").over(band_window) - F.sum("_rows").over(peer_window) + 1).alias(
            "rank"
        ),
        F.sum("_amount").over(band_window).alias("running_total"),
        F.max("_group_amount").over(band_window).alias("group_total"),
    )
    rank_stats_df = (
        value_totals_df.unionByName(band_offsets_df, allowMissingColumns=True)
        .select(*tie_keys, rank_stats.alias("_standing"))
        .filter(is_value_row)
    )

    return (
        salted_df.unionByName(rank_stats_df, allowMissingColumns=True)
        .withColumn("_shared", F.max("_standing").over(Window.partitionBy(*tie_keys)))
        .filter(isnull("_standing"))
        .select(*df.columns, "_shared.*")
    )


def _row_fingerprint(df: DataFrame) -> Column:
    """Return a row hash that is deterministic across recomputations.

    It references every column, so all branches of the ranking need the same input and Spark reuses
    that input's shuffle. Floating-point sums can differ between runs, so only their null indicator is hashed.
    """
    float_types = (FloatType, DoubleType)
    return xxhash64(
        *(
            isnull(f.name) if isinstance(f.dataType, float_types) else f.name
            for f in df.schema
        )
    )


def top_n_per_group(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    For ``n`` up to 1,000, Spark applies the group limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)
