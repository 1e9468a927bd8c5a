"""Cube aggregation over a few dimensions with exact distinct counts. A null dimension means "all values"."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    assert_true,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.measures import total


def cube_totals(
    df: DataFrame,
    dimensions: Sequence[str],
    sums: Sequence[str],
    distinct: Mapping[str, str],
) -> DataFrame:
    """Compute totals for every combination of non-null values in every subset of ``dimensions``.

    ``sums`` lists the columns to sum. ``distinct`` maps an output name to the column whose distinct non-null
    values are counted. A row with a null dimension contributes only where that dimension is rolled up.

    Spark's ``cube`` would shuffle each input row once per grouping set and distinct count: 64 times for five
    dimensions and two counts. This implementation shuffles each identifier once and expands it afterwards.
    """
    cells = df.groupBy(*dimensions).agg(*(F.sum(name).alias(name) for name in sums))
    for name in dimensions:
        cells = cells.withColumn(name, explode(array_distinct(array(name, lit(None)))))
    totals = cells.groupBy(*dimensions).agg(*(total(name).alias(name) for name in sums))

    hashed = totals.withColumn("_code", expr(" ^ ".join(map(_label_code, dimensions))))
    hashed = hashed.withColumn("_sharing", count("*").over(Window.partitionBy("_code")))
    validated = hashed.filter(
        assert_true(
            col("_sharing") == 1, "Two rows of the cube share a hash code"
        ).isNull()
    )
    joined = validated.join(_distinct_counts(df, dimensions, distinct), "_code", "left")
    return joined.select(
        *totals.columns, *(zeroifnull(name).alias(name) for name in distinct)
    )


def _label_code(dimension: str) -> str:
    """Build SQL that hashes a dimension value (0 for null). A cube row's code is the XOR of these hashes."""
    return f"IF({dimension} IS NULL, 0L, xxhash64('{dimension}', {dimension}))"


def _distinct_counts(
    df: DataFrame, dimensions: Sequence[str], distinct: Mapping[str, str]
) -> DataFrame:
    """Compute the distinct counts for each cube row, keyed by ``_code``.

    ``_footprint`` is the set of cells (combinations of dimension values) an identifier appears in. Its size is bounded
    by dimension cardinality rather than the identifier's row count, and it is partially aggregated before the shuffle.
    Identifiers that share a cell set, as most orders do, are expanded together.
    """
    cell = expr(
        f"struct({', '.join(f'{_label_code(name)} AS {name}' for name in dimensions)})"
    )
    tagged_ids = [
        struct(lit(i).alias("_kind"), col(column).cast("string").alias("_id"))
        for i, column in enumerate(distinct.values())
    ]
    cell_set_counts = (
        df.select(cell.alias("_cell"), *distinct.values())
        .select("_cell", inline(array(*tagged_ids)))
        .dropna(subset="_id")
        .groupBy("_id", "_kind")
        .agg(sort_array(collect_set("_cell")).alias("_footprint"))
        .groupBy("_kind", "_footprint")
        .count()
    )
    exploded = cell_set_counts.select(
        "_kind", "count", explode(_covering_cube_codes(dimensions)).alias("_code")
    )
    counts = (
        F.sum(when(col("_kind") == i, col("count"))).alias(name)
        for i, name in enumerate(distinct)
    )
    return exploded.groupBy("_code").agg(*counts)


def _covering_cube_codes(dimensions: Sequence[str]) -> Column:
    """Return the distinct hash codes of all cube rows that contain a cell in ``_footprint``."""
    fields = [f"cell.{name}" for name in dimensions]
    codes = [
        " ^ ".join(subset) or "0L"
        for size in range(len(fields) + 1)
        for subset in combinations(fields, size)
    ]
    return expr(
        f"array_distinct(flatten(transform(_footprint, cell -> array({', '.join(codes)}))))"
    )
