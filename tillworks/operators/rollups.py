"""Compute several small aggregates of one table in a single scan."""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillworks.sources.workspace import Stager


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def materialize_rollups(
    df: DataFrame,
    grouping_sets: Sequence[Sequence[str]],
    aggregates: Mapping[str, Column],
    stage: Stager,
) -> list[DataFrame]:
    """Return one DataFrame of ``aggregates`` per grouping set, materialized together by ``stage``. Sets must differ."""
    keys = list(dict.fromkeys(chain.from_iterable(grouping_sets)))
    grouped = df.groupingSets(
        [list(grouping_set) for grouping_set in grouping_sets], *keys
    )
    staged_df = stage(
        grouped.agg(*alias_columns(aggregates), F.grouping_id().alias("_absent_keys"))
    )

    def select_rollup(grouping_set: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )
        return staged_df.filter(col("_absent_keys") == grouping_id).select(
            *grouping_set, *aggregates
        )

    return list(map(select_rollup, grouping_sets))
