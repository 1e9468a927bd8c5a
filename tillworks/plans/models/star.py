"""Star schema built from the staged lines: three dimensions with surrogate keys and a narrow fact table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from tillworks.operators.joins import lookup_join
from tillworks.operators.keys import surrogate_key
from tillworks.plans.models.staging import DIMENSIONS
from tillworks.session import run_concurrently
from tillworks.sources.published import publish
from tillworks.sources.workspace import checkpoint

FACT_TABLE = "fct_order_lines"


@dataclass(frozen=True)
class StarSchema:
    """The published fact and dimension tables."""

    fact: DataFrame
    dimensions: dict[str, DataFrame]

    def joined(self) -> DataFrame:
        """Join the fact table to its dimensions, salting skewed keys such as top products and customers."""
        lines = self.fact
        for name, dimension in self.dimensions.items():
            lines = lookup_join(
                lines, dimension, f"{name}_key", spread_by="row_id", keys_from=self.fact
            )
        return lines


def write_star_schema(staged: DataFrame, folder: str) -> StarSchema:
    """Write ``dim_product``, ``dim_customer``, ``dim_geography`` and the fact table, overwriting existing tables.

    The fact table derives its surrogate keys from its own columns, so writing it requires no join or shuffle.
    """
    dimension_results = run_concurrently(
        staged.sparkSession,
        {name: partial(_write_dimension, staged, folder, name) for name in DIMENSIONS},
    )
    keyed_lines = staged.withColumns(
        {f"{name}_key": key for name, (key, _) in dimension_results.items()}
    )
    fact_rows = keyed_lines.drop(
        "row_hash", *(column for columns in DIMENSIONS.values() for column in columns)
    )
    fact = publish(fact_rows, folder, FACT_TABLE, "parquet")
    return StarSchema(
        fact, {name: table for name, (_, table) in dimension_results.items()}
    )


def _write_dimension(
    staged: DataFrame, folder: str, name: str
) -> tuple[Column, DataFrame]:
    columns = DIMENSIONS[name]
    dimension_rows = checkpoint(staged.select(*columns).distinct())
    key = surrogate_key(dimension_rows, columns)
    return key, publish(
        dimension_rows.select(key.alias(f"{name}_key"), *columns),
        folder,
        f"dim_{name}",
        "parquet",
    )
