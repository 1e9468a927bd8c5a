"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = "row row_key key label score rate seed first words hash spans lines cell digest run a.b".split()


def table(spark, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, pa.struct(to_arrow_schema(schema)))),
        schema,
    )


def documents(spark, texts: Mapping[int, str | None] | Iterable[tuple]) -> DataFrame:
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return table(spark, list(rows), "doc_id long, text string").coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def preserves_colliding_columns(df: DataFrame) -> bool:
    return {row[name] for row in df.collect() for name in COLLIDING_COLUMNS} == {"mine"}


def words(
    count: int, seed: int, syllables: str = "ka lo mi nu re ti sa vo pe du"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(count: int, seed: int, **kwargs) -> str:
    return " ".join(words(count, seed, **kwargs))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or ["*"]).toArrow().to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sql_rows(sql: str, data_dir) -> list[tuple]:
    """Run DuckDB SQL against the documents and benchmark tables in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(conn.sql(sql).fetchall())
