"""Shared helpers for the corpus operators: text expressions, an Arrow UDF wrapper and document filtering."""

import string
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillworks.operators.joins import broadcast_if_small

# An executor and its Python worker each hold a few copies of a batch, which by default can contain 64 MB of text.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII strings use the much faster built-in ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def digest(text: Column) -> Column:
    """Return the SHA-256 hash truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def row_key() -> Column:
    """Build a join key that distinguishes documents even when ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(or_empty("text")).alias("text_hash"))


def map_texts(
    func: Callable[[Iterator[bytes]], Iterable], return_type: str, column: str = "text"
) -> Column:
    """Apply ``func`` to a text column, one Arrow batch at a time.

    ``func`` receives UTF-8 bytes (empty for null) and must return one value of SQL type ``return_type`` per text.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(func(text.as_py() for text in texts), arrow_type)

    return apply(or_empty(column).cast("binary"))


def exclude_keys(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``key`` against the materialized single-column ``excluded_keys``, keeping all columns."""
    key_alias = f"key_{uuid.uuid4().hex}"
    return docs.join(
        broadcast_if_small(excluded_keys.toDF(key_alias)),
        key == col(key_alias),
        "left_anti",
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
