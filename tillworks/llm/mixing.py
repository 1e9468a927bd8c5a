"""Mix corpus sources to target weights using Poisson resampling.

A source's repetition rate is its target share of the mixture divided by its share of the corpus. Each document's copy
count is drawn from a Poisson distribution with that mean, and all copies are shuffled together. Both the counts and
the order come from document hashes, so the mixture is deterministic across partitionings and retries.

Shares are measured in characters, plus one end-of-document marker, so a null or empty text counts as 1. A null source
is treated as its own source. Rows with the same ``doc_id`` (including null) and text get the same random draws. Texts
are never truncated, and other columns are preserved whatever their names. Empty input or all-zero weights produce an
empty mixture.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    isnull,
    least,
    length,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tillworks.llm.sampling import uniform
from tillworks.llm.texts import or_empty, shuffle_partitions
from tillworks.operators.joins import lookup_join
from tillworks.sources.workspace import new_staging_path, stage

# Generate copies in chunks of this size, so that a heavily upsampled document is spread across tasks.
COPIES_PER_STEP = 256


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return (source, chars, target_weight, rate) for a mixture that is ``epochs`` times the size of the corpus.

    ``weights`` are normalized to sum to 1 over the sources present, and omitted sources get 0. By default, each source
    is weighted by its size to the power 1 / ``temperature``, which flattens the source distribution.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs finite and not negative"
        )
    sizes = docs.groupBy("source").agg(
        F.sum(length(or_empty("text")) + 1).alias("chars")
    )
    sizes = stage(sizes, new_staging_path(docs.sparkSession, "source-sizes"))
    if weights is None:
        weight = F.pow("chars", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(source), float(value))
            for source, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    # Sum as decimals so that the rates do not depend on summation order.
    weight = weight.cast("decimal(38,15)")
    total_weight, total_chars = sizes.agg(F.sum(weight), F.sum("chars")).first()
    share = weight.cast("double") / float(total_weight or 1)
    return sizes.withColumns(
        {
            "target_weight": share,
            "rate": share * (epochs * (total_chars or 0)) / col("chars"),
        }
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, describe_copies: bool = True
) -> DataFrame:
    """Resample documents at the :func:`repetition_rates` of their sources and return them in a global random order.

    All columns are preserved. ``describe_copies`` adds or replaces ``copy`` (zero-based), ``n_copies`` and
    ``shuffle_key``, the sort key of the result.
    """

    @arrow_udf("long")
    def poisson(draws: pa.Array, means: pa.Array) -> pa.Array:
        return pa.array(poisson_quantiles(draws.to_numpy(), means.to_numpy()))

    # Rename the input columns by position to avoid collisions with the helper columns.
    input_cols = [f"column_{i}" for i in range(len(docs.columns))]
    source_key = xxhash64(isnull("source"), "source").alias("source")
    keyed = docs.select("*", source_key, xxhash64(lit(seed), "doc_id", "text")).toDF(
        *input_cols, "source", "seed"
    )
    with_rates = lookup_join(
        keyed, rates.select(source_key, "rate"), "source", spread_by="seed", stored=True
    )
    with_counts = with_rates.select(
        *input_cols, "seed", poisson(uniform("seed"), "rate").alias("n_copies")
    )

    last_copy = col("n_copies") - 1
    chunk_start = col("first")
    chunk_starts = when(
        last_copy >= 0, sequence(lit(0), last_copy, lit(COPIES_PER_STEP))
    )
    chunks = with_counts.withColumn("first", explode(chunk_starts))
    if not rates.filter(col("rate") > COPIES_PER_STEP).isEmpty():
        chunks = chunks.repartition(
            shuffle_partitions(docs.sparkSession), "seed", "first"
        )
    copies = chunks.withColumn(
        "copy",
        explode(
            sequence(chunk_start, least(chunk_start + COPIES_PER_STEP - 1, last_copy))
        ),
    )
    shuffled = _sorted_by_hash(
        copies.withColumn("shuffle_key", xxhash64("seed", "copy")), "shuffle_key"
    )
    metadata_cols = ("copy", "n_copies", "shuffle_key") if describe_copies else ()
    restored_cols = (
        col(column).alias(name)
        for column, name in zip(input_cols, docs.columns)
        if name.lower() not in metadata_cols
    )
    return shuffled.select(*restored_cols, *metadata_cols)


def poisson_quantiles(draws: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Evaluate the Poisson inverse CDF for each uniform draw in (0, 1) and its corresponding mean.

    The PMF is computed in log space around the mean, so it stays accurate even when ``exp(-mean)`` underflows.
    """
    counts = np.zeros(len(draws), np.int64)
    for mean in np.unique(means[means > 0]):
        half_width = 10 * math.sqrt(mean) + 20
        support = np.arange(
            max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
        )
        log_pmf = np.concatenate(
            ([0.0], (math.log(mean) - np.log(support[1:])).cumsum())
        )
        cumulative = np.exp(log_pmf - log_pmf.max()).cumsum()
        counts[means == mean] = support[
            np.searchsorted(cumulative / cumulative[-1], draws[means == mean])
        ]
    return counts


def _sorted_by_hash(df: DataFrame, hash_col: str) -> DataFrame:
    """Sort globally by a hash column. Hashes are uniform, so the range partition bounds need no sampling pass."""
    n_partitions = shuffle_partitions(df.sparkSession)
    partition_id = shiftright((shiftright(hash_col, 32) + 2**31) * n_partitions, 32)
    return df.repartitionById(
        n_partitions, partition_id.cast("int")
    ).sortWithinPartitions(hash_col)
