"""Hash-based surrogate keys that can be computed on a fact table without joining its dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, shiftright, when, xxhash64

COLLISIONS_PER_PASS = 10_000


def surrogate_key(
    dimension_df: DataFrame, columns: Sequence[str], bits: int = 64
) -> Column:
    """Return an expression over ``columns`` that maps each of the distinct rows of ``dimension_df`` to a unique bigint.

    The key is a hash. Even 64-bit hashes occasionally collide across billions of rows, so the keys are checked
    and collisions are rehashed with a new seed until every key is unique.
    """
    # Hashing skips nulls, so include a null indicator per column: (a, null) must differ from (null, a).
    hash_inputs = [expr for name in columns for expr in (isnull(name), col(name))]

    def hash_with_seed(seed: int) -> Column:
        return shiftright(xxhash64(lit(seed), *hash_inputs), 64 - bits)

    first_hash = key = hash_with_seed(0)
    seed = 0
    while True:
        counts_df = dimension_df.groupBy(key).agg(
            count("*").alias("members"), F.max(first_hash).alias("first_hash")
        )
        collisions = (
            counts_df.filter(col("members") > 1)
            .orderBy("first_hash")
            .limit(COLLISIONS_PER_PASS)
            .collect()
        )
        if not collisions:
            return key
        seed += 1
        key = when(
            first_hash.isin([row.first_hash for row in collisions]),
            hash_with_seed(seed),
        ).otherwise(key)
