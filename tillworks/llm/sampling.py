"""Deterministic, size-bounded sampling for model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

MAX_CLASSES = 1_000


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in (0, 1), so that task retries produce the same value."""
    return (shiftrightunsigned(xxhash64(*seeds), 12) + 0.5) / 2.0**52


def held_out(n_folds: int = 5) -> Column:
    """Flag documents in the holdout fold. Documents with a null ``doc_id`` are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def labelled_sample(
    examples: DataFrame, max_docs: int, max_bytes: int, *, per_label: bool
) -> list[tuple]:
    """Collect a random sample of the (doc_id, label, text) ``examples`` as (label, UTF-8 text) tuples.

    The sample contains at most ``max_docs`` untruncated texts totalling at most ``max_bytes``. With ``per_label``,
    both limits are split evenly across labels. Selection uses ids and lengths, so only the selected texts are
    shuffled, and the result is independent of partitioning.
    """
    stratum = col("label") if per_label else lit("all")
    stratified = examples.dropna(subset=["label", "text"]).withColumns(
        {
            "stratum": stratum,
            "draw": uniform("doc_id", "label"),
            "size": octet_length("text"),
        }
    )
    counts = dict(stratified.groupBy("stratum").count().take(MAX_CLASSES + 1))
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"Expected at most {MAX_CLASSES} different labels")
    if not counts:
        return []
    doc_limit = max(1, max_docs // len(counts))
    byte_limit = max_bytes // len(counts)

    # Downsample to about twice the target size first, because each stratum is ranked in a single task.
    fractions = create_map(
        *(
            lit(x)
            for name, count in counts.items()
            for x in (name, 2 * doc_limit / count)
        )
    )
    candidates = stratified.filter(
        (col("draw") < fractions[col("stratum")]) & (col("size") <= byte_limit)
    )
    candidates = candidates.withColumn("key", xxhash64("doc_id", "label", "text"))
    window = Window.partitionBy("stratum").orderBy("draw", "key")
    in_budget = (row_number().over(window) <= doc_limit) & (
        F.sum("size").over(window) <= byte_limit
    )
    selected = (
        candidates.select("stratum", "draw", "key", "size")
        .distinct()
        .withColumn("fits", in_budget)
        .filter("fits")
    )

    texts = candidates.join(broadcast(selected.select("key")), "key", "left_semi")
    table = (
        texts.select("key", "label", col("text").cast("binary"))
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    return list(zip(table["label"].to_pylist(), table["text"].to_pylist()))
