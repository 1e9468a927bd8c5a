"""Deduplicate lines that repeat across many documents, using only built-in Spark functions.

Documents are added to :class:`.sorted_runs.LineRuns` in batches. For incremental loads, persist the runs and add each
new batch with :func:`hashed_lines` and ``LineRuns.add``. The cost is nearly independent of the existing corpus size.

A line's key is the line trimmed of ASCII whitespace, with A to Z lowercased. A null or empty text is one empty line.
Rows that share a ``doc_id`` count as one document. Rows with a null ``doc_id`` are not counted and lose all frequent
lines. Each input row produces one output row regardless of text length, so empty input produces empty output. Other
columns may have any names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from tillworks.llm.sorted_runs import LineRuns
from tillworks.llm.texts import ascii_lower, digest, or_empty, row_key
from tillworks.operators.joins import lookup_join
from tillworks.sources import storage
from tillworks.sources.workspace import (
    new_staging_path,
    stage,
    staging,
    temporary_folder,
)


@dataclass(frozen=True)
class LineDedupRule:
    """Thresholds for line deduplication.

    A line whose key has at least ``min_chars`` code points and occurs in at least ``min_docs`` documents is kept only
    in the document with the highest ``doc_id``.
    """

    min_chars: int = 20
    min_docs: int = 3


def dedup_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule(), batches: int = 4
) -> DataFrame:
    """Index a full corpus in batches and apply :func:`drop_frequent_lines`. ``batches`` does not affect the result."""
    spark = docs.sparkSession
    batch = pmod(xxhash64("doc_id"), lit(batches)).cast("int")
    with temporary_folder(spark, "line-runs") as temp_dir, LineRuns(
        spark, temp_dir
    ) as runs:
        # Sort by batch so that reading one batch can skip the data pages of the others.
        batched = (
            hashed_lines(docs, rule)
            .withColumn("batch", batch)
            .sortWithinPartitions("batch")
        )
        lines = stage(batched, storage.join_path(temp_dir, "lines"))
        for batch_id in range(batches):
            runs.add(batch_id, lines.filter(col("batch") == batch_id))
        return drop_frequent_lines(docs, lines, runs, rule)


def hashed_lines(docs: DataFrame, rule: LineDedupRule = LineDedupRule()) -> DataFrame:
    """Return (doc_id, row_key, line_no, line_hash) for lines with a trimmed length of at least ``rule.min_chars``."""
    keyed = docs.select(col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    lines = keyed.select(
        "doc_id", "row_key", posexplode(_split_lines()).alias("line_no", "line")
    )
    stripped = btrim("line", lit(" \t\n\v\f\r"))
    eligible_lines = lines.filter(length(stripped) >= rule.min_chars)
    return eligible_lines.select(
        "doc_id", "row_key", "line_no", digest(ascii_lower(stripped)).alias("line_hash")
    )


def drop_frequent_lines(
    docs: DataFrame,
    lines: DataFrame,
    runs: LineRuns,
    rule: LineDedupRule = LineDedupRule(),
) -> DataFrame:
    """Remove frequent lines from documents, given their materialized :func:`hashed_lines` and the runs indexing them.

    All columns are preserved. ``text`` is rewritten, and ``n_lines`` (the original line count) and ``n_dropped`` are
    added or replaced.
    """
    spark = docs.sparkSession
    with staging(spark, "frequent-lines") as materialize:
        frequent = lookup_join(
            lines,
            materialize(runs.frequent(rule.min_docs)),
            "line_hash",
            spread_by="row_key",
            stored=True,
        )
        lines_to_drop = frequent.filter(~col("doc_id").eqNullSafe(col("keeper")))
        # Materialize so that Spark knows this table's size and shuffles the texts only if it is too large to broadcast.
        dropped_by_row = lines_to_drop.groupBy("row_key").agg(
            collect_set("line_no").alias("dropped")
        )
        dropped_by_row = stage(dropped_by_row, new_staging_path(spark, "dropped-lines"))

    joined = docs.select(struct("*").alias("row"), row_key().alias("row_key")).join(
        dropped_by_row, "row_key", "left"
    )
    with_lines = joined.select(
        "row", "dropped", _split_lines("row.text").alias("lines")
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    text = array_join(
        transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
    )
    row = (
        col("row")
        .withField("text", coalesce(text, or_empty("row.text")))
        .withField("n_lines", size("lines").cast("long"))
        .withField("n_dropped", coalesce(array_size("dropped"), lit(0)).cast("long"))
    )
    return with_lines.select(inline(array(row)))


def _split_lines(text_col: str = "text") -> Column:
    return split(or_empty(text_col), "\n")
