"""Detects and removes benchmark contamination in a corpus using only built-in Spark functions.

The word n-grams (windows) of the benchmark items are hashed and broadcast. Each document n-gram is looked up by hash
during the corpus scan, and the few candidate matches are compared word for word to rule out hash collisions.

Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. An item shorter than the n-gram
size is a single n-gram. Null text has no words in either input. An item with a null ``item_id`` still matches but is
not listed, and duplicate items count once. Each document row is evaluated on its own text and produces one output row,
even if its ``doc_id`` is null or duplicated. Text is never truncated, and the contamination threshold is inclusive.
Other columns may have any names. An empty benchmark matches nothing, and an empty corpus produces no rows.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tillworks.llm.texts import ascii_lower, or_empty, row_key, exclude_keys
from tillworks.operators.joins import lookup_join
from tillworks.sources.workspace import new_staging_path, stage, staging

# A hash table of this many longs takes about 250 MB. A larger benchmark is matched in several scans.
MAX_BROADCAST_WINDOWS = 8_000_000

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATORS}]+"
_BEFORE_WORD = f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document when matching n-grams of size ``words`` cover at least ``percent`` percent of its words."""

    words: int = 13
    percent: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids, spans, contaminated, row_key) for each document.

    ``benchmark`` has columns (item_id, text). ``spans`` are the runs of matched words, as zero-based (start, end)
    positions with an exclusive end. Document texts are scanned but never shuffled.
    """
    spark = docs.sparkSession
    with staging(spark, "decontamination") as materialize:
        ngrams_df = materialize(_benchmark_windows(benchmark, rule.words))
        num_shards = max(1, math.ceil(ngrams_df.count() / MAX_BROADCAST_WINDOWS))
        shard_dfs = (
            ngrams_df.filter(pmod("hash", lit(num_shards)) == shard_id)
            for shard_id in range(num_shards)
        )
        scan_dfs = [
            materialize(_find_candidate_windows(docs, shard_df, rule.words))
            for shard_df in shard_dfs
        ]

        candidates_df = reduce(DataFrame.union, scan_dfs).filter(isnotnull("hash"))
        hits_df = lookup_join(
            candidates_df, ngrams_df, "hash", spread_by="row_key"
        ).filter(col("seen") == col("window"))
        doc_hits_df = hits_df.groupBy("row_key").agg(
            collect_set(
                struct("start", (col("start") + size("window") - 1).alias("last"))
            ).alias("hits"),
            array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        counts_df = scan_dfs[0].filter("opens_row").select("row_key", "n_words")
        return stage(
            _build_report(counts_df.join(doc_hits_df, "row_key", "left"), rule),
            new_staging_path(spark, "contamination"),
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents, preserving all columns."""
    report_df = find_contamination(docs, benchmark, rule)
    return exclude_keys(
        docs, row_key(), report_df.filter("contaminated").select("row_key")
    )


def cut_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, preserving all rows and columns."""
    spans_df = (
        find_contamination(docs, benchmark, rule)
        .filter(col("n_hit") > 0)
        .select("row_key", "spans")
    )
    joined_df = docs.select(struct("*").alias("row"), row_key().alias("row_key")).join(
        spans_df, "row_key", "left"
    )
    # Prepend a separator so that piece 0 is the text before the first word and word n is piece n + 1.
    pieces = split(concat(lit(" "), "row.text"), _BEFORE_WORD)
    split_df = joined_df.withColumn("pieces", when(isnotnull("spans"), pieces))
    hit_indices = flatten(
        transform("spans", lambda span: sequence(span["start"] + 1, span["end"]))
    )
    retained_indices = array_except(sequence(lit(0), size("pieces") - 1), hit_indices)
    cleaned = substr(
        array_join(transform(retained_indices, lambda i: col("pieces")[i]), ""), lit(2)
    )
    return split_df.select(
        col("row").withField("text", coalesce(cleaned, "row.text")).alias("row")
    ).select("row.*")


def _extract_words() -> Column:
    return regexp_extract_all(ascii_lower(or_empty("text")), lit(_WORD), 0).alias(
        "words"
    )


def _benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return (window, item_ids, hash) for each distinct benchmark n-gram."""
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    positions_df = benchmark.select("item_id", _extract_words()).withColumn(
        "start", explode(starts)
    )
    ngrams_df = positions_df.select(
        "item_id", F.slice("words", col("start"), ngram_size).alias("window")
    )
    distinct_df = (
        ngrams_df.filter(size("window") > 0)
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    return distinct_df.withColumn("hash", xxhash64("window"))


def _find_candidate_windows(
    docs: DataFrame, ngrams_df: DataFrame, ngram_size: int
) -> DataFrame:
    """Return the document n-grams whose hash is in ``ngrams_df``, plus one ``opens_row`` row per document.

    Every position is checked at the full n-gram size. A shorter size is checked only where the word is the first word
    of a benchmark item of that length.
    """
    hashes_df = ngrams_df.select("hash").distinct()
    short_items = ngrams_df.filter(size("window") < ngram_size).groupBy(
        xxhash64(col("window")[0]).alias("opening")
    )
    widths_df = short_items.agg(
        array_append(collect_set(size("window")), ngram_size).alias("widths")
    )

    positions_df = docs.select(row_key().alias("row_key"), _extract_words()).select(
        "*", posexplode_outer("words").alias("start", "word")
    )
    probes_df = positions_df.join(
        broadcast(widths_df), xxhash64("word") == col("opening"), "left"
    ).withColumn("width", explode_outer(coalesce("widths", array(lit(ngram_size)))))
    in_bounds = col("start") + col("width") <= size("words")
    doc_ngrams_df = probes_df.select(
        "row_key",
        size("words").alias("n_words"),
        ((coalesce("start", lit(0)) == 0) & (col("width") == ngram_size)).alias(
            "opens_row"
        ),
        "start",
        when(in_bounds, F.slice("words", col("start") + 1, col("width"))).alias("seen"),
    )
    joined_df = doc_ngrams_df.join(
        broadcast(hashes_df), xxhash64("seen") == col("hash"), "left"
    )
    is_hit = isnotnull("hash")
    return joined_df.filter(is_hit | col("opens_row")).withColumn(
        "seen", when(is_hit, col("seen"))
    )


def _build_report(df: DataFrame, rule: ContaminationRule) -> DataFrame:
    hit_ranges = transform(
        coalesce("hits", array()), lambda hit: sequence(hit["start"], hit["last"])
    )
    positions = col("places")
    next_positions = transform(positions, lambda pos: pos + 1)
    spans = arrays_zip(
        array_except(positions, next_positions), array_except(next_positions, positions)
    )
    n_words = col("n_words").cast("long")
    n_hit = size(positions).cast("long")
    return df.withColumn(
        "places", array_sort(array_distinct(flatten(hit_ranges)))
    ).select(
        "row_key.doc_id",
        n_words,
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.cast("array<struct<start: int, end: int>>").alias("spans"),
        ((n_hit > 0) & (100 * n_hit >= rule.percent * n_words)).alias("contaminated"),
        "row_key",
    )
