"""Exact Jaccard similarity self-join on document word shingles, using parity sketches.

1. Sketch each text and emit signature keys for some blocks of the sketch (see :mod:`.parity_sketch`).
2. Deduplicate identical texts, and filter out texts that share too few keys with others.
3. Bucket texts by key, and merge buckets with the same minimum ``doc_id`` into a *cell*. Every matching pair shares
   a cell, and each text belongs to only a few cells regardless of its length.
4. Split cells into tiles of bounded size. Within each tile, prune pairs by Hamming distance and verify the rest.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width has one shingle.
Null or blank texts have no shingles and never match. Rows with a null ``doc_id`` never match either. Rows that share a
``doc_id`` are treated as one document with the union of their matches. The threshold is inclusive, and texts are never
truncated. Only ``doc_id`` and ``text`` are read, and empty input produces empty output.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillworks.llm.parity_sketch import Similarity, Tile, signature_keys, shingle_hashes
from tillworks.llm.texts import (
    SMALL_BATCH_CONF,
    digest,
    map_texts,
    or_empty,
    exclude_keys,
)
from tillworks.operators.components import connected_components
from tillworks.operators.joins import broadcast_if_small, lookup_join
from tillworks.session import session_defaults
from tillworks.sources.workspace import Stager, new_staging_path, stage, staging

# Each slice of a cell holds about 1 MB of text and at most about 250 texts. A tile consists of one or two slices.
SLICE_BYTES = 2**20
BYTES_PER_TEXT = 2**12
# One in every N texts is replicated to a second slice of its cell, to connect components across slices.
BRIDGE_EVERY = 16


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row, identifying each connected component by its minimum id.

    Finds only enough edges to connect each component, so the cost of a group of duplicates is linear in its size.
    """
    spark = docs.sparkSession
    with staging(spark, "jaccard") as materialize:
        shingle_counts, duplicates, members = _candidates(docs, similarity, materialize)
        large_cells = materialize(
            members.groupBy("cell")
            .agg(_slice_count(F.sum("weight"), count("*")))
            .filter(col("slices") > 1)
        )
        edges = _links(
            _single_slice_tiles(members, large_cells), similarity, spanning=True
        )
        labels = connected_components(duplicates.union(edges))

        large_cell_members = members.join(
            broadcast_if_small(large_cells), "cell", "left_semi"
        )
        if not large_cells.isEmpty():
            unresolved = materialize(
                _with_labels(
                    _prune_by_unique_shingles(
                        large_cell_members, similarity, materialize
                    ),
                    labels,
                )
            )
            extra_edges = materialize(
                _links(
                    _slice_pair_tiles(unresolved, materialize),
                    similarity,
                    spanning=True,
                )
            )
            if not extra_edges.isEmpty():
                labels = connected_components(labels.union(extra_edges))

        groups = _with_labels(shingle_counts, labels).select(
            "doc_id", "n_shingles", col("label").alias("component_id")
        )
        return stage(groups, new_staging_path(spark, "near-duplicates"))


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return (doc_id, other_id, is_copy) for all similar pairs and exact duplicates, with the smaller id first.

    A duplicated text is represented by its minimum id. Its other ids are paired with that id and flagged ``is_copy``.
    """
    spark = docs.sparkSession
    with staging(spark, "jaccard") as materialize:
        _, duplicates, members = _candidates(docs, similarity, materialize)
        edges = _links(
            _slice_pair_tiles(members.withColumn("label", col("doc_id")), materialize),
            similarity,
            spanning=False,
        )
        pairs = duplicates.withColumn("is_copy", lit(True)).union(
            edges.distinct().withColumn("is_copy", lit(False))
        )
        return stage(pairs, new_staging_path(spark, "similar-pairs"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns."""
    duplicates = near_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    return exclude_keys(docs, col("doc_id"), duplicates.select("doc_id"))


def _candidates(
    docs: DataFrame, similarity: Similarity, materialize: Stager
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return shingle counts, exact duplicate pairs (doc_id, other_id) and cell members (cell, doc_id, text, weight)."""
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketch = map_texts(
        lambda texts: (signature_keys(text, similarity) for text in texts),
        "n_shingles long, spare int, posted int, keys array<long>",
    )
    sketched = docs.select(
        "doc_id", digest(or_empty("text")).alias("digest"), sketch.alias("sketch")
    )
    with session_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        sketches = materialize(sketched.select("doc_id", "digest", "sketch.*"))

    eligible = sketches.filter(isnotnull("doc_id") & (col("n_shingles") > 0))
    duplicates = materialize(_find_exact_duplicates(eligible, materialize))
    deduplicated = eligible.join(
        broadcast_if_small(duplicates), ["doc_id", "digest"], "left_anti"
    )
    candidate_ids = broadcast_if_small(
        materialize(_filter_by_shared_keys(deduplicated))
    )
    cells = _build_candidate_cells(
        materialize(
            deduplicated.join(candidate_ids, "doc_id", "left_semi").dropDuplicates(
                ["doc_id", "digest"]
            )
        ),
        materialize,
    )

    texts = (
        docs.join(candidate_ids, "doc_id", "left_semi")
        .filter(col("text").rlike(r"\S"))
        .distinct()
    )
    members = cells.join(texts, "doc_id").withColumn(
        "weight", octet_length("text") + BYTES_PER_TEXT
    )
    duplicate_pairs = duplicates.select("original", "doc_id").toDF("doc_id", "other_id")
    return (
        sketches.select("doc_id", "n_shingles"),
        duplicate_pairs,
        materialize(members),
    )


def _find_exact_duplicates(sketches: DataFrame, materialize: Stager) -> DataFrame:
    """Return (digest, doc_id, original) for rows whose text also occurs under a smaller id."""
    digests = sketches.select("digest", "doc_id")
    digest_counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("rows")
    )
    duplicate_digests = materialize(digest_counts.filter(col("rows") > 1).drop("rows"))
    duplicates = lookup_join(
        digests, duplicate_digests, "digest", spread_by="doc_id", stored=True
    )
    return duplicates.filter(col("doc_id") != col("original"))


def _filter_by_shared_keys(signatures: DataFrame) -> DataFrame:
    """Given (doc_id, spare, posted, keys) rows, return the ids with more than ``spare`` shared keys.

    For a key that occurs once, ``min(doc_id)`` identifies its document, so keys are shuffled once and never joined.
    """
    postings = signatures.select("doc_id", explode("keys").alias("key"))
    key_counts = postings.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unshared = key_counts.filter(col("holders") == 1).select(
        "doc_id", lit(-1).alias("posted")
    )
    count_deltas = signatures.select("doc_id", "posted", "spare").unionByName(
        unshared, allowMissingColumns=True
    )
    flagged = count_deltas.groupBy("doc_id").agg(
        (F.sum("posted") > F.min("spare")).alias("shares_enough")
    )
    return flagged.filter("shares_enough").select("doc_id")


def _build_candidate_cells(sketches: DataFrame, materialize: Stager) -> DataFrame:
    """Return (cell, doc_id) assignments from a pigeonhole join. A cell's id is its minimum ``doc_id``, the pivot.

    Each text skips its ``spare`` largest buckets, which come from common passages. A matching pair shares more than
    ``spare`` buckets, so both texts retain their smallest shared bucket.
    """
    postings = sketches.select("doc_id", "spare", explode("keys").alias("key"))
    buckets = postings.groupBy("key").agg(
        count("*").alias("size"), F.min("doc_id").alias("cell")
    )
    shared = lookup_join(
        postings,
        materialize(buckets.filter(col("size") > 1)),
        "key",
        spread_by="doc_id",
    )
    size_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "key")
    )
    filtered = shared.withColumn("place", size_rank).filter(
        "place > spare AND doc_id != cell"
    )
    return filtered.select(
        "cell", explode(array("cell", "doc_id")).alias("doc_id")
    ).distinct()


def _slice_count(weight: Column, n_texts: Column) -> Column:
    return least(ceil(weight / SLICE_BYTES), ceil(n_texts / 2)).alias("slices")


def _single_slice_tiles(members: DataFrame, large_cells: DataFrame) -> DataFrame:
    """Build one tile per slice of each cell, replicating the cell's pivot to all of its tiles."""
    sized = lookup_join(
        members, large_cells, "cell", spread_by="doc_id", how="left", stored=True
    ).fillna({"slices": 1})
    primary_slice, bridge_slice = (
        pmod(xxhash64("doc_id", "cell", lit(seed)), "slices") for seed in range(2)
    )
    tiles = (
        when(col("doc_id") == col("cell"), sequence(lit(0), col("slices") - 1))
        .when(
            pmod(xxhash64("doc_id"), lit(BRIDGE_EVERY)) == 0,
            array_distinct(array(primary_slice, bridge_slice)),
        )
        .otherwise(array(primary_slice))
    )
    return sized.select(
        "cell",
        explode(tiles).alias("tile"),
        col("doc_id").alias("label"),
        lit(True).alias("probe"),
        "text",
    )


def _prune_by_unique_shingles(
    members: DataFrame, similarity: Similarity, materialize: Stager
) -> DataFrame:
    """Drop members that have too many unshared shingles to reach the similarity threshold.

    Texts that land in a large cell only because they quote the same passage are pruned before pairwise comparison.
    """

    def build_shingle_set(text: bytes) -> tuple:
        hashes = shingle_hashes(text, similarity.words)
        return (
            similarity.smallest_partner(len(hashes)) - 1,
            len(hashes),
            hashes.view("int64"),
        )

    shingle_set = map_texts(
        lambda texts: map(build_shingle_set, texts),
        "spare int, posted int, keys array<long>",
    )
    shingled = materialize(
        members.select("doc_id", "text")
        .distinct()
        .select("doc_id", shingle_set.alias("set"))
        .select("doc_id", "set.*")
    )
    return members.join(
        broadcast_if_small(materialize(_filter_by_shared_keys(shingled))),
        "doc_id",
        "left_semi",
    )


def _slice_pair_tiles(members: DataFrame, materialize: Stager) -> DataFrame:
    """Build tiles covering every pair in a cell, except pairs where both members have the cell's dominant label.

    Members with other labels are hashed into the first ``outer`` slices, each of which is paired with every slice.
    """
    label_stats = members.groupBy("cell", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("texts")
    )
    dominant = F.max(struct("weight", "texts", "label"))
    cells = label_stats.groupBy("cell").agg(
        dominant["label"].alias("main"),
        _slice_count(dominant["weight"], dominant["texts"]).alias("inner"),
        _slice_count(
            F.sum("weight") - dominant["weight"], F.sum("texts") - dominant["texts"]
        ).alias("outer"),
    )
    sized = lookup_join(
        members,
        materialize(cells.filter(col("outer") > 0)),
        "cell",
        spread_by="doc_id",
        stored=True,
    )

    n_inner = col("inner")
    n_outer = col("outer")
    is_inner = col("label") == col("main")
    member_hash = xxhash64("doc_id", "cell")
    slice_id = when(is_inner, n_outer + pmod(member_hash, n_inner)).otherwise(
        pmod(member_hash, n_outer)
    )
    partner_slices = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile_id = least(slice_id, "partner") * (n_outer + n_inner) + greatest(
        slice_id, "partner"
    )
    return sized.withColumn("partner", explode(partner_slices)).select(
        "cell",
        tile_id.alias("tile"),
        "label",
        (slice_id <= col("partner")).alias("probe"),
        "text",
    )


def _links(tiles: DataFrame, similarity: Similarity, spanning: bool) -> DataFrame:
    """Return (doc_id, other_id) edges between matching labels per tile; if ``spanning``, only enough to connect them."""

    def find_tile_edges(table: pa.Table) -> pa.Table:
        table = table.sort_by([("probe", "descending"), ("label", "ascending")])
        tile = Tile(
            table["text"].to_pylist(), sum(table["probe"].to_pylist()), similarity
        )
        pairs = (tile.spanning_links if spanning else tile.all_links)(
            table["label"].to_numpy()
        )
        return pa.table(
            [pa.array(map(endpoint, pairs), pa.int64()) for endpoint in (min, max)],
            ["doc_id", "other_id"],
        )

    binary_tiles = tiles.withColumn("text", col("text").cast("binary"))
    return binary_tiles.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "doc_id long, other_id long"
    )


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = df.join(
        broadcast_if_small(labels.toDF("doc_id", "label")), "doc_id", "left"
    )
    return labelled.withColumn("label", coalesce("label", "doc_id"))
