"""Approximate nearest neighbour search by cosine with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each unit vector is split into two subvectors that are quantised separately, and the pair of centroids identifies its
cell. A query probes cells in order of summed distance until it has enough candidates, which are then reranked exactly.

A vector is ignored if it is null, empty or zero, contains a null or non-finite value, or has no id. Vectors shorter
than the longest are zero-padded. Rows that share an id are treated as one query or neighbour with their maximum
score, and ties go to the smaller id. Only the ``vec_id`` and ``embedding`` columns are read. An empty index returns
no results.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillworks.llm.sampling import uniform
from tillworks.operators.joins import broadcast_if_small
from tillworks.sources.workspace import Stager, new_staging_path, stage, staging

ENTRIES_PER_CELL = 32
# Caps the cell size table, which is collected and broadcast, at about a million values.
MAX_CENTROIDS = 1_024
LLOYD_STEPS = 15
CALIBRATION_QUERIES = 400

# A task scores one shard of entries against one block of the queries that probe it: a matrix of about 32 MB.
ENTRIES_PER_SHARD = 2_048
QUERIES_PER_BLOCK = 2_048
# Matrix products are subject to rounding error, so candidates within this margin of the top-k cutoff are rescored too.
ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Product quantiser with a codebook per vector half. Cell ``i * width + j`` pairs centroids ``i`` and ``j``."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, vectors: np.ndarray, n_centroids: int) -> "Quantiser":
        """Train a k-means codebook on each half of the normalised vectors."""
        return cls(
            tuple(
                _k_means(half, n_centroids)
                for half in np.array_split(_l2_normalize(vectors), 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return len(self.codebooks[0])

    @property
    def dimension(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return a matrix of squared vector-to-centroid distances for each half."""
        halves = np.array_split(_l2_normalize(vectors)[:, : self.dimension], 2, axis=1)
        return [
            _squared_distances(half, codebook)
            for half, codebook in zip(halves, self.codebooks)
        ]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id assigned to each vector."""
        first, second = (
            distance.argmin(axis=1) for distance in self.distances(vectors)
        )
        return first * self.width + second

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the frontier of the two sorted lists."""
        first, second = (
            sorted(zip(row[0].tolist(), range(self.width)))
            for row in self.distances(query[None])
        )
        width = self.width
        frontier = [(first[0][0] + second[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield first[i][1] * width + second[j][1]
            if j == 0 and i + 1 < width:
                heapq.heappush(frontier, (first[i + 1][0] + second[0][0], i + 1, 0))
            if j + 1 < width:
                heapq.heappush(frontier, (first[i][0] + second[j + 1][0], i, j + 1))


class MultiIndex:
    """Inverted multi-index over (vec_id, embedding) rows. Codebooks are trained on at most ``sample_size`` rows."""

    def __init__(self, vectors: DataFrame, sample_size: int = 20_000):
        self.spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        self.size, dimension = valid_df.agg(
            F.count("*"), F.max(size("embedding"))
        ).first()
        oversampled = valid_df.filter(
            uniform("vec_id", "embedding") * self.size < 2 * sample_size
        )
        sampled = (
            oversampled.orderBy(uniform("vec_id", "embedding"))
            .limit(sample_size)
            .toArrow()["embedding"]
        )
        self.sample = (
            _to_scaled_matrix(sampled, dimension)
            if len(sampled)
            else np.ones((1, dimension or 1))
        )

        n_centroids = min(
            math.ceil(math.sqrt((self.size + 1) / ENTRIES_PER_CELL)),
            MAX_CENTROIDS,
            len(self.sample),
        )
        quantiser = self.quantiser = Quantiser.fit(self.sample, n_centroids)

        @arrow_udf("long")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                quantiser.cells_of(_to_scaled_matrix(embeddings, quantiser.dimension))
            )

        self.entries = stage(
            valid_df.withColumn("cell", assign_cell("embedding")),
            new_staging_path(self.spark, "multi-index"),
        )
        counts = self.entries.groupBy("cell").count().toArrow()
        self.cell_sizes = np.zeros(n_centroids**2, np.int64)
        self.cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()

    def search(self, queries: DataFrame, k: int = 5, recall: float = 0.98) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for the top ``k`` neighbours found per (vec_id, embedding) query.

        A query's own id is excluded, ties go to the smaller id, and ``score`` is the double-precision cosine
        similarity of the original vectors. :meth:`entries_needed` sets the number of candidates per query, with a
        lower bound large enough to find ``k`` neighbours. A ``recall`` of 1 runs an exhaustive search.
        """
        min_candidates = max(
            self.entries_needed(queries, k, recall), ENTRIES_PER_CELL * (k + 1)
        )
        with staging(self.spark, "probes") as store:
            candidates = self._rerank(
                store(self._probes(_filter_valid_vectors(queries), min_candidates)),
                k,
                store,
            )
            max_scores = candidates.groupBy("query_id", "vec_id").agg(
                F.max("score").alias("score")
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
            )
            top_k = max_scores.select(
                "query_id", rank.alias("rank"), "vec_id", "score"
            ).filter(col("rank") <= k)
            return stage(top_k, new_staging_path(self.spark, "neighbours"))

    def entries_needed(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate how many entries each query must scan to reach ``recall``.

        Clustered vectors need few entries, while unclustered ones need most of the index. The estimate is calibrated
        against a single brute-force scan for a sample of up to ``CALIBRATION_QUERIES`` queries.
        """
        if recall >= 1:
            return self.size
        sampled = (
            _filter_valid_vectors(queries)
            .orderBy(uniform(lit("trial"), "vec_id"))
            .limit(CALIBRATION_QUERIES)
            .toArrow()
        )
        ids = sampled["vec_id"].to_numpy()
        query_vectors = _to_scaled_matrix(
            sampled["embedding"], self.quantiser.dimension
        )
        unit_queries = _l2_normalize(query_vectors)[:, : self.quantiser.dimension]
        candidates = self.entries.mapInArrow(
            partial(_nearest_cells, ids, unit_queries, k),
            "trial long, score double, cell long",
        )
        rank = row_number().over(
            Window.partitionBy("trial").orderBy(desc("score"), "cell")
        )
        top_k = candidates.withColumn("rank", rank).filter(col("rank") <= k)

        scan_counts = []
        for query_idx, cells in (
            top_k.groupBy("trial").agg(collect_list("cell")).collect()
        ):
            distances = np.add.outer(
                *self.quantiser.distances(query_vectors[[query_idx]])
            ).ravel()
            scan_counts += [
                self.cell_sizes[distances <= distances[cell]].sum()
                - self.cell_sizes[cell]
                + 1
                for cell in cells
            ]
        return (
            int(np.quantile(scan_counts, recall, method="higher"))
            if scan_counts
            else self.size
        )

    def measure_recall(
        self, queries: DataFrame, k: int = 5, recall: float = 0.98
    ) -> float:
        """Return recall@k against an exhaustive search, or 1 if ``queries`` have no true neighbours."""
        exact = self.search(queries, k, recall=1)
        approximate = self.search(queries, k, recall)
        return 1 - exact.join(
            approximate, ["query_id", "vec_id"], "left_anti"
        ).count() / max(1, exact.count())

    def _layout(self) -> tuple[np.ndarray, int]:
        """Return the cell start offsets and the shard size, with entries ordered by cell and sharded evenly."""
        n_shards = self.size // ENTRIES_PER_SHARD + 1
        return self.cell_sizes.cumsum() - self.cell_sizes, self.size // n_shards + 1

    def _probes(self, queries: DataFrame, min_candidates: int) -> DataFrame:
        """Return (query_id, query, shard, cells): the cells that each query probes, grouped by shard."""
        quantiser, (cell_offsets, shard_size) = self.quantiser, self._layout()
        cell_ranges = self.spark.sparkContext.broadcast(
            (cell_offsets.tolist(), self.cell_sizes.tolist())
        )

        def select_cells(query: np.ndarray) -> dict[int, list[int]]:
            (offsets, sizes), cells_by_shard, n_candidates = (
                cell_ranges.value,
                defaultdict(list),
                0,
            )
            for cell in filter(sizes.__getitem__, quantiser.traverse(query)):
                for shard in range(
                    offsets[cell] // shard_size,
                    (offsets[cell] + sizes[cell] - 1) // shard_size + 1,
                ):
                    cells_by_shard[shard].append(cell)
                if (n_candidates := n_candidates + sizes[cell]) >= min_candidates:
                    break
            return cells_by_shard

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, query in enumerate(
                    _to_scaled_matrix(batch["embedding"], quantiser.dimension)
                ):
                    if cells_by_shard := select_cells(query):
                        columns = [
                            *batch.take([row_idx] * len(cells_by_shard)).columns,
                            [*cells_by_shard],
                            [*cells_by_shard.values()],
                        ]
                        yield pa.record_batch(
                            columns, ["query_id", "query", "shard", "cells"]
                        )

        return queries.mapInArrow(
            generate_probes,
            "query_id long, query array<double>, shard long, cells array<long>",
        )

    def _rerank(self, probes: DataFrame, k: int, store: Stager) -> DataFrame:
        """Return each query's top-scoring entries per shard.

        To handle skew, a hot cell is split across shards and a hot shard is replicated for each query block.
        """
        cell_offsets, shard_size = self._layout()
        cell_ranges = pa.table(
            {
                "cell": np.arange(len(cell_offsets)),
                "start": cell_offsets,
                "size": self.cell_sizes,
            }
        )
        entries = self.entries.join(
            broadcast(self.spark.createDataFrame(cell_ranges)), "cell"
        )
        entries = entries.withColumn(
            "shard", expr(f"(start + pmod(xxhash64(vec_id), size)) div {shard_size}")
        )

        block_counts = store(
            probes.groupBy("shard").agg(
                ceil(F.count("*") / QUERIES_PER_BLOCK).alias("blocks")
            )
        )
        block_lookup = broadcast_if_small(block_counts)
        entries = entries.join(block_lookup, "shard").select(
            "shard",
            explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
            "cell",
            "vec_id",
            "embedding",
        )
        probes = probes.join(block_lookup, "shard").withColumn(
            "block", pmod(xxhash64("query_id"), "blocks")
        )
        tiles = entries.groupBy("shard", "block").cogroup(
            probes.drop("blocks").groupBy("shard", "block")
        )
        return tiles.applyInArrow(
            lambda entries, probes: _top_k_in_tile(entries, probes, k),
            "query_id long, vec_id long, score double",
        )


def _nearest_cells(
    ids: np.ndarray, units: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (trial, score, cell) for the partition's ``k`` nearest entries to each unit vector in ``units``."""
    scores, cells = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
    for batch in batches:
        for chunk in (
            batch.slice(offset, ENTRIES_PER_SHARD)
            for offset in range(0, len(batch), ENTRIES_PER_SHARD)
        ):
            cosines = (
                units
                @ _l2_normalize(_to_scaled_matrix(chunk["embedding"], units.shape[1])).T
            )
            scores = np.hstack(
                [
                    scores,
                    np.where(
                        ids[:, None] == chunk["vec_id"].to_numpy(), -np.inf, cosines
                    ),
                ]
            )
            cells = np.hstack(
                [cells, np.broadcast_to(chunk["cell"].to_numpy(), cosines.shape)]
            )
            top_indices = np.argpartition(scores, -k, axis=1)[:, -k:]
            scores, cells = (
                np.take_along_axis(values, top_indices, axis=1)
                for values in (scores, cells)
            )
    valid_mask = np.isfinite(scores)
    yield pa.record_batch(
        {
            "trial": valid_mask.nonzero()[0],
            "score": scores[valid_mask],
            "cell": cells[valid_mask],
        }
    )


def _top_k_in_tile(entries: pa.Table, probes: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not entries.num_rows or not probes.num_rows:
        return schema.empty_table()
    dimension = max(
        pc.max(pc.list_value_length(column)).as_py()
        for column in (entries["embedding"], probes["query"])
    )
    vectors = _to_scaled_matrix(entries["embedding"], dimension)
    queries = _to_scaled_matrix(probes["query"], dimension)
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    query_indices, probed_cells = (
        func(probes["cells"]).to_numpy()
        for func in (pc.list_parent_indices, pc.list_flatten)
    )

    approx_scores = np.full((len(queries), len(ids)), -np.inf)
    unit_vectors = _l2_normalize(vectors)
    unit_queries = _l2_normalize(queries)
    for cell in np.unique(cells):
        rows = query_indices[probed_cells == cell]
        columns = np.flatnonzero(cells == cell)
        approx_scores[np.ix_(rows, columns)] = (
            unit_queries[rows] @ unit_vectors[columns].T
        )

    results = []
    limit = min(len(ids), k + len(ids) - len(np.unique(ids)))
    for query_id, query, scores in zip(
        probes["query_id"].to_pylist(), queries, approx_scores
    ):
        scores[ids == query_id] = -np.inf
        candidates = np.flatnonzero(
            scores > np.partition(scores, -limit)[-limit] - ROUNDING_MARGIN
        )
        norm_products = np.sqrt((vectors[candidates] ** 2).sum(axis=1)) * np.sqrt(
            (query**2).sum()
        )
        cosines = (vectors[candidates] * query).sum(axis=1) / norm_products
        top_indices = np.lexsort((ids[candidates], -cosines))[:limit]
        results += [
            (query_id, *pair)
            for pair in zip(
                ids[candidates[top_indices]].tolist(), cosines[top_indices].tolist()
            )
        ]
    return pa.Table.from_struct_array(pa.array(results, pa.struct(schema)))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return typed_df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda x: x != 0)
    )


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int
) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix, scaling each row by a power of two.

    The scaling preserves cosines exactly and keeps squared values within floating-point range.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    """Fit ``count`` centroids, initialised from the first points.

    Convergence is not required, because searches are calibrated against the resulting centroids.
    """
    centroids = points[:count].copy()
    for _ in range(LLOYD_STEPS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=count)
        np.add.at(sums, assignments, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
