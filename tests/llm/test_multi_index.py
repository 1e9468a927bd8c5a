"""Tests for the inverted multi-index, using brute-force search as the reference."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_sorted, table, with_colliding_columns
from tillworks.llm import multi_index, queries
from tillworks.llm.multi_index import MultiIndex, Quantiser


def make_vectors_df(spark, rows):
    return table(spark, list(rows), "vec_id long, embedding array<double>").coalesce(2)


def test_sample_search_has_high_recall_and_exact_scores(spark, sample_dir, sample):
    embeddings = sample("embeddings", "embedding")
    expected = brute_force.nearest_neighbours(
        embeddings, [vec_id for vec_id in embeddings if vec_id % 50 == 0]
    )
    actual = collect_sorted(queries.nearest_neighbours(spark, sample_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.9 * len(expected)


def test_traverse_visits_each_cell_once_in_summed_distance_order():
    vectors = np.random.default_rng(0).normal(size=(200, 7))
    quantiser = Quantiser.fit(vectors, 6)
    first_distances, second_distances = quantiser.distances(vectors[:1])
    assert (
        list(quantiser.traverse(vectors[0]))
        == np.argsort((first_distances.T + second_distances).ravel()).tolist()
    )


def test_search_on_clustered_vectors_scans_small_fraction_of_index(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 16)).repeat(100, axis=0) + rng.normal(
        scale=0.1, size=(3000, 16)
    )
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    index = MultiIndex(vectors_df, sample_size=1_000)
    assert len(index.sample) == 1_000 and index.cell_sizes.sum() == 3_000
    assert index.entries_needed(vectors_df, 5, 0.98) < 0.3 * index.size
    assert index.measure_recall(vectors_df.filter("vec_id % 30 = 0")) >= 0.95


def test_search_on_unclustered_vectors_approximates_target_recall(spark):
    vectors = dict(
        enumerate(np.random.default_rng(3).normal(size=(4_000, 32)).tolist())
    )
    vectors_df = make_vectors_df(spark, vectors.items())
    actual = collect_sorted(
        MultiIndex(vectors_df).search(vectors_df.filter("vec_id % 5 = 0"), recall=0.92),
        "query_id",
        "vec_id",
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force.nearest_neighbours(
            vectors, range(0, 4_000, 5)
        )
    }
    assert 0.9 <= len(expected.intersection(actual)) / len(expected) <= 0.95


def test_skewed_cell_is_sharded_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "ENTRIES_PER_SHARD", 16)
    monkeypatch.setattr(multi_index, "QUERIES_PER_BLOCK", 16)
    vectors = np.random.default_rng(2).normal(size=(150, 9))
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    expected = brute_force.nearest_neighbours(dict(enumerate(vectors)), range(150))
    assert collect_sorted(MultiIndex(vectors_df).search(vectors_df)) == expected


def test_search_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [-2.0]),
    ]
    vectors_df = with_colliding_columns(
        make_vectors_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    actual = collect_sorted(MultiIndex(vectors_df).search(vectors_df))
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row[3] for row in actual] == pytest.approx([0.6, -1, 0.6, -0.6, -0.6, -1])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        MultiIndex(make_vectors_df(spark, rows))
        .search(make_vectors_df(spark, [(0, [1.0])]))
        .count()
        == 0
    )
