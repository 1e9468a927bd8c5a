"""Tests for source mixing: copy count distribution, source proportions and determinism. The texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    preserves_colliding_columns,
    collect_sorted,
    table,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.mixing import mix_sources, poisson_quantiles, repetition_rates


def make_corpus_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, source string").coalesce(2)


@pytest.fixture(scope="module")
def lopsided(spark):
    sources = (
        ["hot"] * 9_000
        + ["small"] * 900
        + [None] * 99
        + ["tiny"]
        + ["unwanted"] * 2_000
    )
    return make_corpus_df(
        spark, [(doc_id, "nine char", source) for doc_id, source in enumerate(sources)]
    )


@pytest.mark.parametrize("mean", [0.01, 1, 7.5, 5_000])
def test_inverse_cdf_sampling_matches_poisson_pmf(mean):
    probabilities = (np.arange(100_000) + 0.5) / 100_000
    for k, frequency in Counter(
        poisson_quantiles(probabilities, np.full(len(probabilities), mean)).tolist()
    ).items():
        pmf = math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        assert frequency / len(probabilities) == pytest.approx(pmf, abs=2e-5)


def test_source_proportions_match_weights_throughout_shuffled_output(lopsided):
    weights = {"hot": 4, "small": 3, None: 2, "tiny": 1, "absent": 50}
    mixed_rows = (
        mix_sources(lopsided, repetition_rates(lopsided, weights, epochs=2))
        .toArrow()
        .to_pylist()
    )
    assert len(mixed_rows) == pytest.approx(24_000, rel=0.03)
    assert [row["shuffle_key"] for row in mixed_rows] == sorted(
        {row["shuffle_key"] for row in mixed_rows}
    )
    for chunk in (mixed_rows[:6_000], mixed_rows[-6_000:]):
        proportions = {
            source: count / len(chunk)
            for source, count in Counter(row["source"] for row in chunk).items()
        }
        assert proportions == pytest.approx(
            {"hot": 0.4, "small": 0.3, None: 0.2, "tiny": 0.1}, abs=0.025
        )
    copy_counts = Counter(row["doc_id"] for row in mixed_rows)
    assert all(
        row["copy"] < row["n_copies"] == copy_counts[row["doc_id"]]
        for row in mixed_rows
    )


def test_mixture_depends_on_seed_but_not_partitioning(lopsided):
    def collect_mixed_ids(docs_df, seed):
        return (
            mix_sources(docs_df, repetition_rates(docs_df), seed)
            .toArrow()["doc_id"]
            .to_pylist()
        )

    assert (
        collect_mixed_ids(lopsided, 0)
        == collect_mixed_ids(lopsided.repartition(5), 0)
        != collect_mixed_ids(lopsided, 1)
    )


def test_default_weight_is_square_root_of_source_size(spark):
    rates_df = repetition_rates(
        make_corpus_df(spark, [(1, "x" * 8, "a"), (2, None, "b")])
    )
    assert collect_sorted(rates_df) == [
        ("a", 9, 0.75, pytest.approx(7.5 / 9)),
        ("b", 1, 0.25, 2.5),
    ]
    with pytest.raises(ValueError):
        repetition_rates(make_corpus_df(spark, []), {"a": -1})


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 300_000, "a")]
    docs_df = with_colliding_columns(make_corpus_df(spark, rows))
    mixed_df = mix_sources(
        docs_df,
        repetition_rates(docs_df, temperature=1, epochs=12),
        describe_copies=False,
    )
    assert mixed_df.columns == docs_df.columns and preserves_colliding_columns(mixed_df)
    assert set(collect_sorted(mixed_df, "doc_id", "text", "source")) == set(rows)


def test_empty_input_or_weights_return_no_rows(spark, lopsided):
    assert (
        mix_sources(
            make_corpus_df(spark, []), repetition_rates(make_corpus_df(spark, []))
        ).count()
        == 0
    )
    assert mix_sources(lopsided, repetition_rates(lopsided, {})).count() == 0


def test_sample_row_count_is_approximately_preserved(spark, sample_dir, sample):
    assert queries.source_mixture(spark, sample_dir).count() == pytest.approx(
        len(sample("documents", "text")), rel=0.1
    )
