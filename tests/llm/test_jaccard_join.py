"""Tests for the Jaccard join against a brute-force reference. All texts outside the sample data are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    random_text,
    collect_sorted,
    sql_rows,
    with_colliding_columns,
    words,
)
from tillworks.llm import expected_sql, jaccard_join, queries
from tillworks.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tillworks.llm.parity_sketch import Similarity, signature_keys


def make_text_variants(
    count: int, num_words: int, max_edits: int, seed: int
) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(count):
        tokens = words(num_words, seed)
        for position in rng.sample(range(0, num_words, 4), rng.randint(1, max_edits)):
            tokens[position] = "changed"
        texts.append(" ".join(tokens))
    return texts


def test_sample_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force.near_duplicates(sample("documents", "text"))
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == expected
    assert sql_rows(expected_sql.NEAR_DUPLICATES, sample_dir) == expected


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 900),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 99),
)
def test_signature_overlap_at_threshold_exceeds_slack_of_both_sets(
    overlap, left_fraction, threshold_pct, seed
):
    diff_size = overlap * 100 // threshold_pct - overlap
    tokens = [f"{seed}-{i}" for i in range(overlap + diff_size)]
    sides = (
        tokens[: round(left_fraction * diff_size) + overlap],
        tokens[round(left_fraction * diff_size) :],
    )
    (_, left_slack, _, left_keys), (_, right_slack, _, right_keys) = (
        signature_keys(" ".join(side).encode(), Similarity(1, threshold_pct))
        for side in sides
    )
    assert len(set(left_keys) & set(right_keys)) > max(left_slack, right_slack)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    chain_words = words(140, 1)
    long_doc_words = words(60_000, 2)
    texts = [
        *("a b c d e f g h", "a b c d e f g h i"),
        *("p q r s t u v", "p q r s t u v w"),
        *(" ".join(chain_words[start : start + 100]) for start in (30, 0, 20, 10)),
        *(
            None,
            None,
            "",
            " \n",
            "One  Two",
            "one\ttwo\x0b",
            "one two three",
            "É",
            "é",
            "x\xa0y",
            "x y",
        ),
        *(
            "la " * 5,
            "la " * 500,
            " ".join(long_doc_words),
            " ".join(long_doc_words[3000:]),
        ),
    ]
    actual = collect_sorted(
        near_duplicate_groups(
            with_colliding_columns(documents(spark, enumerate(texts, -3)))
        )
    )
    assert actual == brute_force.near_duplicates(dict(enumerate(texts, -3)))
    assert [component_id for _, _, component_id in actual[:8]] == [
        -3,
        -3,
        -1,
        0,
        1,
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_splitting_buckets_into_slices_preserves_components(
    spark, monkeypatch, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(jaccard_join, "SLICE_BYTES", 8 * jaccard_join.BYTES_PER_TEXT)
    texts = dict(enumerate(make_text_variants(150, 48, 5, seed=3)))
    expected = brute_force.near_duplicates(texts)
    assert 5 < len({component_id for _, _, component_id in expected}) < 140
    assert collect_sorted(near_duplicate_groups(documents(spark, texts))) == expected


def test_duplicates_and_shared_passages_avoid_pairwise_comparison(spark, monkeypatch):
    tile_counts = []
    original_links = jaccard_join._links

    def links_spy(tiles_df, *args, **kwargs):
        tile_counts.append(tiles_df.count())
        return original_links(tiles_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    shared_passage_texts = [
        f"{random_text(70, 0)} {random_text(30, seed)}" for seed in range(1, 1500)
    ]
    near_duplicates = [f"{random_text(100, -5000)} {i}" for i in range(1500)]
    groups_df = near_duplicate_groups(
        documents(
            spark,
            enumerate([*shared_passage_texts, *near_duplicates, *["the same"] * 1500]),
        )
    )
    assert (
        groups_df.select("component_id").distinct().count()
        == len(shared_passage_texts) + 2
    )
    assert tile_counts[1] == 0


def test_similar_pairs_returns_all_matches_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SLICE_BYTES", 8 * jaccard_join.BYTES_PER_TEXT)
    texts = dict(enumerate(dict.fromkeys(make_text_variants(40, 40, 4, seed=4))))
    pairs_df = similar_pairs(
        documents(spark, {**texts, 98: texts[1], 99: texts[1]}), Similarity(3, 70)
    )
    assert collect_sorted(pairs_df.filter("is_copy"), "doc_id", "other_id") == [
        (1, 98),
        (1, 99),
    ]
    assert collect_sorted(
        pairs_df.filter("NOT is_copy"), "doc_id", "other_id"
    ) == sorted(brute_force.similar_pairs(texts, 3, 70))


def test_keeps_null_ids_and_treats_rows_sharing_an_id_as_one_document(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (3, "B"),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(with_colliding_columns(documents(spark, rows)))
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (4, None),
        (5, None),
    ]
    assert preserves_colliding_columns(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
