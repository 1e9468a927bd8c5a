"""Tests for the quality classifier's gradients, attention weights and accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    random_text,
    collect_sorted,
    table,
    with_colliding_columns,
)
from tillworks.llm import attention, quality, queries
from tillworks.llm.attention import GatedAttention
from tillworks.llm.quality import PASSAGE_BYTES, QualityClassifier, passage_features

# Synthetic spam text.
JUNK = "$$$ WIN !!! " * 50


def labels(spark, rows):
    return table(spark, list(rows), "doc_id long, quality int")


def make_text_with_junk(seed: int, offset: int) -> str:
    text = random_text(900, seed)
    return text[:offset] + JUNK + text[offset:]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = {
        seed: (
            random_text(1000, seed)
            if seed % 2
            else make_text_with_junk(seed, 50 * seed)
        )
        for seed in range(80)
    }
    label_rows = [
        *((seed, seed % 2) for seed in texts),
        (0, 1),
        (1, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    return QualityClassifier.fit(
        with_colliding_columns(documents(spark, texts)),
        with_colliding_columns(labels(spark, label_rows)),
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir, sample):
    true_labels = sample("labels", "quality")
    scored = collect_sorted(
        queries.quality_scores(spark, sample_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert [row[:2] for row in scored] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id in sample("documents", "text")
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in scored
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for doc_id, held_out, _, predicted in scored
                    if held_out and true_labels.get(doc_id) == label
                ]
            )
            > 0.9
        )


def test_attention_identifies_spam_passage_at_end_of_long_text(spark, classifier):
    clean_text = random_text(8000, 100)
    clean_row, spam_row = (
        classifier.score(documents(spark, {1: clean_text, 2: clean_text + JUNK}))
        .sort("doc_id")
        .collect()
    )
    assert (clean_row.predicted, spam_row.predicted) == (1, 0)
    assert (
        spam_row.top_passage >= spam_row.n_passages - 2
        and spam_row.top_weight > 10 / spam_row.n_passages
    )


def test_scores_and_filters_edge_case_rows(spark, classifier):
    rows = [
        (None, random_text(300, 1)),
        (1, None),
        (2, ""),
        (3, JUNK),
        (3, JUNK),
        (4, "\U0001f600" * 400_000),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    scores = [
        score
        for _, score in collect_sorted(classifier.score(docs_df), "doc_id", "score")
    ]
    assert (
        len(scores) == 6
        and all(0 <= score <= 1 for score in scores)
        and scores[1] == scores[2]
    )
    filtered_df = classifier.keep_good(docs_df)
    assert (
        preserves_colliding_columns(filtered_df)
        and (None,) in collect_sorted(filtered_df, "doc_id")
        and (3,) not in collect_sorted(filtered_df, "doc_id")
    )
    assert classifier.score(documents(spark, [])).count() == 0


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, {1: "text", 2: None})
    assert (
        collect_sorted(
            QualityClassifier.fit(docs_df, labels(spark, [])).score(docs_df), "score"
        )
        == [(0.5,)] * 2
    )


def test_extracts_features_for_every_passage_of_long_text(monkeypatch):
    monkeypatch.setattr(quality, "PASSAGES_PER_PART", 3)
    batches = list(passage_features(b"a" * (7 * PASSAGE_BYTES - 1) + b"#"))
    assert [len(batch) for batch in batches] == [3, 3, 1] and batches[-1][
        0, ord("#")
    ] > 0


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "STEPS", 3)
    rng = np.random.default_rng(0)
    targets = np.array([0, 1, 1])
    bags = [rng.normal(size=(size, 6)) for size in (1, 4, 7)]
    model = GatedAttention.fit(bags, targets)
    model.weights.update(
        {name: values.astype(float) for name, values in model.weights.items()}
    )

    def compute_loss():
        probabilities = np.array([model.predict([bag])[0] for bag in bags])
        return -np.log(np.where(targets, probabilities, 1 - probabilities)).mean()

    for name, gradient in model.gradients(bags, targets).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3, abs=1e-13
        )
