"""Tests for language identification on held-out samples and two synthetic languages."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    random_text,
    collect_sorted,
    table,
    with_colliding_columns,
)
from tillworks.llm import queries
from tillworks.llm.language import LanguageIdentifier
from tillworks.llm.sampling import held_out, labelled_sample

CYRILLIC = "ба го ду же зи ля мо ну ры щё"


def make_labelled_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(seed, random_text(300, seed), "latin") for seed in range(30)]
    rows += [
        (seed, random_text(300, seed, syllables=CYRILLIC), "cyrillic")
        for seed in range(30, 50)
    ]
    rows += [
        (50, "unlabelled", None),
        (51, None, "silent"),
        (52, "123", "digits"),
        (None, "ka lo", "latin"),
    ]
    return LanguageIdentifier.fit(with_colliding_columns(make_labelled_df(spark, rows)))


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, sample, tmp_path
):
    labels = sample("documents", "lang")
    predictions = collect_sorted(queries.languages(spark, sample_dir))
    assert len(predictions) == len(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert (
        np.mean(
            [
                language == labels[doc_id]
                for doc_id, is_held_out, language, *_ in predictions
                if is_held_out
            ]
        )
        > 0.97
    )

    docs_df = queries.read_corpus_table(spark, sample_dir)
    mislabelled_df = docs_df.withColumn(
        "lang", when(held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(queries.languages(spark, tmp_path)) == predictions


def test_accepts_only_confidently_identified_texts(spark, identifier):
    texts = [
        random_text(40, 99).upper(),
        random_text(200_000, 98, syllables=CYRILLIC),
        None,
        "",
        "12 + 3 ½",
        "日本",
    ]
    docs_df = with_colliding_columns(
        documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    )
    assert list(identifier.dictionaries) == ["latin", "cyrillic"]
    assert collect_sorted(
        identifier.identify(docs_df), "doc_id", "lang_pred", "accepted"
    ) == [
        (None, "latin", True),
        *[(0, "latin", True)] * 2,
        (1, "cyrillic", True),
        *((doc_id, "und", False) for doc_id in (2, 3, 4)),
        (5, "latin", False),
    ]
    accepted_df = identifier.keep_identified(docs_df)
    assert collect_sorted(accepted_df, "doc_id") == [
        (None,),
        (0,),
        (0,),
        (1,),
    ] and preserves_colliding_columns(accepted_df)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(make_labelled_df(spark, []))
    assert collect_sorted(identifier.identify(documents(spark, {1: "text"}))) == [
        (1, "und", 0.0, False)
    ]
    assert identifier.identify(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    "max_docs, max_bytes, each", [(20, 10**6, 10), (10**6, 100, 5)]
)
def test_training_sample_respects_document_and_byte_limits(
    spark, max_docs, max_bytes, each
):
    rows = [(i, f"{i:010}", "rare" if i < 15 else "common") for i in range(500)]
    examples_df = make_labelled_df(spark, rows).withColumnRenamed("lang", "label")
    sampled = labelled_sample(examples_df, max_docs, max_bytes, per_label=True)
    assert sorted(label for label, _ in sampled) == ["common"] * each + ["rare"] * each
