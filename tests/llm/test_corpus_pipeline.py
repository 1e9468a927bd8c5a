"""Tests for the corpus pipeline. Each stage's output is validated against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted, table, with_colliding_columns
from tillworks.llm.queries import read_corpus_table
from tillworks.sources.workspace import stage

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def steps(spark, sample_dir, sample, tmp_path_factory):
    """Return the input (the sample plus synthetic edge-case rows and extra columns), then each stage's output."""
    texts = [text for text in sample("documents", "text").values() if text.isascii()]
    duplicate_row = (-4, " ".join(texts[7].split()[::-1]), None, None, None)
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "src1", 0),
        (-3, " ".join(texts).upper(), "en", "src1", 1),
        *[duplicate_row] * 2,
        (None, texts[8], "en", "src1", 1),
    ]
    results = [
        with_colliding_columns(
            read_corpus_table(spark, sample_dir).union(
                table(spark, edge_case_rows, DOCUMENT_SCHEMA)
            )
        )
    ]
    for name, stage_fn in corpus_pipeline.STAGES:
        results.append(
            stage(
                stage_fn(spark, results[-1], sample_dir),
                str(tmp_path_factory.mktemp(name) / "rows"),
            )
        )
    return results


def collect_texts_by_id(docs_df):
    return dict(collect_sorted(docs_df.dropna(subset="doc_id"), "doc_id", "text"))


def test_all_stages_except_last_preserve_schema(steps):
    assert all(df.dtypes == steps[0].dtypes for df in steps[:-1])


def test_language_id_drops_only_unidentifiable_documents(steps):
    before = collect_texts_by_id(steps[0])
    after = collect_texts_by_id(steps[1])
    assert not {-1, -2} & set(after) and len(after) > 0.99 * len(before)


def test_deduplication_keeps_one_document_per_group(steps):
    component_ids = {
        component_id
        for _, _, component_id in brute_force.near_duplicates(
            collect_texts_by_id(steps[1])
        )
    }
    assert (
        set(collect_texts_by_id(steps[2]))
        == component_ids
        != set(collect_texts_by_id(steps[1]))
    )


def test_decontamination_drops_exactly_the_contaminated_documents(steps, sample):
    report = brute_force.contamination(
        collect_texts_by_id(steps[2]), sample("benchmark", "text").items()
    )
    assert (
        set(collect_texts_by_id(steps[3]))
        == {row[0] for row in report if not row[-1]}
        != set(collect_texts_by_id(steps[2]))
    )


def test_mixing_resamples_only_its_input_rows(steps):
    copy_counts = Counter(collect_sorted(steps[4]))
    assert (
        set(copy_counts) < set(collect_sorted(steps[3]))
        and max(copy_counts.values()) > 1
    )


def test_token_output_is_complete_contiguous_and_shuffled(steps, word_tokenizer):
    mixed_rows = collect_sorted(steps[4], "doc_id", "text")
    index_rows = collect_sorted(steps[5], "start", "doc_id", "n_tokens")
    token_ids = brute_force.token_ids([text for _, text in mixed_rows], word_tokenizer)
    assert Counter(row[1:] for row in index_rows) == Counter(
        (doc_id, len(ids)) for (doc_id, _), ids in zip(mixed_rows, token_ids)
    )
    assert [start for start, _, _ in index_rows] == [
        0,
        *(start + n_tokens for start, _, n_tokens in index_rows[:-1]),
    ]
    doc_ids = [doc_id for _, doc_id, _ in index_rows if doc_id is not None]
    assert 0.4 < sum(map(int.__lt__, doc_ids, doc_ids[1:])) / len(doc_ids) < 0.6


@pytest.mark.parametrize("size", [0, 60])
def test_pipeline_end_to_end(spark, sample_dir, tmp_path, size):
    for name in ("documents", "benchmark"):
        read_corpus_table(spark, sample_dir, name).limit(size).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result_df.count() == pytest.approx(size, rel=0.4)
