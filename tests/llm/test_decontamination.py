"""Tests for decontamination against a brute-force reference. Texts and items outside the sample data are synthetic."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    random_text,
    collect_sorted,
    sql_rows,
    table,
    with_colliding_columns,
)
from tests.runs import PYTHON_OPERATORS, recorded
from tillworks.llm import decontamination, expected_sql, queries
from tillworks.llm.decontamination import (
    cut_benchmark_spans,
    drop_contaminated,
    find_contamination,
)

QUESTION = " ".join(f"q{i}" for i in range(15))
WINDOW = " ".join(QUESTION.split()[:13])
BENCHMARK_ITEMS = [
    (10, QUESTION),
    *[(9, WINDOW)] * 2,
    (3, "Ünique pair"),
    (4, "q0"),
    (5, None),
    (6, "?!"),
    (None, "nameless"),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return table(spark, rows, "item_id long, text string").coalesce(1)


def test_sample_matches_brute_force_without_python_udfs(
    spark, sample_dir, sample, tmp_path
):
    expected = brute_force.contamination(
        sample("documents", "text"), sample("benchmark", "text").items()
    )
    with recorded(spark, tmp_path) as run:
        assert collect_sorted(queries.contamination(spark, sample_dir)) == expected
    assert any(row[-1] for row in expected) and not run.operators(PYTHON_OPERATORS)
    assert sql_rows(expected_sql.CONTAMINATION, sample_dir) == expected


@pytest.mark.parametrize("broadcast_windows", [3, 1_000])
def test_handles_short_items_overlaps_and_threshold_boundary(
    spark, tmp_path, monkeypatch, broadcast_windows
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_windows)
    texts = [
        *(
            None,
            "",
            "...",
            "q0",
            "q1 q2",
            "nameless",
            "Ünique_PAIR",
            "ünique pair",
            "Ünique",
        ),
        *(
            QUESTION.upper().replace(" ", ",\n"),
            f"{QUESTION} {QUESTION}",
            WINDOW[3:],
            f"{random_text(80_000, 1)} {QUESTION}",
        ),
        *(f"{WINDOW} {random_text(247, 2)}", f"{WINDOW} {random_text(248, 2)}"),
    ]
    with_colliding_columns(documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with_colliding_columns(benchmark(spark)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    actual = collect_sorted(queries.contamination(spark, tmp_path))
    assert actual == brute_force.contamination(dict(enumerate(texts)), BENCHMARK_ITEMS)
    assert [row[-1] for row in actual[-2:]] == [True, False]


def test_removes_contaminated_documents_or_only_matching_spans(spark):
    rows = [
        (None, WINDOW),
        (None, "clean"),
        (1, f"(A) {QUESTION}; B, q0."),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    filtered_df = drop_contaminated(docs_df, benchmark(spark))
    redacted_df = cut_benchmark_spans(docs_df, benchmark(spark))
    assert collect_sorted(filtered_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (None, ""),
        (None, "clean"),
        (1, "(A) B, "),
        *rows[3:],
    ]
    assert preserves_colliding_columns(filtered_df) and preserves_colliding_columns(
        redacted_df
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(documents(spark, []), benchmark(spark)).count() == 0
    report_df = find_contamination(documents(spark, {1: WINDOW}), benchmark(spark, []))
    assert collect_sorted(
        report_df, "n_words", "n_hit", "item_ids", "spans", "contaminated"
    ) == [(13, 0, [], [], False)]
