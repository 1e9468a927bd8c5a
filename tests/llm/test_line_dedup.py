"""Tests for line deduplication against brute force, and for its sorted runs. Non-sample texts are synthetic."""

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    preserves_colliding_columns,
    collect_sorted,
    sql_rows,
    table,
    with_colliding_columns,
)
from tests.runs import PYTHON_OPERATORS, recorded
from tillworks.llm import expected_sql, queries
from tillworks.llm.line_dedup import dedup_lines
from tillworks.llm.sorted_runs import LineRuns

FREQUENT_LINE = "Twenty code points é"
OUTPUT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "text")


def hashes(spark, doc_id, *lines):
    return table(
        spark,
        [(doc_id, line.encode()) for line in lines],
        "doc_id long, line_hash binary",
    ).coalesce(1)


def test_sample_matches_brute_force_using_sort_merge_join_without_python_udfs(
    spark, sample_dir, sample, tmp_path
):
    deduped_rows = brute_force.repeated_lines(sample("documents", "text"))
    expected = [(*row[:3], brute_force.sha256(row[3])) for row in deduped_rows]
    with recorded(spark, tmp_path) as run:
        assert collect_sorted(queries.repeated_lines(spark, sample_dir)) == expected
    assert run.operators("SortMergeJoin.*LeftAnti") and not run.operators(
        PYTHON_OPERATORS
    )
    assert sql_rows(expected_sql.REPEATED_LINES, sample_dir) == expected


def test_handles_key_normalization_thresholds_and_edge_cases(spark):
    two_doc_line = "in two documents, but many times"
    texts = [
        *(
            None,
            "",
            "\n\n",
            FREQUENT_LINE,
            f"\t{FREQUENT_LINE.lower()}\r\nown\n{FREQUENT_LINE}\n",
            FREQUENT_LINE.upper(),
            f"\xa0{FREQUENT_LINE}",
        ),
        *[FREQUENT_LINE[1:]] * 3,
        *[f"{two_doc_line}\n{two_doc_line}"] * 2,
        "\n".join(
            FREQUENT_LINE if i % 2 else f"line number {i:010}" for i in range(40_000)
        ),
        f"{FREQUENT_LINE}\n{FREQUENT_LINE}",
    ]
    deduped_df = dedup_lines(
        with_colliding_columns(documents(spark, enumerate(texts))), batches=2
    )
    assert collect_sorted(deduped_df, *OUTPUT_COLUMNS) == brute_force.repeated_lines(
        dict(enumerate(texts))
    ) and preserves_colliding_columns(deduped_df)


def test_document_frequency_counts_distinct_non_null_ids(spark):
    other_line = "another line that is long enough"
    rows = [
        (None, f"{FREQUENT_LINE}\n{other_line}"),
        (1, FREQUENT_LINE),
        (1, other_line),
        (1, other_line),
        (2, FREQUENT_LINE),
        (3, f"{other_line}\n{FREQUENT_LINE}"),
    ]
    actual = collect_sorted(
        dedup_lines(documents(spark, rows), batches=1), "doc_id", "text"
    )
    assert actual == [
        (None, other_line),
        (1, ""),
        (1, other_line),
        (1, other_line),
        (2, ""),
        rows[-1],
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, []), batches=2).count() == 0


def test_runs_are_compacted_by_level_and_persist_across_jobs(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    levels = []
    for batch_id in range(4):
        with LineRuns(spark, str(tmp_path / "it's here"), runs_per_level=2) as runs:
            for _ in range(2):
                runs.add(
                    batch_id,
                    hashes(
                        spark,
                        batch_id,
                        "all",
                        f"own {batch_id}",
                        f"half {batch_id % 2}",
                    ),
                )
            levels.append(sorted(runs.levels.values()))
    assert levels == [[0], [1], [0, 1], [2]]
    assert collect_sorted(runs.frequent(2)) == [
        (b"all", 3),
        (b"half 0", 2),
        (b"half 1", 3),
    ]
    assert (
        collect_sorted(runs.frequent(4)) == [(b"all", 3)]
        and collect_sorted(runs.frequent(5)) == []
    )

    (run_name,) = runs.levels
    assert (
        spark.read.parquet(str(tmp_path / "it's here" / run_name / "hashes")).count()
        == 7
    )
    assert not spark.catalog.tableExists(run_name)
    with pytest.raises(ValueError, match="Batch 4"):
        runs.add(9, hashes(spark, 9, "late"))
