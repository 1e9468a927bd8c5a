"""Tests that run each job through the command-line interface."""

import pytest

from tests.awkward_data import STATE_CODES
from tests.support import (
    add_rows,
    make_change_row,
    csv_text,
    make_df,
    line,
    values,
    write_export,
)
from tillworks.cli import main
from tillworks.plans.batch.fact import build_fact, write_fact
from tillworks.plans.batch.summary import write_summary


def run(capsys, *args) -> str:
    main([str(arg) for arg in args])
    return capsys.readouterr().out.replace(" ", "")


def test_dashboard_reads_etl_output(spark, tmp_path, capsys):
    csv_path = write_export(tmp_path / "a.csv", [csv_text(line(1)), csv_text(line(2))])
    data_dir = add_rows(
        tmp_path / "data",
        filter_selections=[{"selection_id": 7}],
        state_codes=STATE_CODES,
    )
    assert "|fact_sales|2|200.0|40.0|" in run(
        capsys, "etl", "--input", csv_path, "--output", tmp_path / "out"
    )
    assert "|7|kpis|1|200.0|" in run(
        capsys, "dashboard", "--published", tmp_path / "out", "--data", data_dir
    )


def test_dashboard_applies_filters_and_defaults_to_us_state_codes(
    spark, tmp_path, capsys
):
    fact_df = build_fact(
        make_df(
            spark, [line(1, state="Ohio"), line(2), line(3, order_date="2023-01-01")]
        )
    )
    write_fact(fact_df, tmp_path)
    write_summary(fact_df, tmp_path)
    filters = ("--years", 2024, "--ship-modes", "Priority", "Air Express")
    assert "|0|kpis|1|200.0|" in run(
        capsys, "dashboard", "--published", tmp_path, *filters
    )
    states_df = spark.read.parquet(str(tmp_path / "dashboard" / "states"))
    assert values(states_df, "state", "state_abbrev") == [
        ("Glornivia", None),
        ("Ohio", "OH"),
    ]


def test_ingest_appends_only_new_exports(spark, tmp_path, capsys):
    for file_name in ("a.csv", "b.csv"):
        write_export(tmp_path / "inbox" / file_name, [csv_text(line(1))])
        stdout = run(
            capsys,
            "ingest",
            "--input",
            tmp_path / "inbox",
            "--output",
            tmp_path / "out",
        )
    assert stdout.count("|1|0|0|100.0|") == 2


def test_models_can_be_queried_with_sql(spark, tmp_path, capsys):
    csv_path = write_export(tmp_path / "a.csv", [csv_text(line(1))])
    query = "SELECT state, revenue_rank FROM mart_state_performance"
    assert "|Glornivia|1|" in run(
        capsys,
        "models",
        "--input",
        csv_path,
        "--output",
        tmp_path / "out",
        "--sql",
        query,
    )
    assert "|Glornivia|1|" in run(capsys, "sql", "--store", tmp_path / "out", query)
    with pytest.raises(SystemExit, match="raw_orders is missing"):
        run(capsys, "sql", "--store", tmp_path / "elsewhere", query)


def test_consolidate_reports_each_source_and_is_idempotent(spark, tmp_path, capsys):
    data_dir = add_rows(
        tmp_path,
        order_lines=[line(1), line(2)],
        order_line_feed=[make_change_row(1, 2), *[make_change_row(2, 2)] * 2],
    )
    csv_path = write_export(
        tmp_path / "a.csv",
        [csv_text(line(1)), csv_text(line(1, city=" Lebroum")), "cut off"],
    )
    for _ in range(2):
        report = run(
            capsys,
            "consolidate",
            "--data",
            data_dir,
            "--input",
            csv_path,
            "--output",
            tmp_path / "out",
        )
        assert all(
            row in report
            for row in ("|history|2|1|1|0|", "|feed|3|1|2|0|", "|branch|3|1|1|1|")
        )
    lines_df = spark.read.parquet(str(tmp_path / "out" / "consolidated_lines"))
    assert values(lines_df, "source", "row_id", "input_rows") == [
        ("branch", 1, 2),
        ("feed", 2, 4),
        ("history", 1, 1),
    ]


def test_nightly_loads_up_to_the_cutoff(spark, tmp_path, capsys):
    data_dir = add_rows(
        tmp_path / "data",
        order_lines=[line(1)],
        order_line_feed=[make_change_row(1, 2)],
    )
    command = ("nightly", "--data", data_dir, "--output", tmp_path / "out", "--cutoff")
    assert "|2024-03|100.0|" in run(capsys, *command, "2025-01-10T09:00")
    assert "|2024-03|200.0|" in run(capsys, *command, "2025-01-11")


def test_named_query_prints_and_writes_its_result(spark, tmp_path, capsys):
    data_dir = add_rows(tmp_path / "data", order_lines=[line(1, city=" ")])
    assert "|city|1|" in run(
        capsys,
        "query",
        "null_profile",
        "--data",
        data_dir,
        "--output",
        tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out" / "null_profile")).count() == 1


def test_folder_option_is_only_accepted_by_queries_that_write_tables(
    spark, tmp_path, capsys
):
    options = (
        "--data",
        add_rows(tmp_path / "data", order_lines=[line(1)]),
        "--folder",
        tmp_path / "out",
    )
    run(capsys, "query", "monthly_trend", *options)
    assert (tmp_path / "out" / "monthly_trend" / "_SUCCESS").exists()
    with pytest.raises(SystemExit, match="no --folder"):
        run(capsys, "query", "null_profile", *options)
