"""End-to-end tests for the batch ETL job, from CSV input files to published outputs."""

import csv
import json
import logging

import pytest

from tests.runs import PYTHON_OPERATORS, recorded
from tests.support import (
    assert_same_rows,
    csv_text,
    make_fact_df,
    make_df,
    line,
    values,
    write_export,
)
from tillworks.plans.batch import etl
from tillworks.plans.batch.etl import run_etl
from tillworks.plans.batch.fact import build_fact, enrich, read_fact, write_fact
from tillworks.plans.batch.ingest import UnreadableRecordsError
from tillworks.plans.batch.reports import REPORTS
from tillworks.plans.batch.summary import (
    executive_summary,
    flatten_summary,
    read_summary,
    write_summary,
)
from tillworks.plans.batch.totals import SharedTotals
from tillworks.plans.quality.validation import flag_anomalies, validation_summary
from tillworks.schema import FACT_SCHEMA, LINE_COLUMNS
from tillworks.sources.published import NotPublishedError
from tillworks.sources.tables import order_lines
from tillworks.sources.workspace import staging

RECORDS = [
    csv_text(
        line(1, order_date="2024-03-05", product_name='Crème "brûlée" dish, ½ size')
    ),
    csv_text(
        line(2, order_date="2023-11-20", region=" Delta Coast\xa0", sales=50, profit=-5)
    ),
    csv_text(line(3, order_date="2024-01-09", sales=0)),
]
# Intentionally malformed: the sales value is not numeric.
MALFORMED_RECORD = csv_text(line(4, city="Åsby"), sales="lots")


def read_part_files(output_dir):
    return [path.read_text() for path in sorted(output_dir.glob("part-*"))]


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("etl")
    write_export(root / "in" / "a.csv", [*RECORDS[:2], MALFORMED_RECORD])
    write_export(root / "in" / "b.csv", RECORDS[2:], newline="\r\n")
    output_dir = root / "not" / "there" / "yet"
    return run_etl(spark, root / "in", output_dir), output_dir


def test_control_totals_reconcile_across_all_outputs(published):
    etl_result, _ = published
    assert values(etl_result.control_totals()) == [
        ("exec_summary", 1, 150, 35),
        ("fact_sales", 3, 150, 35),
        ("monthly_trend", 3, 150, 35),
        ("product_performance", 2, 150, 35),
        ("regional_performance", 2, 150, 35),
        ("segment_performance", 2, 150, 35),
    ]


def test_fact_table_preserves_anomalies_and_string_values(spark, published):
    etl_result, output_dir = published
    fact_df = read_fact(spark, output_dir)
    assert fact_df.schema == FACT_SCHEMA
    assert values(fact_df, "is_anomaly") == [False, False, True]
    assert values(fact_df, "product_name", "postal_code")[0] == (
        'Crème "brûlée" dish, ½ size',
        "01234",
    )
    assert (
        etl_result.validation["total_anomalies"],
        etl_result.validation["clean_rows"],
    ) == (1, 2)


def test_malformed_records_are_quarantined_byte_for_byte(spark, published):
    etl_result, output_dir = published
    (record,) = spark.read.parquet(str(output_dir / "quarantine")).collect()
    assert record.file_name.endswith("/a.csv")
    assert (record.line_no, record.content, record.reason) == (
        4,
        MALFORMED_RECORD.encode("latin-1"),
        "number",
    )
    assert etl_result.fault_counts == {"number": 1}


def test_report_is_sorted_csv_with_empty_fields_for_nulls(published):
    rows = [
        row
        for text in read_part_files(published[1] / "monthly_trend")
        for row in csv.DictReader(text.splitlines())
    ]
    growth = [(row["order_month"], row["mom_revenue_growth_pct"]) for row in rows]
    assert growth == [("2023-11", ""), ("2024-01", "-100.0"), ("2024-03", "")]


def test_summary_is_single_nested_json_document(published):
    (text,) = read_part_files(published[1] / "exec_summary")
    summary = json.loads(text)
    assert len(summary) == 18
    assert summary["date_range"] == {"start": "2023-11-20", "end": "2024-03-05"}
    assert summary["revenue_by_month"][0] == {
        "month": "2023-11",
        "revenue": 50,
        "profit": -5,
    }
    assert summary["revenue_by_region"] == [
        {"region": "Delta Coast", "revenue": 50, "margin_pct": -10},
        {"region": "North-East", "revenue": 100, "margin_pct": 10},
    ]


def test_summary_of_empty_input_retains_null_fields(spark, tmp_path):
    write_summary(make_fact_df(spark, []), tmp_path)
    summary = json.loads(*read_part_files(tmp_path / "exec_summary"))
    assert len(summary) == 18
    assert (
        summary["top_region"],
        summary["revenue_by_month"],
        summary["date_range"]["end"],
    ) == (None, [], None)


def test_rerun_overwrites_outputs_and_strict_failure_leaves_them_intact(
    spark, tmp_path, caplog
):
    csv_path = write_export(tmp_path / "a.csv", RECORDS)
    output_dir = tmp_path / "out"
    run_etl(spark, csv_path, output_dir)

    write_export(csv_path, [RECORDS[0], MALFORMED_RECORD], header="Zeile,Auftrag")
    with pytest.raises(UnreadableRecordsError, match="number"):
        run_etl(spark, csv_path, output_dir, strict=True)
    assert read_fact(spark, output_dir).count() == 3

    with caplog.at_level(logging.WARNING):
        totals_df = run_etl(spark, csv_path, output_dir).control_totals()
    assert values(totals_df, "row_count", "total_revenue") == [(1, 100)] * 6
    assert "non-standard header" in caplog.text and "a.csv" in caplog.text


def test_reading_partially_published_outputs_raises(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise ConnectionError("stopped")

    write_summary(make_fact_df(spark, [line(1)]), tmp_path)
    monkeypatch.setattr(etl, "write_summary", fail_write)
    with pytest.raises(ConnectionError):
        run_etl(spark, write_export(tmp_path / "a.csv", RECORDS), tmp_path)
    for reader in (read_fact, read_summary):
        with pytest.raises(NotPublishedError, match="has not finished"):
            reader(spark, tmp_path)


def test_scans_csv_once_and_staged_lines_at_most_eight_times_without_python_udfs(
    spark, tmp_path
):
    csv_path = write_export(
        tmp_path / "a.csv", [csv_text(line(i, sales=i)) for i in range(200)]
    )
    with recorded(spark, tmp_path) as metrics:
        run_etl(spark, csv_path, tmp_path / "out")
    assert not metrics.operators(PYTHON_OPERATORS)
    assert (
        metrics.scans(r"a\.csv") == [201] and 0 < metrics.scans("/etl-").count(201) <= 8
    )


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_outputs_from_shared_totals_match_direct_aggregation(spark, tables, data):
    fact_df = enrich(order_lines(spark, tables[data]))
    with staging(spark, "trial") as materialize:
        totals = SharedTotals(fact_df, materialize)
        lines_df = fact_df.select(*LINE_COLUMNS)
        for build_report in [
            *REPORTS.values(),
            lambda source: flatten_summary(executive_summary(source)),
        ]:
            assert_same_rows(build_report(totals), build_report(fact_df))
        assert_same_rows(
            validation_summary(lines_df, totals.patterns), validation_summary(lines_df)
        )


def test_read_fact_uses_latest_published_format(spark, tmp_path):
    for row_count, file_format in [
        (2, "csv"),
        (3, "parquet"),
        (0, "parquet"),
        (1, "csv"),
    ]:
        fact_df = build_fact(
            make_df(spark, [line(row_id) for row_id in range(row_count)])
        )
        write_fact(fact_df, tmp_path, file_format)
        assert_same_rows(read_fact(spark, tmp_path), fact_df)


def test_read_fact_raises_on_missing_or_partially_written_table(spark, tmp_path):
    with pytest.raises(NotPublishedError, match="fact_sales"):
        read_fact(spark, tmp_path)
    (tmp_path / "fact_sales" / "_temporary").mkdir(parents=True)
    with pytest.raises(NotPublishedError, match="fact_sales"):
        read_fact(spark, tmp_path)


def test_flag_anomalies_requires_only_measure_columns(spark):
    rows = [(0.0, 1, 0.1, -1.0), (5.0, 1, 0.8, 5.0)]
    measures_df = spark.createDataFrame(
        rows, "sales double, quantity int, discount double, profit double"
    )
    assert values(flag_anomalies(measures_df), "is_anomaly") == [True, False]
