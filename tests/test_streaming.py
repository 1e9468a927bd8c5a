"""Tests for the streaming jobs across multiple micro-batches, with failures injected around commits."""

import os
import time
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import edge_case_tables
from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    add_rows,
    assert_same_rows,
    make_change_row,
    csv_text,
    line,
    run_sql,
    values,
    write_export,
)
from tillworks.plans.batch.fact import high_value_threshold
from tillworks.sources.snapshots import SnapshotStore
from tillworks.sources.tables import order_lines, read_table, stream_table
from tillworks.streaming.customers import RepeatCustomers
from tillworks.streaming.ingest import ExportIngest, stream_export_files
from tillworks.streaming.job import STATE_STORE_DEFAULTS, SnapshotJob
from tillworks.streaming.lines import LatestLines, LiveMonthlyTrend
from tillworks.streaming.monitors import HighValueAlerts, QualityMonitor, StateBookings


def make_job(name, spark, job_dir, data_dir):
    if name == "stream_state_bookings":
        return StateBookings(spark, job_dir, read_table(spark, data_dir, "state_codes"))
    if name == "stream_high_value_lines":
        return HighValueAlerts(
            spark, job_dir, high_value_threshold(order_lines(spark, data_dir))
        )
    return {
        "stream_csv_ingest": ExportIngest,
        "stream_upsert_lines": LatestLines,
        "stream_monthly_trend": LiveMonthlyTrend,
        "stream_quality_monitor": QualityMonitor,
        "stream_repeat_customers": RepeatCustomers,
    }[name](spark, job_dir)


def failing_commit(fail_after_commit):
    original_commit = SnapshotStore.commit

    def fail(*args, **progress):
        if fail_after_commit:
            original_commit(*args, **progress)
        raise ConnectionError("stopped")

    return fail


def remove_last_batch_commit(job_dir):
    """Simulate a crash after a batch's output is written but before Spark records it in the commit log."""
    for commits_dir in job_dir.glob("checkpoint-*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def backdate_file(path):
    """Set a file's access and modification times to 30 days ago, simulating a copy that preserves timestamps."""
    os.utime(path, (time.time() - 30 * 86_400,) * 2)


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_SQL if name.startswith("stream_")]
)
def test_result_is_unaffected_by_batching_failures_and_backdated_files(
    spark, tmp_path, monkeypatch, configure, name
):
    configure("spark.sql.shuffle.partitions", 2)
    tables = edge_case_tables(seed=11)
    source = "order_csv_records" if name == "stream_csv_ingest" else "order_line_feed"
    source_rows = tables.pop(source)
    data_dir = add_rows(tmp_path / "data", **tables)

    def build_job():
        return make_job(name, spark, tmp_path / "job", data_dir)

    def catch_up():
        return build_job().catch_up(
            stream_table(spark, data_dir, source, batch_bytes=1)
        )

    add_rows(tmp_path / "data", **{source: source_rows[0::3]})
    catch_up()
    add_rows(tmp_path / "data", **{source: source_rows[1::3]})
    add_rows(tmp_path / "data", **{source: source_rows[2::3]})
    backdate_file(tmp_path / "data" / f"{source}.parquet" / "part-2.parquet")
    if isinstance(build_job(), SnapshotJob):
        for fail_after_commit in (False, True):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                patch.setattr(
                    SnapshotStore, "commit", failing_commit(fail_after_commit)
                )
                catch_up()
    catch_up()
    remove_last_batch_commit(tmp_path / "job")
    assert_same_rows(catch_up(), run_sql(EXPECTED_SQL[name], data_dir))


def test_group_is_removed_when_update_leaves_it_empty(spark, tmp_path):
    job = LiveMonthlyTrend(spark, tmp_path / "job")
    steps = [
        (make_change_row(2, 1, region="Far Ridge"), ("2024-03", "Far Ridge", 100)),
        (
            make_change_row(3, 1, order_date="2025-01-01", sales=7),
            ("2025-01", "North-East", 7),
        ),
        (make_change_row(1, 1, region="Delta Coast"), ("2025-01", "North-East", 7)),
    ]
    for change, expected in steps:
        feed_df = stream_table(
            spark, add_rows(tmp_path, order_line_feed=[change]), "order_line_feed"
        )
        assert values(
            job.catch_up(feed_df), "order_month", "region", "total_revenue"
        ) == [expected]


def test_query_resumes_from_checkpoint_and_leaves_no_temp_data(spark, tmp_path):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    for change in (
        make_change_row(2, 1, sales=2),
        make_change_row(1, 1, sales=1),
        make_change_row(3, 2, sales=3),
    ):
        data_dir = add_rows(tmp_path / "data", order_line_feed=[change])
        lines_df = QUERIES["stream_upsert_lines"](
            spark, data_dir, folder=tmp_path / "job"
        )
    assert values(lines_df, "sales") == [2, 3]
    assert LatestLines(spark, tmp_path / "job").open_store().progress == {"batch_id": 2}
    assert set(shared_dir.iterdir()) == paths_before


def test_export_files_are_ingested_incrementally(spark, tmp_path):
    job = ExportIngest(spark, tmp_path / "job")
    input_dir = tmp_path / "inbox"
    records = [csv_text(line(1, city="Åsby")), "cut off", csv_text(line(2, sales=-5))]
    write_export(input_dir / "a.csv", records)
    job.catch_up(stream_export_files(spark, input_dir))
    backdate_file(write_export(input_dir / "a_again.csv", records))
    result_df = job.catch_up(stream_export_files(spark, input_dir))
    assert (
        values(result_df, "loaded", "rejected", "anomalies", "revenue")
        == [(2, 1, 1, 95)] * 2
    )
    assert values(job.lines(), "city")[0] == "Åsby"
    assert values(job.quarantined(), "line_no", "content") == [(3, b"cut off")] * 2


def test_job_processes_live_feed_without_changing_session_config(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        order_line_feed=[make_change_row(1, 1), make_change_row(2, 2, sales=50)],
    )
    job = HighValueAlerts(spark, tmp_path / "job", Decimal(50))
    (query,) = job.follow(
        stream_table(spark, data_dir, "order_line_feed"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(job.result(), "change_id") == [1]
        add_rows(
            tmp_path, order_line_feed=[make_change_row(1, 1), make_change_row(3, 1)]
        )
        query.processAllAvailable()
        assert values(job.result(), "change_id") == [1, 3]
        assert any(
            "rocksdb" in metric
            for metric in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS)
