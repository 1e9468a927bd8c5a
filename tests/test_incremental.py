"""Tests for merges and nightly loads: partition rewrites, failure recovery and idempotency."""

from datetime import UTC, datetime

import pytest

from tests.runs import recorded
from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    add_rows,
    assert_same_rows,
    make_change_row,
    final_plan,
    make_df,
    line,
    run_sql,
    values,
)
from tillworks.operators import upsert
from tillworks.plans.incremental.merge import MergedLines
from tillworks.plans.incremental.nightly import NightlyRefresh
from tillworks.sources.snapshots import SnapshotStore
from tillworks.sources.tables import read_table

FEBRUARY = datetime(2025, 2, 1, tzinfo=UTC)
MARCH = datetime(2025, 3, 1, tzinfo=UTC)


def feed(spark, *changes):
    return make_df(spark, list(changes), "order_line_feed")


def fail_before_commit(monkeypatch, action):
    def fail(*_, **__):
        raise ConnectionError("stopped")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(SnapshotStore, "commit", fail)
        action()


def test_merge_recovers_from_failed_commit_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    changes_df = feed(
        spark,
        make_change_row(9, 2, sales=None),
        make_change_row(8, 2, sales=1),
        make_change_row(7, 3, "update", sales=3),
    )
    MergedLines(spark, tmp_path).start_from(make_df(spark, [line(1), line(2)]))
    fail_before_commit(
        monkeypatch, lambda: MergedLines(spark, tmp_path).merge(changes_df)
    )
    assert values(MergedLines(spark, tmp_path).read(), "action") == ["kept", "kept"]

    table = MergedLines(spark, tmp_path)
    table.merge(changes_df)
    version = table.store.version
    table.merge(changes_df)
    table.start_from(make_df(spark, []))
    assert table.store.version == version
    merged_rows = values(table.read(), "sales", "change_id", "action")
    assert merged_rows == [
        (100, None, "kept"),
        (None, 9, "updated"),
        (3, 7, "inserted"),
    ]

    table.merge(
        feed(
            spark,
            make_change_row(5, 2, sales=5),
            make_change_row(10, 3, "update", sales=10),
        )
    )
    assert values(table.read(), "sales", "action")[1:] == [
        (None, "updated"),
        (10, "inserted"),
    ]


def test_merge_rewrites_only_affected_range_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MIN_RANGE_BITS", 4)
    table = MergedLines(spark, tmp_path)
    table.start_from(make_df(spark, [line(row_id) for row_id in range(-16, 40)]))
    partitions_before = table.store.partitions["lines"]
    table.merge(feed(spark, make_change_row(1, 39), make_change_row(2, 40)))
    assert (
        len(partitions_before) == 4
        and len(partitions_before.items() & table.store.partitions["lines"].items())
        == 3
    )
    assert values(table.read(), "row_id") == list(range(-16, 41))


def test_merge_prunes_unaffected_partitions_between_changed_keys(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MIN_RANGE_BITS", 4)
    table = MergedLines(spark, tmp_path)
    table.start_from(make_df(spark, [line(row_id) for row_id in range(40)]).coalesce(1))
    (middle_file,) = (tmp_path / "data" / table.store.partitions["lines"]["4-1"]).glob(
        "*.parquet"
    )
    # Corrupt the file so that any attempt to read it fails.
    middle_file.write_bytes(b"not parquet")
    table.merge(feed(spark, make_change_row(1, 0), make_change_row(2, 39)))
    rewritten_df = table.store.read(
        "lines",
        {name: table.store.partitions["lines"][name] for name in ("4-0", "4-2")},
    )
    assert values(rewritten_df.filter("action = 'updated'"), "row_id") == [0, 39]


def test_range_partitions_widen_for_sparse_ids_and_merge_narrower_ranges(
    spark, tmp_path
):
    existing_ids = [1, 2**24, -(2**25)]
    sparse_ids = [i * 2**26 + 7 for i in range(-20, 20)]
    table = MergedLines(spark, tmp_path)
    table.start_from(make_df(spark, [line(row_id) for row_id in existing_ids]))
    table.merge(
        feed(
            spark,
            make_change_row(0, 2**24),
            *(make_change_row(row_id, row_id) for row_id in sparse_ids),
        )
    )
    assert len(table.store.partitions["lines"]) <= upsert.NEW_RANGES
    assert values(table.read(), "row_id") == sorted(existing_ids + sparse_ids)
    assert values(table.read().filter("action = 'updated'"), "row_id") == [2**24]


@pytest.mark.parametrize("name", ["merge_line_changes", "nightly_refresh"])
def test_results_match_expected_sql_with_auto_broadcast_disabled(
    spark, tables, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(
        QUERIES[name](spark, tables["awkward"]),
        run_sql(EXPECTED_SQL[name], tables["awkward"]),
    )


def test_merge_shuffles_existing_rows_once(spark, tmp_path):
    table = MergedLines(spark, tmp_path)
    table.start_from(make_df(spark, [line(1), line(2)]).coalesce(1))
    changes_df = feed(spark, make_change_row(1, 2)).withColumnRenamed(
        "change_type", "action"
    )
    with upsert.planned_upsert(table.store, "lines", changes_df) as upsert_plan:
        rewritten_df = upsert_plan.rewritten(table.store, "lines")
        assert values(rewritten_df, "row_id", "change_id") == [(1, None), (2, 1)]
        assert final_plan(rewritten_df).count("Exchange") == 1


def test_repeated_loads_into_one_month_scan_feed_once_and_avoid_small_files(
    spark, tmp_path
):
    days = range(1, 21)
    changes = [
        make_change_row(day, day, received=f"2025-01-{day:02}T09:00") for day in days
    ]
    feed_df = read_table(
        spark, add_rows(tmp_path / "tables", order_line_feed=changes), "order_line_feed"
    )
    job = NightlyRefresh(spark, tmp_path / "job")
    job.start_from(make_df(spark, [line(0)]))
    for day in days[:-1]:
        job.load(feed_df, datetime(2025, 1, day + 1, tzinfo=UTC))
    with recorded(spark, tmp_path) as run:
        job.load(feed_df, FEBRUARY)
    assert run.scans("order_line_feed") == [len(changes)]
    assert job.lines().count() == 21 and len(job.lines().inputFiles()) == 1


def test_nightly_loads_rewrite_only_affected_months_and_resume_after_failure(
    spark, tmp_path, monkeypatch
):
    existing_lines = [
        line(1, order_date="2024-10-01"),
        line(2, order_date="2024-11-01"),
        line(3, order_date=None),
    ]
    changes_df = feed(
        spark,
        make_change_row(
            2,
            2,
            "update",
            received="2025-01-31T23:59:59",
            order_date="2025-01-02",
            sales=150,
        ),
        make_change_row(
            1, 2, "update", received="2025-02-10T00:00:00", order_date="2024-12-01"
        ),
        make_change_row(
            3,
            3,
            "update",
            received="2025-02-01T00:00:00",
            order_date="2025-02-01",
            sales=75,
        ),
    )
    job = NightlyRefresh(spark, tmp_path)
    job.start_from(make_df(spark, existing_lines))
    october_partition = job.store.partitions["lines"]["2024-10"]
    job.load(changes_df, FEBRUARY)
    january_report = [("2024-10", 100, None), ("2025-01", 150, 50)]
    columns = ("order_month", "total_revenue", "mom_revenue_growth_pct")

    fail_before_commit(monkeypatch, lambda: job.load(changes_df, MARCH))
    job = NightlyRefresh(spark, tmp_path)
    assert (
        job.loaded_until == FEBRUARY
        and values(job.report(), *columns) == january_report
    )

    job.load(changes_df, MARCH)
    version = job.store.version
    job.load(changes_df, MARCH.replace(tzinfo=None))
    job.load(changes_df, FEBRUARY)
    assert job.store.version == version
    assert values(job.report(), *columns) == [*january_report, ("2025-02", 75, -50)]
    assert values(job.lines(), "change_id") == [None, 2, 3]
    assert [
        path for month, path in job.store.partitions["lines"].items() if month < "2025"
    ] == [october_partition]
