"""Tests for reading exports, publishing outputs, the shared workspace and snapshot tables."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import LongType

from tests.support import (
    make_archive_rows,
    csv_text,
    make_df,
    line,
    values,
    write_export,
)
from tillworks.plans.batch.ingest import ingest
from tillworks.schema import build_schema
from tillworks.sources import workspace
from tillworks.sources.export_files import read_records
from tillworks.sources.order_csv import (
    CLEANING_DIALECT,
    STANDARD_HEADER,
    VERBATIM_DIALECT,
    CsvDialect,
    parse_records,
)
from tillworks.sources.published import NotPublishedError, publish, read_published
from tillworks.sources.snapshots import SnapshotStore

# Synthetic fields, most deliberately malformed: (column, raw text, cleaning dialect result, verbatim dialect result).
FIELD_CASES = [
    ("order_date", "3/7/2023", date(2023, 3, 7), date(2023, 3, 7)),
    ("order_date", "02/29/2024", date(2024, 2, 29), date(2024, 2, 29)),
    ("order_date", "2023-03-07", date(2023, 3, 7), "date"),
    ("order_date", "2/29/2023", "date", "date"),
    ("order_date", "3/7/23", "date", "date"),
    ("order_date", "1/1/0000", "date", "date"),
    ("ship_date", " N/A", None, "date"),
    ("ship_date", "", None, None),
    ("row_id", "5000000000", 5_000_000_000, 5_000_000_000),
    ("quantity", "5000000000", "number", "number"),
    ("quantity", "2.5", "number", "number"),
    ("quantity", "3.0", 3, 3),
    ("sales", "-12.5", Decimal("-12.5"), Decimal("-12.5")),
    ("sales", "1.23456", "number", "number"),
    ("sales", '"$1,204.50"', "number", "number"),
    ("sales", "NaN", None, "number"),
    ("sales", "-", "number", "number"),
    ("postal_code", "00350", "00350", "00350"),
    ("city", "\xa0Crème  Falls\t", "Crème  Falls", "\xa0Crème  Falls\t"),
    ("city", "NA", None, "NA"),
    ("city", " ", None, " "),
    ("city", '""', None, None),
    ("product_name", '"Rack 24"", wide\\"', 'Rack 24", wide\\', 'Rack 24", wide\\'),
    ("product_name", '""""', '"', '"'),
    ("product_name", '"' + '""' * 5000 + '"', '"' * 5000, '"' * 5000),
    ("product_name", "a,b", "shape", "shape"),
    ("profit", '"12', "shape", "shape"),
]


@pytest.mark.parametrize("dialect", [CLEANING_DIALECT, VERBATIM_DIALECT])
def test_fields_are_parsed_or_rejected(spark, dialect):
    csv_lines = [
        csv_text(line(1), **{column: text}) for column, text, *_ in FIELD_CASES
    ]
    records_df = make_df(
        spark,
        make_archive_rows({"a.csv": [STANDARD_HEADER, *csv_lines]}),
        "order_csv_records",
    )
    parsed_rows = parse_records(records_df, dialect).orderBy("line_no").collect()
    results = [
        row.reason or row[case[0]]
        for row, case in zip(parsed_rows, FIELD_CASES, strict=True)
    ]
    assert results == [
        case[2 if dialect is CLEANING_DIALECT else 3] for case in FIELD_CASES
    ]


@pytest.mark.parametrize("strips_fields, padded", [(True, None), (False, " - ")])
def test_null_markers_are_configurable(spark, strips_fields, padded):
    csv_line = csv_text(line(1), sales="-", region="NA", city=" - ")
    records_df = make_df(
        spark,
        make_archive_rows({"a.csv": [STANDARD_HEADER, csv_line]}),
        "order_csv_records",
    )
    parsed_df = parse_records(
        records_df, CsvDialect(strips_fields, null_markers=("-",))
    )
    assert values(parsed_df, "reason", "sales", "region", "city") == [
        (None, None, "NA", padded)
    ]


def test_rejection_reason_is_first_failed_check(spark):
    lines = [
        "Row ID",
        "",
        STANDARD_HEADER,
        csv_text(line(1), ship_date="x", sales="x"),
        csv_text(line(1), sales="x,y"),
    ]
    parsed_df = parse_records(
        make_df(spark, make_archive_rows({"a.csv": lines}), "order_csv_records")
    )
    assert values(parsed_df, "reason") == ["header", "shape", "date", "date", "shape"]


@pytest.mark.parametrize(
    "newline, block_bytes", [("\n", 2000), ("\r\n", 2000), ("\n", 1_000_000)]
)
def test_file_splits_preserve_bytes_and_line_numbers(
    spark, configure, tmp_path, newline, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    configure("spark.sql.files.openCostInBytes", 1)
    configure("spark.sql.files.minPartitionNum", 1)
    rows = [line(i, city=f"Crème {i} ½") for i in range(100)]
    csv_lines = [csv_text(row) for row in rows]
    # Deliberately malformed records, keyed by line number.
    bad_records = {
        2: "Åsby, cut off",
        42: "",
        43: "½",
        77: STANDARD_HEADER,
        106: "the end",
    }
    for line_no, text in bad_records.items():
        csv_lines.insert(line_no - 2, text)
    for name in ("a.csv", "b b.csv"):
        write_export(tmp_path / "in" / name, csv_lines, newline=newline)

    records_df = read_records(spark, tmp_path / "in")
    expected_contents = [
        text.encode("latin-1") for text in [STANDARD_HEADER, *csv_lines]
    ] * 2
    assert sorted(values(records_df, "content")) == sorted(expected_contents)
    assert records_df.select("record_id").distinct().count() == len(expected_contents)
    ingested = ingest(records_df, tmp_path / "out")
    assert values(ingested.lines) == [
        tuple(row.values()) for row in rows for _ in range(2)
    ]
    quarantined = values(ingested.quarantined.drop("record_id"), "line_no", "content")
    assert (
        quarantined
        == [(line_no, text.encode("latin-1")) for line_no, text in bad_records.items()]
        * 2
    )


def test_all_lines_are_numbered_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 150)
    export_path = write_export(
        tmp_path / "a.csv", [f"line {line_no}" for line_no in range(2, 200)]
    )
    quarantined_df = ingest(
        read_records(spark, export_path), tmp_path / "out"
    ).quarantined
    assert values(quarantined_df.select("line_no", "content")) == [
        (n, b"line %d" % n) for n in range(2, 200)
    ]


def test_first_line_is_always_treated_as_header(spark, tmp_path):
    record = csv_text(line(1))
    export_path = write_export(
        tmp_path / "a.csv", [record, csv_text(line(2))], header=record
    )
    ingested = ingest(read_records(spark, export_path), tmp_path / "out")
    assert values(ingested.lines, "row_id") == [1, 2]
    assert values(ingested.quarantined, "line_no", "content", "reason") == [
        (1, record.encode(), "header")
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t#aé\U0001f600', min_size=1, max_size=6),
        min_size=1,
        max_size=40,
    )
)
@example(["007", "NA", "null", '""', "\\N", "x" * 100_000, "nul\x00inside"])
def test_published_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(text, i, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, id int, last string").coalesce(2)
    published_df = publish(df, tmp_path_factory.mktemp("out"), "t", "csv")
    assert [tuple(row) for row in published_df.sort("id").collect()] == rows


def test_publish_overwrites_only_named_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    publish(spark.range(100), tmp_path, "numbers", "csv")
    assert values(publish(spark.range(2), tmp_path, "numbers", "csv"), "id") == [0, 1]
    assert (tmp_path / "notes.txt").read_text() == "mine"
    with pytest.raises(NotPublishedError, match="letters"):
        read_published(spark, tmp_path, "letters", "csv", build_schema(id=LongType()))


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with workspace.temporary_folder(spark, "trial") as temp_dir:
        assert Path(temp_dir).parent == Path(checkpoint_dir)
        assert workspace.stage(spark.range(3), f"{temp_dir}/t").count() == 3
    assert not Path(temp_dir).exists() and Path(checkpoint_dir).exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_snapshot_tables_change_only_on_commit(spark, tmp_path):
    def reopen():
        return SnapshotStore(
            spark,
            tmp_path / "data" / "my store",
            dict.fromkeys("ab", build_schema(id=LongType())),
        )

    store = reopen()
    assert store.read("a").count() == 0
    store.commit(
        {"a": store.write("a", spark.range(2)), "b": store.write("b", spark.range(1))},
        step=1,
    )
    old_partitions = store.partitions["a"]
    new_partitions = store.write("a", spark.range(5, 7))
    assert values(reopen().read("a"), "id") == [0, 1]

    stale_store = reopen()
    store.commit({"a": new_partitions}, step=2)
    assert (
        values(reopen().read("a"), "id"),
        reopen().read("b").count(),
        reopen().progress,
    ) == ([5, 6], 1, {"step": 2})
    assert store.unused_folders() == [
        f"{store.folder}/data/{folder}" for folder in old_partitions.values()
    ]
    with pytest.raises(FileExistsError):
        stale_store.commit({"a": {}})
    for version in range(3, 10):
        store.commit({})
        assert reopen().version == version
