"""Tests for CSV import with header-based column mapping and multiline quoted fields. All records are synthetic."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest

from tests.runs import recorded
from tests.support import csv_text, line, values, write_export
from tillworks.cli import main
from tillworks.plans.batch.fact import read_fact
from tillworks.plans.batch.ingest import (
    UnreadableRecordsError,
    import_by_header,
    ingest,
)
from tillworks.plans.models.catalog import load_raw_table
from tillworks.sources import export_files
from tillworks.sources.export_files import MissingColumnError, read_records
from tillworks.sources.order_csv import (
    STANDARD_HEADER,
    VERBATIM_DIALECT,
    CsvDialect,
    parse_records,
)

MULTILINE_NAMES = ["two\nlines", 'dos\r\n"line", \\', "old\rmac", '"\n' * 3_000 + "é"]
SWAPPED_HEADER = "Notes," + STANDARD_HEADER.replace(
    "Sales,Quantity,Discount,Profit", "Profit,Quantity,Discount,Sales"
)


def reverse_fields(record: str) -> str:
    return ",".join(record.split(",")[::-1])


def swapped(row: dict) -> str:
    return '"a, note",' + csv_text(
        {**row, "sales": row["profit"], "profit": row["sales"]}
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_columns_are_mapped_by_header_per_file(spark, tmp_path, newline):
    rows = [
        line(row_id, product_name=name)
        for row_id, name in enumerate([*MULTILINE_NAMES, "plain"])
    ]
    write_export(
        tmp_path / "in" / "a.csv",
        map(csv_text, rows[:2]),
        f"ï»¿{STANDARD_HEADER}",
        newline,
    )
    write_export(
        tmp_path / "in" / "b.csv",
        map(swapped, rows[2:4]),
        SWAPPED_HEADER.replace("City", '" City"'),
        newline,
    )
    write_export(
        tmp_path / "in" / "c.csv",
        [reverse_fields(csv_text(rows[4]))],
        reverse_fields(STANDARD_HEADER),
        newline,
    )
    (tmp_path / "in" / "empty.csv").touch()
    result = import_by_header(spark, tmp_path / "in", tmp_path / "out", strict=True)
    assert (
        values(result.lines) == [tuple(row.values()) for row in rows]
        and not result.fault_counts
    )


def test_malformed_records_are_quarantined_intact_without_affecting_valid_records(
    spark, tmp_path
):
    # Intentionally malformed.
    malformed_records = [
        csv_text(line(1, product_name="two\nlines"), sales="lots"),
        csv_text(line(2), product_name='24" wide'),
        "",
        csv_text(line(3), product_name='"never closed'),
    ]
    csv_path = write_export(
        tmp_path / "a.csv", [*malformed_records, csv_text(line(4, city="Upper, Lower"))]
    )
    result = import_by_header(spark, csv_path, tmp_path / "out")
    assert values(result.lines, "row_id") == [4]
    assert values(result.quarantined.select("line_no", "content")) == list(
        enumerate(map(str.encode, malformed_records), 2)
    )
    with pytest.raises(UnreadableRecordsError):
        import_by_header(spark, csv_path, tmp_path / "out", strict=True)


def test_missing_column_fails_import_before_writing_output(spark, tmp_path):
    csv_path = write_export(
        tmp_path / "a.csv",
        [csv_text(line(1))],
        STANDARD_HEADER.replace("Profit", "Gain"),
    )
    with pytest.raises(MissingColumnError, match=r"a\.csv lacks Profit$"):
        import_by_header(spark, csv_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_header_mapping_applies_to_file_split_across_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    rows = [line(row_id) for row_id in range(30)]
    dialect = CsvDialect(by_header=True)
    csv_path = write_export(tmp_path / "a.csv", map(swapped, rows), SWAPPED_HEADER)
    result = ingest(
        read_records(spark, csv_path, dialect), tmp_path / "out", dialect=dialect
    )
    assert (
        values(result.lines) == [tuple(row.values()) for row in rows]
        and not result.fault_counts
    )


def test_chunked_read_of_large_file_preserves_multiline_fields(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(export_files, "LARGE_FILE_BYTES", 1_000, raising=False)
    configure("spark.sql.sources.binaryFile.maxLength", 1_000)
    configure("spark.sql.files.maxPartitionBytes", 1_000)
    rows = [
        line(row_id, product_name=name)
        for row_id, name in enumerate(MULTILINE_NAMES * 2)
    ]
    csv_path = write_export(
        tmp_path / "a.csv", map(swapped, rows), SWAPPED_HEADER, "\r\n"
    )
    result = import_by_header(spark, csv_path, tmp_path / "out", strict=True)
    assert values(result.lines) == [tuple(row.values()) for row in rows]


@pytest.mark.parametrize("lines_per_chunk", [1, 4])
def test_records_are_independent_of_chunk_boundaries(
    spark, configure, monkeypatch, tmp_path, lines_per_chunk
):
    configure("spark.sql.files.maxPartitionBytes", 4_000)
    configure("spark.sql.files.openCostInBytes", 0)
    monkeypatch.setattr(export_files, "LINES_PER_CHUNK", lines_per_chunk)
    monkeypatch.setattr(export_files, "LARGE_FILE_BYTES", 1_000)

    def make_random_text(alphabet: str, size: int, seed: int) -> str:
        # Intentionally malformed: stray, doubled and unclosed quotes with mixed line endings.
        return "".join(random.Random(seed).choices(alphabet, k=size))

    file_contents = {
        f"é +%{n}.csv": make_random_text('é"",\r\n\n', 10_000 if n < 2 else n, n)
        for n in range(60)
    }
    file_contents["returns.csv"] = make_random_text('a"",\r', 10_000, 60)
    file_contents["returns at first.csv"] = (
        ("a" * 999 + "\r") * 70 + make_random_text('a",\r\n', 5_000, 61) + "\n\r"
    )
    file_contents["line feed at last.csv"] = ("a" * 999 + "\r") * 70 + "\n"
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    expected = [
        (f"file:{tmp_path / name}", line_no, record.encode("latin-1"))
        for name, text in file_contents.items()
        for line_no, record in enumerate(
            re.findall(export_files._RECORD.replace(r"\z", r"\Z"), text), 1
        )
    ]
    records_df = read_records(spark, tmp_path, CsvDialect(multi_line=True))
    assert sorted(
        records_df.select("file_name", "line_no", "content").collect()
    ) == sorted(expected)
    assert (
        export_files._read_chunks(spark, f"{tmp_path}/returns*")
        .filter("length(text) > 4000")
        .isEmpty()
    )


def test_quote_based_regexes_match_field_based_reference():
    field = r'(?:(?:"[^"]*+")++(?![^,\r\n])|[^,\r\n]*+)'
    open_field = r'"[^"]*+(?:""[^"]*+)*+\Z'
    texts = [
        "".join(chars) for size in range(8) for chars in product('a",\r\n', repeat=size)
    ]
    chunks = [text for text in texts if text.endswith(("\r", "\n"))]
    for pattern, reference_pattern, inputs in [
        (
            export_files._RECORD,
            rf"(?!\Z)({field}(?:,{field})*+)(?:\r\n|\n|\r|\Z)",
            texts,
        ),
        (
            export_files._ENDS_OPEN,
            rf"\A(?:(?!{open_field}){field}[,\r\n])*+{open_field}",
            chunks,
        ),
    ]:
        find_actual, find_expected = (
            re.compile(pattern.replace(r"\z", r"\Z")).findall,
            re.compile(reference_pattern).findall,
        )
        assert [
            text for text in inputs if find_actual(text) != find_expected(text)
        ] == []


def test_header_parsing_codegen_stays_under_jit_method_size_limit(
    spark, configure, capsys, tmp_path
):
    configure("spark.sql.adaptive.enabled", False)
    dialect = CsvDialect(by_header=True, multi_line=True)
    records_df = read_records(
        spark, write_export(tmp_path / "a.csv", [csv_text(line(1))]), dialect
    )
    export_files.clear_valid_record_content(parse_records(records_df, dialect)).explain(
        "codegen"
    )
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_header_lookup_splits_only_the_first_chunk(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(export_files, "LINES_PER_CHUNK", 10)
    csv_path = write_export(
        tmp_path / "a.csv", [csv_text(line(row_id)) for row_id in range(500)]
    )
    with recorded(spark, tmp_path) as run:
        read_records(spark, csv_path, CsvDialect(by_header=True, multi_line=True))
    assert run.most_rows_in_a_task("Generate") == 10


def test_batch_job_and_raw_load_support_csv_dialect_options(spark, tmp_path):
    row = line(1, product_name=" two\nlines")
    columns = ("product_name", "sales", "profit")
    csv_path = write_export(tmp_path / "a.csv", [swapped(row)], SWAPPED_HEADER)
    main(
        [
            "etl",
            "--input",
            str(csv_path),
            "--output",
            str(tmp_path / "out"),
            "--by-header",
            "--multi-line",
        ]
    )
    assert values(read_fact(spark, tmp_path / "out"), *columns) == [
        ("two\nlines", 100, 20)
    ]

    csv_path = write_export(csv_path, [csv_text(row)])
    raw_df = load_raw_table(
        spark,
        csv_path,
        tmp_path / "store",
        "raw_trial",
        replace(VERBATIM_DIALECT, multi_line=True),
    )
    assert values(raw_df, *columns) == [(" two\nlines", 100, 20)]
