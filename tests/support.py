"""Helpers for building small input tables and comparing results. All rows built here are synthetic test data."""

import csv
import io
import math
from collections.abc import Collection
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from datetime import UTC, date, datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path
from threading import Lock
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillworks.plans.batch.fact import enrich
from tillworks.registry import all_queries
from tillworks.schema import LINE_COLUMNS, TABLE_SCHEMAS
from tillworks.sources.order_csv import STANDARD_HEADER

QUERIES = all_queries()


def expected_sql(name: str) -> str | None:
    """Return the query's DuckDB SQL from the matching constant in its package's ``expected_sql`` module, if any."""
    module_name = QUERIES[name].__module__.removesuffix("queries") + "expected_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


EXPECTED_SQL = {name: sql for name in QUERIES if (sql := expected_sql(name))}


class QueryResult(NamedTuple):
    """An executed query's DataFrame and its result as an Arrow table."""

    rows: DataFrame
    table: pa.Table


def selected_names(request) -> set[str]:
    """Return the ``name`` parameter values of the tests pytest selected in the requesting module."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    return {item.callspec.params["name"] for item in tests}


def run_queries(
    spark, data_dir, names: Collection[str], queries=QUERIES
) -> dict[str, Future[QueryResult]]:
    """Run the queries concurrently, since a single query cannot saturate the cores on small tables."""
    view_lock = Lock()

    def run_query(name: str) -> QueryResult:
        with view_lock if ".models." in queries[name].__module__ else nullcontext():
            df = queries[name](spark, str(data_dir))
        return QueryResult(df, df.toArrow())

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(names)}


def line(row_id, **overrides) -> dict:
    """Build an order line from defaults and ``overrides``. Amounts and dates may be passed as strings."""
    row = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": "2024-03-05",
        "ship_date": "2024-03-08",
        "ship_mode": "Priority",
        "customer_id": "C1",
        "customer_name": "Kim Lee",
        "segment": "Household",
        "country": "Velmarra",
        "city": "Lebroum",
        "state": "Glornivia",
        "postal_code": "01234",
        "region": "North-East",
        "product_id": "P1",
        "category": "Technology",
        "sub_category": "Displays",
        "product_name": "Monitor",
        "sales": 100,
        "quantity": 2,
        "discount": 0,
        "profit": 20,
        **overrides,
    }
    for column in ("sales", "discount", "profit"):
        row[column] = None if row[column] is None else Decimal(str(row[column]))
    for column in ("order_date", "ship_date"):
        row[column] = (
            date.fromisoformat(row[column])
            if isinstance(row[column], str)
            else row[column]
        )
    return row


def make_change_row(
    change_id,
    row_id,
    change_type="insert",
    changed="2025-01-10T08:00",
    received="2025-01-10T09:00",
    **overrides,
):
    """Build a change feed row. Timestamps are interpreted as UTC."""
    changed_at, received_at = (
        ts and datetime.fromisoformat(ts).replace(tzinfo=UTC)
        for ts in (changed, received)
    )
    metadata = {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": changed_at,
        "received_at": received_at,
    }
    return {**metadata, **line(row_id, **overrides)}


def csv_text(row: dict, **raw_fields: str) -> str:
    """Serialize an order line as a CSV export record, substituting ``raw_fields`` verbatim."""
    fields = []
    for column in LINE_COLUMNS:
        value = row[column]
        if column in raw_fields:
            fields.append(raw_fields[column])
        elif isinstance(value, date):
            fields.append(f"{value.month}/{value.day}/{value.year:04}")
        else:
            buffer = io.StringIO()
            csv.writer(buffer).writerow([value, None])
            fields.append(buffer.getvalue().removesuffix(",\r\n"))
    return ",".join(fields)


def make_archive_rows(lines_by_file: dict[str, list[str]]) -> list[dict]:
    """Build one archive table row for each line of each file."""
    records = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        {
            "record_id": record_id,
            "file_name": name,
            "line_no": line_no,
            "content": text.encode("latin-1"),
        }
        for record_id, (name, line_no, text) in enumerate(records)
    ]


def write_export(
    path: Path, records: list[str], header: str = STANDARD_HEADER, newline: str = "\n"
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        "".join(text + newline for text in [header, *records]).encode("latin-1")
    )
    return path


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark, rows: list[dict], table: str = "order_lines") -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_fact_df(spark, rows: list[dict]) -> DataFrame:
    return enrich(make_df(spark, rows))


def add_rows(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet part file to each named table in ``folder`` and return the folder path."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def run_sql(sql: str, folder) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` sorted by the first column of ``df``, as tuples or as scalars if only one is given."""
    sorted_rows = (
        df.orderBy(df.columns[0], *columns).select(*columns or df.columns).collect()
    )
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating floating-point summation error."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert tables[0].num_rows == tables[1].num_rows
    float_mask = [pa.types.is_floating(field.type) for field in tables[0].schema]

    def sort_key(row):
        return [
            (value is None, value)
            for _, value in sorted(zip(float_mask, row), key=lambda pair: pair[0])
        ]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
        return left == right

    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=sort_key) for table in tables
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: pair
            for name, *pair in zip(tables[0].column_names, actual_row, expected_row)
            if not values_match(*pair)
        }
        assert not mismatches, f"[got, expected] {mismatches} in the row {actual_row}"


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )
