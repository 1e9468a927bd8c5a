"""Tests for the SQL job, its views and the star schema."""

import pytest

from tests.awkward_data import edge_case_tables
from tests.support import (
    QUERIES,
    add_rows,
    assert_same_rows,
    csv_text,
    make_df,
    line,
    values,
    write_export,
)
from tillworks.plans.models import catalog
from tillworks.plans.models.staging import DIMENSIONS, stg_orders
from tillworks.plans.models.star import write_star_schema
from tillworks.sources.published import NotPublishedError


def test_views_are_queryable_and_reflect_reloads(spark, tmp_path):
    records = [
        csv_text(line(1, category="Kid's Goods", sales="10.005")),
        csv_text(line(2), order_date="2024-03-05"),
    ]
    catalog.build_models(
        spark, write_export(tmp_path / "a.csv", records), tmp_path / "one", "raw_trial"
    )
    assert values(catalog.model_totals(spark), "row_count") == [1] * 11
    assert values(
        catalog.products_in_category(spark, "Kid's Goods"), "total_revenue"
    ) == [10.01]
    assert values(
        spark.read.parquet(str(tmp_path / "one" / "quarantine")), "reason"
    ) == ["date"]

    for row_count, folder in [(3, "one"), (3, "one"), (2, "two")]:
        QUERIES["stg_products"](
            spark, add_rows(tmp_path / "other", order_lines=[line(7)])
        )
        assert spark.table("stg_orders").count() == spark.table("raw_trial").count()
        export_path = write_export(
            tmp_path / "a.csv", [csv_text(line(i)) for i in range(row_count)]
        )
        assert (
            catalog.load_raw_table(
                spark, export_path, tmp_path / folder, "raw_trial"
            ).count()
            == row_count
        )
        assert (
            spark.sql("SELECT total_orders FROM mart_exec_kpis").first()[0] == row_count
        )
        joined_df = spark.sql(
            "SELECT sum(sales) FROM stg_orders JOIN stg_customers USING (customer_id)"
        )
        assert joined_df.first()[0] == row_count * 100


def test_new_session_queries_store_read_only_without_source_files(spark, tmp_path):
    def get_file_mtimes():
        return {path: path.stat().st_mtime_ns for path in store_dir.rglob("*")}

    new_session = spark.newSession()
    store_dir = tmp_path / "my store"
    sql = "SELECT (SELECT count(*) FROM raw_orders), total_orders FROM mart_exec_kpis"
    with pytest.raises(NotPublishedError, match="raw_orders"):
        catalog.query_models(new_session, store_dir, sql)
    for row_count in (3, 0):
        export_path = write_export(
            tmp_path / "a.csv", [csv_text(line(i)) for i in range(row_count)]
        )
        catalog.load_raw_table(spark.newSession(), export_path, store_dir, "raw_trial")
        export_path.write_text("")
        mtimes_before = get_file_mtimes()
        assert tuple(catalog.query_models(new_session, store_dir, sql).first()) == (
            row_count,
            row_count,
        )
        assert get_file_mtimes() == mtimes_before and all(
            map(new_session.catalog.tableExists, catalog.MODELS)
        )


@pytest.mark.parametrize(
    "name, order",
    [
        ("mart_regional_performance", ["order_year", "revenue_rank"]),
        ("mart_product_performance", ["category", "revenue_rank_in_category"]),
        ("mart_segment_analysis", ["segment", "order_year"]),
        ("mart_state_performance", ["revenue_rank"]),
    ],
)
def test_marts_are_ordered_views(spark, data_root, name, order):
    QUERIES[name](spark, data_root / "sf0.001")
    sort_keys = [
        [(row[c] is None, row[c]) for c in order]
        for row in spark.sql(f"SELECT * FROM {name}").collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_star_schema_join_is_lossless_and_rerun_overwrites(spark, tmp_path):
    write_star_schema(
        stg_orders(make_df(spark, [line(-99, product_id="stale")])), tmp_path
    )
    staged_df = stg_orders(make_df(spark, edge_case_tables()["order_lines"])).drop(
        "row_hash"
    )
    star = write_star_schema(staged_df, tmp_path)

    assert_same_rows(star.joined().select(*staged_df.columns), staged_df)
    for name, columns in DIMENSIONS.items():
        keys = values(star.dimensions[name], f"{name}_key")
        assert (
            len(keys)
            == len(set(keys) - {None})
            == staged_df.select(*columns).distinct().count()
        )
        assert not set(columns) & set(star.fact.columns)


@pytest.mark.parametrize(
    "lines", [[], [line(1), line(2, sales=None), line(3, product_name=None)]]
)
def test_star_query_returns_one_row_per_staged_line(spark, tmp_path, lines):
    df = QUERIES["star_schema_build"](spark, add_rows(tmp_path, order_lines=lines))
    assert values(df, "row_id", "product_name") == [
        (r["row_id"], r["product_name"]) for r in lines if r["sales"]
    ]
