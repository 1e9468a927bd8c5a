"""Tests for data quality checks and bridge analyses, using inputs small enough to verify by hand."""

import pytest

from tests.support import (
    make_archive_rows,
    make_change_row,
    make_fact_df,
    make_df,
    line,
    values,
)
from tillworks.plans.incremental.restatements import monthly_restatements
from tillworks.plans.insights import baskets
from tillworks.plans.insights.backlog import shipping_backlog
from tillworks.plans.insights.growth import customer_movement, revenue_bridge
from tillworks.plans.insights.orders import shipping_times
from tillworks.plans.quality.exports import detect_duplicate_exports
from tillworks.plans.quality.prices import price_outliers


def test_revenue_bridge_separates_assortment_volume_and_price_effects(spark):
    product_sales = [
        (2023, "kept", 10, 100),
        (2023, "dropped", 1, 30),
        (2024, "kept", 12, 108),
        (2024, "launched", 5, 50),
        (2024, "returned", -1, -999),
    ]
    lines = [
        line(
            row_id,
            order_date=f"{year}-06-01",
            product_id=product,
            quantity=units,
            sales=sales,
        )
        for row_id, (year, product, units, sales) in enumerate(product_sales)
    ]
    assert values(revenue_bridge(make_fact_df(spark, lines))) == [
        ("Technology", 2024, 130, 50, -30, 20, -12, 158)
    ]


def test_revenue_bridge_includes_launched_and_discontinued_categories(spark):
    category_sales = [
        (2000, "Lost", 7),
        (2023, "Lost", 500),
        (2023, "Kept", 100),
        (2024, "Kept", 100),
        (2024, "New", 900),
    ]
    lines = [
        line(0, order_date=f"{year}-06-01", category=category, sales=sales)
        for year, category, sales in category_sales
    ]
    assert values(revenue_bridge(make_fact_df(spark, lines))) == [
        ("Kept", 2024, 100, 0, 0, 0, 0, 100),
        ("Lost", 2024, 500, 0, -500, 0, 0, 0),
        ("New", 2024, 0, 900, 0, 0, 0, 900),
    ]


def test_customer_inactive_for_a_year_is_classified_as_lost_then_returned(spark):
    purchases = [
        ("steady", 2022, 1),
        ("steady", 2023, 2),
        ("steady", 2024, 4),
        ("away", 2022, 10),
        ("away", 2024, 20),
    ]
    lines = [
        line(row_id, customer_id=customer, order_date=f"{year}-06-01", sales=sales)
        for row_id, (customer, year, sales) in enumerate(purchases)
    ]
    lines.append(line(9, customer_id="steady", order_date="2000-01-01"))
    assert sorted(values(customer_movement(make_fact_df(spark, lines)))) == [
        (2022, "new", 2, 11, 0),
        (2023, "lost", 1, 0, 10),
        (2023, "retained", 1, 2, 1),
        (2024, "retained", 1, 4, 2),
        (2024, "returned", 1, 20, 0),
    ]


def test_restatements_track_lines_moved_between_months(spark):
    existing_lines = [line(1), line(2), line(3, sales=40)]
    changes = [
        make_change_row(1, 2, sales=1),
        make_change_row(2, 2, sales=90),
        make_change_row(3, 3, order_date="2024-04-01", sales=45),
        *[make_change_row(4, 4, order_date="2024-04-02", sales=7)] * 2,
    ]
    restatements_df = monthly_restatements(
        make_df(spark, existing_lines), make_df(spark, changes, "order_line_feed")
    )
    assert values(restatements_df) == [
        ("2024-03", 240, 0, -10, 0, -40, 190),
        ("2024-04", 0, 7, 0, 45, 0, 52),
    ]


def test_price_outliers_flag_misplaced_decimal_points_but_not_deep_discounts(spark):
    lines = [
        line(1),
        line(2, quantity=4, sales=200),
        line(3, discount="0.8", sales=20, profit=-60),
        line(4, sales=10, profit=2),
        line(5, sales=1000),
        line(6, product_id="rare"),
        line(7, product_id="rare", sales=1000),
    ]
    outliers_df = price_outliers(make_fact_df(spark, lines))
    assert values(outliers_df, "row_id", "list_price", "usual_price") == [
        (4, 5, 50),
        (5, 500, 50),
    ]
    assert values(
        price_outliers(make_fact_df(spark, lines), min_lines=1), "row_id"
    ) == [4, 5, 7]


def test_export_is_duplicate_only_if_records_and_order_match(spark):
    files = {
        "a": ["x", "y"],
        "b": ["x", "y"],
        "reordered": ["y", "x"],
        "shorter": ["x"],
    }
    exports_df = detect_duplicate_exports(
        make_df(spark, make_archive_rows(files), "order_csv_records")
    )
    assert values(
        exports_df.filter("is_resent"), "file_name", "first_file", "copies"
    ) == [("b", "a", 2)]


def test_shipping_quantiles_exclude_misdated_lines(spark):
    lines = [
        line(row_id, ship_date=f"2024-03-{day:02}")
        for row_id, day in enumerate([1, 6, 6, 8, 15])
    ]
    shipping_df = shipping_times(make_fact_df(spark, lines))
    assert values(
        shipping_df, "shipped_lines", "misdated_lines", "median_days", "max_days"
    ) == [(4, 1, 2, 10)]


@pytest.mark.parametrize("month", ["0001-01", "9999-12"])
def test_backlog_counts_order_once_while_any_line_is_unshipped(spark, month):
    shipments = [
        ("A", 25, 28),
        ("A", 26, 27),
        (None, 26, 29),
        ("A", 30, None),
        ("B", 31, 31),
        ("C", 27, 20),
    ]
    lines = [
        line(
            0,
            order_id=order_id,
            region=None,
            order_date=f"{month}-{order_day}",
            ship_date=ship_day and f"{month}-{ship_day}",
        )
        for order_id, order_day, ship_day in shipments
    ]
    assert [
        (day.day, *metrics)
        for day, _, _, *metrics in values(shipping_backlog(make_fact_df(spark, lines)))
    ] == [
        (25, 1, 0, 1, 100, 0),
        (26, 3, 0, 1, 300, 1),
        (27, 2, 0, 1, 200, 2),
        (28, 1, 0, 0, 100, 2),
        (30, 1, 1, 1, 100, 0),
        (31, 1, 1, 1, 100, 1),
    ]


@pytest.mark.parametrize(
    "least, pairs",
    [(2, [("a", "b", 3), ("a", "c", 2), ("b", "c", 2)]), (3, [("a", "b", 3)])],
)
def test_large_basket_is_counted_without_generating_all_pairs(
    spark, monkeypatch, least, pairs
):
    monkeypatch.setattr(baskets, "PRODUCTS_PER_BLOCK", 2)
    small_basket_rows = [
        (order, product, 1) for order in ("abc", "aab", "a") for product in order
    ] + [("a", "c", 0)]
    large_basket_df = spark.range(200_000).selectExpr(
        "'huge'", "if(id < 3, char(97 + id), string(id))", "1"
    )
    lines_df = spark.createDataFrame(
        small_basket_rows, "order_id string, product_id string, quantity int"
    ).union(large_basket_df)
    actual = sorted(values(baskets.products_bought_together(lines_df, least)))
    assert [row[:3] for row in actual] == pairs and actual[0][3:] == (
        4,
        3,
        0.75,
        0.75,
        1,
        1,
    )
