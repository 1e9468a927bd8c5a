"""Tests that approximate queries stay within their error bounds of the exact results."""

import pytest

from tests.support import QUERIES, run_sql
from tillworks.plans.estimates.sketches import MARGIN_QUANTILES
from tillworks.plans.expected_sql import FACT_CTES


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def data_dir(request, tables):
    return tables[request.param]


def query_exact_rows(sql, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(f"WITH {FACT_CTES} {sql}", data_dir).to_pylist()
    ]


def assert_near_quantile(estimate, population, quantile, rank_error):
    assert estimate in population
    assert sum(value < estimate for value in population) <= (
        quantile + rank_error
    ) * len(population)
    assert sum(value <= estimate for value in population) >= (
        quantile - rank_error
    ) * len(population)


def test_high_value_threshold_is_a_sales_amount_near_75th_percentile(spark, data_dir):
    sales = [
        amount
        for (amount,) in query_exact_rows(
            "SELECT sales FROM fact WHERE sales IS NOT NULL", data_dir
        )
    ]
    (row,) = QUERIES["approx_high_value_threshold"](spark, data_dir).collect()
    sales_above = [amount for amount in sales if amount > row.threshold]
    assert (row.priced_lines, row.lines_above, row.revenue_above) == (
        len(sales),
        len(sales_above),
        float(sum(sales_above)),
    )
    if sales:
        assert_near_quantile(row.threshold, sales, 0.75, 0.001)
    else:
        assert row.threshold is None


def test_margin_quantiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT category, sub_category, list(margin_pct) FROM fact
             WHERE COLUMNS(['category', 'sub_category', 'margin_pct']) IS NOT NULL GROUP BY ALL"""
    margins_by_group = {row[:2]: row[2] for row in query_exact_rows(sql, data_dir)}
    rows = QUERIES["approx_margin_quantiles"](spark, data_dir).collect()
    assert {row[:2]: row.line_count for row in rows} == {
        key: len(margins) for key, margins in margins_by_group.items()
    }
    for row in rows:
        assert list(row[3:]) == sorted(row[3:])
        for name, quantile in MARGIN_QUANTILES.items():
            assert_near_quantile(row[name], margins_by_group[row[:2]], quantile, 0.01)


def test_merged_sketches_approximate_distinct_counts(spark, data_dir):
    sql = """SELECT CASE grouping(region, order_year, order_month)
                        WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'all' END,
                    region, coalesce(order_month, order_year::VARCHAR),
                    count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
             FROM fact WHERE region IS NOT NULL AND order_date IS NOT NULL
             GROUP BY ROLLUP (region, order_year, order_month) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3:] for row in query_exact_rows(sql, data_dir)}
    rows = QUERIES["approx_distinct_rollup"](spark, data_dir).collect()
    assert len(rows) == len(exact_counts)
    for row in rows:
        line_count, *distinct_counts = exact_counts[row[:3]]
        assert row.line_count == line_count
        assert list(row[4:]) == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_frequent_products_match_exact_results(spark, data_dir):
    sql = """SELECT product_id, count(*) AS own, (sum(count(*)) OVER ())::BIGINT AS overall
             FROM fact WHERE product_id IS NOT NULL GROUP BY 1 QUALIFY own * 500 >= overall"""
    actual = QUERIES["approx_frequent_products"](spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(query_exact_rows(sql, data_dir))
