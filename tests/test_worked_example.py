"""Checks queries against hand-computed results for seven synthetic order lines where metric definitions differ most."""

import pytest

from tests.support import QUERIES, add_rows, line, values

FIELDS = "order_id order_date ship_date customer_id state region product_id product_name sales quantity discount profit"
ROWS = [
    (
        "O1",
        "2020-01-05",
        "2020-01-08",
        "C1",
        "Torvixa",
        "Central",
        "P1",
        "Stool",
        100,
        2,
        0,
        20,
    ),
    (
        "O1",
        "2020-01-05",
        "2020-01-08",
        "C1",
        "Torvixa",
        "Central",
        "P1",
        "Stool",
        100,
        1,
        0.2,
        10,
    ),
    (
        "O2",
        "2020-03-10",
        "2020-03-10",
        "C1",
        "Torvixa",
        "Central",
        "P2",
        "Desk",
        200,
        4,
        0.8,
        -50,
    ),
    (
        "O3",
        "2020-03-15",
        "2020-03-19",
        "C2",
        "Glornivia",
        "East",
        "P3",
        "Handset",
        0,
        1,
        0.1,
        5,
    ),
    (
        "O4",
        "2021-06-01",
        "2021-06-03",
        "C2",
        "Glornivia",
        "East",
        "P3",
        "Handset",
        50,
        0,
        0.9,
        0,
    ),
    (
        "O5",
        "2022-02-01",
        "2022-02-06",
        "C3",
        "Atlantis",
        "Central",
        "P4",
        "Bench",
        80,
        2,
        0,
        40,
    ),
    (
        "O6",
        "2022-02-02",
        "2022-02-03",
        "C3",
        "Atlantis",
        "Central",
        "P4",
        "Bench",
        None,
        1,
        0,
        1,
    ),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    lines = [
        line(row_id, **dict(zip(FIELDS.split(), row)))
        for row_id, row in enumerate(ROWS, 1)
    ]
    for row in lines:
        row["category"] = "Technology" if row["product_id"] == "P3" else "Furniture"
        if row["customer_id"] == "C3":
            row.update(customer_name="Ana Ruiz", segment="Enterprise")
    data_dir = add_rows(
        tmp_path_factory.mktemp("example"),
        order_lines=lines,
        filter_selections=[{"selection_id": 1}, {"selection_id": 2, "years": [2021]}],
        state_codes=[
            {"state": "Torvixa", "state_abbrev": "TO"},
            {"state": "Glornivia", "state_abbrev": "GO"},
        ],
    )
    return lambda name, **kwargs: QUERIES[name](spark, data_dir, **kwargs)


def test_fact_returns_zero_for_zero_divisor_and_tiers_include_lower_bound(run):
    fact_df = run("publish_fact")
    assert values(fact_df, "margin_pct") == [20, 10, -25, 0, 0, 50, None]
    assert values(fact_df, "unit_price") == [50, 100, 50, 0, 0, 40, None]
    assert values(fact_df, "cost") == [80, 90, 250, -5, 50, 40, None]
    assert values(fact_df, "profit_tier") == [
        "High",
        "Medium",
        "Loss",
        "Low",
        "Low",
        "High",
        None,
    ]
    assert values(fact_df.filter("is_high_value_order"), "row_id") == [3]
    assert values(fact_df, "order_month", "order_quarter", "ship_days")[4] == (
        "2021-06",
        "Q2 2021",
        2,
    )


def test_models_drop_incomplete_lines_and_use_different_profit_tiers(run):
    enriched_df = run("int_sales_enriched")
    assert values(enriched_df, "margin_pct") == [20, 10, -25, None, 0, 50]
    assert values(enriched_df, "profit_tier") == [
        "Medium",
        "Medium",
        "Loss",
        "High",
        "Low",
        "High",
    ]


def test_validation_counts_each_line_once_and_every_rule_violation(run):
    assert tuple(run("validation_summary").first()) == (
        "sales=1",
        2,
        1,
        1,
        1,
        1,
        2,
        7,
        5,
        4,
        3,
    )


def test_growth_skips_missing_periods_and_is_null_for_zero_baseline(run):
    assert values(run("monthly_trend"), "mom_revenue_growth_pct") == [None, 0, -75, 60]
    growth = values(run("regional_performance"), "year", "yoy_growth_pct")
    assert growth == [(2020, None), (2022, -80), (2020, None), (2021, None)]


def test_growth_matrix_is_null_when_region_has_no_prior_year(run):
    assert values(run("yoy_growth_matrix"), "growth_pct") == [None] * 4


def test_ties_share_rank_and_top_product_breaks_ties_by_name(run):
    ranks = values(
        run("product_performance").filter("category = 'Furniture'"),
        "product_name",
        "revenue_rank",
    )
    assert ranks == [("Bench", 3), ("Desk", 1), ("Stool", 1)]
    assert run("exec_summary").first().top_product == "Desk"


def test_mean_and_pooled_margin_can_differ_in_sign(run):
    report_row = run("segment_performance").filter("year = 2020").first()
    assert tuple(report_row)[2:] == pytest.approx((400, -15, 1.25, 400 / 3, 2, 0.5))
    assert (
        run("mart_segment_analysis").filter("order_year = 2020").first().margin_pct
        == -3.75
    )


def test_kpi_deltas_use_signed_prior_year_baseline(run):
    deltas = run("kpi_deltas").filter("selection_id = 2").first()
    assert tuple(deltas)[6:] == pytest.approx((-87.5, -100, 3.75, -200 / 3, -0.5))


def test_kpi_labels_format_values_and_deltas(run):
    assert values(run("kpi_labels", year=2021)) == [
        ("Avg Margin %", "0.0%", "+3.8pp vs prior yr"),
        ("Avg Ship Days", "2.0", "-0.5 days vs prior yr"),
        ("Total Orders", "1", "-66.7% vs prior yr"),
        ("Total Profit", "$0", "-100.0% vs prior yr"),
        ("Total Revenue", "$50", "-87.5% vs prior yr"),
    ]


def test_groups_customers_by_name_and_keeps_unmatched_states(run):
    top_df = run("top_customers").filter("selection_id = 1")
    assert values(top_df, "position", "customer_name", "total_revenue") == [
        (1, "Kim Lee", 450),
        (2, "Ana Ruiz", 80),
    ]
    assert values(run("state_revenue").filter("selection_id = 1"), "state_abbrev") == [
        None,
        "GO",
        "TO",
    ]
