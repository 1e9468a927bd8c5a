"""Tests for dashboard filter selections, scatter sampling, panel options and the refresh job."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.awkward_data import STATE_CODES
from tests.runs import recorded
from tests.support import (
    EXPECTED_SQL,
    QUERIES,
    assert_same_rows,
    make_fact_df,
    make_df,
    line,
    run_sql,
    values,
)
from tillworks.plans.batch.fact import build_fact, write_fact
from tillworks.plans.batch.summary import write_summary
from tillworks.plans.dashboard import discounts, kpis, panels, selections
from tillworks.plans.dashboard.expected_sql import SLICE_LINES
from tillworks.plans.dashboard.refresh import (
    refresh_dashboard,
    refresh_saved_selections,
)
from tillworks.plans.dashboard.selections import Selection
from tillworks.plans.dashboard.slices import Slices, rollup
from tillworks.plans.quality.validation import (
    flagged_sample,
    quality_report,
    quality_totals,
)
from tillworks.sources.published import NotPublishedError
from tillworks.sources.tables import order_lines

LINES = [
    line(1, order_date="2021-05-01", sales=-100, discount=0.1),
    line(2, order_date="2023-05-01", sales=50, discount=0.2),
    line(3, order_date="2024-05-01", sales=75),
    line(4, order_date="2024-05-01", region="Far Ridge"),
    line(5, order_date=None, region=None),
]


@pytest.fixture(scope="module")
def fact(spark):
    return make_fact_df(spark, LINES)


def test_supports_more_selections_than_fit_in_one_bitmask(fact):
    year_selections = [Selection(i, years=[1900 + i]) for i in range(130)]
    assert values(
        Slices(fact, year_selections).totals(orders=True), "selection_id", "orders"
    ) == [(121, 1), (123, 1), (124, 2)]


def test_empty_selection_list_returns_no_rows(fact):
    for panel in (kpis.kpi_deltas, kpis.slice_overview, discounts.scatter_sample):
        assert panel(Slices(fact, [])).count() == 0


@pytest.mark.parametrize(
    "name, per_scan",
    [("kpi_deltas", 3), ("slice_overview", 4), ("dashboard_refresh", 8)],
)
def test_saved_selections_batched_across_scans_match_expected_sql(
    spark, tables, monkeypatch, name, per_scan
):
    monkeypatch.setattr(selections, "SELECTIONS_PER_SCAN", per_scan)
    data_dir = tables["awkward"]
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(EXPECTED_SQL[name], data_dir)
    )


def test_totals_use_rollup_instead_of_fact_rows(fact):
    filter_selections = [
        Selection(1),
        Selection(2, years=[2024], regions=["Far Ridge"]),
    ]
    rollup_only = Slices(fact.limit(0), filter_selections, [rollup(fact, "state")])
    assert_same_rows(
        rollup_only.totals("state", "region"),
        Slices(fact, filter_selections).totals("state", "region"),
    )
    assert rollup_only.totals("city").count() == 0


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), [(row_id, True, True) for row_id in range(1, 6)]),
        (
            Selection(years=[2024], regions=["North-East", None]),
            [(2, False, True), (3, True, False)],
        ),
        (Selection(years=[2022, 99_999]), [(1, False, True)]),
        (Selection(regions=[None]), []),
    ],
)
def test_selection_flags_current_and_prior_year_lines(fact, selection, expected):
    assert (
        values(
            selections.lines_with_prior_year(fact, selection),
            "row_id",
            "in_current",
            "in_prior",
        )
        == expected
    )


def test_pivot_defaults_to_years_present_in_data(fact):
    pivot_df = panels.region_year_pivot(Slices(fact, [Selection()])).drop(
        "selection_id"
    )
    assert pivot_df.columns == ["region", "y2021", "y2023", "y2024"]
    assert values(pivot_df) == [
        ("Far Ridge", None, None, 100),
        ("North-East", -100, 50, 75),
    ]


def test_growth_matrix_pivots_a_single_selection(fact):
    growth_df = panels.yoy_growth(
        Slices(fact, [Selection(1), Selection(2, years=[2021, 2024])])
    )
    matrix_df = panels.growth_matrix(growth_df, 1)
    assert matrix_df.columns == ["region", "2021→2023", "2023→2024"]
    assert values(matrix_df) == [("Far Ridge", None, None), ("North-East", 150, 50)]


def test_kpi_labels_round_half_to_even_and_preserve_sign(spark):
    lines = [
        line(1, order_date="2023-01-01", ship_date=None, sales="1234.6", profit=0),
        line(2, order_date="2024-01-01", ship_date=None, sales="1234.5", profit="-0.4"),
    ]
    cards_df = kpis.kpi_labels(
        Slices(make_fact_df(spark, lines), [Selection(years=[2024])])
    ).drop("selection_id")
    assert values(cards_df) == [
        ("Avg Margin %", "-0.0%", "-0.0pp vs prior yr"),
        ("Avg Ship Days", None, None),
        ("Total Orders", "1", "+0.0% vs prior yr"),
        ("Total Profit", "$-0", None),
        ("Total Revenue", "$1,234", "-0.0% vs prior yr"),
    ]


@pytest.mark.parametrize(
    "sales, profits, label",
    [
        (("100000000", "100000000"), ("20000000.0001", "20000000"), "-0.0"),
        (("100000000", "100000000"), ("20000000", "20050000.0001"), "+0.1"),
        (("100000000", "100000000"), ("20000000", "20050000"), "+0.0"),
        (("3000", "-6000"), ("1000", "-1991"), "-0.2"),
        (("3", "6"), ("1", "2"), "+0.0"),
        (
            ("99999999999999.9998", "99999999999999.9997"),
            ("99999999999999.9997", "99999999999999.9996"),
            "-0.0",
        ),
    ],
)
def test_margin_delta_is_rounded_from_exact_value(spark, sales, profits, label):
    lines = [
        line(0, order_date=f"{year}-01-01", sales=s, profit=p)
        for year, s, p in zip((2023, 2024), sales, profits)
    ]
    cards_df = kpis.kpi_labels(
        Slices(make_fact_df(spark, lines * 1_000), [Selection(years=[2024])])
    )
    assert values(cards_df.where("metric = 'Avg Margin %'"), "delta_label") == [
        f"{label}pp vs prior yr"
    ]


@pytest.mark.parametrize(
    "name, key",
    [
        ("slice_monthly_trend", lambda row: row.order_month),
        ("region_revenue", lambda row: row.total_revenue),
        ("category_share", lambda row: -row.revenue),
        ("segment_revenue", lambda row: -row.revenue),
        ("ship_mode_summary", lambda row: -row.order_count),
        ("region_year_revenue", lambda row: (row.order_year, row.region)),
    ],
)
def test_panels_are_ordered_within_each_selection(spark, data_root, name, key):
    sort_keys = [
        (row.selection_id, key(row))
        for row in QUERIES[name](spark, data_root / "sf0.001").collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


@pytest.mark.parametrize("data", ["sf0.01", "awkward"])
def test_scatter_sample_is_representative_and_fit_uses_sampled_points(
    spark, tables, data
):
    data_dir = tables[data]
    population = run_sql(SLICE_LINES, data_dir).to_pandas()
    samples = QUERIES["scatter_sample"](spark, data_dir).toArrow().to_pandas()
    for selection_id, lines in population.groupby("selection_id"):
        sample = samples[samples.selection_id == selection_id].sort_values("row_id")
        matched = lines[lines.row_id.isin(sample.row_id)].sort_values("row_id")
        assert len(sample) == len(matched) == min(2000, len(lines))
        np.testing.assert_allclose(
            sample[["discount_pct", "margin_pct"]],
            matched[["discount_pct", "margin_pct"]],
        )
        for column in ("category", "order_year"):
            proportions = [
                rows[column].value_counts(normalize=True) for rows in (lines, matched)
            ]
            assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.04
        points = sample.dropna(subset=["discount_pct", "margin_pct"])
        fit = (
            np.polyfit(points.discount_pct, points.margin_pct, 1)
            if points.discount_pct.nunique() > 1
            else [np.nan]
        )
        np.testing.assert_allclose(
            sample.fitted_margin_pct, np.polyval(fit, sample.discount_pct), atol=1e-6
        )


def test_scatter_trend_line_is_fitted_to_sampled_points(spark, tables):
    data_dir = tables["awkward"]
    samples, trend = (
        QUERIES[name](spark, data_dir).toPandas()
        for name in ("scatter_sample", "scatter_trend_line")
    )
    fit_count = 0
    for selection_id, points in samples.dropna(
        subset=["discount_pct", "margin_pct"]
    ).groupby("selection_id"):
        if points.discount_pct.nunique() > 1:
            x = np.linspace(points.discount_pct.min(), points.discount_pct.max(), 50)
            y = np.polyval(np.polyfit(points.discount_pct, points.margin_pct, 1), x)
            actual = trend[trend.selection_id == selection_id].sort_values("point_no")
            np.testing.assert_allclose(
                actual[["discount_pct", "fitted_margin_pct"]],
                np.column_stack([x, y]),
                atol=1e-6,
            )
            fit_count += 1
    assert fit_count > 1 and len(trend) == 50 * fit_count


def test_scatter_sample_depends_on_seed_but_not_row_order(spark):
    fact_df = make_fact_df(spark, [line(row_id) for row_id in range(500)])

    def sample_row_ids(df, seed):
        return values(
            discounts.scatter_sample(Slices(df, [Selection()]), size=20, seed=seed),
            "row_id",
        )

    baseline_ids = sample_row_ids(fact_df, 42)
    assert len(baseline_ids) == 20
    assert (
        baseline_ids
        == sample_row_ids(
            fact_df.repartition(7).sortWithinPartitions(desc("row_id")), 42
        )
        != sample_row_ids(fact_df, 43)
    )


def test_refresh_builds_all_panels_from_published_fact_table(spark, tmp_path, caplog):
    state_codes_df = make_df(spark, STATE_CODES, "state_codes")
    filter_selections = [Selection(1, regions=["North-East"]), Selection(2, [1999])]
    with pytest.raises(NotPublishedError, match="fact_sales"):
        refresh_dashboard(spark, tmp_path, filter_selections, state_codes_df)

    fact_df = build_fact(make_df(spark, LINES))
    write_fact(fact_df, tmp_path)
    write_summary(fact_df, tmp_path)
    dashboard = refresh_dashboard(spark, tmp_path, filter_selections, state_codes_df)

    assert dashboard.empty_selections == [2] and "[2]" in caplog.text
    assert {path.name for path in (tmp_path / "dashboard").glob("[!.]*")} == {
        *dashboard.tables,
        "_RUN",
    }
    slices = Slices(fact_df, filter_selections)
    expected_panels = {
        "kpis": kpis.kpi_deltas(slices),
        "metric_cards": kpis.kpi_labels(slices),
        "overview": kpis.slice_overview(slices),
        "months": panels.monthly_trend(slices),
        "ship_modes": panels.ship_mode_summary(slices),
        "flagged_lines": flagged_sample(fact_df),
        "states": panels.state_revenue(slices, state_codes_df),
        "category_hierarchy": panels.category_hierarchy(slices),
        "growth_matrix": panels.yoy_growth(slices),
        "discount_trend": discounts.trend_line(slices),
        "quality_report": quality_report(fact_df),
        "quality_totals": quality_totals(fact_df),
        "filter_options": selections.filter_options(fact_df),
    }
    for name, expected_df in expected_panels.items():
        assert_same_rows(dashboard.tables[name], expected_df)


def test_refresh_writes_one_table_per_panel_and_rerun_leaves_no_stale_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(selections, "SELECTIONS_PER_SCAN", 2)
    fact_df = build_fact(make_df(spark, LINES))
    write_fact(fact_df, tmp_path, "parquet")
    write_summary(fact_df, tmp_path)
    for ids in ([1, 2, 3], [4]):
        refresh_saved_selections(
            tmp_path,
            make_df(spark, [{"selection_id": n} for n in ids], "filter_selections"),
        )
        for panel, rows_per_selection in {
            "kpis": 1,
            "metric_cards": 5,
            "scatter_trend": 50,
        }.items():
            assert values(
                spark.read.parquet(f"{tmp_path}/dashboard*/{panel}"), "selection_id"
            ) == sorted(ids * rows_per_selection)
        assert spark.read.parquet(f"{tmp_path}/dashboard*/quality_totals").count() == 1


def test_publish_and_refresh_take_ten_full_scans_and_match_expected_sql(
    spark, data_root, tmp_path
):
    sample_dir = data_root / "sf0.01"
    data_dir = tmp_path / "data"
    lines_df = order_lines(spark, sample_dir)
    lines_df.repartitionByRange(32, "row_id").sortWithinPartitions(
        "row_id"
    ).write.parquet(f"{data_dir}/order_lines.parquet")
    for name in ("filter_selections.parquet", "state_codes.parquet"):
        (data_dir / name).symlink_to(sample_dir / name)
    with recorded(spark, tmp_path) as run:
        QUERIES["dashboard_refresh"](spark, data_dir, tmp_path / "out")
    # Finding the first anomalies is a partial scan: it reads only the files with the lowest row IDs.
    assert 10 <= sum(run.scans("order_lines|fact_sales")) / lines_df.count() < 11

    query_by_panel = {
        "kpis": "kpi_deltas",
        "months": "slice_monthly_trend",
        "ship_modes": "ship_mode_summary",
        "discount_trend": "discount_trend_line",
        "flagged_lines": "flagged_sample",
        "quality_report": "quality_report",
    }
    for panel, query in query_by_panel.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/out/dashboard/{panel}"),
            run_sql(EXPECTED_SQL[query], sample_dir),
        )
