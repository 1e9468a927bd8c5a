"""DuckDB reference SQL that computes the expected results of the dashboard queries."""

from tillworks.plans.expected_sql import FACT_CTES, rounded_division_sql, sum_sql

_REVENUE = "coalesce(sum(sales), 0)"


def _slices_cte(cte_name: str, year_offset: int) -> str:
    filter_exprs = {
        "years": f"order_year + {year_offset}",
        "regions": "region",
        "categories": "category",
        "segments": "segment",
        "ship_modes": "ship_mode",
    }
    predicates = [
        f"(coalesce(len({col}), 0) = 0 OR list_contains({col}, {expr}))"
        for col, expr in filter_exprs.items()
    ]
    join_condition = " AND ".join(predicates)
    return f"{cte_name} AS (SELECT selection_id, fact.* FROM fact JOIN filter_selections ON {join_condition})"


def _group_by_sql(keys: str, measures: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"SELECT selection_id, {keys}, {measures} FROM slices WHERE {keys_not_null} GROUP BY selection_id, {keys}"


def _top_ten_sql(keys: str, order_by: str, measures: str) -> str:
    position_expr = f"(row_number() OVER (PARTITION BY selection_id ORDER BY {order_by}, {keys}))::INT AS position"
    ranked_sql = _group_by_sql(keys, f"{measures}, {position_expr}")
    return f"SELECT selection_id, position, * EXCLUDE (selection_id, position) FROM ({ranked_sql}) WHERE position <= 10"


def _panel_summary_sql(
    panel_name: str, keys: str, shows_revenue: bool = True, first_ten: bool = False
) -> str:
    measure = f"{_REVENUE} AS amount"
    panel_sql = (
        _top_ten_sql(keys, f"{_REVENUE} DESC", measure)
        if first_ten
        else _group_by_sql(keys, measure)
    )
    return f"""SELECT selection_id, '{panel_name}', count(amount), {sum_sql("amount") if shows_revenue else "NULL"}
               FROM (SELECT DISTINCT selection_id FROM slices) LEFT JOIN ({panel_sql}) USING (selection_id) GROUP BY 1"""


def _format_one_decimal(numerator: str, denominator: str, plus: str = "") -> str:
    magnitude = f"abs({rounded_division_sql(numerator, denominator, 1, half_even=True)})::DECIMAL(38, 1)"
    return (
        f"if(sign({numerator}) * sign({denominator}) < 0, '-', '{plus}') || {magnitude}"
    )


def _format_integer(value: str) -> str:
    return f"if({value} < 0, '-', '') || format('{{:,}}', abs({rounded_division_sql(value, '1', 0, half_even=True)})::BIGINT)"


def _growth_label(metric: str) -> str:
    return f"{_format_one_decimal(f'(n.{metric} - p.{metric}) * 100', f'p.{metric}', '+')} || '% vs prior yr'"


_SLICES = f"WITH {FACT_CTES}, {_slices_cte('slices', 0)}"

_KPIS = f"""{_REVENUE} AS revenue, coalesce(sum(profit), 0) AS profit, count(DISTINCT order_id) AS orders,
            avg(ship_days) AS mean_days, sum(ship_days) AS days, count(ship_days) AS shipped, count(*) AS line_count"""

_FITS = """
fits AS (
    SELECT selection_id, regr_count(margin_pct, discount_pct)::BIGINT AS points,
           min(discount_pct) FILTER (margin_pct IS NOT NULL) AS low,
           max(discount_pct) FILTER (margin_pct IS NOT NULL) AS high,
           if(low < high, regr_slope(margin_pct, discount_pct), NULL) AS slope,
           if(low < high, regr_intercept(margin_pct, discount_pct), NULL) AS intercept
    FROM slices GROUP BY selection_id
)"""

DASHBOARD_REFRESH = f"""
{_SLICES}
SELECT selection_id, 'kpis' AS panel, 1::BIGINT AS row_count, {sum_sql("sales")} AS total_revenue FROM slices GROUP BY 1
UNION ALL SELECT selection_id, 'scatter', least(count(*), 2000), NULL FROM slices GROUP BY 1
UNION ALL {_panel_summary_sql("months", "order_month")}
UNION ALL {_panel_summary_sql("regions", "region")}
UNION ALL {_panel_summary_sql("categories", "category")}
UNION ALL {_panel_summary_sql("segments", "segment")}
UNION ALL {_panel_summary_sql("states", "state")}
UNION ALL {_panel_summary_sql("ship_modes", "ship_mode", shows_revenue=False)}
UNION ALL {_panel_summary_sql("region_years", "region, order_year")}
UNION ALL {_panel_summary_sql("subcategories", "category, sub_category")}
UNION ALL {_panel_summary_sql("top_subcategories", "category, sub_category", first_ten=True)}
UNION ALL {_panel_summary_sql("bottom_subcategories", "category, sub_category", shows_revenue=False, first_ten=True)}
UNION ALL {_panel_summary_sql("top_customers", "customer_name, segment", first_ten=True)}
"""

FILTER_OPTIONS = f"""
WITH {FACT_CTES},
choices AS (SELECT order_year::VARCHAR AS year, region, category, segment, ship_mode FROM fact),
options AS (SELECT DISTINCT * FROM (UNPIVOT choices ON COLUMNS(*) INTO NAME dimension VALUE value))
SELECT *, (row_number() OVER (PARTITION BY dimension ORDER BY if(dimension = 'year', len(value), 0), value))::INT
              AS position
FROM options
"""

FILTER_SLICE = f"""
WITH {FACT_CTES}
SELECT row_id, order_year, region, category, segment, ship_mode, sales, profit,
       order_year IN (2023, 2024) AS in_current, order_year IN (2022, 2023) AS in_prior
FROM fact
WHERE region IN ('North-East', 'Delta Coast') AND ship_mode IN ('Ground Saver', 'Priority') AND (in_current OR in_prior)
"""

SLICE_OVERVIEW = f"""
{_SLICES}
SELECT selection_id, (SELECT count(*) FROM fact) AS total_rows,
       (SELECT count(DISTINCT customer_id) FROM fact) AS total_customers,
       count(row_id) AS slice_rows, count(DISTINCT order_month) AS slice_months, count(row_id) = 0 AS is_empty
FROM filter_selections LEFT JOIN slices USING (selection_id) GROUP BY selection_id
"""

KPI_DELTAS = f"""
{_SLICES}, {_slices_cte("prior_slices", 1)},
n AS (SELECT selection_id, {_KPIS} FROM slices GROUP BY 1),
p AS (SELECT selection_id, {_KPIS} FROM prior_slices GROUP BY 1)
SELECT selection_id, n.revenue::DOUBLE AS revenue, n.profit::DOUBLE AS profit,
       if(n.revenue = 0, 0, n.profit / n.revenue * 100) AS margin_pct, n.orders, n.mean_days AS avg_ship_days,
       (n.revenue - p.revenue) / nullif(p.revenue, 0) * 100 AS revenue_delta_pct,
       (n.profit - p.profit) / nullif(p.profit, 0) * 100 AS profit_delta_pct,
       if(p.revenue > 0, margin_pct - p.profit / p.revenue * 100, NULL) AS margin_delta_pp,
       (n.orders - p.orders) / nullif(p.orders, 0) * 100 AS orders_delta_pct,
       n.mean_days - p.mean_days AS ship_days_delta
FROM n LEFT JOIN p USING (selection_id)
"""

_CARDS = f"""
unnest(['Total Revenue', 'Total Profit', 'Avg Margin %', 'Total Orders', 'Avg Ship Days']) AS metric,
unnest(['$' || {_format_integer("n.revenue")}, '$' || {_format_integer("n.profit")},
        if(n.revenue = 0, '0.0', {_format_one_decimal("n.profit * 100", "n.revenue")}) || '%',
        {_format_integer("n.orders")}, {_format_one_decimal("n.days", "n.shipped")}]) AS value_label,
unnest([{_growth_label("revenue")}, {_growth_label("profit")},
        {_format_one_decimal("(n.margin - if(p.revenue > 0, p.margin, NULL)) * 1e8", "1000000", "+")} || 'pp vs prior yr',
        {_growth_label("orders")},
        {_format_one_decimal("n.days * p.shipped - p.days * n.shipped", "n.shipped * p.shipped", "+")}
            || ' days vs prior yr']) AS delta_label"""

_CARD_METRICS = f"{_KPIS}, coalesce(sum(profit) / nullif(sum(sales), 0), 0) AS margin"

KPI_LABELS = f"""
WITH {FACT_CTES},
n AS (SELECT {_CARD_METRICS} FROM fact WHERE order_year = 2024),
p AS (SELECT {_CARD_METRICS} FROM fact WHERE order_year = 2023)
SELECT {_CARDS} FROM n POSITIONAL JOIN p WHERE n.line_count > 0
"""

METRIC_CARDS = f"""
{_SLICES}, {_slices_cte("prior_slices", 1)},
n AS (SELECT selection_id, {_CARD_METRICS} FROM slices GROUP BY 1),
p AS (SELECT selection_id, {_CARD_METRICS} FROM prior_slices GROUP BY 1)
SELECT selection_id, {_CARDS} FROM n LEFT JOIN p USING (selection_id)
"""

KPI_CUBE = f"""
WITH {FACT_CTES}
SELECT order_year, region, category, segment, ship_mode, count(*) AS line_count,
       {sum_sql("sales")} AS revenue, {sum_sql("profit")} AS profit,
       coalesce(sum(profit) / nullif(sum(sales), 0) * 100, 0) AS margin_pct,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers, avg(ship_days) AS avg_ship_days
FROM fact GROUP BY CUBE (order_year, region, category, segment, ship_mode)
HAVING count(*) > 0
   AND (order_year IS NOT NULL OR grouping(order_year) = 1) AND (region IS NOT NULL OR grouping(region) = 1)
   AND (category IS NOT NULL OR grouping(category) = 1) AND (segment IS NOT NULL OR grouping(segment) = 1)
   AND (ship_mode IS NOT NULL OR grouping(ship_mode) = 1)
"""

SLICE_MONTHLY_TREND = _SLICES + _group_by_sql(
    "order_month",
    f"""{sum_sql("sales")} AS total_revenue, {sum_sql("profit")} AS total_profit, count(DISTINCT order_id) AS total_orders,
        total_profit / nullif(total_revenue, 0) * 100 AS margin_pct""",
)

REGION_REVENUE = _SLICES + _group_by_sql(
    "region",
    f"""{sum_sql("sales")} AS total_revenue, avg(margin_pct) AS avg_margin,
        CASE WHEN avg_margin < -1e-9 THEN 'Loss' WHEN avg_margin < 10 - 1e-9 THEN 'Low'
             WHEN avg_margin <= 20 + 1e-9 THEN 'Medium' ELSE 'High' END AS tier""",
)

CATEGORY_SHARE = f"""
{_SLICES},
wholes AS (SELECT selection_id, {sum_sql("sales")} / 1e6 AS total_millions FROM slices GROUP BY 1),
parts AS ({_group_by_sql("category", f"{_REVENUE} AS amount")})
SELECT selection_id, category, amount::DOUBLE AS revenue,
       amount / nullif(sum(amount) OVER (PARTITION BY selection_id), 0) * 100 AS share_pct, total_millions
FROM parts JOIN wholes USING (selection_id)
"""

SEGMENT_REVENUE = _SLICES + _group_by_sql("segment", f"{sum_sql('sales')} AS revenue")

SUBCATEGORY_PERFORMANCE = _SLICES + _group_by_sql(
    "category, sub_category",
    f"""{sum_sql("sales")} AS total_revenue, {sum_sql("profit")} AS total_profit,
        coalesce(sum(quantity), 0)::BIGINT AS total_units, avg(margin_pct) AS avg_margin_pct""",
)

CATEGORY_HIERARCHY = f"""
{_SLICES},
leaves AS ({_group_by_sql("category, sub_category", f"{_REVENUE} AS amount, sum(quantity) AS sold, avg(margin_pct) AS margin")})
SELECT selection_id, 'sub_category' AS level, category, sub_category, amount::DOUBLE AS revenue,
       coalesce(sold, 0)::BIGINT AS units, margin AS margin_pct
FROM leaves
UNION ALL
SELECT selection_id, if(grouping(category) = 1, 'all', 'category'), category, NULL, sum(amount)::DOUBLE,
       coalesce(sum(sold), 0)::BIGINT, sum(amount * margin) / nullif(sum(amount) FILTER (margin IS NOT NULL), 0)
FROM leaves GROUP BY selection_id, ROLLUP (category)
"""

TOP_SUBCATEGORIES = _SLICES + _top_ten_sql(
    "category, sub_category", f"{_REVENUE} DESC", f"{sum_sql('sales')} AS total_revenue"
)

BOTTOM_SUBCATEGORIES = _SLICES + _top_ten_sql(
    "category, sub_category",
    "round(avg(margin_pct), 9) NULLS LAST",
    "avg(margin_pct) AS avg_margin_pct, (round(avg(margin_pct), 9) < 0) IS TRUE AS is_negative",
)

SHIP_MODE_SUMMARY = _SLICES + _group_by_sql(
    "ship_mode",
    "count(DISTINCT order_id) AS order_count, avg(ship_days) AS avg_ship_days",
)

TOP_CUSTOMERS = _SLICES + _top_ten_sql(
    "customer_name, segment", f"{_REVENUE} DESC", f"{sum_sql('sales')} AS total_revenue"
)

REGION_YEAR_REVENUE = _SLICES + _group_by_sql(
    "order_year, region", f"{sum_sql('sales')} AS total_revenue"
)

REGION_YEAR_PIVOT = f"""
SELECT selection_id, region,
       {", ".join(f"max(total_revenue) FILTER (order_year = {year}) AS y{year}" for year in range(2021, 2025))}
FROM ({REGION_YEAR_REVENUE}) GROUP BY ALL
"""

YOY_GROWTH_MATRIX = f"""
{_SLICES},
cells AS ({_group_by_sql("region, order_year", f"{_REVENUE} AS amount")}),
steps AS (
    SELECT selection_id, order_year AS new_year,
           lag(order_year) OVER (PARTITION BY selection_id ORDER BY order_year) AS old_year
    FROM (SELECT DISTINCT selection_id, order_year FROM cells) QUALIFY old_year IS NOT NULL
),
compared AS (
    SELECT selection_id, region, old_year || '→' || new_year AS year_pair,
           max(amount) FILTER (order_year = old_year) AS was, max(amount) FILTER (order_year = new_year) AS became
    FROM cells JOIN steps USING (selection_id) GROUP BY ALL
)
SELECT selection_id, region, year_pair, {rounded_division_sql("(became - was) * 100", "abs(was)", 1, half_even=True)} AS growth_pct
FROM compared
"""

STATE_REVENUE = f"""
{_SLICES}
SELECT * FROM ({_group_by_sql("state", f"{sum_sql('sales')} AS total_revenue, avg(margin_pct) AS avg_margin_pct")})
LEFT JOIN state_codes USING (state)
"""

DISCOUNT_MARGIN_FIT = (
    f"{_SLICES}, {_FITS} SELECT selection_id, points, slope, intercept FROM fits"
)

DISCOUNT_TREND_LINE = f"""
{_SLICES}, {_FITS}
SELECT selection_id, point_no::INT AS point_no, low + (high - low) * point_no / 49 AS discount_pct,
       intercept + slope * discount_pct AS fitted_margin_pct
FROM (SELECT *, unnest(range(50)) AS point_no FROM fits WHERE low < high)
"""

SLICE_LINES = f"{_SLICES} SELECT selection_id, row_id, order_year, category, discount_pct, margin_pct FROM slices"
