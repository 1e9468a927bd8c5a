"""The expected results of the batch queries, as DuckDB SQL."""

from tillworks.plans.expected_sql import (
    FACT_CTES,
    THRESHOLD_CTES,
    fact_ctes,
    parsed_records,
    rounded_division_sql,
    strip,
    title,
    sum_sql,
)

_MONEY_TOTALS = (
    f"{sum_sql('sales')} AS total_revenue, {sum_sql('profit')} AS total_profit"
)
_REVENUE = "coalesce(sum(sales), 0)"
_GROWTH = f"({_REVENUE} - lag({_REVENUE}) OVER w)::DOUBLE / nullif(lag({_REVENUE}) OVER w, 0)::DOUBLE * 100"


def _report_totals(output: str, *keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"SELECT '{output}', count(DISTINCT ({', '.join(keys)})), {_MONEY_TOTALS} FROM fact WHERE {keys_not_null}"


def _top_by_revenue(column: str) -> str:
    return f"(SELECT {column} FROM fact WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY {_REVENUE} DESC, 1 LIMIT 1)"


BATCH_ETL_RUN = f"""
WITH {parsed_records(cleaning=True)}, {fact_ctes("readable")}
SELECT 'fact_sales' AS output, count(*) AS row_count, {_MONEY_TOTALS} FROM fact
UNION ALL {_report_totals("monthly_trend", "order_month")}
UNION ALL {_report_totals("regional_performance", "region", "order_year")}
UNION ALL {_report_totals("product_performance", "category", "sub_category", "product_name")}
UNION ALL {_report_totals("segment_performance", "segment", "order_year")}
UNION ALL SELECT 'exec_summary', 1, {rounded_division_sql(_REVENUE, "1", half_even=True)},
                 {rounded_division_sql("coalesce(sum(profit), 0)", "1", half_even=True)} FROM fact
"""

READ_ORDER_CSV = f"WITH {parsed_records(cleaning=True)} SELECT * FROM readable"

CSV_REJECTS = f"""
WITH {parsed_records(cleaning=True)}
SELECT record_id, file_name, line_no, reason FROM parsed WHERE reason IS NOT NULL
"""

PUBLISH_FACT = f"""
WITH {FACT_CTES}, {THRESHOLD_CTES}
SELECT * EXCLUDE (profit_tier), coalesce(sales > (FROM high_value), false) AS is_high_value_order, profit_tier
FROM fact
"""

FLAG_HIGH_VALUE = f"""
WITH {THRESHOLD_CTES}
SELECT row_id, sales, (FROM high_value)::DOUBLE AS threshold,
       coalesce(sales > (FROM high_value), false) AS is_high_value_order
FROM order_lines
"""

CLEAN_LABELS = f"""
WITH spellings AS (
    SELECT dimension, raw_label, {strip("raw_label")} AS label, count(*) AS line_count
    FROM (UNPIVOT order_lines ON category, sub_category, region INTO NAME dimension VALUE raw_label)
    GROUP BY ALL
)
SELECT dimension, raw_label, if(dimension = 'sub_category', label, {title("label")}) AS clean_label, line_count
FROM spellings
"""

EXEC_SUMMARY = f"""
WITH {FACT_CTES}
SELECT {rounded_division_sql(_REVENUE, "1", half_even=True)} AS total_revenue,
       {rounded_division_sql("coalesce(sum(profit), 0)", "1", half_even=True)} AS total_profit,
       {rounded_division_sql("coalesce(sum(profit), 0) * 100", "sum(sales)", half_even=True)} AS overall_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT product_id) AS total_products,
       min(order_date)::VARCHAR AS date_start, max(order_date)::VARCHAR AS date_end,
       {_top_by_revenue("region")} AS top_region, {_top_by_revenue("category")} AS top_category, {_top_by_revenue("segment")} AS top_segment,
       {_top_by_revenue("state")} AS top_state, {_top_by_revenue("product_name")} AS top_product,
       (SELECT category FROM fact WHERE category IS NOT NULL AND margin_pct IS NOT NULL
        GROUP BY 1 ORDER BY round(avg(margin_pct), 9), 1 LIMIT 1) AS worst_margin_category,
       {rounded_division_sql("sum(ship_days)", "count(ship_days)", half_even=True)} AS avg_ship_days,
       count(DISTINCT order_month)::INT AS month_entries, count(DISTINCT region)::INT AS region_entries,
       count(DISTINCT category)::INT AS category_entries, count(DISTINCT segment)::INT AS segment_entries
FROM fact
"""

REVENUE_BY_DIMENSION = f"""
WITH {FACT_CTES}
SELECT dimension, label, {sum_sql("sales")} AS revenue, if(dimension = 'month', {sum_sql("profit")}, NULL) AS profit,
       if(dimension = 'month', NULL, avg(margin_pct)) AS margin_pct
FROM (UNPIVOT fact ON order_month AS 'month', region, category, segment INTO NAME dimension VALUE label)
GROUP BY dimension, label
"""

MONTHLY_TREND = f"""
WITH {FACT_CTES}
SELECT order_month, {_MONEY_TOTALS}, count(DISTINCT order_id) AS total_orders,
       coalesce(sum(quantity), 0)::BIGINT AS total_units, avg(margin_pct) AS avg_margin_pct,
       {_GROWTH} AS mom_revenue_growth_pct
FROM fact WHERE order_month IS NOT NULL
GROUP BY order_month WINDOW w AS (ORDER BY order_month)
"""

REGIONAL_PERFORMANCE = f"""
WITH {FACT_CTES}
SELECT region, order_year AS year, {_MONEY_TOTALS}, avg(margin_pct) AS avg_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       {_GROWTH} AS yoy_growth_pct
FROM fact WHERE region IS NOT NULL AND order_year IS NOT NULL
GROUP BY region, order_year WINDOW w AS (PARTITION BY region ORDER BY order_year)
"""

PRODUCT_PERFORMANCE = f"""
WITH {FACT_CTES}
SELECT category, sub_category, product_name, {_MONEY_TOTALS}, avg(margin_pct) AS avg_margin_pct,
       coalesce(sum(quantity), 0)::BIGINT AS total_units, count(DISTINCT order_id) AS order_count,
       (rank() OVER (PARTITION BY category ORDER BY {_REVENUE} DESC))::INT AS revenue_rank
FROM fact WHERE category IS NOT NULL AND sub_category IS NOT NULL AND product_name IS NOT NULL
GROUP BY category, sub_category, product_name
"""

SEGMENT_PERFORMANCE = f"""
WITH {FACT_CTES},
dated AS (SELECT *, order_year AS year FROM fact WHERE segment IS NOT NULL AND order_year IS NOT NULL),
totals AS (SELECT segment, year, {_MONEY_TOTALS}, avg(margin_pct) AS avg_margin_pct FROM dated GROUP BY ALL),
orders AS (SELECT segment, year, order_id, {_REVENUE} AS amount FROM dated WHERE order_id IS NOT NULL GROUP BY ALL),
order_values AS (SELECT segment, year, avg(amount) AS avg_order_value FROM orders GROUP BY ALL),
buyers AS (
    SELECT segment, year, customer_id, count(DISTINCT order_id) AS orders
    FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
),
loyalty AS (SELECT segment, year, count(*) AS buyers, count(*) FILTER (orders > 1) AS again FROM buyers GROUP BY ALL)
SELECT totals.*, avg_order_value, coalesce(buyers, 0) AS total_customers,
       coalesce({rounded_division_sql("again", "buyers", 4, half_even=True)}, 0) AS repeat_customer_rate
FROM totals LEFT JOIN order_values USING (segment, year) LEFT JOIN loyalty USING (segment, year)
"""
