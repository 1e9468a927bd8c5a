"""DuckDB SQL that computes the expected results of the incremental queries with a full refresh."""

from tillworks.plans.expected_sql import COLUMN_LIST, fact_ctes, parsed_records, sum_sql

LATEST_VERSIONS = f"""
SELECT {COLUMN_LIST}, change_id FROM order_line_feed
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_id DESC) = 1
"""

MERGE_LINE_CHANGES = f"""
SELECT *, if(row_id IN (SELECT row_id FROM order_lines), 'updated', 'inserted') AS action FROM ({LATEST_VERSIONS})
UNION ALL
SELECT *, NULL, 'kept' FROM order_lines WHERE row_id NOT IN (SELECT row_id FROM order_line_feed)
"""

NIGHTLY_REFRESH = f"""
WITH merged AS ({MERGE_LINE_CHANGES}), {fact_ctes("merged")}
SELECT order_month, {sum_sql("sales")} AS total_revenue, {sum_sql("profit")} AS total_profit,
       count(DISTINCT order_id) AS total_orders, coalesce(sum(quantity), 0)::BIGINT AS total_units,
       (total_revenue / nullif(lag(total_revenue) OVER (ORDER BY order_month), 0) - 1) * 100 AS mom_revenue_growth_pct
FROM fact WHERE order_month IS NOT NULL GROUP BY order_month
"""

REVENUE_RESTATEMENTS = f"""
WITH versions AS (
    SELECT action, strftime(merged.order_date, '%Y-%m') AS new_month, strftime(was.order_date, '%Y-%m') AS old_month,
           coalesce(merged.sales, 0)::DECIMAL(28, 4) AS new_sales, coalesce(was.sales, 0) AS old_sales
    FROM ({MERGE_LINE_CHANGES}) merged LEFT JOIN order_lines was USING (row_id)
),
months(order_month) AS (SELECT new_month FROM versions UNION SELECT old_month FROM versions WHERE action <> 'inserted'),
seen AS (
    SELECT *, new_month IS NOT DISTINCT FROM order_month AS is_in,
           old_month IS NOT DISTINCT FROM order_month AND action <> 'inserted' AS was_in
    FROM months JOIN versions ON list_position([new_month, old_month], order_month) > 0
)
SELECT order_month, {sum_sql("if(was_in, old_sales, 0)")} AS stored_revenue,
       {sum_sql("if(is_in AND action = 'inserted', new_sales, 0)")} AS new_lines,
       {sum_sql("if(is_in AND was_in, new_sales - old_sales, 0)")} AS corrections,
       {sum_sql("if(is_in AND NOT was_in AND action = 'updated', new_sales, 0)")} AS moved_in,
       {sum_sql("if(was_in AND NOT is_in, -old_sales, 0)")} AS moved_out,
       {sum_sql("if(is_in, new_sales, 0)")} AS restated_revenue
FROM seen GROUP BY 1
"""

CONSOLIDATE_SOURCES = f"""
WITH merged AS ({MERGE_LINE_CHANGES}), {fact_ctes("merged")}, {parsed_records(cleaning=True)},
versions AS (
    SELECT row_id, count(*) AS input_rows
    FROM (SELECT row_id FROM order_lines UNION ALL SELECT row_id FROM order_line_feed) GROUP BY 1
)
SELECT if(action = 'kept', 'history', 'feed') AS source, coalesce(change_id, row_id) AS source_id,
       {COLUMN_LIST}, input_rows
FROM lines JOIN versions USING (row_id)
UNION ALL
SELECT 'branch', min(record_id), {COLUMN_LIST}, count(*) FROM parsed WHERE line_no <> 1 AND reason IS NULL GROUP BY ALL
"""
