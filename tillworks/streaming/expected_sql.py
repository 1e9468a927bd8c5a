"""The expected final results of the streaming queries, as DuckDB SQL over the whole input."""

from tillworks.plans.expected_sql import (
    IS_ANOMALY,
    RULE_HITS,
    THRESHOLD_CTES,
    fact_ctes,
    parsed_records,
    rounded_division_sql,
    sum_sql,
)
from tillworks.plans.incremental.expected_sql import LATEST_VERSIONS

_NEW_LINES = f"inserts AS (SELECT DISTINCT * FROM order_line_feed WHERE change_type = 'insert'), {fact_ctes('inserts')}"

STREAM_CSV_INGEST = f"""
WITH {parsed_records(cleaning=True)}
SELECT file_name, count(*) - count(reason) AS loaded, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND {IS_ANOMALY}) AS anomalies,
       {sum_sql("if(reason IS NULL, sales, NULL)")} AS revenue
FROM parsed WHERE line_no <> 1 GROUP BY file_name
"""

STREAM_UPSERT_LINES = LATEST_VERSIONS

STREAM_MONTHLY_TREND = f"""
WITH newest AS ({LATEST_VERSIONS}), {fact_ctes("newest")}
SELECT order_month, region, count(*) AS line_count, {sum_sql("sales")} AS total_revenue,
       {sum_sql("profit")} AS total_profit, coalesce(sum(quantity), 0)::BIGINT AS total_units,
       total_profit / nullif(total_revenue, 0) * 100 AS margin_pct
FROM fact WHERE order_month IS NOT NULL AND region IS NOT NULL GROUP BY order_month, region
"""

STREAM_QUALITY_MONITOR = f"""
WITH changes AS (
    SELECT change_id, make_timestamp(epoch_us(received_at)) AS utc, sales, quantity, discount, profit,
           count(*) AS copies
    FROM order_line_feed GROUP BY ALL
)
SELECT utc::DATE AS received_date, hour(utc)::INT AS received_hour, sum(copies)::BIGINT AS deliveries,
       count(*) AS changes, {RULE_HITS}, count(*) FILTER ({IS_ANOMALY}) AS anomalies
FROM changes GROUP BY 1, 2
"""

STREAM_STATE_BOOKINGS = f"""
WITH {_NEW_LINES},
windowed AS (
    SELECT make_timestamp(epoch_us(changed_at))::DATE - unnest(range(7))::INT AS window_start, state, sales,
           epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS late
    FROM lines WHERE changed_at IS NOT NULL AND state IS NOT NULL
)
SELECT window_start, state, state_abbrev, count(*) FILTER (NOT late) AS line_count,
       {sum_sql("if(late, NULL, sales)")} AS revenue, count(*) FILTER (late) AS late_lines
FROM windowed LEFT JOIN state_codes USING (state) GROUP BY 1, 2, 3
"""

STREAM_HIGH_VALUE_LINES = f"""
WITH {THRESHOLD_CTES}
SELECT DISTINCT change_id, row_id, order_id, sales, (FROM high_value)::DOUBLE AS threshold,
       (profit < 0) IS TRUE AS is_loss
FROM order_line_feed WHERE sales > (FROM high_value)
"""

STREAM_REPEAT_CUSTOMERS = f"""
WITH {_NEW_LINES},
buyers AS (
    SELECT segment, order_year AS year, customer_id, count(DISTINCT order_id) AS orders
    FROM fact WHERE segment IS NOT NULL AND order_year IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT segment, year, count(*) AS total_customers, count(*) FILTER (orders > 1) AS repeat_customers,
       {rounded_division_sql("repeat_customers", "total_customers", 4, half_even=True)} AS repeat_customer_rate
FROM buyers GROUP BY segment, year
"""
