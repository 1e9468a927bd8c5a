"""DuckDB SQL that computes the expected results of the insight queries."""

from tillworks.plans.expected_sql import FACT_CTES, sum_sql
from tillworks.plans.models.expected_sql import model_ctes

ORDER_TOTALS = f"""
WITH {FACT_CTES}
SELECT order_id, min(order_date) AS order_date, max(ship_date) AS last_ship_date, count(*) AS line_count,
       count(DISTINCT product_id) AS products, coalesce(sum(quantity), 0)::BIGINT AS units,
       {sum_sql("sales")} AS revenue, {sum_sql("profit")} AS profit,
       {sum_sql("profit")} / nullif(sum(sales), 0) * 100 AS margin_pct, bool_or(is_anomaly) AS has_anomaly
FROM fact WHERE order_id IS NOT NULL GROUP BY order_id
"""

DISCOUNT_MARGIN_PROFILE = f"""
WITH {FACT_CTES}
SELECT category, sub_category, discount, count(*) AS line_count, {sum_sql("sales")} AS revenue,
       {sum_sql("profit")} AS profit, sum(profit) / sum(sales) * 100 AS margin_pct, avg((profit < 0)::INT) AS loss_share,
       min(if(sum(profit) < 0, discount, NULL)) OVER (PARTITION BY category, sub_category) AS first_loss_discount
FROM fact WHERE NOT is_anomaly AND COLUMNS(['category', 'sub_category', 'sales', 'profit', 'discount']) IS NOT NULL
GROUP BY category, sub_category, discount
"""

CUSTOMER_COHORTS = f"""
WITH {FACT_CTES},
bought AS (
    SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS joined, strftime(joined, '%Y-%m') AS cohort_month
    FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY 1)
SELECT cohort_month, date_diff('month', joined, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       count(DISTINCT order_id) AS orders, {sum_sql("sales")} AS revenue
FROM bought JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

CUSTOMER_HISTORY = f"""
WITH {FACT_CTES},
days AS (
    FROM fact WHERE COLUMNS(['customer_id', 'customer_name', 'segment', 'order_date']) IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)
),
starts AS (
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
    QUALIFY customer_name IS DISTINCT FROM lag(customer_name) OVER w OR segment IS DISTINCT FROM lag(segment) OVER w
)
SELECT customer_id, (row_number() OVER w)::INT AS version, customer_name, segment, order_date AS valid_from,
       lead(order_date) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
"""

PRODUCT_CONCENTRATION = f"""
WITH {FACT_CTES},
products AS (SELECT product_name, coalesce(sum(sales), 0) AS amount FROM fact WHERE product_name IS NOT NULL GROUP BY 1)
SELECT product_name, amount::DOUBLE AS revenue, rank() OVER w AS revenue_rank,
       amount / nullif(sum(amount) OVER (), 0) * 100 AS share_pct,
       sum(amount) OVER w / nullif(sum(amount) OVER (), 0) * 100 AS cumulative_share_pct
FROM products WINDOW w AS (ORDER BY amount DESC)
"""

PRODUCT_IDENTITY_GROUPS = f"""
WITH RECURSIVE {FACT_CTES},
pairs AS (SELECT DISTINCT product_id, product_name FROM fact WHERE product_id IS NOT NULL),
reach(product_id, linked) AS (
    SELECT product_id, product_id FROM pairs
    UNION
    SELECT reach.product_id, b.product_id
    FROM reach JOIN pairs a ON a.product_id = linked JOIN pairs b ON a.product_name = b.product_name
),
members AS (SELECT product_id, min(linked) AS group_id FROM reach GROUP BY 1),
sizes AS (
    SELECT group_id, count(DISTINCT product_id) AS group_ids, count(DISTINCT product_name) AS group_names,
           {sum_sql("sales")} AS group_revenue
    FROM members JOIN fact USING (product_id) GROUP BY 1
)
SELECT * FROM members JOIN sizes USING (group_id)
"""

PATH_RECONCILIATION = f"""
WITH {FACT_CTES}, {model_ctes("order_lines")}
SELECT f.order_month, count(*) AS fact_lines, count(m.row_id) AS model_lines,
       {sum_sql("f.sales")} AS fact_revenue, {sum_sql("m.sales")} AS model_revenue,
       {sum_sql("if(m.row_id IS NULL, f.sales, NULL)")} AS dropped_revenue,
       {sum_sql("m.sales::DECIMAL(28, 4) - f.sales")} AS rounding_difference,
       count(DISTINCT f.order_id) AS fact_orders, count(DISTINCT m.order_id) AS model_orders
FROM fact f LEFT JOIN staged m ON f.row_id = m.row_id GROUP BY 1
"""

PROFIT_TIER_COMPARISON = f"""
WITH {FACT_CTES}, {model_ctes("order_lines")}
SELECT coalesce(f.profit_tier, 'Unknown') AS fact_tier, coalesce(m.profit_tier, 'Dropped') AS model_tier,
       count(*) AS line_count, {sum_sql("f.sales")} AS revenue
FROM fact f LEFT JOIN enriched m USING (row_id) GROUP BY 1, 2
"""

SHIPPING_TIMES = f"""
WITH {FACT_CTES}, shipped AS (SELECT *, if(ship_days >= 0, ship_days, NULL) AS took FROM fact)
SELECT ship_mode, region, count(took) AS shipped_lines, count(*) - count(took) AS misdated_lines,
       quantile_cont(took, 0.5) AS median_days, quantile_cont(took, 0.9) AS p90_days,
       quantile_cont(took, 0.99) AS p99_days, max(took) AS max_days
FROM shipped WHERE COLUMNS(['ship_mode', 'region', 'ship_days']) IS NOT NULL GROUP BY 1, 2
"""

REVENUE_BRIDGE = f"""
WITH {FACT_CTES},
sold AS (
    SELECT category, product_id, order_year, sum(sales) AS amount, sum(quantity) AS units FROM fact
    WHERE NOT is_anomaly AND COLUMNS(['category', 'product_id', 'order_date', 'sales', 'quantity']) IS NOT NULL
    GROUP BY ALL
),
earlier AS (SELECT * REPLACE (order_year + 1 AS order_year) FROM sold)
SELECT category, order_year, {sum_sql("earlier.amount")} AS prior_revenue,
       {sum_sql("if(earlier.units IS NULL, sold.amount, 0)")} AS new_products,
       {sum_sql("if(sold.units IS NULL, -earlier.amount, 0)")} AS lost_products,
       {sum_sql("(sold.units - earlier.units) * (earlier.amount / earlier.units)")} AS volume_effect,
       {sum_sql("(sold.amount / sold.units - earlier.amount / earlier.units) * sold.units")} AS price_effect,
       {sum_sql("sold.amount")} AS revenue
FROM sold FULL JOIN earlier USING (category, product_id, order_year)
WHERE order_year IN (SELECT order_year FROM sold INTERSECT SELECT order_year FROM earlier) GROUP BY 1, 2
"""

CUSTOMER_MOVEMENT = f"""
WITH {FACT_CTES},
bought AS (
    SELECT customer_id, order_year, coalesce(sum(sales), 0) AS amount,
           row_number() OVER (PARTITION BY customer_id ORDER BY order_year) AS nth_year
    FROM fact WHERE customer_id IS NOT NULL AND order_date <> DATE '2000-01-01' GROUP BY 1, 2
),
earlier AS (SELECT * REPLACE (order_year + 1 AS order_year) FROM bought)
SELECT order_year,
       CASE WHEN bought.nth_year = 1 THEN 'new' WHEN earlier.amount IS NULL THEN 'returned'
            WHEN bought.amount IS NULL THEN 'lost' ELSE 'retained' END AS movement,
       count(*) AS customers, {sum_sql("bought.amount")} AS revenue, {sum_sql("earlier.amount")} AS prior_revenue
FROM bought FULL JOIN earlier USING (customer_id, order_year)
WHERE order_year <= (SELECT max(order_year) FROM bought) GROUP BY 1, 2
"""

SHIPPING_BACKLOG = f"""
WITH {FACT_CTES},
waiting AS (
    SELECT region, ship_mode, order_id, order_date, ship_date, sales,
           unnest(range(least(ship_date, (SELECT max(order_date) + 1 FROM fact)) - order_date))::INT AS waited
    FROM fact
)
SELECT order_date + waited AS backlog_date, region, ship_mode, count(*) AS open_lines,
       count(*) - count(ship_date) AS no_ship_date_lines, count(DISTINCT order_id) AS open_orders,
       {sum_sql("sales")} AS open_revenue, max(waited) AS longest_wait_days
FROM waiting GROUP BY 1, 2, 3
"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {FACT_CTES},
items AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / (SELECT count(DISTINCT order_id) FROM items) AS support,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / a.orders / b.orders AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2
"""
