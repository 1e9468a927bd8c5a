"""DuckDB SQL that computes the expected results of the model queries."""

from tillworks.plans.expected_sql import parsed_records, rounded_division_sql

_POOLED_MARGIN = rounded_division_sql("sum(profit) * 100", "sum(sales)")
_MONEY = "sum(sales)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit"
_TOTALS = f"{_MONEY}, {_POOLED_MARGIN} AS margin_pct"
_GROWTH = rounded_division_sql(
    "(sum(sales) - lag(sum(sales)) OVER w) * 100", "lag(sum(sales)) OVER w"
)


def model_ctes(source: str) -> str:
    """Return the ``staged`` and ``enriched`` CTEs over a table of raw order lines."""
    return f"""
staged AS (
    SELECT * REPLACE (sales::DECIMAL(18, 2) AS sales, profit::DECIMAL(18, 2) AS profit),
           (ship_date - order_date)::INT AS ship_days, md5(concat(order_id, product_id, order_date)) AS row_hash
    FROM {source} WHERE sales IS NOT NULL AND quantity IS NOT NULL
),
enriched AS (
    SELECT *, sales AS revenue, sales::DECIMAL(19, 2) - profit AS cost,
           {rounded_division_sql("profit::DECIMAL(28, 2) * 100", "sales")} AS margin_pct,
           {rounded_division_sql("sales", "quantity::BIGINT")} AS unit_price,
           date_trunc('month', order_date)::DATE AS order_month,
           'Q' || quarter(order_date) || ' ' || year(order_date) AS order_quarter, year(order_date)::INT AS order_year,
           if(profit < 0, 'Loss', if(margin_pct < 10, 'Low', if(margin_pct <= 20, 'Medium', 'High'))) AS profit_tier
    FROM staged
)"""


def _model_totals_sql(model: str, keys: str, revenue_expr: str = "sum(sales)") -> str:
    return f"SELECT '{model}', count(DISTINCT row({keys})), {revenue_expr}::DOUBLE FROM enriched"


def _uniqueness_test_sql(key: str, count_expr: str) -> str:
    key_counts_sql = f"SELECT {count_expr} AS variants FROM staged WHERE {key} IS NOT NULL GROUP BY {key}"
    return f"SELECT '{key}_unique', count(*), count(*) FILTER (variants > 1) FROM ({key_counts_sql})"


_MODELS = f"WITH {model_ctes('order_lines')}"

SQL_MODELS_BUILD = f"""
WITH {parsed_records(cleaning=False)}, {model_ctes("readable")}
SELECT 'stg_orders' AS model, count(*) AS row_count, sum(sales)::DOUBLE AS total_revenue FROM staged
UNION ALL SELECT 'int_sales_enriched', count(*), sum(revenue)::DOUBLE FROM enriched
UNION ALL SELECT 'mart_exec_kpis', 1, sum(revenue)::DOUBLE FROM enriched
UNION ALL {_model_totals_sql("stg_products", "product_id, product_name, category, sub_category", "NULL")}
UNION ALL {_model_totals_sql("stg_customers", "customer_id, customer_name, segment", "NULL")}
UNION ALL {_model_totals_sql("stg_geography", "city, state, region, country, postal_code", "NULL")}
UNION ALL {_model_totals_sql("int_monthly_summary", "order_month")}
UNION ALL {_model_totals_sql("mart_regional_performance", "region, order_year")}
UNION ALL {_model_totals_sql("mart_product_performance", "category, sub_category, product_name")}
UNION ALL {_model_totals_sql("mart_segment_analysis", "segment, order_year")}
UNION ALL {_model_totals_sql("mart_state_performance", "state, region")}
"""

LOAD_RAW_TABLE = f"WITH {parsed_records(cleaning=False)} SELECT * FROM readable"

STG_ORDERS = f"{_MODELS} SELECT * FROM staged"

STG_PRODUCTS = f"{_MODELS} SELECT product_id, product_name, category, sub_category FROM staged GROUP BY ALL"

STG_CUSTOMERS = (
    f"{_MODELS} SELECT customer_id, customer_name, segment FROM staged GROUP BY ALL"
)

STG_GEOGRAPHY = f"{_MODELS} SELECT city, state, region, country, postal_code FROM staged GROUP BY ALL"

INT_SALES_ENRICHED = f"{_MODELS} SELECT * FROM enriched"

INT_MONTHLY_SUMMARY = f"""
{_MODELS}
SELECT order_month, count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       {_TOTALS}, sum(quantity)::BIGINT AS total_units,
       (lag(sum(sales)) OVER w)::DOUBLE AS prior_month_revenue, {_GROWTH} AS mom_growth_pct
FROM enriched GROUP BY order_month WINDOW w AS (ORDER BY order_month NULLS LAST)
"""

MART_EXEC_KPIS = f"""
{_MODELS}
SELECT {_MONEY}, {_POOLED_MARGIN} AS overall_margin_pct,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
       min(order_date) AS date_min, max(order_date) AS date_max,
       {rounded_division_sql("sum(ship_days)", "count(ship_days)")} AS avg_ship_days
FROM staged
"""

MART_REGIONAL_PERFORMANCE = f"""
{_MODELS}
SELECT region, order_year, {_TOTALS},
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       (rank() OVER (PARTITION BY order_year ORDER BY sum(sales) DESC))::INT AS revenue_rank, {_GROWTH} AS yoy_growth
FROM enriched GROUP BY region, order_year WINDOW w AS (PARTITION BY region ORDER BY order_year NULLS LAST)
"""

MART_PRODUCT_PERFORMANCE = f"""
{_MODELS}
SELECT category, sub_category, product_name, {_TOTALS}, sum(quantity)::BIGINT AS total_units,
       (rank() OVER (PARTITION BY category ORDER BY sum(sales) DESC))::INT AS revenue_rank_in_category
FROM staged GROUP BY category, sub_category, product_name
"""

MART_SEGMENT_ANALYSIS = f"""
{_MODELS}
SELECT segment, order_year, {_TOTALS}, {rounded_division_sql("sum(sales)", "count(DISTINCT order_id)")} AS avg_order_value,
       count(DISTINCT customer_id) AS total_customers
FROM enriched GROUP BY segment, order_year
"""

MART_STATE_PERFORMANCE = f"""
{_MODELS}
SELECT state, region, {_TOTALS}, count(DISTINCT order_id) AS total_orders,
       (rank() OVER (ORDER BY sum(sales) DESC))::INT AS revenue_rank
FROM staged GROUP BY state, region
"""

MART_LOOKUP = (
    f"SELECT * FROM ({MART_PRODUCT_PERFORMANCE}) WHERE category = 'Technology'"
)

TOP_STATES = f"SELECT * FROM ({MART_STATE_PERFORMANCE}) ORDER BY revenue_rank, state, region LIMIT 10"

MODEL_TESTS = f"""
{_MODELS},
results(test_name, checked, failures) AS (
    SELECT 'order_date_present', count(*), count(*) - count(order_date) FROM staged
    UNION ALL SELECT 'profit_present', count(*), count(*) - count(profit) FROM staged
    UNION ALL SELECT 'ship_days_not_negative', count(*), count(*) FILTER (ship_date < order_date) FROM staged
    UNION ALL SELECT 'state_known', count(*), count(state) FILTER (state NOT IN (SELECT state FROM state_codes))
              FROM staged
    UNION ALL {_uniqueness_test_sql("product_id", "count(DISTINCT row(product_name, category, sub_category))")}
    UNION ALL {_uniqueness_test_sql("customer_id", "count(DISTINCT row(customer_name, segment))")}
    UNION ALL {_uniqueness_test_sql("postal_code", "count(DISTINCT row(city, state, region, country))")}
    UNION ALL {_uniqueness_test_sql("row_hash", "count(*)")}
)
SELECT *, failures = 0 AS passed FROM results
"""

DEDUP_BY_ROW_HASH = f"""
{_MODELS}
SELECT row_hash, row_id, order_id, product_id, order_date, sales, quantity, profit,
       count(*) OVER same AS copies, (sum(sales) OVER same - sales)::DOUBLE AS removed_sales
FROM staged WINDOW same AS (PARTITION BY row_hash) QUALIFY row_id = min(row_id) OVER same
"""


def _mart_rows_sql(name: str, keys: str, partition_clause: str | None = None) -> str:
    rank = (
        "NULL"
        if partition_clause is None
        else f"rank() OVER ({partition_clause} ORDER BY sum(sales) DESC)"
    )
    return f"""SELECT '{name}' AS model, {keys}, sum(sales) AS sold, sum(profit) AS earned, {rank} AS place
               FROM enriched GROUP BY {keys}"""


QUERY_STORED_MODELS = f"""
WITH {parsed_records(cleaning=False)}, {model_ctes("readable")},
marts AS (
    SELECT 'mart_exec_kpis' AS model, sum(sales) AS sold, sum(profit) AS earned FROM enriched
    UNION ALL BY NAME {_mart_rows_sql("mart_regional_performance", "region, order_year", "PARTITION BY order_year")}
    UNION ALL BY NAME
        {_mart_rows_sql("mart_product_performance", "category, sub_category, product_name", "PARTITION BY category")}
    UNION ALL BY NAME {_mart_rows_sql("mart_segment_analysis", "segment, order_year")}
    UNION ALL BY NAME {_mart_rows_sql("mart_state_performance", "state, region", "")}
)
SELECT model, region, state, segment, category, sub_category, product_name, order_year,
       sold::DOUBLE AS total_revenue, earned::DOUBLE AS total_profit, place::INT AS revenue_rank
FROM marts
"""
