"""DuckDB SQL that computes the expected results of the data quality queries."""

from tillworks.plans.expected_sql import (
    FACT_CTES,
    IS_ANOMALY,
    RULE_HITS,
    rounded_division_sql,
)
from tillworks.schema import LINE_COLUMNS

_DUPLICATE_COUNT = "(SELECT count(*) FROM (FROM lines QUALIFY count(*) OVER (PARTITION BY order_id, product_id) > 1))"


def _null_counts_sql(table: str) -> str:
    counts = f"(SELECT count(*) - count(COLUMNS(*)) FROM {table})"
    return f"FROM (UNPIVOT {counts} ON COLUMNS(*) INTO NAME column_name VALUE null_count) WHERE null_count > 0"


VALIDATION_SUMMARY = f"""
WITH {FACT_CTES}, nulls AS ({_null_counts_sql("lines")})
SELECT (SELECT coalesce(string_agg(column_name || '=' || null_count, ','
                                   ORDER BY list_position({list(LINE_COLUMNS)}, column_name)), '')
        FROM nulls) AS null_counts,
       {_DUPLICATE_COUNT} AS duplicate_order_product, {RULE_HITS},
       count(*) FILTER (is_anomaly) AS total_anomalies, count(*) AS total_rows,
       count(*) FILTER (NOT is_anomaly) AS clean_rows,
       sales_lte_zero + discount_out_of_range + quantity_lte_zero + profit_exceeds_sales AS rule_hits,
       total_rows - rule_hits AS rows_minus_hits
FROM fact
"""

NULL_PROFILE = f"WITH {FACT_CTES} {_null_counts_sql('lines')}"

DUPLICATE_LINES = f"""
WITH {FACT_CTES}
SELECT order_id, product_id, count(*) AS line_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM lines GROUP BY ALL HAVING count(*) > 1
"""

FLAG_ANOMALIES = f"""
SELECT row_id, (sales <= 0) IS TRUE AS sales_lte_zero,
       (discount NOT BETWEEN 0 AND 0.8) IS TRUE AS discount_out_of_range,
       (quantity <= 0) IS TRUE AS quantity_lte_zero, (profit > sales) IS TRUE AS profit_exceeds_sales,
       {IS_ANOMALY} AS is_anomaly
FROM order_lines
"""

QUALITY_REPORT = f"""
WITH {FACT_CTES}, nulls AS ({_null_counts_sql("fact")}), hits AS (SELECT {RULE_HITS} FROM fact)
SELECT 'Null values — ' || column_name AS check_name, null_count AS row_count, 'Warning' AS severity FROM nulls
UNION ALL SELECT 'Duplicate Order ID + Product ID', {_DUPLICATE_COUNT}, 'Info'
UNION ALL SELECT 'Sales <= 0', sales_lte_zero, 'Anomaly' FROM hits
UNION ALL SELECT 'Discount outside 0–0.8', discount_out_of_range, 'Anomaly' FROM hits
UNION ALL SELECT 'Quantity <= 0', quantity_lte_zero, 'Anomaly' FROM hits
UNION ALL SELECT 'Profit > Sales (impossible margin)', profit_exceeds_sales, 'Anomaly' FROM hits
"""

FLAGGED_SAMPLE = f"""
WITH {FACT_CTES}
SELECT row_id, order_id, product_name, sales, profit, discount, quantity, is_anomaly
FROM fact WHERE is_anomaly ORDER BY row_id LIMIT 10
"""

QUALITY_TOTALS = f"""
SELECT total_anomalies, total_rows, clean_rows, rule_hits, rows_minus_hits FROM ({VALIDATION_SUMMARY})
"""

PRICE_OUTLIERS = f"""
WITH {FACT_CTES},
priced AS (
    SELECT row_id, product_id, sales, quantity, discount,
           {rounded_division_sql("sales", "(quantity * (1 - discount))")} AS list_price
    FROM fact WHERE NOT is_anomaly AND COLUMNS(['product_id', 'sales', 'quantity', 'discount']) IS NOT NULL
),
usual AS (
    SELECT product_id, list_price AS usual_price, count(*) AS lines_at_usual_price FROM priced GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, list_price) = 1
)
SELECT * FROM priced JOIN usual USING (product_id)
WHERE lines_at_usual_price >= 3 AND (list_price > usual_price * 3 OR list_price * 3 < usual_price)
"""

RESENT_EXPORTS = """
WITH files AS (
    SELECT file_name, count(*) AS records, list((line_no, content) ORDER BY line_no, content) AS whole
    FROM order_csv_records GROUP BY 1
)
SELECT file_name, records, count(*) OVER same AS copies, min(file_name) OVER same AS first_file,
       file_name <> first_file AS is_resent
FROM files WINDOW same AS (PARTITION BY whole)
"""
