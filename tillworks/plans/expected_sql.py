"""Shared DuckDB SQL fragments for computing each query's expected result.

The SQL favors readability over performance and shares no code with the Spark jobs that it validates. It reads
the input tables through views with the same names.
"""

from tillworks.schema import LINE_COLUMNS, ORDER_LINE_SCHEMA

COLUMN_LIST = ", ".join(LINE_COLUMNS)
TEXT_COLUMNS = [
    field.name for field in ORDER_LINE_SCHEMA if field.dataType.typeName() == "string"
]

IS_ANOMALY = "coalesce(sales <= 0 OR quantity <= 0 OR discount NOT BETWEEN 0 AND 0.8 OR profit > sales, false)"

RULE_HITS = """
    count(*) FILTER (sales <= 0) AS sales_lte_zero,
    count(*) FILTER (discount NOT BETWEEN 0 AND 0.8) AS discount_out_of_range,
    count(*) FILTER (quantity <= 0) AS quantity_lte_zero,
    count(*) FILTER (profit > sales) AS profit_exceeds_sales"""


def strip(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace and converts blank strings to null."""
    whitespace = r"[\p{Z}\x09-\x0d\x{85}]+"
    return f"nullif(regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g'), '')"


def title(expr: str) -> str:
    """Return SQL that converts each sequence of letters to title case."""
    tokens = rf"regexp_extract_all({expr}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def sum_sql(expr: str) -> str:
    """Return SQL that sums an expression and casts it to double, defaulting to 0 if there are no values."""
    return f"coalesce(sum({expr}), 0)::DOUBLE"


def rounded_division_sql(
    numerator: str, denominator: str, scale: int = 2, half_even: bool = False
) -> str:
    """Return SQL that divides and rounds using 128-bit integer arithmetic. Division by zero yields null."""
    dividend = f"(abs({numerator})::DECIMAL(33, 4) * 10000)::HUGEINT * {10**scale}"
    divisor = f"nullif((abs({denominator})::DECIMAL(33, 4) * 10000)::HUGEINT, 0)"
    quotient = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        quotient += f" - ((2 * {dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"(({quotient}) * sign({numerator}) * sign({denominator}))::DOUBLE / {10**scale}"


def fact_ctes(source_table: str) -> str:
    """Return the ``lines`` (trimmed) and ``fact`` (enriched) CTEs for a table of order lines."""
    return f"""
lines AS (SELECT * REPLACE ({", ".join(f"{strip(name)} AS {name}" for name in TEXT_COLUMNS)}) FROM {source_table}),
fact AS (
    SELECT *, {IS_ANOMALY} AS is_anomaly, sales AS revenue, sales::DECIMAL(19, 4) - profit AS cost,
           if(sales = 0, 0, profit::DOUBLE / sales::DOUBLE * 100) AS margin_pct,
           if(quantity = 0, 0, sales::DOUBLE / quantity) AS unit_price,
           (discount * 100)::DOUBLE AS discount_pct,
           year(order_date)::INT AS order_year, strftime(order_date, '%Y-%m') AS order_month,
           'Q' || quarter(order_date) || ' ' || year(order_date) AS order_quarter,
           (ship_date - order_date)::INT AS ship_days,
           {title("category")} AS category_clean, sub_category AS sub_category_clean,
           {title("region")} AS region_clean,
           CASE WHEN profit < 0 OR margin_pct < 0 THEN 'Loss'
                WHEN margin_pct IS NULL THEN NULL
                WHEN margin_pct = 0 OR profit::DECIMAL(28, 4) * 10 < sales THEN 'Low'
                WHEN profit::DECIMAL(28, 4) * 5 < sales THEN 'Medium'
                ELSE 'High' END AS profit_tier
    FROM lines
)"""


def parsed_records(cleaning: bool) -> str:
    """Return the ``parsed`` (all CSV records with any rejection reason) and ``readable`` (valid lines) CTEs."""
    field_pattern = '("(?:[^"]|"")*"|[^",]*)'

    def extract_field(position: int) -> str:
        value = f"fields[{position}]"
        if cleaning:
            return f"if({strip(value)} IN ('NA', 'N/A', 'NULL', 'NaN'), NULL, {strip(value)})"
        return f"nullif({value}, '')"

    def cast_field(name: str, data_type: str) -> str:
        if data_type == "date":
            iso_case = (
                rf"WHEN {name} SIMILAR TO '\d{{4}}-\d+-\d+' THEN try_cast({name} AS DATE)"
                if cleaning
                else ""
            )
            us_date = f"try_strptime({name}, '%m/%d/%Y')::DATE"
            return rf"CASE WHEN {name} SIMILAR TO '\d+/\d+/\d{{4}}' THEN {us_date} {iso_case} END"
        number_pattern = (
            r"-?\d+(\.\d{1,4})?" if data_type.startswith("decimal") else r"-?\d+"
        )
        return f"if({name} SIMILAR TO '{number_pattern}', try_cast({name} AS {data_type}), NULL)"

    def any_cast_failed(*names: str) -> str:
        return " OR ".join(
            f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in names
        )

    select_exprs = [
        (
            f"{f.name}_text AS {f.name}"
            if f.name in TEXT_COLUMNS
            else f"{cast_field(f'{f.name}_text', f.dataType.simpleString())} AS {f.name}"
        )
        for f in ORDER_LINE_SCHEMA
    ]
    header = (
        ",".join(LINE_COLUMNS)
        .replace("sub_", "sub-")
        .replace("_", " ")
        .title()
        .replace(" Id", " ID")
    )
    return f"""
decoded AS MATERIALIZED (
    SELECT record_id, file_name, line_no,
           coalesce(array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(content), '..')], ''), '')
               AS line
    FROM order_csv_records
),
split AS MATERIALIZED (
    SELECT *, regexp_full_match(line, '{field_pattern}(,{field_pattern}){{20}}') AS well_formed,
           [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN regexp_extract_all(line || ',', '{field_pattern},', 1)]
               AS fields
    FROM decoded
),
texts AS MATERIALIZED (
    SELECT *, {", ".join(f"{extract_field(i)} AS {name}_text" for i, name in enumerate(LINE_COLUMNS, 1))} FROM split
),
parsed AS (
    SELECT record_id, file_name, line_no, {", ".join(select_exprs)},
           CASE WHEN line_no = 1 THEN if(line = '{header}', NULL, 'header')
                WHEN NOT well_formed THEN 'shape'
                WHEN {any_cast_failed("order_date", "ship_date")} THEN 'date'
                WHEN {any_cast_failed("row_id", "sales", "quantity", "discount", "profit")} THEN 'number' END AS reason
    FROM texts
),
readable AS (SELECT {COLUMN_LIST} FROM parsed WHERE line_no <> 1 AND reason IS NULL)"""


FACT_CTES = fact_ctes("order_lines")

THRESHOLD_CTES = """
priced AS (
    SELECT sales::DECIMAL(28, 4) AS sales, row_number() OVER (ORDER BY sales) - 1 AS position,
           0.75 * (count(*) OVER () - 1) AS wanted
    FROM order_lines WHERE sales IS NOT NULL
),
high_value AS (
    SELECT sum(sales * (1 - abs(position - wanted))::DECIMAL(3, 2)) AS threshold
    FROM priced WHERE abs(position - wanted) < 1
)"""
