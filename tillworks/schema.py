"""Schema definitions for the input tables and the published fact table."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(18, 4)
MONEY_TOTAL_TYPE = DecimalType(38, 4)
CENTS_TYPE = DecimalType(18, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_LINE_SCHEMA = build_schema(
    row_id=LongType(),
    order_id=StringType(),
    order_date=DateType(),
    ship_date=DateType(),
    ship_mode=StringType(),
    customer_id=StringType(),
    customer_name=StringType(),
    segment=StringType(),
    country=StringType(),
    city=StringType(),
    state=StringType(),
    postal_code=StringType(),
    region=StringType(),
    product_id=StringType(),
    category=StringType(),
    sub_category=StringType(),
    product_name=StringType(),
    sales=MONEY_TYPE,
    quantity=IntegerType(),
    discount=DecimalType(10, 4),
    profit=MONEY_TYPE,
)

LINE_COLUMNS = tuple(ORDER_LINE_SCHEMA.names)

FACT_SCHEMA = build_schema(
    ORDER_LINE_SCHEMA,
    is_anomaly=BooleanType(),
    revenue=MONEY_TYPE,
    cost=DecimalType(19, 4),
    margin_pct=DoubleType(),
    unit_price=DoubleType(),
    discount_pct=DoubleType(),
    order_year=IntegerType(),
    order_month=StringType(),
    order_quarter=StringType(),
    ship_days=IntegerType(),
    category_clean=StringType(),
    sub_category_clean=StringType(),
    region_clean=StringType(),
    is_high_value_order=BooleanType(),
    profit_tier=StringType(),
)

VERSIONED_LINE_SCHEMA = build_schema(ORDER_LINE_SCHEMA, change_id=LongType())

LINE_CHANGE_SCHEMA = build_schema(
    build_schema(
        change_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
    ),
    ORDER_LINE_SCHEMA,
)

CSV_RECORD_SCHEMA = build_schema(
    record_id=LongType(),
    file_name=StringType(),
    line_no=LongType(),
    content=BinaryType(),
)

MALFORMED_RECORD_SCHEMA = build_schema(CSV_RECORD_SCHEMA, reason=StringType())

STATE_CODE_SCHEMA = build_schema(state=StringType(), state_abbrev=StringType())

FILTER_SELECTION_SCHEMA = build_schema(
    selection_id=LongType(),
    years=ArrayType(IntegerType()),
    regions=ArrayType(StringType()),
    categories=ArrayType(StringType()),
    segments=ArrayType(StringType()),
    ship_modes=ArrayType(StringType()),
)

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINE_SCHEMA,
    "order_csv_records": CSV_RECORD_SCHEMA,
    "order_line_feed": LINE_CHANGE_SCHEMA,
    "state_codes": STATE_CODE_SCHEMA,
    "filter_selections": FILTER_SELECTION_SCHEMA,
}
