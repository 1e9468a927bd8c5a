"""Parse order export records from the branch shops: Latin-1 CSV, with each record's raw bytes in ``content``."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    try_element_at,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from tillworks.functions.text import isolate_codegen, strip_column
from tillworks.schema import LINE_COLUMNS, ORDER_LINE_SCHEMA

ENCODING = "ISO-8859-1"

# The header row of a standard export.
STANDARD_HEADER = (
    "Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
    "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit"
)

# Placeholders that the shops' export tools write for missing values.
NULL_MARKERS = ("NA", "N/A", "NULL", "NaN")

_MAX_PARSED_FIELDS = 4_096
_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD}){{{len(LINE_COLUMNS) - 1}}}\z"


@dataclass(frozen=True)
class CsvDialect:
    """CSV parsing options. Empty fields are always null, and month/day/year dates are always accepted.

    With ``by_header``, columns are matched by each file's own header instead of by position, and unknown ones are
    ignored. With ``multi_line``, a line break within quotes does not end a record, and ``line_no`` counts records.
    """

    strips_fields: bool = True
    null_markers: tuple[str, ...] = NULL_MARKERS
    reads_iso_dates: bool = True
    by_header: bool = False
    multi_line: bool = False


CLEANING_DIALECT = CsvDialect()
VERBATIM_DIALECT = CsvDialect(
    strips_fields=False, null_markers=(), reads_iso_dates=False
)


def parse_records(
    records: DataFrame, dialect: CsvDialect = CLEANING_DIALECT
) -> DataFrame:
    """Add the 21 typed fields and a rejection ``reason`` to each record. Drop valid headers if ``line_no`` is present.

    ``reason`` is null for valid records, and only their fields are meaningful. Otherwise it names the first failed
    check: ``header`` (a non-standard first line), ``shape`` (wrong number of fields or unbalanced quotes),
    ``date`` or ``number``.
    """
    is_header = col("line_no") == 1 if "line_no" in records.columns else lit(False)
    if dialect.by_header:
        fields = _parse_fields_by_header(records.filter(~is_header))
        records = records.drop("width", "positions")
    else:
        fields = _parse_fields_by_position(
            records.filter(
                ~is_header | (col("content") != STANDARD_HEADER.encode(ENCODING))
            )
        )
    if dialect.strips_fields:
        fields = fields.withColumns(
            {name: strip_column(name, dialect.null_markers) for name in LINE_COLUMNS}
        )
    else:
        fields = fields.replace(list(dialect.null_markers), None, subset=LINE_COLUMNS)

    fields_to_cast = [
        field
        for field in ORDER_LINE_SCHEMA
        if not isinstance(field.dataType, StringType)
    ]
    converted = fields.withColumns(
        {
            f"_{field.name}": isolate_codegen(_cast_field(field, dialect))
            for field in fields_to_cast
        }
    )

    def any_cast_failed(dates: bool) -> Column:
        names = [
            field.name
            for field in fields_to_cast
            if isinstance(field.dataType, DateType) == dates
        ]
        return expr(
            " OR ".join(f"{name} IS NOT NULL AND _{name} IS NULL" for name in names)
        )

    reason = (
        when(is_header, "header")
        .when(~col("_well_formed"), "shape")
        .when(any_cast_failed(dates=True), "date")
        .when(any_cast_failed(dates=False), "number")
    )
    values = [
        (
            col(f"_{field.name}").alias(field.name)
            if field in fields_to_cast
            else field.name
        )
        for field in ORDER_LINE_SCHEMA
    ]
    # The explode blocks predicate pushdown. Without it, filtering on the reason would repeat the parsing.
    return converted.select(
        *records.columns, *values, explode(array(reason)).alias("reason")
    )


def split_raw_fields(record: Column) -> Column:
    """Split a record into any number of fields, preserving quotes and stopping at the first malformed field."""
    matched = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    return when(record.contains('"'), matched).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`. Empty fields become null."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def _parse_fields_by_header(records: DataFrame) -> DataFrame:
    """Parse fields like :func:`_parse_fields_by_position`, using each file's ``width`` and column ``positions``."""
    tokenized = records.withColumn("_text", decode("content", ENCODING)).withColumn(
        "_raw", split_raw_fields(col("_text"))
    )
    # Splitting stops at a malformed field, so the fields round-trip to the original text only if all are well formed.
    well_formed = (size("_raw") == col("width")) & (
        concat_ws(",", "_raw") == col("_text")
    )
    raw_fields = {
        name: try_element_at("_raw", col("positions")[index])
        for index, name in enumerate(LINE_COLUMNS)
    }
    fields = {
        name: isolate_codegen(unquote(field)) for name, field in raw_fields.items()
    }
    return tokenized.withColumns(
        {**fields, "_well_formed": coalesce(well_formed, lit(False))}
    )


def _parse_fields_by_position(records: DataFrame) -> DataFrame:
    """Add ``_well_formed`` and one string column per field. Empty fields become null."""
    text = col("_text")
    # The CSV parser checks the field count, but it accepts empty records, tolerates misplaced quotes, and
    # fails the job when a record exceeds maxColumns. Validate potentially affected records with a regex first.
    needs_validation = (
        text.contains('"')
        | ~text.contains(",")
        | (octet_length(text) >= _MAX_PARSED_FIELDS)
    )
    parseable = when(~needs_validation | text.rlike(_WELL_FORMED), text)
    schema_ddl = ", ".join(f"{name} STRING" for name in [*LINE_COLUMNS, "_miscounted"])
    options = {
        "escape": '"',
        "columnNameOfCorruptRecord": "_miscounted",
        "maxColumns": _MAX_PARSED_FIELDS,
    }
    well_formed = isnotnull("_fields") & isnull("_fields._miscounted")
    return (
        records.withColumn("_text", decode("content", ENCODING))
        .withColumn("_fields", from_csv(parseable, schema_ddl, options))
        .select(*records.columns, well_formed.alias("_well_formed"), "_fields.*")
    )


def _cast_field(field: StructField, dialect: CsvDialect) -> Column:
    """Cast a field to its declared type, or null if invalid. Regexes reject ambiguous or lossy conversions."""
    text = col(field.name)
    if isinstance(field.dataType, DateType):
        us_date_pattern = r"\A(\d\d?)/(\d\d?)/((?!0000)\d{4})\z"
        normalized = when(
            text.rlike(us_date_pattern),
            regexp_replace(text, us_date_pattern, "$3-$1-$2"),
        )
        if dialect.reads_iso_dates:
            normalized = normalized.when(
                text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text
            )
    elif scale := getattr(field.dataType, "scale", 0):
        normalized = when(
            text.rlike(rf"\A[+-]?(?=\.?\d)\d*(?:\.\d{{0,{scale}}}0*)?\z"), text
        )
    else:
        normalized = regexp_extract(text, r"\A([+-]?\d+)(?:\.0*)?\z", 1)
    return normalized.try_cast(field.dataType)
