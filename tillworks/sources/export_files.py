"""Split order exports into records and resolve their headers. All row processing runs in the JVM.

Exports are either CSV files or an archive table that stores their raw records. Both are read as
(record_id, file_name, content), so a malformed record can be traced to its source and preserved unchanged. Records
also have a ``line_no``, except when files are read in single-line mode: a task cannot know how many lines precede
its ``block``, so those line numbers are assigned after staging.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    desc,
    encode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    when,
)

from tillworks.functions.text import WHITE_SPACE
from tillworks.operators.joins import broadcast_if_small, lookup_join
from tillworks.schema import CSV_RECORD_SCHEMA, MALFORMED_RECORD_SCHEMA
from tillworks.sources import storage
from tillworks.sources.order_csv import (
    CLEANING_DIALECT,
    ENCODING,
    STANDARD_HEADER,
    CsvDialect,
    parse_records,
    split_raw_fields,
    unquote,
)
from tillworks.sources.workspace import Stager, checkpoint

LINES_PER_CHUNK = 1_000
# Files above this size have their head and tail sampled to detect the line separator.
LARGE_FILE_BYTES = 16 * 2**20

# A quoted field must open and close at field boundaries, so a stray quote corrupts only one record.
# The patterns scan from quote to quote rather than field by field, consuming the text in between in one step.
_OPENING = r'"(?<![^,\r\n]")'
_NO_QUOTE = r'(?>[^"]*)'
_WITHIN_QUOTES = rf'{_NO_QUOTE}(?:""{_NO_QUOTE})*+'
_QUOTED_FIELD = rf'{_OPENING}{_WITHIN_QUOTES}"(?![^,\r\n])'
_OPEN_FIELD = rf"{_OPENING}{_WITHIN_QUOTES}\z"
_PLAIN = r'(?>[^"\r\n]*)'
_RECORD = rf'(?!\z)({_PLAIN}(?:(?:{_QUOTED_FIELD}|"){_PLAIN})*+)(?:\r\n|\n|\r|\z)'
_ENDS_OPEN = rf'\A{_NO_QUOTE}(?:(?:{_QUOTED_FIELD}|(?!{_OPEN_FIELD})"){_NO_QUOTE})*+{_OPEN_FIELD}'
_CHUNK = ["file_name", "block", "chunk"]
# The UTF-8 byte order mark, decoded as Latin-1.
_BYTE_ORDER_MARK = r"\Aï»¿"


class MissingColumnError(ValueError):
    """Raised when columns are matched by name and a file's header lacks a standard column."""


def read_records(
    spark: SparkSession, location: str, dialect: CsvDialect = CLEANING_DIALECT
) -> DataFrame:
    """Read raw records from ``location``: an archive table if it ends in ``.parquet``, otherwise CSV files."""
    if str(location).rstrip("/").endswith(".parquet"):
        records = header_candidates = spark.read.schema(CSV_RECORD_SCHEMA).parquet(
            str(location)
        )
    elif dialect.multi_line:
        chunks = _with_chunk_offsets(checkpoint(_read_chunks(spark, str(location))))
        records = _assemble_multiline_records(chunks)
        header_candidates = _assemble_multiline_records(chunks.filter("before = 0"))
    else:
        records = header_candidates = with_record_ids(
            select_file_lines(spark.read.text(str(location)))
        )
    return (
        _with_column_positions(records, header_candidates)
        if dialect.by_header
        else records
    )


def select_file_lines(text_df: DataFrame) -> DataFrame:
    """Select the raw bytes, file name and block offset of each line in a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").cast("binary").alias("content"),
    )


def with_record_ids(lines: DataFrame) -> DataFrame:
    """Add a unique ``record_id`` to scanned lines. IDs are consecutive within each block."""
    return lines.withColumn("record_id", monotonically_increasing_id())


def parse_and_store(
    records: DataFrame, store: Stager, dialect: CsvDialect = CLEANING_DIALECT
) -> tuple[DataFrame, DataFrame]:
    """Parse records, stage them with ``store``, and return (valid records, malformed records with line numbers)."""
    parsed = store(clear_valid_record_content(parse_records(records, dialect)))
    if "line_no" in records.columns:
        return parsed.filter(isnull("reason")), filter_malformed_records(parsed)

    block_offsets = checkpoint(_compute_block_offsets(parsed))
    headerless_files = block_offsets.filter("block = 0 AND starts_readable")
    if not headerless_files.isEmpty():
        # A first line is never data, but line numbers were unknown during parsing. Headerless files are rare.
        headers = (
            _first_records(records)
            .join(headerless_files, "file_name")
            .select("first_id", "content")
        )
        flagged = parsed.join(headers.toDF("record_id", "header"), "record_id", "left")
        reason = when(isnotnull("header"), "header").otherwise(col("reason"))
        flagged = flagged.withColumns(
            {"reason": reason, "content": coalesce("header", "content")}
        )
        parsed = store(checkpoint(flagged.drop("header")))

    malformed = parsed.filter(isnotnull("reason")).join(
        block_offsets, ["file_name", "block"]
    )
    numbered = malformed.withColumn(
        "line_no", col("record_id") - col("first_id") + col("before") + 1
    )
    is_header = col("line_no") == 1
    is_valid_header = is_header & (
        lit(dialect.by_header) | (col("content") == STANDARD_HEADER.encode(ENCODING))
    )
    labelled = numbered.withColumn(
        "reason", when(is_header, "header").otherwise(col("reason"))
    )
    return parsed.filter(isnull("reason")), filter_malformed_records(
        labelled.filter(~is_valid_header)
    )


def clear_valid_record_content(parsed: DataFrame) -> DataFrame:
    """Set ``content`` to null for valid records, so raw bytes are stored only for malformed ones."""
    return parsed.withColumn("content", when(isnotnull("reason"), col("content")))


def filter_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have a rejection ``reason``. The input must include ``line_no``."""
    return parsed.filter(isnotnull("reason")).select(*MALFORMED_RECORD_SCHEMA.names)


def _compute_block_offsets(stored: DataFrame) -> DataFrame:
    """Compute each file block's first record ID, line offset (``before``) and whether its first line is valid."""
    blocks = stored.groupBy("file_name", "block").agg(
        F.min("record_id").alias("first_id"),
        count("*").alias("size"),
        min_by(isnull("reason"), "record_id").alias("starts_readable"),
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    return blocks.withColumn("before", cumulative_lines - col("size"))


def _read_chunks(spark: SparkSession, location: str) -> DataFrame:
    """Read file blocks as (file_name, block, chunk, text) chunks of whole lines, preserving line separators."""

    def read_lines(line_sep: str) -> DataFrame:
        lines = select_file_lines(spark.read.text(location, lineSep=line_sep))
        return lines.withColumn(
            "text", concat(decode("content", ENCODING), lit(line_sep))
        )

    lines = read_lines("\n")
    if cr_files := _find_large_cr_delimited_files(spark, location):
        is_cr_delimited = col("file_name").isin(cr_files)
        lines = lines.filter(~is_cr_delimited).union(
            read_lines("\r").filter(is_cr_delimited)
        )
    numbered = with_record_ids(lines).withColumn(
        "chunk", expr(f"record_id DIV {LINES_PER_CHUNK}")
    )
    sorted_lines = sort_array(collect_list(struct("record_id", "text")))
    chunks = numbered.groupBy(_CHUNK).agg(
        array_join(sorted_lines["text"], "").alias("text")
    )
    return chunks.withColumn(
        "file_name", url_decode(replace("file_name", lit("+"), lit("%2B")))
    )


def _find_large_cr_delimited_files(spark: SparkSession, location: str) -> list[str]:
    """Find large files to split on CR by sampling their head and tail. The choice never affects their records."""

    def is_cr_delimited(path: str, length: int) -> bool:
        sample = storage.read_bytes(spark, path, 0, 2**16) + storage.read_bytes(
            spark, path, length - 1, 1
        )
        return b"\r" in sample and b"\n" not in sample

    large_files = (
        spark.read.format("binaryFile")
        .load(location)
        .filter(col("length") > LARGE_FILE_BYTES)
    )
    file_metadata = large_files.select(
        "_metadata.file_path", "path", "length"
    ).collect()
    return [
        name for name, path, length in file_metadata if is_cr_delimited(path, length)
    ]


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Determine whether each chunk starts (``starts_open``) and ends (``ends_open``) inside a quoted field.

    Each chunk is evaluated for both initial states, so the per-file windows shuffle only a few flags per chunk.
    """
    text = col("text")
    forward_window = Window.partitionBy("file_name").orderBy("block", "chunk")
    reverse_window = Window.partitionBy("file_name").orderBy(
        desc("block"), desc("chunk")
    )
    transitions = chunks.select(
        *_CHUNK,
        when(
            text.rlike(rf'\A{_WITHIN_QUOTES}"'),
            text.rlike(rf'\A{_WITHIN_QUOTES}"[,\r\n]'),
        ).alias("closes"),
        text.rlike(_ENDS_OPEN).alias("opens"),
        concat(lit('"'), text).rlike(_ENDS_OPEN).alias("stays_open"),
    )
    closes_later = last("closes", ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = transitions.withColumns(
        {
            name: col(name) & closes_later.eqNullSafe(True)
            for name in ("opens", "stays_open")
        }
    )

    # A chunk sets, preserves or toggles the state, so combine the last state set with the parity of later toggles.
    with_toggle_counts = transitions.withColumn(
        "flips", count_if(col("opens") & ~col("stays_open")).over(forward_window)
    )
    base_state = when(
        col("opens") == col("stays_open"), col("opens").cast("int") - col("flips")
    )
    last_base_state = coalesce(
        last(base_state, ignorenulls=True).over(forward_window), lit(0)
    )
    states = with_toggle_counts.select(
        *_CHUNK, ((last_base_state + col("flips")) % 2 == 1).alias("ends_open")
    )
    return states.withColumn(
        "starts_open", lag("ends_open", 1, False).over(forward_window)
    )


def _split_chunk() -> Column:
    """Split a chunk with resolved quote states into records. The first and last may be fragments."""

    def quote_if(state_column: str) -> Column:
        return when(col(state_column), '"').otherwise("")

    # Splitting on CR can leave the LF of the previous record's CRLF at the start of a chunk.
    has_split_crlf = (
        col("text").startswith("\n") & col("text").endswith("\r") & ~col("starts_open")
    )
    text = when(has_split_crlf, substr("text", lit(2))).otherwise(col("text"))
    # Pad fields that cross a chunk boundary with a temporary quote so the record pattern matches them.
    return regexp_extract_all(
        concat(quote_if("starts_open"), text, quote_if("ends_open")), lit(_RECORD)
    )


def _with_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Add quote states, segment count (``size``) and record offset (``before``) to materialized chunks."""
    states = checkpoint(_resolve_quote_states(chunks))
    size = F.size(_split_chunk()).alias("size")
    chunk_sizes = chunks.join(broadcast_if_small(states), _CHUNK).select(
        *states.columns, size
    )
    records_started = col("size") - col("starts_open").cast("int")
    cumulative_records = F.sum(records_started).over(
        Window.partitionBy("file_name").orderBy("block", "chunk")
    )
    return chunks.join(
        broadcast_if_small(
            checkpoint(
                chunk_sizes.withColumn("before", cumulative_records - col("size"))
            )
        ),
        _CHUNK,
    )


def _assemble_multiline_records(chunks: DataFrame) -> DataFrame:
    """Split chunks with offsets into numbered records. Only fragments of records that span chunks are shuffled."""

    def explode_segments(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(_split_chunk()).alias("position", "piece")
        ).selectExpr(
            "file_name",
            "before + position + 1 AS line_no",
            "piece",
            "block",
            "chunk",
            "int(starts_open AND position = 0) AS lent_first",
            "int(ends_open AND position = size - 1) AS lent_last",
        )

    complete_records = (
        explode_segments(chunks)
        .filter("lent_first + lent_last = 0")
        .select("file_name", "line_no", "piece")
    )
    fragments = explode_segments(chunks.filter("starts_open OR ends_open")).filter(
        "lent_first + lent_last > 0"
    )
    unpadded = expr(
        "substr(piece, 1 + lent_first, length(piece) - lent_first - lent_last)"
    ).alias("piece")
    sorted_fragments = sort_array(collect_list(struct("block", "chunk", unpadded)))
    reassembled = fragments.groupBy("file_name", "line_no").agg(
        array_join(sorted_fragments["piece"], "")
    )
    records = complete_records.union(reassembled).select(
        "file_name", "line_no", encode("piece", ENCODING).alias("content")
    )
    return with_record_ids(records)


def _first_records(records: DataFrame) -> DataFrame:
    """Return (file_name, content) for the first record of each file."""
    candidates = records.filter(
        "line_no = 1" if "line_no" in records.columns else "block = 0"
    )
    return candidates.groupBy("file_name").agg(
        min_by("content", "record_id").alias("content")
    )


def _with_column_positions(
    records: DataFrame, header_candidates: DataFrame
) -> DataFrame:
    """Add each file's column count (``width``) and the 1-based ``positions`` of the standard columns to its records.

    Headers are read from ``header_candidates``, any subset of the records that includes the first of each file.
    """
    header = regexp_replace(decode("content", ENCODING), _BYTE_ORDER_MARK, "")
    column_names = transform(
        split_raw_fields(header), lambda field: btrim(unquote(field), lit(WHITE_SPACE))
    )
    standard_columns = STANDARD_HEADER.split(",")
    positions = array(
        *(array_position("names", name).cast("int") for name in standard_columns)
    )
    headers = _first_records(header_candidates).withColumn("names", column_names)
    layouts = checkpoint(
        headers.select(
            "file_name", F.size("names").alias("width"), positions.alias("positions")
        )
    )

    for layout in (
        layouts.filter(array_contains("positions", 0)).orderBy("file_name").take(1)
    ):
        missing = ", ".join(
            name
            for name, position in zip(standard_columns, layout.positions)
            if not position
        )
        raise MissingColumnError(f"The header of {layout.file_name} lacks {missing}")
    return lookup_join(
        records, layouts, "file_name", spread_by="record_id", how="left", stored=True
    )
