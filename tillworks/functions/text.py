"""Cleaning functions for manually entered text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    initcap,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_TITLE_CASED_ASCII = r"\A(?:[A-Z][a-z]*+(?![A-Z])|[ -@])*+\z"
_AFTER_NON_LETTER = r"(?<=\P{L})"


def sql_text(text: str) -> str:
    """Render a string as a SQL constant. Hex encoding avoids escaping, regardless of parser settings."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def strip_column(col_name: str, null_markers: Sequence[str] = ()) -> Column:
    """Trim Unicode whitespace from a string column, returning null if the result is empty or a null marker.

    Trimming against a character set costs several times the scan itself, so a fast path skips values that begin
    and end with a visible ASCII byte, which covers nearly all of them.
    """
    text = "`" + col_name.replace("`", "``") + "`"
    last_byte = f"substring(CAST({text} AS BINARY), -1, 1)"
    is_clean = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    trimmed = f"btrim({text}, '{WHITE_SPACE}')"
    null_literals = ", ".join(map(sql_text, ["", *null_markers]))
    if null_markers:
        is_clean += f" AND {text} NOT IN ({null_literals})"
    case_expr = f"CASE WHEN {is_clean} THEN {text} WHEN {trimmed} NOT IN ({null_literals}) THEN {trimmed} END"
    # Repeat the expression so subexpression elimination evaluates it once, in its own generated method. Inlined for
    # a dozen columns, it exceeds the JVM's JIT method size limit and the stage runs seven times slower.
    return expr(f"coalesce({case_expr}, {case_expr})")


def isolate_codegen(column: Column) -> Column:
    """Repeat an expression, as in :func:`strip_column`, so stages with many such columns can still be JIT-compiled."""
    return coalesce(column, column)


def strip_text(df: DataFrame) -> DataFrame:
    """Trim every string column, converting blank values to null."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: strip_column(name) for name in string_cols})


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, so NORTH-EAST becomes North-East."""
    words = transform(split(text, _AFTER_NON_LETTER), lambda word: initcap(word))
    return when(text.rlike(_TITLE_CASED_ASCII), text).otherwise(array_join(words, ""))
