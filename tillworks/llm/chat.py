"""Formats conversations for training by prefix-target expansion.

Each assistant turn becomes an example with all earlier turns as context and the loss computed on that reply only::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[TEXT]42[/ROLE][REPLY]It is 42.</s>

Control tokens inside a text are escaped by inserting a backslash after their first character. Tokens that already have
backslashes there get one more, so escaping is reversible and all other text is unchanged.

A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls last), then by role and text; duplicate
rows are separate turns. Rows with a null ``conv_id`` form one conversation. Text is never truncated. Other columns are
ignored, and an empty input produces no examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    isnull,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tillworks.llm.texts import or_empty, shuffle_partitions

START = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
REPLY_OPEN, REPLY_CLOSE = MARKERS["assistant"]

# Output size is quadratic in conversation length. Above this size, a conversation is split across tasks.
EXAMPLE_BYTES_PER_TASK = 16 * 2**20

_NAMES = "INST|SYS|REPLY|ROLE|TEXT"
_CONTROL = rf"</?s>|\[/?(?:{_NAMES})\]"
_REST_OF_CONTROL = rf"(?=\\*/?(?:s>|(?:{_NAMES})\]))"
_BEFORE_TURN = r"(?=\[(?:INST|SYS|REPLY|ROLE)\])"


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return regexp_replace(text, rf"([<\[]){_REST_OF_CONTROL}", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape` to restore the original text."""
    return regexp_replace(text, rf"([<\[])\\{_REST_OF_CONTROL}", "$1")


def training_examples(turns: DataFrame, train_end_marker: bool = False) -> DataFrame:
    """Build (conv_id, n_turns, is_whole, text, loss_start, loss_end) examples from (conv_id, turn, role, text) rows.

    The loss mask covers the zero-based code point range [``loss_start``, ``loss_end``). ``is_whole`` marks the example
    containing the full conversation. If the last turn is not a reply, this is an extra example with a null mask, so
    no turn is lost. That example must fit in a single row, which limits a conversation to 2 GB.
    """
    role = or_empty("role").alias("role")
    text = or_empty("text").alias("text")
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))
    conversations_df = turns.groupBy("conv_id").agg(
        transform(sorted_turns, _render_turn).alias("turns"),
        count_if(role == "assistant").alias("replies"),
        F.sum(octet_length(text) + len(REPLY_OPEN + REPLY_CLOSE)).alias("bytes"),
    )

    last_turn = col("turns")[col("n_turns") - 1]
    is_reply = last_turn.startswith(REPLY_OPEN)
    is_whole = col("n_turns") == size("turns")
    prefix_df = _distribute_turn_ranges(conversations_df).withColumn(
        "n_turns", explode(sequence("first", "last"))
    )
    examples_df = prefix_df.filter(is_reply | is_whole).select(
        "conv_id",
        "n_turns",
        is_whole.alias("is_whole"),
        concat_ws("", lit(START), F.slice("turns", 1, col("n_turns"))).alias("text"),
        when(is_reply, length(last_turn) - len(REPLY_OPEN)).alias("reply_chars"),
    )
    masked_df = examples_df.withColumn(
        "loss_start", length("text") - col("reply_chars")
    )
    mask_length = col("reply_chars") - (0 if train_end_marker else len(REPLY_CLOSE))
    return masked_df.withColumn("loss_end", col("loss_start") + mask_length).drop(
        "reply_chars"
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text back into an array of (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        fields = split(turn, _CONTROL)
        cases = (
            when(turn.startswith(start_marker), role)
            for role, (start_marker, _) in MARKERS.items()
        )
        role = coalesce(*cases, unescape(fields[1]))
        return struct(
            role.alias("role"), unescape(element_at(fields, -2)).alias("text")
        )

    return transform(
        F.filter(split(text, _BEFORE_TURN), lambda part: part != START), parse_turn
    )


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask, or null if it has no mask."""
    return unescape(
        substring("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )


def _render_turn(turn: Column) -> Column:
    role, text = turn["role"], escape(turn["text"])
    cases = (
        when(role == name, concat(lit(start), text, lit(end)))
        for name, (start, end) in MARKERS.items()
    )
    return coalesce(
        *cases, concat(lit("[ROLE]"), escape(role), lit("[TEXT]"), text, lit("[/ROLE]"))
    )


def _distribute_turn_ranges(df: DataFrame) -> DataFrame:
    """Split conversations into (conv_id, turns, first, last) ranges to expand, repartitioning only the long ones."""
    num_turns = size("turns")
    num_tasks = least(
        ceil(col("bytes") / EXAMPLE_BYTES_PER_TASK * col("replies")), "replies"
    )
    step = ceil(num_turns / num_tasks).cast("int")
    short_df = df.filter(num_tasks <= 1).select(
        "conv_id", "turns", lit(1).alias("first"), num_turns.alias("last")
    )
    long_df = df.filter(num_tasks > 1).withColumn(
        "first", explode(sequence(lit(1), num_turns, step))
    )
    ranges_df = long_df.select(
        "conv_id",
        "turns",
        "first",
        least(col("first") + step - 1, num_turns).alias("last"),
    )
    return short_df.union(
        ranges_df.repartition(shuffle_partitions(df.sparkSession), "conv_id", "first")
    )
