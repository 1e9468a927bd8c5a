"""Tests that compare column expressions with their plain Python equivalents."""

import math
import random
import sys
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from tests.support import make_change_row, make_df, values
from tillworks.functions.dates import utc_date, utc_hour
from tillworks.functions.numbers import magnitude_band, rounded_ratio
from tillworks.functions.text import WHITE_SPACE, sql_text, strip_column, title_case


def evaluate_expression(spark, expression, inputs, schema):
    df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(inputs)], f"id int, {schema}"
    )
    return values(df.withColumn("result", expression), "result")


def test_whitespace_matches_python_except_separator_control_characters():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_strip_column_matches_python(spark):
    rng = random.Random(1)
    alphabet = WHITE_SPACE + "!~a9\x7f\x00éà\u200b\U0001f600" * 3
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3000)]
    actual = evaluate_expression(
        spark,
        strip_column("odd `name`"),
        [(text,) for text in [None, *texts]],
        "`odd ``name``` string",
    )
    assert actual == [None, *(text.strip(WHITE_SPACE) or None for text in texts)]


def test_null_markers_must_match_entire_stripped_value(spark):
    texts = [("NA",), ("\tNA ",), ("na",), ("NAB",), ("it's",)]
    assert evaluate_expression(
        spark, strip_column("text", ["NA", "it's"]), texts, "text string"
    ) == [None, None, "na", "NAB", None]


def test_sql_text_round_trips_special_characters(spark):
    text = "it's \\n ${x} é"
    assert spark.range(1).select(expr(sql_text(text))).first()[0] == text


def test_title_case_matches_python_and_is_idempotent(spark):
    rng = random.Random(2)
    texts = [
        ("".join(rng.choices("aAzZéÉøØ -'3&_\t", k=rng.randrange(7))),)
        for _ in range(3000)
    ]
    title_cased = title_case(col("text"))
    expected = [text.title() for (text,) in texts]
    assert evaluate_expression(spark, title_cased, texts, "text string") == expected
    assert (
        evaluate_expression(spark, title_case(title_cased), texts, "text string")
        == expected
    )


@pytest.mark.parametrize("half_even", [False, True])
@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounded_ratio_is_exact_at_and_near_ties(spark, places, half_even):
    rng = random.Random(3)
    scale_factor = 10**places
    decimal_step = Decimal("0.0001")
    pairs = []
    for _ in range(1500):
        multiplier = rng.randrange(1, 10 ** rng.randrange(1, 15))
        base_numerator = (
            2 * rng.randrange(10 ** rng.randrange(1, 7)) + rng.choice([1, 1, 0])
        ) * multiplier
        numerator = (base_numerator + rng.choice([-1, 0, 0, 1])) * rng.choice([-1, 1])
        pairs.append(
            (
                numerator * decimal_step,
                2 * scale_factor * multiplier * rng.choice([-1, 1]) * decimal_step,
            )
        )

    def compute_expected(numerator, denominator):
        exact = Fraction(numerator) / Fraction(denominator) * scale_factor
        return (
            round(exact)
            if half_even
            else math.copysign(math.floor(abs(exact) + Fraction(1, 2)), exact)
        ) / scale_factor

    expression = rounded_ratio(col("n"), col("d"), places, half_even=half_even)
    assert evaluate_expression(
        spark, expression, pairs, "n decimal(28,4), d decimal(28,4)"
    ) == [compute_expected(*p) for p in pairs]


def test_rounded_ratio_handles_edge_cases(spark):
    texts = [
        ("1", "0"),
        (None, "1"),
        ("1", None),
        ("-0.0001", "1000"),
        ("1e20", "0.0001"),
    ]
    pairs = [tuple(text and Decimal(text) for text in pair) for pair in texts]
    actual = evaluate_expression(
        spark,
        rounded_ratio(col("n"), col("d"), 2),
        pairs,
        "n decimal(28,4), d decimal(28,4)",
    )
    assert actual == [None, None, None, 0.0, pytest.approx(1e24)]
    assert math.copysign(1, actual[3]) == 1


def test_magnitude_band_is_non_decreasing(spark):
    numbers = sorted(
        sign * Decimal(base) ** 7 / 10_000 for base in range(400) for sign in (-1, 1)
    )
    bands = evaluate_expression(
        spark, magnitude_band(col("n"), 16), [(n,) for n in numbers], "n decimal(28,4)"
    )
    assert bands == sorted(bands)


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    feed_df = make_df(
        spark,
        [make_change_row(1, 1, received="2025-01-31T23:59:59.999")],
        "order_line_feed",
    )
    assert tuple(
        feed_df.select(utc_date("received_at"), utc_hour("received_at")).first()
    ) == (date(2025, 1, 31), 23)
