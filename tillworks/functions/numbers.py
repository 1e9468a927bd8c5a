"""Arithmetic helpers for reports. Division by zero always returns null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    rint,
    signum,
    struct,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

# Above roughly this magnitude, a double has no fractional precision left to round.
_EXACT_DOUBLE_LIMIT = 1e15
# Tolerance: twenty times the maximum relative error of a double-precision quotient.
_DIVISION_ERROR = 1e-14


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``."""
    return ratio(part, total) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``, dividing by its signed rather than absolute value."""
    return percent(current - previous, previous)


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, *, half_even: bool = False
) -> Column:
    """Return the exact quotient of two decimals or integers, rounded to ``scale`` decimal places, as a double.

    Ties round away from zero (HALF_UP), or to even (HALF_EVEN) if ``half_even`` is set. Floating-point division
    handles nearly every case. When its result is within rounding error of a tie, an exact multiplication determines
    the rounding direction.
    """
    factor = 10**scale
    quotient = ratio(numerator, denominator)
    scaled = F.abs(quotient) * factor
    is_safe = F.abs(scaled - rint(scaled)) + scaled * _DIVISION_ERROR < 0.5

    floor = F.floor(scaled)
    doubled = F.abs(numerator) * (2 * factor)
    midpoint = (floor * 2 + 1) * F.abs(denominator)
    round_up = doubled >= midpoint
    if half_even:
        round_up = when(floor % 2 == 0, doubled > midpoint).otherwise(round_up)

    rounded = when(is_safe | (scaled >= _EXACT_DOUBLE_LIMIT), rint(scaled)).otherwise(
        floor + round_up.cast("int")
    )
    # Adding 0.0 normalizes -0.0 to 0.0.
    return rounded * signum(quotient) / factor + 0.0


def rounded_percent(
    part: Column, total: Column, scale: int = 2, *, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with :func:`rounded_ratio`."""
    return rounded_ratio(part * 100, total, scale, half_even=half_even)


def ratio_difference(
    first: tuple[Column, Column], second: tuple[Column, Column], scale: int
) -> Column:
    """Return a decimal that matches the exact difference of two ratios in sign and when rounded to ``scale`` places.

    Each ratio is a (numerator, denominator) pair with up to four decimal places. The difference is computed in half
    units of the last place, so the remainders only need to be compared to find which is larger.
    """
    half_unit_factor = 2 * 10**scale

    def divide_with_remainder(numerator: Column, denominator: Column) -> Column:
        num, den = (
            _to_integer_decimal(value.cast("decimal(32,4)") * 10**4)
            for value in (numerator, denominator)
        )
        num = when(den < 0, -num).otherwise(num) * half_unit_factor
        den = when(den != 0, F.abs(den))
        remainder = pmod(num, den)
        return struct(
            ((num - remainder) / den).alias("halves"),
            remainder.alias("rest"),
            den.alias("of"),
        )

    def subtract_quotients(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        remainder_cmp = _sign_of_cross_product(
            left["rest"], right["of"], right["rest"], left["of"]
        )
        return (2 * (left["halves"] - right["halves"]) + remainder_cmp) / (
            2 * half_unit_factor
        )

    # Wrap the quotients in an array so each is evaluated once, however often it is referenced.
    return transform(
        array(array(divide_with_remainder(*first), divide_with_remainder(*second))),
        subtract_quotients,
    )[0]


def _to_integer_decimal(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def _sign_of_cross_product(*factors: Column) -> Column:
    """Return the sign of a * b - c * d for integers of up to 36 digits, whose products would overflow a decimal."""
    base = lit(10**18).cast("decimal(19,0)")
    (a1, a0), (b1, b0), (c1, c0), (d1, d0) = (
        (_to_integer_decimal((x - x % base) / base), x % base) for x in factors
    )
    acc = a1 * b1 - c1 * d1
    for term in (a1 * b0 + a0 * b1 - c1 * d0 - c0 * d1, a0 * b0 - c0 * d0):
        # Clamp to avoid overflow. Beyond this bound, lower-order terms cannot change the sign.
        acc = greatest(least(acc, 4 * base), -4 * base) * base + term
    return signum(acc).cast("int")


def round_for_comparison(mean: Column) -> Column:
    """Round a mean to nine decimal places so comparisons do not depend on summation order."""
    return F.round(mean, 9)


def magnitude_band(value: Column, resolution: int) -> Column:
    """Return a log-scale bucket ID, non-decreasing in ``value``. Relative bucket width is about 1/``resolution``.

    Bucketing needs no data scan, and all 38-digit numbers fit in 176 * ``resolution`` buckets.
    """
    double_value = value.cast("double")
    return F.floor(signum(double_value) * log1p(F.abs(double_value)) * resolution)


def decimals_to_doubles(report_df: DataFrame) -> DataFrame:
    """Cast the decimal columns of a final report to double for display."""
    decimal_cols = [
        field.name
        for field in report_df.schema
        if isinstance(field.dataType, DecimalType)
    ]
    return report_df.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )
