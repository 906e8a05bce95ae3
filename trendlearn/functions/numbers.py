"""Column expressions for percentages and two-decimal rounding that matches ``printf("%.2f")``.

``round``, ``bround`` and ``format_string`` all use a double's shortest decimal representation, so
they round 2.675 (really 2.67499...) up to 2.68. These expressions use the exact binary value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, doubles are more than 0.01 apart, so rounding has no effect.
_ROUNDING_PRECISION_LIMIT = 2.0**46


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator * 100`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator) * 100


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``percent`` rounded to two decimal places."""
    return round_to_hundredths(percent(numerator, denominator))


def round_to_hundredths(value: Column) -> Column:
    """Round the exact binary value of a double to two decimal places, with ties to even."""
    is_roundable = F.abs(value) < _ROUNDING_PRECISION_LIMIT
    return F.when(is_roundable, _round_to_hundredths(value) / 100).otherwise(value)


def two_decimals(value: Column) -> Column:
    """Format a double below 1e27 with two decimal places and no thousands separators."""
    magnitude = F.abs(value)
    # A direct cast to decimal keeps at most 17 digits; splitting into two bigints keeps them all.
    high = (magnitude / 2**32).cast("bigint").cast("decimal(19,0)")
    low = (magnitude % 2**32).cast("bigint")
    fraction = _round_to_hundredths(magnitude % 1).cast("decimal(3,0)") / 100
    digits = (high * 2**32 + low + fraction).cast("decimal(30,2)").cast("string")
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def _round_to_hundredths(value: Column) -> Column:
    """Round the exact product ``value * 100`` to the nearest integer, with ties to even."""
    product = value * 100
    # 100 = 64 + 32 + 4 and each step is exact, so this recovers the product's rounding error.
    error = value * 64 - product + value * 32 + value * 4
    correction = F.when(
        (F.abs(product % 1) == 0.5) & (error != 0), F.signum(error) / 2
    ).otherwise(0)
    return F.rint(product + correction)
