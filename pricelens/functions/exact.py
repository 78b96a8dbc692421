"""Exact integer arithmetic for comparisons that are sensitive to floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LIMB_BASE = 10**18


def cents(price: Column) -> Column:
    """Convert a decimal price to integer cents."""
    return (price * 100).cast("bigint")


def wide(number: Column) -> Column:
    """Widen an integer to a 38-digit decimal so that products of counts and cents can't overflow."""
    return number.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def mean_price(total: Column, count: Column) -> Column:
    """Compute the mean of ``count`` prices from their decimal sum ``total``, rounding only once."""
    return (total * 100).cast("double") / (count * 100)


def ratio_order(numerator: Column, denominator: Column) -> Column:
    """Build a sort key that orders integer ratios exactly.

    The key holds the integer part and 36 decimal places, enough to distinguish any two ratios with
    positive denominators up to 10^18. Equal ratios get equal keys.
    """
    remainder = wide(numerator) % denominator
    next_remainder = remainder * _LIMB_BASE % denominator
    return F.struct(
        integer_divide(wide(numerator), denominator).alias("whole"),
        integer_divide(remainder * _LIMB_BASE, denominator).alias("first_decimals"),
        integer_divide(next_remainder * _LIMB_BASE, denominator).alias("next_decimals"),
    )
