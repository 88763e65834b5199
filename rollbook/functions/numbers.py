"""Exact arithmetic for means and rates.

Spark's ``avg`` uses doubles or rounds twice, and either can change the last decimal place: 23
passes out of 160 must give 14.38, not 14.37. Values are therefore summed as integer hundredths and
divided once using integer division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return or_zero(F.sum(value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def to_hundredths(column: str) -> Column:
    """Convert a decimal column with scale 2 to integer hundredths."""
    return (col(column) * 100).cast("bigint")


def from_hundredths(amount: Column, digits: int) -> Column:
    """Convert integer hundredths to ``decimal(digits, 2)``."""
    return (amount.cast("decimal(20,0)") * expr("0.01")).cast(f"decimal({digits},2)")


def rounded_mean(total_hundredths: Column, count: Column, digits: int = 5) -> Column:
    """Return the mean rounded once to two decimals, half away from zero; null if `count` is 0."""
    rounding_offset = when(total_hundredths < 0, -count).otherwise(count)
    mean = when(
        count > 0, integer_divide(total_hundredths * 2 + rounding_offset, count * 2)
    )
    return from_hundredths(mean, digits)


def rounded_percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded like `rounded_mean`."""
    return rounded_mean(numerator * 100 * 100, denominator)
