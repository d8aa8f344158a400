"""Exact decimal arithmetic on prices and quantities, so results are independent of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    floor,
    length,
    lit,
    rint,
    rpad,
    substring,
    when,
)
from pyspark.sql.types import DecimalType

from tickbars.functions.columns import ColumnOrName, as_column, trunc_div
from tickbars.schemas import AMOUNT, TOTAL

UNITS_PER_WHOLE = 10**AMOUNT.scale
UNIT = Decimal(1).scaleb(-AMOUNT.scale)
AMOUNT_LIMIT = 10 ** (AMOUNT.precision - AMOUNT.scale)


def to_amount(value: ColumnOrName) -> Column:
    """Cast to ``AMOUNT``, rounding half up. Return null if the value is not finite or overflows."""
    return as_column(value).try_cast(AMOUNT)


def total(value: ColumnOrName) -> Column:
    """Compute an exact aggregate sum, using a decimal type wide enough to avoid overflow."""
    return F.sum(as_column(value).cast(TOTAL))


def with_precision_headroom(value: ColumnOrName) -> Column:
    """Reduce a sum's precision before adding or multiplying it; at precision 38 Spark would reduce the scale."""
    return as_column(value).cast(DecimalType(33, AMOUNT.scale))


def exact_add(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two sums without losing scale, treating null (a sum over no rows) as 0."""
    return coalesce(with_precision_headroom(left), lit(0)) + coalesce(
        with_precision_headroom(right), lit(0)
    )


def to_units(value: ColumnOrName) -> Column:
    """Convert an amount, or the difference of two amounts, to its unscaled integer value."""
    return (as_column(value) * UNITS_PER_WHOLE).cast(
        DecimalType(AMOUNT.precision + 1, 0)
    )


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two amounts as a double, dividing unscaled integers so equal fractions compare equal."""
    return to_units(numerator).cast("double") / to_units(denominator).cast("double")


def is_multiple(value: ColumnOrName, step: ColumnOrName) -> Column:
    """Check whether an amount is a multiple of a positive ``step``. Decimal modulo is slow, so it is the fallback."""
    int_remainder = to_units(value).try_cast("bigint") % to_units(step).try_cast(
        "bigint"
    )
    return coalesce(int_remainder == 0, as_column(value) % as_column(step) == 0)


def exact_quotient(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of positive sums, using doubles unless the ratio is close to an integer."""
    estimate = dividend.cast("double") / divisor.cast("double")
    is_safe_to_floor = F.abs(estimate - rint(estimate)) > estimate * 1e-12
    return when(is_safe_to_floor, floor(estimate)).otherwise(
        trunc_div(dividend, divisor)
    )


def exact_mean(value_sum: ColumnOrName, count: ColumnOrName) -> Column:
    """Return ``value_sum / count`` as an amount, rounded once, half away from zero."""
    value_sum = with_precision_headroom(value_sum)
    count = as_column(count)
    biased_sum = F.abs(value_sum) + count * lit(UNIT / 2)
    abs_mean = (biased_sum - biased_sum % (count * lit(UNIT))) / count
    return when(value_sum < 0, -abs_mean).otherwise(abs_mean).cast(AMOUNT)


def truncate_to_significant_digits(value: ColumnOrName, digits: int) -> Column:
    """Truncate a positive amount to the given number of significant digits."""
    units_str = to_units(value).cast("string")
    truncated = rpad(substring(units_str, 1, digits), length(units_str), "0")
    return (truncated.cast(DecimalType(AMOUNT.precision, 0)) * lit(UNIT)).cast(AMOUNT)


def exceeds_relative_difference(
    value: ColumnOrName, reference: ColumnOrName, threshold: Decimal
) -> Column:
    """Check whether the relative difference from ``reference`` exceeds ``threshold``, using exact arithmetic."""
    value = as_column(value)
    reference = as_column(reference)
    return F.abs(value - reference) > reference * lit(threshold)
