"""Small expression helpers shared by the other modules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    expr,
    lit,
    pmod,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all the named columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def trunc_div(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of integers or decimals, truncated towards zero."""
    return call_function("div", dividend, divisor)


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Return the exact integer quotient, rounded towards negative infinity."""
    value = as_column(value)
    return trunc_div(value - pmod(value, lit(divisor)), lit(divisor))


def labels_where(**conditions: Column) -> Column:
    """Return an array of the labels whose condition is true."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
