"""Arithmetic for columns that may contain null, NaN or infinite values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


# Spark orders NaN above infinity, so the upper bound in these three predicates excludes both.
# Plain comparisons allow predicate pushdown to Parquet.
def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite values, false for NaN and infinite values, and null for null."""
    return (as_column(value) > -math.inf) & (as_column(value) < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than zero."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def is_non_negative(value: ColumnOrName) -> Column:
    """Check whether the value is finite and greater than or equal to zero."""
    return (as_column(value) >= 0) & (as_column(value) < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null, since JSON and SQL tables cannot store them."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def floor_to_multiple(value: ColumnOrName, step: int | Column) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def floor_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Floor-divide by a positive integer without casting to double."""
    truncated_quotient = call_function("div", as_column(value), lit(divisor))
    return truncated_quotient - (as_column(value) % divisor < 0).cast("int")


def ceil_div(value: ColumnOrName, divisor: int | Column) -> Column:
    """Divide integers, rounding up."""
    return -floor_div(-as_column(value), divisor)


def percent_change(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the percent change from ``before`` to ``after``, or null if ``before`` is zero."""
    return 100 * (try_divide(after, before) - 1)
