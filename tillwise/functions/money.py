"""Expressions for monetary amounts stored as exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def safe_divide(amount: Column, divisor: Column) -> Column:
    """Divide as doubles without rounding, returning null if the divisor is 0."""
    return try_divide(amount.cast("double"), divisor.cast("double"))


def mean(amount: Column | str) -> Column:
    """Average the amounts in a group, using an exact sum so partitioning cannot affect the result."""
    return safe_divide(F.sum(amount), count(amount))


def ticket(revenue: Column | str, order_count: Column | str) -> Column:
    """Return the average order value, rounded half away from zero to cents, or null if no orders."""
    return F.round(try_divide(revenue, order_count), 2).cast("decimal(18,2)")
