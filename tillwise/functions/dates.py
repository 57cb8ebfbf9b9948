"""Date and time helpers for timezone-naive timestamps, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, trunc, weekday

# Portuguese weekday names, Monday first.
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


def truncate_to_day(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(truncate_to_day(timestamp_col), "month")


def month_no(month: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two gives the months between them."""
    return F.year(month) * 12 + F.month(month) - 1


def weekday_no(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekday_name(day: Column | str) -> Column:
    return lit(list(WEEKDAY_NAMES))[weekday(day)]


def before(timestamp_col: str, cutoff_date: date) -> Column:
    """Check that a timestamp is before a date, in a form that allows Parquet predicate pushdown."""
    return col(timestamp_col) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def explode_months(months: Sequence[date]) -> Column:
    """Explode each row into one row per month in a short list of months."""
    return explode(lit(list(months)))


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month ``num_months`` months later."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_index + 1, 1)


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, preserving sort order."""
    return expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def from_microseconds(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_microseconds`."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * {micros_col}"
    )
