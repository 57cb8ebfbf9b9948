"""Monthly demand and its moving-average baseline forecast.

A series is the ``(*keys, sale_month, units)`` rows of one key; all series are processed together.
Order lines are aggregated by month before any window function, so a window partition holds at most
one row per month regardless of sales volume.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    raise_error,
    sequence,
    try_divide,
    when,
)

from tillwise.defaults import BASELINE_WINDOW, TEST_MONTHS, TEST_START
from tillwise.functions import dates
from tillwise.functions.dates import month_no


class ShortHistoryError(ValueError):
    """A product that was asked for by name has too few months of sales to be forecast."""


def monthly_demand(
    lines: DataFrame, keys: Sequence[str], before: date | None = None
) -> DataFrame:
    """Sum units per key and month with sales, optionally only those sold ``before`` a date."""
    if before:
        lines = lines.where(dates.before("placed_at", before))
    return lines.groupBy(*keys, "sale_month").agg(F.sum("quantity").alias("units"))


def fill_missing_months(
    series: DataFrame, keys: Sequence[str], through: date | None = None
) -> DataFrame:
    """Zero-fill the gaps in each series, and extend it with zeros up to month ``through``."""
    next_month = lead("sale_month").over(chronological_window(keys))
    gap_end = coalesce(add_months(next_month, -1), greatest(lit(through), "sale_month"))
    exploded = series.withColumn(
        "gap", month_no(gap_end) - month_no("sale_month")
    ).select(
        *keys, "sale_month", "units", explode(sequence(lit(0), "gap")).alias("offset")
    )
    return exploded.select(
        *keys,
        add_months("sale_month", "offset").alias("sale_month"),
        when(col("offset") == 0, col("units")).otherwise(0).alias("units"),
    )


def train_test_split(series: DataFrame, test_start: date = TEST_START) -> DataFrame:
    """Label months as train or test by date, so that no future sales leak into training."""
    phase = when(col("sale_month") < test_start, "train").otherwise("test")
    return series.withColumn("phase", phase)


def moving_average(
    filled_series: DataFrame, keys: Sequence[str], window: int = BASELINE_WINDOW
) -> DataFrame:
    """Add the mean of the preceding ``window`` months, or null if there are fewer."""
    trailing_window = chronological_window(keys).rowsBetween(-window, -1)
    mean = when(
        count("*").over(trailing_window) == window,
        F.sum("units").over(trailing_window) / window,
    )
    return filled_series.withColumn("moving_average", mean)


def rolling_forecast(
    series: DataFrame,
    keys: Sequence[str],
    months: Sequence[date] = TEST_MONTHS,
    window: int = BASELINE_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Forecast each of ``months`` as the mean of the series' last ``window`` months before it.

    Later months use actuals, never earlier forecasts, and a series that has ended is forecast from
    its last months. Insufficient history gives null, or an error if ``strict``. The series need not
    be zero-filled. ``window_units`` is the forecast times the window, for exact error arithmetic.
    """
    if window < 1 or not months:
        raise ValueError(
            "a forecast needs at least one month, and a window of at least one month"
        )
    series_window = Window.partitionBy(*keys)
    targets = series.select(
        *keys,
        "units",
        month_no("sale_month").alias("month"),
        F.min(month_no("sale_month")).over(series_window).alias("first_month"),
        F.max(month_no("sale_month")).over(series_window).alias("last_month"),
    ).withColumn("sale_month", dates.explode_months(months))

    def units_where(condition: Column) -> Column:
        return when(condition, col("units")).otherwise(0)

    window_end = least(month_no("sale_month") - 1, "last_month")
    window_start = window_end - (window - 1)
    units_in_window = units_where(col("month").between(window_start, window_end))
    on_short_history = lit(None)
    if strict:
        error_message = lit(f"has fewer than {window} months of history before")
        on_short_history = raise_error(
            concat_ws(" ", *keys, error_message, "sale_month")
        )
    valid_units = when(window_start >= col("first_month"), units_in_window).otherwise(
        on_short_history
    )
    return targets.groupBy(*keys, "sale_month").agg(
        F.sum(valid_units).alias("window_units"),
        (F.sum(valid_units) / window).alias("forecast"),
        F.sum(units_where(col("month") == month_no("sale_month"))).alias("actual"),
    )


def add_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Add the absolute error of every month that has a forecast."""
    return forecast.withColumn("abs_error", F.abs(col("forecast") - col("actual")))


def forecast_mae(errors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean absolute error of each series' unrounded forecasts."""
    return errors.groupBy(*keys).agg(avg("abs_error").alias("mae"))


def compute_forecast_totals(
    forecast: DataFrame, keys: Sequence[str], window: int = BASELINE_WINDOW
) -> DataFrame:
    """Sum forecast units (rounded half to even) and actuals over the months with a forecast."""
    return forecast.groupBy(*keys).agg(
        _rounded_mean_units(F.sum("window_units"), window).alias("forecast_total"),
        F.sum(_scored_actual()).alias("actual_total"),
    )


def build_forecast_report(
    series: DataFrame,
    keys: Sequence[str],
    months: Sequence[date] = TEST_MONTHS,
    window: int = BASELINE_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Return each month's forecast, actual and error, along with its series' MAE and totals."""
    series_window = Window.partitionBy(*keys)
    return add_forecast_errors(
        rolling_forecast(series, keys, months, window, strict)
    ).select(
        *keys,
        "sale_month",
        "forecast",
        "actual",
        "abs_error",
        avg("abs_error").over(series_window).alias("mae"),
        _rounded_mean_units(F.sum("window_units").over(series_window), window).alias(
            "forecast_total"
        ),
        F.sum(_scored_actual()).over(series_window).alias("actual_total"),
    )


def require_forecasts(report: DataFrame, name: str) -> None:
    """Raise :class:`ShortHistoryError` if the report for ``name`` is empty or lacks a forecast."""
    if not report.agg(expr("every(forecast IS NOT NULL)")).first()[0]:
        raise ShortHistoryError(f"{name!r} has too few months of sales to be forecast")


def forecast_bias(
    forecast: DataFrame, keys: Sequence[str], window: int = BASELINE_WINDOW
) -> DataFrame:
    """Measure whether, and by how much, a :func:`rolling_forecast` systematically under-forecasts.

    Errors are summed as integers, so errors that cancel out give exactly 0.
    """
    scaled_error = col("window_units") - col("actual") * window
    scaled_actual_total = F.sum("actual") * window
    return (
        forecast.where("window_units IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("months_scored"),
            (F.sum(scaled_error) / (count("*") * window)).alias("mean_error"),
            count_if(scaled_error < 0).cast("int").alias("months_under"),
            (F.sum(-scaled_error) / window).alias("shortfall"),
            try_divide(F.sum(-scaled_error) * 100, scaled_actual_total).alias(
                "shortfall_percent"
            ),
            try_divide(F.sum(F.abs(scaled_error)), scaled_actual_total).alias(
                "relative_mae"
            ),
        )
    )


def chronological_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("sale_month")


def _rounded_mean_units(window_units: Column, window: int) -> Column:
    return bround(window_units / window).cast("long")


def _scored_actual() -> Column:
    return when(col("forecast").isNotNull(), col("actual"))
