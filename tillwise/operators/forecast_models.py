"""Forecast models that extend the moving-average baseline: window tuning, seasonality and trend.

Each takes per-product :func:`~tillwise.operators.demand.monthly_demand`, including test months,
and never leaks a month's sales into its own forecast.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    inline,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tillwise.defaults import BASELINE_WINDOW, TEST_MONTHS, TEST_START
from tillwise.functions.dates import add_months, explode_months, month_no
from tillwise.operators.demand import fill_missing_months, chronological_window
from tillwise.sources.scratch import materialize

# Smaller magnitudes are treated as floating-point error and reported as 0.
EPSILON = 1e-9

_PRODUCT_KEYS = ["product_id"]


def backtest_windows(
    demand: DataFrame,
    windows: Sequence[int] = (1, 3, 6, 12),
    test_start: date = TEST_START,
) -> DataFrame:
    """Compute each moving-average window's MAE on a product's training months and flag the best.

    All windows are scored on the same months: those that the longest window can forecast.
    """
    training = demand.where(col("sale_month") < test_start)
    filled = fill_missing_months(
        training, _PRODUCT_KEYS, through=add_months(test_start, -1)
    )
    product_window = chronological_window(_PRODUCT_KEYS)
    # Errors are integers in units of 1/scale, so that equal errors compare as equal.
    scale = math.lcm(*windows)

    def scaled_error(window: int) -> Column:
        trailing_sum = F.sum("units").over(product_window.rowsBetween(-window, -1))
        return F.abs(trailing_sum * (scale // window) - col("units") * scale).alias(
            f"error_{window}"
        )

    def build_result_struct(window: int) -> Column:
        error = F.sum(f"error_{window}").alias("error")
        return struct(error, lit(window).alias("window_months"))

    position = row_number().over(product_window).alias("position")
    return (
        filled.select("product_id", position, *map(scaled_error, windows))
        .where(col("position") > max(windows))
        .groupBy("product_id")
        .agg(
            count("*").cast("int").alias("months_scored"),
            array(*map(build_result_struct, windows)).alias("outcomes"),
        )
        .select("*", inline("outcomes"))
        .select(
            "product_id",
            "window_months",
            "months_scored",
            (col("error") / (col("months_scored") * scale)).alias("mae"),
            (col("window_months") == array_min("outcomes")["window_months"]).alias(
                "is_best"
            ),
        )
    )


def compute_calendar_baseline(
    demand: DataFrame,
    keys: Sequence[str],
    months: Sequence[date] = TEST_MONTHS,
    window: int = BASELINE_WINDOW,
) -> DataFrame:
    """Return the trailing ``window`` calendar-month mean and the actual per series and month."""
    lag = month_no("target") - month_no("sale_month")
    return (
        demand.withColumn("target", explode_months(months))
        .groupBy(*keys, "target")
        .agg(
            F.min("sale_month").alias("first_month"),
            (_sum_units_where(lag.between(1, window)) / window).alias("baseline"),
            _sum_units_where(lag == 0).alias("actual"),
        )
        .withColumnRenamed("target", "sale_month")
    )


def seasonal_forecast(
    demand: DataFrame,
    months: Sequence[date] = TEST_MONTHS,
    window: int = BASELINE_WINDOW,
    season_years: int = 6,
) -> DataFrame:
    """Scale the baseline by the category's historical ratio of that month to the preceding ones.

    ``demand`` must also have ``category_id``. Seasonality is estimated per category because
    product-level sales are too sparse.
    """
    test_start = min(months)
    demand = materialize(demand)
    in_lookback = col("sale_month").between(
        add_months(test_start, -12 * season_years), add_months(test_start, -1)
    )
    # Each month of the year's lag behind the target, and how many times it occurs in the window.
    lag = pmod(F.month("target") - col("month_of_year"), lit(12))
    times_in_window = floor((window - pmod(lag - 1, lit(12)) + 11) / 12)
    trailing_mean = F.sum(col("units") * times_in_window) / window
    seasonal_factors = (
        demand.where(in_lookback)
        .groupBy("category_id", F.month("sale_month").alias("month_of_year"))
        .agg(F.sum("units").alias("units"))
        .withColumn("target", explode_months(months))
        .groupBy("category_id", col("target").alias("sale_month"))
        .agg(
            when(trailing_mean > 0, _sum_units_where(lag == 0) / trailing_mean).alias(
                "factor"
            )
        )
    )
    return (
        compute_calendar_baseline(demand, ["product_id", "category_id"], months, window)
        .where(col("first_month") < test_start)
        .join(seasonal_factors, ["category_id", "sale_month"], "left")
        .selectExpr(
            "product_id",
            "sale_month",
            "baseline",
            "baseline * coalesce(factor, 1) AS forecast",
            "actual",
        )
    )


def trend_forecast(
    demand: DataFrame, months: Sequence[date] = TEST_MONTHS, min_months: int = 3
) -> DataFrame:
    """Extrapolate a least-squares linear fit of each product's training months, clamped at zero."""
    n = size("history").cast("long")
    zero = lit(0).cast("long")
    total_units = aggregate("history", zero, lambda acc, x: acc + x)
    cross_products = transform("history", lambda units, i: units * (2 * i - (n - 1)))
    cross_product_sum = aggregate(cross_products, zero, lambda acc, x: acc + x)
    fitted = _collect_histories(demand, months, min_months).withColumns(
        {
            "slope": cross_product_sum * 6.0 / (n * (n * n - 1)),
            "mean": total_units / n,
            "middle": (n - 1) / 2,
        }
    )
    prediction = col("mean") + col("slope") * (col("middle") + col("ahead"))
    return fitted.select("*", inline("targets")).select(
        "product_id",
        "sale_month",
        when(F.abs("slope") > EPSILON, col("slope")).otherwise(0.0).alias("slope"),
        _clamp_to_zero(prediction).alias("forecast"),
        "actual",
    )


def smoothed_forecast(
    demand: DataFrame,
    months: Sequence[date] = TEST_MONTHS,
    level_gain: float = 0.3,
    trend_gain: float = 0.1,
    season_gain: float = 0.2,
) -> DataFrame:
    """Apply additive Holt-Winters smoothing to products with at least 24 training months."""

    def smooth(gain: float, observed: Column, expected: Column) -> Column:
        return gain * observed + (1 - gain) * expected

    def build_state(level: Column, trend: Column, seasonals: Column) -> Column:
        return struct(
            level.alias("level"), trend.alias("trend"), seasonals.alias("seasons")
        )

    def update_state(state: Column, units: Column) -> Column:
        # The seasonal components form a queue whose head applies to the next month to process.
        seasonal = state["seasons"][0]
        level = smooth(level_gain, units - seasonal, state["level"] + state["trend"])
        trend = smooth(trend_gain, level - state["level"], state["trend"])
        new_seasonal = smooth(season_gain, units - level, seasonal)
        return build_state(
            level, trend, array_append(F.slice(state["seasons"], 2, 11), new_seasonal)
        )

    first_year = F.slice("history", 1, 12)
    later_months = F.slice("history", 13, size("history"))
    first_year_mean = aggregate(first_year, lit(0.0), lambda acc, x: acc + x) / 12
    initial_state = build_state(
        col("first_mean"),
        lit(0.0),
        transform(first_year, lambda units: units - col("first_mean")),
    )
    fitted = (
        _collect_histories(demand, months, min_months=24)
        .withColumn("first_mean", first_year_mean)
        .withColumn("final", aggregate(later_months, initial_state, update_state))
    )
    prediction = expr(
        "final.level + ahead * final.trend + final.seasons[(ahead - 1) % 12]"
    )
    return fitted.select("product_id", "final", inline("targets")).select(
        "product_id",
        "sale_month",
        _clamp_to_zero(prediction).alias("forecast"),
        "actual",
    )


def _collect_histories(
    demand: DataFrame, months: Sequence[date], min_months: int
) -> DataFrame:
    """Return one row per product with its zero-filled training ``history`` and ``targets``."""
    last_train_month = month_no(lit(min(months))) - 1

    def lookup_units(month: Column) -> Column:
        return coalesce(try_element_at("sold", month), lit(0))

    def build_target_struct(month: date) -> Column:
        return struct(
            lit(month).alias("sale_month"),
            (month_no(lit(month)) - last_train_month).alias("ahead"),
            lookup_units(month_no(lit(month))).alias("actual"),
        )

    units_by_month = map_from_entries(
        collect_list(struct(month_no("sale_month"), "units"))
    )
    return (
        demand.groupBy("product_id")
        .agg(
            units_by_month.alias("sold"),
            F.min(month_no("sale_month")).alias("first_month"),
        )
        .where(last_train_month - col("first_month") + 1 >= min_months)
        .select(
            "product_id",
            transform(sequence("first_month", last_train_month), lookup_units).alias(
                "history"
            ),
            array(*map(build_target_struct, months)).alias("targets"),
        )
    )


def _sum_units_where(condition: Column) -> Column:
    return F.sum(when(condition, col("units")).otherwise(0))


def _clamp_to_zero(units: Column) -> Column:
    return when(units > EPSILON, units).otherwise(0.0)
