"""Jobs for monthly demand, test-period forecasts and forecast evaluation.

The baseline groups by product name, so products that share a name are aggregated together. The
other models group by product id.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import BASELINE_WINDOW, TEST_MONTHS, TEST_START
from tillwise.functions.dates import add_months
from tillwise.operators import demand, forecast_models
from tillwise.operators.recommend import require_known_product
from tillwise.operators.sales import sales_lines
from tillwise.plans.shop import Shop
from tillwise.sources.warehouse import Warehouse

_NAME_KEYS = ["product_name"]
_PRODUCT_KEYS = ["product_id"]


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per product name for each month with sales, through the test period."""
    return _load_monthly_units(spark, data_dir, _NAME_KEYS)


def fill_missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly units per product name, filling gaps between sales with zeros."""
    return demand.fill_missing_months(monthly_demand(spark, data_dir), _NAME_KEYS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month of every product name's gap-filled series as train or test."""
    return demand.train_test_split(fill_missing_months(spark, data_dir))


def monthly_demand_series(
    spark: SparkSession, data_dir: str, window: int = BASELINE_WINDOW
) -> DataFrame:
    """Return the labelled, gap-filled series per product name with its trailing moving average."""
    return demand.moving_average(train_test_split(spark, data_dir), _NAME_KEYS, window)


def rolling_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-month-ahead baseline forecast per product name and test month."""
    return _build_baseline_forecast(spark, data_dir).select(
        "product_name", "sale_month", "forecast"
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast, actual units and absolute error for each test month."""
    return demand.add_forecast_errors(_build_baseline_forecast(spark, data_dir)).drop(
        "window_units"
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's mean absolute error per product name."""
    return demand.forecast_mae(forecast_errors(spark, data_dir), _NAME_KEYS)


def forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast and actual units over the test months per product name."""
    return demand.compute_forecast_totals(
        _build_baseline_forecast(spark, data_dir), _NAME_KEYS
    )


def forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the baseline's bias per product name to detect systematic underforecasting."""
    return demand.forecast_bias(_build_baseline_forecast(spark, data_dir), _NAME_KEYS)


def demand_forecast_report(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[date] = TEST_MONTHS,
    window: int = BASELINE_WINDOW,
    name: str | None = None,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build and evaluate a moving-average forecast of the test months for one or all product names.

    Publishes the gap-filled, labelled input series as ``demand_series``. An unknown name raises an
    error. Insufficient history yields null forecasts, or raises an error if ``strict`` is set.
    """
    if name is not None:
        require_known_product(Shop(spark, data_dir).products, name)
    months = sorted({month.replace(day=1) for month in months})
    filled = demand.fill_missing_months(
        _load_monthly_units(spark, data_dir, _NAME_KEYS, months, name), _NAME_KEYS
    )
    labelled = demand.train_test_split(filled, months[0])
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace("demand_series", labelled)
        series = transaction.read("demand_series")
        if strict and name is not None:
            demand.require_forecasts(
                demand.build_forecast_report(series, _NAME_KEYS, months, window), name
            )
    return demand.build_forecast_report(series, _NAME_KEYS, months, window, strict)


def forecast_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest several moving-average window sizes on each product's history and flag the best."""
    lines = Shop(spark, data_dir).lines
    return forecast_models.backtest_windows(
        demand.monthly_demand(lines, _PRODUCT_KEYS, TEST_START)
    )


def seasonal_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's baseline forecast, adjusted for its category's seasonality."""
    return forecast_models.seasonal_forecast(
        _load_monthly_units(spark, data_dir, ["product_id", "category_id"])
    )


def trend_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each product's history and extrapolate it over the test months."""
    return forecast_models.trend_forecast(
        _load_monthly_units(spark, data_dir, _PRODUCT_KEYS)
    )


def smoothed_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product with enough history from its smoothed level, trend and seasonality."""
    return forecast_models.smoothed_forecast(
        _load_monthly_units(spark, data_dir, _PRODUCT_KEYS)
    )


def _load_monthly_units(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    months: Sequence[date] = TEST_MONTHS,
    name: str | None = None,
) -> DataFrame:
    lines = sales_lines(*Shop(spark, data_dir).sales_tables, name)
    return demand.monthly_demand(lines, keys, add_months(max(months), 1))


def _build_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.rolling_forecast(monthly_demand(spark, data_dir), _NAME_KEYS)
