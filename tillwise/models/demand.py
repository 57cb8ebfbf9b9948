"""Forecast demand one month ahead with a single regression pooled across all products.

Per-product sales are too sparse to train on, but the weighting of recent against long-term history
can be shared by all products. The features are deseasonalized trailing means scaled by the target
month's seasonal index; the model learns how to blend them, along with a trend term.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
)

from tillwise.defaults import BASELINE_WINDOW, TEST_MONTHS
from tillwise.functions.dates import add_months
from tillwise.operators.demand import fill_missing_months, chronological_window
from tillwise.sources.scratch import materialize

# Window sizes of the trailing means, in months.
WINDOWS = (1, 3, 12, 24)

# Prior weight, in units sold, that shrinks a product's seasonal index toward its category's index,
# and the category's index toward 1 (no seasonality).
SEASON_PRIOR_UNITS = 30

# Approximate monthly volume above which a product's recent sales are more signal than noise.
STEADY_UNITS = 50

# Minimum number of training months a product must have been on sale to be forecast.
MIN_HISTORY_MONTHS = 3

_PRODUCT_KEYS = ["product_id", "category_id"]
_MEAN_COLUMNS = {window: f"mean_{window}" for window in WINDOWS}
_LEVEL_COLUMN = _MEAN_COLUMNS[max(WINDOWS)]
_FEATURES = [*_MEAN_COLUMNS.values(), "momentum"]


def compute_seasonal_indices(training: DataFrame) -> DataFrame:
    """Compute seasonal indices per product and calendar month, against a centred 12-month average."""
    year_windows = [
        chronological_window(_PRODUCT_KEYS).rowsBetween(start, start + 11)
        for start in (-6, -5)
    ]
    has_full_window = (
        sum(count("*").over(window) for window in year_windows) == 24
    ).cast("int")
    moving_avg = sum(F.sum("units").over(window) for window in year_windows) / 24
    product_totals = materialize(
        training.withColumns(
            {
                "units": col("units") * has_full_window,
                "usual": moving_avg * has_full_window,
            }
        )
        .groupBy(*_PRODUCT_KEYS, month("sale_month").alias("month_of_year"))
        .agg(
            *(greatest(F.sum(name), lit(0)).alias(name) for name in ("units", "usual"))
        )
    )
    prior = SEASON_PRIOR_UNITS
    # Give all products, including best sellers, roughly equal influence on the category index.
    weight = f"{prior} / ({prior} + usual)"
    category_indices = product_totals.groupBy("category_id", "month_of_year").agg(
        expr(
            f"(sum(units * {weight}) + {prior}) / (sum(usual * {weight}) + {prior}) AS shared"
        )
    )
    return (
        product_totals.select(*_PRODUCT_KEYS)
        .distinct()
        .join(category_indices, "category_id")
        .join(product_totals, [*_PRODUCT_KEYS, "month_of_year"], "left")
        .selectExpr(
            "product_id",
            "month_of_year",
            f"round(coalesce((units + {prior} * shared) / (usual + {prior}), shared), 9) AS season",
        )
    )


def build_demand_features(demand: DataFrame, months: Sequence[date]) -> DataFrame:
    """Build lagged features for each product and month, excluding the product's first month."""
    test_start = min(months)
    product_window = chronological_window(["product_id"])
    filled = materialize(
        fill_missing_months(demand, _PRODUCT_KEYS, through=max(months))
    )
    seasonal_indices = compute_seasonal_indices(
        filled.where(col("sale_month") < test_start)
    )

    def trailing_mean(window: int) -> Column:
        deseasonalized = avg(try_divide("units", "season")).over(
            product_window.rowsBetween(-window, -1)
        )
        return coalesce(deseasonalized * col("season"), lit(0.0))

    baseline = (
        F.sum("units").over(product_window.rowsBetween(-BASELINE_WINDOW, -1))
        / BASELINE_WINDOW
    )
    momentum_weight = F.abs(_LEVEL_COLUMN) / (F.abs(_LEVEL_COLUMN) + STEADY_UNITS)
    return (
        filled.withColumn("month_of_year", month("sale_month"))
        .join(seasonal_indices, ["product_id", "month_of_year"], "left")
        .fillna(1.0, ["season"])
        .select(
            "product_id",
            "sale_month",
            "units",
            F.min("sale_month").over(product_window).alias("first_month"),
            baseline.alias("baseline"),
            *(
                trailing_mean(window).alias(name)
                for window, name in _MEAN_COLUMNS.items()
            ),
        )
        .where("sale_month > first_month")
        .withColumn("momentum", momentum_weight * (col("mean_3") - col(_LEVEL_COLUMN)))
    )


def fit_blend_weights(examples: DataFrame) -> dict[str, float]:
    """Fit the feature weights.

    Falls back to equal weights on the trailing means if there are no examples, or if the label or
    any feature is constant.
    """
    has_variance = (
        least(*(F.max(name) - F.min(name) for name in ["units", *_FEATURES])) > 0
    )
    if not examples.agg(has_variance).first()[0]:
        return dict.fromkeys(_MEAN_COLUMNS.values(), 1 / len(_MEAN_COLUMNS))
    # Sales variance is roughly proportional to the sales level. Inverse weighting prevents a single
    # best seller from dominating the fit.
    weighted = examples.withColumn("weight", 1 / (1 + F.abs(_LEVEL_COLUMN)))
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        weighted
    )
    model = LinearRegression(
        labelCol="units",
        weightCol="weight",
        fitIntercept=False,
        regParam=1e-4,
        solver="normal",
    ).fit(assembled)
    # Round so that forecasts do not depend on the floating-point summation order across tasks.
    return {
        name: round(float(weight), 6)
        for name, weight in zip(_FEATURES, model.coefficients)
    }


def learned_forecast(
    demand: DataFrame, months: Sequence[date] = TEST_MONTHS
) -> DataFrame:
    """Forecast each of ``months`` one month ahead, training only on data before the earliest.

    ``demand`` is the output of :func:`~tillwise.operators.demand.monthly_demand`, grouped by
    product and category.
    """
    test_start = min(months)
    features = materialize(build_demand_features(demand, months))
    weights = fit_blend_weights(features.where(col("sale_month") < test_start))
    prediction = sum(col(name) * weight for name, weight in weights.items())
    return (
        features.where(col("sale_month").isin(list(months)))
        .where(col("first_month") <= add_months(test_start, -MIN_HISTORY_MONTHS))
        .select(
            "product_id",
            "sale_month",
            greatest(prediction, lit(0.0)).alias("forecast"),
            "baseline",
            col("units").alias("actual"),
        )
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE and MAE of the model and the baseline."""

    def error_metrics(method: str, column: str) -> Column:
        error = col(column) - col("actual")
        return struct(
            lit(method).alias("method"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
        )

    metrics = array(
        error_metrics("model", "forecast"), error_metrics("baseline", "baseline")
    )
    return forecasts.agg(metrics.alias("both")).select(inline("both"))
