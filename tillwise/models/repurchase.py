"""Predict next-quarter repurchases with logistic regression on recency and frequency."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, exp, expr, lit

from tillwise.defaults import TEST_START
from tillwise.functions.dates import add_months, before, truncate_to_day, explode_months
from tillwise.sources.scratch import materialize

HORIZON_MONTHS = 3

# Train on the quarters starting this many months before the cutoff: the most recent quarter, and
# the same quarter of the previous year.
TRAINING_OFFSETS = (3, 12)

_FEATURES = {
    "recency": "log1p(min(age))",
    "tenure": "log1p(max(age))",
    "last_quarter": "log1p(count_if(age <= 91))",
    "last_year": "log1p(count_if(age <= 365))",
    "ever": "log1p(count(age))",
}


def build_customer_snapshots(orders: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Build point-in-time features and the ``repurchased`` label per customer and cutoff."""
    in_horizon = f"day >= cutoff AND day < add_months(cutoff, {HORIZON_MONTHS})"
    return (
        orders.where(before("placed_at", add_months(max(cutoffs), HORIZON_MONTHS)))
        .select(
            "customer_id",
            truncate_to_day("placed_at").alias("day"),
            explode_months(cutoffs).alias("cutoff"),
        )
        .withColumn("age", expr("if(day < cutoff, datediff(cutoff, day), NULL)"))
        .groupBy("customer_id", "cutoff")
        .agg(
            count("age").alias("past_orders"),
            bool_or(expr(in_horizon)).alias("repurchased"),
            *(expr(sql).alias(name) for name, sql in _FEATURES.items()),
        )
        .where("past_orders > 0")
    )


def predict_repurchase_propensity(
    orders: DataFrame,
    cutoff: date = TEST_START,
    training_offsets: Sequence[int] = TRAINING_OFFSETS,
) -> DataFrame:
    """Return each customer's repurchase probability and outcome for the quarter from ``cutoff``.

    Orders on or after ``cutoff`` are excluded from training and features. The training set has one
    row per customer for each quarter starting ``training_offsets`` months before the cutoff.
    """
    training_cutoffs = [add_months(cutoff, -offset) for offset in training_offsets]
    snapshots = materialize(
        build_customer_snapshots(orders, [cutoff, *training_cutoffs])
    )
    training_df = snapshots.where(col("cutoff") < cutoff)
    total_count, positive_count = training_df.agg(
        count("*"), count_if("repurchased")
    ).first()
    probability = lit((positive_count + 1) / (total_count + 2))
    if 0 < positive_count < total_count:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        labelled_df = training_df.withColumn("label", col("repurchased").cast("double"))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            assembler.transform(labelled_df)
        )
        # Round so that floating-point summation order across tasks does not affect predictions.
        weights = [round(float(weight), 5) for weight in model.coefficients]
        terms = (col(name) * weight for name, weight in zip(_FEATURES, weights))
        probability = 1 / (1 + exp(-sum(terms, lit(round(model.intercept, 5)))))
    return snapshots.where(col("cutoff") == cutoff).select(
        "customer_id", "past_orders", probability.alias("probability"), "repurchased"
    )


def compute_auc(predictions: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve (``auc``), counting ties as half.

    Probabilities are rounded to four decimals, so the unpartitioned window has at most 10,001 rows.
    """
    bins = predictions.groupBy(F.round("probability", 4).alias("bin")).agg(
        count_if("repurchased").alias("returning"),
        expr("count_if(NOT repurchased) AS lapsed"),
    )
    negatives_below = F.sum("lapsed").over(Window.orderBy("bin")) - col("lapsed") / 2
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(returning + lapsed), 0) AS customer_count",
        "coalesce(sum(returning), 0) AS repurchasers",
        "try_divide(sum(returning * outranked), double(sum(returning)) * sum(lapsed)) AS auc",
    )
