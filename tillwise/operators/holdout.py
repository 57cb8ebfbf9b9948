"""Evaluate recommendations against a time-based holdout of customer purchases."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwise.defaults import TEST_START
from tillwise.functions.dates import before
from tillwise.operators.joins import join_summary
from tillwise.sources.scratch import materialize


def split_purchases(
    lines: DataFrame, test_start: date = TEST_START
) -> tuple[DataFrame, DataFrame]:
    """Split (customer, product) pairs into train (first bought before ``test_start``) and test."""
    purchases = materialize(
        lines.groupBy("customer_id", "product_id").agg(
            bool_or(before("placed_at", test_start)).alias("known")
        )
    )
    return purchases.where("known").drop("known"), purchases.where("NOT known").drop(
        "known"
    )


def filter_returning_customers(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the training pairs of customers who also have test pairs and so can be evaluated."""
    return join_summary(train, _distinct_customers(test), "customer_id", "left_semi")


def score_offers(
    offers: Mapping[str, DataFrame], train: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute the hits and hit rate of each recommendation method on the test purchases.

    Only customers with purchases in both ``train`` and ``test`` are evaluated.
    """
    eval_customers = materialize(
        _distinct_customers(train).join(_distinct_customers(test), "customer_id")
    )
    labelled_offers = (
        df.select(lit(method).alias("method"), "customer_id", "product_id")
        for method, df in offers.items()
    )
    per_customer = (
        reduce(DataFrame.union, labelled_offers)
        .join(test.withColumn("hit", lit(True)), ["customer_id", "product_id"], "left")
        .groupBy("method", "customer_id")
        .agg(count("*").alias("recommended"), count("hit").alias("hits"))
        .join(eval_customers, "customer_id", "left_semi")
    )

    def build_score_struct(method: str) -> Column:
        def sum_for_method(value: Column) -> Column:
            return coalesce(F.sum(when(col("method") == method, value)), lit(0))

        return struct(
            lit(method).alias("method"),
            sum_for_method(col("recommended")).alias("recommended"),
            sum_for_method(col("hits")).alias("hits"),
            sum_for_method(least("hits", lit(1))).alias("served"),
        )

    return (
        per_customer.agg(array(*map(build_score_struct, offers)).alias("scores"))
        .select(inline("scores"))
        .withColumn("customer_count", eval_customers.agg(count("*")).scalar())
        .selectExpr(
            "method",
            "customer_count",
            "recommended",
            "hits",
            "try_divide(served, customer_count) AS hit_rate",
        )
    )


def _distinct_customers(pairs: DataFrame) -> DataFrame:
    return pairs.select("customer_id").distinct()
