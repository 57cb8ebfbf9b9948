"""Approximate aggregations over large tables, where exact results do not justify the shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import sketches
from tillwise.operators.profiling import report_per_table
from tillwise.plans.shop import Shop

LARGE_TABLES = ("sales_orders", "order_items", "payments", "stock_movements")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column of the large tables."""
    shop = Shop(spark, data_dir)
    return report_per_table(
        {name: shop.table(name) for name in LARGE_TABLES}, sketches.column_cardinality
    )


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order totals per month and channel."""
    return sketches.estimate_monthly_total_quantiles(Shop(spark, data_dir).orders)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's distinct buyers per month and over the trailing year."""
    return sketches.estimate_distinct_buyers(Shop(spark, data_dir).lines)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent variants in the order lines without counting every variant."""
    return sketches.find_frequent_variants(Shop(spark, data_dir).items)
