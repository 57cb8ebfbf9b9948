"""Approximate aggregations using mergeable sketches, so only fixed-size summaries are shuffled."""

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
)

from tillwise.functions import money
from tillwise.functions.dates import month_no, truncate_to_month
from tillwise.operators.profiling import aggregate_per_column

# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14

# A KLL sketch of this size has a rank error of about 0.15%.
KLL_SIZE = 2048

# Counters in the frequent-items sketch; the count error is under 0.03% of all rows.
FREQUENT_ITEM_COUNTERS = 10_000

# Per-partition sketches are merged in two stages: into this many buckets, then into one sketch.
NUM_MERGE_BUCKETS = 500


def column_cardinality(frame: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of every column."""

    def build_sketch(name: str) -> Column:
        hash_expr = f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`))"
        fields = f"count(`{name}`) AS count, hll_sketch_agg({hash_expr}, {HLL_BITS}) AS sketch"
        return expr(f"struct({fields})").alias(name)

    def build_measures(name: str) -> list[Column]:
        estimate = f"hll_sketch_estimate(hll_union_agg(`{name}`.sketch))"
        return [
            expr(f"coalesce(sum(`{name}`.count), 0) AS value_count"),
            expr(f"{estimate} AS distinct_estimate"),
        ]

    bucket_sketches = frame.groupBy(_merge_bucket()).agg(
        *map(build_sketch, frame.columns)
    )
    return aggregate_per_column(bucket_sketches, frame.columns, build_measures)


def estimate_monthly_total_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 order totals per month and channel.

    Totals are scaled to integer ten-thousandths, so each estimate is an actual order total.
    """
    sketch = kll_sketch_agg_bigint((col("total") * 10_000).cast("long"), KLL_SIZE)

    def estimate_percentile(percent: int) -> Column:
        scaled_total = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return (
            (scaled_total * lit(Decimal("0.0001")))
            .cast(money.AMOUNT_TYPE)
            .alias(f"p{percent}_total")
        )

    return (
        orders.groupBy(truncate_to_month("placed_at").alias("sale_month"), "channel")
        .agg(count("*").alias("order_count"), sketch.alias("sketch"))
        .select(
            "sale_month",
            "channel",
            "order_count",
            *map(estimate_percentile, (50, 95, 99)),
        )
    )


def estimate_distinct_buyers(lines: DataFrame) -> DataFrame:
    """Estimate each category's distinct buyers per month and per trailing 12 months.

    The trailing estimate is computed by merging the monthly sketches.
    """
    trailing_year = (
        Window.partitionBy("category_id")
        .orderBy(month_no("sale_month"))
        .rangeBetween(-11, 0)
    )
    return (
        lines.groupBy("category_id", "sale_month")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("buyers"),
        )
        .select(
            "category_id",
            "sale_month",
            "line_count",
            hll_sketch_estimate("buyers").alias("month_buyers"),
            hll_sketch_estimate(hll_union_agg("buyers").over(trailing_year)).alias(
                "year_buyers"
            ),
        )
    )


def find_frequent_variants(items: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the variants that appear on at least ``min_share`` of all order lines.

    The result may include false positives just below the threshold.
    """
    cutoff = min_share * 0.9
    num_counters = max(FREQUENT_ITEM_COUNTERS, math.ceil(50 / min_share))
    sketch = expr(
        f"approx_top_k_accumulate(product_variant_id, {num_counters}) AS sketch"
    )
    merge_expr = f"approx_top_k_combine(sketch, {num_counters}) AS sketch"
    return (
        items.groupBy(_merge_bucket())
        .agg(count("*").alias("lines"), sketch)
        .groupBy(lit("all"))
        .agg(F.sum("lines").alias("total_lines"), expr(merge_expr))
        .withColumn(
            "leaders",
            expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"),
        )
        .selectExpr(
            "inline(leaders) AS (product_variant_id, line_estimate)", "total_lines"
        )
        .where(col("line_estimate") >= col("total_lines") * cutoff)
    )


def _merge_bucket() -> Column:
    return spark_partition_id() % NUM_MERGE_BUCKETS
