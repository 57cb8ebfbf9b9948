"""Customer value, loyalty and retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    sqrt,
    try_divide,
    when,
)

from tillwise.defaults import LOYAL_CUSTOMERS, LOYAL_MIN_CATEGORIES
from tillwise.functions import money
from tillwise.functions.dates import month_no, truncate_to_month
from tillwise.operators.ranking import get_top_k
from tillwise.sources.scratch import materialize


def compute_customer_revenue_frequency(orders: DataFrame) -> DataFrame:
    """Compute revenue and order count per customer, at order grain to avoid double counting."""
    return orders.groupBy("customer_id").agg(
        money.total("total").alias("revenue"), count("*").alias("frequency")
    )


def count_customer_categories(lines: DataFrame) -> DataFrame:
    """Count the distinct categories that each customer bought from."""
    return lines.groupBy("customer_id").agg(
        count_distinct("category_id").alias("category_count")
    )


def compute_category_mix(lines: DataFrame) -> DataFrame:
    """Sum quantity by customer and category; this module accepts the result as ``lines``."""
    return lines.groupBy("customer_id", "category_id").agg(
        F.sum("quantity").alias("quantity")
    )


def customer_metrics(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute revenue, order count, average ticket and category count per customer with lines."""
    return (
        compute_customer_revenue_frequency(orders)
        .withColumn("ticket", money.ticket("revenue", "frequency"))
        .join(count_customer_categories(lines), "customer_id")
    )


def loyal_customers(
    metrics: DataFrame,
    min_categories: int = LOYAL_MIN_CATEGORIES,
    k: int = LOYAL_CUSTOMERS,
) -> DataFrame:
    """Return the top ``k`` customers by rounded average ticket, breaking ties by lowest id.

    Only customers who bought from at least ``min_categories`` categories are eligible.
    """
    eligible = metrics.where(col("category_count") >= min_categories)
    return get_top_k(eligible, [desc("ticket"), "customer_id"], k).select(
        "customer_id", "rank_no", "revenue", "frequency", "ticket", "category_count"
    )


def sum_cohort_category_units(
    cohort: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Sum the units that a customer cohort bought from each known category."""
    return (
        lines.join(cohort, "customer_id", "left_semi")
        .groupBy("category_id")
        .agg(F.sum("quantity").alias("units"))
        .join(_select_category_names(categories), "category_id")
        .select("category_id", "category_name", "units")
    )


def top_category(
    cohort: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the cohort's top category by units bought, breaking ties by lowest id."""
    category_units = sum_cohort_category_units(cohort, lines, categories)
    return category_units.orderBy(desc("units"), "category_id").limit(1)


def compare_loyal_category_mix(
    loyal_cohort: DataFrame, lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare each category's share of units among loyal customers and among all customers."""
    category_units = materialize(
        _flag_members(lines, loyal_cohort)
        .groupBy("category_id")
        .agg(
            F.sum(when(col("is_member"), col("quantity"))).alias("loyal_units"),
            F.sum("quantity").alias("all_units"),
        )
        .join(_select_category_names(categories), "category_id")
    )

    def share_of_total(column: str) -> Column:
        return money.safe_divide(
            col(column), category_units.agg(F.sum(column)).scalar()
        )

    return category_units.where("loyal_units IS NOT NULL").select(
        "category_id",
        "category_name",
        "loyal_units",
        "all_units",
        share_of_total("loyal_units").alias("loyal_share"),
        share_of_total("all_units").alias("all_share"),
    )


def score_lookalikes(cohort: DataFrame, category_mix: DataFrame) -> DataFrame:
    """Score non-members by cosine similarity to the cohort's total :func:`compute_category_mix`."""
    members = materialize(cohort.select("customer_id"))
    units = col("quantity").cast("double")
    cohort_profile = materialize(
        category_mix.join(members, "customer_id", "left_semi")
        .groupBy("category_id")
        .agg(F.sum(units).alias("weight"))
    )
    profile_squared_norm = cohort_profile.agg(
        F.sum(col("weight") * col("weight"))
    ).scalar()
    return (
        category_mix.join(cohort_profile, "category_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("category_count"),
            F.sum(units * coalesce("weight", lit(0.0))).alias("dot"),
            F.sum(units * units).alias("square"),
        )
        .join(members, "customer_id", "left_anti")
        .select(
            "customer_id",
            "category_count",
            try_divide("dot", sqrt(col("square") * profile_squared_norm)).alias(
                "likeness"
            ),
        )
    )


def build_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers, revenue and retention for each acquisition cohort."""
    first_month = F.min("sale_month").over(Window.partitionBy("customer_id"))
    activity = materialize(
        orders.groupBy(
            "customer_id", truncate_to_month("placed_at").alias("sale_month")
        )
        .agg(F.sum("total").alias("revenue"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", "sale_month")
        .agg(count("*").alias("active"), F.sum("revenue").alias("revenue"))
        .withColumn("months_since", month_no("sale_month") - month_no("cohort_month"))
    )
    last_month = activity.agg(F.max(month_no("sale_month"))).scalar()
    month_spine = (
        activity.where("months_since = 0")
        .withColumn("age", last_month - month_no("cohort_month"))
        .selectExpr(
            "cohort_month",
            "explode(sequence(0, age)) AS months_since",
            "active AS cohort_size",
        )
    )
    active_count = coalesce("active", lit(0))
    return month_spine.join(activity, ["cohort_month", "months_since"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_count.alias("active_customers"),
        money.coalesce_zero("revenue").alias("revenue"),
        (active_count / col("cohort_size")).alias("retention"),
    )


def _select_category_names(categories: DataFrame) -> DataFrame:
    return categories.selectExpr("id AS category_id", "name AS category_name")


def _flag_members(lines: DataFrame, cohort: DataFrame) -> DataFrame:
    return lines.join(
        cohort.selectExpr("customer_id", "true AS is_member"), "customer_id", "left"
    )
