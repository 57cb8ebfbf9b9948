"""The sparse customer-product interaction matrix used as input for recommendations.

``pairs`` represents this matrix, with one row per customer and purchased product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    desc,
    try_divide,
)

from tillwise.operators.lists import collect_sorted_lists


def get_customer_product_pairs(lines: DataFrame) -> DataFrame:
    """Return distinct customer-product pairs, ignoring variants, quantities and repeat buys."""
    return lines.select("customer_id", "product_id").distinct()


def summarize_purchases(lines: DataFrame) -> DataFrame:
    """Return the category, total quantity and line count of each customer-product pair."""
    return lines.groupBy("customer_id", "product_id", "category_id").agg(
        F.sum("quantity").alias("quantity"), count("*").alias("line_count")
    )


def count_buyers(pairs: DataFrame) -> DataFrame:
    """Count the customers who bought each sold product."""
    return pairs.groupBy("product_id").agg(count("*").alias("buyer_count"))


def select_product_names(products: DataFrame) -> DataFrame:
    return products.selectExpr("id AS product_id", "name AS product_name")


def get_sold_product_names(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the id and name of every product in ``sales``."""
    return (
        sales.select("product_id")
        .distinct()
        .join(select_product_names(products), "product_id")
    )


def get_best_sellers(pairs: DataFrame, k: int) -> list[int]:
    """Return the top ``k`` product ids by descending buyer count, breaking ties by lowest id."""
    ranked = count_buyers(pairs).orderBy(desc("buyer_count"), "product_id")
    return [row["product_id"] for row in ranked.take(k)]


def compute_interaction_shape(pairs: DataFrame) -> DataFrame:
    """Compute the dimensions and density of the interaction matrix."""
    counts = pairs.agg(
        count("*").alias("pair_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct("product_id").alias("product_count"),
    )
    cell_count = col("customer_count").cast("double") * col("product_count")
    return counts.withColumn("density", try_divide("pair_count", cell_count))


def build_interaction_matrix(pairs: DataFrame, product_ids: Sequence[int]) -> DataFrame:
    """Return each customer's purchased products and a 0/1 flag for each of ``product_ids``."""
    flags = [
        array_contains("product_ids", product_id).cast("int")
        for product_id in product_ids
    ]
    return collect_sorted_lists(
        pairs, ["customer_id"], "product_id", "product_ids"
    ).withColumn("top_flags", array(*flags).cast("array<int>"))


def build_product_buyer_vectors(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Return each sold product's matrix column as an ascending array of buyer ids."""
    return (
        collect_sorted_lists(pairs, ["product_id"], "customer_id", "buyer_ids")
        .join(select_product_names(products), "product_id")
        .selectExpr(
            "product_id",
            "product_name",
            "bigint(size(buyer_ids)) AS buyer_count",
            "buyer_ids",
        )
    )
