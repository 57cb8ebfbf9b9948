"""Product catalogue jobs: duplicate names and sales rollups over the category tree."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import catalogue
from tillwise.plans.shop import Shop


def duplicate_product_names(
    spark: SparkSession, data_dir: str, prefix: str | None = None
) -> DataFrame:
    """Find names shared by several products, which make any analysis by name ambiguous."""
    return catalogue.find_duplicate_names(Shop(spark, data_dir).products, prefix)


def namesake_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales of same-name products to distinguish concurrent duplicates from successors."""
    shop = Shop(spark, data_dir)
    return catalogue.summarize_duplicate_name_sales(shop.products, shop.lines)


def normalize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each product name to a database identifier and report collisions."""
    return catalogue.normalize_identifiers(
        Shop(spark, data_dir).products, "name"
    ).selectExpr(
        "id AS product_id",
        "normal_name",
        "row_count AS product_count",
        "spelling_count",
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales for each category, including all of its descendants."""
    shop = Shop(spark, data_dir)
    return catalogue.roll_up_categories(shop.categories, shop.lines)
