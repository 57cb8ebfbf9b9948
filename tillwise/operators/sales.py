"""Sales lines, the fact table shared by the customer, demand and product analyses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.functions.dates import truncate_to_month


def build_variant_catalogue(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Join each variant to its product's name and category, dropping variants with no product."""
    product_dim = products.selectExpr(
        "id AS product_id", "name AS product_name", "category_id"
    )
    return variants.selectExpr("id AS product_variant_id", "product_id").join(
        product_dim, "product_id"
    )


def sales_lines(
    orders: DataFrame,
    items: DataFrame,
    variants: DataFrame,
    products: DataFrame,
    name: str | None = None,
) -> DataFrame:
    """Enrich order items with customer, time, product and category, dropping orphaned items.

    All statuses are included; ``name`` filters to the products with that name. Catalyst prunes the
    columns that a caller does not use. There are no join hints because the catalogue grows with the
    business: Spark broadcasts it while it is small, and otherwise splits the skewed partitions of
    best sellers or very large orders at run time.
    """
    item_facts = items.selectExpr(
        "id AS item_id", "order_id", "product_variant_id", "quantity", "line_total"
    )
    order_facts = orders.selectExpr(
        "id AS order_id", "customer_id", "location_id", "channel", "placed_at"
    ).withColumn("sale_month", truncate_to_month("placed_at"))
    catalogue = build_variant_catalogue(variants, products)
    # Join the catalogue last to avoid shuffling product names, unless it filters out most items.
    if name is None:
        return item_facts.join(order_facts, "order_id").join(
            catalogue, "product_variant_id"
        )
    filtered_catalogue = catalogue.where(col("product_name") == name)
    return item_facts.join(filtered_catalogue, "product_variant_id").join(
        order_facts, "order_id"
    )
