"""Product catalogue operators for duplicate names and the category hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tillwise.functions import money
from tillwise.functions.text import normalize_identifier
from tillwise.operators.joins import aggregate_joined, join_summary
from tillwise.operators.lists import collect_sorted_lists
from tillwise.operators.ordered import add_running_aggregate, slice_hot_groups
from tillwise.sources.scratch import materialize


def find_duplicate_names(products: DataFrame, prefix: str | None = None) -> DataFrame:
    """Find exact names shared by multiple products, optionally filtered by name prefix."""
    if prefix is not None:
        products = products.where(col("name").startswith(prefix))
    duplicate_names = _find_shared_names(products)
    product_ids = collect_sorted_lists(products, ["name"], "id", "product_ids")
    return duplicate_names.join(product_ids, "name").selectExpr(
        "name AS product_name", "product_count", "product_ids", "category_count"
    )


def summarize_duplicate_name_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarize sales of products that share a name, to distinguish duplicates from replacements.

    ``coexists`` is true if a product's selling period overlaps that of another with the same name.
    With periods sorted by start, it is enough to check the maximum end of the preceding periods
    and the minimum start of the following ones, which avoids a pairwise comparison.
    """
    duplicates = join_summary(
        products, _find_shared_names(products), "name", "left_semi"
    ).selectExpr("id AS product_id", "name AS product_name", "brand_id", "category_id")
    variant_sales = aggregate_joined(
        lines,
        ["product_variant_id", "product_id"],
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.min("placed_at").alias("first_sale"),
        F.max("placed_at").alias("last_sale"),
    )
    product_sales = variant_sales.groupBy("product_id").agg(
        count("*").alias("variants_sold"),
        F.sum("line_count").alias("line_count"),
        F.sum("units").alias("units"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )
    duplicate_sales = materialize(
        duplicates.join(product_sales, "product_id", "left").fillna(
            0, ["variants_sold", "line_count", "units"]
        )
    )
    keys = ["product_name"]
    order_by = ["first_sale", "product_id"]
    periods = slice_hot_groups(duplicate_sales, keys, order_by)
    periods = add_running_aggregate(
        periods, keys, order_by, "reach", "max", col("last_sale"), inclusive=False
    )
    periods = add_running_aggregate(
        periods,
        keys,
        order_by,
        "next",
        "min",
        col("first_sale"),
        inclusive=False,
        backward=True,
    )
    coexists = expr("coalesce(reach >= first_sale OR next <= last_sale, false)")
    return periods.select(*duplicate_sales.columns, coexists.alias("coexists"))


def normalize_identifiers(df: DataFrame, column: str) -> DataFrame:
    """Add ``normal_name``, with counts of the rows and distinct spellings that normalize to it."""
    normalized_df = df.withColumn("normal_name", normalize_identifier(column))
    collision_counts = normalized_df.groupBy("normal_name").agg(
        count("*").alias("row_count"), count_distinct(column).alias("spelling_count")
    )
    return join_summary(normalized_df, collision_counts, "normal_name")


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build the transitive closure of (``category_id``, ``ancestor_id``), including self-pairs.

    Each iteration doubles the path length and the loop stops when no new pairs are found, so deep
    trees converge quickly and cycles are safe.
    """
    valid_ids = categories.selectExpr("id AS ancestor_id")
    edges = categories.selectExpr(
        "id AS category_id", "explode(array(id, parent_category_id)) AS ancestor_id"
    ).join(valid_ids, "ancestor_id", "left_semi")
    closure = edges.select("category_id", "ancestor_id")
    row_count = None
    while True:
        paths = closure.toDF("category_id", "via").join(
            closure.toDF("via", "ancestor_id"), "via"
        )
        closure = materialize(paths.drop("via").distinct())
        previous_count = row_count
        row_count = closure.count()
        if row_count == previous_count:
            return closure


def roll_up_categories(categories: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue and distinct buyers per category, including its descendants."""
    closure = build_category_closure(categories)
    sales = (
        lines.groupBy("category_id", "customer_id")
        .agg(
            F.sum("quantity").alias("units"), F.sum("line_total").alias("line_revenue")
        )
        .join(closure, "category_id")
        .groupBy("ancestor_id")
        .agg(
            F.sum("units").alias("units"),
            F.sum("line_revenue").alias("line_revenue"),
            count_distinct("customer_id").alias("buyer_count"),
        )
    )
    return (
        categories.selectExpr("id AS ancestor_id", "name AS category_name")
        .join(
            closure.groupBy("ancestor_id").agg(count("*").alias("family_size")),
            "ancestor_id",
        )
        .join(sales, "ancestor_id", "left")
        .fillna(0, ["units", "buyer_count"])
        .withColumn("line_revenue", money.coalesce_zero("line_revenue"))
        .withColumnRenamed("ancestor_id", "category_id")
    )


def _find_shared_names(products: DataFrame) -> DataFrame:
    counts = products.groupBy("name").agg(
        count("*").alias("product_count"),
        count_distinct("category_id").alias("category_count"),
    )
    return counts.where("product_count > 1")
