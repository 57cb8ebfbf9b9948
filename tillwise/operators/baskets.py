"""Market basket analysis: find products that are ordered together.

``baskets`` is the output of :func:`build_order_baskets`. The operators scan it more than once, so
materialize it first.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tillwise.operators.cooccurrence import symmetrize_pairs, count_overlaps
from tillwise.operators.joins import aggregate_joined, join_summary
from tillwise.sources.scratch import materialize

# Baskets up to this size are self-joined; larger ones are joined against the known frequent pairs.
SHORT_BASKET = 64


def build_order_baskets(lines: DataFrame) -> DataFrame:
    """Return the distinct products of each order."""
    keys = ["order_id", "product_id"]
    return aggregate_joined(lines, keys, count("*").alias("lines")).select(*keys)


def build_marketplace_baskets(items: DataFrame, variants: DataFrame) -> DataFrame:
    """Build order baskets from marketplace lines with a positive quantity and a known variant."""
    lines = items.where("quantity > 0").selectExpr(
        "basket_id AS order_id", "product_variant_id"
    )
    products = variants.selectExpr("id AS product_variant_id", "product_id")
    return build_order_baskets(lines.join(products, "product_variant_id"))


def basket_complements(baskets: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs, in both directions, with support >= ``min_baskets`` and lift > 1."""
    decimal_type = "decimal(19,0)"
    return (
        symmetrize_pairs(count_overlaps(baskets, "order_id", "product_id", min_baskets))
        .withColumn("all_baskets", baskets.agg(count_distinct("order_id")).scalar())
        .where(
            f"cast(shared AS {decimal_type}) * all_baskets > cast(support_a AS {decimal_type}) * support_b"
        )
        .selectExpr(
            "item_a AS product_id",
            "item_b AS complement_id",
            "shared AS shared_baskets",
            "shared / support_a AS confidence",
            "(shared / support_a) / (support_b / all_baskets) AS lift",
        )
    )


def find_frequent_bundles(
    baskets: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` products in at least ``min_baskets`` baskets.

    An itemset is stored as a prefix (``stem``) and a ``last`` product. Itemsets grow one product at
    a time by joining two frequent itemsets that share a prefix in the same basket. A prefix starts
    with the rarest product, which avoids fanning out on best sellers that co-occur with everything.
    """
    a_is_rarer = "support_a <= support_b"
    pairs = materialize(
        count_overlaps(baskets, "order_id", "product_id", min_baskets).selectExpr(
            f"array(if({a_is_rarer}, item_a, item_b)) AS stem",
            f"if({a_is_rarer}, item_b, item_a) AS last",
            "shared AS basket_count",
        )
    )
    ordered_pairs = pairs.selectExpr(
        "least(stem[0], last) AS last", "greatest(stem[0], last) AS next"
    )
    levels = [pairs]
    occurrences = _find_pair_occurrences(baskets, pairs)
    for _ in range(max_size - 2):
        occurrences = materialize(occurrences)
        candidates = (
            occurrences.join(
                occurrences.withColumnRenamed("last", "next"), ["order_id", "stem"]
            )
            .where("last < next")
            .join(ordered_pairs, ["last", "next"], "left_semi")
            .selectExpr("order_id", "array_append(stem, last) AS stem", "next AS last")
        )
        counts = candidates.groupBy("stem", "last").agg(
            count("*").alias("basket_count")
        )
        levels.append(materialize(counts.where(col("basket_count") >= min_baskets)))
        occurrences = candidates.join(levels[-1], ["stem", "last"], "left_semi")
    return reduce(DataFrame.unionByName, levels).selectExpr(
        "sort_array(array_append(stem, last)) AS product_ids",
        "size(stem) + 1 AS bundle_size",
        "basket_count",
    )


def _find_pair_occurrences(baskets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find the baskets in which each frequent pair occurs."""
    frequent_pairs = pairs.selectExpr("stem[0] AS first", "last")
    paired_products = frequent_pairs.selectExpr(
        "explode(array(first, last)) AS product_id"
    ).distinct()
    pruned_baskets = join_summary(baskets, paired_products, "product_id", "left_semi")
    long_baskets = (
        baskets.groupBy("order_id").count().where(col("count") > SHORT_BASKET)
    )
    basket_items = materialize(
        join_summary(pruned_baskets, long_baskets, "order_id", "left")
    )

    def select_products(condition: str, alias: str) -> DataFrame:
        return basket_items.where(condition).selectExpr(
            "order_id", f"product_id AS {alias}"
        )

    is_short = "count IS NULL"
    is_long = "count IS NOT NULL"
    short_matches = (
        select_products(is_short, "first")
        .join(select_products(is_short, "last"), "order_id")
        .join(frequent_pairs, ["first", "last"], "left_semi")
    )
    long_matches = (
        select_products(is_long, "first")
        .join(frequent_pairs, "first")
        .join(select_products(is_long, "last"), ["order_id", "last"], "left_semi")
    )
    return short_matches.unionByName(long_matches).selectExpr(
        "order_id", "array(first) AS stem", "last"
    )
