"""Item-to-item recommendations: products are similar if the same customers bought them.

``pairs`` is the output of :func:`~tillwise.operators.interactions.get_customer_product_pairs`. The
operators read it more than once, so materialize it first.
"""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillwise.defaults import NUM_RECOMMENDATIONS
from tillwise.operators import cooccurrence
from tillwise.operators.components import connected_components
from tillwise.operators.cooccurrence import cosine
from tillwise.operators.interactions import count_buyers, select_product_names
from tillwise.operators.joins import join_summary
from tillwise.operators.ordered import add_running_aggregate, slice_hot_groups
from tillwise.operators.ranking import get_top_k_per_group, get_top_k
from tillwise.session import get_partition_count
from tillwise.sources.scratch import materialize

# Each customer's candidate popularity ranks are distributed across tasks in ranges of this size.
RANKS_PER_ROW = 10_000

# Target number of purchases per scoring task. Each purchase expands to a full neighbour list.
PURCHASES_PER_TASK = 50_000

_PRODUCT_COLUMN_ALIASES = {
    "item_a": "product_a",
    "item_b": "product_b",
    "support_a": "buyers_a",
    "support_b": "buyers_b",
    "shared": "common_buyers",
}


class UnknownProductError(LookupError):
    """No sold product has the given name."""


class AmbiguousNameWarning(UserWarning):
    """Several sold products have the given name."""


@dataclass(frozen=True)
class TargetProduct:
    """The product that a name resolves to."""

    name: str
    product_id: int
    ambiguous: bool


def product_cosine_similarity(pairs: DataFrame, min_common: int = 1) -> DataFrame:
    """Compute the cosine similarity of each product pair with common buyers, lower id first."""
    overlaps = cooccurrence.count_overlaps(
        pairs, "customer_id", "product_id", min_common
    )
    return _with_similarity(overlaps).withColumnsRenamed(_PRODUCT_COLUMN_ALIASES)


def find_strongly_similar_products(
    pairs: DataFrame, threshold: float = 0.25, min_buyers: int = 5
) -> DataFrame:
    """Find product pairs with a similarity of at least ``threshold``.

    Candidate pairs are generated from signatures and then verified with exact counts.
    """
    matches = cooccurrence.find_similar_pairs(
        pairs, "customer_id", "product_id", threshold, min_buyers
    )
    return _with_similarity(matches).withColumnsRenamed(_PRODUCT_COLUMN_ALIASES)


def find_affinity_groups(
    pairs: DataFrame, min_common: int = 3, threshold: float = 0.25
) -> DataFrame:
    """Group sold products into connected components of the thresholded similarity graph."""
    edges = cooccurrence.count_overlaps(
        pairs, "customer_id", "product_id", min_common
    ).where(
        cooccurrence.meets_cosine_threshold(
            "shared", "support_a", "support_b", threshold
        )
    )
    vertices = pairs.select("product_id").distinct()
    components = connected_components(vertices, edges.select("item_a", "item_b"))
    return components.toDF("product_id", "group_id", "group_size")


def neighbours(pairs: DataFrame, n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each product's ``n`` most similar products among those with a common buyer."""
    return _to_neighbour_list(
        cooccurrence.nearest(pairs, "customer_id", "product_id", n)
    )


def similar_products(
    pairs: DataFrame,
    products: DataFrame,
    product_ids: Sequence[int] | None = None,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the ``n`` sold products most similar to each of ``product_ids`` (default: all sold).

    Ties are broken by the lower id, and short lists are padded with zero-similarity products.
    """
    if product_ids is None:
        ranked = _build_all_neighbour_lists(pairs, n)
    else:
        per_product = [
            _build_neighbour_list(pairs, product_id, n)
            for product_id in product_ids or [None]
        ]
        ranked = reduce(DataFrame.union, per_product)
    names = select_product_names(products).toDF("similar_id", "similar_name")
    return (
        _to_neighbour_list(ranked)
        .join(names, "similar_id")
        .select("product_id", "rank_no", "similar_id", "similar_name", "similarity")
    )


def resolve_product_names(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Map each name to its product with the most buyers (lower id on ties), or null if unsold."""
    buyer_counts = select_product_names(products).join(
        count_buyers(pairs), "product_id", "left"
    )
    return buyer_counts.groupBy("product_name").agg(*_name_resolution_aggregates())


def require_known_product(products: DataFrame, name: str | None) -> None:
    """Raise :class:`UnknownProductError` for an unknown name, without scanning any sales."""
    if name is not None and products.where(col("name") == name).isEmpty():
        raise UnknownProductError(f"no product is named {name!r}")


def resolve_target(
    purchases: DataFrame, products: DataFrame, name: str | None = None
) -> TargetProduct | None:
    """Resolve ``name`` to a product, defaulting to the name with the most sales lines.

    ``purchases`` is the output of :func:`~tillwise.operators.interactions.summarize_purchases`.
    Returns None if no name is given and nothing was sold. Warns if the name is ambiguous, and
    raises :class:`UnknownProductError` if it is unknown or was never sold.
    """
    names = select_product_names(products)
    if name is not None:
        names = names.where(col("product_name") == name)
    resolved = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyer_count"), F.sum("line_count").alias("line_count"))
        .join(names, "product_id")
        .groupBy("product_name")
        .agg(F.sum("line_count").alias("line_count"), *_name_resolution_aggregates())
        .orderBy(desc("line_count"), "product_name")
        .first()
    )
    if resolved is None:
        if name is not None:
            raise UnknownProductError(f"no product named {name!r} has been sold")
        return None
    if resolved["ambiguous"]:
        warnings.warn(
            f"{resolved['sold_namesakes']} sold products are named {resolved['product_name']!r};"
            f" using {resolved['product_id']}, which has the most buyers",
            AmbiguousNameWarning,
            stacklevel=2,
        )
    return TargetProduct(
        resolved["product_name"], resolved["product_id"], resolved["ambiguous"]
    )


def recommend_for(
    target: TargetProduct | None,
    pairs: DataFrame,
    products: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the ``n`` products most similar to ``target``, counting overlaps only for its buyers."""
    recommendations = similar_products(
        pairs, products, [target.product_id] if target else [], n
    )
    return recommendations.select(
        "rank_no",
        lit(target and target.name).cast("string").alias("target_name"),
        col("product_id").alias("target_id"),
        lit(bool(target and target.ambiguous)).alias("ambiguous"),
        col("similar_id").alias("product_id"),
        col("similar_name").alias("product_name"),
        "similarity",
    )


def customer_recommendations(
    pairs: DataFrame, neighbour_lists: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products by summed similarity to their purchases.

    ``neighbour_lists`` is the output of :func:`neighbours`. Scores are compared to nine decimal
    places so that floating-point summation order cannot affect tie-breaking.

    Each purchase is shuffled by customer as a single row holding its neighbour array. Candidates
    are then exploded, summed and ranked within the partition. To avoid skew, the candidates of the
    customers with the most products are distributed across tasks instead.
    """
    neighbour_array = collect_list(struct("similar_id", "similarity")).alias("shelf")
    purchases = join_summary(
        pairs,
        neighbour_lists.groupBy("product_id").agg(neighbour_array),
        "product_id",
        "left",
    )
    heavy_customers, *_ = cooccurrence.find_heavy_groups(pairs, "customer_id")
    is_heavy = cooccurrence.heavy_group_bit("customer_id", heavy_customers) != 0
    num_partitions = get_partition_count(
        pairs.sparkSession, pairs.count(), PURCHASES_PER_TASK
    )
    top_n = _rank_candidates(
        purchases.where(~is_heavy).repartition(num_partitions, "customer_id"), n
    )
    return (
        top_n.union(_rank_candidates(purchases.where(is_heavy), n))
        if heavy_customers
        else top_n
    )


def recommend_popular(
    pairs: DataFrame, buyer_counts: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products by buyer count, lower id on ties.

    For a customer who has bought ``m`` products, only the top ``m + n`` best sellers need checking,
    so the work is linear in the number of pairs and avoids a customer-product cross join.
    """
    sort_keys = ["fewer_buyers", "product_id"]
    sliced_counts = slice_hot_groups(
        buyer_counts.withColumn(sort_keys[0], -col("buyer_count")), [], sort_keys
    )
    popularity_ranks = materialize(
        add_running_aggregate(
            sliced_counts, [], sort_keys, "place", "sum", lit(1)
        ).select("place", "product_id", "buyer_count")
    )
    candidate_ranks = (
        pairs.groupBy("customer_id")
        .agg(count("*").alias("owned"))
        .selectExpr(
            "*", f"explode(sequence(1L, owned + {n}, {RANKS_PER_ROW})) AS first"
        )
        .repartition("customer_id", "first")
        .withColumn("last", expr(f"least(first + {RANKS_PER_ROW - 1}, owned + {n})"))
        .selectExpr("customer_id", "explode(sequence(first, last)) AS place")
    )
    unpurchased = candidate_ranks.join(popularity_ranks, "place").join(
        pairs, ["customer_id", "product_id"], "left_anti"
    )
    top_n = get_top_k_per_group(unpurchased, ["customer_id"], ["place"], n)
    return top_n.select("customer_id", "rank_no", "product_id", "buyer_count")


def cold_start_recommendations(
    pairs: DataFrame, products: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend the best sellers in each unsold product's category, ranking its own brand first.

    The result is always a subset of the brand's top ``n`` and the category's top ``n``, so each
    product is joined to at most ``2 * n`` candidates regardless of category size.
    """
    catalogue = materialize(
        products.selectExpr("id AS product_id", "category_id", "brand_id").join(
            count_buyers(pairs), "product_id", "left"
        )
    )
    unsold = catalogue.where("buyer_count IS NULL").drop("buyer_count")
    sold = catalogue.where("buyer_count IS NOT NULL").selectExpr(
        "product_id AS recommended_id", "category_id", "brand_id", "buyer_count"
    )
    popularity_order = [desc("buyer_count"), "recommended_id"]
    brand_keys = ["category_id", "brand_id"]
    brand_matches = join_summary(
        unsold, get_top_k_per_group(sold, brand_keys, popularity_order, n), brand_keys
    )
    sold_renamed = sold.withColumnRenamed("brand_id", "other_brand")
    top_per_category = get_top_k_per_group(
        sold_renamed, ["category_id"], popularity_order, n
    )
    category_matches = join_summary(unsold, top_per_category, "category_id")

    def select_candidates(df: DataFrame, same_brand: bool) -> DataFrame:
        same_brand_col = lit(same_brand).alias("same_brand")
        return df.select("product_id", "recommended_id", same_brand_col, "buyer_count")

    candidates = select_candidates(brand_matches, True).union(
        select_candidates(category_matches.where("brand_id != other_brand"), False)
    )
    top_n = get_top_k_per_group(
        candidates, ["product_id"], [desc("same_brand"), *popularity_order], n
    )
    return top_n.select(
        "product_id", "rank_no", "recommended_id", "same_brand", "buyer_count"
    )


def _rank_candidates(purchases: DataFrame, n: int) -> DataFrame:
    """Rank the neighbours of each customer's purchases by summed similarity.

    Each purchased product is appended to its own neighbour array with a null similarity, which
    marks it for exclusion without an anti join.
    """
    owned_marker = expr(
        "array(struct(product_id AS similar_id, double(NULL) AS similarity))"
    )
    exploded_neighbours = inline(coalesce(concat("shelf", owned_marker), owned_marker))
    is_owned = bool_or(isnull("similarity") & isnotnull("customer_id"))
    candidates = (
        purchases.select("customer_id", exploded_neighbours)
        .groupBy("customer_id", col("similar_id").alias("product_id"))
        .agg(F.sum("similarity").alias("score"), is_owned.alias("owned"))
        .where("score IS NOT NULL AND NOT owned")
    )
    top_n = get_top_k_per_group(
        candidates, ["customer_id"], [F.round("score", 9).desc(), "product_id"], n
    )
    return top_n.select("customer_id", "rank_no", "product_id", "score")


def _build_all_neighbour_lists(pairs: DataFrame, n: int) -> DataFrame:
    # Zero similarities all tie, so only the lowest ids are needed as padding. Their buyer counts
    # are placeholders, since the similarity is zero either way.
    sold = pairs.selectExpr("product_id AS item_a").distinct()
    lowest_ids = [row["item_a"] for row in sold.orderBy("item_a").take(n + 1)]
    padding_pairs = sold.withColumn(
        "item_b", explode(lit(lowest_ids).cast("array<bigint>"))
    )
    padding = padding_pairs.selectExpr(
        "*", "1L AS support_a", "1L AS support_b", "0L AS shared"
    )
    nearest_neighbours = cooccurrence.nearest(pairs, "customer_id", "product_id", n)
    return cooccurrence.merge_neighbours(nearest_neighbours, padding, n)


def _build_neighbour_list(
    pairs: DataFrame, product_id: int | None, n: int
) -> DataFrame:
    """Rank one product's neighbours with a single join, without computing all-pairs similarity."""
    target_id = lit(product_id).cast("long")
    buyers = pairs.where(col("product_id") == target_id).selectExpr(
        "customer_id", "true AS both"
    )
    overlaps = (
        pairs.join(buyers, "customer_id", "left")
        .groupBy(col("product_id").alias("item_b"))
        .agg(count("*").alias("support_b"), count("both").alias("shared"))
    )
    # Sort the target product first so that its buyer count is available, then filter it out.
    sort_order = [col("item_b") != target_id, *cooccurrence.neighbour_sort_order()]
    return (
        get_top_k(overlaps, sort_order, n + 1)
        .withColumns(
            {
                "item_a": target_id,
                "support_a": F.max("shared").over(Window.partitionBy()),
            }
        )
        .where("rank_no > 1 AND support_a > 0")
        .withColumn("rank_no", col("rank_no") - 1)
    )


def _name_resolution_aggregates() -> list[Column]:
    sort_key = when(col("buyer_count") > 0, struct(-col("buyer_count"), "product_id"))
    return [
        F.min(sort_key)["product_id"].alias("product_id"),
        coalesce(F.max("buyer_count"), lit(0)).alias("buyer_count"),
        count("buyer_count").alias("sold_namesakes"),
        (count("buyer_count") > 1).alias("ambiguous"),
    ]


def _with_similarity(overlaps: DataFrame) -> DataFrame:
    return overlaps.withColumn("similarity", cosine("shared", "support_a", "support_b"))


def _to_neighbour_list(ranked: DataFrame) -> DataFrame:
    return _with_similarity(ranked).selectExpr(
        "item_a AS product_id", "rank_no", "item_b AS similar_id", "similarity"
    )
