"""Identify complementary products, as opposed to substitutes, from product text and order baskets.

A product's kind is inferred from its text, and products of the same kind are treated as substitutes.
Basket co-occurrence between kinds provides a prior, which is the only signal for cold-start
products. As a product accumulates sales, its own baskets outweigh that prior.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from tillwise.defaults import NUM_RECOMMENDATIONS
from tillwise.operators.cooccurrence import symmetrize_pairs, count_overlaps
from tillwise.operators.joins import join_summary
from tillwise.operators.ranking import get_top_k_per_group
from tillwise.sources.scratch import materialize

# Weight of the prior, in baskets, for smoothing both per-product rates and the lift between kinds.
PRIOR_BASKETS = 20

# Pairs with fewer shared baskets than this count as neither positive nor negative evidence.
MIN_SHARED_BASKETS = 2


def infer_product_kinds(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each product's ``category`` label and ``kind``, the most distinctive word in its text.

    A distinctive word is frequent in one category and rare in the others. This selects the product
    noun from the name and description in any language, and skips colours, sizes and model names.
    """
    normalized_text = regexp_replace(
        lower(concat_ws(" ", "name", "description")), r"\p{M}", ""
    )
    word = explode(
        array_distinct(regexp_extract_all(normalized_text, lit(r"\p{L}{2,}"), 0))
    )
    words = materialize(products.select("id", "category_id", word.alias("kind")))
    category_shares = products.groupBy("category_id").count()
    category_shares = category_shares.withColumn(
        "share", col("count") / products.agg(count("*")).scalar()
    )
    excess_share = col("uses") / F.sum("uses").over(Window.partitionBy("kind")) - col(
        "share"
    )
    word_scores = (
        words.groupBy("kind", "category_id")
        .agg(count("*").alias("uses"))
        .join(category_shares, "category_id")
        .withColumn("telling", col("uses") * excess_share * F.abs(excess_share))
        .groupBy("kind")
        .agg(F.max("telling").alias("telling"))
    )
    scored_words = join_summary(words, word_scores, "kind")
    return (
        products.select("id", "category_id")
        .join(categories.selectExpr("id AS category_id", "name"), "category_id", "left")
        .selectExpr("id", "concat_ws(' ', 'category', category_id, name) AS category")
        .join(
            get_top_k_per_group(scored_words, ["id"], [desc("telling"), "kind"], 1),
            "id",
            "left",
        )
        .selectExpr("id AS product_id", "category", "coalesce(kind, category) AS kind")
    )


def compute_kind_lifts(
    kinds: DataFrame, baskets: DataFrame, num_baskets: int
) -> DataFrame:
    """Compute the smoothed lift between each ``trait`` and the other kinds that share its baskets.

    A trait is a kind or a category.
    """
    basket_traits = baskets.join(kinds, "product_id").selectExpr(
        "order_id", "explode(array(kind, category)) AS trait"
    )
    pair_counts = count_overlaps(
        materialize(basket_traits.distinct()), "order_id", "trait", MIN_SHARED_BASKETS
    )
    expected_count = f"support_a / {num_baskets} * support_b"
    return symmetrize_pairs(pair_counts).selectExpr(
        "item_a AS trait",
        "item_b AS complement_kind",
        f"(shared + {PRIOR_BASKETS}) / ({expected_count} + {PRIOR_BASKETS}) AS prior_lift",
    )


def learn_complements(
    products: DataFrame,
    categories: DataFrame,
    baskets: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return up to ``n`` complements of a different kind for every product, including unsold ones.

    ``attach_rate`` is the estimated probability that a basket with the product also contains the
    complement, and ``lift`` is its ratio to the complement's base rate. Complements are ranked by
    absolute gain over the base rate. ``baskets`` is the materialized output of
    :func:`~tillwise.operators.baskets.build_order_baskets`.
    """
    num_baskets = max(1, baskets.select("order_id").distinct().count())
    supports = baskets.groupBy("product_id").agg(count("*").alias("support"))
    kinds = materialize(
        infer_product_kinds(products, categories)
        .join(supports, "product_id", "left")
        .fillna(0)
    )
    lifts = materialize(compute_kind_lifts(kinds, baskets, num_baskets))
    # Fall back to the product's category if its kind has no lift estimates.
    known_traits = lifts.selectExpr("trait AS kind", "trait").distinct()
    anchors = join_summary(kinds, known_traits, "kind", "left").selectExpr(
        "product_id", "kind", "support", "coalesce(trait, category) AS trait"
    )
    complements = kinds.where("support > 0").selectExpr(
        "product_id AS complement_id",
        "kind AS complement_kind",
        f"support / {num_baskets} AS base",
    )
    observed_excess = coalesce(col("shared") - col("support") * col("base"), lit(0))
    gain = (observed_excess + PRIOR_BASKETS * _prior_gain()) / (
        col("support") + PRIOR_BASKETS
    )
    scored = (
        _generate_candidates(anchors, complements, lifts, baskets, n)
        .join(anchors, "product_id")
        .join(complements, "complement_id")
        .join(lifts, ["trait", "complement_kind"], "left")
        .withColumn("gain", gain)
        .where("kind != complement_kind AND gain > 0")
    )
    return get_top_k_per_group(
        scored, ["product_id"], [desc("gain"), "complement_id"], n
    ).selectExpr(
        "product_id",
        "rank_no",
        "complement_id",
        "kind",
        "complement_kind",
        "least(base + gain, 1) AS attach_rate",
        "least(base + gain, 1) / base AS lift",
        "if(shared IS NULL, 'text', 'baskets') AS basis",
    )


def _generate_candidates(
    anchors: DataFrame,
    complements: DataFrame,
    lifts: DataFrame,
    baskets: DataFrame,
    n: int,
) -> DataFrame:
    """Return the pairs to score: co-purchased pairs plus the top candidates by prior gain.

    The prior favours each kind's best sellers and ranks them identically for all products with the
    same trait. Taking the top ``2 * n`` leaves ``n`` even after a product's own kind is excluded.
    """
    best_sellers = get_top_k_per_group(
        complements, ["complement_kind"], [desc("base"), "complement_id"], n
    )
    prior_candidates = lifts.join(best_sellers, "complement_kind")
    top_by_prior = get_top_k_per_group(
        prior_candidates, ["trait"], [_prior_gain().desc(), "complement_id"], 2 * n
    )
    pair_counts = count_overlaps(baskets, "order_id", "product_id", MIN_SHARED_BASKETS)
    return (
        join_summary(anchors, top_by_prior, "trait")
        .selectExpr("product_id", "complement_id", "bigint(NULL) AS shared")
        .union(symmetrize_pairs(pair_counts).select("item_a", "item_b", "shared"))
        .groupBy("product_id", "complement_id")
        .agg(F.max("shared").alias("shared"))
    )


def _prior_gain() -> Column:
    return expr("base * (coalesce(prior_lift, 1) - 1)")
