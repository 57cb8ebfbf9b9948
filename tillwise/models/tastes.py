"""Item-based collaborative filtering using conditional purchase probabilities.

Implements the model of Deshpande and Karypis ("Item-based top-N recommendation algorithms",
2004). Unlike matrix factorization, it never scores every product for every customer: each
purchase casts a weighted vote only for that product's nearest neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tillwise.defaults import NUM_RECOMMENDATIONS
from tillwise.operators.cooccurrence import nearest
from tillwise.operators.joins import join_summary
from tillwise.operators.ranking import get_top_k_per_group
from tillwise.session import get_partition_count

NUM_NEIGHBOURS = 20

# Pseudo-count added to each product's buyers to shrink probabilities estimated from rare products.
PRIOR_BUYERS = 5

# Target purchases per aggregation task; a customer with more is split across several tasks.
PURCHASES_PER_TASK = 50_000


def learn_purchase_probabilities(
    purchases: DataFrame, num_neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Estimate the probability (``chance``) that a product's buyer also buys each neighbour."""
    return nearest(purchases, "customer_id", "product_id", num_neighbours).selectExpr(
        "item_a AS product_id",
        "item_b AS offered_id",
        f"shared / (support_a + {PRIOR_BUYERS}) AS chance",
    )


def recommend(
    purchases: DataFrame,
    probabilities: DataFrame,
    popular: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return each customer's top ``n`` unpurchased products, ranked by summed probability.

    ``popular`` is the output of :func:`~tillwise.operators.recommend.recommend_popular`. Those
    products have their overall purchase rate added to their score, which backfills short lists.

    Each purchase's votes are shuffled as a single row and exploded only after repartitioning.
    """
    customer_count = purchases.agg(count_distinct("customer_id")).scalar()
    votes_by_product = probabilities.groupBy("product_id").agg(
        collect_list(_vote_struct("offered_id", col("chance"))).alias("votes")
    )
    popularity_vote = array(
        _vote_struct("product_id", col("buyer_count") / customer_count)
    )
    # A null probability marks an already purchased product for exclusion.
    owned_marker = array(_vote_struct("product_id", lit(None)))
    votes = (
        join_summary(purchases, votes_by_product, "product_id")
        .select("customer_id", "votes")
        .union(popular.select("customer_id", popularity_vote))
        .union(
            purchases.where("customer_id IS NOT NULL").select(
                "customer_id", owned_marker
            )
        )
    )
    scores = (
        _partition_votes(votes, purchases)
        .groupBy("customer_id", "part", "product_id")
        .agg(
            F.round(F.sum("chance"), 9).alias("score"),
            bool_or(isnull("chance")).alias("owned"),
        )
        .where("NOT owned")
    )
    top_products = get_top_k_per_group(
        scores, ["customer_id"], [desc("score"), "product_id"], n
    )
    return top_products.select("customer_id", "rank_no", "product_id", "score")


def _vote_struct(product_col: str, probability: Column) -> Column:
    return struct(
        col(product_col).alias("product_id"), probability.cast("double").alias("chance")
    )


def _partition_votes(votes: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per vote, partitioned by customer and product hash bucket (``part``)."""
    skewed_customers = (
        purchases.groupBy("customer_id")
        .agg(ceil(count("*") / PURCHASES_PER_TASK).alias("parts"))
        .where("parts > 1")
    )
    bucket_votes_sql = (
        "filter(votes, vote -> pmod(xxhash64(vote.product_id), parts) = part)"
    )
    num_partitions = get_partition_count(
        purchases.sparkSession, purchases.count(), PURCHASES_PER_TASK
    )
    return (
        join_summary(votes, skewed_customers, "customer_id", "left")
        .withColumn("part", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        .withColumn("votes", expr(f"if(parts IS NULL, votes, {bucket_votes_sql})"))
        .where("size(votes) > 0")
        .select("customer_id", "part", "votes.product_id", "votes.chance")
        .repartition(num_partitions, "customer_id", "part")
        .select("customer_id", "part", inline(arrays_zip("product_id", "chance")))
    )
