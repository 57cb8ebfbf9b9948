"""Jobs for product similarity, market basket analysis and customer recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import NUM_RECOMMENDATIONS, TEST_START
from tillwise.operators import baskets, holdout, interactions, recommend
from tillwise.plans.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse


def customer_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (customer, product) purchase pairs."""
    return interactions.get_customer_product_pairs(Shop(spark, data_dir).lines)


def sold_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and name of every product with at least one sale."""
    shop = Shop(spark, data_dir)
    return interactions.get_sold_product_names(shop.lines, shop.products)


def interaction_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interaction matrix's size and density, to check before computing similarities."""
    return interactions.compute_interaction_shape(
        customer_product_pairs(spark, data_dir)
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each customer's products, with 0/1 indicators for the ``top_n`` best sellers."""
    pairs = _pairs(spark, data_dir)
    return interactions.build_interaction_matrix(
        pairs, interactions.get_best_sellers(pairs, top_n)
    )


def product_buyer_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sold product with its name and the customers who bought it."""
    pairs = customer_product_pairs(spark, data_dir)
    return interactions.build_product_buyer_vectors(
        pairs, Shop(spark, data_dir).products
    )


def resolve_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name to the id used for recommendations, flagging ambiguous names."""
    pairs = customer_product_pairs(spark, data_dir)
    return recommend.resolve_product_names(pairs, Shop(spark, data_dir).products)


def product_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every product pair with at least one common buyer."""
    return recommend.product_cosine_similarity(_pairs(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly similar product pairs without comparing all co-purchases."""
    similar_pairs = recommend.find_strongly_similar_products(_pairs(spark, data_dir))
    return similar_pairs.drop("common_buyers").withColumnRenamed(
        "similarity", "similarity_estimate"
    )


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share buyers, for merchandising and campaigns."""
    return recommend.find_affinity_groups(_pairs(spark, data_dir))


def similar_products(
    spark: SparkSession,
    data_dir: str,
    n: int = NUM_RECOMMENDATIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish "customers also bought" recommendations for every sold product."""
    products = Shop(spark, data_dir).products
    recommendations = recommend.similar_products(_pairs(spark, data_dir), products, n=n)
    return Warehouse(spark, output_dir).publish("similar_products", recommendations)


def recommend_by_name(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the products most often bought by buyers of ``name``, by default the best seller.

    Warns if the name matches several sold products and raises an error if it matches none.
    """
    shop = Shop(spark, data_dir)
    recommend.require_known_product(shop.products, name)
    purchases = materialize(interactions.summarize_purchases(shop.lines))
    target = recommend.resolve_target(purchases, shop.products, name)
    return recommend.recommend_for(target, purchases, shop.products, n).sort("rank_no")


def customer_recommendations(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend new products to each customer from the nearest neighbours of their purchases."""
    pairs = _pairs(spark, data_dir)
    return recommend.customer_recommendations(pairs, recommend.neighbours(pairs), n)


def cold_start_recommendations(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Build recommendations for each product without sales, based on its category and brand."""
    pairs = customer_product_pairs(spark, data_dir)
    return recommend.cold_start_recommendations(
        pairs, Shop(spark, data_dir).products, n
    )


def recommender_holdout(
    spark: SparkSession, data_dir: str, test_start: date = TEST_START
) -> DataFrame:
    """Evaluate the similarity recommender against a popularity baseline on a temporal holdout."""
    train_df, test_df = holdout.split_purchases(Shop(spark, data_dir).lines, test_start)
    returning_train_df = materialize(
        holdout.filter_returning_customers(train_df, test_df)
    )
    recs_by_method = {
        "similarity": recommend.customer_recommendations(
            returning_train_df, recommend.neighbours(train_df)
        ),
        "popularity": recommend.recommend_popular(
            returning_train_df, interactions.count_buyers(train_df)
        ),
    }
    return holdout.score_offers(recs_by_method, returning_train_df, test_df)


def basket_complements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely complements: products that co-occur in orders more often than by chance."""
    return baskets.basket_complements(_load_baskets(spark, data_dir))


def frequent_product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products, as candidates for bundles."""
    return baskets.find_frequent_bundles(_load_baskets(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(customer_product_pairs(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(baskets.build_order_baskets(Shop(spark, data_dir).lines))
