"""Customer analytics jobs: metrics, loyalty, category mix, retention and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import LOYAL_CUSTOMERS, LOYAL_MIN_CATEGORIES
from tillwise.operators import customers, identity
from tillwise.plans.shop import Shop
from tillwise.sources.scratch import materialize


def customer_revenue_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order count for each customer with at least one order."""
    return customers.compute_customer_revenue_frequency(Shop(spark, data_dir).orders)


def customer_category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct categories each customer has bought from."""
    return customers.count_customer_categories(Shop(spark, data_dir).lines)


def customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, order count, average ticket and category diversity per customer."""
    shop = Shop(spark, data_dir)
    return customers.customer_metrics(shop.orders, shop.lines)


def loyal_customers(
    spark: SparkSession,
    data_dir: str,
    min_categories: int = LOYAL_MIN_CATEGORIES,
    k: int = LOYAL_CUSTOMERS,
) -> DataFrame:
    """Return the top customers by average ticket among those who buy from enough categories."""
    return customers.loyal_customers(
        customer_metrics(spark, data_dir), min_categories, k
    )


def cohort_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units bought by loyal customers in each category."""
    shop = Shop(spark, data_dir)
    return customers.sum_cohort_category_units(
        *_load_loyal_customers_and_mix(shop), shop.categories
    )


def loyal_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category from which loyal customers buy the most units."""
    shop = Shop(spark, data_dir)
    return customers.top_category(*_load_loyal_customers_and_mix(shop), shop.categories)


def loyal_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the category mix of loyal customers with that of all customers."""
    shop = Shop(spark, data_dir)
    return customers.compare_loyal_category_mix(
        *_load_loyal_customers_and_mix(shop), shop.categories
    )


def loyal_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers outside the loyal cohort by the similarity of their category mix to it."""
    return customers.score_lookalikes(
        *_load_loyal_customers_and_mix(Shop(spark, data_dir))
    )


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of customers grouped by first purchase month."""
    return customers.build_retention_cohorts(Shop(spark, data_dir).orders)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate registrations of the same customer, which split their loyalty metrics."""
    return identity.cluster_customer_identities(
        Shop(spark, data_dir).table("customers")
    )


def _load_loyal_customers_and_mix(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Return the loyal customers and every customer's category mix, scanning the items once."""
    category_mix = materialize(customers.compute_category_mix(shop.lines))
    return (
        customers.loyal_customers(
            customers.customer_metrics(shop.orders, category_mix)
        ),
        category_mix,
    )
