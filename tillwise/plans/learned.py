"""Jobs that train models on sales data. Predictive jobs also publish evaluation metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import AS_OF, NUM_RECOMMENDATIONS, TEST_MONTHS, TEST_START
from tillwise.functions.dates import add_months, before
from tillwise.models import (
    complements,
    demand,
    lost_sales,
    repurchase,
    segments,
    tastes,
)
from tillwise.operators import holdout
from tillwise.operators.baskets import build_marketplace_baskets, build_order_baskets
from tillwise.operators.demand import monthly_demand
from tillwise.operators.interactions import count_buyers
from tillwise.operators.recommend import recommend_popular
from tillwise.plans.shop import Shop
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse


def learned_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the test months with a single trend and seasonality model across all products.

    Publishes ``learned_forecast_errors``, which compares the model with the moving average.
    """
    end_date = add_months(max(TEST_MONTHS), 1)
    monthly_units = monthly_demand(
        Shop(spark, data_dir).lines, ["product_id", "category_id"], end_date
    )
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace("learned_forecast", demand.learned_forecast(monthly_units))
        forecasts = transaction.read("learned_forecast")
        transaction.replace(
            "learned_forecast_errors", demand.evaluate_forecasts(forecasts)
        )
    return forecasts


def learned_recommendations(
    spark: SparkSession,
    data_dir: str,
    test_start: date = TEST_START,
    output_dir: str | None = None,
    num_neighbours: int = tastes.NUM_NEIGHBOURS,
) -> DataFrame:
    """Train on purchases before ``test_start`` and recommend five new products per customer.

    Publishes ``learned_recommendations_hits``, which compares the model's hits on the holdout set
    with those of the popularity baseline.
    """
    train_df, test_df = holdout.split_purchases(Shop(spark, data_dir).lines, test_start)
    popular_recs = materialize(recommend_popular(train_df, count_buyers(train_df)))
    with Warehouse(spark, output_dir).transaction() as transaction:
        model_recs = tastes.recommend(
            train_df,
            tastes.learn_purchase_probabilities(train_df, num_neighbours),
            popular_recs,
        )
        transaction.replace("learned_recommendations", model_recs)
        recs_by_method = {
            "learned": transaction.read("learned_recommendations"),
            "popularity": popular_recs,
        }
        transaction.replace(
            "learned_recommendations_hits",
            holdout.score_offers(recs_by_method, train_df, test_df),
        )
    return recs_by_method["learned"]


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    k: int = segments.NUM_SEGMENTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster customers by category mix and publish segment sizes and mixes as ``segment_profiles``."""
    assignments = segments.assign_segments(
        segments.compute_customer_mixes(Shop(spark, data_dir).lines), k
    )
    warehouse = Warehouse(spark, output_dir)
    profiles = warehouse.publish(
        "segment_profiles", segments.segment_profiles(assignments)
    )
    return segments.compute_centroid_distances(assignments, profiles)


def repurchase_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TEST_START,
    output_dir: str | None = None,
    training_offsets: Sequence[int] = repurchase.TRAINING_OFFSETS,
) -> DataFrame:
    """Predict next-quarter repurchase propensity and publish the AUC as ``repurchase_quality``."""
    orders = Shop(spark, data_dir).orders
    predictions = repurchase.predict_repurchase_propensity(
        orders, cutoff, training_offsets
    )
    metrics = repurchase.compute_auc(predictions)
    Warehouse(spark, output_dir).publish("repurchase_quality", metrics)
    return predictions


def learned_product_complements(
    spark: SparkSession, data_dir: str, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend complements rather than substitutes for each product, including unsold ones."""
    shop = Shop(spark, data_dir)
    baskets = materialize(build_order_baskets(shop.lines))
    return complements.learn_complements(shop.products, shop.categories, baskets, n)


def lost_sales_estimate(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate sales lost to stockouts per product and month, for use in correcting forecasts."""
    shop = Shop(spark, data_dir)
    movements = shop.table("stock_movements")
    return lost_sales.estimate_lost_sales(
        shop.orders, shop.lines, movements, shop.variants, as_of
    )


def outlet_lost_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate unmet outlet demand per product and month, separating out back orders."""
    shop = Shop(spark, data_dir)
    return lost_sales.estimate_unmet_demand(
        shop.table("outlet_movements"), shop.variants, as_of
    )


def marketplace_complements(
    spark: SparkSession,
    data_dir: str,
    n: int = NUM_RECOMMENDATIONS,
    until: date | None = None,
) -> DataFrame:
    """Recommend marketplace complements for each product, including those never sold there.

    If ``until`` is set, train only on lines sold before that date, leaving the rest as a holdout.
    """
    shop = Shop(spark, data_dir)
    items = shop.table("marketplace_items")
    train_df = items.where(before("sold_at", until)) if until else items
    baskets = materialize(build_marketplace_baskets(train_df, shop.variants))
    return complements.learn_complements(shop.products, shop.categories, baskets, n)
