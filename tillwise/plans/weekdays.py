"""Jobs that find the lowest-revenue weekday in physical stores, including zero-sales days."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import STORE_CHANNEL
from tillwise.operators import weekdays
from tillwise.plans.shop import Shop
from tillwise.sources.warehouse import Warehouse


def calendar_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a calendar dimension covering every day in the order date range."""
    calendar_df = weekdays.build_calendar_dimension(Shop(spark, data_dir).orders)
    return Warehouse(spark, output_dir).publish("calendar", calendar_df)


def daily_sales(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return store order counts and revenue for each day with sales."""
    return weekdays.daily_sales(Shop(spark, data_dir).orders, channel)


def daily_sales_filled(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return store order counts and revenue per calendar day, zero-filling days without sales."""
    orders_df = Shop(spark, data_dir).orders
    return weekdays.fill_daily_sales(
        weekdays.build_calendar_dimension(orders_df),
        weekdays.daily_sales(orders_df, channel),
    )


def weekday_average_sales(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Return mean daily store revenue by weekday, lowest first."""
    averages_df = weekdays.compute_weekday_average_sales(
        daily_sales_filled(spark, data_dir, channel)
    )
    return averages_df.select(
        "rank_no", "weekday_no", "weekday_name", "mean_revenue"
    ).sort("rank_no")


def weekday_sales_report(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Rank weekdays by mean store revenue, both including and excluding zero-sales days."""
    return weekdays.build_weekday_report(Shop(spark, data_dir).orders, channel).sort(
        "rank_no"
    )


def weekday_bias_by_store(
    spark: SparkSession, data_dir: str, channel: str = STORE_CHANNEL
) -> DataFrame:
    """Rank weekdays per store, over the date range from its first sale to its last."""
    store_keys = ["location_id"]
    daily_df = weekdays.daily_sales(Shop(spark, data_dir).orders, channel, store_keys)
    calendar_df = weekdays.build_calendar_dimension(daily_df, "sale_date", store_keys)
    filled_df = weekdays.fill_daily_sales(calendar_df, daily_df, store_keys)
    return weekdays.compute_weekday_bias(filled_df, store_keys).drop(
        "weekday_name", "revenue"
    )
