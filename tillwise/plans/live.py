"""Incremental and streaming jobs that update tables as data arrives.

Each job processes the data that arrived since its last run with the same ``output_dir``, then
returns its table. The queries in :mod:`tillwise.streaming` can also run continuously.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tillwise.functions.dates import before
from tillwise.incremental import orders, similarity
from tillwise.ingest.definitions import ORDERS_FILE
from tillwise.operators.interactions import get_customer_product_pairs
from tillwise.operators.sales import sales_lines
from tillwise.plans.shop import Shop
from tillwise.sources.archive import ExportArchive, open_exports
from tillwise.sources.erp import stream_table
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import order_feed, order_files, sales
from tillwise.streaming.sink import await_all_queries

# Process a feed backlog in micro-batches of this size to limit reprocessing after a failure.
FEED_BATCH_BYTES = 256 * 1024**3


def merge_order_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed orders into a copy of the loaded orders, avoiding a full reload."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders.initialize_orders(warehouse, shop.orders)
    return orders.merge_feed(warehouse, shop.table("order_feed"))


def incremental_similarity_refresh(
    spark: SparkSession,
    data_dir: str,
    entered_from: date = date(2026, 7, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge orders created on or after ``entered_from`` into the stored similarities.

    Returns the entries that increased. If no state exists yet, it is first initialized from the
    orders created before that date.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def get_purchases(order_filter: Column) -> DataFrame:
        lines = sales_lines(
            shop.orders.where(order_filter), shop.items, shop.variants, shop.products
        )
        return get_customer_product_pairs(lines)

    is_before_cutoff = before("created_at", entered_from)
    if similarity.PURCHASES_TABLE not in warehouse.snapshot():
        similarity.build_state(warehouse, get_purchases(is_before_cutoff))
    return similarity.merge_purchases(warehouse, get_purchases(~is_before_cutoff))


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each orders file exactly once into a typed table, restoring archived files first."""
    root = Warehouse(spark, output_dir).root
    exports = open_exports(spark, data_dir)
    input_dir = data_dir
    landing_dir = root / "landed_orders"
    if isinstance(exports, ExportArchive):
        exports.restore(exports.files_named(ORDERS_FILE), root / "inbox")
        input_dir = (root / "inbox").path
    await_all_queries(
        order_files.start_order_ingestion_stream(spark, input_dir, landing_dir.path)
    )
    return order_files.landed_orders(spark, landing_dir.path)


def stream_order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each order from the feed and quarantine invalid rows."""
    feed = _read_feed_stream(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        order_feed.start_current_orders_stream(feed, warehouse),
        order_feed.start_rejected_orders_stream(feed, warehouse),
    )
    return warehouse.read(order_feed.CURRENT_ORDERS)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the order feed stream, aggregated by hour."""
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        order_feed.start_hourly_quality_stream(
            _read_feed_stream(spark, data_dir), warehouse
        )
    )
    return warehouse.read(order_feed.HOURLY_QUALITY)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each store's daily revenue as orders are added and corrected."""
    warehouse = Warehouse(spark, output_dir)
    await_all_queries(
        order_feed.start_daily_sales_stream(
            _read_feed_stream(spark, data_dir), warehouse
        )
    )
    return warehouse.read(order_feed.DAILY_SALES)


def stream_customer_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each customer's average order value and diversity, and record when they qualify as loyal."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    orders_stream = stream_table(spark, data_dir, "sales_orders")
    await_all_queries(
        sales.start_customer_metrics_stream(
            orders_stream, shop.items, shop.variants, shop.products, warehouse
        )
    )
    return warehouse.read(sales.CUSTOMER_METRICS)


def stream_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly demand and the next month's baseline forecast as order items arrive."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    items_stream = stream_table(spark, data_dir, "order_items")
    await_all_queries(
        sales.start_monthly_demand_stream(
            shop.orders, items_stream, shop.variants, shop.products, warehouse
        )
    )
    return warehouse.read(sales.MONTHLY_DEMAND)


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the order and payment streams, and flag orders not settled within a week."""
    warehouse = Warehouse(spark, output_dir)
    streams = [
        stream_table(spark, data_dir, table) for table in ("sales_orders", "payments")
    ]
    await_all_queries(sales.start_settlements_stream(*streams, warehouse))
    return warehouse.read(sales.SETTLEMENTS)


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "order_feed", FEED_BATCH_BYTES)
