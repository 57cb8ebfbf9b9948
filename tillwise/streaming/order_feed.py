"""Streaming queries over the order feed. They use no watermarks, so late data is never dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    lpad,
    shiftright,
    struct,
    substr,
    to_json,
)
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions import money
from tillwise.functions.dates import from_microseconds, to_microseconds
from tillwise.operators.feed import (
    get_latest_versions,
    deduplicate_deliveries,
    hourly_quality,
    filter_rejected_rows,
    filter_valid_rows,
)
from tillwise.operators.weekdays import daily_sales
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Transaction, Warehouse
from tillwise.streaming.sink import start_transactional_sink, start_upsert_sink
from tillwise.streaming.state import aggregate_with_state

CURRENT_ORDERS = "current_orders"
REJECTED_ORDERS = "rejected_orders"
HOURLY_QUALITY = "hourly_quality"
DAILY_SALES = "daily_store_sales"

# Orders whose IDs differ only in this many low-order bits share a state row.
_BUCKET_SHIFT_BITS = 5


def start_current_orders_stream(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid version and the distinct version count of each order."""
    latest_df = get_latest_versions(deduplicate_deliveries(filter_valid_rows(feed)))
    return start_upsert_sink(latest_df, warehouse, CURRENT_ORDERS, ["id"], every)


def start_rejected_orders_stream(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write invalid feed records to a quarantine table, deduplicating redeliveries."""
    rejected_df = filter_rejected_rows(feed)
    warehouse.ensure({REJECTED_ORDERS: rejected_df.schema})

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(REJECTED_ORDERS, batch_df.distinct(), ["feed_id"])

    return start_transactional_sink(
        rejected_df, warehouse, REJECTED_ORDERS, process_batch, every
    )


def start_hourly_quality_stream(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain data quality counts for each hour in which records arrived."""
    return start_upsert_sink(
        hourly_quality(feed), warehouse, HOURLY_QUALITY, ["hour_start"], every
    )


def start_daily_sales_stream(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain daily order counts and revenue per store, including corrections to earlier days.

    The state holds each order's latest version. An update emits both the old version, to be
    retracted, and the new one, so an order can move to another day, store or channel.
    """
    store_keys = ["location_id"]
    daily_keys = ["location_id", "sale_date"]
    warehouse.ensure({DAILY_SALES: daily_sales(feed, keys=store_keys).schema})

    # Serialize each version as a string prefixed with its sort keys, so that max picks the latest.
    sort_keys = (
        _to_sort_key(to_microseconds("updated_at")),
        _to_sort_key(col("feed_id")),
    )
    placed_micros = to_microseconds("placed_at").alias("placed")
    payload = struct("channel", "location_id", "total", placed_micros)
    versions_df = filter_valid_rows(feed).select(
        shiftright("id", _BUCKET_SHIFT_BITS).alias("neighbours"),
        "id",
        concat(*sort_keys, to_json(payload)).alias("version"),
    )
    changes_df = aggregate_with_state(
        versions_df, "neighbours", ["id"], version="max"
    ).where("status != 'kept'")
    payload_schema = (
        f"channel string, location_id bigint, total {money.AMOUNT_TYPE}, placed bigint"
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        orders_df = materialize(
            batch_df.select(
                "status",
                from_json(substr("version", lit(33)), payload_schema).alias("o"),
            )
            .select("status", "o.*")
            .withColumn("placed_at", from_microseconds("placed"))
        )
        retractions_df = daily_sales(orders_df.where("status = 'old'"), keys=store_keys)
        daily_totals_df = (
            transaction.read(DAILY_SALES)
            .union(retractions_df.selectExpr(*daily_keys, "-order_count", "-revenue"))
            .union(daily_sales(orders_df.where("status = 'new'"), keys=store_keys))
            .groupBy(*daily_keys)
            .agg(
                F.sum("order_count").alias("order_count"),
                money.total("revenue").alias("revenue"),
            )
        )
        transaction.replace(DAILY_SALES, daily_totals_df.where("order_count > 0"))

    return start_transactional_sink(
        changes_df, warehouse, DAILY_SALES, process_batch, every
    )


def _to_sort_key(value: Column) -> Column:
    """Encode a bigint as a 16-character hex string that preserves its sort order."""
    return lpad(F.hex(value.bitwiseXOR(lit(-(2**63)))), 16, "0")
