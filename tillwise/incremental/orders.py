"""Upsert the order feed into the orders table, instead of reloading the table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise.operators.feed import (
    get_latest_versions,
    get_order_columns,
    filter_rejected_rows,
    filter_valid_rows,
)
from tillwise.operators.joins import join_stored
from tillwise.sources.warehouse import Warehouse

ORDERS_TABLE = "orders"
QUARANTINE_TABLE = "feed_quarantine"


def get_order_changes(stored_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each order's latest valid feed version, if new or strictly newer than the stored row."""
    stored_versions_df = stored_df.selectExpr("id", "updated_at AS stored_at")
    return (
        join_stored(
            get_latest_versions(filter_valid_rows(feed_df)), stored_versions_df, "id"
        )
        .where("stored_at IS NULL OR updated_at > stored_at")
        .selectExpr(
            *get_order_columns(feed_df),
            "if(stored_at IS NULL, 'inserted', 'updated') AS outcome"
        )
    )


def initialize_orders(warehouse: Warehouse, orders_df: DataFrame) -> None:
    """Create the orders table from ``orders_df`` if it does not exist."""
    with warehouse.transaction() as transaction:
        if ORDERS_TABLE not in transaction:
            transaction.replace(
                ORDERS_TABLE, orders_df.withColumn("outcome", lit("kept"))
            )


def merge_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Upsert valid rows and quarantine invalid ones in one transaction, and return the merged table.

    Only changed orders are written, and ``outcome`` records the last operation on each row. The
    merge is idempotent.
    """
    with warehouse.transaction() as transaction:
        changes_df = get_order_changes(transaction.read(ORDERS_TABLE), feed_df)
        transaction.upsert(
            QUARANTINE_TABLE, filter_rejected_rows(feed_df).distinct(), ["feed_id"]
        )
        transaction.upsert(ORDERS_TABLE, changes_df, ["id"])
    return transaction.read(ORDERS_TABLE)
