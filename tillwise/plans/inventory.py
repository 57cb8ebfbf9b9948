"""Jobs for stock reconciliation, stock cover and stockouts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import AS_OF
from tillwise.operators import inventory
from tillwise.plans.shop import Shop


def stock_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock counts that do not match the movement ledger."""
    shop = Shop(spark, data_dir)
    return inventory.find_ledger_mismatches(
        shop.table("stock_levels"), shop.table("stock_movements")
    )


def stock_cover_risk(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report stockout risk, idle stock and reorder quantities from stock and forecast demand."""
    shop = Shop(spark, data_dir)
    stock_levels = shop.table("stock_levels")
    return inventory.compute_stock_cover(
        shop.products, shop.variants, stock_levels, shop.lines, as_of
    )


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout periods per variant and location, during which sales understate demand."""
    return inventory.stockout_periods(Shop(spark, data_dir).table("stock_movements"))
