"""Data quality jobs for the loaded tables: volumes, ranges, outliers and consistency."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.defaults import AS_OF
from tillwise.operators import integrity, profiling
from tillwise.operators.integrity import ForeignKey
from tillwise.plans.shop import Shop
from tillwise.sources.erp import read_as_stored, read_table

LOADED_TABLES = (
    "sales_orders",
    "order_items",
    "product_variants",
    "products",
    "categories",
    "customers",
    "payments",
    "stock_movements",
    "stock_levels",
)

# Tables whose row counts are summed into the control total.
CORE_TABLES = ("customers", "sales_orders", "order_items", "payments")

FOREIGN_KEYS = (
    ForeignKey("sales_orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "sales_orders"),
    ForeignKey("payments", "order_id", "sales_orders"),
    ForeignKey("order_items", "product_variant_id", "product_variants"),
    ForeignKey("stock_movements", "product_variant_id", "product_variants"),
    ForeignKey("stock_levels", "product_variant_id", "product_variants"),
    ForeignKey("product_variants", "product_id", "products"),
    ForeignKey("products", "category_id", "categories"),
)


def table_shape(
    spark: SparkSession, data_dir: str, table: str = "sales_orders"
) -> DataFrame:
    """Return the row and column counts of a table."""
    return profiling.table_shape(read_as_stored(spark, data_dir, table))


def time_range(
    spark: SparkSession, data_dir: str, table: str = "sales_orders"
) -> DataFrame:
    """Return the time range of each timestamp column of a table."""
    return profiling.compute_time_ranges(read_table(spark, data_dir, table))


def numeric_summary(
    spark: SparkSession, data_dir: str, table: str = "sales_orders"
) -> DataFrame:
    """Return the minimum, maximum and mean of each amount column of a table."""
    return profiling.summarize_numeric_columns(read_table(spark, data_dir, table))


def null_counts(
    spark: SparkSession, data_dir: str, table: str = "order_feed"
) -> DataFrame:
    """Count the nulls in each column of a table."""
    return profiling.count_nulls(read_table(spark, data_dir, table))


def invalid_value_counts(
    spark: SparkSession, data_dir: str, table: str = "order_feed"
) -> DataFrame:
    """Count the missing and negative values in each amount column of a table."""
    return profiling.count_invalid_values(read_table(spark, data_dir, table))


def total_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined row count of the core tables as a control total."""
    return profiling.count_total_rows(_tables(spark, data_dir, CORE_TABLES))


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts per loaded table, plus the control total of the core tables."""
    table_dfs = map_concurrently(
        spark, partial(read_as_stored, spark, data_dir), LOADED_TABLES
    )
    volumes = profiling.table_volumes(dict(zip(LOADED_TABLES, table_dfs)))
    core_volumes = volumes.where(volumes["table_name"].isin(*CORE_TABLES))
    return volumes.union(
        core_volumes.selectExpr("'core_total'", "sum(row_count)", "NULL")
    )


def orders_preview(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the first ``n`` orders, to verify that the load preserved types and nulls."""
    return profiling.preview_table(Shop(spark, data_dir).orders, n, order_by="id")


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unvalidated feed's order columns: nulls, cardinality, negatives and ranges."""
    feed = read_table(spark, data_dir, "order_feed")
    return profiling.profile_columns(feed.drop("feed_id", "received_at"))


def future_date_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the range and future-date count of each timestamp column of the fact tables."""
    fact_tables = _tables(
        spark, data_dir, ["sales_orders", "payments", "stock_movements"]
    )
    return profiling.report_per_table(
        fact_tables, lambda df: profiling.count_future_dates(df, as_of=as_of)
    )


def order_total_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order totals, to check whether the mean is representative."""
    return profiling.summarize_order_totals(Shop(spark, data_dir).orders)


def order_total_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with outlier totals, for review before averages are reported."""
    return profiling.find_order_total_outliers(Shop(spark, data_dir).orders)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the loaded tables, which do not enforce referential integrity."""
    return integrity.count_orphan_references(Shop(spark, data_dir).table, FOREIGN_KEYS)


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amounts are internally inconsistent or do not match items or payments."""
    shop = Shop(spark, data_dir)
    return integrity.find_amount_mismatches(
        shop.orders, shop.items, shop.table("payments")
    )


def double_entered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders that were entered under different ids and inflate revenue."""
    return integrity.find_duplicate_orders(Shop(spark, data_dir).orders)


def _tables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
