"""Jobs that publish the dashboard tables. Each job replaces its output atomically."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.operators import demand, profiling, reporting
from tillwise.plans.quality import LOADED_TABLES
from tillwise.plans.shop import Shop
from tillwise.sources.views import register_views
from tillwise.sources.warehouse import Warehouse


def sales_lines_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the order item fact table with customer, time, product and category columns.

    The table is partitioned by month so that queries on a period benefit from partition pruning.
    """
    lines = Shop(spark, data_dir).lines.select(
        "item_id",
        "order_id",
        "customer_id",
        "channel",
        "placed_at",
        "sale_month",
        "product_id",
        "product_name",
        "category_id",
        "quantity",
        "line_total",
    )
    rebalanced = lines.hint("rebalance", "sale_month")
    return Warehouse(spark, output_dir).publish("sales_lines", rebalanced, "sale_month")


def dashboard_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the KPIs: orders, customers, products, revenue and average order value."""
    shop = Shop(spark, data_dir)
    kpis = reporting.compute_kpi_overview(
        shop.orders, shop.table("customers"), shop.products
    )
    return Warehouse(spark, output_dir).publish("kpis", kpis)


def dashboard_chart_series(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the data series of the four report charts for a product name or the best seller."""
    analyses = reporting.run_headline_analyses(
        *Shop(spark, data_dir).sales_tables, name
    )
    return Warehouse(spark, output_dir).publish(
        "chart_series", reporting.build_chart_series(analyses)
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all five dashboard pages in one transaction and return their stored metrics.

    The forecast and recommendations cover the product ``name``, defaulting to the best seller. If
    a given name is unknown or cannot be forecast, the job fails and the previous version is kept.
    The published tables are registered as SQL views.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    analyses = reporting.run_headline_analyses(*shop.sales_tables, name)
    if name is not None:
        demand.require_forecasts(analyses.forecast, name)
    tables = reporting.build_dashboard_tables(
        analyses,
        reporting.compute_kpi_overview(
            shop.orders, shop.table("customers"), shop.products
        ),
        profiling.table_volumes({table: shop.table(table) for table in LOADED_TABLES}),
    )
    with warehouse.transaction() as transaction:
        map_concurrently(
            spark, lambda table: transaction.replace(table, tables[table]), tables
        )
    return reporting.list_dashboard_figures(register_views(warehouse))


def sales_dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish sales metrics for every combination of year, channel and category filters."""
    cube = reporting.sales_cube(Shop(spark, data_dir).lines)
    return Warehouse(spark, output_dir).publish("sales_cube", cube)
