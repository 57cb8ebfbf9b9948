"""Jobs on the current state of the loaded tables: SQL by table name, and sales net of returns."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.concurrency import map_concurrently
from tillwise.defaults import BASELINE_EXPORT, LOYAL_CUSTOMERS, LOYAL_MIN_CATEGORIES
from tillwise.ingest import datasets
from tillwise.operators import customers, returns
from tillwise.operators.sales import sales_lines
from tillwise.sources.archive import open_exports
from tillwise.sources.erp import read_loaded
from tillwise.sources.scratch import materialize
from tillwise.sources.views import run_sql
from tillwise.sources.warehouse import Snapshot, Warehouse

_SALES_TABLES = ("sales_orders", "order_items", "product_variants", "products")
_CORE_TABLES = ("customers", "orders", "order_items", "payments")

CUSTOMER_REPORT_SQL = f"""
    WITH loyal AS (
        SELECT customer_id, row_number() OVER (ORDER BY ticket DESC, customer_id) AS loyal_rank
        FROM (
            SELECT * FROM customer_metrics WHERE category_count >= {LOYAL_MIN_CATEGORIES}
            ORDER BY ticket DESC, customer_id LIMIT {LOYAL_CUSTOMERS}
        )
    ), names AS (
        SELECT try_cast(id AS bigint) AS customer_id, string(min(legal_name)) AS legal_name
        FROM {{customers}} GROUP BY ALL
    )
    SELECT {{export_no}} AS export_no, customer_id, legal_name, revenue, frequency, ticket,
        category_count, loyal_rank, {{core_total}} AS core_total
    FROM customer_metrics LEFT JOIN names USING (customer_id) LEFT JOIN loyal USING (customer_id)"""


def sql_on_current_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each export, publish ``customer_metrics``, and run the customer report in plain SQL.

    This is the refresh loop for a live dashboard: the query references tables by name and sees only
    their current rows after each load attempt. Every run processes all exports. Use the ``sql``
    command to run other queries on ``output_dir`` later without reloading.
    """
    exports = open_exports(spark, data_dir).as_folders()
    warehouse = Warehouse(spark, output_dir)
    definitions = datasets.freeze_schema(exports, warehouse)
    digests = exports.digests(exports.files)
    reports = []
    for export_no in exports.numbers or [BASELINE_EXPORT]:
        datasets.apply_export(exports, export_no, definitions, digests, warehouse)
        snapshot = warehouse.snapshot()
        orders, *other_tables = (
            read_loaded(spark, snapshot, table) for table in _SALES_TABLES
        )
        metrics = customers.customer_metrics(orders, sales_lines(orders, *other_tables))
        warehouse.publish("customer_metrics", metrics)
        reports.append(
            run_sql(
                spark,
                warehouse.root.path,
                _build_customer_report_query(snapshot, export_no),
            )
        )
    return reduce(DataFrame.union, reports)


def net_sales_after_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports and compute sales net of returns by customer, product and month.

    Publishes ``net_sales``, ``net_revenue_by_customer``, ``net_monthly_demand``, and the returned
    items that match no sale as ``unmatched_return_items``.
    """
    warehouse = Warehouse(spark, output_dir)
    datasets.reload_exports(open_exports(spark, data_dir).as_folders(), warehouse)
    with warehouse.transaction() as txn:
        read_table = partial(read_loaded, spark, txn)
        lines = sales_lines(*map(read_table, _SALES_TABLES))
        return_tables = read_table("return_items"), read_table("returns")
        matched = materialize(returns.match_returns(*return_tables, lines))
        txn.replace(
            "net_sales", returns.net_sales(lines, matched.where("reason IS NULL"))
        )
        net_sales = txn.read("net_sales")
        monthly_keys = ["product_id", "sale_month"]
        derived_tables = {
            "net_revenue_by_customer": returns.compute_net_totals(
                net_sales, ["customer_id"], "net_revenue"
            ),
            "net_monthly_demand": returns.compute_net_totals(
                net_sales, monthly_keys, "net_units"
            ),
            "unmatched_return_items": matched.where("reason IS NOT NULL").drop(
                *returns.SALE_KEYS
            ),
        }
        map_concurrently(
            spark, lambda name: txn.replace(name, derived_tables[name]), derived_tables
        )
    return net_sales


def _build_customer_report_query(snapshot: Snapshot, export_no: int) -> str:
    """Build the customer report query, treating tables missing from the snapshot as empty."""
    count_queries = [
        f"(SELECT count(*) FROM {table})" for table in _CORE_TABLES if table in snapshot
    ]
    placeholder_customers = "(SELECT NULL AS id, NULL AS legal_name)"
    return CUSTOMER_REPORT_SQL.format(
        export_no=export_no,
        customers="customers" if "customers" in snapshot else placeholder_customers,
        core_total=" + ".join(count_queries) or "0L",
    )
