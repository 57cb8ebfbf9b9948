"""End-to-end pipeline from raw CSV folders to the board report findings."""

from functools import partial

from pyspark.sql import DataFrame

from tillwise.ingest.datasets import read_frozen_profile, reload_exports
from tillwise.ingest.ddl import write_ddl_scripts
from tillwise.operators.reporting import summarize_board_findings, run_headline_analyses
from tillwise.sources.erp import read_loaded
from tillwise.sources.exports import Exports
from tillwise.sources.warehouse import Warehouse

# No file-derived table can have this name.
FINDINGS_TABLE = "_findings"


def exports_to_insights(
    exports: Exports, warehouse: Warehouse, product_name: str | None = None
) -> DataFrame:
    """Load the exports, write ``schema.sql``, analyse the loaded tables and publish the findings.

    The forecast and recommendations are for ``product_name``, which defaults to the best seller.
    The pipeline can be safely interrupted and restarted at any point.
    """
    reload_exports(exports, warehouse)
    snapshot = warehouse.snapshot()
    write_ddl_scripts(
        read_frozen_profile(snapshot), (warehouse.root / "schema.sql").path
    )
    read_table = partial(read_loaded, warehouse.spark, snapshot)
    sales_tables = map(
        read_table, ["sales_orders", "order_items", "product_variants", "products"]
    )
    findings = summarize_board_findings(
        run_headline_analyses(*sales_tables, product_name), read_table("categories")
    )
    return warehouse.publish(FINDINGS_TABLE, findings)
