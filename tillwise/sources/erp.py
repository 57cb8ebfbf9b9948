"""Schemas and readers for the ERP tables.

A data directory either contains ``<table>.parquet`` files or directories, or is a warehouse
loaded from exports.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.filesystem import NO_FILE_AGE_LIMIT_OPTIONS, Location
from tillwise.sources.scratch import as_struct, create_literal_df
from tillwise.sources.warehouse import Snapshot, Warehouse

_ORDER_COLUMNS = """
    id bigint, order_number string, channel string, customer_id bigint, salesperson_id bigint,
    location_id bigint, status string, subtotal decimal(18,4), discount_amount decimal(18,4),
    total decimal(18,4), placed_at timestamp_ntz, created_at timestamp_ntz,
    updated_at timestamp_ntz"""

SCHEMAS = {
    "sales_orders": _ORDER_COLUMNS,
    "order_feed": f"feed_id bigint, {_ORDER_COLUMNS}, received_at timestamp_ntz",
    "order_items": """
        id bigint, order_id bigint, product_variant_id bigint, quantity int,
        unit_price decimal(18,4), icms_rate decimal(18,4), ipi_rate decimal(18,4),
        line_total decimal(18,4)""",
    "product_variants": """
        id bigint, product_id bigint, sku string, barcode_ean string, sale_price decimal(18,4),
        cost_price decimal(18,4), weight_kg decimal(18,4), icms_rate decimal(18,4),
        ipi_rate decimal(18,4), is_active boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "products": """
        id bigint, name string, description string, brand_id bigint, category_id bigint,
        ncm_code int, unit_of_measure string, is_active boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "categories": """
        id bigint, name string, slug string, parent_category_id bigint, is_active boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "customers": """
        id bigint, person_type string, legal_name string, trade_name string, tax_id string,
        state_registration string, email string, phone string, is_active boolean,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "payments": """
        id bigint, order_id bigint, method string, installments int, amount decimal(18,4),
        status string, paid_at timestamp_ntz, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "stock_movements": """
        id bigint, product_variant_id bigint, location_id bigint, movement_type string,
        quantity decimal(18,4), reference_table string, reference_id bigint, employee_id bigint,
        notes string, occurred_at timestamp_ntz, created_at timestamp_ntz""",
    "stock_levels": """
        product_variant_id bigint, location_id bigint, quantity_on_hand decimal(18,4),
        reorder_point string, updated_at timestamp_ntz""",
    "outlet_movements": """
        id bigint, product_variant_id bigint, location_id bigint, movement_type string,
        quantity decimal(18,4), occurred_at timestamp_ntz""",
    "marketplace_items": """
        id bigint, basket_id bigint, product_variant_id bigint, quantity int,
        sold_at timestamp_ntz""",
    "export_files": "file_id bigint, export_no int, file_name string, header_text string",
    "export_records": "record_id bigint, file_id bigint, record_text string",
}

# Tables available only as CSV exports, limited to the columns in use.
EXPORT_ONLY_SCHEMAS = {
    "returns": "id bigint",
    "return_items": """
        id bigint, return_id bigint, order_item_id bigint, quantity decimal(18,4), action string,
        unit_refund_amount decimal(18,4)""",
}

# Maps ERP table names to CSV export names, where the two differ.
_EXPORT_TABLE_NAMES = {"sales_orders": "orders"}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    location = _get_table_location(spark, data_dir, table)
    if snapshot := _get_fallback_snapshot(location, data_dir):
        return read_loaded(spark, snapshot, table)
    return spark.read.schema(SCHEMAS[table]).parquet(location.pattern)


def read_as_stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with the schema stored in its files, for audits."""
    location = _get_table_location(spark, data_dir, table)
    if snapshot := _get_fallback_snapshot(location, data_dir):
        return snapshot.read(_EXPORT_TABLE_NAMES.get(table, table))
    return spark.read.parquet(location.pattern)


def read_loaded(spark: SparkSession, snapshot: Snapshot, table: str) -> DataFrame:
    """Read a table loaded from exports, cast to its declared types; empty if it is missing."""
    schema = as_struct((SCHEMAS | EXPORT_ONLY_SCHEMAS)[table])
    export_name = _EXPORT_TABLE_NAMES.get(table, table)
    if export_name not in snapshot:
        return create_literal_df(spark, [], schema)
    df = snapshot.read(export_name)
    types = {field.name: field.dataType.simpleString() for field in schema}
    declared_columns = (column for column in df.columns if column in types)
    return df.selectExpr(
        *(
            f"cast({column} AS {types[column]}) AS {column}"
            for column in declared_columns
        )
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files, limited to ``batch_bytes`` per micro-batch."""
    location = _get_table_location(spark, data_dir, table)
    # The file source requires a directory or a glob, so a single file is addressed with a glob.
    path = location.pattern if location.is_folder() else f"{location.pattern[:-1]}[t]"
    rate_limits = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**NO_FILE_AGE_LIMIT_OPTIONS, **rate_limits)
        .parquet(path)
    )


def _get_table_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    return Location(spark, data_dir) / f"{table}.parquet"


def _get_fallback_snapshot(location: Location, data_dir: str) -> Snapshot | None:
    if location.exists():
        return None
    snapshot = Warehouse(location.spark, data_dir).snapshot()
    return snapshot if snapshot.version else None
