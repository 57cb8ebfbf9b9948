"""Jobs that load the CSV exports into typed tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import BASELINE_EXPORT
from tillwise.ingest import datasets, insights, quarantine
from tillwise.ingest.definitions import ORDERS, ORDERS_FILE, build_table_definitions
from tillwise.ingest.inference import infer_profile
from tillwise.ingest.loader import LoadRejected, validate_definitions, load_files
from tillwise.sources.archive import FOLDER_PREFIX, open_exports
from tillwise.sources.exports import Exports
from tillwise.sources.scratch import create_literal_df
from tillwise.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def table_create(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Drop and recreate an empty typed table for each baseline file, and list the columns.

    If names collide, no tables are created. Validation errors are returned in the ``problem``
    column, or raised if ``must_load`` is set.
    """
    exports = open_exports(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    files = exports.files_of(BASELINE_EXPORT)
    definitions = build_table_definitions(infer_profile(exports, files).collect())
    result_schema = "table_name string, ordinal int, column_name string, data_type string, problem string"
    try:
        validate_definitions({file: definitions[file.name] for file in files})
    except LoadRejected as error:
        if must_load:
            raise
        return create_literal_df(
            spark, [(*[None] * 4, message) for message in error.problems], result_schema
        )
    with warehouse.transaction() as transaction:
        for definition in definitions.values():
            transaction.create(definition.name, definition.schema)
    snapshot = warehouse.snapshot()
    columns = [
        (file.table_name, ordinal, field.name, field.dataType.simpleString(), None)
        for file in files
        for ordinal, field in enumerate(snapshot.schema(file.table_name), 1)
    ]
    return create_literal_df(spark, columns, result_schema)


def load_orders_typed(
    spark: SparkSession,
    data_dir: str,
    export_no: int = 2,
    output_dir: str | None = None,
    must_load: bool = False,
) -> DataFrame:
    """Overwrite the orders table with one export's orders file and return the loaded rows.

    Any invalid record rejects the whole file and leaves the table unchanged. In that case the
    result is empty, or ``LoadRejected`` is raised if ``must_load`` is set.
    """
    exports = open_exports(spark, data_dir)
    folders = exports.as_folders(
        [f for f in exports.files_of(export_no) if f.name == ORDERS_FILE]
    )
    try:
        if not folders.files:
            raise LoadRejected([f"export {export_no} has no {ORDERS_FILE}"])
        with Warehouse(spark, output_dir).transaction() as transaction:
            load_files(folders, dict.fromkeys(folders.files, ORDERS), transaction)
    except LoadRejected as error:
        if must_load:
            raise
        _log.error("the orders were not loaded: %s", error)
        return create_literal_df(spark, [], ORDERS.schema)
    return transaction.read(ORDERS.name)


def load_with_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid records of every orders file and quarantine invalid ones with a reason."""
    exports = open_exports(spark, data_dir)
    result_df = quarantine.load_with_quarantine(
        exports, exports.files_named(ORDERS_FILE), ORDERS, Warehouse(spark, output_dir)
    )
    return result_df.withColumnRenamed("id", "order_id")


def load_export_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each export atomically with its own inferred schema and reconcile the row counts."""
    folders = open_exports(spark, data_dir).as_folders()
    return datasets.load_exports(
        folders, _create_export_warehouses(folders, output_dir)
    ).drop("problems")


def load_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any exports not yet loaded, then reconcile each export's records with the loaded rows."""
    exports = open_exports(spark, data_dir)
    targets = _create_export_warehouses(exports, output_dir) or {
        BASELINE_EXPORT: Warehouse(spark)
    }
    empty_targets = {
        export_no: target
        for export_no, target in targets.items()
        if not target.snapshot().version
    }
    datasets.load_exports(exports, empty_targets)
    reports = (
        datasets.reconcile(exports, export_no, target).selectExpr(
            f"{export_no} AS export_no", "*"
        )
        for export_no, target in targets.items()
    )
    return reduce(DataFrame.union, reports)


def reload_exports_atomic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports in order with the first one's schema, reporting table state after each."""
    folders = open_exports(spark, data_dir).as_folders()
    return datasets.reload_exports(folders, Warehouse(spark, output_dir)).drop(
        "problems"
    )


def exports_to_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from raw CSV files to the executive insights."""
    folders = open_exports(spark, data_dir).as_folders()
    return insights.exports_to_insights(folders, Warehouse(spark, output_dir))


def _create_export_warehouses(
    exports: Exports, output_dir: str | None
) -> dict[int, Warehouse]:
    root = Warehouse(exports.spark, output_dir).root
    return {
        n: Warehouse(exports.spark, f"{root}/{FOLDER_PREFIX}{n}")
        for n in exports.numbers
    }
