"""Load the valid records of malformed files, and quarantine the rest with a rejection reason."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillwise.concurrency import map_concurrently
from tillwise.ingest.conversion import ERROR_COLUMN, cast_records
from tillwise.ingest.definitions import TableDefinition
from tillwise.ingest.loader import LoadRejected
from tillwise.operators.joins import join_summary
from tillwise.sources.exports import ExportFile, Exports, parse_fields
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import Warehouse

_SOURCE_COLUMNS = ["export_no", "record_id", "record_text"]


def classify_records(
    exports: Exports, files: Sequence[ExportFile], table: TableDefinition
) -> DataFrame:
    """Return each record, raw and typed, with a ``verdict``: its error, ``duplicate_key`` or ``loaded``.

    Valid records are deduplicated by key, keeping the first in each file. The table must have a key.
    """
    raw_df = exports.texts(files).join(exports.listing(files), "file_id")
    typed_df = materialize(
        cast_records(parse_fields(raw_df, len(table.columns)), table, *_SOURCE_COLUMNS)
    )
    duplicate_keys = (
        typed_df.where(f"{ERROR_COLUMN} IS NULL")
        .groupBy("export_no", table.key)
        .agg(F.min("record_id").alias("_first"), count("*").alias("_copies"))
        .where("_copies > 1")
    )
    verdict = (
        f"coalesce({ERROR_COLUMN}, if(record_id > _first, 'duplicate_key', 'loaded'))"
    )
    return join_summary(
        typed_df, duplicate_keys, ["export_no", table.key], "left"
    ).select(*_SOURCE_COLUMNS, *table.column_names, expr(verdict).alias("verdict"))


def load_with_quarantine(
    exports: Exports,
    files: Sequence[ExportFile],
    table: TableDefinition,
    warehouse: Warehouse,
) -> DataFrame:
    """Atomically publish ``<table>_<export>`` for each file and a shared ``<table>_quarantine``.

    Returns (record_id, export_no, key, verdict) as read back from those tables, after reconciling
    their total row count with the source.
    """
    classified_df = classify_records(exports, files, table)
    result_columns = ["record_id", "export_no", table.key, "verdict"]
    quarantine_table = f"{table.name}_quarantine"
    target_tables = {f"{table.name}_{file.export_no}": file.export_no for file in files}
    outputs = {
        quarantine_table: classified_df.where("verdict != 'loaded'").select(
            *result_columns, "record_text"
        )
    }
    for name, export_no in target_tables.items():
        valid_df = classified_df.where(
            f"verdict = 'loaded' AND export_no = {export_no}"
        )
        outputs[name] = valid_df.select(*table.column_names, "record_id", "export_no")
    with warehouse.transaction() as transaction:
        map_concurrently(
            exports.spark,
            lambda name: transaction.replace(name, outputs[name]),
            outputs,
        )
        staged_dfs = [
            transaction.read(name).withColumn("verdict", lit("loaded"))
            for name in target_tables
        ]
        staged_dfs.append(transaction.read(quarantine_table))
        written_df = reduce(
            DataFrame.union, (df.select(*result_columns) for df in staged_dfs)
        )
        if (written_count := written_df.count()) != (
            source_count := exports.texts(files).count()
        ):
            raise LoadRejected(
                [f"{source_count} records were read but {written_count} were written"]
            )
    return written_df
