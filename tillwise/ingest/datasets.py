"""Load full exports, either each with its own inferred schema or sequentially with a frozen one."""

import logging
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwise.concurrency import map_concurrently
from tillwise.defaults import BASELINE_EXPORT
from tillwise.ingest.definitions import TableDefinition, build_table_definitions
from tillwise.ingest.inference import infer_profile
from tillwise.ingest.loader import (
    ControlTotals,
    LoadRejected,
    validate_definitions,
    load_files,
)
from tillwise.operators.profiling import table_volumes
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.scratch import create_literal_df
from tillwise.sources.warehouse import Snapshot, Transaction, Warehouse

# Stores the inferred profile alongside the data tables. No file-derived table can have this name.
PROFILE_TABLE = "_profile"

_log = logging.getLogger(__name__)


def load_exports(exports: Exports, targets: Mapping[int, Warehouse]) -> DataFrame:
    """Infer the schema of each export in ``targets`` and load it atomically into its warehouse.

    Returns one row per file, reconciling its source record count with the loaded table. A
    rejected export leaves its warehouse unchanged and lists its errors in ``problems``.
    """
    files = [file for file in exports.files if file.export_no in targets]
    profile = infer_profile(exports, files).collect()

    def load_export(export_no: int) -> list[tuple]:
        columns = [row for row in profile if row.export_no == export_no]
        definitions = build_table_definitions(columns)
        tables = {file: definitions[file.name] for file in exports.files_of(export_no)}
        totals_by_table, problems = {}, []
        try:
            with targets[export_no].transaction() as transaction:
                totals_by_table = load_files(exports, tables, transaction)
        except LoadRejected as rejection:
            problems = _report_rejection(export_no, rejection)
        record_counts = {row.file_name: row.record_count for row in columns}
        report = []
        for file, table in tables.items():
            totals = totals_by_table.get(table.name, ControlTotals())
            source_stats = (
                export_no,
                file.name,
                table.name,
                not problems,
                record_counts[file.name],
            )
            loaded_stats = (
                totals.rows,
                totals.null_cells,
                totals.text_chars,
                totals.numeric_sum,
            )
            report.append((*source_stats, *loaded_stats, problems))
        return report

    reports = map_concurrently(exports.spark, load_export, targets)
    return create_literal_df(
        exports.spark,
        [row for report in reports for row in report],
        "export_no int, file_name string, table_name string, committed boolean,"
        " source_rows bigint, loaded_rows bigint, null_cells bigint, text_chars bigint,"
        " numeric_sum decimal(38,4), problems array<string>",
    )


def freeze_schema(
    exports: Exports, warehouse: Warehouse, baseline: int = BASELINE_EXPORT
) -> dict[str, TableDefinition]:
    """Return the warehouse's table definitions, creating the tables on the first call.

    Definitions come from the stored profile, which is inferred from ``baseline`` if it is missing.
    """
    with warehouse.transaction() as transaction:
        if PROFILE_TABLE not in transaction:
            transaction.replace(
                PROFILE_TABLE, infer_profile(exports, exports.files_of(baseline))
            )
        tables = build_table_definitions(
            read_frozen_profile(transaction, baseline).collect()
        ).values()
        if "history" not in transaction.notes:
            for table in tables:
                if table.name not in transaction:
                    transaction.create(table.name, table.schema)
            transaction.notes.update(
                history=[], fills={table.name: None for table in tables}
            )
    return {table.name: table for table in tables}


def read_frozen_profile(
    snapshot: Snapshot, baseline: int = BASELINE_EXPORT
) -> DataFrame:
    return snapshot.read(PROFILE_TABLE).where(col("export_no") == baseline)


def reload_exports(
    exports: Exports, warehouse: Warehouse, baseline: int = BASELINE_EXPORT
) -> DataFrame:
    """Apply exports in order using the ``baseline`` schema; each file overwrites its table.

    Each export is applied atomically. Reruns are idempotent: they resume at the first new or
    changed export. If a table contains rows that came from none of these files, all exports are
    reapplied. Returns :func:`load_history`.
    """
    definitions = freeze_schema(exports, warehouse, baseline)
    digests = exports.digests(exports.files)
    for export_no in exports.numbers[
        _count_applied_exports(exports, digests, warehouse.snapshot()) :
    ]:
        apply_export(exports, export_no, definitions, digests, warehouse)
    return load_history(warehouse)


def apply_export(
    exports: Exports,
    export_no: int,
    definitions: Mapping[str, TableDefinition],
    digests: Mapping[ExportFile, str],
    warehouse: Warehouse,
) -> list[str]:
    """Attempt to load one export, record it as the last history entry, and return any errors.

    Tables that already match their source file are not rewritten.
    """
    files = exports.files_of(export_no)
    tables = {file: definitions.get(file.table_name) for file in files}

    def record_attempt(transaction: Transaction, problems: Sequence[str]) -> None:
        notes = transaction.notes
        prior_exports = [n for n in exports.numbers if n < export_no]
        notes["history"] = [
            entry for entry in notes["history"] if entry["export_no"] in prior_exports
        ]
        attempt = {
            "export_no": export_no,
            "problems": problems,
            "fills": notes["fills"],
        }
        notes["history"].append(
            attempt | {"files": {file.name: digests[file] for file in files}}
        )

    def is_loaded(transaction: Transaction, file: ExportFile) -> bool:
        load_state = transaction.notes["fills"][file.table_name] or {}
        return load_state.get("digest") == digests[file] and _is_current(
            transaction, file.table_name
        )

    try:
        validate_definitions(tables)
        with warehouse.transaction() as transaction:
            changed = {
                file: tables[file] for file in files if not is_loaded(transaction, file)
            }
            totals_by_table = load_files(exports, changed, transaction)
            load_states = transaction.notes["fills"]
            for file in files:
                name = file.table_name
                if file in changed:
                    totals = [
                        *totals_by_table[name][:3],
                        str(totals_by_table[name].numeric_sum),
                    ]
                    load_states[name] = {
                        "revision": transaction.revision(name),
                        "totals": totals,
                    }
                load_states[name].update(export_no=export_no, digest=digests[file])
            record_attempt(transaction, [])
        return []
    except LoadRejected as rejection:
        with warehouse.transaction() as transaction:
            record_attempt(transaction, rejection.problems)
        return _report_rejection(export_no, rejection)


def refresh_folder(
    spark: SparkSession, folder: str, target: str, name_of: Callable[[str], str] = str
) -> DataFrame:
    """Atomically refresh the tables in ``target`` from the CSV files in ``folder``.

    The first run freezes the schema. Changes are detected by content only, and a table whose file
    was removed is left as is. Returns :func:`read_control_totals`, or raises :class:`LoadRejected`.
    """
    exports = ExportFolders(spark, {BASELINE_EXPORT: folder}, name_of)
    warehouse = Warehouse(spark, target)
    definitions = freeze_schema(exports, warehouse)
    digests = exports.digests(exports.files)
    if problems := apply_export(
        exports, BASELINE_EXPORT, definitions, digests, warehouse
    ):
        raise LoadRejected(problems)
    return read_control_totals(warehouse)


def read_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the control totals recorded at the last load of each table in the frozen schema."""
    load_states = warehouse.snapshot().notes["fills"]
    return create_literal_df(
        warehouse.spark,
        [
            (name, *_parse_control_totals(state)[:4])
            for name, state in load_states.items()
        ],
        "table_name string, loaded_rows bigint, null_cells bigint, text_chars bigint,"
        " numeric_sum decimal(38,4)",
    )


def load_history(warehouse: Warehouse) -> DataFrame:
    """Return the committed state of every table after each load attempt, with any errors."""
    rows = []
    for attempt in warehouse.snapshot().notes["history"]:
        problems = attempt["problems"]
        for name, load_state in attempt["fills"].items():
            table_stats = (
                load_state and load_state["export_no"],
                *_parse_control_totals(load_state)[:2],
            )
            rows.append(
                (attempt["export_no"], name, not problems, *table_stats, problems)
            )
    return create_literal_df(
        warehouse.spark,
        rows,
        "export_no int, table_name string, committed boolean, source_export_no int,"
        " row_count bigint, null_cells bigint, problems array<string>",
    )


def reconcile(exports: Exports, export_no: int, warehouse: Warehouse) -> DataFrame:
    """Recount and compare source records and loaded rows; a missing file or table counts as null."""
    files = exports.files_of(export_no)
    snapshot = warehouse.snapshot()
    record_counts = exports.unordered_texts(files).groupBy("file_id").count()
    source_counts = (
        create_literal_df(
            exports.spark,
            [(file.file_id, file.table_name) for file in files],
            "file_id bigint, table_name string",
        )
        .join(record_counts, "file_id", "left")
        .selectExpr("table_name", "coalesce(count, 0) AS source_rows")
    )
    table_names = [name for name in snapshot.table_names if not name.startswith("_")]
    loaded_counts = create_literal_df(
        exports.spark, [], "table_name string, loaded_rows bigint"
    )
    if table_names:
        volumes = table_volumes({name: snapshot.read(name) for name in table_names})
        loaded_counts = loaded_counts.union(volumes.drop("column_count"))
    return source_counts.join(loaded_counts, "table_name", "full").withColumn(
        "matches", expr("source_rows <=> loaded_rows")
    )


def _count_applied_exports(
    exports: Exports, digests: Mapping[ExportFile, str], snapshot: Snapshot
) -> int:
    """Return the number of leading exports that a rerun can skip."""
    history = snapshot.notes["history"]
    load_states = snapshot.notes["fills"]
    count = 0
    source_tables = {(file.export_no, file.table_name) for file in exports.files}
    for export_no, attempt in zip(exports.numbers, history):
        files = exports.files_of(export_no)
        file_digests = {file.name: digests[file] for file in files}
        if (attempt["export_no"], attempt["files"]) != (export_no, file_digests):
            break
        for name in () if attempt["problems"] else (file.table_name for file in files):
            if (
                load_states[name]["export_no"],
                name,
            ) not in source_tables or not _is_current(snapshot, name):
                return 0
        count += 1
    return 0 if count == len(exports.numbers) < len(history) else count


def _is_current(snapshot: Snapshot, table_name: str) -> bool:
    """Return whether no other writer has modified the table since an export last loaded it."""
    load_state = snapshot.notes["fills"][table_name]
    return not load_state or load_state["revision"] == snapshot.revision(table_name)


def _parse_control_totals(load_state: dict | None) -> ControlTotals:
    totals = ControlTotals(*load_state["totals"]) if load_state else ControlTotals()
    return totals._replace(numeric_sum=Decimal(totals.numeric_sum))


def _report_rejection(export_no: int, rejection: LoadRejected) -> list[str]:
    _log.warning("export %s was not loaded: %s", export_no, rejection)
    return rejection.problems
