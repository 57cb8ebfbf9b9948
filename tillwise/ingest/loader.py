"""Load CSV files into typed tables atomically, without cleaning the data.

Each file is read once: its records are validated as they are written to a staging table. The
staging tables are then read back to check keys and row counts, and published only if all checks pass.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from tillwise.concurrency import map_concurrently
from tillwise.ingest.conversion import ERROR_COLUMN, ERROR_DESCRIPTIONS, cast_records
from tillwise.ingest.definitions import NUMERIC, TableDefinition
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.warehouse import Transaction


class LoadRejected(ValueError):
    """Raised when a load fails validation; ``problems`` lists the errors."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


class ControlTotals(NamedTuple):
    """Control totals of a table, as read back from its files."""

    rows: int = 0
    null_cells: int = 0
    text_chars: int = 0
    numeric_sum: Decimal = Decimal(0)
    repeated_keys: int = 0


def load_files(
    exports: Exports,
    tables: Mapping[ExportFile, TableDefinition | None],
    transaction: Transaction,
) -> dict[str, ControlTotals]:
    """Stage each file as an overwrite of its table, and return the tables' control totals.

    Raises :class:`LoadRejected`, which aborts the transaction, if any validation fails.
    """
    validate_definitions(tables)

    def stage_file(file: ExportFile) -> tuple[ControlTotals, list[str]]:
        return _load_file(exports, file, tables[file], transaction)

    results = map_concurrently(exports.spark, stage_file, tables)
    if problems := [
        problem for _, file_problems in results for problem in file_problems
    ]:
        raise LoadRejected(problems)
    return {table.name: totals for table, (totals, _) in zip(tables.values(), results)}


def table_contents(df: DataFrame, table: TableDefinition) -> ControlTotals:
    """Compute the control totals of a table's rows."""

    def build_sum_sql(terms: Iterable[str]) -> str:
        return " + ".join(f"coalesce({term}, 0)" for term in terms) or "0"

    columns = table.columns
    totals = df.selectExpr(
        "count(*)",
        build_sum_sql(f"count(*) - count(`{column.name}`)" for column in columns),
        build_sum_sql(
            f"sum(length(`{column.name}`))" for column in columns if column.is_text
        ),
        build_sum_sql(
            f"sum(`{column.name}`)" for column in columns if column.sql_type == NUMERIC
        ),
        f"count(`{table.key}`) - count(DISTINCT `{table.key}`)" if table.key else "0",
    )
    return ControlTotals(*totals.first())


def _load_file(
    exports: Exports, file: ExportFile, table: TableDefinition, transaction: Transaction
) -> tuple[ControlTotals, list[str]]:
    """Stage one file, and return its table's control totals and any validation errors."""
    observation = Observation()
    error_counts = [
        expr(f"count_if({ERROR_COLUMN} = '{error}') AS {error}")
        for error in ERROR_DESCRIPTIONS
    ]
    typed_df = cast_records(exports.records({file: len(table.columns)}), table)
    transaction.replace(
        table.name,
        typed_df.observe(observation, expr("count(*) AS records"), *error_counts).drop(
            ERROR_COLUMN
        ),
    )
    metrics = observation.get
    totals = table_contents(transaction.read(table.name), table)
    problems = [
        f"{metrics[error]} records have {ERROR_DESCRIPTIONS[error]}"
        for error in ERROR_DESCRIPTIONS
        if metrics[error]
    ]
    if totals.repeated_keys:
        problems.append(f"{totals.repeated_keys} records repeat a key")
    if totals.rows != metrics["records"]:
        problems.append(f"{metrics['records']} records became {totals.rows} rows")
    return totals, [f"{file.name}: {problem}" for problem in problems]


def validate_definitions(tables: Mapping[ExportFile, TableDefinition | None]) -> None:
    """Raise :class:`LoadRejected` if a file has no table, or if table or column names collide."""

    def find_duplicates(names: Iterable[str]) -> list[str]:
        return [name for name, count in Counter(names).items() if count > 1]

    problems = [
        f"{file.name}: there is no table for it" for file in tables if not tables[file]
    ]
    defined_tables = {file: table for file, table in tables.items() if table}
    for name in find_duplicates(table.name for table in defined_tables.values()):
        problems.append(f"several files would fill the table {name}")
    for file, table in defined_tables.items():
        for name in find_duplicates(table.column_names):
            problems.append(f"{file.name}: several columns would be named {name}")
    if problems:
        raise LoadRejected(problems)
