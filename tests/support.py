"""Shared test helpers for writing small tables to disk and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.plans.statements import build_job_sql
from tillwise.sources.erp import SCHEMAS
from tillwise.sources.scratch import as_struct


def supplied(scale_factor: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        return total

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def make_erp_df(
    spark: SparkSession, table: str, records: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_erp_table(table, records), as_struct(SCHEMAS[table])
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, collected), key=_sort_key)


def make_erp_table(table: str, records: Sequence[Mapping]) -> pa.Table:
    """Build an ERP table in Arrow. Omitted columns get defaults and omitted ids are sequential."""
    schema = to_arrow_schema(as_struct(SCHEMAS[table]))
    assert all(set(record) <= set(schema.names) for record in records)

    def get_value(field: pa.Field, record: Mapping, row_number: int):
        if pa.types.is_timestamp(field.type):
            convert = datetime.fromisoformat
            default = "2025-01-01"
        elif pa.types.is_decimal(field.type):
            convert = lambda value: Decimal(str(value))
            default = 0
        elif pa.types.is_string(field.type):
            convert, default = str, "x"
        elif pa.types.is_boolean(field.type):
            convert, default = bool, True
        else:
            convert = int
            default = row_number if field.name in ("id", "feed_id", "record_id") else 1
        value = record.get(field.name, default)
        return None if value is None else convert(value)

    numbered = enumerate(records, 1)
    data = [
        {field.name: get_value(field, record, n) for field in schema}
        for n, record in numbered
    ]
    return pa.Table.from_pylist(data, schema)


def records(columns: str, *values: tuple) -> list[dict]:
    """Build records from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def append_table_file(
    data_dir: Path, table: str, data: pa.Table | Sequence[Mapping]
) -> None:
    """Atomically add a Parquet file to a table, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    data = data if isinstance(data, pa.Table) else make_erp_table(table, data)
    pq.write_table(data, table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_shop(data_dir: Path, **tables: pa.Table | Sequence[Mapping]) -> str:
    """Write the given tables, plus an empty table for every other ERP schema."""
    for table in SCHEMAS:
        append_table_file(data_dir, table, tables.pop(table, []))
    assert not tables
    return str(data_dir)


def make_archive_tables(
    exports: Mapping[int, Mapping[str, Sequence[str]]],
) -> dict[str, list[dict]]:
    """Build the archive tables from exports, with each file given as a header followed by records."""
    file_rows, record_rows = [], []
    for export_no, files in exports.items():
        for name, (header, *lines) in files.items():
            file_rows.append((len(file_rows) + 1, export_no, name, header))
            record_rows += [(len(file_rows), line) for line in lines]
    return {
        "export_files": records("file_id export_no file_name header_text", *file_rows),
        "export_records": records("file_id record_text", *record_rows),
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, job: str, data_dir: str) -> None:
    """Assert that a job's result has the same columns and rows as its SQL, ignoring row order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(build_job_sql(job))
        assert table.column_names == expected.columns
        assert_same_rows(list(zip(*table.to_pydict().values())), expected.fetchall())


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding errors."""
    for one, other in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(one) == len(other) and all(
            map(_values_equal, one, other)
        ), f"{one} != {other}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def _sort_key(row: tuple) -> list:
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is not None, value) for value in rounded]
