"""Infer column types, nullability and primary keys from a full scan, without sampling.

A single aggregation over all cells of all files counts, per column, the values that parse as each
type. Only those counts and the values of key candidates are shuffled. Everything else is derived
from the resulting statistics, which have one row per column.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tillwise.functions import spellings
from tillwise.functions.text import normalize_header
from tillwise.ingest.definitions import NUMERIC, VARCHAR, VARCHAR_LENGTH
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.scratch import create_literal_df

# Header substrings that mark identifier columns, which stay text to preserve leading zeros.
CODE_HINTS = (
    "cpf",
    "cnpj",
    "tax_id",
    "phone",
    "telefone",
    "barcode",
    "ean",
    "zip",
    "postal_code",
    "cep",
    "document",
    "nfe_access_key",
    "rg",
)

# Headers that mark a column as a primary key candidate.
KEY_HEADERS = ("id",)

# Fields that uniquely identify a source column in the results.
COLUMN_KEYS = ["export_no", "file_name", "ordinal"]

_COUNT_AGGREGATES = {
    "record_count": "count(*)",
    "blank_count": "count(*) - count(text)",
    "boolean_count": "count(truth)",
    "integer_count": "count(whole)",
    "number_count": "count(whole) + count_if(is_fraction)",
    "date_count": "count(day)",
    "timestamp_count": "count(moment)",
    # Non-candidate columns use '' because Spark's fast hash map does not support null keys.
    "distinct_keys": "count(DISTINCT if(key_candidate, text, ''))",
}
_MAX_AGGREGATES = {
    "max_magnitude": "greatest(max(whole), -cast(min(whole) AS decimal(20, 0)))",
    "max_length": "max(length(text))",
}

_INTEGER_TYPE = f"if(max_magnitude > {2**31 - 1}, 'BIGINT', 'INTEGER')"
_TEXT_TYPE = f"if(max_length <= {VARCHAR_LENGTH}, '{VARCHAR}', 'TEXT')"


def compute_column_stats(
    exports: Exports,
    files: Sequence[ExportFile],
    hints: Sequence[str] = CODE_HINTS,
    key_headings: Sequence[str] = KEY_HEADERS,
    only: Literal["name_hint", "key_candidate"] | None = None,
) -> DataFrame:
    """Return each column's names and its counts of blank values and values matching each type.

    If ``only`` is set, columns whose header does not give them that flag are skipped entirely.
    """
    columns = []
    for file in files:
        for ordinal, (field, name) in enumerate(zip(file.header, file.column_names), 1):
            column_key = (file.file_id, file.export_no, file.name, ordinal)
            has_hint = any(hint in field.lower() for hint in hints)
            is_candidate = normalize_header(field) in key_headings
            if {"name_hint": has_hint, "key_candidate": is_candidate}.get(only, True):
                columns.append(
                    (*column_key, file.table_name, field, name, has_hint, is_candidate)
                )
    headers = create_literal_df(
        exports.spark,
        columns,
        "file_id bigint, export_no int, file_name string, ordinal int, table_name string,"
        " source_name string, column_name string, name_hint boolean, key_candidate boolean",
    )
    file_ids, ordinals = ({column[index] for column in columns} for index in (0, 3))
    files_to_scan = [file for file in files if file.file_id in file_ids]
    cells = exports.cells(files_to_scan, ordinals if only else ()).join(
        headers, ["file_id", "ordinal"]
    )
    stats = (
        _with_parsed_values(cells)
        .groupBy("file_id", "ordinal")
        .agg(
            *(
                expr(f"{sql} AS {name}")
                for name, sql in (_COUNT_AGGREGATES | _MAX_AGGREGATES).items()
            )
        )
    )
    return headers.join(stats, ["file_id", "ordinal"], "left").fillna(
        0, list(_COUNT_AGGREGATES)
    )


def infer_blanks(stats: DataFrame) -> DataFrame:
    """Return each column's blank count and whether it is all blank. Type checks ignore blanks."""
    return stats.selectExpr(
        *COLUMN_KEYS, "blank_count", "blank_count = record_count AS all_blank"
    )


def infer_identifier_columns(stats: DataFrame) -> DataFrame:
    """Return the columns whose header marks them as identifiers, and whether they look numeric."""
    return stats.where("name_hint").selectExpr(
        *COLUMN_KEYS, "source_name", f"{_all_match_type('number')} AS looks_numeric"
    )


def infer_type_match(stats: DataFrame, type_name: str) -> DataFrame:
    """Check each column against a type (boolean, number, date or timestamp) and count mismatches."""
    return stats.selectExpr(
        *COLUMN_KEYS,
        f"{_all_match_type(type_name)} AS fits",
        _mismatch_count(type_name),
    )


def infer_integer(stats: DataFrame) -> DataFrame:
    """Return each column's integer type, if any, and the count of values that fit no integer type."""
    integer_type = (
        f"if({_all_match_type('integer')}, {_INTEGER_TYPE}, NULL) AS integer_type"
    )
    return stats.selectExpr(*COLUMN_KEYS, integer_type, _mismatch_count("integer"))


def infer_text_width(stats: DataFrame) -> DataFrame:
    """Return each column's maximum value length and the text type that fits it."""
    return stats.selectExpr(*COLUMN_KEYS, "max_length", f"{_TEXT_TYPE} AS text_type")


def infer_column_types(stats: DataFrame) -> DataFrame:
    """Add ``sql_type``: the first type that matches every non-blank value."""
    sql_type = f"""CASE WHEN name_hint THEN {_TEXT_TYPE}
        WHEN {_all_match_type("boolean")} THEN 'BOOLEAN'
        WHEN {_all_match_type("integer")} THEN {_INTEGER_TYPE}
        WHEN {_all_match_type("number")} THEN '{NUMERIC}'
        WHEN {_all_match_type("date")} THEN 'DATE'
        WHEN {_all_match_type("timestamp")} THEN 'TIMESTAMP'
        ELSE {_TEXT_TYPE} END"""
    return stats.withColumn("sql_type", expr(sql_type))


def infer_nullability(stats: DataFrame) -> DataFrame:
    """Add ``nullable``: true if the column has blank values or its file has no records."""
    return stats.withColumn("nullable", expr("blank_count > 0 OR record_count = 0"))


def infer_primary_key(stats: DataFrame) -> DataFrame:
    """Add ``is_primary_key``: marks each file's first key candidate that is non-null and unique."""
    is_unique = expr(
        "key_candidate AND record_count > 0 AND distinct_keys = record_count"
    )
    key_ordinal = F.min(when(is_unique, col("ordinal"))).over(
        Window.partitionBy("file_id")
    )
    return stats.withColumn("is_primary_key", col("ordinal").eqNullSafe(key_ordinal))


def infer_profile(
    exports: Exports, files: Sequence[ExportFile], **options
) -> DataFrame:
    """Infer the full definition of every column, passing ``options`` to :func:`compute_column_stats`."""
    inferred = infer_primary_key(
        infer_nullability(
            infer_column_types(compute_column_stats(exports, files, **options))
        )
    )
    return inferred.select(
        *COLUMN_KEYS,
        "table_name",
        "source_name",
        "column_name",
        "sql_type",
        "nullable",
        "is_primary_key",
        "record_count",
    )


def _with_parsed_values(cells: DataFrame) -> DataFrame:
    """Parse each cell as every type. Length checks rule out most types faster than a regex can."""
    byte_length = "octet_length(text)"
    timestamp_sql = f"if({byte_length} BETWEEN 14 AND 19, {spellings.as_timestamp('text')}, NULL) AS moment"
    date_sql = (
        f"if({byte_length} BETWEEN 8 AND 10, {spellings.as_date('text')}, NULL) AS day"
    )
    boolean_sql = f"if({byte_length} = 1 OR {byte_length} <= 5 AND text > 'A', {spellings.as_boolean('text')}, NULL)"
    maybe_numeric = "moment IS NULL AND text < 'A'"
    return (
        cells.selectExpr("*", timestamp_sql, date_sql, f"{boolean_sql} AS truth")
        .withColumn(
            "whole", expr(f"if({maybe_numeric}, {spellings.as_bigint('text')}, NULL)")
        )
        .withColumn(
            "is_fraction",
            expr(
                f"{maybe_numeric} AND whole IS NULL AND {spellings.is_fraction('text')}"
            ),
        )
    )


def _all_match_type(type_name: str) -> str:
    return f"({type_name}_count > 0 AND {type_name}_count = record_count - blank_count)"


def _mismatch_count(type_name: str) -> str:
    return f"record_count - blank_count - {type_name}_count AS misfit_count"
