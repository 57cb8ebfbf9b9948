"""Cast records to a table's schema by position and detect constraint violations."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer

from tillwise.functions.spellings import trim_to_null
from tillwise.ingest.definitions import (
    SQL_TYPES,
    VARCHAR,
    VARCHAR_LENGTH,
    TableDefinition,
)
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.scratch import create_literal_df

# Record-level validation errors, in the order they are checked.
ERROR_DESCRIPTIONS = {
    "ragged": "another number of fields than the table has columns, or an unclosed quote",
    "type": "a value that is unreadable or out of range",
    "missing": "no value in a required column",
    "length": f"a text of over {VARCHAR_LENGTH} characters",
}

# Normalized identifiers never start with an underscore, so this cannot collide with a table column.
ERROR_COLUMN = "_fault"


def cast_records(
    records_df: DataFrame, table: TableDefinition, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, the typed columns, and the first error in :data:`ERROR_COLUMN`.

    Text columns are preserved as is. Other cells are trimmed and become null if blank or unparseable.
    """
    column_exprs = []
    cells_by_type = defaultdict(list)
    error_checks = {error_code: [] for error_code in ERROR_DESCRIPTIONS} | {
        "ragged": ["ragged"]
    }
    for position, column in enumerate(table.columns):
        raw_expr = value_expr = f"fields[{position}]"
        if not column.is_text:
            same_type_cells = cells_by_type[column.sql_type]
            raw_expr = f"texts[{position}]"
            value_expr = f"`{column.sql_type}`[{len(same_type_cells)}]"
            same_type_cells.append(raw_expr)
            error_checks["type"].append(
                f"{raw_expr} IS NOT NULL AND {value_expr} IS NULL"
            )
        if not column.nullable:
            error_checks["missing"].append(f"{raw_expr} IS NULL")
        if column.sql_type == VARCHAR:
            error_checks["length"].append(f"length({raw_expr}) > {VARCHAR_LENGTH}")
        column_exprs.append(f"{value_expr} AS `{column.name}`")
    # Parse all cells of the same type as one array. Per-column codegen would exceed the JVM's JIT
    # compilation size limit and run at half the speed.
    parse_exprs = (
        f"transform(array({', '.join(cells)}), text -> {SQL_TYPES[name].read('text')}) AS `{name}`"
        for name, cells in cells_by_type.items()
    )
    error_cases = (
        f"WHEN {' OR '.join(checks)} THEN '{error_code}'"
        for error_code, checks in error_checks.items()
        if checks
    )
    return (
        records_df.withColumn(
            "texts", expr(f"transform(fields, cell -> {trim_to_null('cell')})")
        )
        .selectExpr("*", *parse_exprs)
        .selectExpr(
            *passthrough_cols,
            *column_exprs,
            f"CASE {' '.join(error_cases)} END AS {ERROR_COLUMN}",
        )
    )


def constraint_violations(
    exports: Exports, tables: Mapping[ExportFile, TableDefinition]
) -> DataFrame:
    """Count constraint violations per file and column, in a single pass over all files.

    Malformed (``ragged``) records are counted at the file level and excluded from the other counts.
    """
    constraints_df = create_literal_df(
        exports.spark,
        [
            (file.file_id, file.export_no, file.name, ordinal, *column, column.is_text)
            for file, table in tables.items()
            for ordinal, column in enumerate(table.columns, 1)
        ],
        "file_id bigint, export_no int, file_name string, ordinal int, column_name string,"
        " sql_type string, nullable boolean, is_key boolean, is_text boolean",
    )
    parsers = {
        name: sql_type.read for name, sql_type in SQL_TYPES.items() if sql_type.read
    }
    parse_cases = (
        f"WHEN '{name}' THEN string({parse('text')})" for name, parse in parsers.items()
    )
    count_exprs = {
        "ragged_records": "count_if(ragged)",
        "null_errors": "count_if(NOT nullable AND NOT ragged AND text IS NULL)",
        "type_errors": "count(text) - count(value)",
        "length_errors": f"count_if(sql_type = '{VARCHAR}' AND length(text) > {VARCHAR_LENGTH})",
        "key_errors": "if(any(is_key), count(value) - count(DISTINCT if(is_key, value, '')), 0)",
    }
    text_expr = f"CASE WHEN ragged THEN NULL WHEN is_text THEN cell ELSE {trim_to_null('cell')} END"
    violations_df = (
        exports.records({file: len(table.columns) for file, table in tables.items()})
        .select(
            "file_id", "ragged", posexplode_outer("fields").alias("position", "cell")
        )
        .withColumn("ordinal", col("position") + 1)
        .join(constraints_df, ["file_id", "ordinal"])
        .withColumn("text", expr(text_expr))
        .withColumn(
            "value", expr(f"CASE sql_type {' '.join(parse_cases)} ELSE text END")
        )
        .groupBy("file_id", "ordinal")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
    )
    return (
        constraints_df.join(violations_df, ["file_id", "ordinal"], "left")
        .select("export_no", "file_name", "ordinal", "column_name", *count_exprs)
        .fillna(0)
    )
