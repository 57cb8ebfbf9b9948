"""Jobs that infer the export schema, either end to end or one inference step at a time."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import BASELINE_EXPORT
from tillwise.ingest import ddl, inference
from tillwise.ingest.datasets import PROFILE_TABLE
from tillwise.ingest.inference import COLUMN_KEYS
from tillwise.sources.archive import open_exports
from tillwise.sources.scratch import allocate_scratch_dir
from tillwise.sources.warehouse import Warehouse


def infer_export_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer column names, types, nullability and keys for all exports, and publish the profile."""
    folders = open_exports(spark, data_dir).as_folders()
    profile_df = inference.infer_profile(folders, folders.files)
    return (
        Warehouse(spark, output_dir)
        .publish(PROFILE_TABLE, profile_df)
        .drop("record_count")
    )


def generate_schema_ddl(
    spark: SparkSession,
    data_dir: str,
    output_file: str | None = None,
    dialect: str = "postgres",
) -> DataFrame:
    """Write a DDL script that drops and recreates all tables in the baseline export."""
    exports = open_exports(spark, data_dir)
    folders = exports.as_folders(exports.files_of(BASELINE_EXPORT))
    output_file = (
        output_file or (allocate_scratch_dir(spark, "ddl") / "schema.sql").path
    )
    return ddl.write_ddl_scripts(
        inference.infer_profile(folders, folders.files), output_file, dialect
    )


def column_type_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values matching each type per raw column, to explain its inferred type."""
    count_prefixes = (
        "record",
        "blank",
        "boolean",
        "integer",
        "number",
        "date",
        "timestamp",
    )
    count_columns = (f"{prefix}_count" for prefix in count_prefixes)
    return _load_type_evidence(spark, data_dir).select(
        *COLUMN_KEYS, *count_columns, "max_magnitude", "max_length", "name_hint"
    )


def infer_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank values per raw column and flag columns that are entirely blank."""
    return inference.infer_blanks(_load_type_evidence(spark, data_dir))


def infer_identifier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifier columns kept as text, flagging those that would lose leading zeros."""
    return inference.infer_identifier_columns(
        _load_type_evidence(spark, data_dir, only="name_hint")
    )


def infer_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that contain only booleans and count mismatches in the rest."""
    return inference.infer_type_match(_load_type_evidence(spark, data_dir), "boolean")


def infer_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that fit INTEGER or BIGINT and count mismatches in the rest."""
    return inference.infer_integer(_load_type_evidence(spark, data_dir))


def infer_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that contain only numbers and count mismatches in the rest."""
    return inference.infer_type_match(_load_type_evidence(spark, data_dir), "number")


def infer_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that contain only dates and count mismatches in the rest."""
    return inference.infer_type_match(_load_type_evidence(spark, data_dir), "date")


def infer_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag raw columns that contain only timestamps and count mismatches in the rest."""
    return inference.infer_type_match(_load_type_evidence(spark, data_dir), "timestamp")


def infer_text_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's maximum value length and the text type that fits it."""
    return inference.infer_text_width(_load_type_evidence(spark, data_dir))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw column's SQL type, skipping the shuffle required for key detection."""
    types_df = inference.infer_column_types(_load_type_evidence(spark, data_dir))
    return types_df.select(*COLUMN_KEYS, "column_name", "sql_type")


def infer_nullability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each raw column is nullable."""
    nullability_df = inference.infer_nullability(_load_type_evidence(spark, data_dir))
    return nullability_df.select(*COLUMN_KEYS, "column_name", "nullable")


def infer_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the primary key of each file, omitting files that have none."""
    keys_df = inference.infer_primary_key(
        _load_type_evidence(spark, data_dir, only="key_candidate")
    )
    return keys_df.where("is_primary_key").select(*COLUMN_KEYS, "column_name")


def _load_type_evidence(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    exports = open_exports(spark, data_dir)
    return inference.compute_column_stats(exports, exports.files, **kwargs)
