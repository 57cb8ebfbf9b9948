"""Generate rerunnable DDL scripts that drop and create the tables of an export."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
    struct,
    when,
)

from tillwise.ingest.definitions import SQL_TYPES
from tillwise.ingest.inference import infer_profile
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import create_literal_df

DIALECTS = ("postgres", "spark")


def generate_ddl(profile: DataFrame, dialect: str = "postgres") -> DataFrame:
    """Generate one DDL script per profiled file, numbered by file name within its export.

    The ``spark`` dialect quotes identifiers and omits the primary key, which Parquet tables
    cannot declare.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}, not {dialect!r}")
    name_format = "%s"
    column_type = col("sql_type")
    is_key = col("is_primary_key")
    suffix = ""
    if dialect == "spark":
        spark_types = [
            col_type.spark_type.simpleString().upper()
            for col_type in SQL_TYPES.values()
        ]
        column_type = map_from_arrays(lit(list(SQL_TYPES)), lit(spark_types))[
            column_type
        ]
        name_format = "`%s`"
        is_key = lit(False)
        suffix = " USING parquet"
    not_null = when(col("nullable"), "").otherwise(" NOT NULL")
    column_def = format_string(
        f"{name_format} %s%s", "column_name", column_type, not_null
    ).alias("line")
    column_defs = sort_array(collect_list(struct("ordinal", column_def)))["line"]
    key_clause = F.max(when(is_key, format_string("PRIMARY KEY (%s)", "column_name")))
    template = f"DROP TABLE IF EXISTS {name_format};\nCREATE TABLE {name_format} (\n    %s\n){suffix};\n"
    script_no = row_number().over(Window.partitionBy("export_no").orderBy("file_name"))
    return (
        profile.groupBy("export_no", "file_name", "table_name")
        .agg(concat_ws(",\n    ", column_defs, key_clause).alias("body"))
        .select(
            "file_name",
            script_no.alias("script_no"),
            "table_name",
            format_string(template, "table_name", "table_name", "body").alias("ddl"),
        )
    )


def write_ddl_scripts(
    profile: DataFrame, output_file: str, dialect: str = "postgres"
) -> DataFrame:
    """Write a profile's DDL scripts to a single file, in order, and return them."""
    spark = profile.sparkSession
    scripts = generate_ddl(profile, dialect)
    rows = sorted(scripts.collect(), key=lambda row: row.script_no)
    Location(spark, output_file).write_text("\n".join(row.ddl for row in rows))
    return create_literal_df(spark, rows, scripts.schema)


def generate_schema(
    spark: SparkSession, input_dir: str, output_file: str, dialect: str = "postgres"
) -> DataFrame:
    """Infer table schemas from a folder of CSV files and write their DDL to ``output_file``."""
    exports = ExportFolders(spark, {1: input_dir})
    return write_ddl_scripts(
        infer_profile(exports, exports.files), output_file, dialect
    )
