"""Detect schema drift and record-level changes between exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.functions.csv_fields import first_field, split_record
from tillwise.functions.spellings import trim_to_null
from tillwise.sources.exports import ExportFile, Exports
from tillwise.sources.scratch import create_literal_df

# Column attributes checked for drift, mapped to the profile columns that hold them.
_COMPARED_ATTRIBUTES = {
    "ordinal": "ordinal",
    "type": "sql_type",
    "nullable": "nullable",
    "is_key": "is_primary_key",
}


def schema_drift(
    profile_df: DataFrame, files: Sequence[ExportFile], baseline: int = 1
) -> DataFrame:
    """Return the columns added, removed or changed since the previous version of each file."""
    comparisons, latest_export_by_name = [], {}
    for file in sorted(files, key=lambda file: file.export_no):
        if file.export_no > baseline:
            comparisons.append((file.export_no, file.name, file.export_no))
            if file.name in latest_export_by_name:
                comparisons.append(
                    (latest_export_by_name[file.name], file.name, file.export_no)
                )
        latest_export_by_name[file.name] = file.export_no
    comparisons_df = create_literal_df(
        profile_df.sparkSession,
        comparisons,
        "export_no int, file_name string, later int",
    )
    # Ordinal is the first struct field, so min() picks the first column when names collide.
    attributes = struct(
        *(col(column).alias(attr) for attr, column in _COMPARED_ATTRIBUTES.items())
    )
    is_new = col("export_no") == col("later")
    return (
        profile_df.join(comparisons_df, ["export_no", "file_name"])
        .groupBy("later", "file_name", "column_name")
        .agg(
            F.min(when(~is_new, attributes)).alias("old"),
            F.min(when(is_new, attributes)).alias("new"),
        )
        .where("old IS DISTINCT FROM new")
        .selectExpr(
            "later AS export_no",
            "file_name",
            "column_name",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
            " ELSE 'changed' END AS drift",
            *(
                f"{side}.{attr} AS {side}_{attr}"
                for attr in _COMPARED_ATTRIBUTES
                for side in ("old", "new")
            ),
        )
    )


def snapshot_diff(
    exports: Exports, old_export_no: int, new_export_no: int
) -> DataFrame:
    """Return the records inserted, deleted or changed in files present in both exports.

    Records are keyed by their trimmed first field, and duplicate keys resolve to the last record.
    Both snapshots are matched in a single aggregation, and only records whose raw text differs are
    compared field by field.
    """
    common_names = {file.name for file in exports.files_of(old_export_no)}
    common_names &= {file.name for file in exports.files_of(new_export_no)}
    files = [
        f
        for f in exports.files
        if f.name in common_names and f.export_no in (old_export_no, new_export_no)
    ]

    def get_last_record_text(export_no: int) -> Column:
        is_candidate = (col("export_no") == export_no) & isnotnull("record_key")
        return max_by("record_text", when(is_candidate, col("record_id")))

    change_type = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
    return (
        exports.texts(files)
        .join(exports.listing(files), "file_id")
        .withColumn("first_field", first_field("record_text"))
        .withColumn("record_key", expr(trim_to_null("first_field")))
        .groupBy("file_name", "record_key")
        .agg(
            get_last_record_text(old_export_no).alias("old"),
            get_last_record_text(new_export_no).alias("new"),
        )
        .where("old IS DISTINCT FROM new")
        .select(
            "file_name",
            "record_key",
            change_type.otherwise("changed").alias("difference"),
            coalesce(_changed_ordinals("old", "new"), array()).alias(
                "changed_ordinals"
            ),
        )
        .where("difference != 'changed' OR size(changed_ordinals) > 0")
    )


def _changed_ordinals(old_col: str, new_col: str) -> Column:
    """Return the 1-based positions of differing non-key fields, treating missing fields as empty."""
    changed_flags = zip_with(
        split_record(old_col),
        split_record(new_col),
        lambda old_field, new_field: coalesce(old_field, lit(""))
        != coalesce(new_field, lit("")),
    )
    return array_compact(
        transform(
            changed_flags, lambda is_changed, i: when(is_changed & (i > 0), i + 1)
        )
    )
