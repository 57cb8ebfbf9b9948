"""Jobs that inspect the contents, keys and changes of the CSV exports without loading them."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import BASELINE_EXPORT
from tillwise.ingest import changes, conversion, inference, keys, raw
from tillwise.ingest.definitions import ORDERS_FILE, build_table_definitions
from tillwise.sources.archive import open_exports


def csv_scan_raw(
    spark: SparkSession,
    data_dir: str,
    file_name: str = ORDERS_FILE,
    export_no: int = BASELINE_EXPORT,
) -> DataFrame:
    """Read one CSV file as raw strings, keeping its original column names."""
    exports = open_exports(spark, data_dir)
    folders = exports.as_folders(
        [f for f in exports.files_of(export_no) if f.name == file_name]
    )
    if not folders.files:
        raise FileNotFoundError(f"export {export_no} has no {file_name}")
    return raw.read_raw_table(folders, folders.files[0])


def scan_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every CSV file as raw text and register each as view ``export_<number>_<table>``."""
    folders = open_exports(spark, data_dir).as_folders()
    raw.register_raw_views(folders)
    return raw.read_raw_records(folders, folders.files)


def orders_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw orders file: size, range, nulls, negative values and future dates."""
    exports = open_exports(spark, data_dir)
    folders = exports.as_folders(exports.files_named(ORDERS_FILE))
    return raw.profile_orders_quality(folders, folders.files)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the baseline schema per column in the later exports."""
    exports = open_exports(spark, data_dir)
    later_files = [file for file in exports.files if file.export_no > BASELINE_EXPORT]
    file_names = {file.name for file in later_files}
    baseline_files = [
        file for file in exports.files_of(BASELINE_EXPORT) if file.name in file_names
    ]
    definitions = build_table_definitions(
        inference.infer_profile(exports, baseline_files).collect()
    )
    return conversion.constraint_violations(
        exports,
        {
            file: definitions[file.name]
            for file in later_files
            if file.name in definitions
        },
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in each file's inferred schema between consecutive exports."""
    exports = open_exports(spark, data_dir)
    file_names = {
        file.name for file in exports.files if file.export_no > BASELINE_EXPORT
    }
    files = [file for file in exports.files if file.name in file_names]
    return changes.schema_drift(
        inference.infer_profile(exports, files), files, BASELINE_EXPORT
    )


def export_snapshot_diff(
    spark: SparkSession, data_dir: str, earlier: int = 1, later: int = 2
) -> DataFrame:
    """Return the records inserted, deleted or updated between two full exports."""
    return changes.snapshot_diff(open_exports(spark, data_dir), earlier, later)


def composite_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one- or two-column candidate keys for exported tables that have no usable id."""
    exports = open_exports(spark, data_dir)
    return keys.find_composite_keys(exports, exports.files_of(BASELINE_EXPORT))


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer likely foreign keys between exported tables from inclusion dependencies."""
    exports = open_exports(spark, data_dir)
    return keys.find_foreign_keys(exports, exports.files_of(BASELINE_EXPORT))
