"""Exports archived as two Parquet tables: ``export_files`` and their raw ``export_records``."""

import csv
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    when,
)

from tillwise.functions.csv_fields import strip_carriage_return
from tillwise.sources.csv_folders import ExportFolders
from tillwise.sources.erp import read_table
from tillwise.sources.exports import ExportFile, Exports, is_table_file
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import create_literal_df, allocate_scratch_dir

FOLDER_PREFIX = "export_"


class ExportArchive(Exports):
    """Reads archived records in place, or restores them as directories of CSV files."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._records = read_table(spark, data_dir, "export_records")
        file_rows = read_table(spark, data_dir, "export_files").collect()
        self._header_texts = {
            ExportFile(
                file_id, export_no, name, tuple(next(csv.reader([header])))
            ): header
            for file_id, export_no, name, header in file_rows
        }
        table_files = [file for file in self._header_texts if is_table_file(file.name)]
        super().__init__(
            spark, list({file.export_no for file in self._header_texts}), table_files
        )

    def texts(self, files: Sequence[ExportFile]) -> DataFrame:
        record_text = expr(strip_carriage_return("record_text"))
        return self._as_written(files).withColumn("record_text", record_text)

    def restore(
        self, files: Sequence[ExportFile] | None = None, root: Location | None = None
    ) -> dict[int, str]:
        """Write ``files`` (default: all) to ``root/export_<number>`` and return those directories.

        Each file is written atomically, and existing files are skipped. A file written by multiple
        tasks becomes a directory of part files.
        """
        root = root or allocate_scratch_dir(self.spark, "exports")
        folders = {
            export_no: root / f"{FOLDER_PREFIX}{export_no}"
            for export_no in self.numbers
        }
        for folder in folders.values():
            folder.make_folder()
        targets = {}
        for file in self._header_texts if files is None else files:
            if not (
                target := folders[file.export_no] / _encode_file_name(file.name)
            ).exists():
                targets[file] = target
        if targets:
            staging_dir = root.fresh_child("_staging")
            self._csv_lines(list(targets)).write.partitionBy("file_id").text(
                staging_dir.path
            )
            for file, target in targets.items():
                partition_dir = staging_dir / f"file_id={file.file_id}"
                parts = partition_dir.entries()
                (
                    partition_dir / parts[0].name if len(parts) == 1 else partition_dir
                ).move_to(target)
            staging_dir.remove()
        return {export_no: folder.path for export_no, folder in folders.items()}

    def as_folders(self, files: Sequence[ExportFile] | None = None) -> ExportFolders:
        """Restore ``files`` (default: all) to scratch directories and open them from there."""
        return ExportFolders(self.spark, self.restore(files), name_of=unquote)

    def _as_written(self, files: Sequence[ExportFile]) -> DataFrame:
        return self._records.where(_file_id_filter(files)).select(
            "file_id", "record_id", "record_text"
        )

    def _csv_lines(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return sorted CSV lines in balanced range partitions that each start with a header."""
        headers = {file.file_id: self._header_texts[file] for file in files}
        headers_df = create_literal_df(
            self.spark, headers.items(), "file_id long, record_text string"
        )
        file_ids = lit(list(headers)).cast("array<bigint>")
        header_map = map_from_arrays(file_ids, lit(list(headers.values())))
        # The lower 33 bits of this ID are the row index within the partition.
        is_first_row = monotonically_increasing_id() % 2**33 == 0
        repeated_header = when(
            is_first_row & isnotnull("record_id"), header_map[col("file_id")]
        )
        return (
            self._as_written(files)
            .unionByName(headers_df, allowMissingColumns=True)
            .repartitionByRange("file_id", "record_id")
            .sortWithinPartitions("file_id", "record_id")
            .select(
                "file_id", concat_ws("\n", repeated_header, "record_text").alias("line")
            )
        )


def open_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Open the ``export_<number>`` subdirectories of ``data_dir``, falling back to its archive."""
    root, folders = Location(spark, data_dir), {}
    for entry in root.entries():
        if match := re.fullmatch(f"{FOLDER_PREFIX}([0-9]+)", entry.name):
            folders[int(match[1])] = (root / entry.name).path
    return ExportFolders(spark, folders) if folders else ExportArchive(spark, data_dir)


def _encode_file_name(name: str) -> str:
    """Percent-encode characters that Hadoop rejects, hide a file from Spark, or allow traversal."""
    return re.sub("[%:]|(?<![^/])[._]", lambda match: f"%{ord(match[0]):02X}", name)


def _file_id_filter(files: Sequence[ExportFile]) -> Column:
    return expr(
        f"file_id IN ({', '.join(f'{file.file_id}L' for file in files) or 'NULL'})"
    )
