"""Common interface for numbered CSV exports stored in directories or in an archive."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tillwise.functions.csv_fields import split_record
from tillwise.functions.spellings import trim_to_null
from tillwise.functions.text import identifier_of
from tillwise.sources.scratch import create_literal_df


@dataclass(frozen=True)
class ExportFile:
    """Metadata for one export file. The file's records are never held on the driver."""

    file_id: int
    export_no: int
    name: str
    header: tuple[str, ...]

    @property
    def table_name(self) -> str:
        return identifier_of(self.name.removesuffix(".csv"))

    @property
    def column_names(self) -> list[str]:
        return [identifier_of(field) for field in self.header]


def is_table_file(name: str) -> bool:
    """Return whether a path within an export is a table, i.e. a top-level ``.csv``."""
    return "/" not in name and name.endswith(".csv")


class Exports(ABC):
    """Base reader for export table files. Reads any number of files in a single job."""

    def __init__(
        self,
        spark: SparkSession,
        export_numbers: Sequence[int],
        files: Sequence[ExportFile],
    ):
        self.spark = spark
        self.numbers = sorted(export_numbers)
        self.files = sorted(files, key=lambda file: (file.export_no, file.name))

    def files_of(self, export_no: int) -> list[ExportFile]:
        return [file for file in self.files if file.export_no == export_no]

    def files_named(self, name: str) -> list[ExportFile]:
        return [file for file in self.files if file.name == name]

    @abstractmethod
    def as_folders(self, files: Sequence[ExportFile] | None = None) -> Exports:
        """Return ``files`` (default: all) as exports backed by directories of CSV files."""

    @abstractmethod
    def texts(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return raw records as (file_id, record_id, record_text), with IDs in file order."""

    def unordered_texts(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return (file_id, record_text, unclosed); may be cheaper than :meth:`texts`."""
        return self.texts(files).selectExpr(
            "file_id", "record_text", "false AS unclosed"
        )

    def digests(self, files: Sequence[ExportFile]) -> dict[ExportFile, str]:
        """Return an order-independent checksum of each file's records."""
        checksum = F.sum(xxhash64("record_text", "unclosed").cast("decimal(28,0)"))
        checksums_df = (
            self.unordered_texts(files).groupBy("file_id").agg(checksum.cast("string"))
        )
        checksums_by_id = dict(checksums_df.collect())
        return {file: checksums_by_id.get(file.file_id, "") for file in files}

    def records(self, widths: Mapping[ExportFile, int]) -> DataFrame:
        """Return (file_id, fields, ragged), null-padded or truncated to each file's width.

        A record is ``ragged`` if it had a different field count or an unterminated quote.
        """
        map_entries = ", ".join(
            f"{file.file_id}L, {width}" for file, width in widths.items()
        )
        width_expr = f"map({map_entries or '0L, 0'})[file_id]"
        parsed_df = parse_fields(self.unordered_texts(list(widths)), width_expr)
        return parsed_df.selectExpr("file_id", "fields", "ragged OR unclosed AS ragged")

    def headed_records(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return (file_id, fields), null-padded or truncated to the width of each file's header."""
        return self.records({file: len(file.header) for file in files}).drop("ragged")

    def cells(
        self, files: Sequence[ExportFile], ordinals: Collection[int] = ()
    ) -> DataFrame:
        """Return (file_id, ordinal, text) for each cell under a header, trimmed; null if blank.

        If ``ordinals`` is given, only the cells at those 1-based positions are read.
        """
        cells_expr = "fields"
        ordinal_expr = "position + 1"
        if ordinals:
            cells_expr = f"array({', '.join(f'get(fields, {ordinal - 1})' for ordinal in ordinals)})"
            ordinal_expr = f"array({', '.join(map(str, ordinals))})[position]"
        return (
            self.headed_records(files)
            .selectExpr(
                "file_id", f"posexplode_outer({cells_expr}) AS (position, cell)"
            )
            .selectExpr(
                "file_id",
                f"{ordinal_expr} AS ordinal",
                f"{trim_to_null('cell')} AS text",
            )
        )

    def listing(self, files: Sequence[ExportFile]) -> DataFrame:
        """Return a (file_id, export_no, file_name, column_count) lookup for labeling results."""
        return create_literal_df(
            self.spark,
            [
                (file.file_id, file.export_no, file.name, len(file.header))
                for file in files
            ],
            "file_id bigint, export_no int, file_name string, column_count int",
        )


def parse_fields(df: DataFrame, width: int | str) -> DataFrame:
    """Parse ``record_text`` into ``fields`` and ``ragged``; ``width`` is an int or SQL expression."""
    resized_expr = (
        f"slice(concat(fields, array_repeat(string(NULL), {width})), 1, {width})"
    )
    ragged_expr = f"size(fields) != {width}"
    return df.withColumn("fields", split_record("record_text")).withColumns(
        {
            "ragged": expr(ragged_expr),
            "fields": expr(f"if({ragged_expr}, {resized_expr}, fields)"),
        }
    )
