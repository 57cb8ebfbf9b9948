"""Exports in the ERP's delivery format: one directory each, with one UTF-8 CSV file per table.

A large table may be a ``<table>.csv`` directory of ``part-*`` files that each start with the
header, matching Spark's CSV output. File size affects only how a read is parallelized, never how
the file is parsed.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import copy
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillwise.sources import csv_blocks
from tillwise.sources.csv_blocks import FilePart
from tillwise.sources.exports import ExportFile, Exports, is_table_file
from tillwise.sources.filesystem import Location
from tillwise.sources.scratch import create_literal_df

# Files above this size are split across tasks; smaller files are read whole, many per scan.
LARGE_FILE_BYTES = 8 * 1024**2


class CsvReader:
    """Reads parts as :data:`csv_blocks.RECORD_TEXT_SCHEMA`, pre-scanning large parts only once."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._large: dict[tuple, list[DataFrame]] = {}

    def read(self, parts: Sequence[FilePart], with_ids: bool = False) -> DataFrame:
        small_parts = defaultdict(list)
        large_parts = defaultdict(list)
        for part in parts:
            if part.size > LARGE_FILE_BYTES:
                large_parts[part.file_id, with_ids].append(part)
            else:
                small_parts[part.location.path.rpartition("/")[0]].append(part)
        dfs = list(map(csv_blocks.read_whole, small_parts.values()))
        for cache_key, file_parts in large_parts.items():
            if cache_key not in self._large:
                self._large[cache_key] = list(_read_in_parallel(file_parts, with_ids))
            dfs += self._large[cache_key]
        return reduce(
            DataFrame.union,
            dfs or [create_literal_df(self._spark, [], csv_blocks.RECORD_TEXT_SCHEMA)],
        )


class ExportFolders(Exports):
    """Reads the top-level CSV files, if any, from directories keyed by export number.

    ``name_of`` maps a file's on-disk name to its logical name, where the two differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        folders: Mapping[int, str],
        name_of: Callable[[str], str] = str,
    ):
        self._reader = CsvReader(spark)
        self._parts: dict[ExportFile, list[FilePart]] = {}
        for export_no, folder in folders.items():
            for name, part_sizes in _list_table_files(Location(spark, folder), name_of):
                header, header_text = read_header(next(iter(part_sizes)))
                if not header:
                    raise ValueError(f"{name} in {folder} has no header")
                file = ExportFile(len(self._parts), export_no, name, header)
                part_offsets = zip(
                    accumulate(part_sizes.values(), initial=0), part_sizes.items()
                )
                self._parts[file] = [
                    FilePart(file.file_id, start, header_text, *part)
                    for start, part in part_offsets
                ]
        super().__init__(spark, list(folders), list(self._parts))

    def as_folders(self, files: Sequence[ExportFile] | None = None) -> ExportFolders:
        subset = copy(self)
        subset.files = self.files if files is None else list(files)
        return subset

    def texts(self, files: Sequence[ExportFile]) -> DataFrame:
        error_expr = "raise_error('a quote is never closed at or before: ' || left(record_text, 80))"
        validated_text = expr(f"if(unclosed, {error_expr}, record_text)").alias(
            "record_text"
        )
        return self._read(files, with_ids=True).select(
            "file_id", "record_id", validated_text
        )

    def unordered_texts(self, files: Sequence[ExportFile]) -> DataFrame:
        return self._read(files).drop("record_id")

    def _read(self, files: Sequence[ExportFile], with_ids: bool = False) -> DataFrame:
        return self._reader.read(
            [part for file in files for part in self._parts[file]], with_ids
        )


def read_header(file: Location) -> tuple[tuple[str, ...], str]:
    """Return the parsed fields and raw text of a file's first record."""
    consumed_lines = []

    def iter_lines() -> Iterator[str]:
        for line in file.lines():
            consumed_lines.append(line)
            yield line

    return tuple(next(csv.reader(iter_lines()), ())), "".join(
        consumed_lines
    ).removesuffix("\n")


def _read_in_parallel(parts: Sequence[FilePart], with_ids: bool) -> Iterator[DataFrame]:
    line_delimited_parts = (
        [] if with_ids else csv_blocks.filter_line_delimited_parts(parts)
    )
    if line_delimited_parts:
        yield csv_blocks.read_lines(line_delimited_parts)
    if remaining_parts := sorted(
        set(parts) - set(line_delimited_parts), key=lambda part: part.start
    ):
        yield csv_blocks.read_blocks(remaining_parts)


def _list_table_files(
    folder: Location, name_of: Callable[[str], str]
) -> Iterator[tuple[str, dict[Location, int]]]:
    """Yield each table's file name and the on-disk sizes of its parts."""
    for name, is_folder, size in folder.entries():
        table_location = folder / name
        if name.startswith(".") or not is_table_file(name_of(name)):
            continue
        if not is_folder:
            yield name_of(name), {table_location: size}
        elif parts := [
            part for part in table_location.entries() if part.name.startswith("part-")
        ]:
            yield name_of(name), {
                table_location / part.name: part.size for part in parts
            }
