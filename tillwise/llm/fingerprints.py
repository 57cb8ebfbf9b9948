"""Document fingerprints that support recovering the paragraph diff between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is added to one cell in each of three rows, and a cell holds a count,
a sum of digests and a sum of checksums. Subtracting two tables cancels the shared paragraphs, and
the rest are decoded by peeling pure cells, which hold a single digest (Eppstein et al., 2011).

Paragraphs are delimited by line feeds. Duplicates are counted separately, and order is ignored.
"""

import base64
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tillwise.llm.chunks import CHUNK_BYTES, split_batches, offsets, make_text_udf, utf8
from tillwise.sources.scratch import materialize

ROWS = 3
DEFAULT_WIDTH = 4

_CELL_DTYPE = np.dtype([("count", "<i4"), ("digests", "<u8"), ("checks", "<u4")])
_GROWTH_FACTOR = 4
_DIFF_FIELDS = {
    "removed": pa.list_(pa.int64()),
    "added": pa.list_(pa.int64()),
    "likeness": pa.float64(),
    "cells": pa.int64(),
}
_VERSION_DIFF_FIELDS = {
    "old_fingerprint": pa.string(),
    "new_fingerprint": pa.string(),
    **_DIFF_FIELDS,
}


class _Entries(NamedTuple):
    """Parallel arrays of table index, digest and sign (1 to insert, -1 to delete)."""

    table: np.ndarray
    digest: np.ndarray
    sign: np.ndarray

    def where(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*(column[selector] for column in self))


def paragraph_digests(text: bytes) -> list[int]:
    """Hash each paragraph with XXH64, seeded with its number of previous occurrences."""
    occurrences, digests = Counter(), []
    for paragraph in text.split(b"\n") if text else ():
        digests.append(xxhash.xxh64_intdigest(paragraph, occurrences[paragraph]))
        occurrences[paragraph] += 1
    return digests


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Build a Base64-encoded table of ``3 * width`` cells, all zeros for null or empty text."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return _serialize_tables(
            _tables(_build_paragraph_entries(texts), len(texts), width)
        )

    return make_text_udf(fingerprint_batch, pa.string())(text)


def fingerprint_documents(docs: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return the ``doc_id`` and fixed-size :func:`fingerprint` of every row.

    Null and duplicate ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", fingerprint("text", width).alias("fingerprint"))


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Return the diff of two stored fingerprints as a struct, without reading the source text.

    ``removed`` and ``added`` are the sorted digests of the paragraphs unique to each version, and
    ``likeness`` is the Jaccard similarity of all paragraphs, or 1 if there are none. The struct is
    null if either fingerprint is null, the widths differ, or the diff is too large to decode from
    the available ``cells``.
    """

    def compare_batch(old_values: pa.Array, new_values: pa.Array) -> pa.Array:
        raw = [
            [base64.b64decode(value) for value in side.to_pylist()]
            for side in (old_values, new_values)
        ]
        sizes = np.array([len(a) if len(a) == len(b) else 0 for a, b in zip(*raw)])
        results = [pa.nulls(1, pa.struct(_DIFF_FIELDS))]
        result_indices = np.zeros(len(sizes), np.int64)
        for size in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == size)
            buffers = (b"".join(side[row] for row in rows) for side in raw)
            a, b = (
                np.frombuffer(data, _CELL_DTYPE).reshape(len(rows), ROWS, -1)
                for data in buffers
            )
            entries, decoded = _peel(_subtract_fingerprints(a, b))
            result_indices[rows[decoded]] = sum(map(len, results)) + np.flatnonzero(
                decoded
            )
            columns = _build_diff_arrays(entries, a, np.full(len(rows), a[0].size))
            results.append(
                pa.StructArray.from_arrays(columns, names=list(_DIFF_FIELDS))
            )
        return pa.concat_arrays(results).take(result_indices)

    return make_text_udf(compare_batch, pa.struct(_DIFF_FIELDS))(old, new)


def compare_versions(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Fingerprint and diff two texts, retrying with larger tables until decoding succeeds.

    The struct has ``old_fingerprint``, ``new_fingerprint`` and the fields of
    :func:`compare_fingerprints`, and is never null. ``cells`` is the table size that succeeded.
    """

    def compare_batch(old_texts: pa.Array, new_texts: pa.Array) -> pa.Array:
        sides = [
            _build_paragraph_entries(old_texts),
            _build_paragraph_entries(new_texts),
        ]
        tables = fingerprints = [_tables(side, len(old_texts), width) for side in sides]
        pending, cell_counts, recovered = (
            np.arange(len(old_texts)),
            np.zeros(len(old_texts), np.int64),
            [],
        )
        while len(pending):
            entries, decoded = _peel(_subtract_fingerprints(*tables))
            recovered.append(
                entries._replace(table=pending[entries.table]).where(
                    decoded[entries.table]
                )
            )
            cell_counts[pending] = tables[0][0].size
            pending, new_indices = pending[~decoded], np.cumsum(~decoded) - 1
            sides = [
                s._replace(table=new_indices[s.table]).where(~decoded[s.table])
                for s in sides
            ]
            tables = [
                _tables(side, len(pending), tables[0].shape[2] * _GROWTH_FACTOR)
                for side in sides
            ]
        columns = *map(_serialize_tables, fingerprints), *_build_diff_arrays(
            _concat_entries(recovered), fingerprints[0], cell_counts
        )
        return pa.StructArray.from_arrays(columns, names=list(_VERSION_DIFF_FIELDS))

    return make_text_udf(compare_batch, pa.struct(_VERSION_DIFF_FIELDS))(old, new)


def compare_corpora(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two corpus versions, returning each ``doc_id`` with the :func:`compare_fingerprints` fields.

    The comparison shuffles fingerprints rather than full texts. Only documents whose diff fails to
    decode are fingerprinted again, with larger tables on each retry, until all are decoded.

    Missing documents and null texts are treated as empty. Null is a valid id, and duplicate ids are
    deduplicated by keeping the text with the lowest hash. Texts are not truncated, extra columns
    are ignored, and empty input returns no rows.
    """
    columns = struct("doc_id").alias("key"), utf8("text").alias("text")
    pending_df = old.select(*columns, lit(False).alias("is_new")).union(
        new.select(*columns, lit(True))
    )
    decoded_dfs = []
    while True:
        diff_df = materialize(_compare_by_key(pending_df, width))
        decoded_dfs.append(
            diff_df.where("changes IS NOT NULL").select("key.doc_id", "changes.*")
        )
        failed_keys_df = materialize(diff_df.where("changes IS NULL").select("key"))
        if failed_keys_df.isEmpty():
            return reduce(DataFrame.union, decoded_dfs)
        pending_df = materialize(pending_df.join(failed_keys_df, "key", "left_semi"))
        width *= _GROWTH_FACTOR


def _compare_by_key(versions_df: DataFrame, width: int) -> DataFrame:
    empty_table = np.zeros((1, ROWS, width), _CELL_DTYPE)
    # A short text gets the same table size as a long one, so also cap batches by total table size.
    max_batch_rows = max(CHUNK_BYTES // empty_table.nbytes, 1)

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for start in range(0, len(batch), max_batch_rows):
                chunk = batch[start : start + max_batch_rows]
                tables = _tables(
                    _build_paragraph_entries(chunk["text"]), len(chunk), width
                )
                yield chunk.drop_columns("text").append_column(
                    "fingerprint", _serialize_tables(tables)
                )

    def select_fingerprint(version_filter: Column) -> Column:
        min_by_hash = F.min(when(version_filter, struct("text_hash", "fingerprint")))
        return coalesce(
            min_by_hash["fingerprint"], lit(_serialize_tables(empty_table)[0].as_py())
        )

    hashed_df = versions_df.withColumn("text_hash", xxhash64("text"))
    is_new = col("is_new")
    return (
        hashed_df.mapInArrow(
            fingerprint_batches,
            hashed_df.drop("text").schema.add("fingerprint", "string"),
        )
        .groupBy("key")
        .agg(
            select_fingerprint(~is_new).alias("old"),
            select_fingerprint(is_new).alias("new"),
        )
        .select("key", compare_fingerprints("old", "new").alias("changes"))
    )


def _build_paragraph_entries(texts: pa.Array) -> _Entries:
    # Deduplicate colliding digests, since a digest inserted twice could never be peeled.
    digest_sets = [set(paragraph_digests(text)) for text in texts.to_pylist()]
    digest = np.array(
        [value for digests in digest_sets for value in digests], np.uint64
    )
    table = np.repeat(np.arange(len(digest_sets)), list(map(len, digest_sets)))
    return _Entries(table, digest, np.ones(len(digest), np.int32))


def _concat_entries(parts: list[_Entries]) -> _Entries:
    return _Entries(*map(np.concatenate, zip(*parts)))


def _splitmix64(digest: np.ndarray, seed: int) -> np.ndarray:
    """Return the SplitMix64 output after ``seed + 1`` steps, using each digest as initial state."""
    value = digest + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    value = (value ^ value >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ value >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return value ^ value >> np.uint64(31)


def _checksum(digest: np.ndarray, sign: np.ndarray) -> np.ndarray:
    return _splitmix64(digest, ROWS).astype(np.uint32) * sign.astype(np.uint32)


def _column_index(digest: np.ndarray, row: int, width: int) -> np.ndarray:
    return (_splitmix64(digest, row) % np.uint64(width)).astype(np.int64)


def _insert(tables: np.ndarray, entries: _Entries) -> None:
    table, digest, sign = entries
    deltas = sign, digest * sign.astype(np.uint64), _checksum(digest, sign)
    for row in range(ROWS):
        cell_indices = table, row, _column_index(digest, row, tables.shape[2])
        for field, delta in zip(_CELL_DTYPE.names, deltas):
            np.add.at(tables[field], cell_indices, delta)


def _tables(entries: _Entries, num_tables: int, width: int) -> np.ndarray:
    tables = np.zeros((num_tables, ROWS, width), _CELL_DTYPE)
    _insert(tables, entries)
    return tables


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return pa.array(
        [base64.b64encode(table.tobytes()) for table in tables], pa.string()
    )


def _subtract_fingerprints(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    tables = old.copy()
    for field in _CELL_DTYPE.names:
        tables[field] -= new[field]
    return tables


def _peel(tables: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Peel pure cells in place; return the recovered entries and a mask of fully decoded tables."""
    peeled, row, stalled_rows = [], 0, 0
    while stalled_rows < ROWS:
        table, column = np.nonzero(np.abs(tables["count"][:, row]) == 1)
        cell = tables[table, row, column]
        sign = cell["count"]
        digest = cell["digests"] * sign.astype(np.uint64)
        is_pure = cell["checks"] == _checksum(digest, sign)
        is_pure &= column == _column_index(digest, row, tables.shape[2])
        peeled.append(_Entries(table, digest, sign).where(is_pure))
        _insert(tables, peeled[-1]._replace(sign=-peeled[-1].sign))
        row = (row + 1) % ROWS
        stalled_rows = 0 if is_pure.any() else stalled_rows + 1
    return _concat_entries(peeled), ~tables.view(np.uint64).any(axis=(1, 2))


def _build_diff_arrays(
    entries: _Entries, old_tables: np.ndarray, cell_counts: np.ndarray
) -> list[pa.Array]:
    entries = entries.where(np.lexsort((entries.digest.view(np.int64), entries.table)))
    digest_lists, counts = [], []
    for side in (entries.where(entries.sign > 0), entries.where(entries.sign < 0)):
        counts.append(np.bincount(side.table, minlength=len(old_tables)))
        list_offsets = pa.array(offsets(counts[-1]), pa.int32())
        digest_lists.append(
            pa.ListArray.from_arrays(list_offsets, side.digest.view(np.int64))
        )
    old_size = old_tables["count"][:, 0].sum(axis=1)
    intersection_size = old_size - counts[0]
    union_size = old_size + counts[1]
    jaccard = np.divide(
        intersection_size, union_size, out=np.ones(len(old_size)), where=union_size > 0
    )
    return [*digest_lists, pa.array(jaccard), pa.array(cell_counts)]
