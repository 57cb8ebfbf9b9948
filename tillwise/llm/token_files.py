"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

A corpus is a directory containing ``segments/`` and ``manifest.json``, which is written last. Each
task writes one range partition of doc ids, and the manifest records each range's starting token
offset. A file is a sequence of little-endian segments:

======  ====================================================================================
header  ``PFORIDS1``, the range number and the token offset within the range, 8 bytes each
arrays  doc ids, null flags, document offsets, then the six arrays of
        ``patched_blocks.EncodedBlocks``; each is stored as its element size (1 byte), its
        element count (8 bytes) and its elements
end     a line feed
======  ====================================================================================
"""

import json
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when, xxhash64

from tillwise.llm.chunks import split_batches
from tillwise.llm.patched_blocks import EncodedBlocks, decode, encode, narrowest
from tillwise.llm.tokens import CHUNK_BYTES, Encoder, as_binaries, sanitize_documents
from tillwise.sources.filesystem import Location

_MAGIC = b"PFORIDS1"
_HEADER_FORMAT = "<8sQQ"
_ARRAY_HEADER_FORMAT = "<BQ"
_TERMINATOR = "\n"


class Segment(NamedTuple):
    """The encoded token ids of a batch of complete, consecutive documents."""

    range_no: int
    tokens_before: int
    doc_ids: pa.Array
    bounds: np.ndarray
    blocks: EncodedBlocks

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of one document, decoding only the blocks it spans."""
        return decode(self.blocks, *self.bounds[index : index + 2].tolist())

    def to_bytes(self) -> bytes:
        doc_ids = self.doc_ids.fill_null(0).to_numpy().astype("<i8")
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        parts = [struct.pack(_HEADER_FORMAT, _MAGIC, self.range_no, self.tokens_before)]
        for array in (doc_ids, null_mask, narrowest(self.bounds), *self.blocks):
            parts += [
                struct.pack(_ARRAY_HEADER_FORMAT, array.itemsize, len(array)),
                array.tobytes(),
            ]
        return b"".join(parts)


def segments_of(content: bytes | memoryview) -> Iterator[Segment]:
    """Parse the segments of one file. Blocks are zero-copy views, so the file may be memory-mapped."""
    offset = 0
    while offset < len(content):
        magic, range_no, tokens_before = struct.unpack_from(
            _HEADER_FORMAT, content, offset
        )
        if magic != _MAGIC:
            raise ValueError(f"no segment of token ids starts at byte {offset}")
        offset = offset + struct.calcsize(_HEADER_FORMAT)
        arrays = []
        for _ in range(3 + len(EncodedBlocks._fields)):
            item_size, count = struct.unpack_from(_ARRAY_HEADER_FORMAT, content, offset)
            offset += struct.calcsize(_ARRAY_HEADER_FORMAT)
            arrays.append(np.frombuffer(content, f"<u{item_size}", count, offset))
            offset += item_size * count
        offset += len(_TERMINATOR)
        raw_doc_ids, null_mask, bounds, *blocks = arrays
        doc_ids = pa.array(raw_doc_ids.astype(np.int64), mask=null_mask.astype(bool))
        yield Segment(
            range_no,
            tokens_before,
            doc_ids,
            bounds.astype(np.int64),
            EncodedBlocks(*blocks),
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    percentile: float = 90,
    segment_text_bytes: int = CHUNK_BYTES,
    segments_per_file: int = 16,
) -> None:
    """Tokenize every row and write the bit-packed token ids to a new directory.

    Each block's bit width is chosen to fit the given ``percentile`` of its values. A null or empty
    text is encoded as just the end id, and a document is never split across segments. Null doc ids
    sort first. Rows with the same doc id, including exact duplicates, are all written, ordered by
    text hash. Extra columns are ignored, and empty input yields a corpus with no segments.
    """

    def encode_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_no = TaskContext.get().partitionId()
        num_tokens = 0
        for batch, next_batch in pairwise(
            chain(split_batches(batches, segment_text_bytes), [None])
        ):
            token_ids, bounds = encoder.encode(batch["text"])
            blocks = encode(token_ids, percentile)
            content = Segment(
                range_no, num_tokens, batch["doc_id"], bounds, blocks
            ).to_bytes()
            num_tokens += len(token_ids)
            row = {
                "range_no": range_no,
                "tokens": num_tokens,
                "last": next_batch is None,
            }
            yield pa.RecordBatch.from_pylist([{**row, "content": content}])

    corpus_dir = Location(docs.sparkSession, path)
    observation = Observation()
    sort_keys = "doc_id", xxhash64("text")
    range_totals = collect_set(when(col("last"), F.array("range_no", "tokens"))).alias(
        "totals"
    )
    # The text writer copies string bytes unchanged. Using it applies Spark's commit protocol, so
    # failed or retried tasks leave no partial or duplicate files on any file system.
    (
        sanitize_documents(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            encode_segments, "range_no long, tokens long, last boolean, content binary"
        )
        .observe(observation, range_totals)
        .select(col("content").cast("string"))
        .write.option("maxRecordsPerFile", segments_per_file)
        .text((corpus_dir / "segments").path, compression="none", lineSep=_TERMINATOR)
    )
    range_starts, total_tokens = {}, 0
    for range_no, num_tokens in sorted(map(tuple, observation.get["totals"])):
        range_starts[range_no], total_tokens = total_tokens, total_tokens + num_tokens
    manifest = {
        "end_id": encoder.end_id,
        "tokens": total_tokens,
        "range_starts": range_starts,
    }
    (corpus_dir / "manifest.json").write_text(json.dumps(manifest))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``."""
    corpus_dir = Location(spark, path)
    range_starts = json.loads((corpus_dir / "manifest.json").read_text())[
        "range_starts"
    ]

    def decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            memoryview(file.as_buffer())
            for batch in batches
            for file in batch["content"]
        )
        segments = chain.from_iterable(map(segments_of, buffers))
        for range_no, tokens_before, doc_ids, bounds, blocks in segments:
            token_ids = decode(blocks, 0, int(bounds[-1]))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": range_starts[str(range_no)] + tokens_before + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": as_binaries(token_ids, bounds),
                }
            )

    files = (
        spark.read.format("binaryFile")
        .load((corpus_dir / "segments").pattern)
        .select("content")
    )
    return files.mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    )
