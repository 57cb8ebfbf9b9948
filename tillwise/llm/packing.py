"""Build training sequences with no padding and no cross-document attention.

Each document is split into pieces whose lengths follow the binary decomposition of its token count.
Each piece is one sequence, and sequences of equal length form a bucket from which batches are drawn
(Pouransari et al., "Dataset decomposition", 2024).
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, call_function, col, lit

from tillwise.llm.chunks import split_batches, expand_runs, offsets
from tillwise.llm.prefix_sums import with_exclusive_prefix_sums
from tillwise.llm.tokens import CHUNK_BYTES, Encoder, as_binaries, sanitize_documents
from tillwise.operators.joins import join_summary
from tillwise.sources.scratch import materialize

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, place long"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def decompose(docs: DataFrame, encoder: Encoder, max_length: int = 2048) -> DataFrame:
    """Split each row's tokens into power-of-two-length pieces, longest first, without a shuffle.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, the piece's token ``ids``, and
    ``place``, its index among pieces of the same length and ``task`` (partition id). A long text
    starts with as many ``max_length`` pieces as fit. A null or empty text yields one piece holding
    only the end-of-document token. Duplicate rows are each split, and null ids are preserved. Extra
    columns are ignored, and empty input produces empty output.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    lengths = max_length >> np.arange(max_length.bit_length())

    def decompose_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        bucket_totals = np.zeros(len(lengths), np.int64)
        for batch in split_batches(batches, CHUNK_BYTES):
            token_ids, doc_offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(doc_offsets)
            piece_counts = doc_lengths[:, None] // lengths
            piece_counts[:, 1:] %= 2
            flat_idx, repeat_idx = expand_runs(piece_counts.ravel())
            doc_idx, bucket_idx = np.divmod(flat_idx, len(lengths))
            preceding_counts = (
                bucket_totals + piece_counts.cumsum(axis=0) - piece_counts
            )
            bucket_totals += piece_counts.sum(axis=0)
            piece_offsets = offsets(lengths[bucket_idx])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": lengths[bucket_idx],
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": as_binaries(token_ids, piece_offsets),
                    "task": np.full(len(doc_idx), partition_id),
                    "place": preceding_counts[doc_idx, bucket_idx] + repeat_idx,
                }
            )

    return sanitize_documents(docs).mapInArrow(decompose_partition, _PIECES_SCHEMA)


def bucket_sequences(pieces: DataFrame, batch_tokens: int = 2**19) -> DataFrame:
    """Turn each piece into a sequence and assign the sequences of each length to batches.

    Replaces ``task`` and ``place`` with ``sequence_id`` (contiguous from 0, ordered by bucket),
    ``offset`` (always 0), ``bucket`` (log2 of the length) and ``batch_no``, the index of the batch
    of ``batch_tokens`` tokens within the bucket. Duplicate pieces get distinct ids. Adjacent
    pieces, such as copies of a document, are spread across distant batches. Only the per-task
    counts are sorted and summed, never the pieces themselves.
    """
    pieces = materialize(pieces)
    group_keys = ["length", "task"]
    counts = materialize(
        pieces.groupBy(group_keys).agg((F.max("place") + 1).alias("size"))
    )
    counts_by_length = dict(counts.groupBy("length").sum("size").collect())
    bucket_sizes = [counts_by_length.get(2**bucket, 0) for bucket in range(32)]
    bucket = bit_count(col("length") - 1)
    sequence_id = col("first_id") + col("place")
    bucket_start, bucket_size, stride = (
        lit(by_bucket)[bucket]
        for by_bucket in (
            offsets(bucket_sizes).tolist(),
            bucket_sizes,
            list(map(_coprime_stride, bucket_sizes)),
        )
    )
    permuted_idx = (
        (sequence_id - bucket_start).cast("decimal(19,0)") * stride % bucket_size
    )
    token_offset = permuted_idx.cast("long") * col("length")
    return join_summary(
        pieces,
        with_exclusive_prefix_sums(counts, [], group_keys, first_id=col("size")),
        group_keys,
    ).select(
        *pieces.drop("task", "place").columns,
        sequence_id.alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        bucket.alias("bucket"),
        call_function("div", token_offset, lit(batch_tokens)).alias("batch_no"),
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write pieces or sequences to a new directory as Parquet, partitioned by ``length``."""
    pieces.write.partitionBy("length").parquet(path)


def _coprime_stride(size: int) -> int:
    """Return a stride coprime to ``size`` that permutes indices and spreads adjacent ones evenly."""
    candidates = itertools.count(round(size * _INVERSE_GOLDEN_RATIO))
    return next(stride for stride in candidates if math.gcd(stride, size) == 1)
