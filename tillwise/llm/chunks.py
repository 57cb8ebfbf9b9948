"""Process text with NumPy in chunks of a few megabytes, regardless of Spark's Arrow batch size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.corpus import coalesce_empty

CHUNK_BYTES = 2 * 2**20


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce_empty(text).cast("binary")


def make_text_udf(
    kernel: Callable[..., pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap a function over non-null binary Arrow arrays as a UDF over text columns."""

    @arrow_udf(from_arrow_type(return_type))
    def apply_in_chunks(*texts: pa.Array) -> pa.Array:
        chunks = _parts(texts, chunk_bytes)
        return pa.concat_arrays(
            [kernel(*(column[chunk] for column in texts)) for chunk in chunks]
        )

    return lambda *texts: apply_in_chunks(*map(utf8, texts))


def split_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``chunk_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        for chunk in _parts([batch["text"]], chunk_bytes):
            yield batch[chunk]
            # Arrow would otherwise retain the chunk's buffers, even while the worker is idle.
            pa.default_memory_pool().release_unused()


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - offsets(sizes)[run_ids]


def _parts(texts: Iterable[pa.Array], chunk_bytes: int) -> list[slice]:
    sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in texts
    )
    _, chunk_starts = np.unique(offsets(sizes)[:-1] // chunk_bytes, return_index=True)
    return [slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(sizes)])]
