"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Two fingerprints within the Hamming radius match exactly on some bit blocks, so they share a bucket
keyed by those blocks. Keys get longer as the corpus grows, which keeps the typical bucket small,
and skewed buckets are split into tiles of bounded size. Each tile is searched with bit-sliced
comparisons and emits a spanning forest of its edges rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillwise.llm.bit_planes import find_close_pairs
from tillwise.llm.chunks import make_text_udf
from tillwise.llm.corpus import row_as_struct
from tillwise.operators.components import connected_components
from tillwise.operators.joins import aggregate_joined, join_summary
from tillwise.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_BATCH = 2**15

# Bucket size at which the search cost per fingerprint roughly equals its shuffle cost.
_BUCKET_SHUFFLE_THRESHOLD = 1024


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a bigint fingerprint as the bitwise majority of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased first, and every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _majority_bits(_shingles(text, shingle_words)) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(compute_fingerprints, pa.int64())(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Transitively group documents whose fingerprints differ in at most ``radius`` bits.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id``
    (the group's lowest id) and ``is_leader``. Null texts and texts without words have fingerprint 0
    and are grouped like any other. Null ids sort last, so ``component_id`` is null only if every id
    in the group is null. Ties on id are broken by the lowest ``text_hash``, and exact duplicates of
    the leader are also marked as leaders. Texts are not truncated, extra columns are ignored, and
    empty input yields empty output.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", _text_hash(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialize(
        find_near_duplicate_edges(first_docs.select("fingerprint"), radius)
    )
    nodes = edges.select(explode(array("a", "b"))).distinct()
    components = connected_components(nodes, edges).withColumnRenamed(
        "node", "fingerprint"
    )
    members = materialize(components.join(first_docs, "fingerprint"))
    leaders = members.groupBy("component").agg(F.min("first").alias("leader"))
    member_leaders = join_summary(members, leaders, "component").select(
        "fingerprint", "leader"
    )

    leader = coalesce("leader", "first").alias("leader")
    groups = first_docs.join(member_leaders, "fingerprint", "left").select(
        "fingerprint", leader
    )
    return join_summary(fingerprints, groups, "fingerprint").select(
        *fingerprints.columns,
        col("leader.doc_id").alias("component_id"),
        (sort_key == col("leader")).alias("is_leader"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, the leader, from each group in :func:`near_duplicate_groups`.

    Among rows with the same id and text, an arbitrary one is kept. Texts are shuffled only if the
    keys of the dropped rows are too large for Spark to broadcast.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    key_counts = groups.groupBy(
        struct("doc_id", "text_hash").alias("key"), "is_leader"
    ).count()
    duplicate_keys = materialize(key_counts.where("NOT is_leader OR count > 1"))
    keyed_docs = docs.select(
        struct("doc_id", _text_hash()).alias("key"), row_as_struct()
    )
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    if not (duplicate_leader_keys := duplicate_keys.where("is_leader")).isEmpty():
        leader_rows = keyed_docs.join(duplicate_leader_keys, "key", "left_semi")
        deduplicated = deduplicated.union(
            aggregate_joined(leader_rows, ["key"], any_value("document"))
        )
    return deduplicated.select("document.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int = 4,
    key_blocks: int | None = None,
    slice_size: int = 4096,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must have a single column of distinct values. The tuning parameters affect
    performance but not the components: more ``key_blocks`` give more, smaller buckets, and a tile
    holds two slices of about ``slice_size`` fingerprints. ``key_blocks`` defaults to
    :func:`choose_key_blocks`.
    """
    key_blocks = key_blocks or choose_key_blocks(fingerprints.count(), radius)
    if not 0 <= radius <= 64 - key_blocks:
        raise ValueError(f"the radius must be between 0 and {64 - key_blocks}")
    fingerprint = col("fingerprint")
    num_slices = col("slices")
    bucket_keys = (
        xxhash64(lit(mask), fingerprint.bitwiseAND(lit(mask)))
        for mask in _key_masks(radius, key_blocks)
    )
    bucketed = fingerprints.toDF("fingerprint").withColumn(
        "bucket", explode(array(*bucket_keys))
    )
    slice_counts = bucketed.groupBy("bucket").agg(
        ceil(F.count("*") / slice_size).alias("slices")
    )

    # Each pair of slices in a bucket forms one tile, which also covers the pairs within each slice.
    slice_id = pmod(xxhash64(fingerprint), num_slices)
    other_slice_ids = array_remove(sequence(lit(0), num_slices - 1), slice_id)
    tile_id = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return (
        join_summary(bucketed, slice_counts.where(num_slices > 1), "bucket", "left")
        .withColumn("other", explode_outer(other_slice_ids))
        .select(tile_id.alias("tile"), fingerprint)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, radius=radius), "a long, b long")
    )


def choose_key_blocks(count: int, radius: int = 4) -> int:
    """Return the lowest-cost number of blocks per bucket key for ``count`` distinct fingerprints.

    Longer keys make buckets smaller, but more keys are needed to find every edge. At radius 4 this
    gives 15 keys up to about three billion fingerprints, then 35, and 70 from about 200 billion.
    """

    def estimate_cost(num_blocks: int) -> float:
        mean_bucket_size = count / 2 ** (64 * num_blocks / (radius + num_blocks))
        return comb(radius + num_blocks, num_blocks) * (
            1 + mean_bucket_size / _BUCKET_SHUFFLE_THRESHOLD
        )

    if not 0 <= radius <= 62:
        raise ValueError("the radius must be between 0 and 62")
    return min(range(2, 65 - radius), key=estimate_cost)


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )


def _majority_bits(shingles: Iterator[bytes]) -> bytes:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        bit_votes += 2 * bit_counts - len(batch)
    return np.packbits(bit_votes > 0).tobytes()


def _key_masks(radius: int, key_blocks: int) -> list[int]:
    """Return signed bitmasks such that any ``radius`` bits are all excluded by at least one mask."""
    num_blocks = radius + key_blocks
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    block_masks = [sum(bit_values[block::num_blocks]) for block in range(num_blocks)]
    return [sum(selected) for selected in combinations(block_masks, key_blocks)]


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find edges in batches sorted by tile, buffering the last tile until it is complete."""
    tile_ids = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tile_ids = np.append(tile_ids, batch["tile"])
        fingerprints = np.append(fingerprints, batch["fingerprint"])
        last_tile_start = np.searchsorted(tile_ids, tile_ids[-1])
        yield _spanning_forest(
            tile_ids[:last_tile_start], fingerprints[:last_tile_start], radius
        )
        tile_ids = tile_ids[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _spanning_forest(tile_ids, fingerprints, radius)


def _spanning_forest(
    tile_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    root = np.arange(len(fingerprints))
    for pairs in find_close_pairs(
        fingerprints.view(np.uint64), tile_ids.searchsorted(tile_ids, "right"), radius
    ):
        pair_roots = root[np.stack(pairs)]
        while (pair_roots := pair_roots[:, pair_roots[0] != pair_roots[1]]).size:
            np.minimum.at(root, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            pair_roots = root[pair_roots]
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"a": fingerprints[root[non_roots]], "b": fingerprints[non_roots]}
    )
