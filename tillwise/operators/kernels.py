"""NumPy kernels for co-occurrence counting and connected components on a task's Arrow batches.

Both run many times faster on arrays than on rows. Spark partitions the input and combines the
results of the tasks.
"""

import itertools
import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PairSelection(NamedTuple):
    """Filters for a tile's pairs. With ``signature_size``, only signatures generate candidates."""

    min_shared: int = 1
    min_cosine: float = 0.0
    nearest: int | None = None
    signature_size: int | None = None


# A pair stays a candidate if its signature count is at most this many standard errors too low.
MARGIN_STD_ERRORS = 3

# A tile is counted one slice of items at a time; each slice generates about this many pairs.
SLICE_PAIRS = 2_000_000


class _Lists(NamedTuple):
    """A ragged array of item indices, stored as flattened ``entries`` and per-list ``sizes``."""

    entries: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> "_Lists":
        ends = np.searchsorted(np.flatnonzero(mask), np.cumsum(self.sizes))
        return _Lists(self.entries[mask], np.diff(ends, prepend=0))


class _StripPairs(NamedTuple):
    a: _Lists
    b: _Lists
    copies: np.ndarray


class _InvertedIndex:
    """Maps each item to its rows in a tile, to count specific pairs without generating others."""

    def __init__(self, tile: list[_StripPairs]):
        keys, row_offset = [], 0
        for a, b, copies in tile:
            row_ids = np.arange(row_offset, row_offset + len(copies))
            keys += [
                side.entries << 32 | np.repeat(row_ids, side.sizes) for side in (a, b)
            ]
            row_offset += len(copies)
        keys = np.sort(np.concatenate(keys))
        self._keys = keys[np.diff(keys, prepend=-1) > 0]
        self._sizes = np.bincount(self._keys >> 32)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._copies = np.concatenate([batch.copies for batch in tile])

    def in_common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Count each pair's co-occurrences by looking up its rarer item's rows in the other's."""
        rare, frequent = np.where(self._sizes[a] <= self._sizes[b], (a, b), (b, a))
        order = np.argsort(frequent)
        counts = np.zeros(len(a), np.int64)
        chunk_ids = np.cumsum(self._sizes[rare[order]]) // SLICE_PAIRS
        for pair_indices in np.split(order, np.flatnonzero(np.diff(chunk_ids)) + 1):
            sizes = self._sizes[rare[pair_indices]]
            row_ids = (
                self._keys[_concat_ranges(self._starts[rare[pair_indices]], sizes)]
                & 0xFFFFFFFF
            )
            probe_keys = np.repeat(frequent[pair_indices], sizes) << 32 | row_ids
            found = (
                self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
                == probe_keys
            )
            np.add.at(
                counts,
                np.repeat(pair_indices, sizes)[found],
                self._copies[row_ids[found]],
            )
        return counts


def count_tiles(
    meetings: Iterable[pa.RecordBatch], selection: PairSelection, buffer: int
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`count_tile` to each run of consecutive rows with the same ``tile``."""

    def split_by_tile(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(batch["tile"].to_numpy(), prepend=-1)).tolist()
        return (
            batch[start:end] for start, end in itertools.pairwise([*starts, len(batch)])
        )

    chunks = itertools.chain.from_iterable(map(split_by_tile, meetings))
    for _, tile in itertools.groupby(
        chunks, key=lambda chunk: chunk["tile"][0].as_py()
    ):
        yield from count_tile(tile, selection, buffer)


def count_tile(
    meetings: Iterable[pa.RecordBatch], selection: PairSelection, buffer: int
) -> Iterator[pa.RecordBatch]:
    """Count co-occurrences between the items in lists ``a`` and ``b`` of each row.

    List entries are (item, support, mask), and each row is weighted by ``copies``. The lists are
    dictionary-encoded and paired one slice at a time, and pairs are aggregated ``buffer`` at a
    time, so memory scales with the lists rather than the number of pairs. With signatures, only
    entries marked ``signed`` generate pairs; the candidates are then recounted on the full lists.
    """
    items = None
    full_batches = []
    pairing_batches = []
    for batch in meetings:
        sides = []
        signatures = []
        diagonal = batch["diagonal"][0].as_py()
        for lists in (batch["a"], batch["b"]):
            items, item_indices = _index_items(items, lists.flatten())
            sides.append(
                _Lists(item_indices, lists.value_lengths().to_numpy().astype(np.int64))
            )
            if selection.signature_size:
                signatures.append(
                    sides[-1].only(np.asarray(lists.flatten().field("signed")))
                )
        copies = batch["copies"].to_numpy().copy()
        full_batches.append(_StripPairs(*sides, copies))
        pairing_batches.append(_StripPairs(*(signatures or sides), copies))
    if items is None:
        return
    inverted_index = _InvertedIndex(full_batches) if selection.signature_size else None
    num_slices = math.ceil(
        sum(a.sizes @ b.sizes for a, b, _ in pairing_batches) / SLICE_PAIRS
    )
    top_pairs = np.zeros((2, 0), np.int64)
    for slice_index in range(num_slices):
        in_slice = np.arange(len(items)) % num_slices == slice_index
        pair_keys, counts = _count_slice(pairing_batches, in_slice, diagonal, buffer)
        if inverted_index:
            pair_keys = pair_keys[_candidate_mask(items, pair_keys, counts, selection)]
            counts = inverted_index.in_common(pair_keys >> 32, pair_keys & 0xFFFFFFFF)
        if k := selection.nearest:
            # Carry the running top-k pairs into the next slice, unless ties make the set too large.
            pair_keys = np.append(top_pairs[0], pair_keys)
            counts = np.append(top_pairs[1], counts)
            top_pairs = top_pairs[:, :0]
            if (
                slice_index + 1 < num_slices
                and len(pair_keys) < 4 * k * len(items) + 2 * SLICE_PAIRS
            ):
                is_selected = _apply_selection(items, pair_keys, counts, selection)[0]
                top_pairs = np.stack([pair_keys[is_selected], counts[is_selected]])
                continue
        yield from _selected(items, pair_keys, counts, selection).to_batches(100_000)


def link_locally(
    edges: Iterable[pa.RecordBatch], batches_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-priority node of its connected component, per chunk of edges."""
    for chunk in itertools.batched(edges, batches_at_once):
        a, b, priority_a, priority_b = map(
            np.asarray, pa.Table.from_batches(chunk).columns
        )
        ids, first_indices, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        priority_order = np.argsort(np.append(priority_a, priority_b)[first_indices])
        ids = ids[priority_order]
        endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
        root = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": ids, "root": ids[root]})


def _index_items(
    known_items: pa.StructArray | None, entries: pa.StructArray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return ``known_items`` extended with new items from ``entries``, and each entry's index."""
    combined = (
        entries if known_items is None else pa.concat_arrays([known_items, entries])
    )
    encoded = combined.field("item").dictionary_encode()
    item_indices = encoded.indices.to_numpy().astype(np.int64)
    source_positions = np.empty(len(encoded.dictionary), np.int64)
    source_positions[item_indices] = np.arange(len(combined))
    return (
        combined.take(source_positions),
        item_indices[len(combined) - len(entries) :].copy(),
    )


def _count_slice(
    tile: list[_StripPairs], in_slice: np.ndarray, diagonal: bool, buffer: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed keys and counts of the pairs whose ``a`` item is in the slice."""
    pair_keys = counts = np.zeros(0, np.int64)
    pending_keys = []
    for batch in tile:
        sliced_a = batch.a.only(in_slice[batch.a.entries])
        a, b = _cross_join_lists(sliced_a, batch.b)
        batch_keys = a << 32 | b
        copies = np.repeat(batch.copies, sliced_a.sizes * batch.b.sizes)
        # A diagonal tile generates every pair in both orders, so keep only one.
        is_canonical = a < b if diagonal else True
        pending_keys.append(batch_keys[is_canonical & (copies == 1)])
        if (is_repeated := is_canonical & (copies > 1)).any():
            pair_keys = np.append(pair_keys, batch_keys[is_repeated])
            counts = np.append(counts, copies[is_repeated])
        if sum(map(len, pending_keys)) > max(buffer, len(pair_keys)):
            (pair_keys, counts), pending_keys = (
                _merge_counts(pair_keys, counts, pending_keys),
                [],
            )
    return _merge_counts(pair_keys, counts, pending_keys)


def _cross_join_lists(a: _Lists, b: _Lists) -> tuple[np.ndarray, np.ndarray]:
    """Return the Cartesian product of each list in ``a`` with the corresponding list in ``b``."""
    repeats = np.repeat(b.sizes, a.sizes)
    starts = np.repeat(np.cumsum(b.sizes) - b.sizes, a.sizes)
    return np.repeat(a.entries, repeats), b.entries[_concat_ranges(starts, repeats)]


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(starts + sizes - np.cumsum(sizes), sizes)


def _merge_counts(
    pair_keys: np.ndarray, counts: np.ndarray, pending_keys: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pair keys and their total counts, adding one per pending key."""
    unique_keys, totals = np.unique(
        np.concatenate([pair_keys, *pending_keys]), return_counts=True
    )
    np.add.at(totals, np.searchsorted(unique_keys, pair_keys), counts - 1)
    return unique_keys, totals


def _candidate_mask(
    items: pa.StructArray,
    pair_keys: np.ndarray,
    counts: np.ndarray,
    selection: PairSelection,
) -> np.ndarray:
    """Flag the pairs that may reach the cosine threshold, based on their signature ``counts``."""
    a, b = pair_keys >> 32, pair_keys & 0xFFFFFFFF
    support, mask = (items.field(name).to_numpy() for name in ("support", "mask"))
    min_shared = _min_shared_for_cosine(support[a], support[b], selection.min_cosine)
    sample_rate = np.minimum(
        selection.signature_size / np.maximum(support[a], support[b]), 1
    )
    expected = (
        np.maximum(min_shared - np.bitwise_count(mask[a] & mask[b]), 0) * sample_rate
    )
    # Sampling can easily miss one group, however small the standard error, so allow for one more.
    margin = MARGIN_STD_ERRORS * np.sqrt(expected * (1 - sample_rate)) + (
        sample_rate < 1
    )
    return (min_shared <= np.minimum(support[a], support[b])) & (
        counts >= expected - margin
    )


def _min_shared_for_cosine(
    support_a: np.ndarray, support_b: np.ndarray, cosine: float
) -> np.ndarray:
    """Return the shared group count needed to reach ``cosine``, minus a rounding tolerance."""
    return cosine * np.sqrt(support_a) * np.sqrt(support_b) * (1 - 1e-9)


def _apply_selection(
    items: pa.StructArray,
    pair_keys: np.ndarray,
    counts: np.ndarray,
    selection: PairSelection,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the selected pairs, and every pair's count including heavy groups."""
    a, b = pair_keys >> 32, pair_keys & 0xFFFFFFFF
    support, mask = (items.field(name).to_numpy() for name in ("support", "mask"))
    shared = counts + np.bitwise_count(mask[a] & mask[b])
    is_selected = shared >= selection.min_shared
    if selection.min_cosine:
        is_selected &= shared >= _min_shared_for_cosine(
            support[a], support[b], selection.min_cosine
        )
    if k := selection.nearest:
        is_selected &= _top_k_mask(a, shared**2 / support[b], k) | _top_k_mask(
            b, shared**2 / support[a], k
        )
    return is_selected, shared


def _selected(
    items: pa.StructArray,
    pair_keys: np.ndarray,
    counts: np.ndarray,
    selection: PairSelection,
) -> pa.Table:
    is_selected, shared = _apply_selection(items, pair_keys, counts, selection)
    a = pair_keys[is_selected] >> 32
    b = pair_keys[is_selected] & 0xFFFFFFFF
    ids = items.field("item")
    support = items.field("support").to_numpy()
    return pa.table(
        [ids.take(a), ids.take(b), support[a], support[b], shared[is_selected]],
        ["item_a", "item_b", "support_a", "support_b", "shared"],
    )


def _top_k_mask(item_indices: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Flag each item's ``k`` highest positive scores, including ties and near ties."""
    sort_keys = item_indices << 32 | score.astype(np.float32).view(np.uint32)
    sizes = np.bincount(item_indices)
    kth_positions = np.cumsum(sizes) - np.minimum(sizes, k)
    return sort_keys >= np.sort(sort_keys)[kth_positions[item_indices]]
