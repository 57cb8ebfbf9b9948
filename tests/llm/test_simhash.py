import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows
from tillwise.llm import jobs
from tillwise.llm.bit_planes import find_close_pairs
from tillwise.llm.simhash import (
    choose_key_blocks,
    drop_near_duplicates,
    find_near_duplicate_edges,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_edges(values, radius: int = 4) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count: int, seed: int) -> np.ndarray:
    """Generate distinct fingerprints by flipping a few bits of previously generated ones."""
    rng = random.Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return np.array(list(dict.fromkeys(values)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 32, 63])
def test_bit_sliced_counters_match_popcount(radius):
    values = np.append(make_clustered_fingerprints(330, radius), np.zeros(2, np.uint64))
    ends = np.repeat([1, 64, 70, len(values)], [1, 63, 6, len(values) - 70])
    actual = [
        pair for a, b in find_close_pairs(values, ends, radius) for pair in zip(a, b)
    ]
    pairs = ((i, j) for i, end in enumerate(ends) for j in range(i + 1, end))
    expected = [
        (i, j) for i, j in pairs if (values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("key_blocks", "slice_size"), [(1, 16), (2, 40), (3, 4096), (4, 64)]
)
def test_tiled_search_matches_brute_force_components(
    spark, as_if_large, key_blocks, slice_size
):
    values = make_clustered_fingerprints(600, 1).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in values], "value long")
    edges = rows(find_near_duplicate_edges(df, 4, key_blocks, slice_size))
    assert reference_components(values, edges) == reference_components(
        values, brute_force_edges(values)
    )


def test_key_blocks_scale_with_row_count_to_bound_bucket_size():
    key_blocks = {
        count: choose_key_blocks(count)
        for count in (0, 10**6, 10**9, 3 * 10**10, 10**12)
    }
    assert list(key_blocks.values()) == [2, 2, 2, 3, 4]
    assert all(
        count / 2 ** (64 * blocks / (4 + blocks)) < 500
        for count, blocks in key_blocks.items()
    )
    with pytest.raises(ValueError, match="radius"):
        choose_key_blocks(10, radius=63)


def test_dense_component_yields_far_fewer_edges_than_pairs(spark):
    values = [1 << a | 1 << b for a, b in combinations(range(63), 2)]
    edges = rows(
        find_near_duplicate_edges(
            spark.createDataFrame([(value,) for value in values], "value long")
        )
    )
    assert len(set(reference_components(values, edges).values())) == 1
    assert len(edges) < 15 * len(values)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, tmp_path):
    original = generate_text(600, 1)
    variants = [original, original.upper(), "a b c", "A\tB\nc", "a b c d e"]
    variants += [f"{original} {generate_text(8 * n, 2)}" for n in range(1, 20)]
    corpus = [*EDGE_CASE_ROWS, *enumerate(variants, 100)]
    fingerprints = [(row[0], reference_simhash(row[1])) for row in corpus]
    values = {value for _, value in fingerprints}
    components = reference_components(values, brute_force_edges(values))

    def min_doc_id(value: int) -> int | None:
        return min(
            {i for i, other in fingerprints if other in components[value]} - {None},
            default=None,
        )

    assert max(map(len, components.values())) > 3
    expected = [
        (doc_id, f"{value:016x}", min_doc_id(value)) for doc_id, value in fingerprints
    ]
    assert_same_rows(
        rows(jobs.simhash_groups(spark, write_corpus(tmp_path, corpus))), expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    a, b, c = (generate_text(50, seed) for seed in range(3))
    corpus = [(2, a), (2, a), (3, a), (None, a), (2, b), (None, c), (8, ""), (7, None)]
    docs = documents(spark, corpus)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df) == rows(
        documents(spark, [(2, a), (2, b), (None, c), (7, None)])
    )


def test_deduplicates_rows_across_partitions(spark, as_if_large):
    unique_rows = [(n, generate_text(50, n)) for n in range(1, 30)]
    docs = documents(
        spark, [*unique_rows, *[(0, generate_text(50))] * 400, (99, generate_text(50))]
    ).repartition(4)
    assert rows(drop_near_duplicates(docs), "doc_id") == [(n,) for n in range(30)]


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert jobs.simhash_groups(spark, empty_corpus).collect() == []
