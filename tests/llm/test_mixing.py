import random
from collections import Counter

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words, write_corpus
from tests.support import assert_same_rows, rows
from tillwise.llm import jobs
from tillwise.llm.mixing import MixConfig, mix_sources, sample_mix


def reference_targets(sizes: Counter) -> dict:
    """Allocate 1.5x the total word count by weight, redistributing any excess over a 2x source cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = 1.5 * sizes.total() - sum(capped.values())
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        over_cap = {
            name: 2.0 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(8)
    sources = (
        ["hot"] * 12
        + [None] * 6
        + ["Z", "src10", "src10", "src2", "ｚ", "📦", "📦", "📦"]
    )
    records = [
        (100 + n, "w " * rng.randint(0, 90), "en", rng.choice(sources))
        for n in range(900)
    ]
    return [*records, (99, None, "en", "void")]


@pytest.mark.parametrize(
    "corpus", [make_skewed_rows(), EDGE_CASE_ROWS], ids=["skewed", "odd"]
)
def test_source_sizes_are_within_half_a_document_of_target(
    spark, as_if_large, tmp_path, corpus
):
    result = jobs.source_mix(spark, write_corpus(tmp_path, corpus)).collect()
    sizes = Counter()
    for _, text, _, source in corpus:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = [
        (i, len(split_words(text)), sizes[s], targets[s]) for i, text, _, s in corpus
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in result)
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.copies - target // max(sizes[source], 1) in (0, 1)
            for row in source_rows
        )


def test_sampling_probability_is_proportional_to_preference(spark):
    corpus = [(n, "w " * (1, 2, 4)[n % 3], "en", "a") for n in range(6000)]
    corpus.append((-1, "w " * 9, "en", "a"))
    config = MixConfig({"a": 1}, volume=0.45, preference=lambda size: size)
    sampling_rates = rows(
        sample_mix(documents(spark, corpus), config).groupBy("size").avg("copies")
    )
    assert [rate for _, rate in sampling_rates] == pytest.approx(
        [0.15, 0.3, 0.6, 1], abs=0.03
    )


def test_mixed_rows_match_reported_copy_counts_regardless_of_partitioning(spark):
    corpus = [
        *make_skewed_rows()[:200],
        (None, "no id", None, None),
        *[(7, "twice", None, None)] * 2,
    ]
    docs = documents(spark, corpus)
    config = MixConfig({"hot": 1, None: 2, "absent": 9}, volume=0.6)
    copies = dict(rows(sample_mix(docs.repartition(5), config), "doc_id", "copies"))
    assert set(copies.values()) == {0, 1, 2}
    assert {row[3] for row in corpus if copies[row[0]]} == {"hot", None}
    expected = documents(spark, [row for row in corpus for _ in range(copies[row[0]])])
    assert rows(mix_sources(docs, config)) == rows(expected)


def test_empty_corpus_returns_empty_mix(spark, empty_corpus):
    assert jobs.source_mix(spark, empty_corpus).collect() == []
