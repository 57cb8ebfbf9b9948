import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows
from tillwise.llm.fingerprints import (
    compare_corpora,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    fingerprint_documents,
    paragraph_digests,
)


def reference_digest_difference(left: str | None, right: str | None) -> list[int]:
    left_digests, right_digests = (
        set(paragraph_digests((text or "").encode())) for text in (left, right)
    )
    return sorted(
        (digest + 2**63) % 2**64 - 2**63 for digest in left_digests - right_digests
    )


def reference_similarity(*texts: str | None) -> float:
    a, b = (Counter(text.split("\n") if text else []) for text in texts)
    return (a & b).total() / (a | b).total() if a or b else 1


def make_versions_df(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    return spark.createDataFrame(indexed_pairs, "n int, a string, b string")


def test_peeling_recovers_changed_paragraphs_for_any_diff_size(spark):
    rng = random.Random(9)
    lines = generate_text(900, line_words=3).split("\n")
    pairs = [
        ["\n".join(rng.choices(lines[:n], k=n)) for _ in "ab"] for n in range(0, 300, 3)
    ]
    long_text = generate_text(60_000)
    pairs += [(None, ""), (None, "a"), ("a\na\na", "a"), ("a\rb\nc", "a\rd\nc")]
    pairs += [(long_text, f"{long_text}\nmore"), (long_text, long_text.upper())]
    result = rows(
        make_versions_df(spark, pairs).select("n", compare_versions("a", "b"))
    )
    for (old, new), (_, changes) in zip(pairs, result, strict=True):
        assert (changes.removed, changes.added) == (
            reference_digest_difference(old, new),
            reference_digest_difference(new, old),
        )
        assert changes.likeness == pytest.approx(reference_similarity(old, new))
    # The cell count scales with the size of the diff, not the length of the texts.
    assert result[-2][1].cells == 12 and result[-1][1].cells > 10_000


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    text = generate_text(600)
    pairs = [
        (text, text),
        (f"old\n{text}", f"{text}\nnew"),
        (text, generate_text(600, 1)),
    ]
    fingerprints_df = make_versions_df(spark, pairs).select(
        "n",
        *(fingerprint(column).alias(column) for column in "ab"),
        fingerprint("b", 8).alias("wide"),
    )
    right_cols = "b", "wide", lit(None).cast("string")
    unchanged, edited, rewritten = rows(
        fingerprints_df.select("n", *(compare_fingerprints("a", b) for b in right_cols))
    )
    assert unchanged[1:] == (([], [], 1, 12), None, None)
    assert edited[1] == (
        reference_digest_difference("old", ""),
        reference_digest_difference("new", ""),
        50 / 52,
        12,
    )
    assert rewritten[1] is None


def test_fingerprints_are_fixed_size_and_deterministic(spark):
    texts = [row[1] for row in EDGE_CASE_ROWS]
    fingerprints = [
        value
        for _, value in rows(fingerprint_documents(documents(spark, enumerate(texts))))
    ]
    non_null_texts = [text or "" for text in texts]
    assert (
        len(set(zip(non_null_texts, fingerprints)))
        == len(set(non_null_texts))
        == len(set(fingerprints))
    )
    assert set(map(len, fingerprints)) == {256}
    with_edge_case_ids = rows(
        fingerprint_documents(documents(spark, EDGE_CASE_ROWS)), "fingerprint"
    )
    assert [value for (value,) in with_edge_case_ids] == sorted(fingerprints)


def test_compare_corpora_joins_on_id_and_retries_large_diffs(spark, as_if_large):
    text = generate_text(1200)
    old = {1: text, 2: text, 3: text, 4: "gone", 6: None, None: "a\nb"}
    new = {
        1: text,
        2: f"{text}\nmore",
        3: generate_text(600, 1),
        5: "come",
        6: "",
        None: "b\nc",
    }
    old_with_duplicates = documents(spark, [*old.items(), *[(2, text)] * 300])
    result = compare_corpora(
        old_with_duplicates, documents(spark, new.items())
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(old.keys() | new.keys())
    for row in result:
        before = old.get(row.doc_id)
        after = new.get(row.doc_id)
        assert (row.removed, row.added) == (
            reference_digest_difference(before, after),
            reference_digest_difference(after, before),
        )
        assert row.likeness == pytest.approx(reference_similarity(before, after))
        assert (row.cells > 12) == (row.doc_id == 3)


def test_compare_corpora_ignores_order_of_edge_case_rows(spark):
    result = compare_corpora(
        documents(spark, EDGE_CASE_ROWS), documents(spark, EDGE_CASE_ROWS[::-1])
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        {row[0] for row in EDGE_CASE_ROWS}
    )
    assert all(row[1:] == ([], [], 1, 12) for row in result)


def test_empty_corpus_returns_no_fingerprints(spark):
    empty_df = documents(spark, [])
    assert fingerprint_documents(empty_df).collect() == []
    assert compare_corpora(empty_df, empty_df).collect() == []
