"""End-to-end pipeline tests on a synthetic corpus with fake credentials."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    generate_text,
    token_ids,
    split_words,
    write_corpus,
)
from tests.support import rows
from tillwise.llm.corpus import read_documents
from tillwise.sources.scratch import materialize, allocate_scratch_dir
from tillwise.sources.warehouse import Warehouse

CLEAN_ROWS = [
    (100 + n, generate_text(300, 100 + n), "en", f"src{n % 4}") for n in range(80)
]
DIRTY_ROWS = [
    (200, generate_text(200, 200).replace(" ", "### "), "en", "src0"),
    (201, "spam " * 99, "en", "src0"),
    (202, CLEAN_ROWS[0][1], "en", "src1"),
    (203, CLEAN_ROWS[1][1] + " the", "en", "src2"),
    (204, f"{generate_text(90, 204)} password: 'not-a-real-one' end", "en", "src3"),
]


def make_drop_stage(doc_id: int):
    """Return a stage that drops ``doc_id`` and materializes its output in scratch storage."""
    return lambda spark, docs, data_dir: materialize(docs.where(docs.doc_id != doc_id))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    edge_cases = [row for row in EDGE_CASE_ROWS if len(row[1] or "") < 100_000]
    data_dir = write_corpus(
        tmp_path, [*CLEAN_ROWS, *DIRTY_ROWS, *edge_cases], trusted=range(100, 140)
    )
    docs = original = read_documents(spark, data_dir)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == original.dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, deduped, redacted, mixed, pieces = results

    expected_ids = {*range(100, 180), 204, 5, 6, None, -(2**63)}
    assert {row.doc_id for row in filtered} == expected_ids | {202, 203}
    assert {row.doc_id for row in deduped} == expected_ids and len(deduped) == len(
        expected_ids
    )
    (changed,) = set(redacted) - set(deduped)
    assert changed.text.endswith(" [REDACTED]' end") and changed.n_chars == len(
        changed.text
    )
    assert len(redacted) == len(deduped) and set(mixed) <= set(redacted)

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in output)
        for output in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)
    packed_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert sorted(packed_ids) == sorted(
        token for row in mixed for token in token_ids(row.text, 1)
    )


def test_run_keeps_only_final_output_in_scratch_storage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(f"no_{n}", make_drop_stage(n)) for n in (100, 101)]
    )
    data_dir = write_corpus(tmp_path, CLEAN_ROWS[:3])
    scratch_dir = Path(allocate_scratch_dir(spark, "probe").path)
    dirs_before = set(scratch_dir.parent.iterdir())
    assert rows(corpus_pipeline.run(spark, data_dir), "doc_id") == [(102,)]
    assert len(set(scratch_dir.parent.iterdir()) - dirs_before) == 1
    assert read_documents(spark, data_dir).count() == 3


def test_failed_run_resumes_from_last_published_stage(spark, tmp_path, monkeypatch):
    def failing_stage(*_):
        raise RuntimeError("stopped")

    data_dir = write_corpus(tmp_path, CLEAN_ROWS[:3])
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(100)), ("last", failing_stage)],
    )
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.publish(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("last", make_drop_stage(101))],
    )
    corpus_pipeline.publish(spark, data_dir, output_dir, start_at="last")
    assert rows(Warehouse(spark, output_dir).read("last"), "doc_id") == [(102,)]
    with pytest.raises(ValueError, match="first, last"):
        corpus_pipeline.publish(spark, data_dir, output_dir, start_at="other")


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
