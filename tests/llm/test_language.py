import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import rows, supplied
from tillwise.llm import jobs
from tillwise.llm.language import viterbi_decode, fit_language_model, identify_languages


@pytest.fixture(scope="module")
def identify(spark):
    training_rows = [
        (n, generate_text(3000 - n, n, lang), lang) for n, lang in enumerate(SYLLABLES)
    ]
    model = fit_language_model(
        documents(
            spark, [*training_rows, (8, "123", "xx"), (9, generate_text(50), None)]
        )
    )
    assert sorted(model.languages) == sorted(SYLLABLES)

    def predict(*texts: str | None) -> list:
        return sorted(
            identify_languages(documents(spark, enumerate(texts)), model).collect()
        )

    return predict


@pytest.mark.parametrize("penalty", [0, 0.7, 3])
def test_viterbi_matches_brute_force(penalty):
    sizes = np.array([3, 0, 7, 1, 0, 6, 7, 2])
    scores = np.random.default_rng(4).normal(size=(sizes.sum(), 3))
    expected = []
    for sequence in np.split(scores, np.cumsum(sizes)[:-1]):
        path_scores = {
            path: sum(map(np.take, sequence, path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(sequence))
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi_decode(scores, sizes, penalty).tolist() == expected


def test_spans_align_with_language_boundaries(identify):
    parts = [
        generate_text(20, 50, "de"),
        generate_text(60, 51, "en"),
        generate_text(20, 52, "uk"),
    ]
    text = " 📦 ".join(parts)
    (prediction,) = identify(text)
    assert [text[span.start : span.end] for span in prediction.spans] == parts
    assert [span.lang for span in prediction.spans] == ["de", "en", "uk"]
    assert prediction.lang_pred == "en" and 0.5 < prediction.score < 0.75


def test_single_foreign_word_switches_language_only_if_script_differs(identify):
    same_script, other_script = identify(
        *(f"{generate_text(9, 1)} {w} {generate_text(9, 2)}" for w in ("ü", "ща"))
    )
    assert [span.lang for span in same_script.spans] == ["en"]
    assert [span.lang for span in other_script.spans] == ["en", "ru", "en"]


def test_only_texts_without_letters_are_undetermined(identify):
    *no_letters, unknown_script = identify(None, "", "12 ½ _ 📦", "́", "漢字")
    assert [row[1:] for row in no_letters] == [("und", 0, [])] * 4
    assert unknown_script.lang_pred in SYLLABLES and unknown_script.score < 0.5


def test_labels_every_edge_case_row(spark, tmp_path):
    predictions = jobs.language_predictions(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    expected = [
        (
            i,
            i is not None and zlib.crc32(str(i).encode()) % 3 == 1,
            not (text or "").strip(),
        )
        for i, text, *_ in EDGE_CASE_ROWS
    ]
    actual = [(row.doc_id, row.held_out, row.lang_pred == "und") for row in predictions]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{supplied('sf0.01')}/documents.parquet")
    predictions = jobs.language_predictions(spark, supplied("sf0.01")).join(
        docs, "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.98
    )


def test_unlabeled_corpus_is_undetermined_and_too_many_languages_raises(spark):
    docs = documents(spark, [(1, "text")])
    assert rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "und", 0, [])
    ]
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(
            documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1
        )


def test_empty_corpus_returns_no_predictions(spark, empty_corpus):
    assert jobs.language_predictions(spark, empty_corpus).collect() == []
