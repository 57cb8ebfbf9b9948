import math
import random
import re
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, rows, supplied
from tillwise.llm import jobs
from tillwise.llm.quality import (
    fit_likelihood_ratios,
    evaluate_quality,
    filter_by_quality,
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_rules_match_brute_force_and_are_the_only_filter_without_trusted_docs(
    spark, tmp_path
):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b\n", "a b ", "ab ", "#é|\n", "\n", " \r\n"]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(120)]
    unique_words = [f"w{n}" for n in range(41)]
    texts += [" ".join([*"abcde", *unique_words[:size], *"abcde"]) for size in (39, 40)]
    texts += [" ".join(unique_words[:size]) for size in (9, 10)] + [
        "x " * 5,
        "x " * 6,
        "x " * 30_000,
    ]
    corpus = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    expected = [(row[0], *reference_metrics(row[1])) for row in corpus]
    result = jobs.quality_verdicts(
        spark, write_corpus(tmp_path, corpus, trusted=[None, 99])
    )
    assert_same_rows(rows(result), [(*row, not row[-1], 0.0) for row in expected])


def test_score_is_mean_smoothed_log_likelihood_ratio(spark):
    docs = documents(spark, [(1, "a b"), (2, "a!")])
    trusted_ids = spark.createDataFrame([(1,), (1,)], "doc_id long")
    scores = rows(
        evaluate_quality(docs, fit_likelihood_ratios(docs, trusted_ids, smoothing=1)),
        "score",
    )
    # Half of all n-grams come from the trusted text. Both texts contain "a" plus three unique n-grams.
    expected = [3 / 4 * math.log(1 / 1.5), 3 / 4 * math.log(2 / 1.5)]
    assert [score for (score,) in scores] == pytest.approx(expected, abs=1e-3)


def test_filter_drops_markup_and_preserves_columns_without_python_udfs_or_shuffles(
    spark,
):
    clean_rows = [(n, generate_text(200, n)) for n in range(30)]
    markup_rows = [
        (n, generate_text(200, n).replace(" ", " | ")) for n in range(30, 34)
    ]
    docs = documents(
        spark,
        [
            *clean_rows,
            clean_rows[20],
            (None, generate_text(99)),
            *markup_rows,
            (50, None),
        ],
    )
    ratios = fit_likelihood_ratios(docs, spark.range(15).toDF("doc_id"), max_trusted=10)
    filtered_df = filter_by_quality(docs, ratios)
    assert rows(filtered_df) == rows(
        documents(spark, [*clean_rows, clean_rows[20], (None, generate_text(99))])
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_held_out_predictions_agree_with_labels(spark):
    docs = spark.read.parquet(f"{supplied('sf0.01')}/documents.parquet")
    labels = spark.read.parquet(f"{supplied('sf0.01')}/labels.parquet")
    ratios = fit_likelihood_ratios(docs, labels.where("quality = 1 AND doc_id % 2 = 0"))
    held_out = evaluate_quality(docs, ratios).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    outcomes = Counter(rows(held_out, "base_failed", "quality", "kept"))
    assert outcomes[False, 1, False] == 0 < outcomes[False, 1, True]
    assert outcomes[False, 0, False] > 5 * outcomes[False, 0, True]


def test_empty_corpus_returns_no_quality_results(spark, empty_corpus):
    assert jobs.quality_verdicts(spark, empty_corpus).collect() == []
