"""Language identification with span labeling for mixed-language text.

Each word's script restricts its candidate languages. Naive Bayes over hashed character n-grams
scores the word for each candidate, and Viterbi decoding finds the best label sequence with a
penalty for every language switch.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.llm.chunks import CHUNK_BYTES, split_batches, offsets, make_text_udf, utf8

UNDETERMINED = "und"

# The main Unicode ranges of each script. A mixed-script word is assigned the script listed last.
SCRIPTS = {
    "Other": [(0x0000, 0x3FFFF)],
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
}

# Unicode has no letters at or above this code point.
_LETTER_LIMIT = 0x34000
_EXCLUDED_SCORE = -1e6
_SCORES_PER_CHUNK = 2**23
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageModel:
    """Feature and script score matrices with one row per language, most frequent language first."""

    languages: list[str]
    feature_scores: np.ndarray
    script_scores: np.ndarray


class _WordFeatures(NamedTuple):
    """The words (runs of letters and marks) in a batch of texts, with their hashed features."""

    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    whole: np.ndarray
    bigrams: np.ndarray
    trigrams: np.ndarray


def fit_language_model(
    docs: DataFrame,
    num_buckets: int = 2**17,
    smoothing: float = 0.05,
    min_script_share: float = 0.01,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model from the character n-gram and script counts of rows with a non-null ``lang``.

    Each language's distribution is interpolated with the mean over all languages, with weight
    ``smoothing``. A language is a candidate for any script used by at least ``min_script_share`` of
    its words. Languages whose texts contain no letters are skipped. To bound the model size, raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    labeled_df = docs.where(col("lang").isNotNull()).select(
        "lang", utf8("text").alias("text")
    )
    if labeled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"there are more than max_languages={max_languages} values of lang"
        )
    char_tables_bc = docs.sparkSession.sparkContext.broadcast(_build_char_tables())
    num_features = num_buckets + len(SCRIPTS) + 1

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(num_features, np.int64))
        for batch in split_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                words = _extract_word_features(
                    texts, *char_tables_bc.value, num_buckets
                )
                for feature_ids in (
                    words.whole,
                    words.bigrams,
                    words.trigrams,
                    num_buckets + words.script,
                ):
                    totals[lang] += np.bincount(feature_ids, minlength=num_features)
        for lang, counts in totals.items():
            nonzero_ids = np.flatnonzero(counts)
            columns = (
                pa.repeat(lang, len(nonzero_ids)),
                nonzero_ids,
                counts[nonzero_ids],
            )
            yield pa.record_batch(list(columns), ["lang", "no", "n"])

    partial_counts_df = labeled_df.mapInArrow(
        count_features, "lang string, no long, n long"
    )
    count_table = (
        partial_counts_df.groupBy("lang", "no").agg(F.sum("n").alias("n")).toArrow()
    )
    language_totals = count_table.group_by("lang").aggregate([("n", "sum")])
    languages = language_totals.sort_by(
        [("n_sum", "descending"), ("lang", "ascending")]
    )["lang"]
    counts = np.zeros((len(languages), num_features))
    counts[
        pc.index_in(count_table["lang"], languages).to_numpy(),
        count_table["no"].to_numpy(),
    ] = count_table["n"]

    feature_probs, script_probs = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [num_buckets])
    )
    pooled_probs = (feature_probs.sum(axis=0) + 1 / num_buckets) / (len(languages) + 1)
    is_candidate = script_probs >= min_script_share
    return LanguageModel(
        languages.to_pylist(),
        np.log((1 - smoothing) * feature_probs / pooled_probs + smoothing).astype(
            np.float32
        ),
        np.where(is_candidate | ~is_candidate.any(axis=0), 0, _EXCLUDED_SCORE).astype(
            np.float32
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 40.0
) -> DataFrame:
    """Predict languages from text alone; return ``doc_id``, ``lang_pred``, ``score`` and ``spans``.

    ``spans`` lists ``(start, end, lang)`` in code points. ``lang_pred`` is the language whose spans
    cover the most letters, with ties broken by training frequency. ``score`` is its fraction of the
    letters times its probability on those letters. Null texts and texts without letters get ``und``
    with score 0 and no spans, as do all texts if the model has no languages. For a script that no
    language uses, every language is a candidate. Texts are not truncated, null and duplicate ids
    are preserved, extra columns are ignored, and empty input returns no rows.
    """
    languages = model.languages
    tables = (*_build_char_tables(), model.feature_scores, model.script_scores)
    tables_bc = docs.sparkSession.sparkContext.broadcast(tables)

    def predict_batch(texts: pa.Array) -> pa.Array:
        *char_tables, feature_scores, script_scores = tables_bc.value
        words = _extract_word_features(texts, *char_tables, feature_scores.shape[1])
        if not languages or not len(words.doc):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
        scores = _score_words(words, feature_scores) + script_scores.T[words.script]
        path = viterbi_decode(scores, np.bincount(words.doc), switch_penalty)
        dominant, score = _find_dominant_languages(words, scores, path, len(texts))
        labels = pa.array([*languages, UNDETERMINED])
        columns = (
            labels.take(dominant),
            pa.array(score),
            _build_spans(words, path, labels, len(texts)),
        )
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

    chunk_bytes = min(CHUNK_BYTES, _SCORES_PER_CHUNK // max(len(languages), 1))
    prediction = make_text_udf(predict_batch, _PREDICTION_TYPE, chunk_bytes)(
        "text"
    ).alias("label")
    return docs.select("doc_id", prediction).select("doc_id", "label.*")


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best-path label for each row of ``scores``, split into sequences of ``lengths``.

    All sequences advance in lockstep, one word at a time, so every step is vectorized.
    """
    starts = offsets(lengths)[np.argsort(-lengths)]
    num_active = (len(lengths) - np.cumsum(np.bincount(lengths))).tolist()
    steps = range(1, lengths.max(initial=0))
    best_scores = scores.astype(np.float64)
    for step in steps:
        rows = starts[: num_active[step]] + step
        prev_scores = best_scores[rows - 1]
        best_scores[rows] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    path = best_scores.argmax(axis=1)
    keep_label = best_scores >= best_scores.max(axis=1, keepdims=True) - penalty
    for step in reversed(steps):
        rows = starts[: num_active[step]] + (step - 1)
        next_label = path[rows + 1]
        path[rows] = np.where(keep_label[rows, next_label], next_label, path[rows])
    return path


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookups: lowercased letters and marks, and 1-based letter scripts, else 0."""
    characters = list(map(chr, range(_LETTER_LIMIT)))
    category = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    lowercase = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    scripts = np.zeros(_LETTER_LIMIT, np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    return lowercase * np.isin(category, ["L", "M"]), scripts * (category == "L")


def _extract_word_features(
    texts: pa.Array, lowercase: np.ndarray, scripts: np.ndarray, num_buckets: int
) -> _WordFeatures:
    strings = [text.decode(errors="replace") for text in texts.to_pylist()]
    text_starts = offsets([len(string) + 1 for string in strings]) + 1
    code_points = np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
    letters = lowercase.take(code_points, mode="clip")
    start, end = (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
    script = np.maximum.reduceat(scripts.take(code_points, mode="clip"), start)
    has_letter = script > 0
    char_indices = np.flatnonzero(letters)[np.repeat(has_letter, end - start)]
    start, length, script = (
        start[has_letter],
        (end - start)[has_letter],
        script[has_letter],
    )

    bigrams = _mix_hash(_mix_hash(letters[char_indices - 1]) + letters[char_indices])
    trigrams = _mix_hash(bigrams + letters[char_indices + 1])
    word_hashes = _mix_hash(
        np.add.reduceat(trigrams, offsets(length)[:-1], dtype=np.uint32)
    )
    features = (
        hashes % np.uint32(num_buckets) for hashes in (word_hashes, bigrams, trigrams)
    )
    doc = text_starts.searchsorted(start, "right") - 1
    return _WordFeatures(
        doc, start - text_starts[doc], length, script.astype(np.int64), *features
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values + np.uint32(1)) * np.uint32(0x9E3779B1)
    return values ^ values >> np.uint32(15)


def _score_words(words: _WordFeatures, feature_scores: np.ndarray) -> np.ndarray:
    word_starts = offsets(words.length)[:-1]
    columns = [
        np.add.reduceat(row[words.bigrams] + row[words.trigrams], word_starts)
        + row[words.whole]
        for row in feature_scores
    ]
    return np.stack(columns, axis=1)


def _find_dominant_languages(
    words: _WordFeatures, scores: np.ndarray, path: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index and score; texts without words get index ``num_langs``."""
    num_langs = scores.shape[1]
    rows = np.arange(num_texts)
    letter_counts = np.bincount(
        words.doc * num_langs + path, words.length, num_texts * num_langs
    ).reshape(num_texts, -1)
    dominant = letter_counts.argmax(axis=1)
    total = letter_counts.sum(axis=1)
    is_dominant = path == dominant[words.doc]
    logits = np.stack(
        [
            np.bincount(words.doc, column * is_dominant, num_texts)
            for column in scores.T
        ],
        1,
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    coverage = letter_counts[rows, dominant] / np.maximum(total, 1)
    return np.where(total > 0, dominant, num_langs), coverage * odds[
        rows, dominant
    ] / odds.sum(axis=1)


def _build_spans(
    words: _WordFeatures, path: np.ndarray, labels: pa.Array, num_texts: int
) -> pa.ListArray:
    first = np.flatnonzero(np.diff(words.doc, prepend=-1) | np.diff(path, prepend=-1))
    last = np.append(first[1:], len(path)) - 1
    columns = (
        words.start[first],
        words.start[last] + words.length[last],
        labels.take(path[first]),
    )
    spans = pa.StructArray.from_arrays(columns, fields=list(_SPAN_TYPE))
    list_offsets = offsets(np.bincount(words.doc[first], minlength=num_texts))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), spans)
