"""Quality filtering with heuristic rules and a trusted-versus-raw likelihood ratio.

Trusted text and the raw corpus are each modelled as a multinomial over hashed unigrams and bigrams
(Xie et al., "Data selection for language models via importance resampling", 2023). Fitting takes
one pass and shuffles only counts; scoring needs no shuffle. Only built-in functions are used.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    col,
    concat_ws,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tillwise.llm.arrays import array_lead, let
from tillwise.llm.corpus import WORD_PATTERN, coalesce_empty, words

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Captures each sliding window of words. Requires exactly one space before every word.
_WINDOW_PATTERN = rf" (?=((?:[^ ]++ ){{{REPEAT_WINDOW - 1}}}[^ ]++))"

# Log ratios are stored as integer millinats so that sums are exact and order-independent.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet. All limits are inclusive."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log ratio of trusted to raw probability for each hash bucket."""

    millinats: tuple[int, ...]

    def score(self, text: Column | str) -> Column:
        """Return the mean log-likelihood ratio of a text's n-grams in nats, or 0 if it has none."""
        lookup = from_json(
            lit(json.dumps(self.millinats, separators=",:")), "array<bigint>"
        )

        def token_log_ratio(token: Column, next_token: Column) -> Column:
            unigram, bigram = _ngram_buckets(token, next_token, len(self.millinats))
            return lookup[unigram] + lookup[bigram]

        def mean_log_ratio(tokens: Column) -> Column:
            log_ratios = zip_with(tokens, _next_tokens(tokens), token_log_ratio)
            total = aggregate(log_ratios, lit(0).cast("long"), lambda acc, x: acc + x)
            return total / greatest(size(tokens), lit(1)) / (2 * _UNITS_PER_NAT)

        return let(_tokenize(text), mean_log_ratio)


def fit_likelihood_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_trusted: int = 100_000,
    bucket_bits: int = 15,
    smoothing: float = 8.0,
) -> LikelihoodRatios:
    """Fit n-gram log-likelihood ratios of the documents in ``trusted_ids`` against all documents.

    Raw counts use every row. Trusted counts use at most ``max_trusted`` ids, chosen by lowest hash,
    which bounds the broadcast size. Null, duplicate and unmatched ids add no counts. Both
    multinomials get the same additive smoothing, equivalent to ``smoothing`` trusted n-grams per
    bucket. With no trusted text, every log ratio is 0 and only the base rules reject documents.
    """
    ids = trusted_ids.select("doc_id").dropna().distinct()
    sample = (
        ids.orderBy(xxhash64("doc_id")).limit(max_trusted).withColumn("trusted", lit(1))
    )
    tokens = col("token")
    num_buckets = 2**bucket_bits
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id", "left")
        .select("trusted", _tokenize("text").alias("token"))
        .select(
            "trusted",
            inline(arrays_zip(tokens, _next_tokens(tokens).alias("successor"))),
        )
        .select(
            "trusted",
            explode(array(*_ngram_buckets("token", "successor", num_buckets))).alias(
                "no"
            ),
        )
        .groupBy("no")
        .agg(F.count("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.trusted for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        ratio = (trusted_count + smoothing) / (raw_count * trusted_fraction + smoothing)
        log_ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return LikelihoodRatios(tuple(log_ratios))


def evaluate_quality(
    docs: DataFrame, ratios: LikelihoodRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and pass/fail flags for each row.

    ``n_words``, ``word_chars`` and ``n_symbols`` are counts over the whole text. ``n_dup_lines``
    counts lines that contain a word and duplicate an earlier line. ``n_repeat_words`` counts words
    inside five-word windows that occur more than once. ``base_failed`` is true if the text has too
    few words (including null or empty text) or too many repeated words. ``kept`` is true if the
    base rules pass and ``score`` meets the threshold. Null and duplicate ids are preserved, extra
    columns are ignored, and empty input produces empty output.
    """
    return docs.select(
        "doc_id", inline(array(_evaluate_text(col("text"), ratios, rules)))
    )


def filter_by_quality(
    docs: DataFrame, ratios: LikelihoodRatios, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return docs.where(_evaluate_text(col("text"), ratios, rules)["kept"])


def _evaluate_text(
    text: Column, ratios: LikelihoodRatios, rules: QualityRules
) -> Column:
    def compute_metrics(word_array: Column) -> Column:
        counts = {
            "n_words": size(word_array),
            "word_chars": length(concat_ws("", word_array)),
            "n_symbols": regexp_count(coalesce_empty(text), lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(coalesce_empty(text)),
            "n_repeat_words": _count_repeated_words(word_array),
        }
        count_cols = (count.cast("long").alias(name) for name, count in counts.items())
        return struct(*count_cols, ratios.score(text).alias("score"))

    def apply_rules(metrics: Column) -> Column:
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        passed = ~base_failed & (metrics.score >= rules.min_score)
        return metrics.withField("base_failed", base_failed).withField("kept", passed)

    return let(let(words(text), compute_metrics), apply_rules)


def _tokenize(text: Column | str) -> Column:
    """Split text into words and punctuation runs, so markup is separated from adjacent words."""
    return words(regexp_replace(text, r"\p{Punct}+", " $0 "))


def _next_tokens(tokens: Column) -> Column:
    return array_lead(tokens, lit(""))


def _ngram_buckets(
    token: Column | str, next_token: Column | str, num_buckets: int
) -> list[Column]:
    return [
        value.bitwiseAND(num_buckets - 1)
        for value in (F.hash(token), F.hash(token, next_token))
    ]


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _count_duplicates,
    )


def _count_repeated_words(word_array: Column) -> Column:
    starts = sequence(lit(1), size(word_array) - REPEAT_WINDOW + 1)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, idx: Column) -> Column:
            prev_entry = get(sorted_entries, idx - 1)
            next_entry = get(sorted_entries, idx + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        gaps = zip_with(
            array_lead(positions, lit(None).cast("int")), positions, lambda b, a: b - a
        )
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def count_words_in_duplicates(windows: Column) -> Column:
        # Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
        entries = arrays_zip(windows, starts).cast(
            "array<struct<window: string, start: int>>"
        )
        positions = let(sort_array(entries), find_duplicate_starts)
        return when(
            _count_duplicates(windows) > 0, let(positions, count_covered_words)
        ).otherwise(0)

    windows = regexp_extract_all(
        concat_ws(" ", lit(""), word_array), lit(_WINDOW_PATTERN), 1
    )
    return when(
        size(word_array) > REPEAT_WINDOW, let(windows, count_words_in_duplicates)
    ).otherwise(0)
