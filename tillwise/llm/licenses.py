"""Detect license statements with ordered signature rules.

A keyword prefilter keeps hundreds of patterns cheap: each runs only if one of its keywords appears
as a word in the text. Overlapping detections are resolved by priority and containment.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull

from tillwise.llm.chunks import make_text_udf


class LicenseRule(NamedTuple):
    """A regex over lowercase, single-spaced words. A ``base`` rule is never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False


class Detection(NamedTuple):
    first_word: int
    end_word: int
    label: str
    priority: int
    base: bool


BASE_RULES = (
    LicenseRule("mit", ("license",), "mit license", 60, base=True),
    LicenseRule("apache", ("apache",), "apache license", 60, base=True),
    LicenseRule("gpl", ("general",), "general public license", 60, base=True),
)

_PATTERN_MACROS = {
    "LIC": "licen[sc]e",
    "VER": "(?:version |v |v)?",
    "CC": "(?:cc|creative commons)",
    "UNDER": "(?:licen[sc]ed|released|distributed|available) under(?: the terms of)?(?: the)?",
}

# Lowercases A-Z and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are word characters.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_DETECTION_FIELD_TYPES = pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.bool_()
_DETECTIONS_TYPE = pa.list_(pa.struct(zip(Detection._fields, _DETECTION_FIELD_TYPES)))
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "detections": _DETECTIONS_TYPE})


def load_default_rules() -> list[LicenseRule]:
    """Return the base rules followed by the signature rules in ``license_rules.txt``."""
    rules, priority = list(BASE_RULES), 0
    for line in (
        (files(__package__) / "license_rules.txt").read_text("utf-8").splitlines()
    ):
        if section := re.match(r"\[(\d+)]", line):
            priority = int(section[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = re.sub("[A-Z]+", lambda match: _PATTERN_MACROS[match[0]], pattern)
            rules.append(
                LicenseRule(label, tuple(keywords.split(",")), pattern, priority)
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, sorted ``labels`` and ``score`` for each row.

    Each detection has the fields of :class:`Detection`, with 0-based, end-exclusive word offsets.
    ``score`` is the highest detected priority divided by 100. Texts without detections, including
    null and empty ones, get empty lists and score 0. See :func:`resolve_overlaps` for tie-breaking.
    Texts are not truncated, null and duplicate ids are preserved, extra columns are ignored, and
    empty input returns no rows.
    """
    rules = load_default_rules() if rules is None else rules
    patterns = [re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules]
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword.encode()].append(rule_id)
    keywords = frozenset(keyword_index)

    def scan_text(text: bytes) -> tuple[int, list[Detection]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidate_ids = sorted(
            {
                rule_id
                for word in keywords.intersection(words)
                for rule_id in keyword_index[word]
            }
        )
        normalized_text = b" ".join([b"", *words, b""]) if candidate_ids else b""
        return len(words), resolve_overlaps(
            d
            for i in candidate_ids
            for d in _detect(normalized_text, rules[i], patterns[i])
        )

    scan_udf = make_text_udf(
        lambda texts: pa.array(map(scan_text, texts.to_pylist()), _RESULT_TYPE),
        _RESULT_TYPE,
    )
    return docs.select("doc_id", scan_udf("text").alias("found")).select(
        "doc_id",
        "found.*",
        sort_array(array_distinct("found.detections.label")).alias("labels"),
        (zeroifnull(array_max("found.detections.priority")) / 100).alias("score"),
    )


def resolve_overlaps(detections: Iterable[Detection]) -> list[Detection]:
    """Drop suppressed detections and return the rest in text order. Input must be in rule order.

    Detections are ranked by priority, then length, then rule order. A detection is suppressed if it
    overlaps an accepted one of higher priority or is contained in one of equal priority. Base
    detections are always accepted and never suppress others.
    """
    accepted, accepted_by_word = [], defaultdict(list)
    for detection in sorted(
        detections, key=lambda d: (-d.priority, d.first_word - d.end_word)
    ):
        positions = (
            () if detection.base else range(detection.first_word, detection.end_word)
        )
        if not any(
            _suppresses(other, detection)
            for pos in positions
            for other in accepted_by_word[pos]
        ):
            accepted.append(detection)
            for pos in positions:
                accepted_by_word[pos].append(detection)
    return sorted(accepted)


def _suppresses(accepted: Detection, candidate: Detection) -> bool:
    contains = (
        accepted.first_word <= candidate.first_word
        and candidate.end_word <= accepted.end_word
    )
    return contains or accepted.priority > candidate.priority


def _detect(
    normalized_text: bytes, rule: LicenseRule, pattern: re.Pattern
) -> Iterator[Detection]:
    word_index = prev_start = 0
    for match in pattern.finditer(normalized_text):
        word_index = word_index + normalized_text.count(b" ", prev_start, match.start())
        prev_start = match.start()
        yield Detection(
            word_index,
            word_index + match[0].count(b" "),
            rule.label,
            rule.priority,
            rule.base,
        )
