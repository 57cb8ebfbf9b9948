"""The license notices in this file are synthetic test data and do not grant any license."""

import random
import re
from re import _constants as syntax
from re import _parser as parser

from tests.llm.samples import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_same_rows, rows
from tillwise.llm import jobs
from tillwise.llm.licenses import (
    Detection,
    load_default_rules,
    resolve_overlaps,
    scan_licenses,
)

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_base_matches(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    bounds = min(matches, default=None), max(matches, default=None)
    return len(words), len(matches), *bounds, ",".join(sorted(set(matches.values())))


def generate_matching_text(nodes, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""

    def render_node(opcode, value) -> str:
        if opcode is syntax.LITERAL:
            return chr(value)
        if opcode is syntax.RANGE:
            return chr(rng.randint(*value))
        if opcode is syntax.IN:
            return render_node(*rng.choice(value))
        if opcode is syntax.BRANCH:
            return generate_matching_text(rng.choice(value[1]), rng)
        if opcode is syntax.MAX_REPEAT:
            return generate_matching_text(
                list(value[2]) * rng.randint(value[0], min(value[1], 3)), rng
            )
        return "x" if opcode is syntax.NOT_LITERAL else ""

    return "".join(render_node(*node) for node in nodes)


def test_base_phrase_positions_match_brute_force(spark, tmp_path):
    rng = random.Random(7)
    fragments = ["MIT ", "mit_", "Apache-", "lesser ", "general\npublic "]
    fragments += ["LICENSE.", "license ", "é", "2 "]
    corpus = [
        *EDGE_CASE_ROWS,
        *((100 + n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
    ]
    result = jobs.license_labels(spark, write_corpus(tmp_path, corpus)).collect()
    assert_same_rows(
        [row[:6] for row in result],
        [(row[0], *reference_base_matches(row[1])) for row in corpus],
    )
    for row in result:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 < row.score <= 1 if row.labels else row.score == 0


def test_keyword_prefilter_has_no_false_negatives(spark):
    rules = load_default_rules()
    rng = random.Random(0)
    cases = sorted(
        {
            (r.label, generate_matching_text(parser.parse(r.pattern), rng))
            for r in rules * 20
        }
    )
    docs = documents(spark, enumerate(text for _, text in cases))
    result = rows(scan_licenses(docs), "doc_id", "labels")
    assert len(rules) > 200
    assert [
        (cases[i], labels) for i, labels in result if cases[i][0] not in labels
    ] == []


def test_prefers_most_specific_rule_and_keeps_base_labels(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
        "the GNU Lesser General Public License, version 2.1": ["gpl", "lgpl-2.1"],
        "GNU Affero General Public License v3.0": ["agpl-3.0", "gpl"],
        "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
            "cc-by-nc-sa",
            "proprietary",
        ],
        "// SPDX-License-Identifier: MIT-0": ["mit-0"],
        "TOUS DROITS RÉSERVÉS": ["proprietary"],
        "Submit license forms mit der Post.": [],
    }
    result = rows(scan_licenses(documents(spark, enumerate(cases))), "doc_id", "labels")
    assert [labels for _, labels in result] == list(cases.values())


def test_resolves_overlaps_by_priority_containment_and_order():
    detections = [
        Detection(0, 9, "longer but weaker", 10, False),
        Detection(3, 5, "inside", 50, False),
        Detection(2, 6, "first", 50, False),
        Detection(2, 6, "same but later", 50, False),
        Detection(5, 8, "only overlapping", 50, False),
        Detection(3, 4, "base", 1, True),
    ]
    assert [detection.label for detection in resolve_overlaps(detections)] == [
        "first",
        "base",
        "only overlapping",
    ]


def test_empty_corpus_returns_no_labels(spark, empty_corpus):
    assert jobs.license_labels(spark, empty_corpus).collect() == []
