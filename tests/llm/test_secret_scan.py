"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import EDGE_CASE_ROWS, documents, write_corpus
from tests.support import assert_same_rows, rows
from tillwise.llm import jobs
from tillwise.llm.secret_rules import DEFAULT_RULES, FORMAT_RULES, SecretRule
from tillwise.llm.secret_scan import (
    find_candidates,
    find_secrets,
    redact_secrets,
    build_trigram_postings,
)
from tillwise.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

# Fake tokens: a publicly known prefix followed by one repeated letter.
EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nxxxx\n-----END RSA PRIVATE KEY-----",
    "session_access": "ASIA" + "X" * 16,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "slack": "xoxb-" + "x" * 12,
    "slack_webhook": "hooks.slack.com/services/" + "X" * 24,
    "stripe": "sk_test_" + "x" * 24,
    "google_api": "AIza" + "x" * 35,
    "sendgrid": f"SG.{'x' * 22}.{'x' * 43}",
    "npm": "npm_" + "x" * 36,
    "pypi": "pypi-AgE" + "x" * 50,
    "hugging_face": "hf_" + "x" * 34,
    "storage_account": "AccountKey=" + "x" * 86 + "==",
    "jwt": ".".join(["eyJ" + "x" * 9] * 3),
    "authorization": "Authorization: Bearer " + "x" * 20,
    "url_password": "://nobody:nothing@",
}


def reference_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in BASE_PATTERNS]
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def matches_query(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


def regex_patterns() -> st.SearchStrategy[str]:
    def combine(inner):
        templates = [
            "{}{}",
            "{}{}{}",
            "(?:{}|{})",
            "({})?",
            "(?:{})+",
            "(?:{})*",
            "(?:{}){{2,3}}",
        ]
        return st.builds(str.format, st.sampled_from(templates), inner, inner, inner)

    atoms = st.sampled_from(
        ["a", "Bc", "abc", "cab", "[ab]", "[a-z]", "[^a]", ".", "é"]
    )
    return st.recursive(atoms, combine, max_leaves=9)


@settings(deadline=None, max_examples=150, database=None)
@given(regex_patterns(), st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé"))
    assert matches_query(build_trigram_query(pattern), text)


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        r.kind for r in DEFAULT_RULES if build_trigram_query(r.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query("abc|x") == build_trigram_query(r"\p{L}abc") == MATCH_ALL
    assert build_trigram_query("AB[cd]e+(?:xyz)?").trigrams() == {"abc", "abd"}


def test_postings_prune_documents_that_cannot_match(spark):
    queries = {0: build_trigram_query("token|passwd"), 1: build_trigram_query("AKIA")}
    docs = documents(
        spark, enumerate(["tok oke", "ken tok oke", "é PASSWD akia", "no", None])
    )
    postings = build_trigram_postings(
        docs, queries[0].trigrams() | queries[1].trigrams()
    )
    assert rows(find_candidates(postings, queries)) == [(1, [0]), (2, [0, 1])]


def test_base_spans_match_brute_force(spark, as_if_large, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "toKen",
        "=",
        "=",
        " : ",
        '"',
        "'",
        " ",
    ]
    fragments += ["\n", "📦é", "AKIA", "X" * 8, "0" * 8, "abcdef" * 2, "short"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    texts += ["token=token = abcdefg", "a" * 23, "a" * 24, "AKIA" + "X" * 15]
    texts += ["é secret=xxxxxx" * 5000]
    corpus = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 100),
        (None, "token=xxxxxx"),
        (6, "AKIA" + "0" * 24),
    ]
    expected = [(row[0], *reference_report(row[1])) for row in corpus]
    assert all(
        sum(row[count_index] > 0 for row in expected) > 10 for count_index in (1, 2, 3)
    )
    assert_same_rows(
        rows(jobs.secret_spans(spark, write_corpus(tmp_path, corpus))), expected
    )


def test_detects_every_format_via_index_without_python_udfs(spark):
    assert list(EXAMPLES) == [rule.kind for rule in FORMAT_RULES]
    result = find_secrets(
        documents(spark, enumerate(f"é {text} ." for text in EXAMPLES.values()))
    )
    spans = [
        [(span.kind, span.start, span.end) for span in spans]
        for _, spans in rows(result)
    ]
    assert spans == [[(kind, 2, 2 + len(text))] for kind, text in EXAMPLES.items()]
    assert not re.search(
        "Python|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("pattern", ["pin[0-9]", "p..[0-9]"])
def test_supports_fully_indexed_and_fully_unindexed_rule_sets(spark, pattern):
    result = find_secrets(
        documents(spark, [(1, "a pin7"), (2, "pi")]), [SecretRule("pin", pattern)]
    )
    assert rows(result) == [(1, [(2, 0, 6, "pin")]), (2, [])]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f"📦 token = '{'a' * 30}' and {'b' * 24}﻿é": "📦 [REDACTED]' and [REDACTED]﻿é",
        f"secret=x{'0' * 24}x{'1' * 24}x": "[REDACTED]",
        "token=short": "token=short",
        "": "",
        None: None,
    }
    docs = documents(
        spark, [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    )
    expected = documents(
        spark, [(i, text) for text in cases.values() for i in (1, 1, None)]
    )
    redacted = redact_secrets(docs)
    assert redacted.dtypes == docs.dtypes and rows(redacted) == rows(expected)


def test_rules_support_lookahead_and_lookbehind(spark):
    rules = [
        SecretRule("pin", "(?<=pin )[0-9]+", min_length=4),
        SecretRule("code", "code ([0-9]+)(?=!)", group=1, min_length=2),
    ]
    result = find_secrets(
        documents(spark, [(1, "pin 12 pin 1234 code 1! code 12! code 34")]), rules
    )
    assert rows(result) == [(1, [(11, 0, 15, "pin"), (24, 1, 31, "code")])]


def test_fully_redacts_long_and_truncated_secrets(spark):
    header, footer = (
        f"-----{word} PGP PRIVATE KEY BLOCK-----" for word in ("BEGIN", "END")
    )
    line = "\n" + "x" * 64
    cases = {
        f"a {header}{line * 2000}{'-x' * 20_000}\n=xxxx\n{footer} b": "a [REDACTED] b",
        f"a {header}\nVersion: none\n{line * 20_000}\nand so on": "a [REDACTED]\nand so on",
        f'"{header}{line * 3}" b'.replace("\n", "\\n"): '"[REDACTED]" b',
        f"{header} b {header}{line}\n{footer}": "[REDACTED] b [REDACTED]",
        f"db://:{'x' * 500}@host": "db[REDACTED]host",
        "http://host:8080/a@b": "http://host:8080/a@b",
    }
    redacted = redact_secrets(documents(spark, enumerate(cases)))
    assert rows(redacted, "doc_id", "text") == list(enumerate(cases.values()))


def test_empty_corpus_returns_no_secrets(spark, empty_corpus):
    assert jobs.secret_spans(spark, empty_corpus).collect() == []
