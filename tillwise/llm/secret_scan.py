"""Find and redact credentials through a trigram index, with built-in functions only.

One pass lists the documents of every trigram that some rule mentions. Each rule's Boolean query on
those postings gives its candidates, and its pattern runs on no other document. So a further rule
adds almost no work, unless it has no mandatory trigram and must be tried on every text.
"""

import operator
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    expr,
    flatten,
    greatest,
    left,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tillwise.llm.arrays import array_lead, let, scan
from tillwise.llm.corpus import coalesce_empty, row_as_struct
from tillwise.llm.secret_rules import DEFAULT_RULES, SecretRule
from tillwise.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tillwise.sources.scratch import materialize


def build_trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """One row ``(trigram, doc_id)`` for each of some ASCII trigrams in each lower-cased text."""
    places = sequence(lit(1), greatest(F.length("bytes") - 2, lit(1)))
    trigram = substring("bytes", col("place"), 3).cast("string")
    return (
        docs.select("doc_id", lower("text").cast("binary").alias("bytes"))
        .withColumn("place", explode(places))
        .select(trigram.alias("trigram"), "doc_id")
        .where(col("trigram").isin(sorted(trigrams)))
        .distinct()
    )


def find_candidates(postings: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Each ``doc_id`` whose postings satisfy any query, with the keys of those as ``rule_nos``."""
    bits = {t: bit for bit, t in enumerate(sorted(_collect_trigrams(queries)))}

    def satisfied(query: Query | str) -> str:
        if isinstance(query, str):
            return f"getbit(held_{bits[query] // 64}, {bits[query] % 64}) = 1"
        return f"({(' AND ' if query.needs_all else ' OR ').join(map(satisfied, query.parts))})"

    bit = (array_position(lit(list(bits)), col("trigram")) - 1).cast("int")
    masks = (
        expr(
            f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0)) AS held_{word}"
        )
        for word in range(len(bits) // 64 + 1)
    )
    passed = ", ".join(
        f"if({satisfied(query)}, {no}, NULL)" for no, query in queries.items()
    )
    return (
        postings.withColumn("bit", bit)
        .groupBy("doc_id")
        .agg(*masks)
        .selectExpr("doc_id", f"array_compact(array({passed})) AS rule_nos")
        .where("size(rule_nos) > 0")
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """For every row its ``doc_id`` and its ``spans``, each ``(start, rule_no, end, kind)``.

    A span is a whole match, in code points from 0 and without its end. Spans are sorted by start
    and then by rule; those of different rules may overlap. A null or empty text has none. Rows that
    share an id, or have none, are candidates together, but each is verified on its own whole text.
    Further columns are ignored, and no rows give no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), rules).select(
        "document.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Every row, with ``marker`` in place of each run of overlapping :func:`find_secrets` spans.

    A column ``n_chars`` is brought up to date. Rows without a secret are unchanged, nulls included.
    """
    spans = col("spans")
    is_clean = size("spans") == 0
    original = col("document.text")
    document = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_clean, col("document.n_chars")).otherwise(length)
        document = document.withField("n_chars", n_chars)
    return (
        _with_spans(docs, rules)
        .withColumn(
            "text",
            when(is_clean, original).otherwise(_redact_spans(original, spans, marker)),
        )
        .select(document.alias("document"))
        .select("document.*")
    )


def _collect_trigrams(queries: dict[int, Query]) -> set[str]:
    return set().union(*(query.trigrams() for query in queries.values()))


def _with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {no: build_trigram_query(rule.pattern) for no, rule in enumerate(rules)}
    indexed = {no: query for no, query in queries.items() if query != MATCH_ALL}
    rows = docs.select(row_as_struct())
    to_verify = lit([no for no in queries if no not in indexed]).cast("array<int>")
    if indexed:
        # Written down, the candidates have a known size, and if it is small no text is shuffled.
        found = materialize(
            find_candidates(
                build_trigram_postings(docs, _collect_trigrams(indexed)), indexed
            )
        )
        rows = rows.join(
            found, col("document.doc_id").eqNullSafe(col("doc_id")), "left"
        )
        to_verify = coalesce(concat(to_verify, "rule_nos"), to_verify)

    columns = zip(SecretRule._fields, zip(*rules))
    table = arrays_zip(*(lit(list(values)).alias(name) for name, values in columns))
    text = coalesce_empty("document.text")
    spans = flatten(
        transform(to_verify, lambda no: _find_rule_spans(text, table[no], no))
    )
    return rows.select("document", sort_array(spans).alias("spans"))


def _find_rule_spans(text: Column, rule: Column, rule_no: Column) -> Column:
    """One rule's spans. A match ends where the lengths of all gaps and matches so far add up to."""

    def located(matches: Column) -> Column:
        def spans(ends: Column) -> Column:
            def span(secret: Column, at: Column) -> Column:
                start = ends[at + 1] - F.length(matches[at])
                end = ends[at + 1]
                found = struct(
                    start.alias("start"),
                    rule_no.alias("rule_no"),
                    end.alias("end"),
                    rule.kind.alias("kind"),
                )
                return when(F.length(secret) >= rule.min_length, found)

            return array_compact(transform(secrets, span))

        # Groups are taken from the whole text, because a pattern may look beyond its match.
        groups = regexp_extract_all(text, rule.pattern, rule.group)
        secrets = when(rule.group == 0, matches).otherwise(groups)
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        steps = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        found = let(scan(steps, operator.add), spans)
        return when(size(matches) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, rule.pattern, 0), located)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    # In UTF-32 a position is found at once, however long the text and however many its secrets.
    def rest(wide: Column) -> Column:
        def until_next(end: Column, start: Column) -> Column:
            between = substring(wide, 4 * end + 1, 4 * (start - end))
            marked = concat(encode(lit(marker), "UTF-32"), between)
            return when(start >= end, decode(marked, "UTF-32"))

        reached = F.slice(scan(spans["end"], greatest), 2, size(spans))
        return zip_with(reached, array_lead(spans["start"], F.length(text)), until_next)

    return concat_ws(
        "", left(text, spans[0]["start"]), let(encode(text, "UTF-32"), rest)
    )
