"""Small test corpora. All texts, credentials and license notices are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillwise.llm.tokens import resolve_tokenizer_path

COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Added to every sample to catch collisions with column names the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_metadata _range a.b bytes copies copy document draw fingerprint ids kept key label part"
    " rule_nos score shard size slot spans start target token trusted"
).split()

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh sh".split(),
    "de": "sch ung keit ver ge ein lich ä ö ü ß pf".split(),
    "fr": "eau ment que oi é è ç aux elle ier eux ai".split(),
    "ru": "ст но то на ов ен ко ра ли пр жи ща".split(),
    "uk": "ні ої ів ти ся ує ць ві ґа їх ня ко".split(),
}


def generate_text(
    count: int, seed: int = 0, lang: str = "en", line_words: int = 12
) -> str:
    """Generate a text of ``count`` random pseudo-words, ``line_words`` per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, count, line_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, None),
    (3, " \t\n\v\f\r ", "en", "a"),
    (4, "One", "en", "B"),
    (5, "ÉCOLE İ ΣΑΣ é ́ a\xa0b c \x1c\x85 📦 \0 ^ it's <|endoftext|> 12", "fr", "é"),
    (6, generate_text(40, 6), "en", "a"),
    (6, generate_text(40, 6), "en", "a"),
    (6, generate_text(30, 7), None, "b"),
    (None, generate_text(25, 8), "en", None),
    (None, None, None, None),
    (-(2**63), generate_text(40, 6), "en", "b"),
    (2**63 - 1, generate_text(60_000, 9), "en", "b"),
    (10, "x" * 20_000, "en", "b"),
]


def as_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``(doc_id, text, lang, source)`` rows; the last two are optional."""
    padded = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS.names, row)) for row in padded], COLUMNS
    )
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat(name, len(table)))
    return table


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(as_table(rows)).coalesce(2)


def write_corpus(
    data_dir: Path,
    rows: Sequence[Sequence],
    trusted: Sequence[int | None] = (),
    files: int = 2,
) -> str:
    """Write the ``documents`` and ``labels`` tables to ``data_dir`` and return its path."""
    (data_dir / "documents.parquet").mkdir(parents=True)
    for i in range(files):
        part_path = data_dir / "documents.parquet" / f"part-{i}.parquet"
        pq.write_table(as_table(rows[i::files]), part_path, row_group_size=50)
    labels = {
        "doc_id": pa.array(trusted, pa.int64()),
        "quality": pa.repeat(1, len(trusted)),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def token_ids(
    text: str | None, end_id: int, name: str = "word_bpe_49k.json"
) -> list[int]:
    """Tokenize the full text in a single call and append ``end_id``."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
