import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import generate_text, token_ids
from tillwise.llm import tokens
from tillwise.llm.tokens import Encoder, resolve_tokenizer_path


def make_edge_case_texts(seed: int) -> list[str]:
    """Generate texts that mix whitespace, combining marks, apostrophes and special tokens."""
    rng = random.Random(seed)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0 ́\0^'sΣİé7.📦",
        "ing",
        "<|endoftext|>",
        "'ll",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(150)]
    return [*texts, generate_text(500, seed), "", " "]


@pytest.mark.parametrize(
    ("name", "wordwise", "memory"),
    [
        ("word_bpe_49k.json", True, 2**20),
        ("word_bpe_49k.json", True, 0),
        ("byte_bpe_50k.json", False, 0),
    ],
)
def test_token_ids_match_full_text_encoding(spark, monkeypatch, name, wordwise, memory):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory)
    encoder = Encoder(spark, resolve_tokenizer_path(name), end_id=2)
    assert encoder.wordwise == wordwise
    for texts in (
        make_edge_case_texts(1),
        make_edge_case_texts(2),
        make_edge_case_texts(1),
        [""],
    ):
        ids, offsets = encoder.encode(pa.array(["cut off", *texts])[1:])
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids(text, 2, name) for text in texts]


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")
