"""Encode text as little-endian unsigned 32-bit token ids using a ``tokenizers`` file."""

import json
import os
import string
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tillwise.llm.chunks import offsets
from tillwise.llm.corpus import coalesce_empty

ID_TYPE = np.dtype("<u4")

# Each chunk scans the entire word cache, so larger chunks are faster but use more memory.
CHUNK_BYTES = 3 * 2**20

# Per-worker limit on the word cache. Frequent words appear early, so entries are never evicted.
MEMORY_BYTES = 48 * 2**20

# A tokenizer with these preprocessing steps drops whitespace and encodes each word independently.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_LEVEL_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_WORDS_PER_CALL = 128
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


class Encoder:
    """Tokenizes texts on executors, appending ``end_id`` to each but no other special tokens.

    The tokenizer file is read on the driver and broadcast. If the tokenizer encodes each word
    independently, workers cache the token ids per word, which gives the same result much faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.wordwise = _is_word_level_tokenizer(json.loads(tokenizer_json))
        # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
        cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], _TOKEN_IDS_TYPE),
        }
        word_end_mask = _build_word_end_mask(tokenizer) if self.wordwise else None
        self._shared = spark.sparkContext.broadcast((tokenizer, word_end_mask, cache))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets of the texts."""
        if self.wordwise:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            id_lists = self._look_up(dict_encoded.dictionary.cast(pa.string())).take(
                dict_encoded.indices
            )
            bounds = id_lists.offsets.to_numpy()[words.offsets.to_numpy()]
        else:
            id_lists = self._one_by_one(texts)
            bounds = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.flatten().to_numpy(), bounds[1:], self.end_id)
        return ids.astype(ID_TYPE, copy=False), bounds + np.arange(len(bounds))

    def _ids(self, text: str) -> list[int]:
        tokenizer, _, _ = self._shared.value
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _one_by_one(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [self._ids(text) for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        _, _, cache = self._shared.value
        positions = pc.index_in(cache["words"], value_set=words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        pretoken_counts = _classify_words(words.take(misses))
        batchable = misses[pretoken_counts > 0]
        unbatchable = misses[pretoken_counts == 0]
        encoded = [
            self._together(words.take(batchable), pretoken_counts[pretoken_counts > 0]),
            self._one_by_one(words.take(unbatchable)),
        ]
        new_entries = {
            "words": words.take(np.append(batchable, unbatchable)),
            "ids": pa.concat_arrays(encoded),
        }
        id_lists = pa.concat_arrays(
            [cache["ids"].filter(positions.is_valid()), new_entries["ids"]]
        )
        if (
            sum(array.nbytes for array in (*cache.values(), *new_entries.values()))
            <= MEMORY_BYTES
        ):
            cache.update(
                {
                    name: pa.concat_arrays([cache[name], new_entries[name]])
                    for name in new_entries
                }
            )
        return id_lists.take(np.argsort(np.concatenate([hits, batchable, unbatchable])))

    def _together(self, words: pa.Array, pretoken_counts: np.ndarray) -> pa.ListArray:
        """Encode words in batches to amortize call overhead, then split the ids at word boundaries."""
        _, word_end_mask, _ = self._shared.value
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = pa.array(
            (self._ids(" ".join(batch)) for batch in batches), _TOKEN_IDS_TYPE
        ).flatten()
        boundaries = np.append(0, np.flatnonzero(word_end_mask[ids.to_numpy()]) + 1)
        # No word has fewer pre-tokens than expected, so if the total matches, every count does.
        if len(boundaries) - 1 != pretoken_counts.sum():
            return self._one_by_one(words)
        return pa.ListArray.from_arrays(
            pa.array(boundaries[offsets(pretoken_counts)], pa.int32()), ids
        )


def sanitize_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, replacing invalid UTF-8 with U+FFFD."""
    text = make_valid_utf8(coalesce_empty("text"))
    return docs.select(col("doc_id").cast("long").alias("doc_id"), text.alias("text"))


def as_binaries(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return each slice of ``ids`` between consecutive ``bounds`` as one binary value."""
    byte_offsets = pa.array(bounds * ID_TYPE.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _classify_words(words: pa.Array) -> np.ndarray:
    """Return expected pre-token counts: 1 for letters, 2 for letters then punctuation, 0 if unknown."""
    stripped = pc.ascii_rtrim(words, string.punctuation)
    pretoken_counts = pc.if_else(pc.equal(stripped, words), 1, 2)
    return pc.if_else(pc.utf8_is_alpha(stripped), pretoken_counts, 0).to_numpy()


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of tokens that end a run of letters or punctuation."""
    vocabulary = tokenizer.get_vocab()
    suffix = tokenizer.model.end_of_word_suffix
    word_end_ids = [
        token_id for token, token_id in vocabulary.items() if token.endswith(suffix)
    ]
    return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)


def _is_word_level_tokenizer(config: dict) -> bool:
    def get_steps(name: str) -> list[dict]:
        step = config.get(name)
        return step.get(f"{name.replace('_', '')}s", [step]) if step else []

    splitter, *remaining_steps = get_steps("pre_tokenizer") or [None]
    return (
        all(step in _WORD_LEVEL_NORMALIZERS for step in get_steps("normalizer"))
        and splitter == _WORD_LEVEL_PRE_TOKENIZER
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and all(
            t["content"].split() == [t["content"]]
            for t in config.get("added_tokens", [])
        )
        and bool(config["model"].get("end_of_word_suffix"))
        and not config["model"].get("dropout")
    )
