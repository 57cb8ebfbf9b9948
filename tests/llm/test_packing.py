import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    write_corpus,
)
from tests.support import assert_same_rows
from tillwise.llm import jobs
from tillwise.llm.packing import bucket_sequences, decompose, write_buckets
from tillwise.llm.tokens import Encoder, resolve_tokenizer_path


def reference_pieces(doc_id: int | None, text: str | None) -> list[tuple]:
    ids, start, pieces = token_ids(text, 1), 0, []
    while start < len(ids):
        length = min(2048, 2 ** ((len(ids) - start).bit_length() - 1))
        checksum = zlib.crc32(np.array(ids[start : start + length], "<u4"))
        pieces.append((doc_id, start, length, checksum, len(ids)))
        start += length
    return pieces


def test_pieces_cover_each_token_once_and_have_unique_sequence_ids(
    spark, as_if_large, tmp_path
):
    corpus = [
        *EDGE_CASE_ROWS,
        *((size, "a " * size) for size in (2046, 2047, 2048, 4095)),
    ]
    pieces = jobs.packed_pieces(spark, write_corpus(tmp_path, corpus)).collect()
    expected = [piece for row in corpus for piece in reference_pieces(*row[:2])]
    assert_same_rows([piece[:5] for piece in pieces], expected)
    assert sorted(piece.sequence_id for piece in pieces) == list(range(len(pieces)))
    assert all(
        piece.offset == 0 and piece.length == 2**piece.bucket for piece in pieces
    )


def test_written_buckets_have_full_batches_and_round_trip_tokens(spark, tmp_path):
    corpus = [(n, generate_text(n, n)) for n in range(60)]
    encoder = Encoder(spark, resolve_tokenizer_path(jobs.TOKENIZER), end_id=1)
    sequences = bucket_sequences(
        decompose(documents(spark, corpus), encoder, 16), batch_tokens=32
    )
    write_buckets(sequences, str(tmp_path / "buckets"))
    pieces = (
        spark.read.parquet(str(tmp_path / "buckets"))
        .orderBy("doc_id", "start")
        .collect()
    )
    restored_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces), "<u4"
    ).tolist()
    assert restored_ids == [token for _, text in corpus for token in token_ids(text, 1)]
    batch_sizes = Counter((piece.length, piece.batch_no) for piece in pieces)
    assert {length for length, _ in batch_sizes} == {1, 2, 4, 8, 16}
    for (length, batch_no), size in batch_sizes.items():
        assert (
            size * length == 32
            or size * length < 32
            and (length, batch_no + 1) not in batch_sizes
        )


def test_duplicate_documents_are_assigned_to_different_batches(spark):
    docs = documents(spark, [(n // 2, "a b c") for n in range(120)]).coalesce(1)
    encoder = Encoder(spark, resolve_tokenizer_path(jobs.TOKENIZER), end_id=1)
    pieces = bucket_sequences(decompose(docs, encoder), batch_tokens=40).collect()
    assert Counter(piece.batch_no for piece in pieces) == dict.fromkeys(range(12), 10)
    assert len({(piece.doc_id, piece.batch_no) for piece in pieces}) == 120


def test_rejects_non_power_of_two_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        decompose(documents(spark, []), None, 2000)


def test_empty_corpus_returns_no_pieces(spark, empty_corpus):
    assert jobs.packed_pieces(spark, empty_corpus).collect() == []
