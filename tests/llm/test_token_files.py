import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    token_ids,
    write_corpus,
)
from tests.support import assert_same_rows
from tillwise.llm import jobs
from tillwise.llm.patched_blocks import decode, encode
from tillwise.llm.token_files import read_token_files, segments_of, write_token_files
from tillwise.llm.tokens import Encoder, resolve_tokenizer_path


@settings(deadline=None, max_examples=150, database=None)
@given(st.integers(1, 900), st.integers(0, 32), st.integers(0, 100), st.integers(0, 99))
def test_encode_decode_round_trips_any_range(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, 2**bits, count, np.uint32)
    ids[rng.random(count) < 0.03] = 2**32 - 1
    blocks = encode(ids, percentile)
    start, end = sorted(rng.integers(0, count + 1, 2).tolist())
    assert decode(blocks, 0, count).tolist() == ids.tolist()
    assert decode(blocks, start, end).tolist() == ids[start:end].tolist()


def test_outliers_are_patched_without_increasing_bit_width():
    ids = (40_000 + np.arange(512) % 8).astype(np.uint32)
    ids[[5, 300]] = 49_000
    blocks = encode(ids)
    assert blocks.minimums.tolist() == [40_000, 40_000]
    assert np.diff(blocks.row_starts).tolist() == [3, 3]
    assert blocks.exception_places.tolist() == [5, 44]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, as_if_large, tmp_path):
    actual = jobs.token_file_contents(
        spark, write_corpus(tmp_path, EDGE_CASE_ROWS)
    ).collect()
    actual.sort(key=lambda row: row.start)
    encoded = [
        (row[0], np.array(token_ids(row[1], 2), "<u4")) for row in EDGE_CASE_ROWS
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    doc_ids = sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *doc_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_files_can_be_read_with_and_without_spark(spark, as_if_large, tmp_path):
    texts = [generate_text(i % 70, i) for i in range(200)]
    docs = documents(spark, reversed(list(enumerate(texts))))
    path = tmp_path / "tokens"
    encoder = Encoder(spark, resolve_tokenizer_path(jobs.TOKENIZER), end_id=2)
    write_token_files(
        docs, str(path), encoder, segment_text_bytes=2000, segments_per_file=2
    )
    expected = [token_ids(text, 2) for text in texts]

    files = sorted((path / "segments").glob("part-*"))
    segments = [segment for file in files for segment in segments_of(file.read_bytes())]
    assert len(segments) > len(files) > 4
    assert [
        s.document(i).tolist() for s in segments for i in range(len(s.doc_ids))
    ] == expected

    actual = sorted(read_token_files(spark, str(path)).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected[:-1]))]


def test_rejects_invalid_file_format():
    with pytest.raises(ValueError, match="no segment"):
        list(segments_of(b"this made-up file holds no token ids"))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert jobs.token_file_contents(spark, empty_corpus).collect() == []
