"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from steadyfit.llm import bpe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's 2024, they'll say: don't!! ''s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w>",
    "aaaaaaa abababab hahahahaha ......... 1000000",
    generate_text(5000, 1, "de"),
    *(generate_text(800, seed).replace(" ", "") for seed in range(6)),
    "x" * 100_000,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> bpe.Codec:
    return bpe.Codec(path)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("aehlt's \ńΣ1"), min_size=1, max_size=4))
def test_token_ids_match_reference_for_arbitrary_text(codec, library, texts):
    for text, packed in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        ids = library.encode(text, add_special_tokens=False).ids
        assert packed == struct.pack(f"<{len(ids)}I", *ids)


def test_chunk_cache_eviction_does_not_change_encoding(codec, monkeypatch):
    texts = pa.array([generate_text(500, 3)])
    expected = codec.encode(texts)
    monkeypatch.setattr(bpe, "_REMEMBERED", 40)
    assert codec.encode(texts) == expected and len(codec.remembered) <= 540


def test_encode_decode_and_round_trip_match_reference(spark, path, library):
    docs = documents(spark, TEXTS)
    decoded_rows = collect_sorted(bpe.decode(bpe.encode(docs, path), path))
    for text, row, round_trip_row in zip(
        TEXTS, decoded_rows, collect_sorted(bpe.round_trip(docs, path))
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert round_trip_row["packed_ids"] == struct.pack(
            f"<{round_trip_row['n_tokens']}I", *ids
        )
        decoded = library.decode(ids, skip_special_tokens=False)
        assert row["decoded"] == round_trip_row["decoded"] == decoded


def test_null_and_unknown_ids_are_skipped(spark, path, library):
    rows = [(0, None), (1, [500, None, -1, 999_999, 600])]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "doc_id INT, token_ids ARRAY<INT>"), path
    )
    assert [row["decoded"] for row in collect_sorted(decoded)] == [
        "",
        library.decode([500, 600]),
    ]
