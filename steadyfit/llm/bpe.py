"""Byte-pair encoding (BPE) and decoding with a vocabulary in the `tokenizers` JSON format.

The `tokenizers` library is used only for normalisation and pre-tokenisation, as configured in the
vocabulary file. This module implements the merges and decoding.
"""

import json
import re
from functools import cached_property
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from steadyfit.llm.frames import null_to_empty, apply_text_kernel, with_struct_fields
from steadyfit.llm.kernels.arrays import flatten_strings, sizes_to_offsets
from steadyfit.llm.kernels.merges import TOMBSTONE, Merges, merge_words

_REMEMBERED = 1 << 19
_MAX_CACHED_CHUNK_LENGTH = 64
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenise each document's full text into `token_ids`, which is empty for null or blank text.

    Special tokens are not inserted, but any already in the text are encoded. No truncation or
    padding is applied. `vocabulary_path` must be a local file on the calling machine.
    """
    codec = Codec(vocabulary_path)

    def encode_batch(texts: pa.Array) -> dict:
        return {"token_ids": _unpack(codec.encode(texts))}

    return with_struct_fields(
        docs,
        apply_text_kernel(null_to_empty("text"), encode_batch, "token_ids ARRAY<INT>"),
    )


def decode(rows: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, skipping null and unknown ids.

    If the vocabulary defines no decoder, the tokens are joined with spaces.
    """
    codec = Codec(vocabulary_path)

    @F.arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return rows.withColumn("decoded", decode_batch("token_ids"))


def round_trip(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Encode and decode in a single pass, adding `n_tokens`, `packed_ids` and `decoded`.

    The ids are packed as little-endian unsigned 32-bit integers, ready for a training data loader.
    """
    codec = Codec(vocabulary_path)

    def round_trip_batch(texts: pa.Array) -> dict:
        packed = codec.encode(texts)
        ids = _unpack(packed)
        decoded = codec.decode(ids)
        return {
            "n_tokens": ids.value_lengths(),
            "packed_ids": packed,
            "decoded": decoded,
        }

    schema = "n_tokens BIGINT, packed_ids BINARY, decoded STRING"
    return with_struct_fields(
        docs,
        apply_text_kernel(null_to_empty("text"), round_trip_batch, schema, 1 << 20),
    )


class Codec:
    """BPE encoder and decoder with a bounded cache of token ids for short chunks."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_bytes())
        _check_supported(spec)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.decodes_bytes = spec["decoder"] is not None
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        ids = self.ids
        self.merges = Merges.in_order([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.text_rules = Tokenizer.from_str(json.dumps(spec | empty_model))
        self.remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        if not self._drops_spaces:
            return self._recall_or_encode(texts)
        split = pc.ascii_split_whitespace(texts)
        chunks = split.flatten().dictionary_encode()
        packed = self._recall_or_encode(chunks.dictionary).take(chunks.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, packed), b"")

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        flat_ids = ids.flatten().fill_null(TOMBSTONE).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(np.array(tokens.is_valid()))[offsets],
            )
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self.decodes_bytes:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _recall_or_encode(self, texts: pa.Array) -> pa.Array:
        if len(self.remembered) > _REMEMBERED:
            # Frequent chunks tend to be cached early, so evict the newest entries.
            self.remembered = dict(
                islice(self.remembered.items(), _REMEMBERED * 3 // 4)
            )
        chunks = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self.remembered.get, chunks))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_chunks([chunks[i] for i in cache_misses])
        ):
            packed[i] = ids
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_LENGTH:
                self.remembered[chunks[i]] = ids
        return pa.array(packed, pa.binary())

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        symbols, word_offsets, chunk_offsets = self._spell(chunks)
        # Drop out-of-vocabulary characters before merging.
        known_offsets = sizes_to_offsets(symbols != TOMBSTONE)
        word_lengths = np.diff(known_offsets[word_offsets])
        merged = merge_words(symbols[symbols != TOMBSTONE], word_lengths, self.merges)
        packed = merged[merged != TOMBSTONE].astype("<u4").tobytes()
        byte_offsets = (
            4 * sizes_to_offsets(merged != TOMBSTONE)[known_offsets[chunk_offsets]]
        )
        return [packed[start:stop] for start, stop in pairwise(byte_offsets.tolist())]

    def _spell(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged character and added-token ids, word offsets and chunk offsets."""
        words = []
        added_ids_by_index = {}
        chunk_ends = [0]
        for chunk in chunks:
            for part in self._split_at_added(chunk.decode(errors="replace")):
                if part in self.added:
                    added_ids_by_index[len(words)] = self.added[part]
                    words.append(part[0])
                else:
                    words += self._words(part)
            chunk_ends.append(len(words))
        offsets = sizes_to_offsets(np.fromiter(map(len, words), int))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        in_word_ids, word_end_ids = self._character_ids
        symbols = in_word_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = word_end_ids.take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols[offsets[list(added_ids_by_index)]] = list(added_ids_by_index.values())
        return symbols, offsets, offsets[chunk_ends]

    def _words(self, text: str) -> list[str]:
        normalise, pre_tokenise = self._text_steps
        return [word for word, _ in pre_tokenise(normalise(text))]

    @cached_property
    def _text_steps(self) -> tuple:
        normalizer = self.text_rules.normalizer
        normalise = str if normalizer is None else normalizer.normalize_str
        return normalise, self.text_rules.pre_tokenizer.pre_tokenize_str

    @cached_property
    def _character_ids(self) -> np.ndarray:
        """In-word and end-of-word token ids by code point. Both tables end with `TOMBSTONE`."""
        max_code_point = max(ord(token[0]) for token in self.ids)
        characters = [chr(code_point) for code_point in range(max_code_point + 2)]
        return np.array(
            [
                [self.ids.get(char + suffix, TOMBSTONE) for char in characters]
                for suffix in ("", self.word_end)
            ]
        )

    @cached_property
    def _split_at_added(self):
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

    @cached_property
    def _drops_spaces(self) -> bool:
        """Whether whitespace only separates words, so chunks can be encoded independently."""
        is_separator = self._words(" a\t\n\v\f\r b ") == self._words("a") + self._words(
            "b"
        )
        return is_separator and not re.search(r"\s", "".join(self.added))

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes by id. Byte-level vocabularies map unprintable bytes to U+0100 and up."""
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)).difference(printable)), 0x100)
        )
        tokens = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if self.decodes_bytes and token not in self.added
                else token.encode()
            )
            for token, token_id in (self.ids | self.added).items()
        }
        return pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )


def _unpack(packed: pa.Array) -> pa.ListArray:
    data, offsets = flatten_strings(packed)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


def _check_supported(spec: dict) -> None:
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if spec["model"].get(option)
    ]
    unsupported += [
        key
        for token in spec["added_tokens"]
        for key in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if token[key]
    ]
    if spec["model"].get("type") != "BPE" or not spec["pre_tokenizer"]:
        unsupported.append("a model that is not BPE over words")
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {spec['decoder']['type']}")
    if unsupported:
        raise ValueError(
            f"the vocabulary uses what is not supported: {', '.join(unsupported)}"
        )
