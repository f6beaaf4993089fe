"""Tokenize Arrow batches using a tokenizer file from the ``tokenizers`` library.

A byte-level tokenizer never merges across word boundaries. Texts are therefore pre-split into
chunks at those boundaries, each distinct chunk is encoded once, and the ids are reassembled. This
gives the same ids as encoding the whole text, at a fraction of the cost. Other kinds of tokenizer
encode whole texts.
"""

import hashlib
import json
import operator
import os
import re
from functools import cached_property, reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from moodmill.llm.literals import broadcast_object
from moodmill.llm.text_arrays import as_bytes, text_udf

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Columns named token_ids hold the raw bytes of an array of this dtype.
ID_TYPE = np.dtype("<u4")
ENCODING_SLICE_BYTES = 6 << 20

_WORD_CACHE_SIZE = 1 << 18
_WORDS_PER_CALL = 256
# A short, whitespace-prefixed chunk that keeps its boundaries when concatenated with others like it.
_SPACED_WORD = r"^[ \n].{0,32}(?:[!-~]|[\xC3-\xDF].)$"
_PUNCTUATION = b".,;:!?"


class Encoder:
    """Encodes texts without adding special tokens. When broadcast, its cache spans tasks."""

    def __init__(self, definition: str):
        self._definition = definition
        self._cuts_words = _supports_presplitting(json.loads(definition))
        self._cached_words = self._cached_ids = pa.array([], pa.large_binary())
        self.sha256 = hashlib.sha256(definition.encode()).hexdigest()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task; the library would otherwise use every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The byte length of each token, by id. Byte-level tokens use one character per byte."""
        sizes = np.zeros(self.largest_id + 1, np.int64)
        for token, token_id in self._tokenizer.get_vocab().items():
            sizes[token_id] = len(token)
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        return sizes

    @cached_property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Texts must not be null."""
        chunks, chunk_offsets = self._encoded_pieces(texts)
        id_buffer = chunks.dictionary_decode().buffers()[2]
        offsets = _id_offsets(chunks)[chunk_offsets]
        flat_ids = np.frombuffer(id_buffer or b"", ID_TYPE, offsets[-1])
        return [flat_ids[start:end] for start, end in pairwise(offsets)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks, chunk_offsets = self._encoded_pieces(texts)
        return np.diff(_id_offsets(chunks)[chunk_offsets])

    def _encoded_pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the packed ids of all chunks, and the chunk offsets that delimit each text."""
        if not self._cuts_words:
            offsets = np.arange(len(texts) + 1)
            return (
                pa.DictionaryArray.from_arrays(
                    offsets[:-1], self._tokenize_each(texts)
                ),
                offsets,
            )
        chunks, chunk_offsets = _split_at_word_boundaries(texts)
        dict_encoded = chunks.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary)
        return pa.DictionaryArray.from_arrays(dict_encoded.indices, ids), chunk_offsets

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the packed ids of distinct chunks, caching new words until the cache is full."""
        # Arrow builds a hash table of the second array, so pass the much larger cache first.
        matches = pc.index_in(self._cached_words, chunks)
        hits = matches.drop_null().to_numpy()
        hit_ids = self._cached_ids.filter(matches.is_valid())
        misses = np.delete(np.arange(len(chunks)), hits)
        is_word = np.asarray(
            pc.match_substring_regex(chunks.take(misses), _SPACED_WORD)
        )
        words = chunks.take(misses[is_word])
        non_words = chunks.take(misses[~is_word])
        word_ids = self._tokenize_together(words)
        if len(self._cached_words) < _WORD_CACHE_SIZE:
            self._cached_words = pa.concat_arrays([self._cached_words, words])
            self._cached_ids = pa.concat_arrays([self._cached_ids, word_ids])
        ids = pa.concat_arrays([hit_ids, word_ids, self._tokenize_each(non_words)])
        indices = np.empty(len(ids), np.int64)
        indices[np.concatenate([hits, misses[is_word], misses[~is_word]])] = np.arange(
            len(ids)
        )
        return ids.take(indices)

    def _tokenize_each(self, texts: pa.Array) -> pa.Array:
        def encode_and_pack(text: bytes) -> bytes:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            return np.array(encoding.ids, ID_TYPE).tobytes()

        return pa.array(list(map(encode_and_pack, as_bytes(texts))), pa.large_binary())

    def _tokenize_together(self, words: pa.Array) -> pa.Array:
        """Encode whitespace-prefixed words in concatenated batches; split ids by byte offset."""
        offsets = _byte_offsets(words)
        texts = _to_binary_array(
            _concat_bytes(words), np.append(offsets[:-1:_WORDS_PER_CALL], offsets[-1])
        )
        packed = _concat_bytes(self._tokenize_each(texts))
        token_ends = np.cumsum(self._token_sizes[np.frombuffer(packed, ID_TYPE)])
        return _to_binary_array(
            packed, np.searchsorted(token_ends, offsets, "right") * ID_TYPE.itemsize
        )


def _concat_bytes(values: pa.Array) -> bytes:
    return b"".join(as_bytes(values))


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _supports_presplitting(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose added tokens would not be split."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    boundary_pattern = re.compile(rb"[\s%b]" % re.escape(_PUNCTUATION))
    return (
        definition.get("normalizer") is None
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            boundary_pattern.search(token["content"].encode())
            or any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition.get("added_tokens", [])
        )
    )


def _is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``byte_values``, holding at most two masks in memory."""
    return reduce(operator.ior, (data == byte for byte in byte_values))


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the chunks of all texts, and the chunk offsets that delimit each text.

    Texts are split between a visible character and a space or line feed, and between an ASCII
    letter and ``_PUNCTUATION``. Visible characters are ASCII "!" to "~", and U+00C0 to U+07FF.
    """
    text_bytes = _concat_bytes(texts)
    data = np.frombuffer(text_bytes, np.uint8)
    prev_bytes, next_bytes = data[:-1], data[1:]
    ends_visible_char = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    ends_visible_char[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char & _is_any_of(next_bytes, b" \n")
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter & _is_any_of(next_bytes, _PUNCTUATION)
    text_offsets = _byte_offsets(texts)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(text_bytes, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _id_offsets(chunks: pa.DictionaryArray) -> np.ndarray:
    n_ids = pc.binary_length(chunks.dictionary).to_numpy() // ID_TYPE.itemsize
    offsets = np.zeros(len(chunks) + 1, np.int64)
    np.cumsum(n_ids[chunks.indices.to_numpy()], out=offsets[1:])
    return offsets


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer to the executors, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
    if tokenizer_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "give a tokenizer file, or name its folder in TOKENIZER_DIR"
            )
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return broadcast_object(spark, Encoder(Path(tokenizer_file).read_text("utf-8")))


def token_count(text: Column, encoder: Broadcast) -> Column:
    """Return the token count of a non-null text column."""

    @text_udf("bigint", ENCODING_SLICE_BYTES)
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.count(texts), pa.int64())

    return count_tokens(text)
