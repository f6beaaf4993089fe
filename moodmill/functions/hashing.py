"""Arrow UDFs for token feature hashing and linear model margins.

The same logic in built-in functions would need higher-order array functions, which Spark runs in
interpreted mode, and one MD5 per token occurrence. These UDFs dictionary-encode each batch first,
so Python processes each distinct word once and the rest is vectorised. This is several times
faster, requires no shuffle and supports streaming.
"""

import hashlib
import re
from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

_TOKEN = re.compile(r"\w{2,}")
_HASH_TYPE = np.dtype(">u4")
_WORD_CACHE_SIZE = 1 << 17
# Odd 64-bit Fibonacci hashing multiplier, used to combine two token hashes into a bigram hash.
_PAIR_MULTIPLIER = 0x9E3779B97F4A7C15


class FeatureSpace(NamedTuple):
    """Feature hashing settings: the number of buckets and whether to include bigrams."""

    num_features: int = 1 << 18
    max_ngram: int = 1


def _word_tokens(word: bytes) -> list[str]:
    return _TOKEN.findall(word.decode(errors="replace").lower())


def _word_hashes(word: bytes) -> bytes:
    return b"".join(
        [hashlib.md5(token.encode()).digest()[:4] for token in _word_tokens(word)]
    )


class _EncodedWords:
    """A batch of texts split on whitespace (which no token spans) and dictionary-encoded."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = word_lists.flatten().dictionary_encode()
        self._text_offsets = word_lists.offsets.to_numpy()
        self._places = encoded.indices
        self.distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )

    def expand(self, values_by_word: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
        """Look up the list for each word occurrence and return flattened row indices and values."""
        lists = values_by_word.take(self._places)
        lengths = np.diff(lists.offsets.to_numpy()[self._text_offsets])
        return np.repeat(np.arange(len(lengths)), lengths), lists.flatten()


class _Hasher:
    """Token hasher with an LRU word cache shared across a task's batches."""

    @cached_property
    def _hashes_of(self) -> Callable[[bytes], bytes]:
        return lru_cache(_WORD_CACHE_SIZE)(_word_hashes)

    def __call__(self, words: _EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each token occurrence, in input order."""
        packed = list(map(self._hashes_of, words.distinct))
        end_offsets = (
            np.cumsum(np.fromiter(map(len, packed), np.int64)) // _HASH_TYPE.itemsize
        )
        values = np.frombuffer(b"".join(packed), _HASH_TYPE).astype(np.int64)
        rows, hashes = words.expand(
            pa.ListArray.from_arrays(np.append(0, end_offsets), values)
        )
        return rows, hashes.to_numpy()


def _count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct pairs from two 32-bit arrays in ascending order, with their counts."""
    pairs, counts = np.unique(first << 32 | second, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _assign_buckets(
    rows: np.ndarray, hashes: np.ndarray, space: FeatureSpace
) -> tuple[np.ndarray, ...]:
    """Return the row index and hash bucket of each unigram and, if enabled, each bigram."""
    if space.max_ngram == 2:
        same_row = rows[1:] == rows[:-1]
        bigrams = (hashes[:-1] << 32 | hashes[1:])[same_row].view(np.uint64)
        bigram_hashes = (bigrams * np.uint64(_PAIR_MULTIPLIER) >> np.uint64(32)).astype(
            np.int64
        )
        rows = np.concatenate([rows, rows[1:][same_row]])
        hashes = np.concatenate([hashes, bigram_hashes])
    return rows, hashes % space.num_features


def _l2_norms(rows: np.ndarray, counts: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the L2 norm of each row's count vector, or 1 for a row without tokens."""
    return np.sqrt(np.maximum(np.bincount(rows, counts * counts, n_rows), 1))


def _to_struct_lists(
    rows: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group entries into one list of structs per row. Entries must be sorted by row index."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, entries)


def hashed_features(text: Column, space: FeatureSpace) -> Column:
    """Hash text into an L2-normalised sparse feature vector.

    Entries are ``(bucket_no, n_tokens, feature_value)`` structs, sorted by bucket.
    """
    hasher = _Hasher()

    @F.arrow_udf(
        "array<struct<bucket_no: int, n_tokens: bigint, feature_value: double>>"
    )
    def extract_features(texts: pa.Array) -> pa.Array:
        rows, buckets, counts = _count_pairs(
            *_assign_buckets(*hasher(_EncodedWords(texts)), space)
        )
        return _to_struct_lists(
            rows,
            len(texts),
            bucket_no=buckets.astype(np.int32),
            n_tokens=counts,
            feature_value=counts / _l2_norms(rows, counts, len(texts))[rows],
        )

    return extract_features(text)


def hashed_tokens(text: Column, space: FeatureSpace) -> Column:
    """Return a text's distinct tokens as ``(token, bucket_no, n_occurrences, text_norm)``."""
    hasher = _Hasher()

    @F.arrow_udf(
        "array<struct<token: string, bucket_no: int, n_occurrences: bigint, text_norm: double>>"
    )
    def extract_distinct_tokens(texts: pa.Array) -> pa.Array:
        words = _EncodedWords(texts)
        token_rows, hashes = hasher(words)
        bucket_rows, _, bucket_counts = _count_pairs(
            *_assign_buckets(token_rows, hashes, space)
        )
        tokens_by_word = pa.array(
            list(map(_word_tokens, words.distinct)), pa.list_(pa.string())
        )
        tokens = words.expand(tokens_by_word)[1].dictionary_encode()
        token_buckets = np.empty(len(tokens.dictionary), np.int32)
        token_buckets[tokens.indices.to_numpy()] = hashes % space.num_features
        rows, token_indices, counts = _count_pairs(
            token_rows, tokens.indices.to_numpy()
        )
        return _to_struct_lists(
            rows,
            len(texts),
            token=tokens.dictionary.take(token_indices),
            bucket_no=token_buckets[token_indices],
            n_occurrences=counts,
            text_norm=_l2_norms(bucket_rows, bucket_counts, len(texts))[rows],
        )

    return extract_distinct_tokens(text)


def _dot_product(
    bucket_counts: tuple[np.ndarray, ...],
    weights: tuple[np.ndarray, np.ndarray],
    n_rows: int,
) -> np.ndarray:
    """Compute the dot product of each row's L2-normalised vector with sparse weights.

    Both ``bucket_counts`` and ``weights`` are expected to be sorted by bucket.
    """
    buckets, rows, counts = bucket_counts
    weight_buckets, values = weights
    if len(weight_buckets) == 0:
        return np.zeros(n_rows)
    indices = np.minimum(
        np.searchsorted(weight_buckets, buckets), len(weight_buckets) - 1
    )
    contributions = (
        np.where(weight_buckets[indices] == buckets, values[indices], 0.0) * counts
    )
    return np.bincount(rows, contributions, n_rows) / _l2_norms(rows, counts, n_rows)


def dot_products(
    text: Column, models: Sequence[tuple[FeatureSpace, Broadcast]]
) -> Column:
    """Return an array of dot products of the text's L2-normalised vector with each model's weights.

    The text is tokenised once for all models. Each broadcast variable holds two arrays: bucket
    indices in ascending order, and their weights.
    """
    hasher = _Hasher()

    @F.arrow_udf("array<double>")
    def compute_dot_products(texts: pa.Array) -> pa.Array:
        tokens = hasher(_EncodedWords(texts))
        counts_by_space = {}
        result = np.empty((len(texts), len(models)))
        for model_index, (space, weights) in enumerate(models):
            if space not in counts_by_space:
                rows, buckets = _assign_buckets(*tokens, space)
                counts_by_space[space] = _count_pairs(buckets, rows)
            result[:, model_index] = _dot_product(
                counts_by_space[space], weights.value, len(texts)
            )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(models)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return compute_dot_products(text)
