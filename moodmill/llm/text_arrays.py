"""Words, n-grams and sparse vectors of the texts in an Arrow batch, as NumPy arrays."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A batch lies outside the heap several times over, in the executor and in its Python worker.
MAX_BATCH_BYTES = 2 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Working arrays are some fifty times the size of their text, so a batch is taken in slices.
SLICE_BYTES = 1 << 19
# The odd 64-bit multiplier of Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless it has a limit of its own.

    The setting stays, since a frame is run only after the call that built it. It changes no result.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Stretches of whole texts, each at most one text longer than ``n_bytes``."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // n_bytes)) + 1
    return (slice(*stretch) for stretch in pairwise([0, *cuts.tolist(), len(texts)]))


@contextmanager
def working_memory() -> Iterator[None]:
    """Let Arrow share NumPy's allocator in the block, and then give the system back what is free.

    Spark's Python processes outlive a job, and each allocator in them would otherwise hold on to
    the most that it ever needed.
    """
    usual = pa.default_memory_pool()
    shared = pa.system_memory_pool()
    pa.set_memory_pool(shared)
    try:
        yield
    finally:
        # PyArrow releases the current pool, whichever one it is asked to.
        for pool in (shared, usual):
            pa.set_memory_pool(pool)
            pool.release_unused()


def iter_sliced_batches(
    batches: Iterator[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """A task's rows in non-empty slices by the size of their ``text``."""
    for batch in filter(len, batches):
        with working_memory():
            yield from (batch[part] for part in slice_by_bytes(batch["text"], n_bytes))


def text_udf(return_type: str, n_bytes: int = SLICE_BYTES) -> Callable:
    """Make a column function of one that takes a slice of non-null texts and further arrays."""

    def decorate(compute: Callable[..., pa.Array]) -> Callable[..., Column]:
        def by_slices(*arrays: pa.Array) -> pa.Array:
            parts = slice_by_bytes(arrays[0], n_bytes)
            with working_memory():
                return pa.concat_arrays(
                    [compute(*(a[part] for a in arrays)) for part in parts]
                )

        limit_arrow_batch_size(SparkSession.active())
        by_slices.__name__ = compute.__name__
        return F.arrow_udf(by_slices, return_type)

    return decorate


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per row from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def as_bytes(values: pa.Array) -> np.ndarray:
    """Strings or binaries as an array of ``bytes`` objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Symbols:
    """The words or characters of some texts in order, as 64-bit values with their text's row."""

    values: np.ndarray
    rows: np.ndarray
    n_rows: int

    def count(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How many symbols each text has, or how many of the chosen ones."""
        return np.bincount(self.rows[chosen], minlength=self.n_rows)

    def by_text(self) -> list[np.ndarray]:
        """The values of each text."""
        return [self.values[a:b] for a, b in pairwise([0, *np.cumsum(self.count())])]

    def window_starts(self, n: int) -> np.ndarray:
        """The places at which ``n`` symbols of one text begin."""
        last_rows = self.rows[n - 1 :]
        return np.flatnonzero(self.rows[: len(last_rows)] == last_rows)

    def ngrams(self, n: int) -> "Symbols":
        """A hash of every ``n`` consecutive symbols of a text."""
        hashes = np.full(max(len(self.values) - n + 1, 0), n, np.uint64)
        for shift in range(n):
            hashes += self.values[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        starts = self.window_starts(n)
        return Symbols(hashes[starts], self.rows[starts], self.n_rows)

    def count_repeated(self, n: int) -> np.ndarray:
        """How many symbols of each text lie in a window of ``n`` that it holds more than once."""
        windows = self.ngrams(n)
        within_text = windows.values + windows.rows.astype(np.uint64) * _MULTIPLIER
        codes = pa.array(within_text).dictionary_encode().indices.to_numpy()
        starts = self.window_starts(n)[np.bincount(codes)[codes] > 1]
        covered = np.zeros(len(self.values), bool)
        for shift in range(n):
            covered[starts + shift] = True
        return self.count(covered)


def hash_words(texts: pa.Array) -> Symbols:
    """The runs between ASCII white space, hashed. Each distinct word is hashed once."""
    by_text = pc.ascii_split_whitespace(texts)
    pieces = by_text.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    encoded = pieces.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )
    rows = pc.list_parent_indices(by_text).to_numpy()
    return Symbols(
        hashes[encoded.indices.to_numpy()[is_word]], rows[is_word], len(texts)
    )


def to_code_points(texts: pa.Array) -> Symbols:
    """The code points."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(texts).to_numpy()
    )
    return Symbols(points.astype(np.uint64), rows, len(texts))


def count_ascii(characters: Symbols, *alphabets: str) -> list[np.ndarray]:
    """For each alphabet of ASCII characters, how many of them every text has."""
    cells = characters.rows * 129 + np.minimum(characters.values, 128).astype(np.int64)
    histogram = np.bincount(cells, minlength=characters.n_rows * 129).reshape(-1, 129)
    return [histogram[:, list(alphabet.encode())].sum(axis=1) for alphabet in alphabets]


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many lines of each text hold a word, and how many of those repeat an earlier line."""
    lines = [list(filter(bytes.strip, text.split(b"\n"))) for text in as_bytes(texts)]
    n_lines = np.fromiter(map(len, lines), np.int64)
    return n_lines, n_lines - np.fromiter((len(set(own)) for own in lines), np.int64)


@dataclass(frozen=True)
class SparseVector:
    """Distinct feature numbers with their values."""

    features: np.ndarray
    values: np.ndarray


def hashed_vectors(kinds: list[Symbols], n_bits: int) -> list[SparseVector]:
    """Each text as a unit vector: the roots of the shares of its symbols in each hash bucket."""
    n_rows, mask = kinds[0].n_rows, (1 << n_bits) - 1
    keys = [
        k.rows.astype(np.int64) << n_bits | k.values.view(np.int64) & mask
        for k in kinds
    ]
    narrow = np.min_scalar_type(max(n_rows, 1) << n_bits)
    cells, counts = np.unique(np.concatenate(keys).astype(narrow), return_counts=True)
    rows = (cells >> n_bits).astype(np.int64)
    buckets = (cells & mask).astype(np.int32)
    values = np.sqrt(counts / np.bincount(rows, counts)[rows]).astype(np.float32)
    bounds = np.searchsorted(rows, np.arange(n_rows + 1))
    return [SparseVector(buckets[a:b], values[a:b]) for a, b in pairwise(bounds)]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 * (1 + np.tanh(margins / 2))
