"""Read and write token ids as binary shards with random access to each document.

Directory layout:

- ``dictionary.zdict``, a Zstandard dictionary trained on serialized id arrays. It improves the
  compression of short documents, which have little context when compressed individually.
- ``shards/*.zst``, one frame per document, in ascending ``doc_id`` order. A frame holds
  little-endian 16-bit ids, or 32-bit ids if the vocabulary requires them.
- ``index/``, a Parquet table with each document's file, byte offset and length.
- ``manifest.json``, with the dictionary's SHA-256 and each shard's starting token offset. It is
  written last.

Each task attempt writes its own file, which is visible to readers only through the index that Spark
commits. A lost executor can leave an orphaned file but cannot corrupt the output. Executors open
the directory through PyArrow, so it may be on a shared mount, HDFS or an object store.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.corpus import (
    SampleLimit,
    document_id,
    document_text,
    draw_sample,
    read_corpus_table,
)
from moodmill.llm.text_arrays import limit_arrow_batch_size, iter_sliced_batches
from moodmill.llm.tokenizer import ENCODING_SLICE_BYTES, ID_TYPE, broadcast_encoder
from moodmill.plans.workspace import run_folder
from moodmill.sources import files

DICTIONARY_BYTES = 112 << 10
DICTIONARY_SAMPLE = SampleLimit(max_rows=1_000, max_bytes=3 << 20)
COMPRESSION_LEVEL = 3

_TOKENS_PER_READ = 1 << 21
_INDEX_SCHEMA = (
    "doc_id bigint, shard int, file string, byte_offset bigint, n_bytes bigint, "
    "start_in_shard bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, token_ids binary, n_bytes bigint"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata needed to read a directory of token files."""

    id_type: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str
    n_tokens: int
    shard_starts: list[int]


@dataclass(frozen=True)
class _Serializer:
    """Tokenizes texts and serializes each as an id array terminated by ``end_id``."""

    encoder: Broadcast
    end_id: int
    id_type: str

    def __call__(self, texts: pa.Array) -> list[bytes]:
        terminator = np.array([self.end_id], self.id_type).tobytes()
        encoded = self.encoder.value.encode(texts)
        return [ids.astype(self.id_type).tobytes() + terminator for ids in encoded]


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), location
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


def _open_output_stream(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_output_stream(path, compression=None)


def _open(uri: str) -> pa.NativeFile:
    file_system, path = _locate(uri)
    return file_system.open_input_file(path)


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw samples if there are too few."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _write_shards(
    sorted_texts: DataFrame, base_uri: str, serializer: _Serializer, dictionary: bytes
) -> DataFrame:
    """Write each partition as one shard, and return the index rows."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = iter_sliced_batches(batches, ENCODING_SLICE_BYTES)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        task = TaskContext.get()
        file_name = f"{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
        )
        byte_offset = token_offset = 0
        with _open_output_stream(f"{base_uri}/shards/{file_name}") as shard:
            for batch in chain([first_batch], sliced_batches):
                arrays = serializer(batch["text"])
                frames = list(map(compressor.compress, arrays))
                shard.write(b"".join(frames))
                n_bytes = np.fromiter(map(len, frames), np.int64)
                bytes_per_token = np.dtype(serializer.id_type).itemsize
                n_tokens = np.fromiter(map(len, arrays), np.int64) // bytes_per_token
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard": np.full(len(batch), task.partitionId(), np.int32),
                        "file": pa.repeat(file_name, len(batch)),
                        "byte_offset": byte_offset + np.cumsum(n_bytes) - n_bytes,
                        "n_bytes": n_bytes,
                        "start_in_shard": token_offset + np.cumsum(n_tokens) - n_tokens,
                        "n_tokens": n_tokens,
                    }
                )
                byte_offset += n_bytes.sum()
                token_offset += n_tokens.sum()

    limit_arrow_batch_size(sorted_texts.sparkSession)
    return sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA)


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    dictionary_sample: SampleLimit = DICTIONARY_SAMPLE,
) -> Manifest:
    """Tokenize every text, append ``end_id``, and write the ids to a new or empty directory.

    There is one shard per shuffle partition. The dictionary is trained on a sample limited by
    ``dictionary_sample``, which affects only the size of the files.

    A null or empty text is written as just ``end_id``, and a long text is still a single frame.
    Rows are not deduplicated. Null ids sort first, and ties on id are broken by a hash of the text.
    Other columns are ignored. Empty input produces a valid directory with no shards.
    """
    spark = documents.sparkSession
    if files.children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    base_uri = files.qualify_path(spark, path)
    encoder = broadcast_encoder(spark, tokenizer_file)
    id_type = "<u2" if max(encoder.value.largest_id, end_id) < 1 << 16 else "<u4"
    serializer = _Serializer(encoder, end_id, id_type)
    texts = documents.select(document_id(), document_text())

    sample = draw_sample(texts, texts.select("doc_id").distinct(), dictionary_sample)
    dictionary = _train_dictionary(serializer(sample["text"].combine_chunks()))
    files.make_folder(spark, f"{base_uri}/shards")
    with _open_output_stream(f"{base_uri}/dictionary.zdict") as file:
        file.write(dictionary)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    _write_shards(sorted_texts, base_uri, serializer, dictionary).write.parquet(
        f"{base_uri}/index"
    )

    token_counts = dict(
        _read_index(spark, base_uri).groupBy("shard").sum("n_tokens").collect()
    )
    shard_sizes = (
        token_counts.get(shard, 0) for shard in range(max(token_counts, default=-1) + 1)
    )
    *starts, n_tokens = accumulate(shard_sizes, initial=0)
    dictionary_sha256 = hashlib.sha256(dictionary).hexdigest()
    manifest = Manifest(
        id_type, end_id, encoder.value.sha256, dictionary_sha256, n_tokens, starts
    )
    files.write_text(spark, f"{base_uri}/manifest.json", json.dumps(asdict(manifest)))
    return manifest


def _read_index(spark: SparkSession, base_uri: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{base_uri}/index")


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows with contiguous frames so each group takes one moderately sized read."""
    shards = entries["shard"].to_numpy()
    offsets = entries["byte_offset"].to_numpy()
    ends = offsets + entries["n_bytes"].to_numpy()
    read_ids = np.cumsum(entries["n_tokens"].to_numpy()) // _TOKENS_PER_READ
    is_boundary = (
        (np.diff(shards) != 0) | (offsets[1:] != ends[:-1]) | (np.diff(read_ids) != 0)
    )
    return (
        entries[a:b]
        for a, b in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(entries)])
    )


def read_token_files(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read tokenized documents, fetching only those whose ``doc_id`` matches ``predicate``, if set.

    ``token_ids`` holds little-endian 32-bit ids, ``start`` is the document's global token offset,
    and ``n_bytes`` is its compressed size. A modified dictionary or frame raises an error.
    """
    base_uri = files.qualify_path(spark, path)
    files.require_path(spark, f"{base_uri}/manifest.json", "manifest of token files")
    manifest = Manifest(
        **json.loads(files.read_text(spark, f"{base_uri}/manifest.json"))
    )
    with _open(f"{base_uri}/dictionary.zdict") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"the dictionary in {path} is not the one that its shards were made with"
        )
    id_type = manifest.id_type
    shard_starts = spark.sparkContext.broadcast(manifest.shard_starts)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        ).decompress
        for entries in chain.from_iterable(
            map(_group_adjacent_frames, filter(len, batches))
        ):
            first_entry = entries[:1].to_pylist()[0]
            bounds = [0, *accumulate(entries["n_bytes"].to_pylist())]
            with _open(f"{base_uri}/shards/{first_entry['file']}") as shard:
                frames = shard.read_at(bounds[-1], first_entry["byte_offset"])
            arrays = [
                np.frombuffer(decompress(frames[a:b]), id_type)
                for a, b in pairwise(bounds)
            ]
            token_offset = shard_starts.value[first_entry["shard"]]
            yield pa.record_batch(
                {
                    "doc_id": entries["doc_id"],
                    "start": token_offset + entries["start_in_shard"].to_numpy(),
                    "n_tokens": np.fromiter(map(len, arrays), np.int64),
                    "token_ids": [ids.astype(ID_TYPE).tobytes() for ids in arrays],
                    "n_bytes": entries["n_bytes"],
                }
            )

    index = _read_index(spark, base_uri)
    filtered_index = index if predicate is None else index.where(predicate)
    by_shard = filtered_index.repartitionById(
        max(len(manifest.shard_starts), 1), "shard"
    )
    return by_shard.sortWithinPartitions("byte_offset").mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def token_files_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back their offsets, sizes and checksums."""
    path = run_folder(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
        "n_bytes",
    )
