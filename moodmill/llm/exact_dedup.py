"""Exact deduplication using a tree merge of sorted digest runs.

Each task sorts its row digests into runs. The runs are assigned to 2 ** b nodes, which exchange
them in binomial rounds: each node partitions its run by the next digest bits, sends each partition
to the partner with matching address bits, and merges the runs it receives. Each digest range is
thus reduced in its own tree, no node holds more than its share of the data, and a text with a
billion duplicates takes one entry per run. The rounds shuffle only digests; texts are compared
once, at the end.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.corpus import (
    doc_id_from_key,
    filter_kept_documents,
    read_corpus_table,
    row_key,
    materialize_step,
)
from moodmill.llm.text_arrays import as_bytes
from moodmill.plans.lookup import lookup
from moodmill.plans.workspace import Materialized
from moodmill.sources.tables import task_slots

ENTRIES_PER_NODE = 500_000

# Layout of a run entry. Integers are big-endian and unsigned so that entries sort bytewise.
# ``witness`` holds the text length and a second, independent hash to guard against collisions.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("witness", "V12"),
        ("anonymous", "?"),
        ("id", ">u8"),
        ("row_no", ">u8"),
        ("n_rows", ">u8"),
    ]
)
_SIGN_BIT = np.uint64(1 << 63)
_RUN_SCHEMA = "node int, run binary"
_GROUP_SCHEMA = (
    "digest binary, witness binary, keep_id bigint, keep_row bigint, group_size bigint"
)


def _normalise_whitespace(text: Column) -> Column:
    """Collapse consecutive ASCII whitespace to one space. Single spaces are not rewritten."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _witness(text: Column) -> Column:
    length = F.hex(F.octet_length(text))
    second_hash = F.hex(F.xxhash64(text))
    return F.unhex(F.concat(F.lpad(length, 8, "0"), F.lpad(second_hash, 16, "0")))


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries into a sorted run with the smallest id and total row count per verified digest.

    NumPy's stable sort detects presorted runs and only has to merge them.
    """
    merged = entries[
        np.argsort(entries.view(f"S{_ENTRY_DTYPE.itemsize}"), kind="stable")
    ]
    prev, curr = merged[:-1], merged[1:]
    is_duplicate = (prev["digest"] == curr["digest"]) & (
        prev["witness"] == curr["witness"]
    )
    group_starts = np.flatnonzero(np.append(True, ~is_duplicate))
    run = merged[group_starts]
    run["n_rows"] = np.add.reduceat(merged["n_rows"].astype(np.int64), group_starts)
    return run


def _partition_run(run: np.ndarray, node: int, n_bits: int, bits: range) -> pa.Table:
    """Partition a run among the nodes whose addresses differ from ``node`` only in ``bits``.

    Bit 0 is the most significant. The first ``n_bits`` of a digest determine its final node.
    """
    prefixes = (
        np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
        >> 32 - n_bits
    )
    mask = sum(1 << n_bits - 1 - bit for bit in bits)
    partners, starts = np.unique(node & ~mask | prefixes & mask, return_index=True)
    partitions = [run[a:b].tobytes() for a, b in pairwise([*starts, len(run)])]
    return pa.table(
        {"node": partners.astype(np.int32), "run": pa.array(partitions, pa.binary())}
    )


def _build_initial_runs(
    batches: Iterator[pa.RecordBatch], n_bits: int, bits: range
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        entries = np.empty(len(batch), _ENTRY_DTYPE)
        for name in ("digest", "witness"):
            entries[name] = np.frombuffer(
                b"".join(as_bytes(batch[name])), _ENTRY_DTYPE[name]
            )
        entries["anonymous"] = batch["anonymous"].to_numpy(zero_copy_only=False)
        entries["id"] = batch["id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        entries["row_no"], entries["n_rows"] = batch["row_no"].to_numpy(), 1
        yield from _partition_run(
            _merge_entries(entries), batch["node"][0].as_py(), n_bits, bits
        ).to_batches()


def _merge_received_runs(runs: pa.Table) -> np.ndarray:
    return _merge_entries(
        np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)
    )


def _extract_duplicate_groups(runs: pa.Table) -> pa.Table:
    run = _merge_received_runs(runs)
    duplicates = run[run["n_rows"] > 1]
    ids = (duplicates["id"] ^ _SIGN_BIT).view(np.int64)
    return pa.table(
        {
            "digest": pa.array(duplicates["digest"].tolist(), pa.binary()),
            "witness": pa.array(duplicates["witness"].tolist(), pa.binary()),
            "keep_id": pa.array(ids, mask=duplicates["anonymous"].copy()),
            "keep_row": duplicates["row_no"].astype(np.int64),
            "group_size": duplicates["n_rows"].astype(np.int64),
        }
    )


def _exchange(runs: DataFrame, n_bits: int, bits: range) -> DataFrame:
    """Run one intermediate round: merge each node's runs and repartition them by the next bits."""

    def merge_and_partition(received: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_received_runs(received), received["node"][0].as_py(), n_bits, bits
        )

    nodes = runs.repartitionById(1 << n_bits, "node").groupBy("node")
    return nodes.applyInArrow(merge_and_partition, _RUN_SCHEMA)


def _find_duplicate_groups(digests: Materialized, bits_per_round: int) -> DataFrame:
    """Return each duplicated digest with the row to keep and the group size."""
    n_nodes = max(
        digests.n_rows / ENTRIES_PER_NODE, task_slots(digests.rows.sparkSession) / 2, 16
    )
    n_bits = math.ceil(math.log2(n_nodes))
    first, *rest = (
        range(*bounds)
        for bounds in pairwise([*range(0, n_bits, bits_per_round), n_bits])
    )
    node = F.pmod(F.hash("row_no"), F.lit(1 << n_bits)).alias("node")
    leaves = digests.rows.select("digest", "witness", "row_key.*", "row_no", node).drop(
        "content"
    )
    runs = leaves.mapInArrow(
        partial(_build_initial_runs, n_bits=n_bits, bits=first), _RUN_SCHEMA
    )
    for bits in rest:
        runs = _exchange(runs, n_bits, bits)
    roots = runs.repartitionById(1 << n_bits, "node").groupBy("node")
    return roots.applyInArrow(_extract_duplicate_groups, _GROUP_SCHEMA)


def _verify_duplicate_texts(documents: DataFrame, copies: DataFrame) -> None:
    """Raise if rows in the same duplicate group have different normalised texts."""
    members = materialize_step(copies.select("row_key", "keep_row").distinct())
    texts = lookup(documents.select(row_key(), "text"), members, ["row_key"])
    text_counts = texts.groupBy("keep_row").agg(
        F.count_distinct(_normalise_whitespace("text")).alias("n")
    )
    if not text_counts.where(F.col("n") > 1).isEmpty():
        raise RuntimeError("different texts have the same SHA-256, xxHash64 and length")


def find_exact_duplicates(
    documents: DataFrame, bits_per_round: int = 3, compare_texts: bool = True
) -> DataFrame:
    """Return ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` per document.

    Texts are duplicates if they match after collapsing consecutive ASCII whitespace to one space.
    The row with the smallest id in each group is kept. Each round merges 2 ** ``bits_per_round``
    runs per node. Entries merge only if their digest, length and second hash all match;
    ``compare_texts`` also rereads the duplicates and compares them byte by byte.

    Null text is treated as empty, and long texts are not truncated. Repeated rows count as
    duplicates, and exactly one row per group is kept even if its id is not unique. Null ids sort
    last. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(row_key(), _normalise_whitespace("text").alias("text"))
    digests = materialize_step(
        texts.select(
            "row_key",
            F.monotonically_increasing_id().alias("row_no"),
            _digest("text").alias("digest"),
            _witness("text").alias("witness"),
        )
    )
    groups = materialize_step(_find_duplicate_groups(digests, bits_per_round))
    joined = lookup(digests.rows, groups, ["digest", "witness"], "left")
    is_unique = F.isnull("keep_row")
    doc_id = doc_id_from_key(F.col("row_key"))
    if compare_texts and groups.n_rows:
        _verify_duplicate_texts(documents, joined.where(~is_unique))
    return joined.select(
        doc_id.alias("doc_id"),
        F.when(is_unique, doc_id).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keep_row") == F.col("row_no"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(
    documents: DataFrame, compare_texts: bool = True
) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all their columns."""
    keep_flags = find_exact_duplicates(documents, compare_texts=compare_texts)
    return filter_kept_documents(documents, row_key(), keep_flags)


def exact_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
