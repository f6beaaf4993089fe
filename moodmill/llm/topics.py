"""Assign topics to unlabelled documents using spherical k-means over hashed word sketches.

Each sketch is centred on the mean of its language; otherwise documents would just cluster by
language. Every iteration scans all sketches and sums them as integers, so the topics do not depend
on partitioning. Centroids are initialised by clustering a sample, which saves most of the full
scans, and are then updated until convergence.
"""

import warnings
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm import text_arrays
from moodmill.llm.corpus import materialize_step
from moodmill.plans.lookup import lookup
from moodmill.plans.workspace import Materialized

SKETCH_SIZE = 64
_WORD_BITS = 20
_START_ROWS = 1 << 16
_ROWS_PER_TASK = 1 << 16


def word_sketch(text: Column) -> Column:
    """Hash a text's lower-cased words with random signs into ``SKETCH_SIZE`` signed bytes."""

    @text_arrays.text_udf("binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        word_hashes = text_arrays.hash_words(pc.ascii_lower(texts))
        sketches = []
        for vector in text_arrays.hashed_vectors([word_hashes], _WORD_BITS):
            signed_values = np.where(
                vector.features & SKETCH_SIZE, vector.values, -vector.values
            )
            bucket_sums = np.bincount(
                vector.features % SKETCH_SIZE, signed_values, SKETCH_SIZE
            )
            unit_vector = bucket_sums / (np.linalg.norm(bucket_sums) or 1)
            sketches.append(np.rint(127 * unit_vector).astype(np.int8).tobytes())
        return pa.array(sketches, pa.binary())

    return compute_sketches(text)


def _unpack_matrix(packed: pa.Array, dtype: type) -> np.ndarray:
    """Unpack one vector per row. Doubles keep these small integers, products and sums exact."""
    fixed = packed.cast(pa.binary(SKETCH_SIZE * np.dtype(dtype).itemsize))
    values = np.frombuffer(
        fixed.buffers()[1], dtype, (fixed.offset + len(fixed)) * SKETCH_SIZE
    )
    return values.reshape(-1, SKETCH_SIZE)[fixed.offset :].astype(np.float64)


def _centre_by_language(df: DataFrame, language: Column) -> DataFrame:
    """Subtract the per-language mean from each ``sketch`` and pack the result as int16."""

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["language"].dictionary_encode()
            groups, sketches = languages.indices.to_numpy(), _unpack_matrix(
                batch["sketch"], np.int8
            )
            sums = np.array(
                [np.bincount(groups, component) for component in sketches.T], np.int64
            )
            yield pa.record_batch(
                {
                    "language": languages.dictionary,
                    "n": np.bincount(groups),
                    "sums": list(sums.T),
                }
            )

    @F.arrow_udf("binary")
    def subtract_mean(sketches: pa.Array, means: pa.Array) -> pa.Array:
        centred = _unpack_matrix(
            sketches, np.int8
        ) - means.flatten().to_numpy().reshape(-1, SKETCH_SIZE)
        return pa.array(
            [vector.tobytes() for vector in centred.astype(np.int16)], pa.binary()
        )

    df = df.withColumn("language", language)
    schema = "language string, n bigint, sums array<bigint>"
    partial_sums = df.select("language", "sketch").mapInArrow(sum_by_language, schema)
    component_means = (
        partial_sums.select(
            "language", "n", F.posexplode("sums").alias("place", "total")
        )
        .groupBy("language", "place")
        .agg(F.rint(F.sum("total") / F.sum("n")).cast("tinyint").alias("entry"))
    )
    mean = F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"]
    joined = lookup(
        df,
        materialize_step(component_means.groupBy("language").agg(mean.alias("mean"))),
        ["language"],
    )
    return joined.withColumn("sketch", subtract_mean("sketch", "mean")).drop(
        "language", "mean"
    )


def _nearest_centroids(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return (vectors @ np.rint(2**20 * directions).T).argmax(axis=1)


def _cluster_sums(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Sum the vectors assigned to each centroid in ``directions``."""
    membership = np.eye(len(directions))[_nearest_centroids(vectors, directions)]
    return (membership.T @ vectors).astype(np.int64)


def _all_cluster_sums(centred: Materialized, directions: np.ndarray) -> np.ndarray:
    """Compute ``_cluster_sums`` over the full dataset."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(directions.shape, np.int64)
        for batch in batches:
            sums += _cluster_sums(_unpack_matrix(batch["sketch"], np.int16), directions)
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    totals = np.zeros(directions.shape)
    n_tasks = 1 + centred.n_rows // _ROWS_PER_TASK
    sketches = centred.rows.select("sketch").coalesce(n_tasks)
    partial_sums = sketches.mapInArrow(sum_partition, "cell bigint, total bigint")
    for flat_index, total in (
        partial_sums.groupBy("cell").sum("total").coalesce(n_tasks).collect()
    ):
        totals.flat[flat_index] = total
    return totals


def _sample_for_init(centred: Materialized) -> np.ndarray:
    """Collect a bounded, deterministic sample of the sketches, independent of partitioning."""
    row_hash = F.xxhash64(*centred.rows.columns)
    stride = 1 + centred.n_rows // _START_ROWS
    sample = (
        centred.rows.where(row_hash % stride == 0).orderBy(row_hash).limit(_START_ROWS)
    )
    return _unpack_matrix(
        sample.select("sketch").toArrow()["sketch"].combine_chunks(), np.int16
    )


def _run_kmeans(
    sum_clusters: Callable[[np.ndarray], np.ndarray],
    init: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[np.ndarray, float]:
    """Return the final centroids and the largest centroid shift in the last iteration."""
    centroids, shift = init, np.inf
    for _ in range(max_steps):
        prev_centroids = centroids
        sums = sum_clusters(centroids)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-9)
        shift = np.linalg.norm(centroids - prev_centroids, axis=1).max()
        if shift <= tolerance:
            break
    return centroids, shift


def with_topics(
    df: DataFrame, language: Column, n_topics: int, tolerance: float, max_steps: int
) -> DataFrame:
    """Cluster all rows and replace ``sketch`` with a ``topic`` column, numbered from "0".

    ``language`` must be a non-null string column and may have any cardinality. Iteration stops when
    no centroid (a unit vector) moves by more than ``tolerance``, or with a warning at ``max_steps``.
    """
    if not 1 <= n_topics <= SKETCH_SIZE:
        raise ValueError(
            f"the number of topics must be from 1 to {SKETCH_SIZE}, not {n_topics}"
        )
    centred, centroids = materialize_step(_centre_by_language(df, language)), np.eye(
        n_topics, SKETCH_SIZE
    )
    if centred.n_rows:
        sum_sample = partial(_cluster_sums, _sample_for_init(centred))
        sum_all_rows = partial(_all_cluster_sums, centred)
        initial_centroids, _ = _run_kmeans(sum_sample, centroids, tolerance, max_steps)
        centroids, shift = _run_kmeans(
            sum_all_rows, initial_centroids, tolerance, max_steps
        )
        if shift > tolerance:
            warnings.warn(
                f"topics still move by {shift:.2g} after {max_steps} steps",
                stacklevel=2,
            )

    @F.arrow_udf("string")
    def assign_topic(sketches: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(_unpack_matrix(sketches, np.int16), centroids)
        ).cast(pa.string())

    return centred.rows.withColumn("topic", assign_topic("sketch")).drop("sketch")
