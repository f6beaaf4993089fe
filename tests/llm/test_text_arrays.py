"""Tests that Arrow batches are sliced and do not increase a reused worker's memory usage."""

import mmap
import platform
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from moodmill.llm.text_arrays import (
    MAX_BATCH_BYTES,
    BATCH_BYTES_CONF_KEY,
    iter_sliced_batches,
    text_udf,
)


def get_rss_megabytes() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 1e6


def test_slicing_preserves_rows_and_order():
    texts = ["", "a" * 50, "b", "", "c" * 9, "d" * 9, ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in iter_sliced_batches([batch[:0], batch], 10)
    ]
    assert len(slices) > 1 and all(slices)
    assert [text for batch_slice in slices for text in batch_slice] == texts


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_text_udf_limits_batch_bytes_for_long_texts(spark, request, own_limit):
    spark.conf.unset(BATCH_BYTES_CONF_KEY)
    request.addfinalizer(lambda: spark.conf.unset(BATCH_BYTES_CONF_KEY))
    if own_limit:
        spark.conf.set(BATCH_BYTES_CONF_KEY, own_limit)

    @text_udf("bigint", n_bytes=1 << 30)
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts_df = spark.range(0, 300, 1, 1).select(
        F.rpad("id", 100_000, "x").alias("text")
    )
    (largest_batch_bytes,) = texts_df.select(F.max(get_batch_bytes("text"))).first()
    assert largest_batch_bytes == pytest.approx(
        own_limit or MAX_BATCH_BYTES, abs=110_000
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="measures the GNU allocator"
)
def test_freed_batch_memory_is_released_to_os():
    original_backend = pa.default_memory_pool().backend_name
    for _ in iter_sliced_batches([pa.record_batch({"text": ["a"]})]):
        arrays = [np.ones(100_000, np.uint8) for _ in range(2000)]
        # Keep a few arrays alive to fragment the heap and prevent automatic trimming.
        arrays = arrays[99::100]
        rss_during_batch = get_rss_megabytes()
    assert get_rss_megabytes() < rss_during_batch - 100
    assert pa.default_memory_pool().backend_name == original_backend
