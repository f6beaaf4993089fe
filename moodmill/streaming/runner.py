"""Shared runner for checkpointed streaming queries that process named micro-batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.plans.workspace import scratch_scope
from moodmill.session import default_settings
from moodmill.sources import files

# Skip compression: a batch is only cached for seconds, and its texts would not compress anyway.
_STREAM_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
# Keep state that grows with the number of events or customers on disk, off the executor heap.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Batch(NamedTuple):
    """A micro-batch. Names are stable across replays and sort in batch order."""

    rows: DataFrame
    number: int
    name: str

    def with_rows(self, rows: DataFrame) -> "Batch":
        """Return a copy of this batch with its rows replaced."""
        return self._replace(rows=rows)

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the rows for the duration of the block to avoid recomputing them per action."""
        self.rows.persist()
        try:
            yield
        finally:
            self.rows.unpersist()


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` the query processes all available data and stops. With one, such as
    ``"10 seconds"``, it keeps running.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[Batch], object],
        output_mode: str = "append",
        large_state: bool = False,
    ) -> StreamingQuery:
        """Start or resume a streaming query, calling ``handler`` on each micro-batch."""
        spark = stream.sparkSession
        stream_name = self._stream_name(spark)
        query: StreamingQuery | None = None

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with scratch_scope():
                    handler(Batch(batch_df, batch_id, f"{stream_name}-{batch_id:010d}"))
            finally:
                if query is not None and not query.isActive:
                    _abandon_batch(spark)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(handle_batch).trigger(**trigger)
        settings = _STREAM_SETTINGS | (_LARGE_STATE_SETTINGS if large_state else {})
        # A streaming query copies the session configuration when it starts.
        with default_settings(spark, settings):
            query = writer.start(
                outputMode=output_mode, checkpointLocation=self.checkpoint
            )
        return query

    def _stream_name(self, spark: SparkSession) -> str:
        """Get or create the unique stream name stored with the checkpoint.

        Batch ids restart at 0 with a new checkpoint. Without this name a sink would treat those
        batches as replays and discard them.
        """
        path = f"{self.checkpoint}/stream-name"
        if not files.exists(spark, path):
            files.write_text(spark, path, files.unique_name())
        return files.read_text(spark, path)


def _abandon_batch(spark: SparkSession) -> None:
    """Raise a JVM interrupt, which Spark treats as a clean stop, so that the batch is replayed.

    Stopping a query surfaces as an error in any in-flight write. A handler that tolerates errors
    would swallow it, and Spark would then commit the partially written batch.
    """
    thread = spark._jvm.Thread
    thread.currentThread().interrupt()
    thread.sleep(1)
