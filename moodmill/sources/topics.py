"""Message topics backed by Kafka, a JSON Lines directory, or a Parquet archive.

Every topic returns records matching ``schemas.RECORD_SCHEMA``, so jobs are independent of the
backend.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.schemas import RECORD_SCHEMA
from moodmill.sources import files
from moodmill.sources.tables import (
    file_stream,
    repartition_small_input,
    stream_parquet,
    table_path,
    task_slots,
)

EARLIEST, LATEST = "earliest", "latest"

# A Kafka record ID packs the offset into the low bits and the partition into the high bits.
_OFFSET_BITS = 48
_BATCH_RECORDS_PER_TASK = 500_000
_SKIPPING, _SKIPPED = "skipping", "skipped"


class Topic(ABC):
    """A log of keyless messages."""

    @abstractmethod
    def scan(self, spark: SparkSession) -> DataFrame:
        """Read all currently available records as a batch."""

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream records, starting from the earliest on the first run."""

    @abstractmethod
    def stream_from_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream records, skipping the existing backlog on the first run with this checkpoint."""

    @abstractmethod
    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish the ``value`` column as messages, blocking until all are written."""


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the spark-sql-kafka package.

    Delivery is at-least-once: a replayed batch is published again. ``client_settings``, such as
    ``security.protocol``, are passed to the Kafka client.
    """

    servers: str
    name: str
    max_records_per_batch: int | None = None
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _client_options(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{key}": value for key, value in settings.items()}

    def read_options(
        self, spark: SparkSession, starting_offsets: str
    ) -> dict[str, str]:
        """Return source options that use all cores even with few or skewed Kafka partitions."""
        return self._client_options() | {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka source rows to the common record schema."""
        partition_bits = F.shiftleft(F.col("partition").cast("bigint"), _OFFSET_BITS)
        return kafka_df.select(
            (partition_bits + F.col("offset")).alias("record_id"),
            F.col("partition").alias("topic_shard"),
            F.col("offset").alias("topic_offset"),
            F.col("timestamp").alias("appended_at"),
            "value",
        )

    def _subscribe(self, spark: SparkSession, starting_offsets: str) -> DataFrame:
        limit = (
            self.max_records_per_batch or task_slots(spark) * _BATCH_RECORDS_PER_TASK
        )
        options = self.read_options(spark, starting_offsets) | {
            "maxOffsetsPerTrigger": str(limit)
        }
        return self.as_records(spark.readStream.load(format="kafka", **options))

    def scan(self, spark: SparkSession) -> DataFrame:
        options = self.read_options(spark, EARLIEST)
        return self.as_records(
            spark.read.load(format="kafka", endingOffsets=LATEST, **options)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._subscribe(spark, EARLIEST)

    def stream_from_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        return self._subscribe(spark, LATEST)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        options = self._client_options() | {"topic": self.name}
        messages.select("value").write.save(format="kafka", **options)


@dataclass(frozen=True)
class _FileTopic(Topic):
    path: str
    max_files_per_batch: int | None = None

    @abstractmethod
    def _arriving(
        self, spark: SparkSession, max_files_per_batch: int | None
    ) -> DataFrame:
        """Return the topic's underlying file stream."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._arriving(spark, self.max_files_per_batch)

    def stream_from_latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Stream records, skipping the existing backlog on the first run with this checkpoint.

        File streams cannot seek, so a no-op query marks the backlog as processed. That query is
        rerun on each start until it has completed once. It is stateless, so only a stateless query
        can resume from its checkpoint.
        """
        marker_path = f"{checkpoint}/backlog"
        if not files.children(spark, checkpoint):
            files.write_text(spark, marker_path, _SKIPPING)
        if (
            files.exists(spark, marker_path)
            and files.read_text(spark, marker_path) == _SKIPPING
        ):
            writer = self._arriving(spark, None).writeStream.foreachBatch(
                lambda df, batch_id: None
            )
            noop_query = writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
            noop_query.awaitTermination()
            files.write_text(spark, marker_path, _SKIPPED)
        return self.stream(spark)


def _row_index_in_split(split: Column) -> Column:
    """Return each row's zero-based index in its input split, since streams have no row counter."""

    @F.arrow_udf("bigint")
    def line_number(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split, next_index = None, 0
        for batch in batches:
            splits = batch.to_numpy()
            positions = np.arange(len(batch))
            is_first = np.append(splits[0] != last_split, splits[1:] != splits[:-1])
            indices = positions - np.maximum.accumulate(
                np.where(is_first, positions, -next_index)
            )
            last_split = splits[-1]
            next_index = indices[-1] + 1
            yield pa.array(indices)

    # Mark as nondeterministic so that filters are not pushed down below the row numbering.
    return line_number.asNondeterministic()(split)


class FolderTopic(_FileTopic):
    """A topic backed by a JSON Lines directory. Publishing a batch is idempotent.

    Records have no offsets. Each gets its file's modification time and an ID derived from its file
    and position. IDs are stable across replays as long as Spark splits the file the same way.
    """

    @staticmethod
    def _as_records(lines: DataFrame) -> DataFrame:
        split = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
        return lines.select(
            F.shiftrightunsigned(
                F.xxhash64(split, _row_index_in_split(split)), 1
            ).alias("record_id"),
            F.lit(None).cast("int").alias("topic_shard"),
            F.lit(None).cast("bigint").alias("topic_offset"),
            F.col("_metadata.file_modification_time").alias("appended_at"),
            F.col("value").cast("binary").alias("value"),
        )

    def scan(self, spark: SparkSession) -> DataFrame:
        files.make_folder(spark, self.path)
        return self._as_records(spark.read.text(self.path, recursiveFileLookup=True))

    def _arriving(
        self, spark: SparkSession, max_files_per_batch: int | None
    ) -> DataFrame:
        files.make_folder(spark, self.path)
        return self._as_records(file_stream(spark, max_files_per_batch).text(self.path))

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        with files.committed_once(
            messages.sparkSession, f"{self.path}/{batch_name}"
        ) as staging_dir:
            messages.select("value").write.text(staging_dir)


class ArchivedTopic(_FileTopic):
    """A read-only Parquet archive of a topic's records, including their IDs and offsets."""

    def scan(self, spark: SparkSession) -> DataFrame:
        files.require_path(spark, self.path, "topic archive")
        records = spark.read.schema(RECORD_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        return repartition_small_input(records, self.path)

    def _arriving(
        self, spark: SparkSession, max_files_per_batch: int | None
    ) -> DataFrame:
        return stream_parquet(spark, self.path, RECORD_SCHEMA, max_files_per_batch)

    def stream(self, spark: SparkSession) -> DataFrame:
        records = super().stream(spark)
        return (
            records
            if self.max_files_per_batch
            else repartition_small_input(records, self.path)
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        raise PermissionError(f"the topic archive {self.path} is read-only")


def archived_topic(data_dir: str, name: str = "reviews_raw") -> ArchivedTopic:
    """Return one of the two archived topics in ``data_dir``."""
    return ArchivedTopic(table_path(data_dir, name))


def read_event_stream(
    spark: SparkSession, topic: Topic, checkpoint: str, starting_offsets: str = LATEST
) -> DataFrame:
    """Subscribe to a topic. ``starting_offsets`` applies only until offsets are checkpointed."""
    if starting_offsets == EARLIEST:
        return topic.stream(spark)
    if starting_offsets == LATEST:
        return topic.stream_from_latest(spark, checkpoint)
    raise ValueError(
        f"starting must be {EARLIEST!r} or {LATEST!r}, not {starting_offsets!r}"
    )
