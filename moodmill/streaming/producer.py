"""Publish review CSV files as they arrive and track processed files in a ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.text import is_missing, strip
from moodmill.operators.events import reviews_to_events
from moodmill.operators.messages import publish_raw_events
from moodmill.plans.workspace import run_folder
from moodmill.sources.batches import BatchTable
from moodmill.sources.review_csv import RECORD_KEY, parse_csv_files, with_contents
from moodmill.sources.tables import (
    TABLE_SCHEMAS,
    repartition_small_input,
    stream_parquet,
    table_path,
)
from moodmill.sources.topics import FolderTopic, Topic
from moodmill.streaming.runner import Batch, StreamRun


def file_ledger(path: str) -> BatchTable:
    """Return the ledger of record, published event and default-value counts per processed file."""
    schema = (
        "file_id bigint, file_name string, n_records bigint, n_published bigint, "
        "n_customer_filled bigint, n_channel_filled bigint"
    )
    return BatchTable(path, schema)


def _build_ledger_rows(csv_files: DataFrame, records: DataFrame) -> DataFrame:
    has_text = strip(F.col("text")) != ""
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("n_records"),
        F.count_if(has_text).alias("n_published"),
        F.count_if(has_text & is_missing(F.col("customer_id"))).alias(
            "n_customer_filled"
        ),
        F.count_if(has_text & is_missing(F.col("channel"))).alias("n_channel_filled"),
    )
    return (
        csv_files.select("file_id", "file_name")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def start_producer(
    csv_files: DataFrame, topic: Topic, ledger_path: str, run: StreamRun
) -> StreamingQuery:
    """Publish the reviews from a stream of CSV files and record each file in the ledger.

    Event ids are seeded by the batch name, so if a replayed batch is published twice, its events
    keep the same ids and can be deduplicated.
    """
    ledger = file_ledger(ledger_path)

    def publish(batch: Batch) -> None:
        parsed = batch.with_rows(parse_csv_files(with_contents(batch.rows)))
        with parsed.cached():
            events = reviews_to_events(parsed.rows, RECORD_KEY, seed=batch.name)
            publish_raw_events(events, topic, batch.name)
            ledger.write(_build_ledger_rows(batch.rows, parsed.rows), batch.name)

    return run.start(csv_files, publish)


def stream_produce_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``review_files`` as a stream and return the ledger."""
    output = run_folder(spark, "producer")
    path = table_path(data_dir, "review_files")
    csv_files = repartition_small_input(
        stream_parquet(spark, path, TABLE_SCHEMAS["review_files"]), path
    )
    topic = FolderTopic(f"{output}/topic")
    run = StreamRun(f"{output}/progress")
    start_producer(csv_files, topic, f"{output}/ledger", run).awaitTermination()
    return file_ledger(f"{output}/ledger").read(spark).drop("file_name")
