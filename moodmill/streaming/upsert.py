"""Maintain the latest row per event, with an initial load from the store and streaming upserts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.models.bundle import Bundle, read_bundle
from moodmill.operators.messages import decode_events
from moodmill.operators.scoring import enrich_events
from moodmill.plans.lookup import lookup
from moodmill.plans.ranking import last_per_key
from moodmill.plans.workspace import materialize, run_folder
from moodmill.schemas import (
    ENRICHED_SCHEMA,
    EVENT_FIELDS,
    PREDICTION_FIELDS,
    RECORD_SCHEMA,
)
from moodmill.sources import files, rewrite
from moodmill.sources.batches import BatchTable, MergedTable
from moodmill.sources.tables import read_table
from moodmill.sources.topics import archived_topic
from moodmill.streaming.runner import Batch, StreamRun

FROM_STORE, FROM_STREAM = "store", "stream"

_SCHEMA = f"origin string, origin_id bigint, updated_at timestamp, {ENRICHED_SCHEMA}"


def _precedence(prefix: str = "") -> Column:
    """Build the version sort key. It is a total order, so batch boundaries don't affect results."""
    is_streamed = (F.col(f"{prefix}origin") == FROM_STREAM).alias("is_streamed")
    return F.struct(f"{prefix}updated_at", is_streamed, f"{prefix}origin_id")


def _newest(versions: DataFrame) -> DataFrame:
    return last_per_key(versions, ["event_id"], [_precedence()])


def _to_event_versions(
    df: DataFrame, origin: str, id_col: str, time_col: str, *extra_cols: str
) -> DataFrame:
    return df.where(F.isnotnull("event_id")).select(
        F.lit(origin).alias("origin"),
        F.col(id_col).alias("origin_id"),
        F.col(time_col).alias("updated_at"),
        *EVENT_FIELDS,
        *extra_cols,
    )


@dataclass(frozen=True)
class CurrentReviews:
    """The latest version of each event, with its origin and update time.

    ``table_path`` is a plain Parquet table with one row per event. A running stream writes its
    micro-batches to a change log, which ``read`` merges on read and ``fold`` compacts into the table.
    """

    output: str

    @property
    def table_path(self) -> str:
        """Path to the base Parquet table."""
        return f"{self.output}/current"

    @property
    def log(self) -> MergedTable:
        """Change log with the latest streamed version of each event since the last compaction."""
        return MergedTable(f"{self.output}/_changes", _SCHEMA, _newest)

    def _table(self, spark: SparkSession) -> DataFrame:
        rewrite.require_no_pending_rewrite(spark, self.table_path)
        return spark.read.schema(_SCHEMA).parquet(self.table_path)

    def seed(self, stored_df: DataFrame) -> None:
        """Initialize the base table from the stored reviews, unless it already exists."""
        if not files.exists(stored_df.sparkSession, self.table_path):
            versions = _to_event_versions(
                stored_df, FROM_STORE, "store_id", "stored_at", *PREDICTION_FIELDS
            )
            with files.committed_once(
                stored_df.sparkSession, self.table_path
            ) as staging_path:
                _newest(versions).write.parquet(staging_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row per event, including uncompacted changes."""
        changes_df = self.log.changes(spark)
        base_df = self._table(spark)
        return (
            base_df
            if changes_df.isEmpty()
            else _newest(base_df.union(changes_df)).select(base_df.columns)
        )

    def fold(self, spark: SparkSession) -> None:
        """Compact the change log by rewriting files with outdated rows and appending new events.

        The stream must not be running. An interrupted compaction is safe to retry.
        """
        rewrite.apply_pending_renames(spark, self.table_path)
        changes = materialize(
            self.log.read(spark).select("event_id", F.struct("*").alias("new"))
        )
        if not changes.n_rows:
            return
        is_outdated = F.coalesce(_precedence("new.") > _precedence(), F.lit(False))

        def apply_updates(df: DataFrame) -> DataFrame:
            updated_cols = {
                name: F.when(is_outdated, F.col("new")[name]).otherwise(F.col(name))
                for name in changes.rows.schema["new"].dataType.names
            }
            return lookup(df, changes, ["event_id"], "left").withColumns(updated_cols)

        base_df = self._table(spark).withColumn("file", files.source_file())
        joined_df = lookup(base_df, changes, ["event_id"])
        matched_df = materialize(
            joined_df.select("event_id", "file", is_outdated.alias("is_outdated"))
        ).rows
        outdated_files = (
            matched_df.where("is_outdated").select("file").distinct().collect()
        )
        rewrite.rewrite_files(
            spark,
            self.table_path,
            sorted(file for (file,) in outdated_files),
            apply_updates,
        )
        inserts_df = changes.rows.join(matched_df, "event_id", "anti")
        rewrite.append_files(inserts_df.select("new.*"), self.table_path)
        self.log.clear(spark)


def unkeyed_records_table(output_dir: str) -> BatchTable:
    """Return the dead-letter table for records without an event ID."""
    return BatchTable(f"{output_dir}/unkeyed", RECORD_SCHEMA)


def start_upserts(
    records_df: DataFrame,
    stored_df: DataFrame,
    bundle: Bundle,
    output_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Seed ``CurrentReviews(output_dir)`` from the store and start upserting the enriched stream."""
    table = CurrentReviews(output_dir)
    table.seed(stored_df)

    def upsert_batch(batch: Batch) -> None:
        with batch.cached():
            latest_df = _newest(
                _to_event_versions(batch.rows, FROM_STREAM, "record_id", "appended_at")
            )
            table.log.write(enrich_events(latest_df, bundle), batch.name)
            unkeyed_df = batch.rows.where(F.isnull("event_id")).select(
                *records_df.columns
            )
            unkeyed_records_table(output_dir).write(unkeyed_df, batch.name)

    unkeyed_payload = F.when(F.isnull("event_id"), F.col("value"))
    return run.start(
        decode_events(records_df).withColumn("value", unkeyed_payload), upsert_batch
    )


def upsert_enriched_reviews(
    records_df: DataFrame,
    stored_df: DataFrame,
    bundle: Bundle,
    output_dir: str,
    run: StreamRun,
) -> DataFrame:
    """Upsert until the stream terminates, compact the change log, and return the base table."""
    start_upserts(records_df, stored_df, bundle, output_dir, run).awaitTermination()
    CurrentReviews(output_dir).fold(stored_df.sparkSession)
    return CurrentReviews(output_dir).read(stored_df.sparkSession)


def upsert_enriched_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of every event in the store or on the raw topic."""
    output_dir = run_folder(spark, "upsert")
    bundle = read_bundle(spark, data_dir)
    records_df = archived_topic(data_dir).stream(spark)
    run = StreamRun(f"{output_dir}/progress")
    stored_df = read_table(spark, data_dir, "stored_reviews")
    output_cols = [
        "event_id",
        "origin",
        "updated_at",
        "customer_id",
        "text",
        *PREDICTION_FIELDS,
    ]
    return upsert_enriched_reviews(
        records_df, stored_df, bundle, output_dir, run
    ).select(*output_cols)
