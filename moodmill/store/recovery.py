"""Recovery jobs for the store and topics after lost batches or scorer outages."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import is_failed
from moodmill.functions.json_values import json_number
from moodmill.models.bundle import Bundle, read_bundle
from moodmill.operators.messages import (
    ENRICHED_FIELDS,
    decode_events,
    decode_json,
    json_message,
    publish_enriched_events,
    publish_raw_events,
    scan_event_log,
)
from moodmill.operators.scoring import apply_error_fallback, enrich_events
from moodmill.plans.lookup import can_broadcast, lookup
from moodmill.plans.ranking import first_per_key
from moodmill.plans.workspace import Materialized, materialize, run_folder
from moodmill.schemas import (
    EVENT_FIELDS,
    EVENT_TYPES,
    PREDICTION_FIELDS,
    PREDICTION_TYPES,
)
from moodmill.sources import files
from moodmill.sources.stores import ParquetStore, Repair, Store, write_documents
from moodmill.sources.tables import read_table, read_texts
from moodmill.sources.topics import FolderTopic, Topic, archived_topic

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The enriched records a backfill inserted, and the number skipped for a missing event id."""

    inserted: DataFrame
    n_inserted: int
    n_without_id: int


def _decode_earliest_records(records: DataFrame, event_ids: Materialized) -> DataFrame:
    """Return the earliest decoded record for each of the given event ids."""
    events = decode_events(records).select("record_id", "appended_at", *EVENT_FIELDS)
    key = ["event_id"]
    order = ["appended_at", "record_id"]
    if can_broadcast(event_ids):
        return first_per_key(
            events.join(F.broadcast(event_ids.rows), key, "semi"), key, order
        )
    # Deduplicate first so that a hot key cannot skew the join.
    return first_per_key(events, key, order).join(event_ids.rows, key, "semi")


def _generate_store_keys(stored: DataFrame) -> Column:
    """Generate unused store keys, negative where possible to avoid colliding with stream keys."""
    min_id, max_id = stored.agg(
        F.least(F.min("store_id"), F.lit(0)), F.max("store_id")
    ).first()
    offset = F.monotonically_increasing_id() + 1
    return min_id - offset if min_id > -(2**62) else max_id + offset


def backfill_missing_events(
    records: DataFrame, store: Store, bundle: Bundle
) -> BackfillResult:
    """Enrich and insert the earliest record of each event id missing from the store.

    Only ids are compared at first, so if few events are missing, only their texts are shuffled.
    """
    stored = store.read(records.sparkSession)
    counts = (
        decode_events(records, ["event_id"])
        .groupBy("event_id")
        .agg(F.count("*").alias("n"))
    )
    # Null ids are grouped into one row, which survives the anti join and holds their count.
    unmatched = materialize(
        counts.join(stored.select("event_id").distinct(), "event_id", "anti")
    )
    without_id = unmatched.rows.where(F.isnull("event_id")).collect()
    n_missing = unmatched.n_rows - len(without_id)
    n_without_id = sum(row.n for row in without_id)

    events = _decode_earliest_records(records, unmatched)
    missing = materialize(
        enrich_events(events, bundle).select("record_id", *ENRICHED_FIELDS)
    ).rows
    if n_missing > 0:
        keyed = missing.withColumn("record_id", _generate_store_keys(stored))
        write_documents(keyed, store, files.unique_name())
    logger.info(
        "inserted %d events, skipped %d records without an id", n_missing, n_without_id
    )
    return BackfillResult(missing, n_missing, n_without_id)


def rescore_failed_reviews(spark: SparkSession, store: Store, bundle: Bundle) -> Repair:
    """Rescore failed rows in place, replacing their fallback values with model predictions."""
    repair = store.repair(spark, lambda failed: enrich_events(failed, bundle))
    logger.info("read %d stored reviews and updated %d failed ones", *repair)
    return repair


def republish_stored_reviews(stored: DataFrame, topic: Topic) -> int:
    """Rebuild the enriched topic from stored rows, and return the number of messages."""
    n_published = publish_enriched_events(stored, topic, files.unique_name())
    logger.info("republished %d stored reviews", n_published)
    return n_published


def decode_enriched_events(records: DataFrame) -> DataFrame:
    """Decode enriched messages into typed rows, treating incomplete predictions as failed."""
    numeric = ("sentiment_score", "confidence")
    json_types = EVENT_TYPES | PREDICTION_TYPES | dict.fromkeys(numeric, "variant")
    casts = {
        name: json_number(F.col(name)).try_cast(PREDICTION_TYPES[name])
        for name in numeric
    }
    return apply_error_fallback(decode_json(records, json_types).withColumns(casts))


def _copy_store(spark: SparkSession, data_dir: str) -> ParquetStore:
    copy = ParquetStore(run_folder(spark, "store"))
    copy.insert(read_table(spark, data_dir, "stored_reviews"), files.unique_name())
    return copy


def backfill_missing_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store from the raw topic and return the inserted rows."""
    records = archived_topic(data_dir).scan(spark)
    bundle = read_bundle(spark, data_dir)
    backfill = backfill_missing_events(records, _copy_store(spark, data_dir), bundle)
    return backfill.inserted.select(
        "event_id", "record_id", "customer_id", *PREDICTION_FIELDS
    )


def rescore_failed_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with its failed rows rescored and flagged."""
    bundle = read_bundle(spark, data_dir)
    store = _copy_store(spark, data_dir)
    failed = store.read(spark).where(is_failed())
    failed_ids = materialize(failed.select("store_id", F.lit(True).alias("mark")))
    rescore_failed_reviews(spark, store, bundle)
    repaired = lookup(store.read(spark), failed_ids, ["store_id"], "left")
    rescored = F.isnotnull("mark").alias("rescored")
    return repaired.select("store_id", "event_id", *PREDICTION_FIELDS, rescored)


def republish_stored_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store to a new enriched topic and return each row's serialized message."""
    stored = read_texts(spark, data_dir, "stored_reviews")
    republish_stored_reviews(stored, FolderTopic(run_folder(spark, "enriched-topic")))
    keys = (F.when(F.isnotnull(name), name) for name in sorted(ENRICHED_FIELDS))
    return stored.select(
        "store_id",
        json_message(ENRICHED_FIELDS).alias("message"),
        F.concat_ws(",", *keys).alias("message_keys"),
    )


def publish_enriched_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the store to a new enriched topic and read back the decoded messages."""
    topic = FolderTopic(run_folder(spark, "enriched-topic"))
    republish_stored_reviews(read_texts(spark, data_dir, "stored_reviews"), topic)
    return decode_json(topic.scan(spark), EVENT_TYPES | PREDICTION_TYPES).select(
        *ENRICHED_FIELDS
    )


def publish_raw_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored events to a new raw topic for re-enrichment and read them back."""
    topic = FolderTopic(run_folder(spark, "raw-topic"))
    publish_raw_events(
        read_texts(spark, data_dir, "stored_reviews"), topic, files.unique_name()
    )
    return scan_event_log(spark, topic).select(*EVENT_FIELDS)


def apply_error_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched message's prediction, or the fallback if truncated or incomplete."""
    enriched = decode_enriched_events(
        archived_topic(data_dir, "reviews_enriched").scan(spark)
    )
    return enriched.select("record_id", "event_id", *PREDICTION_FIELDS)


def write_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a new store from the enriched topic and read it back."""
    store = ParquetStore(run_folder(spark, "store"))
    enriched = decode_enriched_events(
        archived_topic(data_dir, "reviews_enriched").scan(spark)
    )
    write_documents(enriched, store, files.unique_name())
    return store.read(spark).drop("stored_at")
