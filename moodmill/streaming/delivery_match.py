"""Reconcile the raw and enriched topics to detect events that missed the enrichment deadline.

A stream-stream join would drop records behind its watermark, delay the most recent results, and
produce a many-to-many explosion on heavily duplicated event ids. Instead, each batch is saved as
narrow observation rows, and only the raw records it can affect are re-evaluated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.times import MINUTE_MICROS
from moodmill.operators.messages import decode_events
from moodmill.plans.lookup import lookup
from moodmill.plans.running import min_before, sum_before, with_running_totals
from moodmill.plans.workspace import run_folder
from moodmill.sources.batches import KeyedTable, MergedTable
from moodmill.sources.topics import archived_topic
from moodmill.streaming.runner import Batch, StreamRun

DEADLINE_MICROS = 10 * MINUTE_MICROS

_OBSERVATION_SCHEMA = "record_id bigint, event_id string, at bigint, is_answer boolean"


def match_table(output: str) -> KeyedTable:
    """Return the match table, which has one row per raw record with an event id.

    Each row holds the number of on-time responses (enriched records), the latency of the first
    one, and an overdue flag.
    """
    schema = "record_id long, event_id string, n_answers long, delay_micros long, overdue boolean"
    return KeyedTable(f"{output}/matches", schema, ["record_id"])


def _extract_observations(records: DataFrame, is_response: bool) -> DataFrame:
    events = decode_events(records, ["event_id"]).where(F.isnotnull("event_id"))
    timestamp = F.unix_micros("appended_at").alias("at")
    return events.select(
        "record_id", "event_id", timestamp, F.lit(is_response).alias("is_answer")
    )


def _match_deliveries(observations: DataFrame) -> DataFrame:
    """Count each raw record's on-time responses without a pairwise join.

    A running count of responses is computed per event in reverse time order. Each raw record
    samples it just past its deadline and at its own timestamp. The difference is the number of
    responses in that interval.
    """
    deadline, response, request = range(3)
    kind = F.col("kind")

    def make_marker(kind_id: int, offset: int = 0) -> Column:
        return F.struct(
            (-F.col("at") - offset).alias("countdown"), F.lit(kind_id).alias("kind")
        )

    markers = F.when(F.col("is_answer"), F.array(make_marker(response))).otherwise(
        F.array(make_marker(deadline, DEADLINE_MICROS), make_marker(request))
    )
    running_totals = with_running_totals(
        observations.select("record_id", "event_id", F.inline(markers)),
        ["event_id"],
        ["countdown", "kind", "record_id"],
        answers=sum_before(F.when(kind == response, 1)),
        next_answer_at=min_before(F.when(kind == response, -F.col("countdown"))),
    ).where(kind != response)
    n_responses = F.max("answers") - F.min("answers")
    return running_totals.groupBy("record_id", "event_id").agg(
        n_responses.alias("n_answers"),
        F.when(n_responses > 0, F.min("next_answer_at") + F.max("countdown")).alias(
            "delay_micros"
        ),
        (n_responses == 0).alias("overdue"),
    )


def _save_batch_and_load_history(
    history: MergedTable, batch: Batch, start: int, end: int
) -> DataFrame:
    """Save a batch and return it with the earlier observations needed to recompute its matches."""
    history.write(batch.rows, batch.name)
    time_range = start - DEADLINE_MICROS, end + DEADLINE_MICROS
    observations = history.changes(batch.rows.sparkSession, time_range)
    candidates = observations.where(F.col("is_answer") | (F.col("at") <= end))
    return lookup(candidates, batch.rows.select("event_id").distinct(), ["event_id"])


def start_delivery_match(
    raw: DataFrame, enriched: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain ``match_table(output)``, regardless of how the two streams interleave."""
    history = MergedTable(f"{output}/sightings", _OBSERVATION_SCHEMA, sort_key="at")
    matches = match_table(output)

    def update_matches(batch: Batch) -> None:
        with batch.cached():
            start, end = batch.rows.agg(F.min("at"), F.max("at")).first()
            if start is not None:
                matches.upsert(
                    _match_deliveries(
                        _save_batch_and_load_history(history, batch, start, end)
                    ),
                    batch.name,
                )

    return run.start(
        _extract_observations(raw, False).union(_extract_observations(enriched, True)),
        update_matches,
    )


def stream_delivery_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics and report whether each raw record was enriched within ten minutes."""
    output = run_folder(spark, "delivery-match")
    raw = archived_topic(data_dir).stream(spark)
    enriched = archived_topic(data_dir, "reviews_enriched").stream(spark)
    start_delivery_match(
        raw, enriched, output, StreamRun(f"{output}/progress")
    ).awaitTermination()
    return match_table(output).read(spark)
