"""Release a new bundle version with updated decision thresholds."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.decisions import sentiment_label
from moodmill.models.bundle import Bundle, load_bundle, read_bundle, save_bundle
from moodmill.models.thresholds import choose_thresholds
from moodmill.operators.corpus import TRAIN, read_labelled_lines
from moodmill.operators.messages import ENRICHED_FIELDS, decode_events
from moodmill.operators.scoring import apply_error_fallback, predict
from moodmill.plans.workspace import run_folder
from moodmill.schemas import ENRICHED_SCHEMA, NEGATIVE, POSITIVE, PREDICTION_FIELDS
from moodmill.sources import files
from moodmill.sources.batches import BatchTable
from moodmill.sources.topics import archived_topic
from moodmill.streaming.runner import Batch, StreamRun


def find_thresholds_for_precision(
    lines: DataFrame, bundle: Bundle, min_precision_percent: int = 95
) -> tuple[float | None, float | None]:
    """Return the least strict positive and negative thresholds that meet the precision target.

    A threshold is None if no candidate meets the target on the labelled lines.
    """
    thresholds = choose_thresholds(
        lines.withColumn("corpus_file", F.lit(TRAIN)), [bundle], min_precision_percent
    )
    by_side = dict(thresholds.select("side", "threshold").collect())
    return by_side[POSITIVE], by_side[NEGATIVE]


def release_bundle_with_thresholds(
    bundle: Bundle,
    path: str,
    version: str,
    pos_threshold: float | None = None,
    neg_threshold: float | None = None,
) -> Bundle:
    """Save a copy of a bundle with updated thresholds to a new directory, then reload it.

    Omitted thresholds keep their current values. The original bundle is not modified.
    """
    spark = bundle.weights.sparkSession
    if version == bundle.model_version:
        raise ValueError(f"other thresholds need another version than {version!r}")
    if files.children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    overrides = {"pos_threshold": pos_threshold, "neg_threshold": neg_threshold}
    thresholds = {name: value for name, value in overrides.items() if value is not None}
    if not all(0 <= value <= 1 for value in thresholds.values()):
        raise ValueError(f"thresholds are probabilities, unlike {thresholds}")
    save_bundle(
        replace(bundle, model_version=version, valid_from=None, **thresholds), path
    )
    return load_bundle(spark, path)


def relabelled_events_table(output_path: str) -> BatchTable:
    """Return the table of relabelled events, with the original bundle's label as ``old_label``."""
    return BatchTable(
        output_path, f"record_id bigint, {ENRICHED_SCHEMA}, old_label string"
    )


def start_released_enrichment(
    records: DataFrame,
    released: Bundle,
    original: Bundle,
    output_path: str,
    run: StreamRun,
) -> StreamingQuery:
    """Start a stream that writes enriched events to ``relabelled_events_table(output_path)``.

    Both bundles share a model, so each text is scored only once.
    """
    old_label = sentiment_label(
        F.col("p_pos"), original.pos_threshold, original.neg_threshold
    )

    def enrich_batch(batch: Batch) -> None:
        enriched = apply_error_fallback(predict(batch.rows, released))
        events = enriched.select(
            "record_id", *ENRICHED_FIELDS, old_label.alias("old_label")
        )
        relabelled_events_table(output_path).write(events, batch.name)

    return run.start(decode_events(records).drop("value"), enrich_batch)


def release_thresholds_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the served model with thresholds for 95% precision, and stream the raw topic."""
    run_dir = run_folder(spark, "release")
    original = read_bundle(spark, data_dir)
    lines = read_labelled_lines(spark, data_dir).where(F.col("corpus_file") == TRAIN)
    version = f"{original.model_version}_p95"
    thresholds = find_thresholds_for_precision(lines, original, 95)
    released = release_bundle_with_thresholds(
        original, f"{run_dir}/bundle", version, *thresholds
    )
    records = archived_topic(data_dir).stream(spark)
    output_path = f"{run_dir}/events"
    run = StreamRun(f"{run_dir}/progress")
    start_released_enrichment(
        records, released, original, output_path, run
    ).awaitTermination()
    events = relabelled_events_table(output_path).read(spark)
    return events.select(
        "record_id",
        F.lit(released.pos_threshold).alias("pos_threshold"),
        F.lit(released.neg_threshold).alias("neg_threshold"),
        "old_label",
        *PREDICTION_FIELDS,
    )
