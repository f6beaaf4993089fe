"""Model migration: rescore the full review history into a new version of the store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.models.bundle import CANDIDATE_VERSION, Bundle, read_bundle
from moodmill.operators.scoring import enrich_events
from moodmill.plans.workspace import run_folder
from moodmill.schemas import STORE_SCHEMA
from moodmill.sources import files
from moodmill.sources.batches import BatchTable
from moodmill.sources.stores import FolderStore, ParquetStore, Store
from moodmill.sources.tables import repartition_small_input, table_path
from moodmill.streaming.runner import Batch, StreamRun

_OLD_PREDICTION_COLUMNS = {
    "old_version": "model_version",
    "old_label": "sentiment_label",
    "old_confidence": "confidence",
}


def _migrated_table(path: str) -> BatchTable:
    old_prediction_schema = (
        "old_version string, old_label string, old_confidence double"
    )
    return BatchTable(path, f"{STORE_SCHEMA}, {old_prediction_schema}")


def _as_folder_store(spark: SparkSession, store: Store, run: StreamRun) -> FolderStore:
    """Return a file-based store as is, or a database snapshot stored with the run's checkpoint."""
    if isinstance(store, FolderStore):
        return store
    snapshot = ParquetStore(f"{run.checkpoint}/snapshot")
    if not files.children(spark, snapshot.path):
        snapshot.insert(store.read(spark), files.unique_name())
    return snapshot


def start_migration(
    spark: SparkSession,
    store: Store,
    bundle: Bundle,
    target_path: str,
    run: StreamRun,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream that writes every stored row to the target with its old and new predictions.

    The source store is not modified. Its files are processed in micro-batches, so an interrupted
    migration resumes at the first unfinished batch and later runs process only new data. The
    target can be opened as a ``ParquetStore``. A database store is migrated from a snapshot taken
    on the first run.
    """
    source = _as_folder_store(spark, store, run)
    target = _migrated_table(target_path)

    def rescore_batch(batch: Batch) -> None:
        df = batch.rows.withColumns(
            {alias: F.col(name) for alias, name in _OLD_PREDICTION_COLUMNS.items()}
        )
        target.write(enrich_events(df, bundle), batch.name)

    source_df = source.stream(spark, files_per_batch)
    return run.start(repartition_small_input(source_df, source.path), rescore_batch)


def summarize_label_transitions(spark: SparkSession, migrated_path: str) -> DataFrame:
    """Summarize old-to-new label transitions in a migrated store, by previous model version."""
    migrated_df = _migrated_table(migrated_path).read(spark)
    old_cols = ["old_version", "old_label"]
    transitions = migrated_df.groupBy(
        *old_cols, F.col("sentiment_label").alias("new_label")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("old_confidence").alias("mean_old_confidence"),
        F.avg("confidence").alias("mean_new_confidence"),
    )
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*old_cols))
    return transitions.withColumn("share_of_old", share)


def migrate_store_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the store to the candidate model and summarize the label transitions."""
    work_dir = run_folder(spark, "migration")
    bundle = read_bundle(spark, data_dir, CANDIDATE_VERSION)
    store = ParquetStore(table_path(data_dir, "stored_reviews"))
    run = StreamRun(f"{work_dir}/progress")
    start_migration(spark, store, bundle, f"{work_dir}/edition", run).awaitTermination()
    return summarize_label_transitions(spark, f"{work_dir}/edition")
