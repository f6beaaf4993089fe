"""Compaction of the append-only store: deduplicate replayed events and partition by event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import is_failed
from moodmill.functions.times import event_time, utc_day
from moodmill.plans.ranking import last_per_key
from moodmill.plans.workspace import run_folder
from moodmill.sources.tables import read_table, write_table


def compact_review_store(store_df: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate by event ID, write the table partitioned by ``event_day``, and return it.

    Scored rows take precedence over failed ones, then the latest row is kept. Rows without an
    event ID are all retained. ``n_copies`` counts the original rows that each output row
    represents, accumulated across compactions.
    """
    copy_count = F.col("n_copies") if "n_copies" in store_df.columns else F.lit(1)
    fallback_key = F.when(F.isnull("event_id"), F.col("store_id"))
    df = store_df.withColumns({"own_key": fallback_key, "copies": copy_count}).drop(
        "n_copies"
    )
    deduplicated_df = last_per_key(
        df,
        ["event_id", "own_key"],
        [~is_failed(), "stored_at", "store_id"],
        F.sum("copies").alias("n_copies"),
    )
    output_df = deduplicated_df.select(
        *store_df.drop("n_copies", "event_day").columns,
        "n_copies",
        utc_day(event_time(F.col("timestamp_utc"))).alias("event_day"),
    )
    # Unlike repartition, rebalance lets AQE split a skewed day across multiple write tasks.
    return write_table(
        output_df.hint("rebalance", "event_day"), output_path, "event_day"
    )


def compact_review_store_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the store and read back the retained rows."""
    store_df = read_table(spark, data_dir, "stored_reviews")
    return compact_review_store(store_df, run_folder(spark, "compacted")).select(
        "store_id",
        "event_id",
        "event_day",
        "sentiment_label",
        "model_version",
        "n_copies",
    )
