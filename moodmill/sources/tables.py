"""Readers and writers for the data directory's Parquet tables, used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodmill.schemas import RECORD_SCHEMA, STORE_SCHEMA
from moodmill.sources import files

TABLE_SCHEMAS = {
    "corpus_lines": "line_id bigint, corpus_file string, value binary",
    "review_files": "file_id bigint, file_name string, content string",
    "review_rows": "row_id bigint, text string, label string, customer_id string, channel string",
    "reviews_raw": RECORD_SCHEMA,
    "reviews_enriched": RECORD_SCHEMA,
    "stored_reviews": STORE_SCHEMA,
    "predict_requests": "request_id bigint, received_at timestamp, body string",
    "churn_labels": "customer_id string, cohort string, churned boolean",
    "model_bundles": (
        "model_version string, classifier string, num_features int, intercept double, "
        "pos_threshold double, neg_threshold double, valid_from timestamp, max_ngram int"
    ),
    "model_weights": "model_version string, bucket_no int, weight double",
}

# Spark's minimum split size is 4 MB, but far less compressed text is enough to saturate a core.
_SMALLEST_SPLIT_BYTES = 4 << 20
_TEXT_BYTES_PER_TASK = 256 << 10
_BATCH_BYTES_PER_TASK = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory of part files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``. It may be a store or archive that a stream is writing to.

    Raises ``FileNotFoundError`` if the table does not exist.
    """
    path = table_path(data_dir, name)
    files.require_path(spark, path, "table")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        path, recursiveFileLookup=True
    )


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for text parsing or scoring, repartitioning if needed for parallelism."""
    return repartition_small_input(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if the scan of ``path`` would leave most cores idle.

    This applies to inputs under 2 MB per core and to single files with few row groups. Inputs that
    Spark can split well are returned unchanged.
    """
    spark = df.sparkSession
    size_bytes = files.size_in_bytes(spark, path)
    n_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _TEXT_BYTES_PER_TASK
    )
    n_splits = size_bytes // _SMALLEST_SPLIT_BYTES + 1
    n_nonempty_splits = min(n_splits, files.count_row_groups(spark, path) or n_splits)
    return df.repartition(n_tasks) if n_tasks >= 2 * n_nonempty_splits else df


def task_slots(spark: SparkSession) -> int:
    """Return the session's expected parallelism, even if its executors have not started yet."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def file_stream(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader with bounded micro-batches, oldest files first."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_batch is None:
        return reader.option(
            "maxBytesPerTrigger", task_slots(spark) * _BATCH_BYTES_PER_TASK
        )
    return reader.option("maxFilesPerTrigger", max_files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at or under ``path`` as a stream."""
    files.require_path(spark, path, "stream source")
    return file_stream(spark, max_files_per_batch).schema(schema).parquet(path)


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a Parquet table, replacing any previous output, and read it back."""
    with files.replacing(df.sparkSession, path) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(staging_dir)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df
