"""Corpus table loading and document-level transformations shared across jobs."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.plans.lookup import broadcast_if_small, lookup
from moodmill.plans.ranking import first_per_key
from moodmill.plans.workspace import Materialized, materialize
from moodmill.session import default_settings
from moodmill.sources import files
from moodmill.sources.tables import repartition_small_input, table_path

_DISK_SAVING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``conversations`` table in ``data_dir``."""
    path = table_path(data_dir, name)
    files.require_path(spark, path, "table")
    return repartition_small_input(spark.read.parquet(path), path)


def materialize_step(df: DataFrame) -> Materialized:
    """Write an intermediate result to the shared directory and clean up its shuffle files."""
    with default_settings(df.sparkSession, _DISK_SAVING_CONF):
        return materialize(df)


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing nulls with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def row_key(*columns: str) -> Column:
    """Build a composite row key from the id, text and ``columns``.

    The key distinguishes rows even when ids are duplicated or null. Keys sort by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.zeroifnull(document_id()).alias("id"),
        F.xxhash64("text", F.to_json(F.struct("doc_id", *columns))).alias("content"),
    ).alias("row_key")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a ``row_key``."""
    return F.when(~key["anonymous"], key["id"])


def filter_kept_documents(
    documents: DataFrame, key: Column, keep_flags: DataFrame
) -> DataFrame:
    """Return the documents marked ``kept`` in ``keep_flags``, with all columns unchanged.

    ``keep_flags`` has one row per document, with its ``key`` in ``row_key``. Among rows that share
    a key, it may keep none, one or all.
    """
    flags_by_key = keep_flags.groupBy("row_key").agg(
        F.bool_or("kept").alias("keeps_one"), F.bool_and("kept").alias("keeps_all")
    )
    keys_to_filter = materialize_step(
        flags_by_key.where(~F.col("keeps_all")).drop("keeps_all")
    )
    flagged = lookup(
        documents.select(F.struct("*").alias("row"), key),
        keys_to_filter,
        ["row_key"],
        "left",
    )
    kept_df = flagged.where(F.isnull("keeps_one"))
    if not keys_to_filter.rows.where("keeps_one").isEmpty():
        kept_df = kept_df.unionByName(
            flagged.where("keeps_one").dropDuplicates(["row_key"])
        )
    return kept_df.select("row.*")


@dataclass(frozen=True)
class SampleLimit:
    """Limits on a training sample's document count and total text size."""

    max_rows: int = 5_000
    max_bytes: int = 16 << 20


def draw_sample(
    documents: DataFrame, eligible: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Collect a reproducible random sample of the documents listed in ``eligible``.

    ``eligible`` must be unique on ``doc_id``. The result has the columns of both DataFrames and is
    deduplicated by id.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled = materialize_step(eligible.orderBy(*sample_order).limit(limit.max_rows))
    joined = documents.join(broadcast_if_small(sampled), "doc_id")
    within_limit = joined.where(F.octet_length("text") <= limit.max_bytes)
    deduped = first_per_key(within_limit, ["doc_id"], [F.xxhash64(*documents.columns)])
    running_bytes = F.sum(F.octet_length("text")).over(Window.orderBy(*sample_order))
    return (
        deduped.withColumn("spent", running_bytes)
        .where(F.col("spent") <= limit.max_bytes)
        .toArrow()
    )


def labelled_sample(
    documents: DataFrame, labels: DataFrame, limit: SampleLimit
) -> pa.Table:
    """Sample documents whose 0/1 ``quality`` labels agree, returning that value as ``label``."""
    consistent_labels = (
        labels.select(document_id(), F.col("quality").cast("int"))
        .where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    return draw_sample(
        documents,
        consistent_labels.join(documents.select("doc_id"), "doc_id", "semi"),
        limit,
    )
