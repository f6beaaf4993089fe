"""Erasure of selected customers' reviews from a Parquet store and topic archives.

A single pass finds the files with matching rows, and only those files are rewritten in place.
All other rows retain every column, so keys, offsets and message bytes stay valid.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.operators.messages import decode_events
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import union_all
from moodmill.plans.workspace import (
    Materialized,
    materialize,
    run_folder,
    scratch_scope,
)
from moodmill.schemas import RECORD_SCHEMA, STORE_SCHEMA
from moodmill.sources import files, rewrite
from moodmill.sources.batches import BatchTable
from moodmill.sources.tables import read_table, read_texts, table_path

logger = logging.getLogger(__name__)

_STORE_TABLE = "stored_reviews"
_ARCHIVE_TABLES = ("reviews_raw", "reviews_enriched")
# Maps each byte to a distinct character, so malformed text can be searched byte by byte.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


class ErasureResult(NamedTuple):
    """Erasure row counts for a dataset. Unattributable rows have no customer ID and are kept."""

    n_erased: int
    n_kept: int
    n_unattributable: int


def _scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rewrite.apply_pending_renames(spark, path)
    return BatchTable(path, schema).read(spark).withColumn("file", files.source_file())


def _erase_rows(
    path: str, df: DataFrame, key: Column, keys_to_erase: DataFrame
) -> ErasureResult:
    """Delete the rows under ``path`` whose ``key`` is in ``keys_to_erase``.

    ``df`` must contain the ``file``, ``customer_id`` and ``_key`` of every row in the dataset.
    """
    tombstones = materialize(
        keys_to_erase.toDF("_key").distinct().withColumn("_doomed", F.lit(True))
    )
    is_match = F.isnotnull("_doomed")
    group_cols = F.when(is_match, F.col("file")).alias("file"), F.isnull(
        "customer_id"
    ).alias("is_nameless")
    counts = (
        lookup(df, tombstones, ["_key"], "left").groupBy(*group_cols).count().collect()
    )

    def drop_matching_rows(file_df: DataFrame) -> DataFrame:
        return lookup(
            file_df.withColumn("_key", key), tombstones, ["_key"], "left"
        ).where(~is_match)

    affected_files = sorted({file for file, _, _ in counts if file})
    rewrite.rewrite_files(df.sparkSession, path, affected_files, drop_matching_rows)
    return ErasureResult(
        n_erased=sum(n for file, _, n in counts if file),
        n_kept=sum(n for file, _, n in counts if not file),
        n_unattributable=sum(
            n for file, has_null_id, n in counts if has_null_id and not file
        ),
    )


def _erase_from_store(path: str, customers: Materialized) -> ErasureResult:
    key = F.col("customer_id")
    df = _scan(customers.rows.sparkSession, path, STORE_SCHEMA).withColumn("_key", key)
    return _erase_rows(path, df, key, customers.rows.select("customer_id"))


def _extract_quoted_substrings(messages: DataFrame, max_inner_quotes: int) -> DataFrame:
    """Return each substring between two double quotes as ``id_bytes``, with its message's ``_key``.

    A substring may itself contain up to ``max_inner_quotes`` double quotes.
    """
    tokens = F.split(F.decode("value", _BYTE_PRESERVING_CHARSET), '"')
    start = F.col("first")
    n_tokens = F.col("n_pieces")
    substring = F.array_join(F.slice("pieces", start + 1, n_tokens), '"')
    return (
        messages.select("_key", tokens.alias("pieces"))
        .withColumn(
            "n_pieces", F.explode(F.sequence(F.lit(1), F.lit(max_inner_quotes + 1)))
        )
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.size("pieces"))))
        .where(start + n_tokens < F.size("pieces"))
        .select("_key", F.encode(substring, _BYTE_PRESERVING_CHARSET).alias("id_bytes"))
    )


def _erase_from_archive(path: str, customers: Materialized) -> ErasureResult:
    key = F.unhex(F.sha2("value", 256))
    events = decode_events(
        _scan(customers.rows.sparkSession, path, RECORD_SCHEMA), ["customer_id"]
    )
    malformed_value = F.when(F.col("malformed"), F.col("value")).alias("value")
    df = materialize(
        events.select("file", "customer_id", key.alias("_key"), malformed_value)
    ).rows

    max_quotes_expr = F.max(F.regexp_count("customer_id", F.lit('"')))
    max_quotes = customers.rows.agg(max_quotes_expr).first()[0] or 0
    parsed_ids = df.select(
        "_key", F.col("customer_id").cast("binary").alias("id_bytes")
    )
    candidates = parsed_ids.union(
        _extract_quoted_substrings(df.where(F.isnotnull("value")), max_quotes)
    )
    return _erase_rows(
        path, df, key, lookup(candidates, customers, ["id_bytes"]).select("_key")
    )


def erase_customers(
    customers: DataFrame, store_path: str, archive_paths: Sequence[str] = ()
) -> dict[str, ErasureResult]:
    """Erase all rows for the given ``customer_id`` values and return the row counts per path.

    IDs are matched exactly. A malformed message is erased if its bytes contain a listed ID directly
    enclosed in double quotes. Other rows without a customer ID are kept. Null, duplicate and
    unknown IDs have no effect, and the operation is idempotent. A missing path raises
    ``FileNotFoundError`` before any data is modified.
    """
    for path in (store_path, *archive_paths):
        files.require_path(customers.sparkSession, path, "dataset to erase from")
    distinct_ids = (
        customers.select(F.col("customer_id").cast("string")).dropna().distinct()
    )
    with scratch_scope():
        ids = materialize(
            distinct_ids.withColumn("id_bytes", F.col("customer_id").cast("binary"))
        )
        report = {store_path: _erase_from_store(store_path, ids)}
        report |= {
            path: _erase_from_archive(path, ids)
            for path in dict.fromkeys(archive_paths)
        }
    for path, counts in report.items():
        logger.info(
            "%s: erased %d rows and kept %d, of which %d name no customer",
            path,
            *counts,
        )
    return report


def erase_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase churned customers from copies of the store and both topics; return remaining rows."""
    work_dir = run_folder(spark, "erasure")
    tables = (_STORE_TABLE, *_ARCHIVE_TABLES)
    for name in tables:
        read_texts(spark, data_dir, name).write.parquet(table_path(work_dir, name))
    store_path, *archive_paths = (table_path(work_dir, name) for name in tables)
    churned_df = read_table(spark, data_dir, "churn_labels").where("churned")
    erase_customers(churned_df, store_path, archive_paths)

    output_cols = ["event_id", "customer_id", "text"]
    store_df = read_table(spark, work_dir, _STORE_TABLE).select(
        F.lit(_STORE_TABLE).alias("dataset"),
        F.col("store_id").alias("row_key"),
        F.lit(None).cast("bigint").alias("topic_offset"),
        *output_cols,
    )
    remaining_dfs = [store_df]
    for name in _ARCHIVE_TABLES:
        events = decode_events(read_table(spark, work_dir, name), output_cols)
        remaining_dfs.append(
            events.select(F.lit(name), "record_id", "topic_offset", *output_cols)
        )
    return union_all(remaining_dfs)
