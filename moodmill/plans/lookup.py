"""Joins against lookup tables that are usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.plans.workspace import Materialized, materialize
from moodmill.sources import files

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_FILE_BYTES = 32 << 20

# Keys with at least this fraction of the rows are hot and get salted. There are at most 500.
HOT_KEY_FRACTION = 0.002
NUM_SALTS = 512


def can_broadcast(table: Materialized) -> bool:
    """Return whether a materialized table is within the broadcast row and file size limits."""
    size_bytes = files.size_in_bytes(table.rows.sparkSession, table.path)
    return table.n_rows <= MAX_BROADCAST_ROWS and size_bytes <= MAX_BROADCAST_FILE_BYTES


def broadcast_if_small(table: Materialized) -> DataFrame:
    """Hint a broadcast join if the table is small, otherwise sort-merge. Assumes no key skew."""
    return F.broadcast(table.rows) if can_broadcast(table) else table.rows.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame | Materialized,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows``, which may be skewed, to a table with one row per key.

    The table is materialized first to measure its size. If it is within the limits, it is
    broadcast and ``rows`` is not shuffled. Otherwise an extra pass over ``rows`` detects hot keys,
    which are salted across tasks, and the matching table rows are replicated for each salt.
    """
    materialized = table if isinstance(table, Materialized) else materialize(table)
    if can_broadcast(materialized):
        return rows.join(F.broadcast(materialized.rows), list(join_keys), how)

    key_hash = F.xxhash64(*join_keys)
    is_hot_key = key_hash.isin(
        rows.select(key_hash.alias("key"))
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    salted_df = rows.withColumn(
        "_salt", F.when(is_hot_key, F.spark_partition_id() % NUM_SALTS).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot_key, NUM_SALTS - 1).otherwise(0))
    replicated_df = materialized.rows.withColumn("_salt", F.explode(salts)).hint(
        "merge"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
