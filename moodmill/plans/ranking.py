"""Select the first, last or top N rows per group, with map-side reduction before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark applies a rank filter before the shuffle only up to this rank
# (spark.sql.optimizer.windowGroupLimitThreshold).
MAX_RANK = 1000


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    select_row: Callable[[Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in key_cols))
    grouped_df = df.groupBy(*key_cols).agg(
        select_row(value_struct).alias("_winner"), *aggregates
    )
    return grouped_df.select(
        *key_cols, "_winner.*", *grouped_df.columns[len(key_cols) + 1 :]
    )


def first_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus any aggregates over all its rows."""
    return _deduplicate_by_key(
        df, key_cols, lambda row: F.min_by(row, F.struct(*order_by)), aggregates
    )


def last_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Return each key's last row by ``order_by``, plus any aggregates over all its rows."""
    return _deduplicate_by_key(
        df, key_cols, lambda row: F.max_by(row, F.struct(*order_by)), aggregates
    )


def top_per_group(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    size: int,
    rank_col: str,
    num_salts: int = 1,
) -> DataFrame:
    """Return the top ``size`` rows per group by ``order_by``, with a 1-based rank in ``rank_col``.

    Each input partition shuffles at most ``size`` rows per group, however large the group is.
    If that is still too many, as with a few groups read directly from a very large scan, set
    ``num_salts`` to spread each group's candidates over that many tasks for an extra top-N pass.
    """
    if size > MAX_RANK:
        raise ValueError(f"size must be at most {MAX_RANK}, not {size}")
    if num_salts > 1:
        salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
        df = top_per_group(
            salted_df, [*key_cols, "_salt"], order_by, size, rank_col
        ).drop("_salt")
    rank = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= size)
