"""Running sums, minima and maxima over skewed keys that may be too large for a single task.

A standard window sends all rows of a key to one task. This module samples the data to find hot
keys and the boundaries that split each into evenly sized slices. The window runs within each
slice, and its result is merged with the aggregate of the preceding slices. Sampling affects only
the partitioning; the results are exact.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import Materialized, materialize

MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 8
# Caps the sample size and both broadcasts, which hold one boundary and one totals row per slice.
MAX_SLICES = 1 << 17
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression, its aggregate function, and a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    unite: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over the preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def min_before(value: Column) -> RunningAggregate:
    """Define a running minimum over the preceding non-null values, or null if there are none."""
    return RunningAggregate(value, F.min, F.least)


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding non-null values, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_totals(
    rows: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, excluding the current row.

    ``key_cols`` must not contain nulls. ``order_by`` is ascending and should end with a
    tie-breaker column, since tied rows cannot be split across slices.
    """
    table = materialize(rows)
    boundaries = _compute_slice_boundaries(table, key_cols, order_by)
    if boundaries is None:
        sliced_df, window = table.rows, _preceding_rows_window(key_cols, order_by)
        carried_totals = dict.fromkeys(aggregates, F.lit(None))
    else:
        sliced_df = _with_carried_totals(
            _with_slice(table.rows, boundaries, key_cols, order_by),
            key_cols,
            aggregates,
        )
        # Repartition explicitly: narrow rows compress so well that AQE would coalesce the slices.
        sliced_df = sliced_df.repartition(
            _shuffle_partitions(rows), *key_cols, "_slice"
        )
        window = _preceding_rows_window([*key_cols, "_slice"], order_by)
        carried_totals = {name: F.col(f"_carried_{name}") for name in aggregates}
    return sliced_df.select(
        *rows.columns,
        *(
            agg.unite(
                agg.aggregate(agg.value).over(window), carried_totals[name]
            ).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _preceding_rows_window(
    key_cols: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class _SliceBoundaries:
    """Hot keys with their ascending boundary arrays in ``_cuts``, and the maximum array length."""

    keys: DataFrame
    longest: int


def _compute_slice_boundaries(
    table: Materialized, key_cols: Sequence[str], order_by: Sequence[str]
) -> _SliceBoundaries | None:
    """Estimate boundaries for keys larger than one slice, or return None if there are none."""
    spark = table.rows.sparkSession
    num_slices = min(_shuffle_partitions(table.rows) * SLICES_PER_PARTITION, MAX_SLICES)
    rows_per_slice = max(math.ceil(table.n_rows / num_slices), MIN_SLICE_ROWS)
    if table.n_rows <= rows_per_slice:
        return None
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sorted_samples = F.sort_array(F.collect_list(F.struct(*order_by)))
    boundaries_df = (
        table.rows.sample(stride / rows_per_slice, seed=0)
        .groupBy(*key_cols)
        .agg(
            F.filter(sorted_samples, lambda _, i: (i > 0) & (i % stride == 0)).alias(
                "_cuts"
            )
        )
        .where(F.size("_cuts") > 0)
    )
    # Collect once so that both downstream passes and any retried tasks use the same boundaries.
    arrow_table = boundaries_df.toArrow()
    if arrow_table.num_rows == 0:
        return None
    return _SliceBoundaries(
        spark.createDataFrame(arrow_table, boundaries_df.schema),
        max(map(len, arrow_table["_cuts"])),
    )


def _with_slice(
    rows: DataFrame,
    boundaries: _SliceBoundaries,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add a ``_slice`` index by binary search over each key's boundaries. Unsplit keys get null."""
    joined_df = rows.join(F.broadcast(boundaries.keys), list(key_cols), "left")
    sliced_df = joined_df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(boundaries.longest.bit_length())):
        candidate_slice = F.col("_slice") + (1 << bit)
        reaches_boundary = F.get("_cuts", candidate_slice - 1) <= F.struct(*order_by)
        # Catalyst would inline plain projections into a single expression of exponential size.
        updated_slice = F.coalesce(F.when(reaches_boundary, candidate_slice), "_slice")
        sliced_df = with_column_once(sliced_df, "_slice", updated_slice)
    return sliced_df.drop("_cuts")


def _with_carried_totals(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add ``_carried_<name>`` for each aggregate, computed over the key's preceding slices."""
    slice_totals_df = (
        sliced_df.where(F.isnotnull("_slice"))
        .groupBy(*key_cols, "_slice")
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    preceding_slices = _preceding_rows_window(key_cols, ["_slice"])
    carried_totals_df = slice_totals_df.select(
        *key_cols,
        "_slice",
        *(
            agg.aggregate(F.col(name)).over(preceding_slices).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return sliced_df.join(F.broadcast(carried_totals_df), [*key_cols, "_slice"], "left")
