"""Parquet tables with atomic, idempotent batch writes, so replaying a batch is a no-op."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.plans.projection import literal_table
from moodmill.plans.ranking import last_per_key
from moodmill.sources import files

# Sorts before any streaming batch name.
_SEED_BATCH = "0-seed"


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one directory per named batch."""

    path: str
    schema: str

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Append the rows atomically, unless a batch with this name already exists."""
        with files.committed_once(
            df.sparkSession, f"{self.path}/{batch_name}"
        ) as staging_path:
            df.write.parquet(staging_path)

    def read(
        self, spark: SparkSession, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the named batches, or all by default. A table that was never written is empty."""
        if batch_names is None:
            paths = [self.path] if files.exists(spark, self.path) else []
        else:
            paths = [f"{self.path}/{name}" for name in batch_names]
        if not paths:
            return literal_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths, recursiveFileLookup=True)


class _Part(NamedTuple):
    """Metadata for one ``MergedTable`` data directory: its name, size and sort key range."""

    name: str
    n_bytes: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table of change batches, which ``merge`` reduces to the current rows.

    A small manifest tracks the live parts and the last batch, so no directory listing is needed
    and the cost per batch does not grow over time. Above ``max_parts``, the newest parts are
    compacted with older ones of similar size, so a row is rewritten only a logarithmic number of
    times. ``sort_key`` is an integer SQL expression that lets reads skip parts, files and pages.

    Batch names must be increasing, each batch must already be merged, and ``merge`` must accept
    its own output. Parts that are no longer live may be expired.
    """

    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    sort_key: str | None = None
    max_parts: int = 16

    def _state(self, spark: SparkSession) -> tuple[str, list[_Part]]:
        if not files.exists(spark, f"{self.path}/live.json"):
            return "", []
        manifest = json.loads(files.read_text(spark, f"{self.path}/live.json"))
        return manifest["last_batch"], [_Part(**part) for part in manifest["parts"]]

    def _commit(self, spark: SparkSession, last_batch: str, parts: list[_Part]) -> None:
        manifest = {
            "last_batch": last_batch,
            "parts": [part._asdict() for part in parts],
        }
        files.write_text(
            spark, f"{self.path}/live.json", json.dumps(manifest, indent=2)
        )

    def _write_part(self, df: DataFrame) -> list[_Part]:
        """Write an uncommitted part and return it in a list, or return ``[]`` for empty input."""
        name = files.unique_name()
        observation = Observation()
        key = F.expr(self.sort_key or "0")
        observed = df.observe(
            observation, F.min(key).alias("lowest"), F.max(key).alias("highest")
        )
        observed.write.parquet(part_path := f"{self.path}/parts/{name}")
        if observation.get["lowest"] is None:
            return []
        return [
            _Part(
                name, files.size_in_bytes(df.sparkSession, part_path), **observation.get
            )
        ]

    def _scan(self, spark: SparkSession, parts: list[_Part]) -> DataFrame:
        return BatchTable(f"{self.path}/parts", self.schema).read(
            spark, [p.name for p in parts]
        )

    def _compacted(self, spark: SparkSession, parts: list[_Part]) -> list[_Part]:
        start = len(parts) - 2
        while start and parts[start - 1].n_bytes <= 2 * sum(
            p.n_bytes for p in parts[start:]
        ):
            start -= 1
        merged = self.merge(self._scan(spark, parts[start:]))
        if self.sort_key:
            key = F.expr(self.sort_key)
            tiebreaker = F.xxhash64(*merged.columns)
            merged = merged.repartitionByRange(key, tiebreaker).sortWithinPartitions(
                key
            )
        return parts[:start] + self._write_part(merged)

    def has(self, spark: SparkSession, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        return batch_name <= self._state(spark)[0]

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Append a batch of changes atomically, unless it has already been committed."""
        spark = df.sparkSession
        last_batch, parts = self._state(spark)
        if batch_name > last_batch:
            parts += self._write_part(df)
            needs_compaction = len(parts) > self.max_parts
            self._commit(
                spark,
                batch_name,
                self._compacted(spark, parts) if needs_compaction else parts,
            )

    def seed(self, df: DataFrame) -> None:
        """Write the initial rows. This is a no-op if the table has already been written to."""
        self.write(df, _SEED_BATCH)

    def clear(self, spark: SparkSession) -> None:
        """Truncate the table. Replays of committed batches are still skipped."""
        self._commit(spark, self._state(spark)[0], [])

    def changes(
        self, spark: SparkSession, key_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Return the unmerged rows, optionally filtered to an inclusive sort key range."""
        parts = self._state(spark)[1]
        if key_range is None:
            return self._scan(spark, parts)
        overlapping_parts = [
            p for p in parts if p.highest >= key_range[0] and p.lowest <= key_range[1]
        ]
        return self._scan(spark, overlapping_parts).where(
            F.expr(self.sort_key).between(*key_range)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table's current rows."""
        parts = self._state(spark)[1]
        df = self._scan(spark, parts)
        return self.merge(df).select(*df.columns) if len(parts) > 1 else df


def make_sum_merge(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``key`` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in key)
        )

    return sum_by_key


class KeyedTable:
    """A ``MergedTable`` with upsert semantics that keeps each key's row from its latest batch."""

    def __init__(self, path: str, schema: str, key: Sequence[str]):
        self._table = MergedTable(
            path,
            f"{schema}, batch_name string",
            merge=lambda df: last_per_key(df, key, ["batch_name"]),
        )

    def upsert(self, df: DataFrame, batch_name: str) -> None:
        """Insert or replace rows. ``df`` must contain at most one row per key."""
        self._table.write(df.withColumn("batch_name", F.lit(batch_name)), batch_name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._table.read(spark).drop("batch_name")
