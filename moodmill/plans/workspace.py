"""Shared storage for truncating lineage and for job output that has no explicit path."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from moodmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodmill-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/moodmill"


def run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared folder for a single job run."""
    return f"{shared_folder(spark)}/{job}-{files.unique_name()}"


class RowCounter:
    """Counts rows as they are written to a sink, avoiding a second scan."""

    def __init__(self, rows: DataFrame):
        self._observation = Observation()
        self.rows = rows.observe(self._observation, F.count("*").alias("n_rows"))

    @property
    def total(self) -> int:
        """The row count, available once an action on ``rows`` has finished."""
        return self._observation.get["n_rows"]


@dataclass(frozen=True)
class Materialized:
    """An intermediate result that was written to the shared folder."""

    rows: DataFrame
    n_rows: int
    path: str

    def renamed(self, *names: str) -> "Materialized":
        """Return a copy with only the first ``len(names)`` columns, renamed to ``names``."""
        return replace(
            self, rows=self.rows.select(self.rows.columns[: len(names)]).toDF(*names)
        )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so long-running streams don't leak files."""
    with ExitStack() as cleanup:
        cleanup.callback(_scratch_scope.reset, _scratch_scope.set(cleanup))
        yield


def materialize(rows: DataFrame) -> Materialized:
    """Write rows to the shared folder, where they survive executor loss, and read them back.

    Unlike a checkpoint, the materialized table supports column pruning and has a known size. It is
    deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, f"{shared_folder(spark)}/scratch")
    if (cleanup := _scratch_scope.get()) is not None:
        cleanup.callback(folder.remove)
    path = f"{folder.path}/rows"
    counter = RowCounter(rows)
    counter.rows.write.parquet(path)
    return Materialized(
        spark.read.schema(rows.schema).parquet(path), counter.total, path
    )
