"""Run a streaming job once over a data directory's raw topic. Used by the built-in queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodmill.models.bundle import Bundle, read_bundle
from moodmill.plans.workspace import run_folder
from moodmill.sources.topics import archived_topic
from moodmill.streaming.runner import StreamRun

# Takes a stream of records, a model bundle, an output directory and the run settings.
LiveJob = Callable[[DataFrame, Bundle, str, StreamRun], StreamingQuery]


def replay_raw_topic(spark: SparkSession, data_dir: str, start_job: LiveJob) -> str:
    """Replay the raw topic through a job with the served model and return the new output path."""
    bundle = read_bundle(spark, data_dir)
    output = run_folder(spark, "live")
    records = archived_topic(data_dir).stream(spark)
    start_job(
        records, bundle, output, StreamRun(f"{output}/progress")
    ).awaitTermination()
    return output
