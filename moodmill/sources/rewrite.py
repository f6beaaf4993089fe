"""Copy-on-write row updates for a plain directory, rewriting only the affected files.

New files are staged in a hidden directory and their pending renames are recorded in a journal, so
an interrupted commit is completed by the next run. Rewritten files keep their names and
modification times, so existing paths stay valid and streaming readers do not treat them as new.
"""

import json
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from moodmill.plans.lookup import lookup
from moodmill.plans.projection import literal_table
from moodmill.sources import files


def _journal_path(table_dir: str) -> str:
    return f"{table_dir}/_rewrites/pending.json"


def _read_pending_renames(spark: SparkSession, table_dir: str) -> list[list[str]]:
    if not files.exists(spark, _journal_path(table_dir)):
        return []
    return json.loads(files.read_text(spark, _journal_path(table_dir)))


def _checksum_path(path: str) -> str:
    """Return the path of Hadoop's local checksum file, which must stay in sync with the data."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/.{name}.crc"


def require_no_pending_rewrite(spark: SparkSession, table_dir: str) -> None:
    """Raise if renames are pending, since a reader could miss a file during the commit."""
    if _read_pending_renames(spark, table_dir):
        raise RuntimeError(
            f"{table_dir} is being rewritten; if that job has died, run it again"
        )


def apply_pending_renames(spark: SparkSession, table_dir: str) -> None:
    """Apply any pending renames in the journal, then clear it."""
    if not (renames := _read_pending_renames(spark, table_dir)):
        return
    for rename in renames:
        for staged_file, target in (map(_checksum_path, rename), rename):
            if files.exists(spark, staged_file):
                files.publish_file(spark, staged_file, target)
    files.write_text(spark, _journal_path(table_dir), "[]")


def _commit_renames(
    spark: SparkSession, table_dir: str, renames: list[tuple[str, str]]
) -> None:
    files.write_text(spark, _journal_path(table_dir), json.dumps(renames))
    apply_pending_renames(spark, table_dir)


def _new_staging_path(spark: SparkSession, table_dir: str) -> str:
    return f"{files.qualify_path(spark, table_dir)}/_rewrites/{files.unique_name()}"


def _get_single_file(spark: SparkSession, directory: str) -> str:
    (name,) = files.children(spark, directory)
    return f"{directory}/{name}"


def rewrite_files(
    spark: SparkSession,
    table_dir: str,
    paths: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    file_format: str = "parquet",
    **write_options: str,
) -> None:
    """Rewrite the given files by applying ``transform``, which must preserve all columns.

    Each row is written back to its source file. If all of a file's rows are dropped, it is
    replaced with an empty file.
    """
    if not paths:
        return
    df = spark.read.load(
        list(map(files.without_wildcards, paths)), file_format, mergeSchema=True
    )
    file_numbers = literal_table(
        spark, list(enumerate(paths)), "_file_no int, _file string"
    )
    numbered_df = lookup(
        df.withColumn("_file", files.source_file()), file_numbers, ["_file"]
    )
    updated_df = transform(numbered_df.drop("_file")).select(*df.columns, "_file_no")
    staging_dir = _new_staging_path(spark, table_dir)
    writer = updated_df.repartitionById(len(paths), "_file_no").write.partitionBy(
        "_file_no"
    )
    writer.save(staging_dir, file_format, maxRecordsPerFile=0, **write_options)

    @cache
    def get_empty_file() -> str:
        df.limit(0).write.save(f"{staging_dir}/empty", file_format, **write_options)
        return _get_single_file(spark, f"{staging_dir}/empty")

    renames = []
    for file_no, path in enumerate(paths):
        if not files.exists(
            spark, partition_dir := f"{staging_dir}/_file_no={file_no}"
        ):
            files.copy_file(spark, get_empty_file(), f"{partition_dir}/empty")
        files.copy_modification_time(
            spark, path, staged := _get_single_file(spark, partition_dir)
        )
        renames.append((staged, path))
    _commit_renames(spark, table_dir, renames)


def append_files(df: DataFrame, table_dir: str) -> None:
    """Append rows as new Parquet files directly under ``table_dir``."""
    spark = df.sparkSession
    df.write.parquet(staging_dir := _new_staging_path(spark, table_dir))
    names = files.children(spark, staging_dir)
    target = files.qualify_path(spark, table_dir)
    _commit_renames(
        spark, table_dir, [(f"{staging_dir}/{n}", f"{target}/{n}") for n in names]
    )
