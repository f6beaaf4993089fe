"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from urllib.parse import quote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _file_util(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")


def unique_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def source_file() -> Column:
    """Return each row's URL-decoded source file path, normalized across readers."""
    uri = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which the session never splits a file."""
    conf = spark._jsparkSession.sessionState().conf()
    return min(conf.filesOpenCostInBytes(), conf.filesMaxPartitionBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``FileNotFoundError`` if the path or glob pattern has no matches."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{what} not found: {path}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int | None:
    """Return the number of row groups in a Parquet file, or None if the path is a directory."""
    fs, hadoop_path = _locate(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return None
    parquet = spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(
        parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    )
    with closing(reader):
        return reader.getRowGroups().size()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents unless the path exists."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on application exit if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{unique_name()}"
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 configuration file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file. Readers see the old or new content, never a partial write."""
    staging_path = _hidden_sibling(spark, path, "draft")
    fs, hadoop_path = _locate(spark, staging_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content.encode())
    publish_file(spark, staging_path, path)


def publish_file(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged file ``draft`` to ``path``, overwriting any existing file."""
    fs, target_path = _locate(spark, path)
    rename_option = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    _file_util(spark).rename(fs, _locate(spark, draft)[1], target_path, options)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file within its file system."""
    fs, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    _file_util(spark).copy(fs, source_path, fs, target_path, False, fs.getConf())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, source_path = _locate(spark, source)
    if exists(spark, target) or not fs.rename(source_path, _locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def copy_modification_time(spark: SparkSession, source: str, target: str) -> None:
    """Set the modification time of ``target`` to that of ``source``."""
    fs, source_path = _locate(spark, source)
    mtime = fs.getFileStatus(source_path).getModificationTime()
    fs.setTimes(_locate(spark, target)[1], mtime, -1)


def _hidden_sibling(spark: SparkSession, path: str, purpose: str) -> str:
    """Return a unique sibling of ``path`` that Spark readers ignore."""
    fs, hadoop_path = _locate(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString().rstrip("/")
    return f"{parent}/_{purpose}-{unique_name()}"


@contextmanager
def _staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory, and delete it on exit unless it was renamed."""
    staging_dir = _hidden_sibling(spark, path, "draft")
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = _locate(spark, staging_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def committed_once(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory, then commit it by atomically renaming it to ``path``.

    The commit is idempotent: if ``path`` exists, the write is treated as a replay and the staged
    output is discarded. Like Spark streaming checkpoints, this requires a file system with atomic
    renames.
    """
    with _staging_folder(spark, path) as staging_dir:
        yield staging_dir
        if not exists(spark, path):
            rename(spark, staging_dir, path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory, then move it to ``path``, replacing any previous output.

    A failed job leaves the previous output intact, and a job may read the path it overwrites.
    The previous output is backed up to a sibling path named ``_replaced-<name>-<time>``.
    A path containing anything other than Spark part files and partition directories is rejected.
    """
    if not all(
        name.startswith("part-") or "=" in name for name in children(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run"
        )
    with _staging_folder(spark, path) as staging_dir:
        yield staging_dir
        if exists(spark, path):
            name = quote(_locate(spark, path)[1].getName())
            rename(spark, path, _hidden_sibling(spark, path, f"replaced-{name}"))
        rename(spark, staging_dir, path)
