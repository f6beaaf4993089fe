"""Document-based review stores: a MongoDB collection or its JSON Lines export.

Documents inserted by this library use the batch name and ``store_id`` as ``_id``, so a replayed
batch overwrites its own documents and never those of another stream or topic. Documents from
other writers need only an ObjectId, from which a key and a write timestamp are derived.
"""

import json
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import is_failed
from moodmill.plans.projection import literal_table, with_column_once
from moodmill.plans.workspace import materialize
from moodmill.schemas import EVENT_FIELDS, PREDICTION_FIELDS, STORE_SCHEMA
from moodmill.sources import files, rewrite
from moodmill.sources.stores import (
    Repair,
    Rescoring,
    failures_by_file,
    require_store,
    with_failures_rescored,
)
from moodmill.sources.tables import file_stream

_DOCUMENT_SCHEMA = f"_id string, {STORE_SCHEMA}"
_IS_DOCUMENT = "trim(value) <> ''"
# An ObjectId consists of epoch seconds, followed by a writer identifier and a 24-bit counter.
_OBJECT_ID = "^([0-9a-f]{8})([0-9a-f]{16})$"
_COUNTER_BITS = 24
# Spark text compression codecs by file extension.
_CODECS = {
    "bz2": "bzip2",
    "deflate": "deflate",
    "gz": "gzip",
    "lz4": "lz4",
    "snappy": "snappy",
}


def _with_document_id(df: DataFrame, batch_name: str) -> DataFrame:
    return df.select(F.concat_ws(":", F.lit(batch_name), "store_id").alias("_id"), "*")


def _as_store_rows(documents: DataFrame) -> DataFrame:
    """Select ``document_id`` and the store columns.

    Derived keys preserve each writer's insertion order within a second.
    """
    epoch_seconds, serial = (
        F.conv(F.regexp_extract("_id", _OBJECT_ID, group), 16, -10).try_cast("bigint")
        for group in (1, 2)
    )
    derived_key = serial.bitwiseXOR(
        F.shiftleft(F.xxhash64(epoch_seconds), _COUNTER_BITS)
    )
    return documents.select(
        F.col("_id").alias("document_id"),
        F.coalesce("store_id", derived_key, F.xxhash64("_id")).alias("store_id"),
        F.coalesce("stored_at", F.timestamp_seconds(epoch_seconds)).alias("stored_at"),
        *EVENT_FIELDS,
        *PREDICTION_FIELDS,
    )


@dataclass(frozen=True)
class MongoStore:
    """A review store backed by a MongoDB collection, using the MongoDB Spark connector."""

    uri: str = field(repr=False)
    database: str
    collection: str

    def _options(self) -> dict[str, str]:
        return {
            "format": "mongodb",
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
        }

    def _documents(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(schema=_DOCUMENT_SCHEMA, **self._options())

    def insert(self, df: DataFrame, batch_name: str) -> None:
        """Insert a batch as documents, omitting null fields."""
        documents = _with_document_id(df, batch_name)
        documents.write.save(mode="append", ignoreNullValues="true", **self._options())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored rows."""
        return _as_store_rows(self._documents(spark)).drop("document_id")

    def repair(self, spark: SparkSession, rescore: Rescoring) -> Repair:
        """Update the four prediction fields of the failed documents."""
        documents = self._documents(spark)
        failed_df = documents.where(is_failed()).select("_id", "text")
        updates = materialize(rescore(failed_df).drop("text"))
        extended_json_id = F.regexp_replace("_id", _OBJECT_ID, r'{"\$oid": "$0"}')
        updates.rows.withColumn("_id", extended_json_id).write.save(
            mode="append",
            operationType="update",
            upsertDocument="false",
            convertJson="objectOrArrayOnly",
            **self._options(),
        )
        return Repair(documents.count(), updates.n_rows)


def _parse_documents(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``value`` into additional columns, with ``_id`` as a plain string."""
    parsed_df = with_column_once(
        lines, "document", F.from_json("value", _DOCUMENT_SCHEMA)
    )
    plain_id = F.coalesce(F.get_json_object("_id", "$['$oid']"), "_id")
    return parsed_df.select(*lines.columns, "document.*").withColumn("_id", plain_id)


def _infer_codec(path: str) -> str:
    return _CODECS.get(path.rpartition(".")[2], "none")


def _update_json_fields(document: Column, updates: Column) -> Column:
    """Merge ``updates`` into a JSON object, preserving all other fields, including unknown ones."""

    @F.arrow_udf("binary")
    def merge_json(documents: pa.Array, patches: pa.Array) -> pa.Array:
        pairs = zip(documents.to_pylist(), patches.to_pylist(), strict=True)
        merged = (json.loads(original) | json.loads(patch) for original, patch in pairs)
        lines = (
            json.dumps(doc, ensure_ascii=False, separators=(",", ":")) for doc in merged
        )
        return pa.array(
            [line.encode(errors="backslashreplace") for line in lines], pa.binary()
        )

    return merge_json(F.make_valid_utf8(document), updates).cast("string")


@dataclass(frozen=True)
class DocumentFolder:
    """A review store backed by JSON Lines files, with ObjectIds encoded as ``{"$oid": "..."}``."""

    path: str

    def _lines(self, spark: SparkSession) -> DataFrame:
        if not files.exists(spark, self.path):
            return literal_table(spark, [], "value string")
        return spark.read.text(self.path, recursiveFileLookup=True)

    @staticmethod
    def _rows(lines: DataFrame) -> DataFrame:
        return _as_store_rows(_parse_documents(lines.where(_IS_DOCUMENT)))

    def insert(self, df: DataFrame, batch_name: str) -> None:
        """Insert a batch atomically. A batch that is already committed is not inserted again."""
        micros_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        with files.committed_once(
            df.sparkSession, f"{self.path}/{batch_name}"
        ) as staging_dir:
            _with_document_id(df, batch_name).write.json(
                staging_dir, timestampFormat=micros_format
            )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Read all stored rows, including ``document_id``. Missing fields are null."""
        rewrite.require_no_pending_rewrite(spark, self.path)
        return self._rows(self._lines(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all stored rows."""
        return self.documents(spark).drop("document_id")

    def stream(
        self, spark: SparkSession, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream all stored rows, oldest files first."""
        require_store(spark, self)
        return self._rows(file_stream(spark, files_per_batch).text(self.path)).drop(
            "document_id"
        )

    def repair(self, spark: SparkSession, rescore: Rescoring) -> Repair:
        """Rescore failed documents and rewrite their files, leaving other lines unchanged."""
        require_store(spark, self)
        rewrite.apply_pending_renames(spark, self.path)
        source_df = (
            self._lines(spark)
            .where(_IS_DOCUMENT)
            .withColumn("file", files.source_file())
        )
        paths, counts = failures_by_file(_parse_documents(source_df), F.col("file"))
        updated_json = _update_json_fields(
            F.col("value"), F.to_json(F.struct(*PREDICTION_FIELDS))
        )

        def transform(lines: DataFrame) -> DataFrame:
            return with_failures_rescored(
                _parse_documents(lines),
                lambda df: rescore(df).withColumn("value", updated_json),
            )

        for codec, group in groupby(sorted(paths, key=_infer_codec), _infer_codec):
            rewrite.rewrite_files(
                spark, self.path, list(group), transform, "text", compression=codec
            )
        return counts
