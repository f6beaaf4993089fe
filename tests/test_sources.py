"""Test file I/O, batch tables, message topics and document stores."""

import csv
import io
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodmill.plans.projection import literal_table
from moodmill.sources import files, rewrite
from moodmill.sources.batches import BatchTable, KeyedTable, MergedTable, make_sum_merge
from moodmill.sources.documents import MongoStore
from moodmill.sources.tables import write_table
from moodmill.sources.topics import LATEST, FolderTopic, KafkaTopic, read_event_stream
from tests.comparison import assert_rows, collect_rows


def make_random_texts(count, alphabet):
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(count)]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("precious")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "precious"


def test_existing_output_is_preserved_on_failure_and_backed_up_on_overwrite(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    original_df = write_table(spark.range(1), path)
    with pytest.raises(Exception, match="halfway"):
        write_table(original_df.where(F.raise_error("halfway").isNull()), path)
    assert_rows(
        write_table(original_df.withColumn("id", F.col("id") + 1), path), [(1,)]
    )
    (backup_dir,) = tmp_path.glob("_replaced-table-*")
    assert_rows(spark.read.parquet(f"{backup_dir}/*.parquet"), [(0,)])


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(str(tmp_path / "table"), "id bigint")
    assert_rows(table.read(spark), [])
    table.write(spark.range(2), "first")
    table.write(spark.range(9), "first")
    with pytest.raises(Exception, match="halfway"):
        failing_expr = F.when(F.col("id") == 7, F.raise_error("halfway")).otherwise(
            F.col("id")
        )
        table.write(spark.range(8).select(failing_expr.alias("id")), "second")
    assert_rows(table.read(spark), [(0,), (1,)])


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = MergedTable(
        str(tmp_path), "id bigint, n bigint", make_sum_merge("id"), "id", max_parts=2
    )
    for batch_id in (1, 2, 2, 3, 4, 5):
        table.write(
            spark.range(batch_id).withColumn("n", F.lit(1).cast("bigint")),
            str(batch_id),
        )
    table.seed(spark.range(1).withColumn("n", F.col("id") + 100))
    assert_rows(table.read(spark), [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)])
    assert_rows(table.merge(table.changes(spark, (3, 9))), [(3, 2), (4, 1)])
    assert table.changes(spark, (5, 9)).inputFiles() == []
    assert len({path.split("/")[-2] for path in table.read(spark).inputFiles()}) <= 2


def test_small_batches_do_not_rewrite_large_part(spark, tmp_path):
    table = MergedTable(
        str(tmp_path), "id bigint", lambda df: df.distinct(), max_parts=2
    )
    table.write(spark.range(100_000), "1")
    large_part_files = set(table.read(spark).inputFiles())
    for batch_name in "234":
        table.write(spark.range(-1, 1), batch_name)
    assert large_part_files < set(table.read(spark).inputFiles())
    assert table.read(spark).count() == 100_001


def test_filesystem_calls_per_upsert_do_not_grow_with_table_history(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(str(tmp_path), "id bigint", ["id"])
    accessed_paths = []
    locate = files._locate
    table.upsert(spark.range(1), "1")
    monkeypatch.setattr(
        files, "_locate", lambda *args: accessed_paths.append(args[1]) or locate(*args)
    )
    table.upsert(spark.range(1), "2")
    n_baseline_calls = len(accessed_paths)
    for i in range(10_000):
        (tmp_path / "parts" / f"retired-{i}").mkdir()
    table.upsert(spark.range(1), "3")
    assert (
        len(accessed_paths) == 2 * n_baseline_calls
        and f"{tmp_path}/parts" not in accessed_paths
    )


def test_apply_pending_renames_completes_interrupted_rewrite(
    spark, tmp_path, monkeypatch
):
    table_dir = str(tmp_path / "a [table] 100%")
    spark.range(4, numPartitions=2).write.parquet(table_dir)
    first_file = (
        f"{files.qualify_path(spark, table_dir)}/{files.children(spark, table_dir)[0]}"
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "publish_file",
            lambda *args, original=files.publish_file: original(*args) or 1 / 0,
        )
        rewrite.rewrite_files(
            spark, table_dir, [first_file], lambda df: df.withColumn("id", -df.id)
        )
    with pytest.raises(RuntimeError, match="being rewritten"):
        rewrite.require_no_pending_rewrite(spark, table_dir)
    rewrite.apply_pending_renames(spark, table_dir)
    assert_rows(
        spark.read.parquet(files.without_wildcards(table_dir)),
        [(0,), (-1,), (2,), (3,)],
    )


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(str(tmp_path), schema, ["key"])
    table.upsert(literal_table(spark, [("a", 9), ("b", 9), (None, 9)], schema), "1")
    table.upsert(literal_table(spark, [("a", None), (None, 2)], schema), "2")
    assert_rows(table.read(spark), [("a", None), ("b", 9), (None, 2)])


def test_folder_topic_assigns_unique_ids_to_identical_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    messages_df = spark.range(3).select(F.lit("{}").alias("value"))
    for batch_name in ("first", "first", "second"):
        topic.publish(messages_df, batch_name)
    records = collect_rows(topic.scan(spark), "record_id", "value")
    assert len(dict(records)) == 6 and {value for _, value in records} == {b"{}"}
    assert_rows(topic.scan(spark).select("record_id", "value"), records)


def test_kafka_options_and_record_schema(spark):
    topic = KafkaTopic("broker.example:9092", "reviews_raw")
    expected_options = {"subscribe": "reviews_raw", "startingOffsets": "latest"}
    assert expected_options.items() <= topic.read_options(spark, LATEST).items()
    timestamp = datetime(2025, 3, 10)
    kafka_rows = [
        (None, b"{}", partition, 5, timestamp.replace(tzinfo=timezone.utc))
        for partition in (0, 2)
    ]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = topic.as_records(literal_table(spark, kafka_rows, schema))
    assert_rows(
        records_df, [(5, 0, 5, timestamp, b"{}"), (2**49 + 5, 2, 5, timestamp, b"{}")]
    )


def test_connectors_receive_expected_read_options(spark, monkeypatch):
    load_calls = []

    def fake_load(
        reader,
        schema="value binary, partition int, offset long, timestamp timestamp",
        **options,
    ):
        load_calls.append(options)
        return literal_table(spark, [], schema)

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = KafkaTopic("broker.example:9092", "in", 500, {"security.protocol": "SSL"})
    topic.scan(spark)
    read_event_stream(spark, topic, "unused", LATEST)
    reviews_df = MongoStore("mongodb://db.example/", "shop", "reviews").read(spark)
    scan_options, stream_options, mongo_options = load_calls
    assert (scan_options["startingOffsets"], scan_options["endingOffsets"]) == (
        "earliest",
        "latest",
    )
    assert (
        stream_options["startingOffsets"],
        stream_options["maxOffsetsPerTrigger"],
    ) == ("latest", "500")
    assert (
        scan_options["kafka.security.protocol"]
        == stream_options["kafka.security.protocol"]
        == "SSL"
    )
    assert (mongo_options["collection"], reviews_df.columns[0]) == (
        "reviews",
        "store_id",
    )


def test_connectors_write_keyless_messages_and_keyed_documents(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: save_calls.append((self._df.columns, options)),
    )
    df = literal_table(spark, [(1, "{}")], "store_id bigint, value string")
    KafkaTopic("broker.example:9092", "out").publish(df, "batch")
    MongoStore("mongodb://db.example/", "shop", "reviews").insert(df, "batch")
    (message_columns, kafka_options), (document_columns, mongo_options) = save_calls
    assert (message_columns, kafka_options["format"], kafka_options["topic"]) == (
        ["value"],
        "kafka",
        "out",
    )
    assert (document_columns[0], mongo_options["format"], mongo_options["mode"]) == (
        "_id",
        "mongodb",
        "append",
    )


def test_mongo_store_reads_and_repairs_externally_written_documents(spark, monkeypatch):
    object_id, save_calls = "67ce2b00" + "0" * 16, []

    def fake_load(reader, schema, **options):
        documents_df = literal_table(
            spark, [(object_id, *[None] * 11, "error")], schema
        )
        return documents_df.union(
            literal_table(spark, [("b:7", 7, *[None] * 10, "v1")], schema)
        )

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda self, **options: save_calls.append((collect_rows(self._df), options)),
    )
    store = MongoStore("mongodb://db.example/", "shop", "reviews")
    stored_at_by_id = dict(collect_rows(store.read(spark), "store_id", "stored_at"))
    assert stored_at_by_id.pop(7) is None and list(stored_at_by_id.values()) == [
        datetime(2025, 3, 9, 23, 57, 52)
    ]
    assert store.repair(
        spark, lambda df: df.withColumn("model_version", F.lit("v2"))
    ) == (2, 1)
    ((updates, options),) = save_calls
    assert (updates, options["operationType"]) == (
        [(f'{{"$oid": "{object_id}"}}', "v2")],
        "update",
    )
