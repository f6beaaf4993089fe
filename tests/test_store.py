"""Test that store maintenance jobs are idempotent and preserve unrelated rows."""

import json

import pytest

from moodmill.catalog import reference_sql_queries
from moodmill.models.bundle import read_bundle
from moodmill.operators.messages import ENRICHED_FIELDS
from moodmill.sources.tables import read_table
from moodmill.store import compaction, recovery
from tests.comparison import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture
def original(spark, odd_dir):
    return read_table(spark, odd_dir, "stored_reviews")


def test_backfill_above_broadcast_threshold(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("moodmill.plans.lookup.MAX_BROADCAST_ROWS", 0)
    inserted_df = recovery.backfill_missing_events_query(spark, odd_dir)
    assert_matches_sql(
        inserted_df, reference_sql_queries()["backfill_missing_events"], odd_dir
    )


def test_compaction_is_idempotent(spark, original, tmp_path):
    compacted_df = compaction.compact_review_store(original, str(tmp_path / "once"))
    assert_rows(
        compaction.compact_review_store(compacted_df, str(tmp_path / "twice")),
        collect_rows(compacted_df),
    )
    original_by_id = {row[0]: row for row in collect_rows(original)}
    assert all(
        original_by_id[row[0]] == row
        for row in collect_rows(compacted_df, *original.columns)
    )
    partition_df = spark.read.parquet(str(tmp_path / "once" / "event_day=2025-03-09"))
    assert (
        partition_df.count()
        == compacted_df.where("event_day = '2025-03-09'").count()
        > 0
    )


def test_republished_messages_deserialize_to_stored_values(spark, odd_dir, original):
    stored_by_id = {
        row[0]: row[1:] for row in collect_rows(original, "store_id", *ENRICHED_FIELDS)
    }
    for store_id, message, keys in collect_rows(
        recovery.republish_stored_reviews_query(spark, odd_dir)
    ):
        fields = zip(ENRICHED_FIELDS, stored_by_id.pop(store_id), strict=True)
        expected = {name: value for name, value in fields if value is not None}
        assert json.loads(message) == expected and "\n" not in message
        assert keys == ",".join(sorted(expected))
    assert not stored_by_id
