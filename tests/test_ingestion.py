"""Test the intentionally nondeterministic jobs that turn corpus and review files into events."""

import json
import math
import uuid

import pytest

from moodmill.catalog import reference_sql_queries, with_shared_definitions
from moodmill.operators import corpus, messages
from moodmill.schemas import EVENT_FIELDS
from tests.comparison import assert_matches_sql, collect_rows, sql_rows

PLACEHOLDER_CUSTOMER_IDS = {f"C{number:03d}" for number in range(1, 1000)}


def test_small_corpus_is_not_downsampled(spark, odd_dir):
    prepared_df = corpus.prepare_corpus_query(spark, odd_dir)
    assert_matches_sql(
        prepared_df, reference_sql_queries()["write_sample_csv"], odd_dir
    )


def test_encoding_preserves_decoded_fields(spark, odd_dir):
    sql = with_shared_definitions(
        f"SELECT record_id, {', '.join(EVENT_FIELDS)} FROM raw_events"
    )
    expected = {
        record_id: {
            k: v for k, v in zip(EVENT_FIELDS, fields, strict=True) if v is not None
        }
        for record_id, *fields in sql_rows(sql, odd_dir)
    }
    encoded_rows = collect_rows(messages.encode_events_query(spark, odd_dir))
    assert {
        record_id: json.loads(message) for record_id, message in encoded_rows
    } == expected
