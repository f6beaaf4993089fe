"""Tests for using a folder of externally exported JSON documents as a review store."""

import gzip
import json
from datetime import datetime

from moodmill.schemas import FALLBACK_PREDICTION, PREDICTION_FIELDS
from moodmill.sources.documents import DocumentFolder
from moodmill.sources.tables import read_table
from moodmill.store.recovery import rescore_failed_reviews
from tests.comparison import assert_rows, collect_rows

# Synthetic documents: one that failed scoring and has fields outside the schema, and a valid one.
FAILED_DOCUMENT = {
    "_id": {"$oid": "67ce2b00ffffffffff000001"},
    "text": "good, great \u00e9",
    "metadata": {"model_version": "error", "absent": None},
    **FALLBACK_PREDICTION,
    "audit": {"z": [1.0, 10**30], "a": "\ud800"},
}
VALID_DOCUMENT_JSON = '{ "_id": {"$oid": "67ce2b00ffffffffff000002"}, "metadata": {}, "model_version": "old" }'


def test_rescore_updates_only_predictions_of_failed_documents(spark, bundle, tmp_path):
    (tmp_path / "export.json").write_text(
        f"{json.dumps(FAILED_DOCUMENT)}\n\n{VALID_DOCUMENT_JSON}\n"
    )
    store = DocumentFolder(str(tmp_path))
    assert rescore_failed_reviews(spark, store, bundle) == (2, 1)
    content = (tmp_path / "export.json").read_text()
    assert rescore_failed_reviews(spark, store, bundle) == (2, 0)
    assert (tmp_path / "export.json").read_text() == content

    (rescored,) = map(json.loads, set(content.splitlines()) - {"", VALID_DOCUMENT_JSON})
    assert VALID_DOCUMENT_JSON in content and list(rescored) == list(FAILED_DOCUMENT)
    assert rescored | FALLBACK_PREDICTION == FAILED_DOCUMENT
    assert [rescored[name] for name in PREDICTION_FIELDS[::3]] == [
        "positive",
        bundle.model_version,
    ]


def test_rescore_preserves_gzip_compression(spark, bundle, tmp_path):
    (path := tmp_path / "export.json.gz").write_bytes(
        gzip.compress(json.dumps(FAILED_DOCUMENT).encode())
    )
    rescore_failed_reviews(spark, DocumentFolder(str(tmp_path)), bundle)
    assert (
        json.loads(gzip.decompress(path.read_bytes()))["model_version"]
        == bundle.model_version
    )


def test_derives_timestamps_and_ordered_keys_from_object_ids(spark, tmp_path):
    (tmp_path / "export.json").write_text(
        f"{VALID_DOCUMENT_JSON}\n{json.dumps(FAILED_DOCUMENT)}"
    )
    documents_df = DocumentFolder(str(tmp_path)).documents(spark).orderBy("store_id")
    assert collect_rows(documents_df, "document_id", "stored_at", "metadata") == [
        (
            "67ce2b00ffffffffff000001",
            datetime(2025, 3, 9, 23, 57, 52),
            FAILED_DOCUMENT["metadata"],
        ),
        ("67ce2b00ffffffffff000002", datetime(2025, 3, 9, 23, 57, 52), {}),
    ]


def test_insert_round_trips_and_is_idempotent(spark, odd_dir, tmp_path):
    store = DocumentFolder(f"{tmp_path}/new")
    reviews_df = read_table(spark, odd_dir, "stored_reviews")
    assert store.read(spark).isEmpty()
    for _ in range(2):
        store.insert(reviews_df, "first")
    assert_rows(store.read(spark), collect_rows(reviews_df))
