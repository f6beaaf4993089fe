"""Test classification thresholds, model bundles, and scoring inside and outside Spark."""

import http.client
import io
import json
import math
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from moodmill.models import bundle as bundles
from moodmill.operators import scoring
from moodmill.plans.projection import literal_table
from moodmill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows

FALLBACK = ("neutral", 0, 0.0, "error")


def apply_thresholds(spark, probabilities, **thresholds):
    df = literal_table(
        spark, [(p, 1 - p) for p in probabilities], "p_pos double, p_neg double"
    )
    classified_df = scoring.prediction_confidence(
        scoring.classify_sentiment(df, **thresholds)
    )
    return classified_df.select("sentiment_label", "sentiment_score", "confidence")


def test_both_thresholds_are_inclusive(spark):
    expected = [("negative", -1, 1.0), ("negative", -1, 0.65), ("neutral", 0, 0.649999)]
    expected += [("neutral", 0, 0.649999), ("positive", 1, 0.65), ("positive", 1, 1.0)]
    assert_rows(
        apply_thresholds(spark, [0.0, 0.35, 0.350001, 0.649999, 0.65, 1.0]), expected
    )


def test_overlapping_thresholds_prefer_positive_and_nan_is_neutral(spark):
    classified_df = apply_thresholds(spark, [0.5, math.nan], pos=0.4, neg=0.6)
    assert collect_rows(classified_df, "sentiment_label") == [
        ("positive",),
        ("neutral",),
    ]


def test_probabilities_saturate_at_extreme_margins(spark):
    margins_df = literal_table(spark, [(-1000.0,), (0.0,), (1000.0,)], "margin double")
    expected = [(-1000.0, 0.0, 1.0), (0.0, 0.5, 0.5), (1000.0, 1.0, 0.0)]
    assert_rows(scoring.margin_probability(margins_df), expected)


def test_nan_weight_triggers_fallback_only_for_affected_rows(spark, bundle):
    weight = F.when(F.col("weight") < 0, math.nan).otherwise(F.col("weight"))
    corrupt_bundle = replace(
        bundle, weights=bundle.weights.withColumn("weight", weight)
    )
    texts_df = literal_table(spark, [("bad",), ("good",)], "text string")
    bad_row, good_row = sorted(
        collect_rows(scoring.enrich_events(texts_df, corrupt_bundle))
    )
    assert bad_row[1:] == FALLBACK and good_row[1] == "positive"


def test_weights_above_broadcast_threshold_are_joined(spark, odd_dir, monkeypatch):
    texts_df = read_table(spark, odd_dir, "review_rows")
    expected = collect_rows(
        scoring.predict_with_each(texts_df, bundles.read_bundles(spark, odd_dir))
    )
    monkeypatch.setattr(bundles, "MAX_BROADCAST_WEIGHTS", 5)
    mixed_bundles = bundles.read_bundles(spark, odd_dir)
    assert {model.broadcast_weights is None for model in mixed_bundles} == {True, False}
    assert_rows(scoring.predict_with_each(texts_df, mixed_bundles), expected)


def test_save_bundle_overwrites_existing_bundle(spark, bundle, tmp_path):
    path = str(tmp_path / "new" / "model")
    bundles.save_bundle(bundle, path)
    original = bundles.load_bundle(spark, path)
    updated = replace(
        original, model_version="v2", max_ngram=2, weights=original.weights.limit(2)
    )
    bundles.save_bundle(updated, path)
    loaded = bundles.load_bundle(spark, path)
    assert original.settings == bundle.settings and loaded.settings == updated.settings
    assert_rows(loaded.weights, collect_rows(updated.weights))


def test_bundle_export_round_trip(spark, odd_dir, tmp_path):
    originals = bundles.read_bundles(spark, odd_dir)
    bundles.export_bundles(spark, originals, str(tmp_path))
    copies = bundles.read_bundles(spark, str(tmp_path))
    assert [copy.settings for copy in copies] == [
        original.settings for original in originals
    ]
    expected_weights = collect_rows(bundles.weights_table(spark, originals))
    assert_rows(bundles.weights_table(spark, copies), expected_weights)


def test_loaded_bundle_remains_readable_after_new_export(spark, bundle, tmp_path):
    bundles.export_bundles(spark, [bundle], str(tmp_path))
    loaded = bundles.read_bundle(spark, str(tmp_path))
    bundles.export_bundles(spark, [], str(tmp_path))
    assert bundles.read_bundles(spark, str(tmp_path)) == []
    assert_rows(loaded.weights, collect_rows(bundle.weights))


def test_missing_bundle_raises(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        bundles.load_bundle(spark, str(tmp_path))
    with pytest.raises(LookupError):
        bundles.read_bundle(spark, odd_dir, "unknown")


def make_events_df(spark, n_events):
    select_exprs = [
        "id record_id",
        "string(id) event_id",
        "string(null) customer_id",
        "'' text",
    ]
    return spark.range(n_events, numPartitions=1).selectExpr(*select_exprs)
