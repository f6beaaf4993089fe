"""Text scoring with model bundles, shared by batch and streaming jobs.

Scoring with broadcast weights requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions import decisions
from moodmill.functions.hashing import FeatureSpace, dot_products, hashed_features
from moodmill.functions.json_values import json_type
from moodmill.models.bundle import (
    CANDIDATE_VERSION,
    HINGE,
    Bundle,
    read_bundle,
    read_bundles,
)
from moodmill.operators.messages import decode_json, scan_event_log
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import materialize
from moodmill.schemas import EVENT_FIELDS, FALLBACK_PREDICTION, PREDICTION_FIELDS
from moodmill.sources.tables import read_texts
from moodmill.sources.topics import archived_topic

STATUS_OK, STATUS_INVALID = 200, 422


def hash_text_features(
    rows: DataFrame,
    feature_space: FeatureSpace = FeatureSpace(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``features``, the text's sparse, L2-normalized hashed feature vector."""
    return with_column_once(
        rows, "features", hashed_features(F.col(text_col), feature_space)
    )


def _join_dot_product(
    rows: DataFrame, bundle: Bundle, text_col: str, output_col: str
) -> DataFrame:
    """Add the feature-weight dot product using a join, for weights too large to broadcast."""
    if rows.isStreaming:
        raise ValueError(
            f"bundle {bundle.model_version} is joined, so score it batch by batch"
        )
    indexed_df = materialize(
        rows.withColumn("_row", F.monotonically_increasing_id())
    ).rows
    features_df = indexed_df.select(
        "_row", F.inline(hashed_features(F.col(text_col), bundle.space))
    )
    dot_products_df = (
        lookup(features_df, bundle.weights, ["bucket_no"])
        .groupBy("_row")
        .agg(F.sum(F.col("feature_value") * F.col("weight")).alias(output_col))
    )
    return indexed_df.join(dot_products_df, "_row", "left").select(
        *rows.columns, F.zeroifnull(output_col).alias(output_col)
    )


def with_margins(
    rows: DataFrame, bundles: Sequence[Bundle], text_col: str = "text"
) -> DataFrame:
    """Add ``margins``, an array with one margin per bundle. Null text is treated as empty."""
    broadcast_bundles = [
        bundle for bundle in bundles if bundle.broadcast_weights is not None
    ]
    scored_df, margins = rows, []
    for index, bundle in enumerate(bundles):
        if bundle in broadcast_bundles:
            dot_product = F.col("_products")[broadcast_bundles.index(bundle)]
        else:
            scored_df = _join_dot_product(
                scored_df, bundle, text_col, f"_product_{index}"
            )
            dot_product = F.col(f"_product_{index}")
        margins.append(dot_product + bundle.intercept)
    if broadcast_bundles:
        models = [
            (bundle.space, bundle.broadcast_weights) for bundle in broadcast_bundles
        ]
        scored_df = with_column_once(
            scored_df, "_products", dot_products(F.col(text_col), models)
        )
    return scored_df.select(
        *rows.columns, F.array(*margins).cast("array<double>").alias("margins")
    )


def margin_probability(rows: DataFrame, margin_col: str = "margin") -> DataFrame:
    """Add ``p_pos`` and ``p_neg`` from the margin of a logistic or margin-only classifier."""
    with_p_pos = rows.withColumn("p_pos", decisions.sigmoid(F.col(margin_col)))
    return with_p_pos.withColumn("p_neg", 1 - F.col("p_pos"))


def predict_probability(
    rows: DataFrame, bundle: Bundle, text_col: str = "text"
) -> DataFrame:
    """Add ``margin``, ``p_pos`` and ``p_neg`` using a single bundle."""
    scored_df = with_margins(rows, [bundle], text_col).withColumn(
        "margin", F.col("margins")[0]
    )
    return margin_probability(scored_df.drop("margins"))


def classify_sentiment(
    rows: DataFrame,
    pos: Column | float = decisions.POS_THRESHOLD,
    neg: Column | float = decisions.NEG_THRESHOLD,
) -> DataFrame:
    """Add ``sentiment_label`` and ``sentiment_score`` by applying both thresholds to ``p_pos``."""
    label = decisions.sentiment_label(F.col("p_pos"), pos, neg)
    score = decisions.sentiment_score(F.col("sentiment_label"))
    return rows.withColumn("sentiment_label", label).withColumn(
        "sentiment_score", score
    )


def prediction_confidence(rows: DataFrame) -> DataFrame:
    """Add ``confidence``, the larger of ``p_pos`` and ``p_neg``, regardless of the label."""
    return rows.withColumn("confidence", F.greatest("p_pos", "p_neg"))


def predict(rows: DataFrame, bundle: Bundle, text_col: str = "text") -> DataFrame:
    """Add the margin, both probabilities and the four prediction fields using a single bundle."""
    probabilities_df = predict_probability(rows, bundle, text_col)
    classified_df = classify_sentiment(
        probabilities_df, bundle.pos_threshold, bundle.neg_threshold
    )
    return prediction_confidence(classified_df).withColumn(
        "model_version", F.lit(bundle.model_version)
    )


def _classify_by_bundle(rows: DataFrame, bundles: Sequence[Bundle]) -> DataFrame:
    """Convert each row's ``margin`` to a prediction using the bundle at index ``_bundle``."""

    def get_bundle_attribute(name: str, dtype: str) -> Column:
        values = F.lit([getattr(bundle, name) for bundle in bundles]).cast(
            f"array<{dtype}>"
        )
        return F.get(values, "_bundle")

    thresholds = get_bundle_attribute("pos_threshold", "double"), get_bundle_attribute(
        "neg_threshold", "double"
    )
    classified_df = prediction_confidence(
        classify_sentiment(margin_probability(rows), *thresholds)
    )
    return classified_df.withColumn(
        "model_version", get_bundle_attribute("model_version", "string")
    ).drop("_bundle")


def predict_with_each(
    rows: DataFrame, bundles: Sequence[Bundle], text_col: str = "text"
) -> DataFrame:
    """Like ``predict``, but return one row per input row and bundle. Texts are tokenized once."""
    margins_df = with_margins(rows, bundles, text_col).select(
        *rows.columns, F.posexplode("margins").alias("_bundle", "margin")
    )
    return _classify_by_bundle(margins_df, bundles)


def score_texts(rows: DataFrame, bundle: Bundle, text_col: str = "text") -> DataFrame:
    """Add or replace the four prediction fields."""
    return predict(rows, bundle, text_col).drop("margin", "p_pos", "p_neg")


def apply_error_fallback(rows: DataFrame) -> DataFrame:
    """Replace predictions that have a null field or NaN confidence with the neutral fallback."""
    is_failed = F.isnan("confidence")
    for name in PREDICTION_FIELDS:
        is_failed |= F.isnull(name)
    return rows.withColumns(
        {
            name: F.when(is_failed, fallback).otherwise(F.col(name))
            for name, fallback in FALLBACK_PREDICTION.items()
        }
    )


def enrich_events(events: DataFrame, bundle: Bundle) -> DataFrame:
    """Add a prediction or the fallback to each event, preserving all rows and fields."""
    return apply_error_fallback(score_texts(events, bundle))


def score_requests(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Return a status for each distinct ``request_id``, plus a prediction for valid requests.

    A valid body is a JSON object with a string ``text`` and IDs that are strings, null or absent.
    """
    id_fields = ("event_id", "customer_id")
    is_valid = json_type(F.col("text")).eqNullSafe("string")
    for name in id_fields:
        is_valid &= F.isnull(name) | json_type(F.col(name)).isin("string", "null")
    validated_df = decode_json(
        requests, dict.fromkeys(("text", *id_fields), "variant"), "body"
    ).select(
        "request_id", F.when(is_valid, F.col("text").try_cast("string")).alias("text")
    )
    has_valid_text = F.isnotnull("text")
    responses_df = score_texts(validated_df, bundle).select(
        "request_id",
        F.when(has_valid_text, STATUS_OK).otherwise(STATUS_INVALID).alias("status"),
        *(
            F.when(has_valid_text, F.col(name)).alias(name)
            for name in PREDICTION_FIELDS
        ),
    )
    # Deduplicate last to keep the text column out of the shuffle.
    return responses_df.distinct()


def _review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir, "review_rows").select("row_id", "text")


def hash_text_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashed features of ``review_rows``, one row per review and active bucket."""
    return hash_text_features(_review_texts(spark, data_dir)).select(
        "row_id", F.inline("features")
    )


def predict_probability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's margin, probabilities and prediction for every row of ``review_rows``."""
    predictions_df = predict_with_each(
        _review_texts(spark, data_dir), read_bundles(spark, data_dir)
    )
    return predictions_df.select(
        "row_id",
        "model_version",
        "margin",
        "p_pos",
        "p_neg",
        "sentiment_label",
        "confidence",
    )


def margin_probability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities derived from the margin-only bundles for every row of ``review_rows``."""
    bundles = [
        bundle for bundle in read_bundles(spark, data_dir) if bundle.classifier == HINGE
    ]
    predictions_df = predict_with_each(_review_texts(spark, data_dir), bundles)
    return predictions_df.select("row_id", "model_version", "margin", "p_pos", "p_neg")


def classify_sentiment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ``review_rows`` using the candidate model with the default thresholds."""
    candidate = read_bundle(spark, data_dir, CANDIDATE_VERSION)
    classified_df = classify_sentiment(
        predict_probability(_review_texts(spark, data_dir), candidate)
    )
    return classified_df.select("row_id", "p_pos", "sentiment_label", "sentiment_score")


def prediction_confidence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model's confidence and probabilities for every row of ``review_rows``."""
    probabilities_df = predict_probability(
        _review_texts(spark, data_dir), read_bundle(spark, data_dir)
    )
    return prediction_confidence(probabilities_df).select(
        "row_id", "confidence", "p_pos", "p_neg"
    )


def score_texts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``review_rows`` with the serving model."""
    return score_texts(
        _review_texts(spark, data_dir), read_bundle(spark, data_dir)
    ).drop("text")


def enrich_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all raw topic events with the serving model's predictions in a single batch."""
    events = scan_event_log(spark, archived_topic(data_dir)).select(
        "record_id", *EVENT_FIELDS
    )
    return enrich_events(events, read_bundle(spark, data_dir))


def score_requests_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to every request in ``predict_requests``."""
    bundle = read_bundle(spark, data_dir)
    return score_requests(read_texts(spark, data_dir, "predict_requests"), bundle)
