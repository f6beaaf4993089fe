"""Vocabulary diagnostics: token contributions, hash collisions and out-of-vocabulary rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.hashing import hashed_tokens
from moodmill.functions.text import token_hash, tokens
from moodmill.functions.times import utc_day
from moodmill.models.bundle import MAX_BROADCAST_WEIGHTS, Bundle, read_bundle
from moodmill.operators.corpus import TRAIN, read_labelled_lines
from moodmill.operators.messages import decode_events
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import literal_table
from moodmill.plans.ranking import top_per_group
from moodmill.plans.workspace import Materialized, materialize
from moodmill.sources.tables import read_texts
from moodmill.sources.topics import archived_topic

FEATURE_WIDTHS = (4096, 65536, 262144, 1048576)
_COMMON_TOKENS = 32


def explain_predictions(
    df: DataFrame, bundle: Bundle, key_col: str = "row_id", top_n: int = 3
) -> DataFrame:
    """Return the tokens that contribute most to each text's margin, with signed contributions."""
    token_counts = df.select(
        key_col, F.inline(hashed_tokens(F.col("text"), bundle.space))
    )
    if bundle.num_features <= MAX_BROADCAST_WEIGHTS:
        weighted = token_counts.join(F.broadcast(bundle.weights), "bucket_no")
    else:
        weighted = lookup(token_counts, bundle.weights, ["bucket_no"])
    raw_contribution = F.col("n_occurrences") * F.col("weight")
    contributions = weighted.withColumn("pull", raw_contribution).where(
        F.col("pull") != 0
    )
    top_tokens = top_per_group(
        contributions, [key_col], [F.abs("pull").desc(), "token"], top_n, "token_rank"
    )
    contribution = (F.col("pull") / F.col("text_norm")).alias("contribution")
    return top_tokens.select(
        key_col, "token_rank", "token", "n_occurrences", contribution
    )


def count_tokens(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` per group.

    Tokens never span a space, so words are counted first and only distinct words are tokenised.
    """
    return (
        df.select(*group_cols, F.explode(F.split("text", " ")).alias("word"))
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("n"))
        .select(*group_cols, "n", F.explode(tokens(F.col("word"))).alias("token"))
        .groupBy(*group_cols, "token")
        .agg(F.sum("n").alias("occurrences"))
    )


def hash_collision_report(
    lines: DataFrame, widths: Sequence[int] = FEATURE_WIDTHS
) -> DataFrame:
    """Compute hash collision statistics for the vocabulary at each feature width."""
    vocabulary = count_tokens(lines)
    buckets = (
        vocabulary.select("occurrences", token_hash(F.col("token")).alias("hash"))
        .withColumn("num_features", F.explode(F.lit(list(widths))))
        .groupBy(
            "num_features", (F.col("hash") % F.col("num_features")).alias("bucket_no")
        )
        .agg(F.count("*").alias("size"), F.sum("occurrences").alias("occurrences"))
        .drop("bucket_no")
    )
    empty_buckets = [(width, 0, 0) for width in widths]
    has_collision = (F.col("size") > 1).cast("bigint")
    colliding_share = F.try_divide(
        F.sum(has_collision * F.col("occurrences")), F.sum("occurrences")
    )
    return (
        buckets.union(
            literal_table(lines.sparkSession, empty_buckets, buckets.schema.toDDL())
        )
        .groupBy("num_features")
        .agg(
            F.sum("size").alias("n_tokens"),
            F.count_if(F.col("size") > 0).alias("n_buckets_used"),
            F.sum(has_collision * F.col("size")).alias("n_colliding"),
            F.max("size").alias("max_bucket_tokens"),
            colliding_share.alias("colliding_share"),
        )
    )


def _find_records_without_known_tokens(
    events: DataFrame, vocabulary: Materialized
) -> DataFrame:
    """Return the records with no in-vocabulary tokens, with their ``arrival_day``.

    Nearly all texts contain one of the most frequent tokens as a whole word and are filtered out
    early. Only tokens from the remaining texts are joined against the full vocabulary.
    """
    most_frequent = vocabulary.rows.orderBy(F.desc("occurrences"), "token").take(
        _COMMON_TOKENS
    )
    common_tokens = F.lit([row.token for row in most_frequent]).cast("array<string>")
    has_common_token = F.arrays_overlap(F.split("text", " "), common_tokens).eqNullSafe(
        True
    )
    remaining_tokens = events.where(~has_common_token).select(
        "arrival_day",
        "record_id",
        F.explode_outer(tokens(F.col("text"))).alias("token"),
    )
    return (
        lookup(remaining_tokens, vocabulary, ["token"], "left")
        .groupBy("arrival_day", "record_id")
        .agg(F.count("occurrences").alias("n_known"))
        .where(F.col("n_known") == 0)
    )


def unknown_token_rate(records: DataFrame, training_lines: DataFrame) -> DataFrame:
    """Compute the out-of-vocabulary token rate per arrival day, relative to the training lines.

    ``n_blind`` counts records with no known tokens, for which a model has no signal.
    """
    dated_records = records.withColumn("arrival_day", utc_day(F.col("appended_at")))
    events = decode_events(dated_records, ["text"])
    vocabulary = materialize(count_tokens(training_lines))
    known_tokens = vocabulary.rows.select("token", F.lit(True).alias("known"))
    daily_tokens = (
        count_tokens(events, "arrival_day")
        .join(known_tokens, "token", "left")
        .groupBy("arrival_day")
        .agg(
            F.sum("occurrences").alias("n_tokens"),
            F.sum(F.when(F.isnull("known"), F.col("occurrences"))).alias("n_unknown"),
            F.count_if(F.isnull("known")).alias("n_unknown_distinct"),
        )
    )

    def count_by_day(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy("arrival_day").agg(F.count("*").alias(count_col))

    return (
        count_by_day(dated_records, "n_records")
        .join(daily_tokens, "arrival_day", "left")
        .join(
            count_by_day(
                _find_records_without_known_tokens(events, vocabulary), "n_blind"
            ),
            "arrival_day",
            "left",
        )
        .fillna(0)
        .withColumn("unknown_rate", F.try_divide("n_unknown", "n_tokens"))
    )


def explain_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the served model's top three contributing tokens for each row of ``review_rows``."""
    reviews = read_texts(spark, data_dir, "review_rows")
    return explain_predictions(reviews, read_bundle(spark, data_dir))


def hash_collision_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions in the corpus vocabulary at four feature widths."""
    return hash_collision_report(read_labelled_lines(spark, data_dir))


def unknown_token_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the raw topic's vocabulary drift from the training corpus."""
    records = archived_topic(data_dir).scan(spark)
    return unknown_token_rate(records, read_labelled_lines(spark, data_dir, TRAIN))
