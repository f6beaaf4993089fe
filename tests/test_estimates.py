"""Test sketch estimates against exact counts and topic extraction against known topics."""

import itertools
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from moodmill.catalog import with_shared_definitions
from moodmill.plans.projection import literal_table
from moodmill.reports import sketches, themes
from tests.brute_force import tokenize_text
from tests.comparison import assert_rows, collect_rows, sql_rows


@pytest.fixture(params=["empty_dir", "odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_match_exact_counts(spark, data_dir):
    sql = "SELECT stored_at::DATE, customer_id, sentiment_label FROM store"
    rows = sql_rows(
        with_shared_definitions(f"{sql} WHERE customer_id IS NOT NULL"), data_dir
    )
    actual = collect_rows(sketches.approx_active_customers_query(spark, data_dir))
    assert {day: n for day, n, *_ in actual} == Counter(day for day, _, _ in rows)
    for day, _, *estimates in actual:
        week_rows = [row for row in rows if day - timedelta(6) <= row[0] <= day]
        exact_counts = [
            len(
                {
                    customer
                    for stored_date, customer, _ in week_rows
                    if stored_date == day
                }
            ),
            len({customer for _, customer, _ in week_rows}),
            len({customer for _, customer, label in week_rows if label == "negative"}),
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_daily_sketches_merge_over_date_range(spark):
    reviews_df = spark.range(300_000).select(
        F.timestamp_seconds(F.col("id") % 3 * 86400).alias("stored_at"),
        F.floor(F.col("id") / 2).cast("string").alias("customer_id"),
        F.lit("positive").alias("sentiment_label"),
    )
    sketches_df = sketches.daily_customer_sketches(reviews_df)
    (actual,) = collect_rows(
        sketches.estimate_customers_between(
            sketches_df, date(1970, 1, 2), date(1970, 1, 3)
        )
    )
    assert actual == pytest.approx((150_000, 0), rel=0.03)


def test_confidence_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT model_version, sentiment_label, list(confidence) FROM store WHERE NOT failed
    """
    grouped_rows = sql_rows(with_shared_definitions(f"{sql} GROUP BY ALL"), data_dir)
    groups = {(version, label): values for version, label, values in grouped_rows}
    actual = collect_rows(sketches.approx_confidence_quantiles_query(spark, data_dir))
    assert len(actual) == 5 * len(groups)
    for version, label, percentile, n_rows, estimate in actual:
        values = groups[version, label]
        assert n_rows == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (percentile + 1) / 100 * n_rows + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (percentile - 1) / 100 * n_rows - 1
        )


def test_frequent_phrase_counts_are_within_error_bounds(spark, data_dir):
    texts = sql_rows(
        "SELECT text FROM stored_reviews WHERE sentiment_label = 'negative'", data_dir
    )
    exact_counts = Counter(
        " ".join(p)
        for (text,) in texts
        for p in itertools.pairwise(tokenize_text(text))
    )
    total = exact_counts.total()
    actual = collect_rows(sketches.approx_frequent_phrases_query(spark, data_dir))
    heavy_hitters = {phrase for phrase, n in exact_counts.items() if n >= 0.002 * total}
    assert heavy_hitters <= {row[0] for row in actual}
    for phrase, estimate, n_total in actual:
        assert n_total == total and exact_counts[phrase] >= 0.001 * total
        assert abs(estimate - exact_counts[phrase]) <= 0.0005 * total


def test_recovers_synthetic_topics_despite_stop_words_and_duplicates(spark):
    topic_sizes = {"battery cable charger plug": 300, "box courier delay parcel": 200}
    topic_sizes |= {"bill fee invoice refund": 250, "app crash login menu": 150}
    rng = random.Random(2)
    texts = [
        "the {} is {} and so are my {} and {}".format(
            rng.choice(words),
            rng.choice(["bad", "awful", "poor"]),
            *rng.choices(words, k=2),
        )
        for topic, count in topic_sizes.items()
        for words in [topic.split()] * count
    ]
    rows = [
        (text, "negative") for text in [*texts, None, ""] + ["spam spam eggs eggs"] * 98
    ]
    rows.append(("battery cable", "positive"))
    reviews_df = literal_table(spark, rows, "text string, sentiment_label string")
    topics_df = themes.complaint_topics(reviews_df)
    words = F.array_join(F.sort_array(F.split("typical_words", ", ")), " ")
    expected = [
        (topic, n, n / 1000) for topic, n in (topic_sizes | {None: 100}).items()
    ]
    assert_rows(topics_df.select(words, "n_reviews", "share"), expected)


def test_recovers_many_small_topics_without_repeated_keywords(spark):
    rng = random.Random(3)
    vocabularies = [[f"s{n}w{k}" for k in range(6)] for n in range(100)]
    topic_sizes = [(words, 80) for words in vocabularies] + [
        (["tv", "aerial", "remote"], 25)
    ]
    rows = [
        (
            "the {} and the {} of my {} broke, case{}".format(*rng.sample(words, 3), n),
            "negative",
        )
        for words, size in topic_sizes
        for n in range(size)
    ]
    reviews_df = literal_table(spark, rows, "text string, sentiment_label string")
    topics_df = themes.complaint_topics(reviews_df)
    words = F.sort_array(F.split("typical_words", ", "))
    assert_rows(
        topics_df.select(words, "n_reviews"),
        [(sorted(words), n) for words, n in topic_sizes],
    )
    assert sorted(collect_rows(topics_df, "theme_no", "n_reviews"))[-2:] == [
        (100, 80),
        (101, 25),
    ]


def test_recovers_main_topics_from_small_sample(spark, sample_dir):
    topics_df = themes.complaint_topics_query(spark, sample_dir)
    shares = dict(collect_rows(topics_df, "typical_words", "share"))
    assert shares.pop(None) < 0.2
    for keyword in ("battery", "invoice", "parcel"):
        assert sum(share for words, share in shares.items() if keyword in words) > 0.15


def test_topic_sizes_sum_to_complaint_count(spark, data_dir):
    topic_sizes = collect_rows(
        themes.complaint_topics_query(spark, data_dir), "n_reviews"
    )
    sql = "SELECT count(*) FROM stored_reviews WHERE sentiment_label = 'negative'"
    assert [(sum(n for (n,) in topic_sizes),)] == sql_rows(sql, data_dir)
