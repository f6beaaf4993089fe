"""Test string, timestamp and hashing column functions against Python equivalents."""

import random
import sys
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from moodmill.functions import text, times
from moodmill.functions.hashing import FeatureSpace, hashed_features, hashed_tokens
from moodmill.plans.projection import literal_table
from tests.brute_force import hash_token, vectorize_text, tokenize_text
from tests.comparison import collect_rows

TEXTS = [
    None,
    "",
    "a b c",
    "Good, good; GOOD_1 x2 ½½ ٣٤",
    "İSTANBUL Straße ΟΔΟΣ ΟΔΟΣ.Α",
    "e\u0301te\u0301 été 𝒜𝒜 𝒜 👍👍 日本語、です",
    "no\xa0break\x1fhere\n\tnor\u200bthere ",
    "long " * 20_000 + "tail",
]


def evaluate(spark, function, values, data_type="string"):
    df = literal_table(spark, list(enumerate(values)), f"n int, value {data_type}")
    return [
        value
        for _, value in sorted(collect_rows(df.select("n", function(F.col("value")))))
    ]


def test_strip_removes_exactly_unicode_whitespace(spark):
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
    )
    padding_chars = [*text.WHITE_SPACE, "", "\u200b", "\ufeff", "é", "👍", "\0"]
    values = ["", text.WHITE_SPACE] + [
        f"{a}x y{b}" for a in padding_chars for b in padding_chars
    ]
    assert evaluate(spark, text.strip, [None, *values]) == [
        None,
        *map(str.strip, values),
    ]


def test_decode_utf8_drops_invalid_bytes(spark):
    # Generate random byte sequences from values at the boundaries of the UTF-8 ranges.
    alphabet = (
        b"a\x7f\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xdf\xe0\xed\xef\xf0\xf4\xf5\xff"
    )
    rng = random.Random(1)
    values = [bytes(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    values.append("\ufffd".encode() + b"\xff")
    expected = [value.decode(errors="ignore") for value in values]
    assert evaluate(spark, text.decode_utf8, values, "binary") == expected


def test_native_tokens_and_hashes_match_reference(spark):
    assert evaluate(spark, text.tokens, TEXTS[1:]) == [
        tokenize_text(value) for value in TEXTS[1:]
    ]
    assert evaluate(spark, text.token_hash, ["été"]) == [hash_token("été", 2**32)]


@pytest.mark.parametrize("num_features", [1, 5, 2**31 - 1])
def test_hashed_features_match_reference(spark, num_features):
    actual = evaluate(
        spark, lambda value: hashed_features(value, FeatureSpace(num_features)), TEXTS
    )
    for entries, value in zip(actual, TEXTS, strict=True):
        expected = vectorize_text(value, num_features)
        assert [entry["bucket_no"] for entry in entries] == sorted(expected)
        assert {e["bucket_no"]: e["feature_value"] for e in entries} == pytest.approx(
            expected
        )


def test_hashed_tokens_match_reference(spark):
    actual = evaluate(spark, lambda value: hashed_tokens(value, FeatureSpace()), TEXTS)
    for entries, value in zip(actual, TEXTS, strict=True):
        tokens = [
            entry["token"] for entry in entries for _ in range(entry["n_occurrences"])
        ]
        assert sorted(tokens) == sorted(tokenize_text(value))


@pytest.mark.parametrize("function", [hashed_features, hashed_tokens])
def test_hashing_handles_batch_without_tokens(spark, function):
    assert evaluate(
        spark, lambda value: function(value, FeatureSpace(8, 2)), [None]
    ) == [[]]


def test_bigrams_are_order_sensitive_and_do_not_span_rows(spark):
    rows = [(0, "not good"), (1, "NOT, a good"), (2, "good not"), (3, "good")]
    df = literal_table(spark, rows, "n int, text string").coalesce(1)
    buckets = hashed_features(F.col("text"), FeatureSpace(max_ngram=2))["bucket_no"]
    actual = dict(collect_rows(df.select("n", buckets)))
    assert [len(actual[n]) for n in range(4)] == [3, 3, 3, 1]
    assert actual[0] == actual[1] != actual[2]


def test_event_time_parsing(spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:00.5Z": datetime(2025, 3, 9, 2, 30, 0, 500_000),
        "2025-03-09T02:30:00.000001+05:45": datetime(2025, 3, 8, 20, 45, 0, 1),
        "2024-02-29T23:59:59-00:30": datetime(2024, 3, 1, 0, 29, 59),
    } | dict.fromkeys(
        [
            None,
            "",
            "1741601358",
            "2025-03-09",
            "2025-03-09T02:30Z",
            "2025-02-29T00:00:00Z",
            "2025-03-09T24:00:00Z",
            "2025-03-09T02:30:00+0100",
            "2025-03-09T02:30:00+24:00",
            "2025-03-09t02:30:00z",
            " 2025-03-09T02:30:00Z",
            "٢٠٢٥-03-09T02:30:00Z",
        ]
    )
    assert evaluate(spark, times.event_time, cases) == list(cases.values())


def test_timestamps_are_truncated_and_formatted_in_utc(spark):
    timestamp = datetime(1969, 12, 28, 23, 59, 59, 999_999, tzinfo=timezone.utc)
    functions = (times.utc_hour, times.utc_day, times.utc_week, times.iso_utc)
    actual = [
        str(evaluate(spark, function, [timestamp], "timestamp")[0])
        for function in functions
    ]
    assert actual == [
        "1969-12-28 23:00:00",
        "1969-12-28",
        "1969-12-22",
        timestamp.isoformat(),
    ]
