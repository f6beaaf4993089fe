"""Test decoding of valid, truncated and malformed messages. The invalid inputs are synthetic."""

import json

from moodmill.operators.messages import decode_events
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows

MALFORMED_ROW = (None, None, None, None, None, None, True)


def decode(spark, messages):
    records_df = literal_table(
        spark, [(message.encode(),) for message in messages], "value binary"
    )
    return decode_events(records_df).drop("value")


def test_non_string_values_are_serialized_as_compact_json(spark):
    metadata = {"device": {"z": [1, "é"], "a": True}, "locale": None}
    message = json.dumps(
        {"event_id": 7, "Text": "x", "channel": [0.5], "metadata": metadata}
    )
    expected_metadata = {"device": '{"z":[1,"é"],"a":true}', "locale": None}
    assert_rows(
        decode(spark, [message]),
        [("7", None, None, "[0.5]", None, expected_metadata, False)],
    )


def test_decimals_preserve_notation_and_precision(spark):
    long_decimal = "0.12345678901234567890123"
    message = (
        '{"event_id": 12345678.5, "customer_id": "1.5E7", "text": "a \\"1\\"", '
        f'"channel": {long_decimal}, '
        '"metadata": {"rate": -0.00001, "sizes": [2], "none": null}}'
    )
    expected_metadata = {"rate": "-0.00001", "sizes": "[2]", "none": None}
    expected = (
        "12345678.5",
        "1.5E7",
        'a "1"',
        long_decimal,
        None,
        expected_metadata,
        False,
    )
    assert_rows(decode(spark, [message]), [expected])


def test_non_object_metadata_does_not_affect_other_fields(spark):
    events = [
        {"event_id": "e", "metadata": value, "text": "t"}
        for value in ("", "{}", 1, [{"text": 2}])
    ]
    expected = [("e", None, "t", None, None, None, False)] * 4
    assert_rows(decode(spark, map(json.dumps, events)), expected)


def test_truncated_messages_decode_to_null_fields(spark):
    events = [
        {"event_id": "e", "metadata": value, "text": "é"}
        for value in ({"a": {"b": 1}}, [1], "s")
    ]
    truncated = [
        message[:length]
        for message in map(json.dumps, events)
        for length in range(len(message))
    ]
    assert_rows(decode(spark, truncated), [MALFORMED_ROW] * len(truncated))


def test_nonstandard_json_is_flagged_as_malformed(spark):
    messages = [
        "{'text': 'a'}",
        '{"text": "a\nb"}',
        '{"x": "a\tb"}',
        '{"text": NaN}',
        '{"a": 1,}',
    ]
    assert_rows(decode(spark, messages), [MALFORMED_ROW] * len(messages))
