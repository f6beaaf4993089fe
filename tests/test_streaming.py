"""Test that streaming results stay correct across restarts, replays and out-of-order data."""

import json
import threading
import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from moodmill.catalog import reference_sql_queries
from moodmill.models.bundle import export_bundles, read_bundle
from moodmill.operators.corpus import TEST, TRAIN, read_labelled_lines
from moodmill.operators.scoring import predict
from moodmill.streaming import (
    customers,
    dashboard,
    learning,
    routing,
    upsert,
)
from moodmill.streaming.runner import Batch
from tests.comparison import collect_rows
from tests.odd_tables import make_edge_case_tables

REFERENCE_QUERIES = reference_sql_queries()
RAW_ROWS = make_edge_case_tables()["reviews_raw"]
RAW_BATCHES = [RAW_ROWS[:100], RAW_ROWS[100:200], RAW_ROWS[200:]]


def raise_connection_error(df, batch_name):
    raise ConnectionError("unreachable")


def read_messages(spark, topic):
    return [json.loads(value) for (value,) in collect_rows(topic.scan(spark), "value")]


LIVE_TABLES = {
    "stream_route_events": (routing.start_routing, routing.read_routes),
    "stream_customer_sessions": (
        customers.start_customer_sessions,
        customers.read_sessions,
    ),
    "stream_customer_mood": (customers.start_customer_mood, customers.read_moods),
    "stream_hourly_sentiment": (dashboard.start_hourly_sentiment, dashboard.read_hours),
    "stream_negative_alerts": (dashboard.start_negative_alerts, dashboard.read_windows),
}


def record(offset, appended_at, **fields):
    return offset, 0, offset, appended_at, json.dumps(fields).encode()


def test_online_learning_is_independent_of_partition_count(spark, tmp_path, sample_dir):
    train_df, test_df = (
        read_labelled_lines(spark, sample_dir, split) for split in (TRAIN, TEST)
    )
    log_loss = F.expr("avg(-ln(if(label = 'positive', p_pos, p_neg)))")
    losses = []
    for n_partitions in (1, 64):
        model = learning.OnlineModel(f"{tmp_path}/{n_partitions}")
        model.learn(Batch(train_df.repartition(n_partitions), 0, "only"))
        losses.append(predict(test_df, model.bundle(spark)).agg(log_loss).first()[0])
    assert losses[0] == pytest.approx(losses[1], abs=1e-6) and losses[0] < 0.5


ROWS_BY_ARRIVAL = sorted(RAW_ROWS, key=lambda row: (row[3], row[0]))
BATCH_SPLITS = {
    "in order": [ROWS_BY_ARRIVAL[:120], ROWS_BY_ARRIVAL[120:]],
    "reversed": [ROWS_BY_ARRIVAL[120:], ROWS_BY_ARRIVAL[:120]],
    "by shard": [
        [row for row in RAW_ROWS if row[1] % 3 == shard] for shard in range(3)
    ],
}
