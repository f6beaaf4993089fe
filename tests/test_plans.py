"""Test the results and physical plans of the utilities that handle data skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from moodmill.operators.messages import decode_events
from moodmill.operators.scoring import enrich_events
from moodmill.plans import lookup, running, workspace
from moodmill.plans.projection import literal_table
from moodmill.plans.ranking import top_per_group
from moodmill.plans.running import (
    max_before,
    min_before,
    sum_before,
    with_running_totals,
)
from moodmill.reports.customers import customer_reviews
from moodmill.sources import files
from moodmill.sources.tables import read_table
from tests.comparison import assert_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def check_running_totals(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "warm", str(n % 90)]),
            rng.randrange(5),
            n,
            rng.choice(values),
        )
        for n in range(3000)
        for values in [(None, -n, n)]
    ]
    values_by_key, expected = defaultdict(list), []
    for row in sorted(rows):
        preceding = values_by_key[row[0]]
        min_max = min(preceding, default=None), max(preceding, default=None)
        expected.append((*row, sum(preceding), *min_max))
        preceding += [] if row[3] is None else [row[3]]
    value = F.col("value")
    aggregates = {
        "total": sum_before(value),
        "low": min_before(value),
        "high": max_before(value),
    }
    df = literal_table(spark, rows, "key string, at int, id int, value bigint")
    assert_rows(with_running_totals(df, ["key"], ["at", "id"], **aggregates), expected)


def test_running_totals_for_small_groups(spark):
    check_running_totals(spark)


def test_running_totals_across_slices(spark, tiny_slices):
    check_running_totals(spark)


def test_running_totals_with_max_slices(spark, tiny_slices, monkeypatch):
    monkeypatch.setattr(running, "SLICES_PER_PARTITION", running.MAX_SLICES)
    df = spark.range(300_000).select(F.lit("hot").alias("key"), "id")
    totals_df = with_running_totals(df, ["key"], ["id"], before=sum_before(F.lit(1)))
    assert totals_df.where(F.col("before") == F.col("id")).count() == 300_000


def test_running_totals_distribute_hot_key_with_tied_timestamps(spark):
    df = spark.range(600_000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("at"), "id"
    )
    totals_df = with_running_totals(
        df, ["key"], ["at", "id"], before=sum_before(F.lit(1))
    )
    mismatch_count = F.count_if(F.col("before") != F.col("id"))
    partition_counts = collect_rows(
        totals_df.groupBy(F.spark_partition_id()).agg(F.count("*"), mismatch_count)
    )
    assert sum(n_mismatches for _, _, n_mismatches in partition_counts) == 0
    assert max(n_rows for _, n_rows, _ in partition_counts) < 300_000


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_lookup_respects_broadcast_threshold(spark, monkeypatch, plan_of, limit, join):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", limit)
    lookup_df = spark.range(3).withColumn("twice", F.col("id") * 2)
    df = spark.range(800, numPartitions=8).select(
        F.expr("nullif(least(id, 2), 1) AS id")
    )
    joined_df = lookup.lookup(df, lookup_df, ["id"], "left")
    assert join in plan_of(joined_df)
    assert_rows(joined_df, [(0, 0), (None, None)] + [(2, 4)] * 798)


def test_lookup_distributes_hot_key_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 0)
    join_key = F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 5000).alias("id")
    skewed_df = spark.range(600_000, numPartitions=64).select(
        join_key, F.uuid().alias("payload")
    )
    joined_df = lookup.lookup(skewed_df, spark.range(5000), ["id"])
    partition_counts = collect_rows(
        joined_df.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("payload") > ""))
    )
    assert (
        sum(n for _, n in partition_counts) == 600_000
        and max(n for _, n in partition_counts) < 200_000
    )


@pytest.mark.parametrize("salts", [1, 3])
def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of, salts):
    df = spark.range(1000, numPartitions=7).withColumn("odd", F.col("id") % 2)
    top_df = top_per_group(df, ["odd"], [F.desc("id")], 2, "place", salts)
    assert "row_number(), 2, Partial" in plan_of(top_df)
    assert_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_enrichment_parses_and_scores_once_without_shuffle(
    spark, odd_dir, bundle, plan_of
):
    enriched_df = enrich_events(
        decode_events(read_table(spark, odd_dir, "reviews_raw")), bundle
    )
    predicate = "sentiment_label = 'negative' AND channel = 'web' AND topic_shard = 1"
    plan = plan_of(enriched_df.where(predicate))
    assert "Exchange" not in plan
    assert plan.count("from_json(StructField(event_id") == plan.count("products(") == 1
    assert "EqualTo(topic_shard,1)" in plan


def test_customer_reviews_prunes_text_and_pushes_down_error_filter(
    spark, odd_dir, plan_of
):
    plan = plan_of(customer_reviews(read_table(spark, odd_dir, "stored_reviews")))
    assert "text:string" not in plan
    assert "Not(EqualTo(model_version,error))" in plan


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_table = workspace.materialize(spark.range(2))
    with workspace.scratch_scope():
        scoped_table = workspace.materialize(spark.range(5))
        assert scoped_table.n_rows == scoped_table.rows.count() == 5
    assert scoped_table.path.startswith(workspace.shared_folder(spark))
    assert files.exists(spark, unscoped_table.path) and not files.exists(
        spark, scoped_table.path
    )


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        workspace.shared_folder(spark)
