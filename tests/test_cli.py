"""End-to-end CLI tests, from corpus ingestion to store compaction."""

import json

import pytest

from moodmill import cli
from moodmill.models.bundle import load_bundle
from moodmill.sources.topics import FolderTopic
from moodmill.streaming.dashboard import read_hours
from tests.comparison import collect_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_end_to_end_from_corpus_to_compacted_store(spark, tmp_path, run):
    lines = "__label__2 works well\n__label__1 broke early\njunk\n"
    (tmp_path / "corpus.txt").write_text(lines * 20)
    run(
        "train ~/corpus.txt ~/model --version mine --pos-threshold 0.7 --neg-threshold 0.2"
    )
    trained_bundle = load_bundle(spark, f"{tmp_path}/model")
    assert (trained_bundle.pos_threshold, trained_bundle.neg_threshold) == (0.7, 0.2)
    run("prepare ~/corpus.txt ~/sample --size 30")
    run("produce ~/sample ~/raw")
    enrich_command = "enrich ~/raw ~/store ~/enriched --bundle ~/model --checkpoint ~/progress --drain"
    run(enrich_command)
    run("produce ~/sample ~/raw")
    run(enrich_command)
    assert FolderTopic(f"{tmp_path}/enriched").scan(spark).count() == 30
    run("backfill ~/raw ~/store --bundle ~/model")
    run("compact ~/store ~/compacted")
    compacted_df = spark.read.parquet(f"{tmp_path}/compacted")
    rows = collect_rows(compacted_df, "text", "sentiment_label", "model_version")
    assert len(rows) == 60
    assert set(rows) == {
        ("works well", "positive", "mine"),
        ("broke early", "negative", "mine"),
    }


def test_table_commands(spark, tmp_path, odd_dir, run):
    run(
        f"score {odd_dir}/review_rows.parquet ~/scored --bundle {odd_dir} --bundle-version crowded"
    )
    run(f"republish {odd_dir}/stored_reviews.parquet ~/topic")
    run("replay ~/topic ~/replayed")
    run(f"query run_counts {odd_dir} --output ~/counts")
    outputs = ("scored", "replayed", "counts")
    row_counts = [spark.read.parquet(f"{tmp_path}/{name}").count() for name in outputs]
    assert row_counts == [90, 400, 5]


def test_reports_reflect_streamed_rows_before_and_after_repair(
    spark, tmp_path, odd_dir, run
):
    store_path = "~/stored_reviews.parquet"
    model_args = f"--bundle {odd_dir} --bundle-version crowded"
    unreachable_scorer_args = (
        "--scorer-url http://nowhere:none --starting earliest --checkpoint ~/progress"
    )
    run(
        f"enrich {odd_dir}/reviews_raw.parquet {store_path} ~/out {unreachable_scorer_args} --drain"
    )
    run(f"report sentiment_rollup {store_path} --output ~/before")
    run(f"repair {store_path} {model_args}")
    run("query sentiment_rollup ~ --output ~/after")
    rollup_dfs = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("before", "after")
    )
    counts = [
        collect_rows(df.where("grain = 'total'"), "n_rows", "n_failed")
        for df in rollup_dfs
    ]
    assert counts == [[(300, 300)], [(300, 0)]]


def test_missing_bundle_raises_before_stream_starts(tmp_path, run):
    with pytest.raises(FileNotFoundError):
        run("enrich ~/raw ~/store ~/enriched --bundle ~/absent --checkpoint ~/progress")
    assert not (tmp_path / "progress").exists()


def test_report_raises_on_missing_store(run):
    with pytest.raises(FileNotFoundError, match="review store"):
        run("report sentiment_by_channel ~/absent")


def test_release_saves_new_thresholds_without_overwriting_source(
    spark, tmp_path, odd_dir, run
):
    run(
        f"release strict ~/strict --bundle {odd_dir} --bundle-version crowded --pos-threshold 0.9"
    )
    run("release both ~/both --bundle ~/strict --neg-threshold 0")
    strict_bundle, derived_bundle = (
        load_bundle(spark, f"{tmp_path}/{name}") for name in ("strict", "both")
    )
    assert derived_bundle.settings == strict_bundle.settings | {
        "model_version": "both",
        "neg_threshold": 0,
    }
    assert strict_bundle.pos_threshold == 0.9 and strict_bundle.neg_threshold > 0
    with pytest.raises(FileExistsError):
        run("release other ~/strict --bundle ~/strict")
