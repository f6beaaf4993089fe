"""Tests for quality metrics against a Python reference and both quality models on held-out data."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodmill.llm import quality_classifier, quality_rules
from moodmill.llm.corpus import SampleLimit, labelled_sample, read_corpus_table
from moodmill.llm.text_arrays import SparseVector
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    junk,
    make_labelled_corpus,
    prose,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def compute_expected_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def make_numbered_words(n_words: int) -> str:
    return " ".join(f"w{n}" for n in range(n_words))


def test_metrics_and_base_rules_at_boundary_values(spark):
    boundary_texts = [
        make_numbered_words(49),
        make_numbered_words(50),
        make_numbered_words(30) + " x" * 30,
        make_numbered_words(30) + " x" * 31,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 50)]
    result_df = quality_rules.apply_quality_rules(
        make_documents_df(spark, rows), model=None
    )
    expected = [(n, *compute_expected_metrics(text or "")) for n, text in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_rows(result_df, [(*row, not row[-1], None) for row in expected])


def test_quality_rules_on_sample_documents(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    result_df = quality_rules.quality_rules_query(spark, sample_dir)
    assert_rows(
        result_df.drop("kept", "p_good"),
        [(n, *compute_expected_metrics(text)) for n, text in rows],
    )
    assert result_df.where("kept AND base_failed").isEmpty()


def test_ngram_model_drops_unseen_low_quality_documents_and_preserves_schema(spark):
    rows, labels_df = make_labelled_corpus(spark, 150)
    model = quality_rules.train_ngram_model(
        make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]), labels_df
    )
    held_out_rows = [(n, (prose if n < 20 else junk)(80, 1000 + n)) for n in range(40)]
    documents_df = make_documents_df(
        spark, [*held_out_rows, held_out_rows[0], (41, None)]
    )
    filtered_df = quality_rules.drop_low_quality(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert_rows(filtered_df.select("doc_id"), [(0,), *((n,) for n in range(20))])


def test_probabilities_reflect_noisy_labels(spark):
    rows = [(n, (prose if n % 2 else junk)(60, n)) for n in range(1200)]
    noisy_labels = [(n, int(n % 2 != (n % 5 == 0))) for n in range(1000)]
    documents_df = make_documents_df(spark, rows)
    model = quality_rules.train_ngram_model(
        documents_df, literal_table(spark, noisy_labels, LABEL_SCHEMA)
    )
    held_out_df = quality_rules.apply_quality_rules(
        documents_df.where("doc_id >= 1000"), model
    )
    means = dict(collect_rows(held_out_df.groupBy(F.col("doc_id") % 2).avg("p_good")))
    assert means == pytest.approx({0: 0.2, 1: 0.8}, abs=0.06)


@pytest.mark.parametrize("labels", [[], [(101, 1), (102, None), (None, 0), (7, 0)]])
def test_train_ngram_model_returns_none_without_both_classes(spark, labels):
    documents_df = make_documents_df(spark, make_labelled_corpus(spark, 5)[0])
    labels_df = literal_table(spark, labels, LABEL_SCHEMA)
    assert quality_rules.train_ngram_model(documents_df, labels_df) is None


def test_labelled_sample_respects_limits_and_skips_conflicting_labels(spark):
    rows = [(n, "0123456789") for n in [*range(100), 1, 1]]
    labels_df = literal_table(
        spark, [(0, 0), *((n, 1) for n in range(200)), (1, 1)], LABEL_SCHEMA
    )
    documents_df = make_documents_df(spark, rows).select("doc_id", "text")

    def sample_ids(**limits):
        sample = labelled_sample(documents_df, labels_df, SampleLimit(**limits))
        return sorted(sample["doc_id"].to_pylist())

    assert sample_ids() == list(range(1, 100))
    assert (
        sample_ids(max_rows=7) == sample_ids(max_bytes=75)
        and len(sample_ids(max_rows=7)) == 7
    )


def test_classifier_recall_on_held_out_sample_documents(spark, sample_dir):
    scored_df = quality_classifier.quality_classifier_query(spark, sample_dir)
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    held_out_df = scored_df.where("held_out").join(labels_df, "doc_id")
    recall_df = held_out_df.groupBy("quality").agg(
        F.avg(F.expr("int(quality = predicted)"))
    )
    assert [recall >= 0.85 for _, recall in collect_rows(recall_df)] == [True, True]


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows, labels_df = make_labelled_corpus(spark, 60)
    flipped = F.when(quality_classifier.is_held_out(), 1 - F.col("quality"))
    scored_dfs = []
    for name, quality in (
        ("plain", F.col("quality")),
        ("flipped", F.coalesce(flipped, "quality")),
    ):
        documents_df = make_documents_df(spark, rows).withColumn(
            "n_chars", F.length("text")
        )
        documents_df.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.withColumn("quality", quality).write.parquet(
            f"{tmp_path}/{name}/labels.parquet"
        )
        scored_dfs.append(
            quality_classifier.quality_classifier_query(spark, f"{tmp_path}/{name}")
        )
    assert_rows(scored_dfs[0], collect_rows(scored_dfs[1]))


def test_factorisation_machine_margin_matches_pairwise_sum():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    values = rng.normal(size=4)
    model = quality_classifier.FactorisationMachine(
        (), None, None, 0.5, weights, factors
    )
    entries = list(zip([1, 4, 5, 8], values, strict=True))
    pairwise_sum = sum(
        factors[i] @ factors[j] * x * y for (i, x), (j, y) in combinations(entries, 2)
    )
    expected = 0.5 + sum(weights[i] * x for i, x in entries) + pairwise_sum
    assert model.margin(SparseVector(np.array([1, 4, 5, 8]), values)) == pytest.approx(
        expected
    )


def test_factorisation_machine_learns_nonlinear_feature_interaction(spark):
    rows = [
        (n, ["red", "tan"][n % 2], ["shop", "wiki"][n // 2 % 2]) for n in range(1000)
    ]
    documents_df = literal_table(spark, rows, "doc_id bigint, text string, site string")
    true_labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(1000)]
    labels_df = literal_table(spark, true_labels[:900], LABEL_SCHEMA)
    model = quality_classifier.train_factorisation_machine(
        documents_df, labels_df, ["site"]
    )
    assert_rows(
        quality_classifier.score_quality(documents_df, model).drop("score"), true_labels
    )


def test_scores_all_edge_case_rows(spark):
    rows, labels_df = make_labelled_corpus(spark, 30)
    invalid_lengths = F.expr(
        "array(null, -3, double('nan'), double('inf'))[int(doc_id & 3)]"
    )
    documents_df = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]).withColumn(
        "n_chars", invalid_lengths
    )
    model = quality_classifier.train_factorisation_machine(
        documents_df, labels_df, ["n_chars", "label"]
    )
    scored_rows = collect_rows(quality_classifier.score_quality(documents_df, model))
    assert len(scored_rows) == len(rows) + len(EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in scored_rows
    )


def test_empty_input_and_missing_model(spark):
    empty_df, (rows, labels_df) = make_documents_df(spark, []), make_labelled_corpus(
        spark, 1
    )
    model = quality_rules.train_ngram_model(empty_df, labels_df)
    assert quality_rules.apply_quality_rules(empty_df, model).isEmpty()
    assert quality_classifier.train_factorisation_machine(empty_df, labels_df) is None
    assert_rows(
        quality_classifier.score_quality(make_documents_df(spark, rows), None),
        [(100, 0.5, 1)],
    )
