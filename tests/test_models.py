"""Test model training and calibration on held-out data or against reference solutions."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from moodmill.catalog import with_shared_definitions
from moodmill.functions.hashing import FeatureSpace
from moodmill.models import calibration, comparison, training, tuning
from moodmill.models.bundle import load_bundle
from moodmill.operators.corpus import TEST, TRAIN, read_labelled_lines
from moodmill.operators.scoring import predict
from moodmill.plans.projection import literal_table
from tests.brute_force import compute_auc, vectorize_text
from tests.comparison import assert_matches_sql, collect_rows, sql_rows
from tests.odd_tables import make_synthetic_corpus, write_data_folder


def solve_logistic(design_matrix, targets, penalties):
    """Return the weights that minimize L2-regularized mean log loss, using damped Newton steps."""
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (p - targets) / len(p) + penalties * weights
        hessian = (design_matrix.T * p * (1 - p)) @ design_matrix / len(p) + np.diag(
            penalties
        )
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def compute_label_auc(df, score_col):
    return compute_auc(
        (score, label == "positive")
        for score, label in collect_rows(df, score_col, "label")
    )


def make_examples_df(spark, positive_text, negative_text):
    rows = [(positive_text, "positive"), (negative_text, "negative")] * 20
    return literal_table(spark, rows, "text string, label string")


def test_logistic_model_meets_holdout_auc_threshold(spark, sample_dir):
    scored_df = training.train_sentiment_model_query(spark, sample_dir)
    sql = "SELECT line_id, label FROM labelled_lines WHERE corpus_file = 'test'"
    assert_matches_sql(
        scored_df.select("line_id", "label"), with_shared_definitions(sql), sample_dir
    )
    assert compute_label_auc(scored_df, "p_pos") >= 0.85


def test_margin_model_meets_holdout_auc_threshold(spark, sample_dir):
    assert (
        compute_label_auc(
            training.train_margin_model_query(spark, sample_dir), "margin"
        )
        >= 0.82
    )


@pytest.mark.parametrize(
    "query", [training.train_sentiment_model_query, training.train_margin_model_query]
)
def test_learns_synthetic_signal_without_data_leakage(spark, tmp_path, query):
    test_only_rows = [(-1, TEST, b"__label__2 unheard"), (-2, TEST, b"__label__1")]
    scored_df = query(
        spark,
        write_data_folder(
            tmp_path, {"corpus_lines": make_synthetic_corpus() + test_only_rows}
        ),
    )
    assert compute_label_auc(scored_df, "p_pos") >= 0.98
    probabilities = dict(collect_rows(scored_df, "line_id", "p_pos"))
    assert probabilities[-1] == probabilities[-2]


def test_converged_fit_matches_reference_solution(spark, odd_dir):
    lines = sql_rows(
        with_shared_definitions("FROM labelled_lines ORDER BY line_id"), odd_dir
    )
    vectors = [vectorize_text(text, 262144) for *_, text in lines]
    buckets = sorted(set().union(*vectors))
    design_matrix = np.array(
        [[vector.get(bucket, 0) for bucket in buckets] + [1] for vector in vectors]
    )
    is_training = np.array([split == TRAIN for _, split, _, _ in lines])
    targets = np.array([label == "positive" for _, _, label, _ in lines])
    penalties = np.array([1e-4] * len(buckets) + [0])
    weights = solve_logistic(
        design_matrix[is_training], targets[is_training], penalties
    )
    scored_df = training.fit_logistic_weights_query(spark, odd_dir)
    actual = sorted(collect_rows(scored_df, "line_id", "p_pos"))
    assert [p for _, p in actual] == pytest.approx(
        1 / (1 + np.exp(-design_matrix @ weights)), rel=2e-3
    )


def test_fit_converges_with_rare_tokens(spark, sample_dir):
    train_df = read_labelled_lines(spark, sample_dir, TRAIN).select("text", "label")
    fit = training.fit_bundle(
        training.TrainingSet.of(train_df), "v", training.CONVERGED_FIT
    )
    scored_rows = collect_rows(predict(train_df, fit.bundle), "text", "label", "p_pos")
    gradient = defaultdict(
        float, {bucket: 1e-4 * w for bucket, w in collect_rows(fit.bundle.weights)}
    )
    for text, label, p_pos in scored_rows:
        for bucket, value in (vectorize_text(text, 262144) | {"intercept": 1}).items():
            gradient[bucket] += (
                (p_pos - (label == "positive")) * value / len(scored_rows)
            )
    # The L2 penalty is a lower bound on the objective's curvature, so the gradient norm
    # divided by the penalty bounds the distance to the minimum.
    assert math.hypot(*gradient.values()) / 1e-4 < 0.01
    assert fit.iterations < 100


def test_fit_warns_only_at_max_iterations(spark, sample_dir, caplog):
    train_df = read_labelled_lines(spark, sample_dir, TRAIN).select("text", "label")
    high_dim_set = training.TrainingSet.of(train_df, FeatureSpace(1 << 30))
    assert (
        training.fit_bundle(high_dim_set, "v").iterations < 100
        and "limit" not in caplog.text
    )
    training.fit_bundle(high_dim_set, "v", training.FitSettings(max_iterations=2))
    assert "limit of iterations" in caplog.text


def test_training_allows_empty_text_but_requires_both_labels(spark, tmp_path):
    empty_text_df = make_examples_df(spark, "", None)
    assert training.train_sentiment_model(
        empty_text_df, str(tmp_path)
    ).weights.isEmpty()
    with pytest.raises(ValueError, match="both"):
        training.train_sentiment_model(
            empty_text_df.where("label = 'positive'"), str(tmp_path)
        )


def test_tuning_selects_bigrams_when_word_order_matters(spark, tmp_path):
    phrases = {"positive": "good not bad", "negative": "bad not good"}
    rows = [
        (f"{text} no{n}", label) for n in range(40) for label, text in phrases.items()
    ]
    examples_df = literal_table(spark, rows, "text string, label string")
    grid = [tuning.Candidate(4096, max_ngram, -3) for max_ngram in (1, 2)]
    results_df = tuning.tune_sentiment_model(
        examples_df, examples_df, str(tmp_path), grid
    )
    unigram, bigram = sorted(results_df.collect())
    assert unigram.cv_auc < 0.6 and not unigram.is_best and unigram.test_auc is None
    assert (bigram.n_train, bigram.cv_auc, bigram.is_best, bigram.test_auc) == (
        80,
        1,
        True,
        1,
    )
    assert load_bundle(spark, str(tmp_path)).space == (4096, 2)


def test_default_grid_search_saves_best_model(spark, sample_dir, tmp_path):
    train_df, test_df = (
        read_labelled_lines(spark, sample_dir, split) for split in (TRAIN, TEST)
    )
    results = tuning.tune_sentiment_model(train_df, test_df, str(tmp_path)).collect()
    (best,) = [row for row in results if row.is_best]
    assert len(results) == 8 and all(
        0.75 <= row.cv_auc <= best.cv_auc for row in results
    )
    saved_auc = compute_label_auc(
        predict(test_df, load_bundle(spark, str(tmp_path))), "p_pos"
    )
    assert best.test_auc == pytest.approx(saved_auc) and saved_auc >= 0.85


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_calibration_matches_platt_scaling_on_full_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = "SELECT model_version, list(margin), list(label = 'positive') FROM predicted_lines"
    grouped_rows = sql_rows(
        with_shared_definitions(f"{sql} GROUP BY 1 ORDER BY 1"), data_dir
    )
    actual = sorted(
        collect_rows(calibration.calibrate_margin_model_query(spark, data_dir))
    )
    for row, (version, margins, is_positive) in zip(actual, grouped_rows, strict=True):
        n, n_positive = len(is_positive), sum(is_positive)
        targets = np.where(
            is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n - n_positive + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(n)])
        zero_slope_penalties = np.array([1e30 if len(set(margins)) == 1 else 0, 0])
        solution = solve_logistic(design_matrix, targets, zero_slope_penalties)
        losses = [
            np.mean(np.logaddexp(0, z) - targets * z)
            for z in (margins, design_matrix @ solution)
        ]
        assert row[:2] == (version, n)
        assert row[2:] == pytest.approx((*solution, *losses), rel=1e-7, abs=1e-10)


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_bootstrap_interval_matches_normal_approximation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        WITH marks AS (
            SELECT *, ((p_pos >= 0.5) = (label = 'positive'))::INT AS mark FROM predicted_lines)
        SELECT a.model_version, count(*), avg(a.mark - b.mark), stddev_pop(a.mark - b.mark)
        FROM marks AS a JOIN marks AS b USING (line_id)
        WHERE b.is_served AND NOT a.is_served GROUP BY 1 ORDER BY 1
    """
    expected = sql_rows(with_shared_definitions(sql), data_dir)
    actual = sorted(collect_rows(comparison.bootstrap_model_gap_query(spark, data_dir)))
    for row, (version, n, accuracy_gap, stddev) in zip(actual, expected, strict=True):
        std_error = stddev / math.sqrt(n)
        assert row[:3] == pytest.approx((version, n, accuracy_gap))
        normal_interval = (
            accuracy_gap - 1.96 * std_error,
            accuracy_gap + 1.96 * std_error,
        )
        assert row[3:] == pytest.approx(normal_interval, abs=0.3 * std_error + 1 / n)


@pytest.mark.parametrize("folder", ["odd_dir", "large_sample_dir"])
def test_sampled_shares_approximate_population_shares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT coalesce(channel, 'app'), count(*), avg((p.sentiment_score = -1)::INT),
               avg((p.sentiment_score = 0)::INT), avg((p.sentiment_score = 1)::INT)
        FROM stored_reviews JOIN predictions AS p ON origin = 'store' AND id = store_id
        WHERE is_candidate GROUP BY 1 ORDER BY 1
    """
    expected = sql_rows(with_shared_definitions(sql), data_dir)
    actual = sorted(
        collect_rows(comparison.estimate_sentiment_shares_query(spark, data_dir))
    )
    for row, (channel, n_rows, *shares) in zip(actual, expected, strict=True):
        assert row[:3] == (channel, n_rows, min(n_rows, 2000))
        tolerance = 2.5 / math.sqrt(2000) if n_rows > 2000 else 1e-9
        assert row[3:] == pytest.approx(shares, abs=tolerance)
