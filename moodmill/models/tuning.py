"""Tune the number of features, n-gram length and L2 penalty by cross-validation."""

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.hashing import FeatureSpace
from moodmill.models.bundle import save_bundle
from moodmill.models.evaluation import area_under_curve
from moodmill.models.training import Fit, FitSettings, TrainingSet, fit_bundle
from moodmill.operators.corpus import TEST, TRAIN, read_labelled_lines
from moodmill.operators.scoring import margin_probability, predict
from moodmill.plans.projection import literal_table, union_all
from moodmill.plans.workspace import run_folder

# A single fit leaves the cluster idle between iterations, so run several concurrently.
_CONCURRENT_FITS = 8
_RESULT_SCHEMA = (
    "num_features int, max_ngram int, penalty_exponent int, "
    "n_train bigint, cv_auc double, is_best boolean, test_auc double"
)


class Candidate(NamedTuple):
    """One hyperparameter combination. The penalty is ``10 ** penalty_exponent``."""

    num_features: int
    max_ngram: int
    penalty_exponent: int

    @property
    def space(self) -> FeatureSpace:
        """The candidate's feature space."""
        return FeatureSpace(self.num_features, self.max_ngram)

    def fit(self, training_set: TrainingSet, version: str) -> Fit:
        """Fit a logistic model with the candidate's penalty."""
        return fit_bundle(
            training_set, version, FitSettings(penalty=10**self.penalty_exponent)
        )


DEFAULT_GRID = tuple(
    map(Candidate._make, itertools.product((4096, 262144), (1, 2), (-3, -5)))
)


def _score_validation_fold(fold: TrainingSet, fits: dict[int, Fit]) -> DataFrame:
    """Score a held-out fold with models trained on the other folds, keyed by grid index."""
    margins = fold.with_margins(list(fits.values()))
    indexed_margins = F.arrays_zip(F.lit(list(fits)), "margins")
    return margins.select(
        "label", "fold", F.inline(indexed_margins).alias("candidate_no", "margin")
    )


def _mean_auc(folds: Sequence[DataFrame]) -> dict[int, float | None]:
    """Return each candidate's mean AUC over the held-out folds."""
    predictions = margin_probability(union_all(folds))
    fold_aucs = area_under_curve(predictions, ["candidate_no", "fold"])
    return dict(fold_aucs.groupBy("candidate_no").agg(F.avg("auc")).collect())


def tune_sentiment_model(
    train: DataFrame,
    test: DataFrame,
    bundle_path: str,
    grid: Sequence[Candidate] = DEFAULT_GRID,
    n_folds: int = 3,
) -> DataFrame:
    """Cross-validate a grid on ``train``, then refit and save the best candidate.

    Only the best model is evaluated on ``test``. Folds are assigned by text hash, so duplicate
    lines cannot leak between training and validation.
    """
    spark = train.sparkSession
    train_with_folds = train.select(
        "text", "label", F.pmod(F.xxhash64("text"), F.lit(n_folds)).alias("fold")
    )
    spaces = sorted({candidate.space for candidate in grid})

    @inheritable_thread_target(spark)
    def hash_examples(space: FeatureSpace) -> TrainingSet:
        return TrainingSet.of(train_with_folds, space).stored()

    @inheritable_thread_target(spark)
    def fit_excluding_fold(candidate: Candidate, fold: int) -> Fit:
        return candidate.fit(
            training_sets[candidate.space].where(F.col("fold") != fold), f"fold_{fold}"
        )

    with ThreadPoolExecutor(_CONCURRENT_FITS) as pool:
        training_sets = dict(zip(spaces, pool.map(hash_examples, spaces), strict=True))
        futures = [
            [pool.submit(fit_excluding_fold, candidate, fold) for candidate in grid]
            for fold in range(n_folds)
        ]
        scored_folds = [
            _score_validation_fold(
                training_sets[space].where(F.col("fold") == fold),
                {
                    i: future.result()
                    for i, future in enumerate(futures[fold])
                    if grid[i].space == space
                },
            )
            for fold, space in itertools.product(range(n_folds), spaces)
        ]

    cv_auc = _mean_auc(scored_folds)
    best_index = max(range(len(grid)), key=lambda i: cv_auc[i] or 0.0)
    training_set = training_sets[grid[best_index].space]
    bundle = grid[best_index].fit(training_set, "tuned_v1").bundle
    save_bundle(bundle, bundle_path)
    test_metrics = area_under_curve(predict(test, bundle), ["model_version"]).first()
    test_auc = test_metrics.auc if test_metrics else None
    n_train = training_set.vectors.count()
    rows = [
        (
            *candidate,
            n_train,
            cv_auc[i],
            i == best_index,
            test_auc if i == best_index else None,
        )
        for i, candidate in enumerate(grid)
    ]
    return literal_table(spark, rows, _RESULT_SCHEMA)


def tune_sentiment_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the default grid on the corpus."""
    train, test = (
        read_labelled_lines(spark, data_dir, split) for split in (TRAIN, TEST)
    )
    return tune_sentiment_model(train, test, run_folder(spark, "bundle"))
