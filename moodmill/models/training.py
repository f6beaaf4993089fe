"""Train linear sentiment models on hashed features with MLlib."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import NEG_THRESHOLD, POS_THRESHOLD
from moodmill.functions.hashing import FeatureSpace, hashed_features
from moodmill.models.bundle import (
    HINGE,
    LOGISTIC,
    MAX_BROADCAST_WEIGHTS,
    Bundle,
    export_bundles,
    build_weight_table,
    load_bundle,
    read_bundle,
    save_bundle,
)
from moodmill.operators.corpus import TEST, TRAIN, is_positive, read_labelled_lines
from moodmill.operators.scoring import predict
from moodmill.plans.workspace import materialize, run_folder

logger = logging.getLogger(__name__)

_ESTIMATORS = {LOGISTIC: LogisticRegression, HINGE: LinearSVC}

# The default L2 penalty is this constant divided by the number of examples, so regularisation
# weakens as the training set grows.
_PRIOR_STRENGTH = {LOGISTIC: 0.25, HINGE: 1.0}
_TYPICAL_CURVATURE = 0.15
_CONDITIONING_VALUE = 1e8
# Each optimiser step is a Spark job, so the overhead of tiny partitions outweighs the parallelism.
_MIN_EXAMPLES_PER_TASK = 40_000


@dataclass(frozen=True)
class FitSettings:
    """Training settings. The objective is mean loss plus ``penalty * sum(weights ** 2) / 2``.

    Training stops on convergence within ``tolerance``. A warning is logged if it reaches
    ``max_iterations`` first. Both decision thresholds are stored in the bundle.
    """

    classifier: str = LOGISTIC
    penalty: float | None = None
    tolerance: float = 1e-3
    max_iterations: int = 1000
    pos_threshold: float = POS_THRESHOLD
    neg_threshold: float = NEG_THRESHOLD


# Settings that converge to nearly the same minimum on any cluster.
CONVERGED_FIT = FitSettings(penalty=1e-4, tolerance=1e-6)


@dataclass(frozen=True)
class Fit:
    """A fitted bundle with its coefficient vector, iteration count and final loss."""

    bundle: Bundle
    coefficients: np.ndarray
    iterations: int
    loss: float


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Pre-hashed examples as MLlib vectors, with one dimension per active hash bucket."""

    vectors: DataFrame
    buckets: np.ndarray
    space: FeatureSpace

    @classmethod
    def of(
        cls, examples: DataFrame, space: FeatureSpace = FeatureSpace()
    ) -> "TrainingSet":
        """Hash the ``text`` of labelled examples into feature vectors, keeping other columns."""
        features = hashed_features(F.col("text"), space).alias("features")
        hashed = materialize(examples.select("*", features).drop("text")).rows
        active_buckets = hashed.select(
            F.explode("features.bucket_no").alias("bucket_no")
        ).distinct()
        if (
            space.num_features > MAX_BROADCAST_WEIGHTS
            and active_buckets.count() > MAX_BROADCAST_WEIGHTS
        ):
            raise ValueError(
                f"the optimiser holds at most {MAX_BROADCAST_WEIGHTS} buckets in use"
            )
        buckets = np.sort(active_buckets.toArrow()["bucket_no"].to_numpy())
        vectors = hashed.withColumn("features", _as_vector(F.col("features"), buckets))
        return cls(vectors, buckets, space)

    def stored(self) -> "TrainingSet":
        """Return a copy with materialised vectors, to avoid recomputing them across fits."""
        return replace(self, vectors=materialize(self.vectors).rows)

    def with_margins(self, fits: Sequence[Fit]) -> DataFrame:
        """Add a ``margins`` array with one value per fit. Fits must use this set's dimensions."""
        sc = self.vectors.sparkSession.sparkContext
        broadcast_models = sc.broadcast(
            [(fit.coefficients, fit.bundle.intercept) for fit in fits]
        )

        @F.arrow_udf("array<double>")
        def compute_margins(indices: pa.Array, values: pa.Array) -> pa.Array:
            row_indices = indices.value_parent_indices()
            feature_indices = indices.flatten().to_numpy()
            feature_values = values.flatten().to_numpy()
            margins_by_model = [
                intercept
                + np.bincount(
                    row_indices, weights[feature_indices] * feature_values, len(values)
                )
                for weights, intercept in broadcast_models.value
            ]
            return pa.array(
                list(np.column_stack(margins_by_model)), pa.list_(pa.float64())
            )

        vector = F.unwrap_udt("features")
        return self.vectors.withColumn(
            "margins", compute_margins(vector["indices"], vector["values"])
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the examples, keeping the same feature dimensions."""
        return replace(self, vectors=self.vectors.where(condition))


def _vector_size(buckets: np.ndarray) -> int:
    return max(len(buckets), 1)


def _as_vector(features: Column, buckets: np.ndarray) -> Column:
    @F.arrow_udf(VectorUDT())
    def to_sparse_vector(batch: pa.Array) -> pa.Array:
        entries = batch.flatten()
        indices = np.searchsorted(buckets, entries.field("bucket_no")).astype(np.int32)
        fields = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), _vector_size(buckets), np.int32),
            "indices": pa.ListArray.from_arrays(batch.offsets, indices),
            "values": pa.ListArray.from_arrays(
                batch.offsets, entries.field("feature_value")
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return to_sparse_vector(features)


def _conditioning_row(
    training_set: TrainingSet, penalty: float, n_examples: int
) -> DataFrame:
    """Build a synthetic example with near-zero weight that helps MLlib converge on rare words.

    MLlib's optimiser always divides features by their standard deviation. For a rare word, this
    inflates the penalty's curvature so much that 1,000 iterations are not enough. This row adds
    the penalty to every feature's variance, which turns the scaling into a good diagonal
    preconditioner. It changes gradients by at most 1e-7 of the penalty, so the minimum is
    effectively unchanged.
    """
    added_variance = penalty / _TYPICAL_CURVATURE
    values = F.array_repeat(
        F.lit(_CONDITIONING_VALUE), _vector_size(training_set.buckets)
    )
    return training_set.vectors.sparkSession.range(1, numPartitions=1).select(
        F.lit(1.0).alias("label"),
        array_to_vector(values).alias("features"),
        F.lit(added_variance * n_examples / _CONDITIONING_VALUE**2).alias("weight"),
    )


def fit_bundle(
    training_set: TrainingSet, version: str, settings: FitSettings = FitSettings()
) -> Fit:
    """Fit a bundle. Raise ValueError unless the training set contains both classes."""
    n_examples, n_positive = training_set.vectors.agg(
        F.count("*"), F.count_if(is_positive())
    ).first()
    if n_positive in (0, n_examples):
        raise ValueError("training needs both negative and positive examples")
    penalty = settings.penalty
    if penalty is None:
        penalty = _PRIOR_STRENGTH[settings.classifier] / n_examples

    examples = training_set.vectors.select(
        is_positive().cast("double").alias("label"),
        "features",
        F.lit(1.0).alias("weight"),
    ).coalesce(math.ceil(n_examples / _MIN_EXAMPLES_PER_TASK))
    estimator = _ESTIMATORS[settings.classifier](
        regParam=penalty,
        standardization=False,
        weightCol="weight",
        tol=settings.tolerance,
        maxIter=settings.max_iterations,
    )
    model = estimator.fit(
        examples.union(_conditioning_row(training_set, penalty, n_examples))
    )
    summary = model.summary() if settings.classifier == HINGE else model.summary

    coefficients = model.coefficients.toArray()[: len(training_set.buckets)]
    bundle = Bundle(
        model_version=version,
        weights=build_weight_table(
            examples.sparkSession, training_set.buckets, coefficients
        ),
        intercept=model.intercept,
        classifier=settings.classifier,
        pos_threshold=settings.pos_threshold,
        neg_threshold=settings.neg_threshold,
        **training_set.space._asdict(),
    )
    fit = Fit(
        bundle, coefficients, summary.totalIterations, summary.objectiveHistory[-1]
    )
    logger.info(
        "fitted %s in %d iterations, final loss %.8f", version, fit.iterations, fit.loss
    )
    if fit.iterations >= settings.max_iterations:
        logger.warning(
            "the fit of %s reached its limit of iterations before converging", version
        )
    return fit


def train_sentiment_model(
    examples: DataFrame,
    bundle_path: str,
    version: str = "v1",
    settings: FitSettings = FitSettings(),
    space: FeatureSpace = FeatureSpace(),
) -> Bundle:
    """Train a model on ``(text, label)`` examples, save it, and return the reloaded bundle."""
    training_set = TrainingSet.of(examples.select("text", "label"), space)
    save_bundle(fit_bundle(training_set, version, settings).bundle, bundle_path)
    return load_bundle(examples.sparkSession, bundle_path)


def _score_test_lines(
    spark: SparkSession, data_dir: str, version: str, classifier: str
) -> DataFrame:
    examples = read_labelled_lines(spark, data_dir, TRAIN)
    path = run_folder(spark, "bundle")
    bundle = train_sentiment_model(examples, path, version, FitSettings(classifier))
    return predict(read_labelled_lines(spark, data_dir, TEST), bundle)


def train_sentiment_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic model on the corpus's training split and score the test split."""
    scored = _score_test_lines(spark, data_dir, "v1", LOGISTIC)
    return scored.select(
        "line_id", "label", "p_pos", "sentiment_label", "model_version"
    )


def train_margin_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hinge-loss model on the corpus's training split and score the test split."""
    scored = _score_test_lines(spark, data_dir, "hinge_v1", HINGE)
    return scored.select("line_id", "label", "margin", "p_pos", "sentiment_label")


def fit_logistic_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model to convergence, export and reload it, and score every labelled line."""
    examples = read_labelled_lines(spark, data_dir, TRAIN).select("text", "label")
    fit = fit_bundle(TrainingSet.of(examples), "converged_v1", CONVERGED_FIT)
    export_dir = run_folder(spark, "model-tables")
    export_bundles(spark, [fit.bundle], export_dir)
    exported = read_bundle(spark, export_dir, fit.bundle.model_version)
    scored = predict(read_labelled_lines(spark, data_dir), exported)
    return scored.select("line_id", "corpus_file", "label", "p_pos")
