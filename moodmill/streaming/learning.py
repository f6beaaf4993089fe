"""Online logistic regression for sentiment, trained on a stream of labelled examples.

Earlier batches are summarized by each weight's value and precision (Chapelle and Li, 2011). Each
new batch is feature-hashed once, and training minimizes its log loss plus a quadratic penalty for
deviating from the previous weights. Every iteration sums the exact gradient over all tasks, so the
result does not depend on how the batch is partitioned.
"""

import json
import logging
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodmill.functions.hashing import FeatureSpace, hashed_features
from moodmill.models.bundle import Bundle, build_weight_table, load_bundle, save_bundle
from moodmill.operators.corpus import is_positive
from moodmill.plans.workspace import materialize
from moodmill.sources import files
from moodmill.streaming.runner import Batch, StreamRun

logger = logging.getLogger(__name__)

_PRIOR_PRECISION = 0.25
# The intercept is fitted as an extra constant feature, on the same scale as a token feature.
_BIAS_VALUE = 0.2
# Training stops when a step's expected loss decrease falls below this fraction of the first step's.
_CONVERGENCE_TOLERANCE = 2e-3
_LBFGS_HISTORY_SIZE = 8
_PROGRESS_FILE = "progress.json"
_LATEST_POINTER_FILE = "_newest"


@dataclass(frozen=True, eq=False)
class _LearnerState:
    """Dense weights and accumulated loss curvature. The last entry of each is for the intercept."""

    weights: np.ndarray
    evidence: np.ndarray
    n_trained: int = 0


class _Loss(NamedTuple):
    """A loss value with its gradient and Hessian diagonal."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def _log_loss(examples: DataFrame, weights: np.ndarray) -> _Loss:
    """Compute the total log loss of hashed examples, collecting at most one row per bucket."""
    bc_weights = examples.sparkSession.sparkContext.broadcast(weights)
    size = len(weights)

    def sum_loss(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss, gradient, curvature = sums = np.zeros((3, size))
        for batch in batches:
            entries = batch["features"].flatten()
            n_rows = batch.num_rows
            row_indices = np.append(
                pc.list_parent_indices(batch["features"]), np.arange(n_rows)
            )
            buckets = np.append(entries.field("bucket_no"), np.full(n_rows, size - 1))
            values = np.append(
                entries.field("feature_value"), np.full(n_rows, _BIAS_VALUE)
            )
            margins = np.bincount(row_indices, values * bc_weights.value[buckets])
            targets = batch["target"].to_numpy()
            p_pos = np.exp(-np.logaddexp(0, -margins))
            loss[-1] += np.sum(np.logaddexp(0, margins) - targets * margins)
            gradient += np.bincount(
                buckets, (p_pos - targets)[row_indices] * values, size
            )
            curvature += np.bincount(
                buckets, (p_pos * (1 - p_pos))[row_indices] * values**2, size
            )
        nonzero = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero, *sums[:, nonzero]], ["bucket_no", *_Loss._fields]
        )

    schema = "bucket_no bigint, value double, gradient double, curvature double"
    totals = (
        examples.mapInArrow(sum_loss, schema)
        .groupBy("bucket_no")
        .sum(*_Loss._fields)
        .toArrow()
    )
    bc_weights.destroy()
    buckets, losses, *derivatives = (column.to_numpy() for column in totals.columns)
    return _Loss(
        losses.sum(), *(np.bincount(buckets, deriv, size) for deriv in derivatives)
    )


def _lbfgs_step(
    loss: _Loss, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS step from recent ``(weight step, gradient delta)`` pairs."""
    direction, alphas = -loss.gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    direction /= loss.curvature
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _update_learner(
    state: _LearnerState, examples: DataFrame, space: FeatureSpace
) -> _LearnerState:
    """Train on a batch of examples and return the updated learner state."""
    target = is_positive().cast("double").alias("target")
    features = hashed_features(F.col("text"), space).alias("features")
    hashed = materialize(examples.select(target, features))
    precision = state.evidence + _PRIOR_PRECISION

    def objective(weights: np.ndarray) -> _Loss:
        loss = _log_loss(hashed.rows, weights)
        delta = weights - state.weights
        value = loss.value + precision @ delta**2 / 2
        return _Loss(
            value, loss.gradient + precision * delta, loss.curvature + precision
        )

    weights, history = state.weights, deque(maxlen=_LBFGS_HISTORY_SIZE)
    current = objective(weights)
    step = _lbfgs_step(current, history)
    min_decrease = _CONVERGENCE_TOLERANCE * (-current.gradient @ step)
    while (expected_decrease := -current.gradient @ step) > max(min_decrease, 1e-9):
        trial = objective(weights + step)
        if current.value - trial.value < expected_decrease / 100:
            step = step / 3
            continue
        history.append((step, trial.gradient - current.gradient))
        weights, current = weights + step, trial
        step = _lbfgs_step(current, history)
    return _LearnerState(
        weights, current.curvature - _PRIOR_PRECISION, state.n_trained + hashed.n_rows
    )


def _to_dense_array(table: DataFrame, size: int) -> np.ndarray:
    sparse = table.toArrow()
    dense = np.zeros(size)
    dense[sparse["bucket_no"].to_numpy()] = sparse["weight"].to_numpy()
    return dense


@dataclass(frozen=True)
class OnlineModel:
    """A directory with one model snapshot per batch, each saved as a bundle."""

    path: str
    version: str = "online_v1"
    space: FeatureSpace = FeatureSpace()

    def _newest(self, spark: SparkSession) -> str | None:
        if not files.exists(spark, f"{self.path}/{_LATEST_POINTER_FILE}"):
            return None
        return f"{self.path}/{files.read_text(spark, f'{self.path}/{_LATEST_POINTER_FILE}')}"

    def bundle(self, spark: SparkSession) -> Bundle:
        """Load the latest snapshot. Raises an error if the model has not been trained yet."""
        return load_bundle(spark, self._newest(spark) or self.path)

    def n_trained(self, spark: SparkSession) -> int:
        """Return the number of examples the latest snapshot was trained on."""
        latest_path = self._newest(spark)
        if latest_path is None:
            return 0
        return json.loads(files.read_text(spark, f"{latest_path}/{_PROGRESS_FILE}"))[
            "n_trained"
        ]

    def _restore(self, spark: SparkSession) -> _LearnerState:
        size = self.space.num_features + 1
        latest_path = self._newest(spark)
        if latest_path is None:
            return _LearnerState(np.zeros(size), np.zeros(size))
        bundle = load_bundle(spark, latest_path)
        if bundle.space != self.space:
            raise ValueError(f"the model in {self.path} was begun with {bundle.space}")
        weights = _to_dense_array(bundle.weights, size)
        weights[-1] = bundle.intercept / _BIAS_VALUE
        curvature = spark.read.schema(bundle.weights.schema).parquet(
            f"{latest_path}/evidence"
        )
        return _LearnerState(
            weights, _to_dense_array(curvature, size), self.n_trained(spark)
        )

    def _save(self, spark: SparkSession, state: _LearnerState, path: str) -> None:
        buckets = np.arange(len(state.weights))
        weights = build_weight_table(spark, buckets[:-1], state.weights[:-1])
        intercept = float(state.weights[-1] * _BIAS_VALUE)
        progress = json.dumps({"n_trained": state.n_trained})
        with files.committed_once(spark, path) as temp_dir:
            save_bundle(
                Bundle(self.version, weights, intercept, **self.space._asdict()),
                temp_dir,
            )
            build_weight_table(spark, buckets, state.evidence).write.parquet(
                f"{temp_dir}/evidence"
            )
            files.write_text(spark, f"{temp_dir}/{_PROGRESS_FILE}", progress)

    def learn(self, batch: Batch) -> None:
        """Resume training from the latest snapshot and save a new one. Skips replayed batches."""
        spark = batch.rows.sparkSession
        snapshot_path = f"{self.path}/{batch.name}"
        if not files.exists(spark, snapshot_path):
            state = _update_learner(self._restore(spark), batch.rows, self.space)
            self._save(spark, state, snapshot_path)
            logger.info(
                "batch %d: the model has seen %d lines", batch.number, state.n_trained
            )
        files.write_text(spark, f"{self.path}/{_LATEST_POINTER_FILE}", batch.name)


def start_learning(
    examples: DataFrame, model: OnlineModel, run: StreamRun
) -> StreamingQuery:
    """Update the model with every batch of a stream of ``(text, label)`` examples."""
    return run.start(examples.select("text", "label"), model.learn)
