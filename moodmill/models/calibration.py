"""Measure a bundle's probability calibration and correct it with Platt scaling."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.models.bundle import Bundle, read_bundles
from moodmill.models.evaluation import predict_corpus_per_bundle
from moodmill.models.thresholds import floor_step
from moodmill.operators.corpus import is_positive, read_labelled_lines
from moodmill.operators.scoring import predict_with_each

_N_BINS = 10

_CELLS_PER_OCTAVE = 1024
_MAX_NEWTON_STEPS = 100
_NOISE = 1e-12
_CALIBRATION_SCHEMA = (
    "model_version string, n_lines bigint, slope double, shift double, "
    "loss_before double, loss_after double"
)


def calibration_table(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed positive rates in ten bins, with each bundle's overall error."""
    bin_no = F.least(floor_step(F.col("p_pos"), _N_BINS), F.lit(_N_BINS - 1))
    bins = predictions.groupBy("model_version", bin_no.alias("bin_no")).agg(
        F.count("*").alias("n_lines"),
        F.avg("p_pos").alias("mean_p_pos"),
        F.avg(is_positive().cast("double")).alias("positive_share"),
    )
    window = Window.partitionBy("model_version")
    error_sum = F.sum(
        F.col("n_lines") * F.abs(F.col("mean_p_pos") - F.col("positive_share"))
    )
    return bins.withColumn(
        "calibration_error", error_sum.over(window) / F.sum("n_lines").over(window)
    )


def _cross_entropy(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> float:
    return float(weights @ (np.logaddexp(0, logits) - targets * logits))


def _fit_sigmoid(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit slope and shift to minimise cross-entropy, using damped Newton steps on z-scores."""
    mean = weights @ margins
    std = np.sqrt(weights @ (margins - mean) ** 2)
    design = np.column_stack([(margins - mean) / std, np.ones_like(margins)])
    coefs = np.zeros(2)
    for _ in range(_MAX_NEWTON_STEPS):
        p_pos = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T @ (design * (weights * p_pos * (1 - p_pos))[:, None])
        step = np.linalg.solve(hessian, design.T @ (weights * (p_pos - targets)))
        max_loss = _cross_entropy(design @ coefs, targets, weights) + _NOISE
        while _cross_entropy(design @ (coefs - step), targets, weights) > max_loss:
            step /= 2
        coefs -= step
        if np.abs(step).max() < _NOISE:
            break
    return np.array([coefs[0] / std, coefs[1] - coefs[0] * mean / std])


def _fit_platt_scaling(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit Platt scaling for one bundle, using two points per cell with its mean and variance."""
    n_lines = cells["n"].sum()
    n_positive = cells["n"][cells["positive"]].sum()
    smoothed_targets = (n_positive + 1) / (n_positive + 2), 1 / (
        n_lines - n_positive + 2
    )
    targets = np.tile(np.where(cells["positive"], *smoothed_targets), 2)
    weights = np.tile(cells["n"] / (2 * n_lines), 2)
    margins = np.concatenate(
        [cells["mean"] - cells["spread"], cells["mean"] + cells["spread"]]
    )
    if math.isclose(cells["lowest"].min(), cells["highest"].max(), rel_tol=_NOISE):
        slope = 0.0
        shift = np.log((weights @ targets) / (1 - weights @ targets))
    else:
        slope, shift = _fit_sigmoid(margins, targets, weights)
    loss_before = _cross_entropy(margins, targets, weights)
    loss_after = min(
        _cross_entropy(slope * margins + shift, targets, weights), loss_before
    )
    return pd.DataFrame(
        [
            (
                cells["model_version"].iloc[0],
                n_lines,
                slope,
                shift,
                loss_before,
                loss_after,
            )
        ]
    )


def calibrate_margin_model(lines: DataFrame, bundles: list[Bundle]) -> DataFrame:
    """Fit the slope and shift that map each bundle's margins to calibrated probabilities.

    The lines are scanned once, not once per Newton step. Margins are aggregated into histogram
    cells whose width is 0.07 percent of their distance from the intercept, so the cell count is
    bounded by the range of a double rather than by the data size. Keeping two moments per cell
    gives an approximation error of about 1e-10.
    """
    intercepts = F.map_from_arrays(
        F.lit([bundle.model_version for bundle in bundles]).cast("array<string>"),
        F.lit([bundle.intercept for bundle in bundles]).cast("array<double>"),
    )
    distance = F.col("margin") - intercepts[F.col("model_version")]
    cells = (
        predict_with_each(lines, bundles)
        .groupBy(
            "model_version",
            is_positive().alias("positive"),
            F.signum(distance).alias("side"),
            F.floor(F.log2(F.abs(distance)) * _CELLS_PER_OCTAVE).alias("cell"),
        )
        .agg(
            F.count("*").alias("n"),
            F.avg("margin").alias("mean"),
            F.stddev_pop("margin").alias("spread"),
            F.min("margin").alias("lowest"),
            F.max("margin").alias("highest"),
        )
    )
    return cells.groupBy("model_version").applyInPandas(
        _fit_platt_scaling, _CALIBRATION_SCHEMA
    )


def calibration_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calibration table for every bundle on the corpus."""
    return calibration_table(predict_corpus_per_bundle(spark, data_dir))


def calibrate_margin_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling for every bundle on the corpus."""
    lines = read_labelled_lines(spark, data_dir)
    return calibrate_margin_model(lines, read_bundles(spark, data_dir))
