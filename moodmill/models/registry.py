"""A file-based model registry that stores bundles and tracks the served version."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import label_counts, log_loss, sigmoid
from moodmill.models.bundle import (
    Bundle,
    load_bundle,
    read_bundle,
    read_bundles,
    save_bundle,
    settings_table,
    weights_table,
)
from moodmill.models.training import train_sentiment_model
from moodmill.operators.corpus import TEST, TRAIN, is_positive, read_labelled_lines
from moodmill.operators.scoring import predict_with_each, with_margins
from moodmill.plans.projection import literal_table
from moodmill.plans.workspace import run_folder
from moodmill.schemas import NEGATIVE, POSITIVE
from moodmill.sources import files
from moodmill.sources.tables import read_table, read_texts

logger = logging.getLogger(__name__)

_PROMOTION_SCHEMA = (
    "n_corpus bigint, n_reviews bigint, n_test bigint, "
    "served_log_loss double, candidate_log_loss double, promoted boolean"
)


@dataclass(frozen=True)
class Registry:
    """Versioned bundles in one directory. All versions are retained to allow rollback."""

    path: str

    def bundle_path(self, version: str) -> str:
        """Return the storage path for a bundle version."""
        return f"{self.path}/bundle-{quote(version, safe='')}"

    def add(self, bundle: Bundle) -> None:
        """Save a bundle without serving it."""
        save_bundle(bundle, self.bundle_path(bundle.model_version))

    def load(self, spark: SparkSession, version: str) -> Bundle:
        """Load the saved bundle for a version."""
        return load_bundle(spark, self.bundle_path(version))

    def serve(self, spark: SparkSession, version: str) -> None:
        """Promote a saved version to serving."""
        self.load(spark, version)
        files.write_text(spark, f"{self.path}/SERVED", version)

    def served(self, spark: SparkSession) -> Bundle:
        """Load the currently served bundle."""
        files.require_path(spark, f"{self.path}/SERVED", "served version")
        return self.load(spark, files.read_text(spark, f"{self.path}/SERVED"))


def describe_bundles(bundles: Sequence[Bundle], texts: DataFrame) -> DataFrame:
    """Summarise each bundle's settings, weights and predicted label counts on ``texts``."""
    spark = texts.sparkSession
    weight_stats = (
        weights_table(spark, bundles)
        .groupBy("model_version")
        .agg(
            F.count_if(F.col("weight") != 0).alias("n_weights"),
            F.sum(F.abs("weight")).alias("abs_weight_sum"),
        )
    )
    prediction_counts = (
        predict_with_each(texts, bundles).groupBy("model_version").agg(*label_counts())
    )
    settings = settings_table(spark, bundles).drop("valid_from", "max_ngram")
    summary = settings.join(weight_stats, "model_version", "left")
    return summary.join(prediction_counts, "model_version", "left").fillna(0)


def model_save_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload every bundle in the model tables, then summarise the reloaded copies."""
    registry = Registry(run_folder(spark, "registry"))
    bundles = read_bundles(spark, data_dir)
    for bundle in bundles:
        registry.add(bundle)
    loaded = [registry.load(spark, bundle.model_version) for bundle in bundles]
    return describe_bundles(loaded, read_texts(spark, data_dir, "review_rows"))
