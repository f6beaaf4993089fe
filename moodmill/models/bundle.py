"""Model bundles: a linear sentiment model with its feature settings, thresholds and version."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import NEG_THRESHOLD, POS_THRESHOLD
from moodmill.functions.hashing import FeatureSpace
from moodmill.plans.projection import literal_table, union_all
from moodmill.schemas import ddl
from moodmill.sources import files
from moodmill.sources.tables import TABLE_SCHEMAS, read_table, table_path

# The served and candidate model versions used by the built-in queries.
SERVED_VERSION = "hashing_sgd_3class_v1"
CANDIDATE_VERSION = "hashing_sgd_3class_v2"

LOGISTIC, HINGE = "logistic", "hinge"

# 64 MB per Python worker. Larger models use a join instead of a broadcast.
MAX_BROADCAST_WEIGHTS = 1 << 22

_WEIGHT_SCHEMA = "bucket_no int, weight double"
_SETTINGS_FILE = "bundle.json"
_EDITION_FILE = "MODEL_TABLES"
_SETTING_TYPES = {
    "model_version": "string",
    "classifier": "string",
    "num_features": "int",
    "intercept": "double",
    "pos_threshold": "double",
    "neg_threshold": "double",
    "valid_from": "bigint",
    "max_ngram": "int",
}


@dataclass(frozen=True, eq=False)
class Bundle:
    """A linear model. ``weights`` has at most one row per bucket; missing buckets have weight 0.

    ``valid_from`` is the scheduled activation time, in microseconds since the Unix epoch.
    """

    model_version: str
    weights: DataFrame
    intercept: float = 0.0
    classifier: str = LOGISTIC
    num_features: int = FeatureSpace().num_features
    max_ngram: int = 1
    pos_threshold: float = POS_THRESHOLD
    neg_threshold: float = NEG_THRESHOLD
    valid_from: int | None = None

    def __post_init__(self) -> None:
        if self.num_features < 1 or self.max_ngram not in (1, 2):
            raise ValueError(f"bundle {self.model_version} has no usable feature space")

    @property
    def space(self) -> FeatureSpace:
        """The feature space used to vectorize texts."""
        return FeatureSpace(self.num_features, self.max_ngram)

    @property
    def settings(self) -> dict:
        """All fields except ``weights``."""
        return {
            f.name: getattr(self, f.name) for f in fields(self) if f.name != "weights"
        }

    @cached_property
    def broadcast_weights(self) -> Broadcast | None:
        """A cached broadcast of the sorted buckets and their weights, or None if too large."""
        may_exceed_limit = self.num_features > MAX_BROADCAST_WEIGHTS
        if may_exceed_limit and self.weights.count() > MAX_BROADCAST_WEIGHTS:
            return None
        table = self.weights.toArrow().sort_by("bucket_no")
        arrays = (
            table["bucket_no"].to_numpy().astype(np.int64),
            table["weight"].to_numpy(),
        )
        return self.weights.sparkSession.sparkContext.broadcast(arrays)

    def release(self) -> None:
        """Destroy the broadcast weights, which must not be in use. They reload on next access."""
        if (broadcast := vars(self).pop("broadcast_weights", None)) is not None:
            broadcast.destroy()


def build_weight_table(
    spark: SparkSession, buckets: np.ndarray, weights: np.ndarray
) -> DataFrame:
    """Build a bundle's weight table from fitted coefficients, dropping zeros."""
    is_nonzero = weights != 0
    columns = {
        "bucket_no": buckets[is_nonzero].astype(np.int32),
        "weight": weights[is_nonzero],
    }
    return spark.createDataFrame(pa.table(columns), _WEIGHT_SCHEMA)


def read_bundles(spark: SparkSession, data_dir: str) -> list[Bundle]:
    """Read all bundles from the ``model_bundles`` and ``model_weights`` tables, sorted by version.

    If tables have been exported to ``data_dir``, the latest export is read.
    """
    if files.exists(spark, f"{data_dir}/{_EDITION_FILE}"):
        data_dir = f"{data_dir}/{files.read_text(spark, f'{data_dir}/{_EDITION_FILE}')}"
    settings, weights = (
        read_table(spark, data_dir, t) for t in ("model_bundles", "model_weights")
    )
    bundles = []
    for row in settings.withColumn("valid_from", F.unix_micros("valid_from")).collect():
        bundle_weights = weights.where(
            F.col("model_version") == row.model_version
        ).drop("model_version")
        overrides = {
            name: value for name, value in row.asDict().items() if value is not None
        }
        bundles.append(Bundle(weights=bundle_weights, **overrides))
    return sorted(bundles, key=lambda bundle: bundle.model_version)


def read_bundle(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> Bundle:
    """Read one bundle from the model tables. Raise ``LookupError`` if the version is missing."""
    for bundle in read_bundles(spark, data_dir):
        if bundle.model_version == version:
            return bundle
    raise LookupError(f"no bundle {version!r} in {data_dir}")


def settings_table(spark: SparkSession, bundles: Sequence[Bundle]) -> DataFrame:
    """Return the bundles' settings with the ``model_bundles`` schema."""
    rows = [
        tuple(bundle.settings[name] for name in _SETTING_TYPES) for bundle in bundles
    ]
    settings = literal_table(spark, rows, ddl(_SETTING_TYPES))
    return settings.withColumn("valid_from", F.timestamp_micros("valid_from"))


def weights_table(spark: SparkSession, bundles: Sequence[Bundle]) -> DataFrame:
    """Return the bundles' weights with the ``model_weights`` schema."""
    weight_dfs = (
        bundle.weights.select(F.lit(bundle.model_version), "*") for bundle in bundles
    )
    return union_all(
        [literal_table(spark, [], TABLE_SCHEMAS["model_weights"]), *weight_dfs]
    )


def export_bundles(
    spark: SparkSession, bundles: Sequence[Bundle], data_dir: str
) -> None:
    """Write bundles as a new snapshot of the ``model_bundles`` and ``model_weights`` tables.

    The pointer file is written last, so a running job always reads a complete snapshot.
    """
    snapshot = f"edition-{files.unique_name()}"
    for name, build_table in (
        ("model_weights", weights_table),
        ("model_bundles", settings_table),
    ):
        build_table(spark, bundles).write.parquet(
            table_path(f"{data_dir}/{snapshot}", name)
        )
    files.write_text(spark, f"{data_dir}/{_EDITION_FILE}", snapshot)


def save_bundle(bundle: Bundle, path: str) -> None:
    """Save a bundle as a self-contained directory, replacing any existing bundle.

    The settings file is written last and points to its own weights, so a concurrent reader loads
    either the old model or the new one, never a mix of both.
    """
    weights_dir = f"weights-{files.unique_name()}"
    bundle.weights.write.parquet(f"{path}/{weights_dir}")
    settings_json = json.dumps(bundle.settings | {"weights": weights_dir}, indent=2)
    files.write_text(
        bundle.weights.sparkSession, f"{path}/{_SETTINGS_FILE}", settings_json
    )


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load a saved bundle. Raise an error if it does not exist."""
    files.require_path(spark, f"{path}/{_SETTINGS_FILE}", "model bundle")
    settings = json.loads(files.read_text(spark, f"{path}/{_SETTINGS_FILE}"))
    weights = spark.read.schema(_WEIGHT_SCHEMA).parquet(f"{path}/{settings['weights']}")
    return Bundle(**(settings | {"weights": weights}))
