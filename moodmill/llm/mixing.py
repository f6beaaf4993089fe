"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Spark counts the tokens in each cell of the three-way contingency table. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then finds a factor for every source, language and
topic such that the cells, weighted by the product of their factors, match all three target
marginals. That product is the sampling probability for the cell's documents.

Every value has its own marginal, however rare it is. Small tables are raked in driver memory, and
large ones run the same algorithm as distributed aggregations and joins.
"""

import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import topics
from moodmill.llm.corpus import (
    document_text,
    doc_id_from_key,
    filter_kept_documents,
    read_corpus_table,
    row_key,
    materialize_step,
)
from moodmill.llm.tokenizer import broadcast_encoder, token_count
from moodmill.plans.lookup import can_broadcast, lookup
from moodmill.plans.projection import literal_table, union_all
from moodmill.plans.workspace import Materialized, scratch_scope, shared_folder
from moodmill.sources.files import TemporaryFolder
from moodmill.sources.tables import write_table

MAX_CELLS_IN_MEMORY = 250_000

_MAX_SWEEPS = 2_000
_TOLERANCE = 1e-6
_MAX_FACTOR = 1e30
_DIMENSIONS = ("source", "lang", "topic")


@dataclass(frozen=True)
class Target:
    """Target distribution of sampled tokens over the values of one column.

    If ``weights`` is set, shares are proportional to it, and null and all unlisted values have a
    combined weight of ``others``. Otherwise, shares are proportional to the observed shares raised
    to ``exponent`` (1 preserves them, 0 makes them uniform), and null is an ordinary value.
    """

    weights: Mapping[str, float] | None = None
    others: float = 0.0
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if min([self.others, *(self.weights or {}).values()]) < 0:
            raise ValueError("weights must not be negative")


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: three target distributions and the overall ``token_share`` to sample.

    Topics are read from ``topic_column``, or else found by clustering and numbered from "0".
    Clustering stops when no centroid moves by more than ``topic_tolerance``, or with a warning
    after ``max_topic_steps``.
    """

    source: Target = Target(exponent=0.5)
    lang: Target = Target(exponent=0.7)
    topic: Target = Target(exponent=0.7)
    token_share: float = 0.6
    topic_column: str | None = None
    n_topics: int = 8
    seed: int = 0
    topic_tolerance: float = 1e-3
    max_topic_steps: int = 300

    def __post_init__(self) -> None:
        if not 0 <= self.token_share <= 1:
            raise ValueError(f"token_share must be from 0 to 1, not {self.token_share}")

    def row_key(self) -> Column:
        """Build a row key from all columns that affect sampling."""
        return row_key("source", "lang", *filter(None, [self.topic_column]))


def _key(column: str) -> Column:
    """Encode a column as a non-null string for use as a null-safe join key."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def _allocate_budget(levels: DataFrame, budget: float) -> Column:
    """Allocate the budget by ``weight``, capping levels at ``supply`` and redistributing the excess."""
    supply, weight = F.col("supply"), F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = scale * weight > supply
        n_capped, capped_tokens, uncapped_weight = levels.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, supply)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return F.least(supply, scale * weight)
        scale = max(scale, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _with_marginal(
    cells: DataFrame, column: str, target: Target, budget: float
) -> Materialized:
    """Add each cell's level (``<column>_level``) and its target marginal (``<column>_wanted``)."""
    key = f"{column}_key"
    level = f"{column}_level"
    supply = F.sum("tokens")
    if target.weights is None:
        cells, weight = cells.withColumn(level, F.col(key)), supply**target.exponent
    else:
        weight_rows = [
            (value, float(weight)) for value, weight in target.weights.items()
        ]
        weight_table = literal_table(
            cells.sparkSession, weight_rows, "value string, named double"
        )
        cells = lookup(
            cells, weight_table.select(_key("value").alias(key), "named"), [key], "left"
        )
        cells = cells.withColumn(
            level, F.when(F.isnull("named"), "others").otherwise(F.col(key))
        )
        weight = F.coalesce(F.max("named"), F.lit(float(target.others)))
    levels = materialize_step(
        cells.groupBy(level).agg(supply.alias("supply"), weight.alias("weight"))
    )
    marginal = _allocate_budget(levels.rows, budget)
    with_marginal = lookup(cells, levels, [level]).withColumn(
        f"{column}_wanted", marginal
    )
    return materialize_step(with_marginal.drop("named", "supply", "weight"))


def _warn_on_missed_targets(error: float) -> None:
    if error > 0.01:
        warnings.warn(
            f"conflicting targets are missed by {error:.0%} of the tokens", stacklevel=3
        )


def rake(
    tokens: np.ndarray, levels: list[np.ndarray], marginals: list[np.ndarray]
) -> np.ndarray:
    """Fit per-cell sampling probabilities, capped at 1, so expected tokens match the marginals.

    ``levels`` holds every cell's level in each dimension. If the marginals conflict, the first
    dimension matches most closely because it is fitted last, and a warning reports the error.
    """
    products, max_error = np.ones(len(tokens)), 0.0
    # Floor fully sampled levels at 1; scaling alone would take thousands of sweeps to converge.
    floors = [
        (target >= np.bincount(level, tokens, len(target)))[level]
        for level, target in zip(levels, marginals, strict=True)
    ]
    for _ in range(_MAX_SWEEPS):
        max_error = 0.0
        for level, target, floor in reversed(
            list(zip(levels, marginals, floors, strict=True))
        ):
            expected = np.bincount(level, tokens * products.clip(max=1), len(target))
            max_error = max(
                max_error, np.abs(expected - target).sum() / max(target.sum(), 1)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            products = (products * factors[level]).clip(
                floor & (products > 0), _MAX_FACTOR
            )
        if max_error < _TOLERANCE:
            break
    _warn_on_missed_targets(max_error)
    return products.clip(max=1)


def _rake_in_memory(cells: DataFrame) -> DataFrame:
    """Run ``rake`` on the driver and return each cell's keys and ``probability``."""
    keys = [f"{column}_key" for column in _DIMENSIONS]
    levels = []
    marginals = []
    table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    for column in _DIMENSIONS:
        level = (
            table[f"{column}_level"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices = np.unique(level, return_index=True)
        levels.append(level)
        marginals.append(table[f"{column}_wanted"].to_numpy()[first_indices])
    probabilities = rake(table["tokens"].to_numpy(), levels, marginals)
    raked = table.select(keys).append_column("probability", [probabilities])
    return cells.sparkSession.createDataFrame(raked)


def _run_raking_sweep(cells: DataFrame) -> tuple[DataFrame, float]:
    """Fit ``product`` to each dimension in turn and return the cells and maximum relative error."""
    product = F.col("product")
    expected = F.col("expected")
    target = F.col("wanted")
    errors = []
    factor = F.when(expected > 0, target / expected).otherwise(1.0)
    floor = ((target >= F.col("supply")) & (product > 0)).cast("double")
    fitted = F.least(F.greatest(product * factor, floor), F.lit(_MAX_FACTOR))
    error = F.sum(F.abs(expected - target)) / F.greatest(F.sum(target), F.lit(1))
    for column in reversed(_DIMENSIONS):
        level_totals = materialize_step(
            cells.groupBy(level := f"{column}_level").agg(
                F.sum(F.col("tokens") * F.least(product, F.lit(1.0))).alias("expected"),
                F.max(f"{column}_wanted").alias("wanted"),
                F.sum("tokens").alias("supply"),
            )
        )
        errors.append(level_totals.rows.agg(F.zeroifnull(error)))
        cells = (
            lookup(cells, level_totals, [level])
            .withColumn("product", fitted)
            .select(cells.columns)
        )
    return cells, max(value for (value,) in union_all(errors).collect())


def _rake_with_joins(cells: DataFrame) -> DataFrame:
    """Run a distributed ``rake`` for any number of cells, keeping only the latest sweep on disk."""
    spark = cells.sparkSession
    cells = cells.withColumn("product", F.lit(1.0))
    previous_folder = None
    for _ in range(_MAX_SWEEPS):
        folder = TemporaryFolder(spark, shared_folder(spark))
        with scratch_scope():
            updated_cells, max_error = _run_raking_sweep(cells)
            cells = write_table(updated_cells, f"{folder.path}/cells")
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
        if max_error < _TOLERANCE:
            break
    _warn_on_missed_targets(max_error)
    probability = F.least("product", F.lit(1.0)).alias("probability")
    return cells.select(*(f"{column}_key" for column in _DIMENSIONS), probability)


def _profile_documents(
    documents: DataFrame, mixture: Mixture, tokenizer_file: str | None
) -> DataFrame:
    """Return each row's key, source, language, token count, and topic or sketch for clustering."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file)
    text = document_text()
    if mixture.topic_column:
        topic_or_sketch = F.col(mixture.topic_column).cast("string").alias("topic")
    else:
        topic_or_sketch = topics.word_sketch(text).alias("sketch")
    metadata_cols = (
        F.col(name).cast("string").alias(name) for name in ("source", "lang")
    )
    n_tokens = (token_count(text, encoder) + 1).alias("n_tokens")
    return materialize_step(
        documents.select(mixture.row_key(), *metadata_cols, n_tokens, topic_or_sketch)
    ).rows


def sample_mixture(
    documents: DataFrame,
    mixture: Mixture = Mixture(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per document with its cell, ``n_tokens``, ``probability`` and ``kept`` flag.

    Token counts include one end token per document. Sampling is without replacement and uses a
    seeded hash of the row, so it is deterministic across retries and repartitioning.

    Null text is treated as empty and counts as one token; long texts are not truncated. A null
    source, language or topic is weighted according to its ``Target``. Duplicate rows are all
    counted, and are kept or dropped together; ids may be null. Other columns are ignored, and empty
    input produces empty output.
    """
    profiles = _profile_documents(documents, mixture, tokenizer_file)
    if not mixture.topic_column:
        topic_params = (
            mixture.n_topics,
            mixture.topic_tolerance,
            mixture.max_topic_steps,
        )
        profiles = materialize_step(
            topics.with_topics(profiles, _key("lang"), *topic_params)
        ).rows

    cell_keys = {f"{column}_key": _key(column) for column in _DIMENSIONS}
    keyed_profiles = profiles.withColumns(cell_keys)
    cells = materialize_step(
        keyed_profiles.groupBy(*cell_keys).agg(F.sum("n_tokens").alias("tokens"))
    )
    budget = (
        mixture.token_share * cells.rows.agg(F.zeroifnull(F.sum("tokens"))).first()[0]
    )
    for column in _DIMENSIONS:
        cells = _with_marginal(cells.rows, column, getattr(mixture, column), budget)
    fits_in_memory = cells.n_rows <= MAX_CELLS_IN_MEMORY and can_broadcast(cells)
    raked = materialize_step(
        _rake_in_memory(cells.rows) if fits_in_memory else _rake_with_joins(cells.rows)
    )

    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "row_key"), 11
    ) / float(1 << 53)
    return lookup(keyed_profiles, raked, list(cell_keys)).select(
        doc_id_from_key(F.col("row_key")).alias("doc_id"),
        "source",
        "lang",
        "topic",
        "n_tokens",
        "probability",
        (uniform_hash < F.col("probability")).alias("kept"),
        "row_key",
    )


def mix_documents(
    documents: DataFrame,
    mixture: Mixture = Mixture(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return the documents selected by ``sample_mixture``, with all their columns."""
    return filter_kept_documents(
        documents, mixture.row_key(), sample_mixture(documents, mixture, tokenizer_file)
    )


def mixing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 60% of the tokens, flattening the source, language and topic distributions."""
    return sample_mixture(read_corpus_table(spark, data_dir, "documents")).drop(
        "row_key"
    )
