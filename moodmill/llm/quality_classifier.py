"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document's features are its hashed words, structural statistics and metadata. Each feature has a
weight and a latent factor vector, and pairwise interactions are dot products of those vectors.
The sum over all pairs is half the difference between the squared sum and the sum of squares, so
scoring is linear in the number of non-zero features. It takes one pass over Arrow batches, without
a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from moodmill.llm import text_arrays
from moodmill.llm.corpus import (
    SampleLimit,
    document_id,
    document_text,
    labelled_sample,
    read_corpus_table,
)
from moodmill.llm.literals import broadcast_object
from moodmill.llm.text_arrays import SparseVector, sigmoid

WORD_BITS = 16
METADATA_BITS = 12
DECISION_THRESHOLD = 0.3

# Feature index layout: words, then metadata, then structural statistics.
_METADATA_OFFSET = 1 << WORD_BITS
_STRUCTURE_OFFSET = _METADATA_OFFSET + (1 << METADATA_BITS)
# Character classes whose relative frequencies are used as features.
_ALPHABETS = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    string.whitespace,
    ".,;:",
    "!?",
    "#*$%&@^~+=",
    "|<>{}[]/\\_",
)
_MAX_Z_SCORE = 5
_EPOCHS = 6
_INITIAL_LEARNING_RATE = 0.3
_FACTOR_LEARNING_RATE_SCALE = 0.2
_DECAY = 1e-4


@dataclass(frozen=True)
class _DocumentFeatures:
    """A document's word, metadata and unstandardised structural features."""

    words: SparseVector
    metadata: SparseVector
    structure: np.ndarray


def _extract_features(texts: pa.Array, metadata: pa.Array) -> list[_DocumentFeatures]:
    words = text_arrays.hash_words(texts)
    characters = text_arrays.to_code_points(texts)
    n_words = np.maximum(words.count(), 1)
    n_characters = np.maximum(characters.count(), 1)
    n_lines, n_repeated_lines = text_arrays.count_lines(texts)
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[
        words.values[bigram_starts] == words.values[bigram_starts + 1]
    ]
    structure = [
        *(
            np.sqrt(n / n_characters)
            for n in text_arrays.count_ascii(characters, *_ALPHABETS)
        ),
        np.log(n_words),
        np.log(n_characters / n_words),
        np.log(n_words / np.maximum(n_lines, 1)),
        n_repeated_lines / np.maximum(n_lines, 1),
        words.count(adjacent_repeats) / n_words,
        words.count_repeated(1) / n_words,
        words.count_repeated(3) / n_words,
    ]
    features_by_text = zip(
        text_arrays.hashed_vectors([words], WORD_BITS),
        text_arrays.hashed_vectors([text_arrays.hash_words(metadata)], METADATA_BITS),
        np.column_stack(structure),
        strict=True,
    )
    return [_DocumentFeatures(*feature_groups) for feature_groups in features_by_text]


def _metadata_tokens(documents: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column to one token, bucketing numeric values on a log scale."""
    tokens = []
    for name in columns:
        value = F.col(name)
        if isinstance(documents.schema[name].dataType, NumericType):
            number = value.cast("double")
            value = F.signum(number) * F.rint(F.log2(1 + F.abs(number)))
        tokens.append(F.hex(F.xxhash64(F.lit(name), value.cast("string"))))
    return F.concat_ws(" ", *tokens).alias("metadata")


@dataclass
class FactorisationMachine:
    """Model parameters, standardisation statistics and input metadata column names."""

    metadata_columns: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def vector(self, document: _DocumentFeatures) -> SparseVector:
        """Assemble a document's feature vector. Each feature group has roughly unit norm."""
        z_scores = (document.structure - self.centre) / self.spread
        clipped = np.clip(z_scores, -_MAX_Z_SCORE, _MAX_Z_SCORE)
        indices = [
            document.words.features,
            document.metadata.features + _METADATA_OFFSET,
            np.arange(_STRUCTURE_OFFSET, len(self.weights)),
        ]
        values = [
            document.words.values,
            document.metadata.values,
            clipped / len(clipped) ** 0.5,
        ]
        return SparseVector(np.concatenate(indices), np.concatenate(values))

    def margin(self, vector: SparseVector) -> float:
        """Return the log odds of the positive class."""
        scaled = self.factors.take(vector.features, axis=0) * vector.values[:, None]
        total = scaled.sum(axis=0)
        pairwise = (total @ total - np.vdot(scaled, scaled)) / 2
        return self.bias + self.weights[vector.features] @ vector.values + pairwise

    def learn(self, vector: SparseVector, target: float, learning_rate: float) -> None:
        """Take one gradient descent step on a document's log loss."""
        update = learning_rate * (target - sigmoid(self.margin(vector)))
        factors = self.factors.take(vector.features, axis=0)
        values = vector.values[:, None]
        gradient = values * (vector.values @ factors - factors * values)
        decay = 1 - learning_rate * _DECAY
        self.bias += update
        self.weights[vector.features] *= decay
        self.weights[vector.features] += update * vector.values
        self.factors[vector.features] = (
            decay * factors + _FACTOR_LEARNING_RATE_SCALE * update * gradient
        )


def train_factorisation_machine(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = (),
    rank: int = 8,
    bound: SampleLimit = SampleLimit(),
) -> FactorisationMachine | None:
    """Fit the model to ``labels`` (``doc_id``, ``quality``) on a sample limited by ``bound``.

    Null and conflicting labels are ignored. Returns None if there are no labelled documents.
    """
    metadata = _metadata_tokens(documents, metadata_columns)
    inputs = documents.select(document_id(), document_text(), metadata)
    sample = labelled_sample(inputs, labels, bound)
    if sample.num_rows == 0:
        return None
    texts = sample["text"].combine_chunks()
    metadata_tokens = sample["metadata"].combine_chunks()
    features = [
        d
        for s in text_arrays.slice_by_bytes(texts)
        for d in _extract_features(texts[s], metadata_tokens[s])
    ]
    structure = np.array([document.structure for document in features])
    n_features = _STRUCTURE_OFFSET + structure.shape[1]
    rng = np.random.default_rng(0)
    model = FactorisationMachine(
        tuple(metadata_columns),
        centre=structure.mean(axis=0),
        spread=structure.std(axis=0) + 0.01,
        bias=0.0,
        weights=np.zeros(n_features),
        factors=rng.normal(0, 0.02, (n_features, rank)),
    )
    vectors = list(map(model.vector, features))
    targets = sample["label"].to_numpy()
    for epoch in range(_EPOCHS):
        for row in rng.permutation(len(vectors)):
            model.learn(
                vectors[row],
                targets[row],
                _INITIAL_LEARNING_RATE * (1 - epoch / _EPOCHS),
            )
    return model


def score_quality(
    documents: DataFrame,
    model: FactorisationMachine | None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return each document's ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``).

    Without a model every score is 0.5. Null text is treated as empty and null metadata as a
    distinct value; long texts are not truncated. Rows are scored independently, including those
    with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    score = F.lit(0.5)
    if model is not None:
        broadcast_model = broadcast_object(documents.sparkSession, model)

        @text_arrays.text_udf("double")
        def quality_score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            fm = broadcast_model.value
            margins = [
                fm.margin(fm.vector(d)) for d in _extract_features(texts, metadata)
            ]
            return pa.array(sigmoid(np.array(margins, np.float64)))

        score = quality_score(
            document_text(), _metadata_tokens(documents, model.metadata_columns)
        )
    scored = documents.select(document_id(), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% test split. Null ids are never held out."""
    return F.coalesce(F.crc32(document_id().cast("string")) % 5 == 0, F.lit(False))


def quality_classifier_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labels outside the test split, then score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_quality(
        documents, train_factorisation_machine(documents, labels, ["n_chars"])
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
