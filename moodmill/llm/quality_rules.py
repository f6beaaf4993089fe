"""Quality filtering with fixed thresholds on text statistics and a predicted quality probability.

The probability comes from logistic regression over hashed word and character n-grams. It is fitted
on a bounded sample of labelled documents and calibrated on out-of-fold margins (Platt, 1999).
The rules are evaluated in one pass over Arrow batches, without a shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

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

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (2, 3)
HASH_BITS = 18

_FOLDS = 4
_EPOCHS = 6
_INITIAL_LEARNING_RATE = 4.0

_VERDICT_TYPE = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, p_good double"
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_p_good: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """Logistic regression with a calibrated weight for each of the 2 ** ``HASH_BITS`` buckets."""

    weights: np.ndarray
    intercept: float

    def p_good(self, vectors: list[SparseVector]) -> np.ndarray:
        """Return the predicted probability that each text is labelled good."""
        margins = np.array(
            [self.weights[v.features] @ v.values for v in vectors], np.float64
        )
        return sigmoid(margins + self.intercept)


class _TokenizedTexts:
    """A slice of texts, tokenized once for both the counts and the n-gram features."""

    def __init__(self, texts: pa.Array):
        self._words = text_arrays.hash_words(texts)
        self._characters = text_arrays.to_code_points(texts)
        n_spaces, n_symbols = text_arrays.count_ascii(
            self._characters, string.whitespace, SYMBOLS
        )
        self.counts = {
            "n_words": self._words.count(),
            "word_chars": self._characters.count() - n_spaces,
            "n_symbols": n_symbols,
            "n_dup_lines": text_arrays.count_lines(texts)[1],
            "n_repeat_words": self._words.count_repeated(REPEAT_WINDOW),
        }

    def fail(self, thresholds: Thresholds) -> np.ndarray:
        n_words = self.counts["n_words"]
        n_repeated = self.counts["n_repeat_words"]
        is_repetitive = 100 * n_repeated > thresholds.max_repeat_percent * n_words
        return (n_words < thresholds.min_words) | is_repetitive

    def vectors(self) -> list[SparseVector]:
        ngrams = [self._words.ngrams(n) for n in WORD_NGRAMS]
        ngrams += [self._characters.ngrams(n) for n in CHARACTER_NGRAMS]
        return text_arrays.hashed_vectors(ngrams, HASH_BITS)


@text_arrays.working_memory()
def train_ngram_model(
    documents: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    bound: SampleLimit = SampleLimit(),
) -> NgramModel | None:
    """Fit the model to ``labels`` (``doc_id``, ``quality``) on a sample limited by ``bound``.

    Trains only on documents that pass the count thresholds, since the rest are rejected anyway.
    Null and conflicting labels are ignored. Returns None unless both classes are present.
    """
    sample = labelled_sample(
        documents.select(document_id(), document_text()), labels, bound
    )
    texts = sample["text"].combine_chunks()
    all_labels = sample["label"].to_numpy()
    vectors, targets = [], []
    for row_slice in text_arrays.slice_by_bytes(texts):
        tokenized = _TokenizedTexts(texts[row_slice])
        passed = ~tokenized.fail(thresholds)
        vectors += [
            vector for vector, ok in zip(tokenized.vectors(), passed, strict=True) if ok
        ]
        targets += all_labels[row_slice][passed].tolist()
    if len(set(targets)) < 2:
        return None
    weights, intercept, out_of_fold_margins = _fit_folds(vectors, targets)
    slope, offset = _platt_scaling(out_of_fold_margins, np.array(targets))
    return NgramModel((slope * weights).astype(np.float32), slope * intercept + offset)


def _fit_folds(
    vectors: list[SparseVector], targets: list[float]
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit one model per fold by stochastic gradient descent, holding out that fold's rows.

    Returns the mean weights, the mean intercept and each row's out-of-fold margin.
    """
    weights = np.zeros((1 << HASH_BITS, _FOLDS), np.float32)
    intercepts = np.zeros(_FOLDS, np.float32)
    train_mask = 1 - np.eye(_FOLDS, dtype=np.float32)
    for epoch in range(_EPOCHS):
        learning_rate = _INITIAL_LEARNING_RATE * (1 - epoch / _EPOCHS)
        for row, (vector, target) in enumerate(zip(vectors, targets, strict=True)):
            active_weights = weights.take(vector.features, axis=0)
            error = target - sigmoid(vector.values @ active_weights + intercepts)
            update = learning_rate * error * train_mask[row % _FOLDS]
            weights[vector.features] = active_weights + np.outer(vector.values, update)
            intercepts += update / 10
    margins = [
        vector.values @ weights[vector.features, row % _FOLDS]
        + intercepts[row % _FOLDS]
        for row, vector in enumerate(vectors)
    ]
    return weights.mean(axis=1), float(intercepts.mean()), np.array(margins, np.float64)


def _platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and offset that map margins to calibrated log odds, using Newton's method.

    The targets are smoothed by the class sizes, so separable margins give a finite slope.
    """
    n_good, n_bad = targets.sum(), (1 - targets).sum()
    smoothed = np.where(targets == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([margins, np.ones_like(margins)])
    parameters = np.zeros(2)
    for _ in range(100):
        fitted = sigmoid(design @ parameters)
        hessian = design.T * (fitted * (1 - fitted)) @ design + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (smoothed - fitted))
        parameters += newton_step / max(1, np.abs(newton_step).max())
        if np.abs(newton_step).max() < 1e-9:
            break
    return float(parameters[0]), float(parameters[1])


def _quality_verdict_column(
    spark: SparkSession, model: NgramModel | None, thresholds: Thresholds
) -> Column:
    broadcast_model = broadcast_object(spark, model)

    @text_arrays.text_udf(_VERDICT_TYPE)
    def quality_verdict(texts: pa.Array) -> pa.Array:
        tokenized = _TokenizedTexts(texts)
        failed = tokenized.fail(thresholds)
        keep_mask = ~failed
        p_good = pa.nulls(len(texts), pa.float64())
        if broadcast_model.value is not None:
            p_good = broadcast_model.value.p_good(tokenized.vectors())
            keep_mask &= p_good >= thresholds.min_p_good
        verdicts = {"base_failed": failed, "kept": keep_mask, "p_good": p_good}
        return text_arrays.struct_array(**tokenized.counts, **verdicts)

    return quality_verdict(document_text())


def apply_quality_rules(
    documents: DataFrame,
    model: NgramModel | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per document with its counts, ``base_failed``, ``kept`` and ``p_good``.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated trigram. A document
    fails the base rules if it is too short or too repetitive, and is kept if it passes them and
    meets ``min_p_good``. Without a model ``p_good`` is null and only the base rules apply.
    Thresholds are inclusive.

    Null text is treated as empty and so is too short; long texts are not truncated. Rows are
    evaluated independently, including those with null or duplicate ids. Other columns are ignored,
    and empty input gives empty output.
    """
    verdict = _quality_verdict_column(documents.sparkSession, model, thresholds)
    return documents.select(document_id(), verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame,
    model: NgramModel | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Filter to the documents that pass ``apply_quality_rules``, preserving all columns."""
    return documents.where(
        _quality_verdict_column(documents.sparkSession, model, thresholds)["kept"]
    )


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the quality labels, then apply the quality rules to every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_ngram_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(documents, model)
