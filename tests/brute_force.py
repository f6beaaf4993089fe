"""Naive row-by-row reference implementations for verifying the library's results."""

import hashlib
import itertools
import math
import unicodedata
from collections import Counter
from collections.abc import Iterable


def tokenize_text(text: str | None) -> list[str]:
    """Lowercase the text and extract tokens of two or more letters, numbers or underscores."""
    runs = itertools.groupby(
        (text or "").lower(), lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    )
    words = ("".join(run) for is_word, run in runs if is_word)
    return [word for word in words if len(word) > 1]


def hash_token(token: str, num_features: int) -> int:
    """Return the token's feature-hashing bucket."""
    return int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % num_features


def vectorize_text(text: str | None, num_features: int) -> dict[int, float]:
    """Return the text's hashed term frequencies as an L2-normalized sparse vector."""
    counts = Counter(hash_token(token, num_features) for token in tokenize_text(text))
    return {bucket: n / math.hypot(*counts.values()) for bucket, n in counts.items()}


def compute_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs (ties count half)."""
    rows = list(scores_and_labels)
    positives, negatives = (
        [score for score, label in rows if label is target] for target in (True, False)
    )
    concordant_pairs = sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
    return concordant_pairs / (len(positives) * len(negatives))
