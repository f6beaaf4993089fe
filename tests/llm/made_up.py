"""Synthetic test documents and a reference tokenizer."""

import os
import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodmill.llm.tokenizer import DEFAULT_TOKENIZER
from moodmill.plans.projection import literal_table

_SYLLABLES = "ba ke ti lo mu ra ne si vo du ñe ça ßo".split()

# Column names that the jobs use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row row_key row_no kept keeps_one label count size digest set_id score verdict words blocks "
    "host path rule shape is_unwanted metadata length task topic n_tokens place key parts a.b"
).split()


def prose(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [12, 1, 1])[0] for word in words
    ).strip()


def junk(n_words: int, seed: int) -> str:
    """Generate low-quality text with excessive symbols, in uppercase for even seeds."""
    words = prose(n_words, seed).split()
    return "### ".join(words) if seed % 2 else "!! ".join(words).upper()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " two  words ",
    "no break here\x1c, and\x85 \n\n\nnone  \n there\x00",
    "İstanbul KELVIN K Straße ÉCOLE 日本語 😀 it's we'll 'tis 3.14, e.g.",
    "before<|endoftext|> after <|endoftext|>.",
    "a b c a b c a b\nline\n\nline\n \n \nline \n#*$%&|<>",
    "x" * 30_000,
    prose(120_000, seed=1),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "without an id"),
    (-5, "twice"),
    (-5, "twice"),
]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows plus conflicting columns."""
    return with_conflicting_columns(
        literal_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition, then add a map column and columns whose names collide with internal ones."""
    extra_cols = [
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    tags = F.create_map(F.lit("k"), F.lit("v")).alias("tags")
    return df.repartition(3).select("*", *extra_cols, tags)


def make_labelled_corpus(
    spark: SparkSession, n_rows: int
) -> tuple[list[tuple], DataFrame]:
    """Return document rows and their quality labels. Every third document is low quality."""
    ids = range(100, 100 + n_rows)
    rows = [(n, (prose if n % 3 else junk)(60 + n % 90, n)) for n in ids]
    labels = [(n, int(n % 3 > 0)) for n in ids]
    return rows, literal_table(spark, labels, "doc_id bigint, quality int")


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    """Return reference token IDs by encoding the full text directly with ``tokenizers``."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
