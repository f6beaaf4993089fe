"""Detect licence notices in documents with an exact containment join of text blocks and templates.

Blocks and templates are tokenized into distinct word bigrams. A block matches a template if it
contains a given fraction of the template's tokens. Tokens are ordered by their block frequency
across the corpus, and the prefix, length and positional filters of Xiao et al. (2008) prune pairs
that cannot match. Only built-in Spark functions are used, and no text is shuffled.
"""

import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.corpus import (
    document_id,
    document_text,
    read_corpus_table,
    materialize_step,
)
from moodmill.llm.license_notices import PHRASES, TEMPLATES
from moodmill.llm.literals import nested_literal

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks at blank lines and lines that end a sentence, so wrapped sentences stay intact.
_BLOCK_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class _Template(NamedTuple):
    label: str
    tokens: frozenset[str]
    needed: int


def _extract_words(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_LOWER_CASE))


def _parse_templates(
    templates: Mapping[str, Sequence[str]], percent: int
) -> list[_Template]:
    if not 0 < percent <= 100:
        raise ValueError(
            f"the containment must be from 1 to 100 percent, not {percent}"
        )
    parsed = []
    for label, texts in templates.items():
        for text in texts:
            if not (tokens := frozenset(map(" ".join, pairwise(_extract_words(text))))):
                raise ValueError(f"a template needs two words or more: {text!r}")
            parsed.append(_Template(label, tokens, -(-len(tokens) * percent // 100)))
    return parsed


def _places(words: Column, phrase: Sequence[str], label: str) -> Column:
    """Return each occurrence's ``start`` and ``label``, or null if the phrase's first word is absent."""
    phrase_literal = nested_literal(phrase, "array<string>")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda i: (words[i] == phrase[0])
        & (F.slice(words, i + 1, len(phrase)) == phrase_literal),
    )
    occurrences = F.transform(
        starts, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label"))
    )
    return F.when(F.array_contains(words, phrase[0]), occurrences)


def _known_tokens(words: Column, vocabulary: list[str]) -> Column:
    """Return a block's distinct tokens in the template vocabulary; others cannot affect containment."""
    first_words = sorted({token.split(" ")[0] for token in vocabulary})

    def build_bigram(word: Column, index: Column) -> Column:
        return F.when(
            word.isin(first_words), F.concat_ws(" ", word, F.get(words, index + 1))
        )

    return F.array_distinct(
        F.filter(F.transform(words, build_bigram), lambda t: t.isin(vocabulary))
    )


def _digest(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract each document's word count, phrase occurrences and per-block tokens."""
    lowercased = F.translate(
        document_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = F.transform(
        F.split(lowercased, _BLOCK_END),
        lambda block: F.regexp_extract_all(block, F.lit(_WORD), 0),
    )
    segmented = documents.select(document_id(), blocks.alias("blocks"))
    occurrences = [
        _places(F.col("words"), _extract_words(text), label)
        for text, label in phrases.items()
    ]
    empty_array = nested_literal([], "array<struct<start: int, label: string>>")
    return segmented.withColumn("words", F.flatten("blocks")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.concat(
            empty_array, *(F.coalesce(matches, empty_array) for matches in occurrences)
        ).alias("places"),
        F.transform("blocks", lambda words: _known_tokens(words, vocabulary)).alias(
            "blocks"
        ),
    )


def _prefix_tokens(ranks: Column, min_overlap: Column | int) -> Column:
    """Return a set's rarest tokens, at least one of which is in any overlap of ``min_overlap``."""
    return F.slice(ranks, 1, F.size(ranks) - min_overlap + 1)


def _match_templates(
    blocks: DataFrame, templates: list[_Template], vocabulary: list[str]
) -> DataFrame:
    """Return all block-template pairs that meet the containment threshold."""
    token_counts = (
        blocks.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    block_frequency = dict(token_counts.collect())
    tokens_by_frequency = sorted(
        vocabulary, key=lambda token: -block_frequency.get(token, 0)
    )
    rank_by_token = {
        token: -index for index, token in enumerate(tokens_by_frequency, 1)
    }
    templates_literal = nested_literal(
        [
            {
                "label": t.label,
                "needed": t.needed,
                "template": sorted(map(rank_by_token.get, t.tokens)),
            }
            for t in templates
        ],
        "array<struct<label: string, needed: int, template: array<bigint>>>",
    )
    template = F.col("template")
    ranks = F.col("ranks")
    min_overlap = F.col("needed")
    template_prefixes = blocks.sparkSession.tvf.inline(templates_literal).select(
        "*",
        F.posexplode(_prefix_tokens(template, min_overlap)).alias(
            "template_position", "rank"
        ),
    )

    token_order = nested_literal(tokens_by_frequency, "array<string>")
    global_min_overlap = min((t.needed for t in templates), default=1)
    sorted_ranks = F.sort_array(
        F.transform("tokens", lambda t: -F.array_position(token_order, t))
    )
    block_prefixes = (
        blocks.where(F.size("tokens") >= global_min_overlap)
        .withColumn("ranks", sorted_ranks)
        .select(
            "*",
            F.posexplode(_prefix_tokens(ranks, global_min_overlap)).alias(
                "position", "rank"
            ),
        )
    )

    passes_length_filter = F.size(ranks) >= min_overlap
    max_overlap = F.least(
        F.size(ranks) - F.col("position"), F.size(template) - F.col("template_position")
    )
    overlap = F.array_intersect(ranks, template)
    # The join emits a pair once per shared prefix token, so deduplicate by keeping the rarest.
    is_verified = (F.array_min(overlap) == F.col("rank")) & (
        F.size(overlap) >= min_overlap
    )
    return (
        block_prefixes.join(F.broadcast(template_prefixes), "rank")
        .where(passes_length_filter & (max_overlap >= min_overlap))
        .where(is_verified)
        .withColumn("containment", F.size(overlap) / F.size(template))
        .select("row_no", "block", "label", "containment")
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_containment_percent: int = 80,
) -> DataFrame:
    """Return one row per document with the licences it names or quotes.

    Only ASCII letters are lowercased; words are runs of ASCII letters, digits and non-ASCII
    characters. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe occurrences
    of ``phrases``, using zero-based word positions. ``matches`` lists every block that meets the
    containment threshold for a template, ``labels`` is the union of phrase and template labels, and
    ``score`` is the highest containment among the matches, or 0 if there are none.

    Null text is treated as empty: no words, null positions and empty labels. Long texts are not
    truncated. Tied templates are all reported. Rows are scanned independently, including those with
    null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    parsed = _parse_templates(templates, min_containment_percent)
    vocabulary = sorted({token for template in parsed for token in template.tokens})
    extracted = _digest(documents, phrases, vocabulary)
    features = materialize_step(
        extracted.withColumn("row_no", F.monotonically_increasing_id())
    ).rows
    blocks = features.select("row_no", F.posexplode("blocks").alias("block", "tokens"))
    match = F.struct("block", "label", "containment")
    grouped_matches = _match_templates(blocks, parsed, vocabulary).groupBy("row_no")
    matches = grouped_matches.agg(F.sort_array(F.collect_list(match)).alias("matches"))
    joined = features.join(matches, "row_no", "left")
    return joined.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _join_distinct_labels(F.col("places.label")).alias("base_labels"),
        _join_distinct_labels(F.concat("places.label", "matches.label")).alias(
            "labels"
        ),
        F.zeroifnull(F.array_max("matches.containment")).alias("score"),
        "matches",
    )


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences that each document names or quotes."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("n_matches", F.size("matches")).drop("matches")
