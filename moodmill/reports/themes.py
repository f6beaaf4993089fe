"""Cluster negative reviews into complaint themes using a word co-occurrence graph.

1. Two words share an edge if they co-occur more often than expected by chance, in both orders.
   Stop words co-occur evenly with all words, and fixed phrases appear in only one order, so only
   topically related words are connected. This needs no stop word list and works in any language.
2. Each word starts as its own theme. A theme merges into another if its edges to that theme
   outweigh its internal edges. Repeating until convergence determines the themes and their number.
3. Each review is assigned to the theme with the highest total word weight. Each theme is then
   expanded with words that are too rare to have edges but occur mostly in its reviews, and the
   reviews are reassigned.

Every word of every complaint is used, and the vocabulary is never collected to the driver.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.functions.decisions import has_label
from moodmill.functions.text import tokens
from moodmill.plans.lookup import lookup
from moodmill.plans.ranking import first_per_key, top_per_group
from moodmill.plans.running import sum_before, with_running_totals
from moodmill.plans.workspace import Materialized, materialize
from moodmill.schemas import NEGATIVE
from moodmill.sources.tables import read_table

# A word co-occurs with this many distinct words following its first occurrence in a text.
COOCCURRENCE_WINDOW = 12
MIN_LIFT = 1.5
# A word is added to a theme only if that theme has this share of its occurrences across all themes.
MIN_ADOPTED_SHARE = 0.6
TOP_WORDS_PER_THEME = 8

_WEIGHT_TYPE = "decimal(18, 12)"


def _deduplicate_complaints(stored: DataFrame) -> DataFrame:
    """Deduplicate negative reviews by text so that duplicates cannot form a spurious theme."""
    texts = (
        stored.where(has_label(NEGATIVE))
        .groupBy("text")
        .agg(F.count("*").alias("n_copies"))
    )
    words = F.array_distinct(tokens(F.col("text"))).alias("words")
    text_id = F.monotonically_increasing_id().alias("text_id")
    return materialize(texts.select(text_id, "n_copies", words)).rows


def _is_significant(
    observed: Column, expected: Column, n_comparisons: Column
) -> Column:
    """Require at least ``MIN_LIFT`` and a Poisson likelihood ratio above ``n_comparisons``."""
    log_ratio = observed * F.log(observed / expected) - (observed - expected)
    return (observed >= MIN_LIFT * expected) & (log_ratio > F.log(n_comparisons))


def _count_comparable_pairs(
    word_totals: DataFrame, first_total: Column, second_total: Column
) -> Column:
    """Count word pairs whose co-occurrence totals are similar to or above the given two.

    Only those pairs could show the same excess by chance. There are few common words, so their
    associations need less evidence than those of the many rare words.
    """

    def to_log_bucket(n_neighbors: Column) -> Column:
        return F.floor(2 * F.log2(1 + n_neighbors)).cast("int")

    bucket_sizes = dict(
        word_totals.groupBy(to_log_bucket(F.col("n_near"))).count().collect()
    )
    histogram = [
        float(bucket_sizes.get(i, 0)) for i in range(max(bucket_sizes, default=0) + 1)
    ]
    tail_counts = F.lit([sum(histogram[i:]) for i in range(len(histogram))])
    return F.get(tail_counts, to_log_bucket(first_total)) * F.get(
        tail_counts, to_log_bucket(second_total)
    )


def _compute_word_associations(complaints: DataFrame) -> DataFrame:
    """Return co-occurrence edges as (``word``, ``other``, ``strength``), in both directions."""
    word = F.col("word")
    other = F.col("other")
    position = F.col("place")
    word_positions = complaints.select(
        "words", F.posexplode("words").alias("place", "word")
    )
    n_neighbors = sum(
        F.least(n, F.lit(COOCCURRENCE_WINDOW))
        for n in (position, F.size("words") - 1 - position)
    )
    word_totals = materialize(
        word_positions.groupBy("word").agg(
            F.sum(n_neighbors).cast("double").alias("n_near")
        )
    )
    cooccurrences = word_positions.select(
        "word",
        F.explode(F.slice("words", position + 2, COOCCURRENCE_WINDOW)).alias("other"),
    )
    n_symmetric = 2 * F.least(F.count_if(word < other), F.count_if(word > other))
    pairs = materialize(
        cooccurrences.groupBy(
            F.least(word, other).alias("first"), F.greatest(word, other).alias("second")
        )
        .agg(n_symmetric.alias("n"))
        .where(F.col("n") > 0)
    ).rows
    for word_col in ("first", "second"):
        pairs = lookup(
            pairs, word_totals.renamed(word_col, f"{word_col}_near"), [word_col]
        )

    observed = F.col("n")
    marginal_product = F.col("first_near") * F.col("second_near")
    n_cooccurrences = word_totals.rows.agg(F.sum("n_near")).first()[0] or 1
    expected = marginal_product / n_cooccurrences
    strength = (
        ((observed - expected) / F.sqrt(marginal_product))
        .cast(_WEIGHT_TYPE)
        .alias("strength")
    )
    n_comparisons = _count_comparable_pairs(
        word_totals.rows, F.col("first_near"), F.col("second_near")
    )
    significant_pairs = pairs.where(_is_significant(observed, expected, n_comparisons))
    directed_edges = F.stack(F.lit(2), "first", "second", "second", "first").alias(
        "word", "other"
    )
    return materialize(significant_pairs.select(directed_edges, strength)).rows


def _find_theme_merges(theme_edges: DataFrame) -> Materialized:
    """Return the themes to merge in this iteration, each with its most strongly linked ``target``.

    A theme merges only if its target is not itself merging into another theme.
    """
    theme = F.col("theme")
    target = F.col("target")
    next_target = F.col("onward")
    affinities = theme_edges.groupBy("theme", "target").agg(
        F.sum("strength").alias("pull")
    )
    # Edges within a theme are counted in both directions, edges between themes in only one.
    affinity = F.col("pull") * F.when(theme == target, 1).otherwise(2)
    best_targets = materialize(
        first_per_key(affinities, ["theme"], [-affinity, "target"])
    )
    candidates = lookup(
        best_targets.rows, best_targets.renamed("target", "onward"), ["target"]
    )
    is_target_stable = (next_target == target) | (
        (next_target == theme) & (target < theme)
    )
    return materialize(
        candidates.where((theme != target) & is_target_stable).select(theme, target)
    )


def _cluster_words_into_themes(edges: DataFrame) -> Materialized:
    """Assign each connected word a ``theme``, with its total edge strength there as ``weight``."""
    themes = materialize(edges.select("word", F.col("word").alias("theme")).distinct())
    while True:
        with_source_theme = lookup(edges, themes, ["word"])
        theme_edges = lookup(
            with_source_theme, themes.renamed("other", "target"), ["other"]
        )
        merges = _find_theme_merges(theme_edges)
        if not merges.n_rows:
            internal_edges = theme_edges.where("theme = target").groupBy(
                "word", "theme"
            )
            return materialize(internal_edges.agg(F.sum("strength").alias("weight")))
        with_targets = lookup(themes.rows, merges, ["theme"], "left")
        themes = materialize(
            with_targets.select("word", F.coalesce("target", "theme").alias("theme"))
        )


def _assign_complaint_themes(
    complaints: DataFrame, theme_words: Materialized
) -> DataFrame:
    """Assign each complaint its highest-scoring ``theme``, or null if it has no theme words."""
    complaint_words = complaints.select(
        "text_id", "n_copies", F.explode_outer("words").alias("word")
    )
    theme_scores = (
        lookup(complaint_words, theme_words, ["word"], "left")
        .groupBy("text_id", "n_copies", "theme")
        .agg(F.sum(F.zeroifnull("weight")).alias("votes"))
    )
    return first_per_key(theme_scores, ["text_id"], [-F.col("votes"), "theme"])


def _expand_theme_words(
    complaints: DataFrame, theme_words: Materialized
) -> Materialized:
    """Add words that occur mostly in one theme's reviews, weighted below any clustered word."""
    assignments = materialize(_assign_complaint_themes(complaints, theme_words))
    complaint_words = complaints.join(assignments.rows, "text_id").select(
        "theme", F.explode("words").alias("word")
    )
    word_counts = materialize(
        complaint_words.groupBy("word", "theme").agg(F.count("*").alias("n"))
    )
    observed = F.when(F.isnotnull("theme"), F.col("n")).otherwise(0)
    totals = F.sum("n").alias("n_uses"), F.sum(observed).alias("n_in_themes")
    best_themes = first_per_key(
        word_counts.rows, ["word"], [-observed, "theme"], *totals
    )
    best_themes = lookup(
        best_themes, assignments.rows.groupBy("theme").count(), ["theme"]
    )
    expected = F.col("n_uses") * (F.col("count") / max(assignments.n_rows, 1))
    meets_min_share = observed >= MIN_ADOPTED_SHARE * F.col("n_in_themes")
    candidates = best_themes.where(
        meets_min_share & _is_significant(observed, expected, F.lit(word_counts.n_rows))
    )
    weight = (
        theme_words.rows.select(F.min("weight")).scalar() * observed / F.col("count")
    ).cast(_WEIGHT_TYPE)
    new_words = candidates.join(theme_words.rows, "word", "anti").select(
        "word", "theme", weight
    )
    return materialize(theme_words.rows.union(new_words))


def complaint_topics(stored: DataFrame) -> DataFrame:
    """Return one row per theme, numbered by size, with its top words, review count and share.

    Theme 0 has no words and contains the reviews that match no theme.
    """
    complaints = _deduplicate_complaints(stored)
    theme_words = _expand_theme_words(
        complaints, _cluster_words_into_themes(_compute_word_associations(complaints))
    )
    assignments = _assign_complaint_themes(complaints, theme_words)
    theme_sizes = assignments.groupBy("theme").agg(F.sum("n_copies").alias("n_reviews"))

    top_words = top_per_group(
        theme_words.rows,
        ["theme"],
        [F.desc("weight"), "word"],
        TOP_WORDS_PER_THEME,
        "rank",
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    titles = top_words.groupBy("theme").agg(
        F.array_join(sorted_words, ", ").alias("typical_words")
    )
    summary = theme_sizes.join(titles, "theme", "left").withColumns(
        {"is_theme": F.isnotnull("theme"), "by_size": -F.col("n_reviews")}
    )
    ranked = with_running_totals(
        summary,
        ["is_theme"],
        ["by_size", "typical_words"],
        n_larger=sum_before(F.lit(1)),
    )
    return ranked.select(
        (F.col("n_larger") + F.col("is_theme").cast("int"))
        .cast("int")
        .alias("theme_no"),
        "typical_words",
        "n_reviews",
        (F.col("n_reviews") / complaints.select(F.sum("n_copies")).scalar()).alias(
            "share"
        ),
    )


def complaint_topics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the themes of stored negative reviews."""
    return complaint_topics(read_table(spark, data_dir, "stored_reviews"))
