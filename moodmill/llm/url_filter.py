"""Filter URLs by explicit rules, falling back to learned path templates.

The paths of each host form a tree. Variable segments, such as numbers, ids and rare names, become
wildcards. Sibling branches with statistically similar labels are merged. A resulting template is
rejected if its smoothed rate of unwanted pages is high, which also classifies its unlabelled pages
and overrides noisy labels. Only built-in functions are used, and URLs are pre-aggregated by shape
before any shuffle, so large hosts do not cause skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.llm.corpus import read_corpus_table, materialize_step
from moodmill.llm.literals import nested_literal
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import union_all

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# URL keywords that suggest advertising, gambling, drug spam or adult content.
SUSPECT_WORDS = "ads adult bets betting casino pills poker porn spam viagra xxx".split()

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f]*[0-9])[0-9a-f]{8}[0-9a-f-]*+(?![g-z])|[0-9]+"
)
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_unwanted")


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    A segment with fewer than ``min_support`` URLs for its host and depth becomes a wildcard.
    Branches with at least ``min_labels`` labels each merge if their rates are within ``max_z``
    standard errors. Purity is smoothed with the two prior pseudocounts, so a template without
    labels is never rejected.
    """

    min_support: int = 3
    min_labels: int = 3
    max_z: float = 1.96
    prior_unwanted: float = 0.5
    prior_wanted: float = 1.0
    reject_purity: float = 0.8


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest host and path match as a struct with ``name`` and ``verdict``, or null."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}, not {unknown.pop()}")
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    )
    rule_array = nested_literal(
        [{"name": rule.host + rule.path, **rule._asdict()} for rule in sorted_rules],
        "array<struct<name: string, verdict: string, host: string, path: string>>",
    )

    def matches_url(rule: Column) -> Column:
        matches_host = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return matches_host & F.col("path").startswith(rule["path"])

    return F.get(F.filter(rule_array, matches_url), 0)


def _generalise_paths(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Explode shapes into one row per ``segment`` with its ``parent``, wildcarding rare segments.

    A node in a host's tree is identified by a hash of the segments that lead to it.
    """
    keys = ["host", "depth", "segment"]
    segments = shapes.select(
        "shape_no", "host", *_COUNT_COLUMNS, F.posexplode("shape").alias(*keys[1:])
    )
    support = segments.groupBy(*keys).agg(F.sum("n_urls").alias("support"))
    frequent_segments = materialize_step(
        support.where(F.col("support") >= settings.min_support)
    )
    segment = F.when(F.isnull("support"), WILDCARD).otherwise(F.col("segment"))
    path_window = Window.partitionBy("shape_no").orderBy("depth")
    ancestor_window = path_window.rowsBetween(Window.unboundedPreceding, -1)
    parent = F.zeroifnull(
        F.bit_xor(F.xxhash64("depth", "segment")).over(ancestor_window)
    )
    generalised = lookup(segments, frequent_segments, keys, "left").withColumn(
        "segment", segment
    )
    return materialize_step(
        generalised.withColumn("parent", parent).drop("support")
    ).rows


def _merge_branches(segments: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge each branch into its reference if a two-proportion z-test finds no difference.

    The reference (the ``model`` column) is the sibling with the most labels among those with the
    same majority label. Unmerged branches are retested against a new reference chosen among them
    until none remain. A reference always matches itself, so every pass shrinks each sibling group.
    """
    branch_keys = ["host", "parent", "segment"]
    group_keys = ["host", "parent", "is_mostly_unwanted"]
    n = F.col("n_labelled")
    unwanted = F.col("n_unwanted")
    branches = (
        segments.groupBy(*branch_keys)
        .agg(*_sum_counts())
        .where(n >= max(settings.min_labels, 1))
        .withColumn("is_mostly_unwanted", 2 * unwanted > n)
    )
    reference = F.max(F.struct(n, "segment", unwanted)).alias("model")
    ref_n = F.col("model.n_labelled")
    ref_unwanted = F.col("model.n_unwanted")
    pooled_rate = (unwanted + ref_unwanted) / (n + ref_n)
    std_error = F.sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / ref_n))
    is_similar = (
        F.abs(unwanted / n - ref_unwanted / ref_n) <= settings.max_z * std_error
    )
    merges, pending = [], materialize_step(branches)
    while pending.n_rows or not merges:
        pairs = lookup(
            pending.rows,
            materialize_step(pending.rows.groupBy(*group_keys).agg(reference)),
            group_keys,
        )
        merges.append(pairs.where(is_similar))
        pending = materialize_step(pairs.where(~is_similar).drop("model"))
    segment_mapping = materialize_step(
        union_all(merges).select(*branch_keys, F.col("model.segment").alias("merged"))
    )
    merged = lookup(segments, segment_mapping, branch_keys, "left")
    return merged.withColumn("segment", F.coalesce("merged", "segment"))


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn the ``template`` and ``purity`` of each ``host`` and ``shape`` from ``is_unwanted``.

    A template is formatted as a path, with merged branches named after the largest one.
    """
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count("is_unwanted").alias("n_labelled"),
        F.count_if("is_unwanted").alias("n_unwanted"),
    )
    shapes = materialize_step(
        shape_counts.withColumn("shape_no", F.monotonically_increasing_id())
    ).rows
    sorted_segments = F.sort_array(F.collect_list(F.struct("depth", "segment")))[
        "segment"
    ]
    segments = _merge_branches(_generalise_paths(shapes, settings), settings)
    paths = segments.groupBy("shape_no").agg(sorted_segments.alias("segments"))
    template = F.concat(F.lit("/"), F.concat_ws("/", "segments"))
    templates = materialize_step(
        shapes.join(paths, "shape_no", "left").withColumn("template", template)
    ).rows
    prior_total = settings.prior_unwanted + settings.prior_wanted
    purity = (F.sum("n_unwanted") + settings.prior_unwanted) / (
        F.sum("n_labelled") + prior_total
    )
    purities = materialize_step(
        templates.groupBy("host", "template").agg(purity.alias("purity"))
    )
    scored = lookup(templates, purities, ["host", "template"])
    return scored.select("host", "shape", "template", "purity")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_unwanted: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The host runs from the first "://" up to "/", "?" or "#" and is ASCII lower-cased. The path
    runs from there up to "?" or "#". The longest matching rule applies, and block rules win ties.
    Unmatched pages are blocked if their template's purity is at least ``reject_purity``.
    Templates are learned from rule verdicts, falling back to ``is_unwanted``, a predicate on the
    pages that is null for unlabelled rows.

    A null URL or one without "://" has an empty host and path, and is allowed. Long URLs are not
    truncated. Every row is counted and classified, even if its id is null or duplicated. Other
    columns are ignored, and empty input gives empty output.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    parsed = pages.select(
        "page_id",
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
        F.when(host != "", F.lit(is_unwanted).cast("boolean")).alias("is_unwanted"),
    )
    shape = F.array_remove(
        F.split(F.regexp_replace("path", _IDENTIFIER_PATTERN, WILDCARD), "/"), ""
    )
    urls = parsed.withColumns({"rule": _longest_matching_rule(rules), "shape": shape})
    label = F.coalesce(F.col("rule.verdict") == BLOCK, "is_unwanted")
    templates = materialize_step(
        learn_templates(urls.withColumn("is_unwanted", label), settings)
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    return lookup(urls, templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def has_suspect_word(url: Column, words: Sequence[str] = SUSPECT_WORDS) -> Column:
    """Return whether the URL contains any of ``words``, as a weak label for unlabelled crawls."""
    return F.arrays_overlap(
        F.split(F.lower(url), "[^a-z]+"), nested_literal(words, "array<string>")
    )


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by the site rules or by its weakly labelled path template."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, SITE_RULES, has_suspect_word(F.col("url")))
