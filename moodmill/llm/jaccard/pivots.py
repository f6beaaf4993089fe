"""Pivot-based Voronoi partitioning, with windows that replicate neighbours from other regions.

A members table has ``region``, ``set_id``, ``size``, ``distance`` to the region's pivot, and
``is_home``. Each set has one home region, and every set it links to is also a member of it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.corpus import materialize_step
from moodmill.plans.lookup import lookup
from moodmill.plans.ranking import first_per_key, top_per_group

PIVOTS_PER_DIVISION = 16
# Added to every distance bound to allow for floating-point rounding error.
ROUNDING_TOLERANCE = 1e-9


def _jaccard_distance(other: Column) -> Column:
    """Compute the Jaccard distance between a row's ``shingles`` and another set."""
    total = F.size("shingles") + F.size(other)
    return (2 - total / (total - F.size(F.array_intersect("shingles", other)))).alias(
        "distance"
    )


def _as_pivots(sets: DataFrame) -> DataFrame:
    return sets.select(
        F.col("set_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")
    )


def _with_pivot_distance(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the ``distance`` from ``set_id`` to ``pivot``, and the set's ``size``."""
    # Join on pivot last so that AQE sees the true size of a hot pivot's partition and splits it.
    joined = pairs.join(sets, "set_id").join(_as_pivots(sets), "pivot")
    return materialize_step(
        joined.select(
            *pairs.columns, "size", _jaccard_distance(F.col("pivot_shingles"))
        )
    ).rows


def _with_window_members(
    home_sets: DataFrame, candidates: DataFrame, reach: float
) -> DataFrame:
    """Union the home sets with the window candidates not pruned by the triangle inequality."""
    radii = materialize_step(
        home_sets.groupBy("region").agg(F.max("distance").alias("radius"))
    )
    is_in_window = F.col("distance") <= F.col("radius") + reach + ROUNDING_TOLERANCE
    window_sets = (
        lookup(candidates, radii, ["region"])
        .where(is_in_window)
        .select(*home_sets.columns)
    )
    return materialize_step(
        home_sets.withColumn("is_home", F.lit(True)).union(
            window_sets.withColumn("is_home", F.lit(False))
        )
    ).rows


def _neighbour_pivots(assignments: DataFrame, index: DataFrame) -> DataFrame:
    """Pair each set with the ``pivot`` of every assigned set that shares an indexed shingle.

    Each pair appears once per shingle.
    """
    by_shingle = materialize_step(
        index.join(assignments, "set_id").select("shingle", "pivot").distinct()
    ).rows
    return index.join(by_shingle, "shingle").select("set_id", "pivot")


def _foreign_pivots(assignments: DataFrame, index: DataFrame) -> DataFrame:
    """Return each set's neighbour pivots, excluding its own. Pairs are deduplicated map-side."""
    candidates = _neighbour_pivots(assignments, index).withColumn(
        "is_own", F.lit(False)
    )
    pairs = candidates.union(assignments.withColumn("is_own", F.lit(True))).groupBy(
        "set_id", "pivot"
    )
    return (
        pairs.agg(F.bool_or("is_own").alias("is_own"))
        .where("NOT is_own")
        .drop("is_own")
    )


def build_initial_regions(sets: DataFrame, index: DataFrame, reach: float) -> DataFrame:
    """Assign all indexed sets to top-level regions and return the members table.

    Each set proposes the ``leader`` with the lowest hash among its shingles as a pivot, so a
    cluster of similar sets yields only a few pivots. Each set is then assigned to the nearest of
    its proposed pivot and all pivots sharing an indexed shingle with it. These candidates include
    every pivot within the distance threshold ``reach``.
    """
    proposed_pivot = F.min_by("leader", F.xxhash64("leader")).alias("pivot")
    proposals = index.groupBy("set_id").agg(proposed_pivot)
    pivots = proposals.select(F.col("pivot").alias("set_id"), "pivot").distinct()
    candidate_pairs = _neighbour_pivots(pivots, index).union(proposals).distinct()
    nearest_first = ["distance", F.xxhash64("set_id", "pivot")]
    home_sets = materialize_step(
        first_per_key(
            _with_pivot_distance(candidate_pairs, sets), ["set_id"], nearest_first
        )
    ).rows
    window_candidates = _with_pivot_distance(
        _foreign_pivots(home_sets.select("set_id", "pivot"), index), sets
    )
    with_regions = (
        df.withColumn("region", F.col("pivot").cast("string")).drop("pivot")
        for df in (home_sets, window_candidates)
    )
    return _with_window_members(*with_regions, reach)


def recentre(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's ``shingles`` and recompute its distance from the region's consensus set.

    The consensus set holds the shingles found in a majority of members, and is less than twice the
    average set size. Variants of a text are only half as far from it as from each other, so the
    triangle inequality bound is nearly tight. ``members`` must include each region's ``n_members``.
    """
    member_sets = materialize_step(
        members.drop("distance").join(sets.select("set_id", "shingles"), "set_id")
    ).rows
    exploded = member_sets.select(
        "region", "n_members", F.explode("shingles").alias("shingle")
    )
    majority = F.collect_list(
        F.when(2 * F.col("count") > F.col("n_members"), F.col("shingle"))
    )
    centres = (
        exploded.groupBy(*exploded.columns)
        .count()
        .groupBy("region")
        .agg(majority.alias("centre"))
    )
    with_centres = lookup(member_sets, materialize_step(centres), ["region"])
    return materialize_step(
        with_centres.select(*member_sets.columns, _jaccard_distance(F.col("centre")))
    ).rows


def divide(members: DataFrame, reach: float) -> DataFrame:
    """Split each region into Voronoi subregions, recording the original region as ``parent``.

    Pivots are sampled from the home sets, and each member's ``shingles`` are compared with all of
    them map-side. This gives a second pruning bound: a subregion cannot be home to a set's
    neighbour if its pivot is more than ``2 * reach`` further from the set than the nearest pivot.
    """
    home_sets = members.where("is_home")
    sample_order = [F.xxhash64("region", "set_id")]
    sampled = top_per_group(
        home_sets, ["region"], sample_order, PIVOTS_PER_DIVISION, "rank"
    ).groupBy("region")
    pivots_by_region = materialize_step(
        sampled.agg(F.collect_list(F.struct("set_id", "shingles")).alias("pivots"))
    )

    def score_pivot(pivot: Column) -> Column:
        child = F.concat_ws("/", "region", pivot["set_id"])
        tiebreaker = F.xxhash64("set_id", child).alias("tie")
        return F.struct(
            _jaccard_distance(pivot["shingles"]), tiebreaker, child.alias("region")
        )

    nearest_first = F.sort_array(F.transform("pivots", score_pivot)).alias("children")
    scored = lookup(members, pivots_by_region, ["region"]).select(
        F.col("region").alias("parent"), "set_id", "size", "is_home", nearest_first
    )
    nearest = F.col("children")[0]
    is_candidate = (
        F.col("distance") <= nearest["distance"] + 2 * reach + ROUNDING_TOLERANCE
    )
    candidates = (
        materialize_step(scored)
        .rows.select("*", F.inline("children"))
        .where(is_candidate)
    )
    is_child_home = F.col("is_home") & (F.col("region") == nearest["region"])
    child_home_sets = candidates.where(is_child_home).select(
        "parent", "region", "set_id", "size", "distance"
    )
    return _with_window_members(
        child_home_sets, candidates.where(~is_child_home), reach
    )
