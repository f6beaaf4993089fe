"""Recursive exact similarity join within regions, returning link counts and a spanning forest.

Sets near a region's centre (its core) are linked by the triangle inequality and need no comparison.
A widely spread region that is too large for one task is split around new pivots, as long as that
reduces the cost. The remaining pairs are compared in tiles of bounded size, so even a dense region
that cannot be split is distributed across the cluster. The full list of pairs is never emitted.

Sets of equal size that differ only in shingles unique to them, such as filled-in copies of a form,
form an equivalence class. They are equidistant from every other set, so only one representative
per class is sent to the tiles. The ``twins_id`` column identifies the class.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm.corpus import materialize_step
from moodmill.llm.jaccard import pivots
from moodmill.llm.jaccard.shingles import Similarity
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import union_all
from moodmill.plans.workspace import Materialized

# A set's load is its shingle count plus a fixed overhead, which also bounds the rows per tile.
TILE_LOAD = 1 << 19
_LOAD_PER_SET = 512
_MATRIX_CELLS = 1 << 22
# Accept a split only if the child regions need at most this fraction of the parent's shuffle cost.
_MAX_SPLIT_COST_RATIO = 0.75
# Windows keep sets within reach of a centre together, so a split needs this fraction beyond reach.
_MIN_OUTLIER_FRACTION = 1 - _MAX_SPLIT_COST_RATIO**0.5

_MEMBER_COLUMNS = ("region", "set_id", "size", "distance", "is_home")
_EQUIVALENCE_KEY = ("region", "is_home", "is_core", "size", "shared_part")
_LINK_SCHEMA = "twins_id bigint, set_id bigint, n_links bigint, anchor bigint"


def _plan_tiles(
    members: DataFrame, group_cols: list[str], asks: Column, answers: Column
) -> DataFrame:
    """Compute each region's tile grid dimensions and the cost of shuffling sets to its tiles."""
    load = F.col("size") + _LOAD_PER_SET
    query_load, candidate_load = (
        F.sum(load * role.cast("int")) for role in (asks, answers)
    )
    n_rows = F.ceil(query_load / TILE_LOAD)
    n_columns = F.ceil(candidate_load / TILE_LOAD)
    return members.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
        (
            query_load.cast("double") * n_columns
            + candidate_load.cast("double") * n_rows
        ).alias("transfers"),
    )


def _select_regions_to_split(parents: DataFrame, children: DataFrame) -> Materialized:
    """Return the regions where splitting substantially reduces the shuffle cost."""
    roles = F.col("is_home"), F.lit(True)
    split_costs = (
        _plan_tiles(children, ["parent", "region"], *roles)
        .groupBy(F.col("parent").alias("region"))
        .agg(F.sum("transfers").alias("after"))
    )
    costs = _plan_tiles(parents, ["region"], *roles).join(split_costs, "region")
    should_split = F.col("after") <= _MAX_SPLIT_COST_RATIO * F.col("transfers")
    return materialize_step(costs.where(should_split).select("region", "after"))


def _refine_regions(
    members: DataFrame, sets: DataFrame, max_distance: float
) -> list[DataFrame]:
    """Recentre large regions, split them recursively while it lowers cost, and return all members."""
    load = F.sum(F.col("size") + _LOAD_PER_SET).alias("load")
    region_loads = members.groupBy("region").agg(F.count("*").alias("n_members"), load)
    large_regions = materialize_step(
        region_loads.where(F.col("load") > TILE_LOAD).drop("load")
    )
    if not large_regions.n_rows:
        return [members]
    small_region_members = lookup(members, large_regions, ["region"], "left").where(
        F.isnull("n_members")
    )
    recentred = pivots.recentre(lookup(members, large_regions, ["region"]), sets)

    outlier_fraction = F.avg((F.col("distance") > max_distance).cast("int")).alias(
        "outlying"
    )
    outlier_stats = recentred.groupBy("region").agg(outlier_fraction)
    split_candidates = materialize_step(
        outlier_stats.where(F.col("outlying") > _MIN_OUTLIER_FRACTION)
    )
    if not split_candidates.n_rows:
        return [small_region_members, recentred]
    parents = lookup(recentred, split_candidates, ["region"])
    children = pivots.divide(parents, max_distance)
    split_regions = _select_regions_to_split(parents, children)
    unsplit_members = lookup(recentred, split_regions, ["region"], "left").where(
        F.isnull("after")
    )
    split_members = materialize_step(
        lookup(children, split_regions.renamed("parent"), ["parent"]).drop("parent")
    ).rows
    return [
        small_region_members,
        unsplit_members,
        *_refine_regions(split_members, sets, max_distance),
    ]


def _core_links(core: DataFrame) -> DataFrame:
    """Count links among core sets, which all link as they lie within half the reach of the centre."""
    totals = core.groupBy("region").agg(
        F.sum("n_copies").alias("n_documents"), F.min("set_id").alias("anchor")
    )
    n_links = F.when(
        F.col("is_home"), F.col("n_documents") - F.col("n_copies")
    ).otherwise(0)
    linked = lookup(core, materialize_step(totals), ["region"])
    return linked.select("set_id", n_links.alias("n_links"), "anchor")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each set to the tiles where it is a query (``asks``) or candidate (``answers``)."""
    tile_grids = _plan_tiles(members, ["region"], F.col("asks"), F.col("answers"))
    with_grid = lookup(
        members, materialize_step(tile_grids.where(F.col("transfers") > 0)), ["region"]
    )
    row, column = (
        F.pmod(F.xxhash64("region", "set_id"), n) for n in ("n_rows", "n_columns")
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_columns") - 1), lambda j: F.array(row, j)
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("n_rows") - 1), lambda i: F.array(i, column)
    )
    tiles = F.array_compact(
        F.array(
            F.when(F.col("asks"), row_tiles), F.when(F.col("answers"), column_tiles)
        )
    )
    return with_grid.withColumn(
        "tile", F.explode(F.array_distinct(F.flatten(tiles)))
    ).select(
        *members.drop("asks", "answers").columns,
        "tile",
        (F.col("asks") & (F.col("tile")[0] == row)).alias("asks"),
        (F.col("answers") & (F.col("tile")[1] == column)).alias("answers"),
    )


def _intersection_sizes(
    shingles: pa.ListArray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes as a product of incidence matrices. Not valid for self-pairs."""
    set_indices = shingles.value_parent_indices().to_numpy()
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    entries = np.flatnonzero(is_shared[codes])
    entries = entries[np.argsort(codes[entries])]
    set_indices = set_indices[entries]
    columns = (np.cumsum(is_shared) - 1)[codes[entries]]
    overlaps = np.zeros((len(queries), len(candidates)), np.int64)
    n_columns = is_shared.sum()
    chunk_size = _MATRIX_CELLS // len(shingles)
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(shingles), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        overlaps += (incidence[queries] @ incidence[candidates].T).astype(np.int64)
    return overlaps


def _component_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    def join_tile(unsorted: pa.Table) -> pa.Table:
        tile = unsorted.sort_by("set_id")
        ids = tile["set_id"].to_numpy()
        shingles = tile["shingles"].combine_chunks()
        sizes = tile["size"].to_numpy()
        queries, candidates = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("asks", "answers")
        )
        overlaps = _intersection_sizes(shingles, queries, candidates)
        unions = sizes[queries, None] + sizes[candidates] - overlaps
        linked = (100 * overlaps >= percent * unions) & (queries[:, None] != candidates)
        n_links = np.zeros(len(ids), np.int64)
        n_links[queries] = linked @ tile["n_documents"].to_numpy()[candidates]
        rows, columns = np.nonzero(linked)
        anchors = ids[_component_roots(len(ids), queries[rows], candidates[columns])]
        result = {
            "twins_id": tile["twins_id"],
            "set_id": ids,
            "n_links": n_links,
            "anchor": anchors,
        }
        return pa.table(result).take(
            np.union1d(queries[linked.any(1)], candidates[linked.any(0)])
        )

    return tiles.groupBy("region", "tile").applyInArrow(join_tile, _LINK_SCHEMA)


def _compare_in_tiles(
    representatives: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Run the tiled comparison for all pairs with at least one set outside the region's core."""
    is_core = F.col("is_core")
    is_home = F.col("is_home")

    def build_subregion(name: str, asks: Column, answers: Column) -> Column:
        region = F.concat_ws("/", "region", F.lit(name))
        return F.struct(
            region.alias("region"), asks.alias("asks"), answers.alias("answers")
        )

    subregions = F.array(
        build_subregion("core", asks=is_home & is_core, answers=~is_core),
        build_subregion("rim", asks=is_home & ~is_core, answers=F.lit(True)),
    )
    members = representatives.select(
        "twins_id", "set_id", "size", "n_documents", F.inline(subregions)
    )
    tiles = _replicate_to_tiles(members).join(
        sets.select("set_id", "shingles"), "set_id"
    )
    return materialize_step(_tile_links(tiles, percent)).rows


def _non_core_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Find non-core links for one representative per class and propagate them to its members."""
    equivalence_classes = members.groupBy(*_EQUIVALENCE_KEY).agg(
        F.min("set_id").alias("set_id"), F.sum("n_copies").alias("n_documents")
    )
    representatives = materialize_step(
        equivalence_classes.withColumn("twins_id", F.monotonically_increasing_id())
    ).rows
    tile_links = _compare_in_tiles(representatives, sets, percent)

    overlap = F.col("shared_part.size")
    meets_threshold = 100 * overlap >= percent * (2 * F.col("size") - overlap)
    inter_class_links = tile_links.groupBy("twins_id").agg(
        F.sum("n_links").alias("to_others")
    )
    linked_classes = (
        representatives.join(inter_class_links, "twins_id", "left")
        .withColumn(
            "are_mutual", F.col("is_home") & ~F.col("is_core") & meets_threshold
        )
        .where(F.isnotnull("to_others") | F.col("are_mutual"))
        .withColumnRenamed("set_id", "anchor")
    )
    intra_class_links = F.when(
        F.col("are_mutual"), F.col("n_documents") - F.col("n_copies")
    ).otherwise(0)
    propagated = lookup(
        members, materialize_step(linked_classes), _EQUIVALENCE_KEY
    ).select(
        "set_id",
        (F.zeroifnull("to_others") + intra_class_links).alias("n_links"),
        "anchor",
    )
    return propagated.union(tile_links.select("set_id", F.lit(0), "anchor"))


def join_regions(
    members: DataFrame, sets: DataFrame, parts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return rows of ``set_id``, ``n_links`` and ``anchor``, possibly several per set.

    Summing a set's ``n_links`` gives the number of documents it links to, excluding its own copies.
    The set-to-anchor edges have the same connected components as the full link graph.
    """
    levels = _refine_regions(members, sets, similarity.reach)
    refined_members = materialize_step(
        union_all(level.select(*_MEMBER_COLUMNS) for level in levels)
        .withColumn(
            "is_core",
            2 * F.col("distance") <= similarity.reach - pivots.ROUNDING_TOLERANCE,
        )
        .join(parts.select("set_id", "n_copies", "shared_part"), "set_id")
    ).rows
    non_core_links = _non_core_links(refined_members, sets, similarity.percent)
    return materialize_step(
        non_core_links.union(_core_links(refined_members.where("is_core")))
    ).rows
