"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodmill.llm.corpus import materialize_step
from moodmill.plans.lookup import lookup
from moodmill.plans.workspace import Materialized


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Order each edge as (``high``, ``low``) and drop self-loops and duplicates."""
    endpoints = edges.columns
    ordered = edges.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    return materialize_step(
        ordered.where(F.col("high") != F.col("low")).distinct()
    ).rows


def _min_neighbours(edges: DataFrame, node_col: str) -> Materialized:
    return materialize_step(
        edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return _normalise_edges(
        joined.select("high", F.coalesce("lowest", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges, "high"), ["high"])
    return _normalise_edges(
        joined.select(F.explode(F.array("high", "low")).alias("node"), "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return nodes.where((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two id columns. The number of iterations is logarithmic in the longest path. Each
    iteration is materialized to the shared directory, and a node's neighbours are never collected
    in a single task.
    """
    current = _normalise_edges(edges)
    while not _is_star_forest(current):
        current = _large_star(_small_star(current))
    return current.toDF("node", "root")
