"""Near-duplicate detection using the exact Jaccard similarity join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm.corpus import (
    doc_id_from_key,
    filter_kept_documents,
    read_corpus_table,
    row_key,
    materialize_step,
)
from moodmill.llm.jaccard import pivots, regions, shingles
from moodmill.llm.jaccard.components import connected_components
from moodmill.llm.jaccard.shingles import Similarity
from moodmill.plans.lookup import lookup


def _groups_by_set(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links``, the kept row and group size per ``set_key`` in a multi-document group."""
    roots = connected_components(links.select("set_id", "anchor")).toDF(
        "set_id", "root"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked = materialize_step(
        sets.join(link_counts, "set_id", "left")
        .withColumn("n_links", F.zeroifnull("n_links") + F.col("n_copies") - 1)
        .where(F.col("n_links") > 0)
        .join(roots, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
        .select("set_key", "first", "n_copies", "n_links", "root")
    ).rows
    groups = linked.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n_copies").alias("component_size")
    )
    joined = lookup(linked, materialize_step(groups), ["root"])
    return joined.select("set_key", "n_links", "keeper", "component_size")


def jaccard_join(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document with its near-duplicate group and link count.

    Text is lowercased (ASCII only) and split into words on ASCII whitespace. A document's set holds
    its distinct shingles, or its entire word sequence if that is shorter than one shingle. The only
    approximation is that shingles are compared by 64-bit hash. The threshold is inclusive.
    ``component_id`` is the smallest id in the connected component, ``n_links`` counts the other
    directly linked documents, and exactly one row per component is ``kept``.

    Identical sets are processed once, and variants within half the threshold distance of their
    consensus text are never compared pairwise. Only more distant variants are compared with their
    cluster, in tiles of bounded size, where sets that differ only in unshared shingles are again
    processed once.

    Null text or text with no words has an empty set and no links. Long texts are not truncated.
    Repeated rows count as duplicates, while rows that share only an id are unrelated. Null ids sort
    last. Other columns are ignored, and empty input produces empty output.
    """
    profiles = shingles.profile_documents(documents, similarity)
    all_sets = shingles.distinct_sets(profiles, similarity)
    sets = shingles.with_shingles(
        all_sets.where(~F.col("is_alone")), documents, similarity
    )
    shared_shingles = shingles.find_shared_shingles(sets, similarity)
    index = shingles.build_rare_shingle_index(shared_shingles, similarity)
    members = pivots.build_initial_regions(sets, index, similarity.reach)
    links = regions.join_regions(members, sets, shared_shingles, similarity)

    joined = lookup(
        profiles, materialize_step(_groups_by_set(all_sets, links)), ["set_key"], "left"
    )
    kept_row = F.coalesce("keeper", F.struct("row_key", "row_no"))
    return joined.select(
        doc_id_from_key(F.col("row_key")).alias("doc_id"),
        F.col("size").alias("n_shingles"),
        doc_id_from_key(kept_row["row_key"]).alias("component_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (kept_row["row_no"] == F.col("row_no")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the document with the smallest id in each component, with all its columns."""
    return filter_kept_documents(
        documents, row_key(), jaccard_join(documents, similarity)
    )


def jaccard_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(documents, Similarity(words=4, percent=85)).drop("row_key")
