"""Convert documents to distinct hashed shingle sets and index them for candidate generation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodmill.llm import text_arrays
from moodmill.llm.corpus import document_text, row_key, materialize_step
from moodmill.plans.lookup import lookup

# Sampling this multiple of the fraction of shingles allowed to differ proves most sets isolated.
_PROBE_MARGIN = 1.6


@dataclass(frozen=True)
class Similarity:
    """Sets of ``words``-word shingles link if their Jaccard similarity is at least ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs at least one word, and a percentage from 1 to 100"
            )

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance between two linked sets."""
        return 1 - self.percent / 100

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share to link."""
        return F.ceil(size * self.percent / 100)


def _shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = text_arrays.hash_words(pc.ascii_lower(texts))
    sets = []
    for word_hashes, shingles in zip(
        words.by_text(), words.ngrams(n_words).by_text(), strict=True
    ):
        if 0 < len(word_hashes) < n_words:
            shingles = np.array(
                [xxhash.xxh3_64_intdigest(word_hashes.tobytes())], np.uint64
            )
        ordered = np.sort(shingles)
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.array(
        [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
    )


def profile_documents(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``row_key``, ``row_no``, and its set's ``size``, ``set_key`` and ``probes``.

    Probes are the shingles sampled from a fixed hash range, which is the same for all documents.
    """
    max_probe_hash = min(int(_PROBE_MARGIN * similarity.reach * 2**64), 2**64 - 1)

    @text_arrays.text_udf("size bigint, set_key binary, probes array<bigint>")
    def profile_shingles(texts: pa.Array) -> pa.Array:
        sets = _shingle_sets(texts, similarity.words)
        return text_arrays.struct_array(
            size=np.fromiter(map(len, sets), np.int64),
            set_key=pa.array(
                [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()
            ),
            probes=_to_list_array(
                [shingles[shingles <= max_probe_hash] for shingles in sets]
            ),
        )

    profiled = documents.select(row_key(), document_text()).select(
        "row_key", profile_shingles("text").alias("set")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize_step(profiled.select("row_key", row_no, "set.*")).rows


def distinct_sets(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Deduplicate non-empty sets, returning ``set_id``, ``set_key``, ``first`` row and ``n_copies``.

    ``is_alone`` flags isolated sets, which have too many shingles unique to their document to meet
    the similarity threshold. Each is a final singleton region with an empty window.
    """
    probes = profiles.select("row_no", F.explode("probes").alias("shingle"))
    unique_counts = (
        probes.groupBy("shingle")
        .agg(F.min("row_no").alias("set_id"), F.count("*").alias("n_holders"))
        .where(F.col("n_holders") == 1)
        .groupBy("set_id")
        .agg(F.count("*").alias("n_private"))
    )
    sets = (
        profiles.where(F.col("size") > 0)
        .groupBy("set_key", "size")
        .agg(
            F.min(F.struct("row_key", "row_no")).alias("first"),
            F.count("*").alias("n_copies"),
        )
        .withColumn("set_id", F.col("first.row_no"))
    )
    is_isolated = F.col("size") - F.zeroifnull("n_private") < similarity.least_overlap(
        F.col("size")
    )
    return materialize_step(
        sets.join(unique_counts, "set_id", "left").withColumn("is_alone", is_isolated)
    ).rows


def with_shingles(
    sets: DataFrame, documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``set_id``, ``n_copies``, ``size`` and the full ``shingles`` array for each set."""

    @text_arrays.text_udf("array<bigint>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return _to_list_array(_shingle_sets(texts, similarity.words))

    selected_sets = materialize_step(
        sets.select("first.row_key", "set_id", "n_copies", "size")
    )
    texts = lookup(
        documents.select(row_key(), document_text()), selected_sets, ["row_key"]
    )
    deduplicated = texts.drop("row_key").distinct()
    return materialize_step(
        deduplicated.withColumn("shingles", compute_shingles("text")).drop("text")
    ).rows


def find_shared_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Summarize the shingles each set shares with others, dropping sets with too few to link.

    ``shared_part`` holds the ``size`` and two hashes of those shingles, and ``rarest`` their prefix
    in ascending frequency order. Two linked sets must share a shingle within their prefixes, or too
    few would remain for the required overlap. Boilerplate common to many documents sorts last, so
    it only enters the prefix of sets that contain little else.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().where(F.col("count") > 1)
    # Materialize the counts so that adaptive query execution can split skewed join partitions.
    ordered = (
        postings.join(
            materialize_step(shared_counts).rows.hint("shuffle_hash"), "shingle"
        )
        .groupBy("set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .join(sets.drop("shingles").hint("shuffle_hash"), "set_id")
    )
    n_shared = F.size("shared").cast("long")
    prefix_length = (n_shared - similarity.least_overlap(F.col("size")) + 1).cast("int")
    hashes = F.xxhash64("shared").alias("hash"), F.hash("shared").alias("second_hash")
    shared_parts = ordered.where(prefix_length > 0).withColumns(
        {
            "shared_part": F.struct(n_shared.alias("size"), *hashes),
            "rarest": F.slice("shared", 1, prefix_length),
        }
    )
    return materialize_step(shared_parts.drop("shared")).rows


def build_rare_shingle_index(
    shared_parts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Build an inverted index of ``shingle`` to ``set_id`` where any two linked sets share a key.

    ``leader`` is the shingle's set with the lowest hashed id, a priority common to all shingles.
    """
    size = F.col("size")
    n_remaining = F.col("shared_part.size") - F.col("position")
    max_candidate_size = (
        F.floor(n_remaining * (100 + similarity.percent) / similarity.percent) - size
    )
    postings = shared_parts.select(
        "*", F.posexplode("rarest").alias("position", "shingle")
    ).select("shingle", "set_id", "size", max_candidate_size.alias("largest_partner"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_sets"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest_welcome"),
        F.min_by("set_id", F.xxhash64("set_id")).alias("leader"),
    )
    passes_size_filter = (size <= F.col("largest_welcome")) & (
        F.col("smallest") <= F.col("largest_partner")
    )
    candidates = postings.join(
        materialize_step(shingle_stats.where(F.col("n_sets") > 1)).rows, "shingle"
    )
    return materialize_step(
        candidates.where(passes_size_filter).select("shingle", "set_id", "leader")
    ).rows
