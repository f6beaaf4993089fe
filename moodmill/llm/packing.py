"""Pack documents into as few fixed-capacity training sequences as possible.

The corpus is treated as a single bin-packing problem, without a global sort. Each task tokenizes
its documents, splits them into pieces and ranks the pieces within each length. The packing plan is
built from the length histogram, and each piece is joined to its placement by length and rank. The
plan is always broadcast, as the capacity bounds its size; per-task counts are broadcast only when
small enough.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from moodmill.llm.corpus import (
    document_id,
    document_text,
    read_corpus_table,
    materialize_step,
)
from moodmill.llm.packing_plan import plan_packing
from moodmill.llm.text_arrays import limit_arrow_batch_size, iter_sliced_batches
from moodmill.llm.tokenizer import ENCODING_SLICE_BYTES, ID_TYPE, broadcast_encoder
from moodmill.plans.lookup import broadcast_if_small
from moodmill.plans.projection import literal_table

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "task": pa.int32(),
        "rank_in_task": pa.int64(),
    }
)
_PLAN_SCHEMA = (
    "length bigint, first_rank bigint, n_pieces bigint, first_sequence bigint, "
    "first_offset bigint, per_sequence bigint"
)


def _split_into_pieces(
    texts: DataFrame, encoder: Broadcast, capacity: int, eos_id: int
) -> DataFrame:
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        length_counts = Counter()
        eos = np.array([eos_id], ID_TYPE)
        for batch in iter_sliced_batches(batches, ENCODING_SLICE_BYTES):
            encoded = encoder.value.encode(batch["text"])
            pieces = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoded, strict=True
            ):
                ids = np.concatenate([text_ids, eos])
                bounds = [0, *reversed(range(len(ids), 0, -capacity))]
                for piece_index, (start, stop) in enumerate(pairwise(bounds)):
                    length = stop - start
                    token_bytes = ids[start:stop].tobytes()
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            length,
                            token_bytes,
                            partition_id,
                            length_counts[length],
                        )
                    )
                    length_counts[length] += 1
            yield pa.record_batch(
                list(map(list, zip(*pieces, strict=True))), schema=_PIECE_SCHEMA
            )

    limit_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
    n_groups: int = 256,
    small_piece_fraction: float = 0.125,
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than
    ``capacity`` are split: the first piece holds the remainder and the others each fill a sequence.
    ``start`` is the piece's token offset within its document. Sequences are numbered from 0 and
    have no gaps. A higher ``n_groups`` reduces length rounding; pieces no longer than
    ``small_piece_fraction`` of the capacity only fill the space left by larger ones.

    Null or empty text is encoded as just ``eos_id``. Every row is packed, including those with null
    or duplicate ids. Pieces of equal length are interchangeable, so which of them share a sequence
    depends on input order. Other columns are ignored, and empty input produces empty output.
    """
    spark = documents.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_file)
    texts = documents.select(document_id(), document_text())
    pieces = materialize_step(_split_into_pieces(texts, encoder, capacity, eos_id)).rows

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    task_counts = pieces.groupBy("length", "task").count()
    counts = materialize_step(
        task_counts.withColumn("before_task", running_total - F.col("count"))
    )
    histogram = dict(counts.rows.groupBy("length").sum("count").collect())
    placements = plan_packing(histogram, capacity, n_groups, small_piece_fraction)

    rank_in_placement = (
        F.col("before_task") + F.col("rank_in_task") - F.col("first_rank")
    )
    assigned_pieces = (
        pieces.join(broadcast_if_small(counts), ["length", "task"])
        .join(F.broadcast(literal_table(spark, placements, _PLAN_SCHEMA)), "length")
        .withColumn("place", rank_in_placement)
        .where((F.col("place") >= 0) & (F.col("place") < F.col("n_pieces")))
    )
    return assigned_pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "token_ids",
        F.expr("first_sequence + place div per_sequence").alias("sequence_id"),
        F.expr("first_offset + place % per_sequence * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and ordered ``pieces`` for attention masks."""
    piece = F.struct("offset", "length", "doc_id", "piece")
    return pieces.groupBy("sequence_id").agg(
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )


def packing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and return each piece's placement."""
    pieces = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
