"""Format a table of chat turns into training rows, and audit the formatted output.

Turns are formatted map-side, and short conversations are assembled in a single shuffle. Long
conversations are never sorted in one task: running totals give each turn an offset, which is used
to group the turns into segments of bounded size.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from moodmill.llm.chat.parts import PARTS_TYPE, TokenRates, typed_part
from moodmill.llm.chat.template import flatten_turn, parse_turns, unescape
from moodmill.llm.corpus import document_text, materialize_step
from moodmill.llm.text_arrays import iter_sliced_batches, slice_by_bytes
from moodmill.llm.tokenizer import ENCODING_SLICE_BYTES, broadcast_encoder
from moodmill.plans.lookup import lookup
from moodmill.plans.projection import union_all
from moodmill.plans.running import sum_before, with_running_totals

TRAINED_ROLE = "assistant"
MAX_SEGMENT_CHARS = 1 << 20

_ROWS_PER_STEP = 4096
_TURN_ORDER = ("turn", "role", "tie")
_TURN_TYPE = (
    "text string, loss_spans array<struct<start: bigint, end: bigint>>, "
    "attachments array<struct<start: bigint, type: string, uri: string, n_tokens: bigint>>, "
    "n_tokens bigint"
)
_SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_attachments bigint, n_tokens bigint"
)


def text_turns(df: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column into a single-element ``parts`` array."""
    part = F.struct(F.lit("text").alias("type"), document_text())
    return df.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def _format_turn_column(encoder: Broadcast, rates: TokenRates) -> Column:
    result_type = to_arrow_type(StructType.fromDDL(_TURN_TYPE))

    def format_chunk(roles: list[str], parts: list[list[dict]]) -> pa.Array:
        turns = [
            flatten_turn(role, map(typed_part, filter(None, turn_parts or ())), rates)
            for role, turn_parts in zip(roles, parts, strict=True)
        ]
        texts = pa.array(
            [text for turn in turns for text in turn.plain_texts], pa.large_string()
        )
        turn_indices = np.repeat(
            np.arange(len(turns)), [len(turn.plain_texts) for turn in turns]
        )
        n_tokens = np.array([turn.fixed_tokens for turn in turns], np.int64)
        for text_slice in slice_by_bytes(texts, ENCODING_SLICE_BYTES):
            np.add.at(
                n_tokens,
                turn_indices[text_slice],
                encoder.value.count(texts[text_slice]),
            )
        rows = [
            (
                turn.text,
                turn.content_spans if role == TRAINED_ROLE else [],
                turn.attachments,
                n,
            )
            for turn, role, n in zip(turns, roles, n_tokens, strict=True)
        ]
        return pa.array(rows, result_type)

    @F.arrow_udf(_TURN_TYPE)
    def format_turn(roles: pa.Array, parts: pa.Array) -> pa.Array:
        chunks = (
            slice(i, i + _ROWS_PER_STEP) for i in range(0, len(roles), _ROWS_PER_STEP)
        )
        return pa.concat_arrays(
            [format_chunk(roles[s].tolist(), parts[s].tolist()) for s in chunks]
        )

    return format_turn("role", "parts")


def _shift_offsets(items: Column, fields: Iterable[str], delta: Column) -> Column:
    """Add ``delta`` to the given fields of each struct in an array."""

    def shift(item: Column) -> Column:
        shifted = item
        for name in fields:
            shifted = shifted.withField(name, item[name] + delta)
        return shifted

    return F.transform(items, shift)


def _assemble_segments(
    turns: DataFrame, is_long: bool, segment_chars: int
) -> DataFrame:
    """Concatenate formatted turns into segments by their conversation offset (``place``)."""
    segment = F.floor(F.col("place") / segment_chars).alias("segment")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "flat.*"))).alias(
        "turns"
    )

    def shift_and_flatten(name: str, *fields: str) -> Column:
        base = F.col("turns")[0]["place"]
        shifted = F.transform(
            "turns", lambda t: _shift_offsets(t[name], fields, t["place"] - base)
        )
        return F.flatten(shifted).alias(name)

    n_tokens = F.sum("flat.n_tokens").alias("n_tokens")
    segments = turns.groupBy("key", segment).agg(sorted_turns, n_tokens)
    return segments.select(
        "key.conv_id",
        "segment",
        F.array_join("turns.text", "").alias("text"),
        shift_and_flatten("loss_spans", "start", "end"),
        shift_and_flatten("attachments", "start"),
        "n_tokens",
        F.lit(is_long).alias("is_long"),
    )


def format_conversations(
    turns: DataFrame,
    rates: TokenRates = TokenRates(),
    tokenizer_file: str | None = None,
    segment_chars: int = MAX_SEGMENT_CHARS,
) -> DataFrame:
    """Format ``conv_id``, ``turn``, ``role`` and ``parts`` as one row per conversation.

    Each row contains the ``text``, its ``loss_spans`` (all assistant text), its ``attachments`` in
    placeholder order, and ``n_tokens`` including expanded attachments. Parts may have any subset of
    the ``PARTS_TYPE`` fields. Turns that start beyond ``segment_chars`` go into rows with a higher
    ``segment``, which only occurs in conversations marked ``is_long``. Turns are never split.

    Null roles, texts and parts are treated as empty. Rows with a null ``conv_id`` form one
    conversation. A null ``turn`` sorts first, and ties are broken by role and content hash.
    Duplicate rows are kept as separate turns. Other columns are ignored, and empty input produces
    empty output.
    """
    schema = StructType.fromDDL(
        f"conv_id bigint, turn bigint, role string, parts {PARTS_TYPE}"
    )
    role = F.make_valid_utf8(F.coalesce("role", F.lit(""))).alias("role")
    typed = turns.select("conv_id", "turn", role, "parts").to(schema)
    keyed = typed.withColumn("key", F.struct("conv_id"))
    # Twice the JSON size is an upper bound on the formatted length: escaping at most doubles the
    # text, and a turn's JSON overhead is more than half the length of its markers.
    max_chars = F.sum(
        2 * F.octet_length(F.to_json(F.struct("role", "parts"))).cast("bigint")
    )
    sizes = keyed.groupBy("key").agg((max_chars > segment_chars).alias("is_long"))
    long_keys = materialize_step(sizes.where("is_long"))
    formatted = _format_turn_column(
        broadcast_encoder(turns.sparkSession, tokenizer_file), rates
    )

    def flatten_turns(df: DataFrame) -> DataFrame:
        flat = df.select("key", "turn", "role", formatted.alias("flat"))
        return flat.withColumn("tie", F.xxhash64("flat"))

    flagged = lookup(keyed, long_keys, ["key"], "left")
    length = F.length("flat.text")
    turn_window = Window.partitionBy("key").orderBy(*_TURN_ORDER)
    offset = (
        F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - length
    )
    short_turns = flatten_turns(flagged.where(F.isnull("is_long")))
    short_segments = _assemble_segments(
        short_turns.withColumn("place", offset), False, segment_chars
    )
    if not long_keys.n_rows:
        return short_segments
    long_turns = flatten_turns(flagged.where("is_long"))
    with_offsets = with_running_totals(
        long_turns, ["key"], _TURN_ORDER, place=sum_before(length)
    )
    return short_segments.union(_assemble_segments(with_offsets, True, segment_chars))


def _summarize_conversation(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
        counts["formatted_chars"] += len(segment["text"])
        counts["n_attachments"] += len(segment["attachments"])
        counts["n_tokens"] += segment["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted rows and summarize each conversation for reconciliation with its source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256``
    hashes the unescaped text under the loss mask. Segments are hashed incrementally, one at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            row for batch in iter_sliced_batches(batches) for row in batch.to_pylist()
        )
        summaries = (
            _summarize_conversation(*group)
            for group in groupby(segments, itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _ROWS_PER_STEP)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    long_df = formatted.where("is_long").repartition("conv_id")
    sorted_long_df = long_df.sortWithinPartitions("conv_id", "segment")
    short_df = formatted.where("NOT is_long")
    return union_all(
        df.mapInArrow(audit, _SUMMARY_SCHEMA) for df in (short_df, sorted_long_df)
    )
