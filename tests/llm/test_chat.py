"""Round-trip tests for chat formatting. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm.chat import template
from moodmill.llm.chat.formatting import (
    audit_conversations,
    format_conversations,
    text_turns,
)
from moodmill.llm.chat.parts import PARTS_TYPE, TextPart, TokenRates
from moodmill.llm.corpus import read_corpus_table
from moodmill.plans.projection import literal_table
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, plain_ids, with_conflicting_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
FRAGMENTS = [
    *"\\[]<>/s\n😀",
    "INST",
    "</s>",
    "[INST]",
    "[/ROLE]",
    "[TEXT]",
    "[IMAGE]",
    "[\\INST]",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def compute_expected_digests(rows: list[tuple]) -> list[tuple]:
    """Compute the expected audit result per conversation. Rows must be in turn order."""
    conversations, expected = defaultdict(list), []
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), turns_sha256, len(loss_text), loss_sha256)
        )
    return expected


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.just("assistant") | TRICKY_TEXTS, st.lists(TRICKY_TEXTS))))
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    flat_turns = [
        template.flatten_turn(role, map(TextPart, texts), TokenRates())
        for role, texts in turns
    ]
    formatted = "".join(turn.text for turn in flat_turns)
    assert list(template.parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    assert "[IMAGE]" not in formatted


@pytest.mark.parametrize(
    "broken", ["stray<s>a</s>", "<s>a</s>stray", "[INST]a</s>", "[ROLE]a"]
)
def test_parse_turns_rejects_malformed_text(broken):
    with pytest.raises(ValueError):
        list(template.parse_turns(broken))


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    image = {"type": "image", "uri": "cat.png", "width": 57, "height": 28}
    audio = {"type": "audio", "seconds": 2}
    document = {"type": "document", "uri": "a.pdf", "pages": -1}
    question = [{"type": "text", "text": "See [IMAGE] "}, image, None, audio]
    answer = [{"text": "Here"}, document, {"text": " it is"}]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)]
    turns_df = literal_table(
        spark, rows, f"conv_id int, turn int, role string, parts {PARTS_TYPE}"
    )
    (row,) = format_conversations(with_conflicting_columns(turns_df)).collect()
    assert row.text == (
        "[INST]See [\\IMAGE] [IMAGE][AUDIO][/INST]<s>Here[DOCUMENT] it is</s>"
        "[ROLE]tool[TEXT][/ROLE]"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (row.text.index("[IMAGE]"), "image", "cat.png", 3),
        (row.text.index("[AUDIO]"), "audio", None, 50),
        (row.text.index("[DOCUMENT]"), "document", "a.pdf", 256),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Here", " it is"]
    n_text_tokens = sum(
        len(plain_ids(text)) for text in ("See [\\IMAGE] ", "Here", " it is", "tool")
    )
    assert row.n_tokens == n_text_tokens + 7 + 3 + 50 + 256


def test_edge_case_turns_and_multi_segment_conversation_round_trip(spark, tiny_slices):
    rows = [(1, None, "system", "first"), (1, 0, None, "x"), *[(1, 0, "user", "y")] * 2]
    rows += [
        (None, n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, n, ["user", "assistant"][n % 2], f"</s>[INST] {n} \\") for n in range(2000)
    ]
    turns_df = text_turns(
        with_conflicting_columns(literal_table(spark, rows[::-1], SCHEMA))
    )
    formatted_df = format_conversations(turns_df, segment_chars=500)
    assert (
        max(
            len(text)
            for (text,) in collect_rows(formatted_df.where("conv_id = 3"), "text")
        )
        < 550
    )
    assert_rows(
        audit_conversations(formatted_df).select(*DIGEST_COLUMNS),
        compute_expected_digests(rows),
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    turns_df = read_corpus_table(spark, sample_dir, "conversations")
    audit_df = audit_conversations(format_conversations(text_turns(turns_df)))
    assert_rows(
        audit_df.select(*DIGEST_COLUMNS),
        compute_expected_digests(sorted(collect_rows(turns_df))),
    )


def test_handles_empty_input(spark):
    formatted_df = format_conversations(text_turns(literal_table(spark, [], SCHEMA)))
    assert audit_conversations(formatted_df).isEmpty()
