"""Tests that packing assigns every token exactly once, with no gaps and minimal padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.llm import packing
from moodmill.llm.packing_plan import plan_packing
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df, plain_ids, prose


def validate_and_count_sequences(
    pieces: list[tuple[int, int, int]], capacity: int
) -> int:
    """Check that (sequence, offset, length) pieces fit contiguously; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(pieces):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram: dict[int, int], capacity: int) -> int:
    placements = plan_packing(histogram, capacity, n_groups=128, small_share=0.125)
    return max(p.first_sequence + p.n_pieces // p.per_sequence for p in placements)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40)), st.integers(1, 20))
def test_plan_assigns_each_piece_exactly_once(histogram, n_groups):
    pieces, ranks = [], []
    for p in plan_packing(histogram, 64, n_groups, small_share=0.125):
        for index in range(p.n_pieces):
            sequence, slot = divmod(index, p.per_sequence)
            pieces.append(
                (
                    p.first_sequence + sequence,
                    p.first_offset + slot * p.length,
                    p.length,
                )
            )
            ranks.append((p.length, p.first_rank + index))
    assert sorted(ranks) == [
        (n, rank) for n in sorted(histogram) for rank in range(histogram[n])
    ]
    validate_and_count_sequences(pieces, 64)


def test_plan_finds_optimum_missed_by_greedy_packing():
    # Best-fit decreasing needs 11/9 of the optimal number of sequences on this input.
    assert count_planned_sequences({51: 600, 27: 600, 26: 600, 23: 1200}, 100) == 900


def test_plan_scales_to_billions_of_pieces_with_minimal_padding():
    rng = random.Random(0)
    histogram = {
        n: rng.randint(10**8, 10**9) // (100 + n) * 100 for n in range(1, 1025)
    }
    assert count_planned_sequences(histogram, 1024) * 1024 < 1.005 * sum(
        n * c for n, c in histogram.items()
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_packing_preserves_all_tokens_of_edge_case_documents(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("moodmill.plans.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    boundary_rows = [(n, "a" + " a" * (n - 2)) for n in (63, 64, 65, 128)]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        *((n, prose(n % 30, n)) for n in range(200, 400)),
    ]
    pieces_df = packing.pack_documents(make_documents_df(spark, rows), capacity=64)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 2], "<u4")
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for piece, (start, chunk) in enumerate(
            zip(starts, np.split(ids, starts[1:]), strict=True)
        ):
            expected.append((doc_id, piece, start, len(chunk), chunk.tobytes()))
    assert_rows(pieces_df.drop("sequence_id", "offset"), expected)

    validate_and_count_sequences(
        collect_rows(pieces_df, "sequence_id", "offset", "length"), 64
    )
    expected_sequences = defaultdict(bytes)
    for sequence_id, _, ids in sorted(
        collect_rows(pieces_df, "sequence_id", "offset", "token_ids")
    ):
        expected_sequences[sequence_id] += ids
    assert_rows(
        packing.assemble_sequences(pieces_df).drop("pieces"), expected_sequences.items()
    )


def test_sample_documents_pack_with_minimal_padding(spark, sample_dir):
    pieces = collect_rows(packing.packing_query(spark, sample_dir))
    assert Counter(piece for _, piece, *_ in pieces)[0] == 1000
    n_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in pieces], 1024
    )
    assert n_sequences * 1024 < 1.005 * sum(row[3] for row in pieces)


def test_empty_input(spark):
    assert packing.pack_documents(make_documents_df(spark, [])).isEmpty()
