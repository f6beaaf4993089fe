"""Tests that the caching encoder and token files match the tokenizer's output on unsplit text."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodmill.llm import token_files
from moodmill.llm.corpus import read_corpus_table
from moodmill.llm.tokenizer import Encoder
from tests.comparison import assert_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    plain_ids,
    prose,
    get_tokenizer_path,
)

FRAGMENTS = [
    *"aZ9.,;:!?' \n\t\r\x1c\x7f\x85\xa0\u2003\u3000éЯ×日😀",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path()).read_text("utf-8"))


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_splitting_text_preserves_token_ids(encoder, texts):
    batch = pa.array(texts, pa.string())
    expected = list(map(plain_ids, texts))
    assert [ids.tolist() for ids in encoder.encode(batch)] == expected
    assert encoder.count(batch).tolist() == list(map(len, expected))


def test_other_tokenizers_encode_unsplit_text():
    tokenizer_name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:-2]
    actual = Encoder(
        Path(get_tokenizer_path(tokenizer_name)).read_text("utf-8")
    ).encode(pa.array(texts))
    assert [ids.tolist() for ids in actual] == [
        plain_ids(text, tokenizer_name) for text in texts
    ]


def to_stored_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    token_arrays = [
        np.array([*plain_ids(text), end_id], "<u4") for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    entries = zip(sorted_rows, offsets, token_arrays, strict=False)
    return [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in entries
    ]


@pytest.mark.parametrize(
    "rows, end_id", [(EDGE_CASE_ROWS, 0), (EDGE_CASE_ROWS[:4], 70_000), ([], 0)]
)
def test_token_files_round_trip_preserves_documents_and_order(
    spark, tmp_path, rows, end_id
):
    path = f"{tmp_path}/token files"
    manifest = token_files.write_token_files(
        make_documents_df(spark, rows), path, end_id
    )
    expected = to_stored_rows(rows, end_id)
    assert_rows(token_files.read_token_files(spark, path).drop("n_bytes"), expected)
    assert manifest.n_tokens == sum(row[2] for row in expected)


def test_token_files_query_on_sample_documents(spark, sample_dir):
    rows = collect_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in to_stored_rows(rows, 0)]
    assert_rows(
        token_files.token_files_query(spark, sample_dir).drop("n_bytes"), expected
    )


def test_short_documents_are_compressed_and_support_random_access(spark, tmp_path):
    rows = [(n, prose(30, n)) for n in range(2000)]
    path = str(tmp_path)
    token_files.write_token_files(make_documents_df(spark, rows), path)
    expected = to_stored_rows(rows, 0)
    stored_bytes = sum(shard.stat().st_size for shard in tmp_path.glob("shards/*"))
    assert stored_bytes < 0.8 * sum(len(zstandard.compress(row[3])) for row in expected)

    # Simulate a partial shard left by a failed write attempt.
    (tmp_path / "shards/000000-99999.zst").write_bytes(b"half written")
    subset_df = token_files.read_token_files(
        spark, path, F.col("doc_id").isin(3, 4, 1500)
    )
    assert_rows(subset_df.drop("n_bytes"), [expected[n] for n in (3, 4, 1500)])

    with pytest.raises(FileExistsError):
        token_files.write_token_files(make_documents_df(spark, rows), path)
    (tmp_path / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        token_files.read_token_files(spark, path)
