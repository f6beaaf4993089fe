"""Test exact deduplication against a reference SQL query."""

from importlib import resources

import duckdb
import pytest
from pyspark.sql import functions as F

from moodmill.llm import exact_dedup
from moodmill.llm.corpus import read_corpus_table
from tests.comparison import assert_rows
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents_df

REFERENCE_SQL = (resources.files("moodmill.llm") / "sql/exact_copies.sql").read_text(
    "utf-8"
)
WHITESPACE_VARIANTS = [
    "a b",
    "a\t\r\n b",
    "a\x0bb",
    " a b",
    "\n\na  b",
    "a b ",
    "A b",
    "a\xa0b",
    "ab",
    " ",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(WHITESPACE_VARIANTS, 50),
    *(
        (n * 7919 % 3001 + 100, "hot" if n % 3 else f"text {n % 400}")
        for n in range(3000)
    ),
    *[(None, "hot"), (-(2**63), "edge"), (2**63 - 1, "edge")],
    *[(None, "nobody's")] * 2,
]


def run_reference_sql(documents_df):
    with duckdb.connect() as connection:
        connection.register(
            "documents", documents_df.select("doc_id", "text").toArrow()
        )
        return connection.sql(REFERENCE_SQL).fetchall()


@pytest.mark.parametrize("bits_per_round", [1, 3, 8])
def test_duplicate_groups_match_reference_sql_for_any_round_count(
    spark, bits_per_round
):
    documents_df = make_documents_df(spark, ROWS)
    result_df = exact_dedup.find_exact_duplicates(documents_df, bits_per_round)
    assert_rows(result_df.drop("row_key"), run_reference_sql(documents_df))


def test_sample_documents_match_reference_sql(spark, sample_dir):
    expected = run_reference_sql(read_corpus_table(spark, sample_dir, "documents"))
    assert_rows(exact_dedup.exact_dedup_query(spark, sample_dir), expected)


def test_hash_collisions_are_resolved_or_raise(spark, monkeypatch):
    documents_df = make_documents_df(spark, [(1, "ab"), (2, "cd"), (3, "ab")])
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    result_df = exact_dedup.find_exact_duplicates(documents_df)
    assert_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])
    monkeypatch.setattr(exact_dedup, "_witness", lambda text: F.lit(bytes(12)))
    with pytest.raises(RuntimeError, match="different texts"):
        exact_dedup.find_exact_duplicates(documents_df)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_one_row_per_text_and_preserves_columns(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("moodmill.plans.lookup.MAX_BROADCAST_ROWS", broadcast_rows)
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (None, "b"),
        (None, "c"),
        (5, ""),
        (4, None),
    ]
    documents_df = make_documents_df(spark, rows)
    deduplicated_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [(2, "a"), (3, "b"), (None, "c"), (4, None)]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(*row, "extra") for row in expected],
    )


def test_handles_empty_input(spark):
    assert exact_dedup.drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
