"""Tests for each corpus pipeline stage, using injected duplicates and low-quality documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from moodmill.llm.corpus import materialize_step
from tests.comparison import collect_rows
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents_df,
    junk,
    make_labelled_corpus,
    prose,
)


def write_corpus(spark, data_dir, rows, labels_df):
    source_col = F.when(
        F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 2)
    )
    documents_df = make_documents_df(spark, rows).withColumns(
        {"source": source_col, "lang": F.lit("en")}
    )
    documents_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return documents_df


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rows, labels_df = make_labelled_corpus(spark, 300)
    text = prose(300, 5)
    null_id_row = (None, prose(80, 6))
    duplicate_rows = [
        (500, text),
        (500, text),
        (501, text.replace(" ", "\t")),
        (502, f"{text} fin"),
    ]
    documents_df = write_corpus(
        spark,
        tmp_path,
        [*rows, *EDGE_CASE_ROWS, *duplicate_rows, (503, junk(90, 7)), null_id_row],
        labels_df,
    )
    expected_dtypes = documents_df.dtypes
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = materialize_step(stage(spark, documents_df, str(tmp_path))).rows
        ids_by_stage[name] = sorted(
            (n for (n,) in collect_rows(documents_df, "doc_id")), key=str
        )

    longest_doc_id = max(EDGE_CASE_ROWS, key=lambda row: len(row[1] or ""))[0]
    clean_ids = [None, longest_doc_id, 500, *(n for n, _ in rows if n % 3)]
    assert ids_by_stage["quality_rules"] == sorted([*clean_ids, 500, 501, 502], key=str)
    assert ids_by_stage["exact_dedup"] == sorted([*clean_ids, 502], key=str)
    assert ids_by_stage["jaccard_join"] == sorted(clean_ids, key=str)
    assert set() < set(ids_by_stage["mix_sources"]) < set(clean_ids)
    assert set(ids_by_stage["best_fit_packing"]) == set(ids_by_stage["mix_sources"])


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, *make_labelled_corpus(spark, 0))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
