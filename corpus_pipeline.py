"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py /data/corpus /data/out/pieces

The corpus folder contains ``documents.parquet`` and ``labels.parquet``. Each stage reads the full
output of the previous stage and writes its result as Parquet to the session's shared folder, so
losing an executor never recomputes an earlier stage. Handling of nulls, empty and long texts, ties
and duplicate rows is documented per stage below. The first four stages preserve extra columns,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodmill.llm import exact_dedup, mixing, packing, quality_rules
from moodmill.llm.corpus import read_corpus_table
from moodmill.llm.jaccard.join import drop_near_duplicates
from moodmill.plans.workspace import scratch_scope, shared_folder
from moodmill.session import build_session
from moodmill.sources.files import TemporaryFolder
from moodmill.sources.tables import write_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and junk documents using row-level filters."""
    model = quality_rules.train_ngram_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality_rules.drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, and all rows that contain no words.

    Rows are linked at a Jaccard similarity threshold of 80 percent over five-word shingles.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance sources, languages and topics, treating null as its own category."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into 1,024-token sequences. A null text yields only the EOS token."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents and return the packed chunks with their ids."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = TemporaryFolder(spark, shared_folder(spark))
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir.path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
