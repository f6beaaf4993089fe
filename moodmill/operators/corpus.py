"""Parse the labelled corpus and prepare a CSV sample for the event producer."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodmill.functions.text import decode_utf8, strip
from moodmill.operators.sampling import DEFAULT_SEED, sample_exact
from moodmill.plans.projection import with_column_once
from moodmill.plans.workspace import run_folder
from moodmill.schemas import NEGATIVE, POSITIVE
from moodmill.sources.corpus_files import write_sample_csv
from moodmill.sources.review_csv import scan_reviews_csv
from moodmill.sources.tables import read_table, read_texts

logger = logging.getLogger(__name__)

# Maps each line prefix to its sentiment label.
LABEL_PREFIXES = {"__label__1": NEGATIVE, "__label__2": POSITIVE}
_LABEL_PREFIX_LENGTH = 10

DEFAULT_SAMPLE_SIZE = 50_000
RANKED_SAMPLE_SIZE = 1000
TRAIN, TEST = "train", "test"


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Replace the binary or string ``value`` column with ``status``, ``label`` and ``text``.

    A stripped line is ``accepted`` if it starts with a label prefix; no separator is required.
    Other lines are ``blank`` or ``unlabelled`` and have a null label and text.
    """
    line = F.col("value")
    label = F.coalesce(
        *(
            F.when(line.startswith(prefix), name)
            for prefix, name in LABEL_PREFIXES.items()
        )
    )
    status = (
        F.when(label.isNotNull(), "accepted")
        .when(line == "", "blank")
        .otherwise("unlabelled")
    )
    text = F.when(
        label.isNotNull(), strip(F.substr(line, F.lit(_LABEL_PREFIX_LENGTH + 1)))
    )
    stripped = with_column_once(lines, "value", strip(decode_utf8(line)))
    return stripped.withColumns({"status": status, "label": label, "text": text}).drop(
        "value"
    )


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines with their ``label`` and ``text``. The text may be empty."""
    return parse_labeled_lines(lines).where(F.isnotnull("label")).drop("status")


def read_labelled_lines(
    spark: SparkSession, data_dir: str, corpus_file: str | None = None
) -> DataFrame:
    """Read the labelled corpus lines in ``data_dir``, optionally filtered to one corpus file."""
    lines = read_texts(spark, data_dir, "corpus_lines")
    if corpus_file is not None:
        lines = lines.where(F.col("corpus_file") == corpus_file)
    return labelled_lines(lines)


def is_positive() -> Column:
    """Return whether a row's true ``label`` is positive."""
    return F.col("label") == POSITIVE


def prepare_corpus(
    lines: DataFrame,
    output_path: str,
    sample_size: int | None = DEFAULT_SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> int:
    """Write a uniform sample of the labelled lines as CSV and return the number of records.

    Rejected lines are dropped before sampling. A ``sample_size`` of None keeps every labelled line.
    """
    sample = labelled_lines(lines)
    if sample_size is not None:
        sample = sample_exact(
            sample, sample_size, "line_id" if "line_id" in lines.columns else None, seed
        )
    n_written = write_sample_csv(sample, output_path)
    logger.info("wrote %d labelled reviews to %s", n_written, output_path)
    return n_written


def _round_trip_corpus_csv(
    spark: SparkSession, data_dir: str, sample_size: int | None
) -> DataFrame:
    output_path = run_folder(spark, "sample")
    prepare_corpus(
        read_table(spark, data_dir, "corpus_lines"), output_path, sample_size
    )
    records = scan_reviews_csv(spark, output_path, ["text", "label"])
    return records.select("text", "label").fillna({"text": ""})


def prepare_corpus_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a default-size corpus sample as CSV and read it back."""
    return _round_trip_corpus_csv(spark, data_dir, DEFAULT_SAMPLE_SIZE)


def write_sample_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every labelled corpus line as CSV and read it back."""
    return _round_trip_corpus_csv(spark, data_dir, None)


def parse_labeled_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every corpus line with its parse status and, if accepted, its label and text."""
    parsed = parse_labeled_lines(read_table(spark, data_dir, "corpus_lines"))
    return parsed.select("line_id", "status", "label", "text")


def sample_exact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1,000 labelled lines deterministically, ranked so that any top N is also a sample."""
    lines = labelled_lines(read_table(spark, data_dir, "corpus_lines"))
    sample = sample_exact(lines, RANKED_SAMPLE_SIZE, "line_id")
    # An unpartitioned window is safe here because the sample has at most 1,000 rows.
    rank = F.row_number().over(Window.orderBy("priority"))
    return sample.select("line_id", rank.alias("sample_rank"), "text", "label")
