"""CLI for individual corpus jobs. Each reads a Parquet table and writes to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodmill.llm import (
    exact_dedup,
    licenses,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    token_files,
    url_filter,
)
from moodmill.llm.chat import formatting
from moodmill.llm.jaccard.join import drop_near_duplicates
from moodmill.llm.jaccard.shingles import Similarity
from moodmill.session import build_session

# Takes the input DataFrame and returns the DataFrame to write, or None if it writes its own output.
Job = Callable[[DataFrame, Namespace], DataFrame | None]

_DIMENSIONS = ("source", "lang", "topic")


def _filter(rows: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    model = quality_rules.train_ngram_model(
        rows, rows.sparkSession.read.parquet(args.labels)
    )
    return quality_rules.drop_low_quality(rows, model)


def _score(rows: DataFrame, args: Namespace) -> DataFrame:
    """Score document quality with a factorisation machine."""
    labels = rows.sparkSession.read.parquet(args.labels)
    model = quality_classifier.train_factorisation_machine(rows, labels, args.metadata)
    return quality_classifier.score_quality(rows, model)


def _exact(rows: DataFrame, args: Namespace) -> DataFrame:
    """Drop exact duplicates, keeping one document per distinct text."""
    return exact_dedup.drop_exact_duplicates(rows)


def _near(rows: DataFrame, args: Namespace) -> DataFrame:
    """Drop near-duplicates, keeping one document per cluster."""
    return drop_near_duplicates(rows, Similarity(args.words, args.percent))


def _licenses(rows: DataFrame, args: Namespace) -> DataFrame:
    """Detect the licences referenced or quoted in each document."""
    return licenses.scan_licenses(rows, min_containment_percent=args.percent)


def _urls(rows: DataFrame, args: Namespace) -> DataFrame:
    """Allow or block each page based on its URL."""
    is_unwanted = (
        F.col(args.label) if args.label else url_filter.has_suspect_word(F.col("url"))
    )
    return url_filter.filter_urls(
        rows, [url_filter.Rule(*rule) for rule in args.rule], is_unwanted
    )


def _mix(rows: DataFrame, args: Namespace) -> DataFrame:
    """Sample documents towards target proportions of sources, languages and topics."""
    weights = {name: pairs for name in _DIMENSIONS if (pairs := getattr(args, name))}
    targets = {
        name: mixing.Target({v: float(w) for v, w in weights[name]}) for name in weights
    }
    mixture = mixing.Mixture(
        **targets, token_share=args.share, topic_column=args.topic_column
    )
    return mixing.mix_documents(rows, mixture, args.tokenizer)


def _pack(rows: DataFrame, args: Namespace) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    chunks = packing.pack_documents(rows, args.capacity, args.end_id, args.tokenizer)
    return packing.assemble_sequences(chunks)


def _tokens(rows: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids as compressed shards with an index."""
    token_files.write_token_files(rows, args.output, args.end_id, args.tokenizer)


def _chat(rows: DataFrame, args: Namespace) -> DataFrame:
    """Format chat turns (typed parts or plain text) as training examples with a loss mask."""
    turns = rows if "parts" in rows.columns else formatting.text_turns(rows)
    return formatting.format_conversations(turns, tokenizer_file=args.tokenizer)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler."""
    parser = ArgumentParser("moodmill.llm", description="Training-data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Job, *positionals: str, tokenizes: bool = False
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in ("input", *positionals, "output"):
            subparser.add_argument(positional)
        if tokenizes:
            subparser.add_argument(
                "--tokenizer", help="a file of the tokenizers library"
            )
        return subparser

    add_command("filter", _filter, "labels")
    add_command("score", _score, "labels").add_argument(
        "--metadata", nargs="*", default=[]
    )
    add_command("exact", _exact)
    near = add_command("near", _near)
    near.add_argument("--words", type=int, default=Similarity.words)
    near.add_argument("--percent", type=int, default=Similarity.percent)
    add_command("licenses", _licenses).add_argument("--percent", type=int, default=80)

    urls = add_command("urls", _urls)
    urls.add_argument("--label", help="a boolean column that marks unwanted pages")
    rule_metavar = ("VERDICT", "HOST", "PATH")
    urls.add_argument(
        "--rule", nargs=3, action="append", default=[], metavar=rule_metavar
    )

    mix = add_command("mix", _mix, tokenizes=True)
    mix.add_argument("--share", type=float, default=mixing.Mixture.token_share)
    mix.add_argument("--topic-column", help="without it, topics are discovered")
    for name in _DIMENSIONS:
        mix.add_argument(
            f"--{name}", nargs=2, action="append", metavar=("VALUE", "WEIGHT")
        )

    pack = add_command("pack", _pack, tokenizes=True)
    pack.add_argument("--capacity", type=int, default=1024)
    pack.add_argument("--end-id", type=int, default=2)
    add_command("tokens", _tokens, tokenizes=True).add_argument(
        "--end-id", type=int, default=0
    )
    add_command("chat", _chat, tokenizes=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("moodmill-llm")
    if (result := args.job(spark.read.parquet(args.input), args)) is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
