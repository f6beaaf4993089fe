"""Command-line interface with one subcommand per scheduled job or long-running service."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from moodmill.catalog import named_queries
from moodmill.functions.hashing import FeatureSpace
from moodmill.models import churn, release
from moodmill.models.bundle import HINGE, LOGISTIC, Bundle, load_bundle, read_bundle
from moodmill.models.training import FitSettings, train_sentiment_model
from moodmill.operators.corpus import (
    DEFAULT_SAMPLE_SIZE,
    labelled_lines,
    prepare_corpus,
)
from moodmill.operators.events import produce_review_events
from moodmill.operators.external_scorer import HttpScorer
from moodmill.operators.messages import scan_event_log
from moodmill.operators.sampling import DEFAULT_SEED
from moodmill.operators.scoring import score_texts
from moodmill.reports.by_name import STORE_REPORTS, report_on_store
from moodmill.session import build_session
from moodmill.sources.corpus_files import scan_labeled_text
from moodmill.sources.documents import DocumentFolder, MongoStore
from moodmill.sources.review_csv import read_csv_files, stream_csv_files
from moodmill.sources.stores import ParquetStore, Store, require_store
from moodmill.sources.tables import file_stream, task_slots, write_table
from moodmill.sources.topics import (
    EARLIEST,
    LATEST,
    ArchivedTopic,
    FolderTopic,
    KafkaTopic,
    Topic,
    read_event_stream,
)
from moodmill.store import compaction, erasure, migration, recovery
from moodmill.streaming import customers, dashboard, routing
from moodmill.streaming.churn import declared_topic_sink, start_churn_enrichment
from moodmill.streaming.delivery import TOPIC, store_and_topic
from moodmill.streaming.delivery_match import start_delivery_match
from moodmill.streaming.end_to_end import corpus_to_enriched
from moodmill.streaming.enrichment import start_enrichment, start_model_rollover
from moodmill.streaming.learning import OnlineModel, start_learning
from moodmill.streaming.producer import start_producer
from moodmill.streaming.runner import StreamRun
from moodmill.streaming.upsert import upsert_enriched_reviews

Job = Callable[[SparkSession, Namespace], None]

_TOPIC_HELP = (
    "kafka://HOST:PORT/NAME, an archive ending in .parquet, or a folder of JSON lines"
)
_STORE_HELP = (
    "mongodb://HOST:PORT/DATABASE.COLLECTION, a folder of documents ending in .jsonl, "
    "or a Parquet folder"
)
# Bounds task duration to about twenty minutes, even if every scorer request times out.
_SCORER_RECORDS_PER_TASK = 2_000
_LIVE_TABLES = {
    "hourly": dashboard.start_hourly_sentiment,
    "alerts": dashboard.start_negative_alerts,
    "sessions": customers.start_customer_sessions,
    "mood": customers.start_customer_mood,
    "routes": routing.start_routing,
}


def open_topic(uri: str, batch_limit: int | None = None) -> Topic:
    """Open the topic at a URI. ``batch_limit`` counts records for Kafka and files otherwise."""
    parts = urlsplit(uri)
    if parts.scheme == "kafka":
        client_settings = dict(parse_qsl(parts.query))
        return KafkaTopic(
            parts.netloc, parts.path.strip("/"), batch_limit, client_settings
        )
    topic_cls = ArchivedTopic if uri.rstrip("/").endswith(".parquet") else FolderTopic
    return topic_cls(uri, batch_limit)


def open_store(uri: str) -> Store:
    """Open the review store at a URI."""
    parts = urlsplit(uri)
    if not parts.scheme.startswith("mongodb"):
        store_cls = (
            DocumentFolder if uri.rstrip("/").endswith(".jsonl") else ParquetStore
        )
        return store_cls(uri)
    database, _, collection = parts.path.strip("/").partition(".")
    if not collection:
        raise ValueError("a MongoDB address must end in /DATABASE.COLLECTION")
    return MongoStore(parts._replace(path="/").geturl(), database, collection)


def _require_store(spark: SparkSession, args: Namespace) -> Store:
    require_store(spark, store := open_store(args.store))
    return store


def _read_store(spark: SparkSession, args: Namespace) -> DataFrame:
    return _require_store(spark, args).read(spark)


def _bundle(spark: SparkSession, args: Namespace) -> Bundle:
    if args.bundle_version:
        return read_bundle(spark, args.bundle, args.bundle_version)
    return load_bundle(spark, args.bundle)


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, None if args.drain else args.interval)


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Write a uniform sample of a labelled corpus as CSV."""
    prepare_corpus(
        scan_labeled_text(spark, args.corpus), args.output, args.size, args.seed
    )


def _produce(spark: SparkSession, args: Namespace) -> None:
    """Publish reviews from CSV files as raw events."""
    produce_review_events(read_csv_files(spark, args.csv), open_topic(args.topic))


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Publish review CSV files as they arrive in a folder."""
    reviews = stream_csv_files(spark, args.folder)
    start_producer(
        reviews, open_topic(args.topic), args.ledger, _build_stream_run(args)
    ).awaitTermination()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment model on a labelled corpus and save it as a bundle."""
    examples = labelled_lines(scan_labeled_text(spark, args.corpus))
    settings = FitSettings(
        **{f.name: getattr(args, f.name) for f in fields(FitSettings)}
    )
    space = FeatureSpace(args.num_features, args.max_ngram)
    train_sentiment_model(examples, args.output, args.version, settings, space)


def _release(spark: SparkSession, args: Namespace) -> None:
    """Save a new bundle version with explicit thresholds or thresholds tuned on a corpus."""
    bundle = _bundle(spark, args)
    thresholds = (args.pos_threshold, args.neg_threshold)
    if args.corpus and thresholds != (None, None):
        raise SystemExit("give either --corpus or the thresholds")
    if args.corpus:
        lines = labelled_lines(scan_labeled_text(spark, args.corpus))
        thresholds = release.find_thresholds_for_precision(
            lines, bundle, args.precision
        )
    release.release_bundle_with_thresholds(
        bundle, args.output, args.version, *thresholds
    )


def _train_churn(spark: SparkSession, args: Namespace) -> None:
    """Train a churn model for enrich from a store and a (customer_id, churned) Parquet table."""
    reviews = _read_store(spark, args)
    outcomes = spark.read.parquet(args.outcomes)
    histories = churn.customer_histories(
        reviews, outcomes.select("customer_id", "churned")
    )
    churn.train_stream_churn_model(histories).save(spark, args.output)


def _enrich(spark: SparkSession, args: Namespace) -> None:
    """Enrich a stream of raw events with sentiment and write it to a store and a topic."""
    source = open_topic(args.source, args.batch_limit)
    if args.dedup and args.starting == LATEST and not isinstance(source, KafkaTopic):
        raise SystemExit("on a topic of files, --dedup needs --starting earliest")
    if args.churn_model and not (args.bundle and args.churn_output):
        raise SystemExit("--churn-model needs --bundle and --churn-output")
    if args.churn_model and (args.dedup or args.keep_going):
        raise SystemExit("--churn-model goes with neither --dedup nor --keep-going")
    if args.scorer_url and isinstance(source, KafkaTopic) and args.batch_limit is None:
        source = open_topic(args.source, task_slots(spark) * _SCORER_RECORDS_PER_TASK)
    model = (
        partial(HttpScorer, args.scorer_url)
        if args.scorer_url
        else _bundle(spark, args)
    )
    churn_model = (
        churn.ChurnModel.load(spark, args.churn_model) if args.churn_model else None
    )
    store = open_store(args.store)
    topic = open_topic(args.topic)
    run = _build_stream_run(args)
    sinks = store_and_topic(store, topic)
    records = read_event_stream(spark, source, args.checkpoint, args.starting)
    if churn_model is None:
        query = start_enrichment(
            records,
            model,
            sinks,
            run,
            drop_repeats=args.dedup,
            keep_going=args.keep_going,
        )
    else:
        sinks[TOPIC], history = declared_topic_sink(topic), store.read(spark)
        query = start_churn_enrichment(
            records, history, model, churn_model, args.churn_output, run, sinks
        )
    query.awaitTermination()


def _rollover(spark: SparkSession, args: Namespace) -> None:
    """Enrich a stream, switching on schedule between the bundles in a folder of model tables."""
    records = open_topic(args.source).stream(spark)
    sinks = store_and_topic(open_store(args.store), open_topic(args.topic))
    start_model_rollover(
        records, args.models, sinks, _build_stream_run(args)
    ).awaitTermination()


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest version of each event into a table initialised from a store."""
    records = open_topic(args.source).stream(spark)
    existing = open_store(args.store).read(spark)
    upsert_enriched_reviews(
        records, existing, _bundle(spark, args), args.output, _build_stream_run(args)
    )


def _match(spark: SparkSession, args: Namespace) -> None:
    """Monitor the raw and enriched topics for events that were not enriched in time."""
    raw, enriched = (open_topic(uri).stream(spark) for uri in (args.source, args.topic))
    start_delivery_match(
        raw, enriched, args.output, _build_stream_run(args)
    ).awaitTermination()


def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from a stream of raw events."""
    bundle = _bundle(spark, args)
    records = open_topic(args.source).stream(spark)
    _LIVE_TABLES[args.table](
        records, bundle, args.output, _build_stream_run(args)
    ).awaitTermination()


def _learn(spark: SparkSession, args: Namespace) -> None:
    """Train a model incrementally on new corpus files in a folder, saving a bundle per batch."""
    examples = labelled_lines(file_stream(spark).text(args.folder))
    start_learning(
        examples, OnlineModel(args.output), _build_stream_run(args)
    ).awaitTermination()


def _chain(spark: SparkSession, args: Namespace) -> None:
    """Run prepare, produce and enrich sequentially in a single output folder."""
    lines = scan_labeled_text(spark, args.corpus)
    corpus_to_enriched(lines, _bundle(spark, args), args.output, args.size)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Add a prediction to every row of a Parquet table with a text column."""
    write_table(
        score_texts(spark.read.parquet(args.table), _bundle(spark, args)), args.output
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Decode an entire topic from its earliest offset into a Parquet table."""
    write_table(
        scan_event_log(spark, open_topic(args.source)).drop("value"), args.output
    )


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Enrich and insert raw events that are missing from the store."""
    records = open_topic(args.source).scan(spark)
    recovery.backfill_missing_events(
        records, open_store(args.store), _bundle(spark, args)
    )


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Rescore stored rows whose prediction failed and update them in place."""
    recovery.rescore_failed_reviews(
        spark, _require_store(spark, args), _bundle(spark, args)
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Rescore a store into a new version and show the label transitions."""
    store = _require_store(spark, args)
    run = StreamRun(args.checkpoint)
    bundle = _bundle(spark, args)
    migration.start_migration(spark, store, bundle, args.output, run).awaitTermination()
    migration.summarize_label_transitions(spark, args.output).show(100, truncate=False)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate replayed events and rewrite the store partitioned by event date."""
    compaction.compact_review_store(_read_store(spark, args), args.output)


def _republish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the enriched topic from a store."""
    recovery.republish_stored_reviews(_read_store(spark, args), open_topic(args.topic))


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently delete the reviews for each customer_id in a Parquet table."""
    if not isinstance(open_store(args.folder), ParquetStore):
        raise SystemExit("erase needs a Parquet store")
    erasure.erase_customers(
        spark.read.parquet(args.customers), args.folder, args.archives
    )


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        write_table(result, output_path)
    else:
        result.show(truncate=60)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report over a store, and write or show its result."""
    _write_or_show(
        report_on_store(spark, args.name, open_store(args.store)), args.output
    )


def _run_named_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over a data folder, and write or show its result."""
    _write_or_show(args.query(spark, args.data_dir), args.output)


def _add_bundle_options(parser: ArgumentParser, or_scorer: bool = False) -> None:
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument(
        "--bundle", help="a saved bundle, or a folder of model tables"
    )
    if or_scorer:
        model_group.add_argument(
            "--scorer-url", help="a service that answers POST <url>/predict"
        )
    parser.add_argument(
        "--bundle-version", help="the version to take from the model tables"
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, help="where progress is saved")
    parser.add_argument(
        "--interval", default="0 seconds", help="the least time between batches"
    )
    parser.add_argument(
        "--drain", action="store_true", help="work off what is there, then stop"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler."""
    parser = ArgumentParser("moodmill", description="Review sentiment jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    help_by_arg = {"source": _TOPIC_HELP, "topic": _TOPIC_HELP, "store": _STORE_HELP}

    def add_command(name: str, job: Job, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional, help=help_by_arg.get(positional))
        return subparser

    prepare = add_command("prepare", _prepare, "corpus", "output")
    prepare.add_argument("--size", type=int, default=DEFAULT_SAMPLE_SIZE)
    prepare.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add_command("produce", _produce, "csv", "topic")
    _add_stream_options(add_command("watch", _watch, "folder", "topic", "ledger"))

    train = add_command("train", _train, "corpus", "output")
    train.add_argument("--version", default="v1")
    train.add_argument("--classifier", choices=[LOGISTIC, HINGE], default=LOGISTIC)
    train.add_argument("--penalty", type=float)
    train.add_argument("--tolerance", type=float, default=FitSettings.tolerance)
    train.add_argument("--max-iterations", type=int, default=FitSettings.max_iterations)
    train.add_argument("--pos-threshold", type=float, default=FitSettings.pos_threshold)
    train.add_argument("--neg-threshold", type=float, default=FitSettings.neg_threshold)
    train.add_argument("--num-features", type=int, default=FeatureSpace().num_features)
    train.add_argument("--max-ngram", type=int, choices=[1, 2], default=1)
    add_command("train-churn", _train_churn, "store", "outcomes", "output")

    release_cmd = add_command("release", _release, "version", "output")
    _add_bundle_options(release_cmd)
    release_cmd.add_argument("--pos-threshold", type=float)
    release_cmd.add_argument("--neg-threshold", type=float)
    release_cmd.add_argument(
        "--corpus", help="choose the loosest precise thresholds on these lines"
    )
    release_cmd.add_argument(
        "--precision", type=int, default=95, help="in percent, with --corpus"
    )

    enrich = add_command("enrich", _enrich, "source", "store", "topic")
    _add_bundle_options(enrich, or_scorer=True)
    _add_stream_options(enrich)
    enrich.add_argument("--starting", choices=[EARLIEST, LATEST], default=LATEST)
    enrich.add_argument(
        "--batch-limit", type=int, help="most records (Kafka) or files in a batch"
    )
    enrich.add_argument("--dedup", action="store_true", help="drop producer retries")
    enrich.add_argument(
        "--keep-going", action="store_true", help="only log a sink's refusal"
    )
    enrich.add_argument(
        "--churn-model", help="add churn risks, by a model from train-churn"
    )
    enrich.add_argument(
        "--churn-output", help="where customer histories and final risks are kept"
    )

    _add_stream_options(
        add_command("rollover", _rollover, "source", "store", "topic", "models")
    )
    _add_stream_options(add_command("match", _match, "source", "topic", "output"))
    upsert = add_command("upsert", _upsert, "source", "store", "output")
    _add_bundle_options(upsert)
    _add_stream_options(upsert)

    live = add_command("live", _live, "source", "output")
    live.add_argument("--table", choices=list(_LIVE_TABLES), required=True)
    _add_bundle_options(live)
    _add_stream_options(live)
    _add_stream_options(add_command("learn", _learn, "folder", "output"))

    chain = add_command("chain", _chain, "corpus", "output")
    _add_bundle_options(chain)
    chain.add_argument(
        "--size", type=int, help="sample size; every labelled line by default"
    )

    _add_bundle_options(add_command("score", _score, "table", "output"))
    add_command("replay", _replay, "source", "output")
    _add_bundle_options(add_command("backfill", _backfill, "source", "store"))
    _add_bundle_options(add_command("repair", _repair, "store"))
    migrate = add_command("migrate", _migrate, "store", "output")
    _add_bundle_options(migrate)
    migrate.add_argument("--checkpoint", required=True, help="where progress is saved")
    add_command("compact", _compact, "store", "output")
    add_command("republish", _republish, "store", "topic")
    erase = add_command("erase", _erase, "customers", "folder")
    erase.add_argument("archives", nargs="*", help="folders of archived topics")

    report = add_command("report", _report)
    report.add_argument("name", choices=list(STORE_REPORTS))
    report.add_argument("store", help=_STORE_HELP)
    report.add_argument("--output", help="write the result here as Parquet")

    query_parsers = add_command("query", _run_named_query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query_fn in named_queries().items():
        query = query_parsers.add_parser(
            name, help=query_fn.__doc__, description=query_fn.__doc__
        )
        query.set_defaults(query=query_fn)
        query.add_argument("data_dir")
        query.add_argument("--output", help="write the result here as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session("moodmill"), args)
