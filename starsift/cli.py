"""The command line: ``python -m starsift <command> --help``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from starsift import plans, schemas
from starsift.frames import create_local_df, repartition_if_needed
from starsift.functions.draws import DEFAULT_SEED
from starsift.jobs import ingest, pages, publish, release, score, stores, train
from starsift.jobs.deploy import deploy
from starsift.jobs.export import ResultStore, get_released_results
from starsift.model.classifier import DEFAULT_SETTINGS, ModelSettings, ModelStages
from starsift.model.explanation import build_weights_table
from starsift.model.weights import WeightsModel
from starsift.session import build_session
from starsift.sources.models import ModelStore
from starsift.sources.predictions import predictions_table
from starsift.sources.review_csv import read_delivery, read_review_csv
from starsift.sources.tables import TableFormat, open_table, replace_table, table_path
from starsift.sources.topics import open_topic
from starsift.streaming import views
from starsift.streaming.followers import ConsumerRegistry
from starsift.streaming.learning import IncrementalLearner
from starsift.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER_INTERVAL

Plan = Callable[[SparkSession, str], DataFrame]

_PREDICTION_VIEWS = {
    "counters": views.Counters,
    "latest": views.Latest,
    "minutes": views.MinuteCounts,
    "alerts": views.NegativeAlerts,
    "products": views.ProductSentiment,
    "current": views.CurrentPredictions,
}
_TOPIC_VIEWS = {"audit": views.MessageAudit, "first-messages": views.FirstMessages}
_VIEWS = _PREDICTION_VIEWS | _TOPIC_VIEWS


def available_plans() -> dict[str, Plan]:
    """The ready-made analyses of ``starsift.plans``, by name."""
    found = {}
    for entry in pkgutil.iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{entry.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            public = function.__module__ == module.__name__ and not name.startswith("_")
            if public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                found[name] = function
    return found


def _format(args: argparse.Namespace) -> TableFormat:
    return TableFormat(
        args.format, dict(option.split("=", 1) for option in args.option)
    )


def _load_reviews(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv:
        return read_review_csv(
            spark, args.csv, not args.one_record_per_line, args.quarantine
        )
    return repartition_if_needed(ingest.read_reviews(spark, args.reviews), "review_id")


def _training_reviews(
    spark: SparkSession, args: argparse.Namespace
) -> AbstractContextManager[DataFrame]:
    if args.csv:
        return train.staged_reviews(
            spark, args.csv, args.quarantine, not args.one_record_per_line
        )
    return nullcontext(_load_reviews(spark, args))


def _get_serving_options(args: argparse.Namespace) -> dict:
    return {"cleaner": args.cleaner, "table_format": _format(args)}


def _get_training_options(args: argparse.Namespace) -> dict:
    settings = ModelSettings(args.buckets, args.iterations, args.regularisation)
    return {"settings": settings, "seed": args.seed, **_get_serving_options(args)}


def _train(spark, args) -> DataFrame:
    """Train and evaluate a model, and release it with its result tables in one step."""
    with _training_reviews(spark, args) as reviews:
        return train.train(reviews, args.store, **_get_training_options(args))


def _roll_back(spark, args) -> None:
    """Take back the latest release, so that the one before it is served again."""
    print(f"serving version {release.roll_back(spark, args.store)}")


def _export_weights(spark, args) -> None:
    """Write the current model as the tables model_weights and stop_words of a folder."""
    _, model = ModelStore(spark, args.model, args.cleaner).load()
    stop_words = create_local_df(
        spark,
        zip(ModelStages(*model.stages).remover.getStopWords()),
        schemas.STOP_WORDS,
    )
    for name, table in {
        "model_weights": build_weights_table(spark, model),
        "stop_words": stop_words,
    }.items():
        replace_table(table, table_path(args.to, name), schemas.TABLES[name])


def _import_weights(spark, args) -> None:
    """Serve the tables model_weights and stop_words of a folder as the current model."""
    tables = (
        open_table(spark, args.tables, name) for name in ("model_weights", "stop_words")
    )
    ModelStore(spark, args.model, args.cleaner).save(
        WeightsModel.from_tables(*tables, args.buckets)
    )


def _tune(spark, args) -> DataFrame:
    """Choose buckets and regularisation on the validation split, and save the winner."""
    with _training_reviews(spark, args) as reviews:
        return train.tune(reviews, args.model, args.seed, args.cleaner)


def _retrain(spark, args) -> DataFrame:
    """Merge a delivery, train a candidate, and serve it if it beats the current model."""
    delivery = read_delivery(spark, args.delivery)
    return train.retrain_and_promote(
        args.table, delivery, args.store, **_get_training_options(args)
    )


def _deploy(spark, args) -> DataFrame:
    """Train, publish the holdout, score it as a stream and build both pages."""
    with _training_reviews(spark, args) as reviews:
        deployment = deploy(reviews, args.root, **_get_training_options(args))
    return pages.build_live_page(spark, deployment.predictions_path, _format(args))


def _publish(spark, args) -> None:
    """Publish the holdout to the review topic."""
    if args.skip_stored:
        publish.republish_missing(
            spark, args.store, args.skip_stored, args.topic, _format(args)
        )
    elif not publish.publish_holdout(spark, args.store, args.topic, _format(args)):
        raise SystemExit(f"{args.store} has no rows to publish yet")


def _score(spark, args) -> None:
    """Score the review topic as a stream."""
    options = {
        "interval": args.interval,
        "follow_model": args.follow_model,
        "wait_seconds": args.wait,
    }
    options |= {
        "already_cleaned": args.already_cleaned,
        "archive": args.archive,
        **_get_serving_options(args),
    }
    score.start_scoring(
        spark, args.topic, args.model, args.table, args.feed, **options
    ).awaitTermination()


def _catch_up(spark, args) -> None:
    """Send the feed the stored predictions that it lacks, while the scoring stream is stopped."""
    if not score.catch_up_feed(spark, args.table, args.feed, _format(args)):
        raise SystemExit(f"{args.feed} is still behind")


def _score_table(spark, args) -> DataFrame:
    """Score every review of a table or export."""
    return score.score_reviews(_load_reviews(spark, args), args.model, args.cleaner)


def _backfill(spark, args) -> None:
    """Score the stream's stored predictions again with the current model."""
    score.backfill(
        spark,
        args.table,
        args.model,
        already_cleaned=args.already_cleaned,
        **_get_serving_options(args),
    )


def _compact(spark, args) -> None:
    """Merge the small files of a predictions table."""
    print(
        "compacted"
        if score.compact_predictions(spark, args.table, _format(args))
        else "nothing to compact"
    )


def _retire(spark, args) -> None:
    """Shorten the log that a table's views list, by the batches that they and the feed have passed."""
    print(f"retired {score.retire_batches(spark, args.table)} batches")


def _copy_results(spark, args) -> DataFrame:
    """Bring a store's tables into a folder of another format, and check every column."""
    source = get_released_results(spark, args.store, TableFormat(args.from_format))
    target = ResultStore(spark, args.to, _format(args))
    stores.copy_results(source, target)
    return stores.reconcile_stores(source, target)


def _learn(spark, args) -> DataFrame:
    """Keep updating the model's weights from the topic's labelled messages."""
    learner = IncrementalLearner(spark, args.model, args.path, cleaner=args.cleaner)
    learner.start(
        open_topic(spark, args.topic).stream(), args.interval
    ).awaitTermination()
    return learner.progress().orderBy("batch_no")


def _promote(spark, args) -> None:
    """Save what a learner has learned so far as the current model."""
    learned = IncrementalLearner(
        spark, args.model, args.path, cleaner=args.cleaner
    ).model()
    ModelStore(spark, args.model, args.cleaner).save(learned)


def _live_page(spark, args) -> DataFrame:
    """Build the live page from the stream's table, or from two live views of it."""
    if args.views:
        return pages.build_live_page_from_views(spark, *args.views)
    return pages.fetch_live_page(spark, args.table, _format(args))


def _evaluation_page(spark, args) -> DataFrame:
    """Build the evaluation page from the released result tables."""
    return pages.build_evaluation_page(spark, args.store, _format(args))


def _load(spark, args) -> None:
    """Start a review table that deliveries can be merged into."""
    ingest.load_reviews(_load_reviews(spark, args), args.table)


def _merge(spark, args) -> DataFrame:
    """Upsert a delivery of CSV files into the review table."""
    merged = ingest.merge_delivery(
        read_delivery(spark, args.delivery), args.table, args.quarantine
    )
    return merged.groupBy("origin").count()


def _view(spark, args) -> DataFrame:
    """Show a live view; with --follow, keep it current."""
    options = {"table_format": _format(args)} if args.name == "current" else {}
    if args.store:
        options["holdout"] = get_released_results(
            spark, args.store, _format(args)
        ).read("test_set")
    view = _VIEWS[args.name](spark, args.path, **options)
    if args.follow:
        if args.name in _TOPIC_VIEWS:
            stream = open_topic(spark, args.follow).stream()
        else:
            stream = ConsumerRegistry(
                predictions_table(spark, args.follow, _format(args))
            ).stream_for(args.path)
        view.start(stream, args.interval).awaitTermination()
    return view.read()


def _run(spark, args) -> DataFrame:
    """Run a ready-made analysis on a folder of tables."""
    return available_plans()[args.plan](spark, args.data)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    source, seed, training, cleaner, store, pace, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )

    one_source = source.add_mutually_exclusive_group(required=True)
    one_source.add_argument("--csv", help="review CSV files with a header")
    one_source.add_argument("--reviews", help="a Parquet table of reviews")
    source.add_argument(
        "--one-record-per-line",
        action="store_true",
        help="take no field to hold a line break",
    )
    source.add_argument(
        "--quarantine",
        help="where malformed CSV records go; without it they fail the job",
    )

    training.add_argument("--buckets", type=int, default=DEFAULT_SETTINGS.buckets)
    training.add_argument("--iterations", type=int, default=DEFAULT_SETTINGS.iterations)
    training.add_argument(
        "--regularisation", type=float, default=DEFAULT_SETTINGS.regularisation
    )
    seed.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="decides the split"
    )

    cleaner.add_argument(
        "--cleaner",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="your own text cleaner",
    )

    store.add_argument(
        "--format", default="parquet", help="the file format of the result tables"
    )
    store.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of that format",
    )

    pace.add_argument(
        "--interval", default=DEFAULT_TRIGGER_INTERVAL, help="time between batches"
    )
    pace.add_argument(
        "--drain",
        dest="interval",
        action="store_const",
        const=AVAILABLE_NOW,
        help="catch up, then stop",
    )

    output.add_argument(
        "--out", help="store the result as this Parquet table instead of showing it"
    )
    output.add_argument("--rows", type=int, default=120, help="how many rows to show")
    return source, seed, training, cleaner, store, pace, output


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starsift", description="Sentiment analytics for rated text."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    source, seed, training, cleaner, store, pace, output = _build_parent_parsers()

    def command(
        action: Callable, locations: str, *groups: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=groups, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action, command=name)
        for location in locations.split():
            added.add_argument(f"--{location}", required=True)
        return added

    command(_train, "store", source, seed, training, cleaner, store, output)
    command(_roll_back, "store")
    command(_export_weights, "model to", cleaner)
    importing = command(_import_weights, "tables model", cleaner)
    importing.add_argument("--buckets", type=int, default=DEFAULT_SETTINGS.buckets)
    command(_tune, "model", source, seed, cleaner, output)
    command(_retrain, "table delivery store", seed, training, cleaner, store, output)
    command(_deploy, "root", source, seed, training, cleaner, store, output)
    command(_publish, "store topic", store).add_argument(
        "--skip-stored",
        metavar="TABLE",
        help="send only the rows that this predictions table lacks",
    )
    scoring = command(_score, "topic model table", cleaner, store, pace)
    scoring.add_argument(
        "--feed", help="a second topic that gets every prediction as JSON"
    )
    scoring.add_argument(
        "--follow-model", action="store_true", help="move to each newly saved model"
    )
    scoring.add_argument(
        "--wait", type=float, default=0, help="seconds to wait for a first model"
    )
    scoring.add_argument(
        "--archive", help="move the topic's files to this folder once they are stored"
    )
    for options in (scoring, command(_backfill, "table model", cleaner, store)):
        options.add_argument(
            "--already-cleaned",
            action="store_true",
            help="the texts are a published holdout",
        )
    command(_catch_up, "table feed", store)
    command(_score_table, "model", source, cleaner, output)
    command(_compact, "table", store)
    command(_retire, "table")
    command(_copy_results, "store to", store, output).add_argument(
        "--from-format", default="parquet"
    )
    command(_learn, "topic model path", cleaner, pace, output)
    command(_promote, "model path", cleaner)
    page_source = command(_live_page, "", store, output).add_mutually_exclusive_group(
        required=True
    )
    page_source.add_argument("--table")
    page_source.add_argument("--views", nargs=2, metavar=("COUNTERS", "LATEST"))
    command(_evaluation_page, "store", store, output)
    command(_load, "table", source)
    command(_merge, "delivery table quarantine", output)
    viewing = command(_view, "path", store, pace, output)
    viewing.add_argument("name", choices=_VIEWS)
    viewing.add_argument(
        "--follow", metavar="SOURCE", help="the predictions table or topic to follow"
    )
    viewing.add_argument(
        "--store", help="the store with the holdout, for the products view"
    )
    command(_run, "data", output).add_argument(
        "plan", choices=sorted(available_plans()), metavar="plan"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    result = args.action(build_session(f"starsift {args.command}"), args)
    if result is None:
        return
    if args.out:
        replace_table(result, args.out)
    else:
        result.show(args.rows, truncate=False)
