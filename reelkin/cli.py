"""The command line. A job that fails ends with status 1, a wrong call with 2, and a release held back with 3."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from reelkin.maintenance import similarities, upserts
from reelkin.maintenance.releases import MAX_LOST_SHARE, ReleaseManager
from reelkin.operators.neighbours import similar_items
from reelkin.plans import (
    archives,
    estimates,
    file_jobs,
    graphs,
    learning,
    measures,
    recommendations,
    reports,
    similar_titles,
    streams,
    updates,
)
from reelkin.plans.staged_run import StagedRun
from reelkin.scratch import scratch_scope
from reelkin.session import build_session
from reelkin.sources import filesystem
from reelkin.sources.deliveries import Delivery, apply_once
from reelkin.sources.intake import Intake
from reelkin.sources.neighbour_files import FILE_COUNT
from reelkin.sources.store import Store
from reelkin.sources.tables import SCHEMAS
from reelkin.sources.text_files import COLON, FILE_FORMATS, MalformedInputError
from reelkin.streaming import loading, movies, suggestions, users
from reelkin.streaming.running import AVAILABLE_NOW, Trigger, await_all
from reelkin.thresholds import DEFAULT_THRESHOLDS, Thresholds

log = logging.getLogger("reelkin")

EXIT_RELEASE_REJECTED = 3

# The functions among which a command lets the user choose by name.
Registry = Mapping[str, Callable]

_QUERY_MODULES = (
    archives,
    estimates,
    graphs,
    learning,
    measures,
    recommendations,
    reports,
    similar_titles,
    streams,
    updates,
)

# Each step with the table whose schema its deliveries have.
_STEPS = {
    "current-ratings": (upserts.merge_current_ratings, "ratings"),
    "catalog": (upserts.merge_catalog, "movies"),
    "add-ratings": (similarities.add_ratings, "ratings"),
    "withdraw-ratings": (similarities.withdraw_ratings, "rating_removals"),
    "suggestion-model": (suggestions.build_model, "ratings"),
}

_STREAMS = {
    "similarities": movies.start_similarities,
    "daily-ratings": movies.start_daily_ratings,
    "trending": movies.start_trending,
    "user-summaries": users.start_user_summaries,
    "sessions": users.start_sessions,
    "co-ratings": users.start_co_ratings,
    "suggestions": suggestions.start_suggestions,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the status for the process."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            return args.run(spark, args) or 0
    except (FileExistsError, FileNotFoundError, MalformedInputError) as refusal:
        log.error("%s", refusal)
        return 1
    except Exception:
        log.exception("%s failed", args.command)
        return 1


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query on a data folder, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _similar_titles(spark: SparkSession, args: Namespace) -> None:
    """Write each title's most similar titles, from rating and catalog files."""
    paths = args.ratings, args.catalog, args.output
    file_jobs.publish_similar_titles(
        spark, *paths, _intake_from_args(args), _thresholds_from_args(args), args.files
    )


def _histories(spark: SparkSession, args: Namespace) -> None:
    """Store one history per user, from rating files."""
    file_jobs.build_histories(spark, args.ratings, args.output, _intake_from_args(args))


def _similarities(spark: SparkSession, args: Namespace) -> None:
    """Store the similar movie pairs, from stored histories."""
    file_jobs.build_similarities(
        spark, args.histories, args.output, _thresholds_from_args(args)
    )


def _rank(spark: SparkSession, args: Namespace) -> None:
    """Write each title's most similar titles, from stored similarities and a catalog file."""
    paths = args.similarities, args.catalog, args.output
    file_jobs.publish_ranking(
        spark, *paths, _intake_from_args(args), _thresholds_from_args(args), args.files
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Run or resume the job in stored stages, export it as one file, and print the first lines."""
    run = StagedRun(Store(spark, args.output), args.run_id, _thresholds_from_args(args))
    intake = _intake_from_args(args)
    run.run(
        lambda: intake.ratings(spark, args.ratings),
        lambda: intake.titles(spark, args.catalog),
    )
    export = run.export()
    log.info("exported to %s", export.path)
    _warn_unused_paths(run.store)
    for line in export.preview:
        print(line)


def _release(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the lists into a store, and switch its readers to them unless they lose too many titles."""
    intake = _intake_from_args(args)
    lines = similar_items(
        intake.ratings(spark, args.ratings),
        intake.titles(spark, args.catalog),
        _thresholds_from_args(args),
    )
    verdict = ReleaseManager(Store(spark, args.output)).submit(
        args.run_no, lines, args.max_lost_share
    )
    log.info("%s", verdict)
    return 0 if verdict.released else EXIT_RELEASE_REJECTED


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Switch a store's readers back to the release before the live one."""
    log.info(
        "run %d is live again", ReleaseManager(Store(spark, args.store)).roll_back()
    )


def _load_ratings(spark: SparkSession, args: Namespace) -> None:
    """Load rating files into a Parquet table."""
    file_jobs.load_ratings(spark, args.ratings, args.output, _intake_from_args(args))


def _load_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load a catalog file into a Parquet table."""
    file_jobs.load_catalog(spark, args.catalog, args.output, _intake_from_args(args))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of tables and write its result as Parquet."""
    get_queries()[args.name](spark, args.data_dir).write.parquet(args.output)


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet delivery to a store. The same step and path again change nothing."""
    step, table = _STEPS[args.name]
    rows = spark.read.schema(SCHEMAS[table]).parquet(args.delivery)
    apply_once(
        store := Store(spark, args.store),
        Delivery(f"{args.name} {args.delivery.rstrip('/')}", rows),
        step,
    )
    _warn_unused_paths(store)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the paths in a store that its current state does not need."""
    for path in Store(spark, args.store).unused_paths():
        print(path)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a store current from the Parquet ratings that arrive in a folder."""
    ratings = spark.readStream.schema(SCHEMAS["ratings"]).parquet(args.inbox)
    await_all(
        _STREAMS[args.name](
            ratings, Store(spark, args.store), trigger=_trigger_from_args(args)
        )
    )


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Load the rating files that arrive in a folder into a store, dropping redelivered ratings."""
    text = spark.readStream.text(args.inbox)
    file_format = FILE_FORMATS[args.format]
    await_all(
        loading.start_loading(
            text, Store(spark, args.store), file_format, _trigger_from_args(args)
        )
    )


def _warn_unused_paths(store: Store) -> None:
    if paths := store.unused_paths():
        size = sum(filesystem.size(store.spark, path) for path in paths)
        log.warning(
            "earlier jobs left %d bytes in %d paths; see 'reelkin unused %s'",
            size,
            len(paths),
            store.path,
        )


def _intake_from_args(args: Namespace) -> Intake:
    file_format = replace(FILE_FORMATS[args.format], catalog_encoding=args.encoding)
    return Intake(
        args.quarantine or f"{args.output.rstrip('/')}_quarantine",
        file_format,
        args.strict,
    )


def _thresholds_from_args(args: Namespace) -> Thresholds:
    return Thresholds(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Thresholds)
            if field.name in args
        }
    )


def _trigger_from_args(args: Namespace) -> Trigger:
    return {"processingTime": args.every} if args.every else AVAILABLE_NOW


def _format_registry_help(menu: Registry) -> str:
    return "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in menu.items()
    )


def _build_parser() -> ArgumentParser:
    text, intake, pairing, listing, stream = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    text.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default=COLON.name,
        help="'::' files, or tab and pipe files",
    )
    intake.add_argument(
        "--quarantine", help="where bad lines go (default: OUTPUT_quarantine)"
    )
    intake.add_argument(
        "--encoding",
        default=COLON.catalog_encoding,
        help="of the catalog (default: %(default)s)",
    )
    intake.add_argument(
        "--strict",
        action="store_true",
        help="fail on a line whose id is not an integer",
    )
    pairing.add_argument(
        "--support-above",
        type=int,
        default=DEFAULT_THRESHOLDS.support_above,
        help="co-ratings to be similar",
    )
    pairing.add_argument(
        "--score-above",
        type=float,
        default=DEFAULT_THRESHOLDS.score_above,
        help="cosine to be similar",
    )
    listing.add_argument(
        "--list-length",
        type=int,
        default=DEFAULT_THRESHOLDS.list_length,
        help="pairs ranked per title",
    )
    listing.add_argument(
        "--min-support",
        type=int,
        default=DEFAULT_THRESHOLDS.min_support,
        help="co-ratings to be published",
    )
    listing.add_argument(
        "--min-score", type=float, help="rounded score to be published"
    )
    stream.add_argument(
        "--every",
        help="keep running with a batch per interval, e.g. '1 minute' (default: catch up)",
    )

    parser = ArgumentParser(
        prog="reelkin", description="Item-to-item similarity over user ratings."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable,
        paths: str,
        *options: ArgumentParser,
        menu: Registry | None = None,
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            name, parents=options, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        if menu:
            subparser.add_argument(
                "name", choices=menu, metavar="NAME", help="one of the names below"
            )
            subparser.epilog, subparser.formatter_class = (
                _format_registry_help(menu),
                RawDescriptionHelpFormatter,
            )
        for path in paths.split():
            subparser.add_argument(path, metavar=path.upper())
        return subparser

    for writer in (
        command(
            _similar_titles, "ratings catalog output", text, intake, pairing, listing
        ),
        command(_rank, "similarities catalog output", text, intake, listing),
    ):
        writer.add_argument(
            "--files",
            type=int,
            default=FILE_COUNT,
            help="most output files (default: %(default)s)",
        )
    command(_histories, "ratings output", text, intake)
    command(_similarities, "histories output", pairing)
    export = command(_export, "ratings catalog output", text, intake, pairing, listing)
    export.add_argument(
        "--run-id",
        required=True,
        help="names the input; the same id resumes, another one reruns",
    )
    release = command(
        _release, "ratings catalog output", text, intake, pairing, listing
    )
    release.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="numbers the rebuild; the same number resumes",
    )
    release.add_argument(
        "--max-lost-share",
        type=float,
        default=MAX_LOST_SHARE,
        help="(default: %(default)s)",
    )
    command(_roll_back, "store")
    command(_load_ratings, "ratings output", text, intake)
    command(_load_catalog, "catalog output", text, intake)
    command(_query, "data_dir output", menu=get_queries())
    command(
        _apply,
        "delivery store",
        menu={name: step for name, (step, _) in _STEPS.items()},
    )
    command(_unused, "store")
    command(_stream, "inbox store", stream, menu=_STREAMS)
    command(_stream_files, "inbox store", text, stream)
    return parser
