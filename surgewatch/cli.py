"""Command-line interface for profile-driven detection, maintenance jobs and predefined queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from surgewatch.jobs.backfill import backfill
from surgewatch.jobs.closing import apply_closure_requests
from surgewatch.jobs.daily import DailyDetection, filter_events_by_day
from surgewatch.jobs.detection import DetectionJob
from surgewatch.queries.catalog import get_all_queries
from surgewatch.session import build_session
from surgewatch.sinks.control_store import ControlStore
from surgewatch.sinks.rule_store import RuleStore, export_definitions
from surgewatch.sources.documents import read_documents
from surgewatch.sources.warehouse import Warehouse
from surgewatch.streaming.ingest import ingest_files

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("surgewatch").setLevel(logging.INFO)
    options.command(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the detection job configured by a profile."""
    job = DetectionJob.from_profile(
        spark, options.profile, **{**os.environ, **dict(options.set)}
    )
    if options.serve:
        job.serve()
    else:
        job.run(end_of_input=options.end_of_input)


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Detect and store each rule's first breach in the archived events."""
    warehouse = Warehouse(spark, options.warehouse)
    backfill(warehouse.events(), warehouse.rules, options.output)


def _run_day(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run detection on one UTC day of archived events, resuming from the previous run's state."""
    warehouse = Warehouse(spark, options.warehouse)
    day = date.fromisoformat(options.day)
    job = DailyDetection(spark, options.output, warehouse.rules)
    job.run(
        day,
        filter_events_by_day(
            warehouse.table("in_events"), day, options.first, options.last
        ),
    )


def _ingest_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new JSON Lines event files into a table partitioned by day."""
    ingest_files(spark, options.files, options.output)


def _import_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge rule files into a rule store seeded from the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    store = RuleStore(spark, options.output)
    store.seed(warehouse.table("stored_rules"), *warehouse.rule_tables())
    store.import_documents(read_documents(spark, options.files)).groupBy(
        "action"
    ).count().show()


def _export_rules(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the valid stored rules as rule files."""
    export_definitions(
        Warehouse(spark, options.warehouse).rules.definitions(), options.output
    )


def _close_controls(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply operator closure requests to a copy of the control table."""
    warehouse = Warehouse(spark, options.warehouse)
    apply_closure_requests(
        warehouse.table("stored_controls"),
        warehouse.table("breach_closures"),
        options.output,
    )


def _close_in_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply operator closure requests to a detection job's control store. The job may still be running."""
    ControlStore.in_folder(spark, options.store).close(
        Warehouse(spark, options.warehouse).table("breach_closures")
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query and show the first rows or save the full result."""
    result = get_all_queries()[options.name](spark, options.warehouse)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=False)


def _parse_parameter(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="surgewatch", description="Rate-rule alerting on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    detect_parser = add_command("detect", _detect, "profile")
    detect_parser.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="fill a placeholder of the profile; environment variables fill the others",
    )
    stream_mode_group = detect_parser.add_mutually_exclusive_group()
    stream_mode_group.add_argument(
        "--serve", action="store_true", help="keep a stream running"
    )
    stream_mode_group.add_argument(
        "--end-of-input",
        action="store_true",
        help="close a stream's open windows before stopping",
    )

    add_command("backfill", _backfill, "warehouse", "output")
    run_day_parser = add_command("run-day", _run_day, "day", "warehouse", "output")
    run_day_parser.add_argument(
        "--first", action="store_true", help="also take all earlier events"
    )
    run_day_parser.add_argument(
        "--last", action="store_true", help="also take all later events"
    )
    add_command("ingest-files", _ingest_files, "files", "output")
    add_command("import-rules", _import_rules, "files", "warehouse", "output")
    add_command("export-rules", _export_rules, "warehouse", "output")
    add_command("close-controls", _close_controls, "warehouse", "output")
    add_command("close-in-store", _close_in_store, "warehouse", "store")

    query_subparsers = add_command("query", _query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query_fn in get_all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, help=inspect.getdoc(query_fn).splitlines()[0].replace("%", "%%")
        )
        query_parser.add_argument("warehouse")
        query_parser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to a new folder",
        )
    return parser
