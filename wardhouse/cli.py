"""The command line: `python -m wardhouse --help`."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardhouse.feeds import APPOINTMENTS
from wardhouse.jobs import loading
from wardhouse.jobs.star import read_stored_calendar
from wardhouse.plans import monitoring
from wardhouse.queries.catalog import all_queries
from wardhouse.session import build_session
from wardhouse.settings import Calendar, Settings
from wardhouse.sources.folder import Folder
from wardhouse.sources.landing import LandingFolder
from wardhouse.streaming.runner import EVERY_MINUTE
from wardhouse.warehouse import Warehouse, build_warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    result = options.command(spark or build_session(options.master), options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load new files and refresh the warehouse once."""
    landing = _create_landing_folder(spark, options)
    settings = _resolve_settings(spark, options)
    warehouse = build_warehouse(spark, landing, options.warehouse, settings)
    appointments = warehouse.store.read(APPOINTMENTS.validated_table)
    if outside := appointments.filter(
        ~settings.calendar.covers("appointment_date")
    ).count():
        print(
            f"{outside} appointments lie outside the calendar and are not in the fact."
        )
    return warehouse.row_counts()


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep loading and refreshing until interrupted."""
    landing = _create_landing_folder(spark, options)
    settings = _resolve_settings(spark, options)
    Warehouse(spark, options.warehouse, settings).follow(landing, options.every)


def _files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show each handled file with its rows, or why it could not be read."""
    return loading.file_report(_open_warehouse(spark, options).raw).orderBy(
        "status", ascending=False
    )


def _status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show per feed what is loaded and which files wait."""
    landed = _create_landing_folder(spark, options).files()
    return monitoring.compute_ingest_status(
        _open_warehouse(spark, options).raw_rows(), landed
    )


def _quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store and show the lines that loading skips."""
    return loading.quarantine(
        _create_landing_folder(spark, options), _open_warehouse(spark, options).audits
    )


def _pending(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the raw rows that the next refresh would take."""
    return monitoring.list_feed_rows(_open_warehouse(spark, options).pending_rows())


def _batches(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store and show what each minute's batch brought per feed, newest first."""
    warehouse = _open_warehouse(spark, options)
    return loading.audit_batches(warehouse.raw_rows(), warehouse.audits)


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show the runs of the refresh stages, newest first."""
    return _open_warehouse(spark, options).run_log.history()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's tables and KPI views."""
    warehouse = _open_warehouse(spark, options)
    warehouse.publish_tables()
    warehouse.publish_kpis()
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a Parquet extract."""
    return all_queries()[options.name](spark, options.data_dir)


def _create_landing_folder(
    spark: SparkSession, options: argparse.Namespace
) -> LandingFolder:
    if not Folder(spark, options.landing).exists():
        raise SystemExit(f"there is no landing folder at {options.landing}")
    return LandingFolder(spark, options.landing, uploading=options.uploading)


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if warehouse.store.snapshot().version == 0:
        raise SystemExit(
            f"there is no warehouse at {options.warehouse}; build it first"
        )
    return warehouse


def _resolve_settings(spark: SparkSession, options: argparse.Namespace) -> Settings:
    """Without options, a warehouse keeps the calendar that it has."""
    current = (
        read_stored_calendar(Warehouse(spark, options.warehouse).store.snapshot())
        or Calendar()
    )
    start = options.calendar_start or current.start
    days = options.calendar_days or current.days
    return Settings(calendar=Calendar(start, days))


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master URL; leave it out under spark-submit"
    )
    common.add_argument(
        "--uploading", help="regular expression for paths of unfinished uploads"
    )
    common.add_argument("--rows", type=int, default=20, help="how many rows to print")
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(
        prog="wardhouse", description="A hospital warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *positionals: str) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(name, parents=[common], help=command.__doc__)
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    build = add(_build, "landing", "warehouse")
    follow = add(_follow, "landing", "warehouse")
    follow.add_argument(
        "--every", default=EVERY_MINUTE, help="how often to look for new data"
    )
    for writer in (build, follow):
        writer.add_argument(
            "--calendar-start", type=date.fromisoformat, help="its first day"
        )
        writer.add_argument("--calendar-days", type=int, help="its length")
    for command in (_status, _quarantine):
        add(command, "landing", "warehouse")
    for command in (_files, _pending, _batches, _history):
        add(command, "warehouse")
    add(_sql, "warehouse", "statement")
    query = add(_query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir")
    return parser
