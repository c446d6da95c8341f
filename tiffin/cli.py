"""The command line: run the jobs on a warehouse, look after it, and query it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.jobs import amendments, erasure, integrity, upkeep
from tiffin.jobs.daily import DailyJob
from tiffin.jobs.hourly import HourlyJob
from tiffin.jobs.retry import OrphanRetry
from tiffin.jobs.runs import read_run_history
from tiffin.jobs.watch import JobScheduler
from tiffin.marts import galaxy, operations
from tiffin.model.registry import HOURLY_SOURCES, SNAPSHOTS
from tiffin.model.tables import LEDGER, VAULT
from tiffin.operators.frames import union_all
from tiffin.operators.ledger import complete_dates
from tiffin.operators.rules import Settings
from tiffin.plans.catalog import Plan, discover_plans, get_plan_summary
from tiffin.session import build_session
from tiffin.sources.directory import LandingDirectory
from tiffin.sources.raw import RawTables
from tiffin.storage.warehouse import SITE_PARTITION_COLUMNS, Warehouse
from tiffin.streaming import intake

Options = argparse.Namespace

# How the value of a plan's parameter is read from the command line, where its type cannot do that itself.
_ARGUMENT_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Settings: Settings.read,
}


def _warehouse(options: Options) -> Warehouse:
    scope = SITE_PARTITION_COLUMNS if getattr(options, "landing", None) else None
    vault = getattr(options, "vault", None)
    return Warehouse(
        build_session(), options.warehouse, scope, {VAULT: vault} if vault else None
    )


def _build_daily_job(options: Options) -> DailyJob:
    spark = build_session()
    feed = (
        LandingDirectory(spark, options.landing)
        if options.landing
        else RawTables(spark, options.archive)
    )
    choices = {
        "overwrite": options.overwrite,
        "enforce_parents": options.enforce_parents,
    }
    return DailyJob(
        _warehouse(options),
        feed,
        SNAPSHOTS,
        options.settings.rule_set(),
        keep_going=True,
        **choices,
    )


def _build_hourly_job(options: Options) -> HourlyJob:
    rules = options.settings.rule_set()
    return HourlyJob(
        _warehouse(options), rules=rules.relaxed() if options.relaxed else rules
    )


def _start_hourly(options: Options, every: str | None = None) -> StreamingQuery:
    spark = build_session()
    job = _build_hourly_job(options)
    load = intake.consume_in_steps(
        job.load, intake.plan_steps_by_row_count(options.rows_per_step)
    )
    if options.landing:
        directory = LandingDirectory(spark, options.landing)
        return intake.watch_directory(
            directory, job.warehouse, load, options.date, options.since, every
        )
    load = intake.on_date(load, options.date) if options.date else load
    raw = RawTables(spark, options.archive)
    return intake.watch_archive(
        raw,
        HOURLY_SOURCES,
        job.warehouse,
        load,
        intake.stream_name(options.date),
        every,
    )


def _rerun_hours(options: Options) -> None:
    spark = build_session()
    job = _build_hourly_job(options)
    when = (options.date, options.hour)
    if options.landing:
        directory = LandingDirectory(spark, options.landing)
        job.rerun(directory.open_hours(directory.hour_folders(*when)))
    else:
        raw = RawTables(spark, options.archive)
        intake.load_skipping_corrupt_files(
            raw,
            raw.delivery(HOURLY_SOURCES),
            job.warehouse,
            lambda readable: job.rerun(readable.on_date(*when)),
        )


def _get_plan_arguments(plan: Plan, options: Options) -> dict[str, object]:
    parameters = inspect.signature(plan).parameters
    arguments = {"root": options.warehouse} if "root" in parameters else {}
    for name, _, text in (setting.partition("=") for setting in options.set):
        if name not in parameters:
            raise SystemExit(
                f"{plan.__name__} takes no {name}, but: {', '.join(list(parameters)[2:]) or 'nothing'}"
            )
        kind, *_ = get_args(parameters[name].annotation) or [
            parameters[name].annotation
        ]
        arguments[name] = _ARGUMENT_PARSERS.get(kind, kind)(text)
    return arguments


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def daily(options: Options) -> int:
    """Apply the pending daily snapshots. Exits with 1 if a date failed."""
    job = _build_daily_job(options)
    outcome = job.redo(options.redo) if options.redo else job.run(until=options.until)
    return 1 if outcome.failed else 0


def hourly(options: Options) -> None:
    """Load the hour folders that have arrived since the last run. With --date, read that date's files again instead."""
    if options.date:
        _rerun_hours(options)
    else:
        _start_hourly(options).awaitTermination()


def watch(options: Options) -> None:
    """Keep loading hour folders, and apply the daily snapshots every morning."""
    JobScheduler(_build_daily_job(options), partial(_start_hourly, options)).run(
        options.poll_seconds
    )


def retry(options: Options) -> None:
    """Retry the parked orders and tickets now, rather than after the next daily run."""
    warehouse = _warehouse(options)
    OrphanRetry(
        warehouse, complete_dates(warehouse.read(LEDGER), warehouse.scope)[-1:]
    ).run()


def release(options: Options) -> None:
    """Load the quarantined rows that pass under the relaxed rules."""
    for source in HOURLY_SOURCES:
        upkeep.reload_quarantined(_warehouse(options), source)


def amend(options: Options) -> None:
    """Give the facts the amounts and statuses of the copies that were sent later."""
    amendments.amend_facts(_warehouse(options))


def purge(options: Options) -> int:
    """Erase the personal data of those who have left. Exits with 1 while the folders that it prints still exist."""
    raw = RawTables(build_session(), options.archive)
    sources = [source for source in SNAPSHOTS if source.personal]
    people = union_all(
        erasure.detect_departures(raw.rows(source), source, options.absent_days)
        for source in sources
    )
    left = erasure.erase_people(_warehouse(options), people.filter("departed"), sources)
    for folder in left:
        print(folder)
    return 1 if left else 0


def compact(options: Options) -> None:
    """Fold the parts that the hourly runs have added into one per table."""
    upkeep.compact(_warehouse(options))


def audit(options: Options) -> int:
    """Check that no fact is doubled, lost or dangling. Exits with 1 if one is."""
    findings = integrity.audit(_warehouse(options).snapshot()).collect()
    for finding in findings:
        print(finding.asDict())
    return (
        1
        if any(
            finding[fault]
            for finding in findings
            for fault in integrity.VIOLATION_COLUMNS
        )
        else 0
    )


def incidents(options: Options) -> None:
    """List what needs an operator: failed runs and batches, and files that were unusable or did not come."""
    warehouse = _warehouse(options)
    _write_or_show(
        operations.incidents(warehouse.snapshot(), read_run_history(warehouse)), options
    )


def sql(options: Options) -> None:
    """Run Spark SQL on the facts and dimensions, all as of one moment."""
    warehouse = _warehouse(options)
    galaxy.register_views(warehouse.snapshot())
    _write_or_show(warehouse.spark.sql(options.statement), options)


def plans(_: Options) -> None:
    """List the ready-made plans."""
    for name, plan in discover_plans().items():
        print(f"{name:32}{get_plan_summary(plan)}")


def run(options: Options) -> None:
    """Run one ready-made plan on an archive."""
    plan = discover_plans()[options.plan]
    _write_or_show(
        plan(build_session(), options.archive, **_get_plan_arguments(plan, options)),
        options,
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, fed, snapshots, hours, report = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    feeds = fed.add_mutually_exclusive_group(required=True)
    feeds.add_argument("--archive", help="folder of raw_<source>.parquet tables")
    feeds.add_argument(
        "--landing",
        help="folder of <site>/batch/<date> and <site>/stream/<date>/<hour> files",
    )
    fed.add_argument(
        "--settings",
        type=Settings.read,
        default=Settings(),
        help="TOML file of patterns and bounds",
    )
    fed.add_argument(
        "--vault",
        help="folder for the personal data of a new warehouse, which remembers it",
    )
    snapshots.add_argument(
        "--overwrite",
        action="store_true",
        help="update dimensions without history in place",
    )
    snapshots.add_argument(
        "--enforce-parents",
        action="store_true",
        help="quarantine unknown segments and the like",
    )
    hours.add_argument(
        "--date",
        type=date.fromisoformat,
        help="load only the hour folders of this date",
    )
    hours.add_argument(
        "--relaxed",
        action="store_true",
        help="accept undelivered orders and opening events",
    )
    hours.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="with --landing: ignore folders made before then",
    )
    hours.add_argument(
        "--rows-per-step",
        type=int,
        default=intake.ROWS_PER_STEP,
        help="how much of a backlog at once",
    )
    report.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    report.add_argument(
        "--rows", type=int, default=20, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Options], int | None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    dates = command(daily, stored, fed, snapshots).add_mutually_exclusive_group()
    dates.add_argument("--until", type=date.fromisoformat, help="last date to apply")
    dates.add_argument(
        "--redo",
        type=date.fromisoformat,
        help="apply this date again, with the files it has now",
    )
    command(hourly, stored, fed, hours).add_argument(
        "--hour", type=int, help="with --date: only this hour of it"
    )
    command(watch, stored, fed, snapshots, hours).add_argument(
        "--poll-seconds", type=int, default=60
    )
    for action in (retry, release, amend, compact, audit):
        command(action, stored)
    erasing = command(purge, stored)
    erasing.add_argument(
        "--archive", required=True, help="folder of raw_<source>.parquet tables"
    )
    erasing.add_argument(
        "--absent-days",
        type=int,
        default=erasure.ABSENT_DAYS,
        help="days after which one has left",
    )
    command(incidents, stored, report)
    command(sql, stored, report).add_argument("statement")
    command(plans)
    one_plan = command(run, report)
    one_plan.add_argument(
        "plan", choices=discover_plans(), metavar="plan", help="see `tiffin plans`"
    )
    one_plan.add_argument(
        "--archive", required=True, help="folder of raw_<source>.parquet tables"
    )
    one_plan.add_argument(
        "--warehouse",
        help="root folder of the warehouse; default: a new one in the shared folder",
    )
    one_plan.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the plan",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    for option, needed in (("hour", "date"), ("since", "landing")):
        if getattr(options, option, None) is not None and not getattr(options, needed):
            parser.error(f"--{option} needs --{needed}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    return options.action(options) or 0
