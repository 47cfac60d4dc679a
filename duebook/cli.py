"""Command-line interface: ``python -m duebook run``, ``job``, ``jobs`` and ``stream``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from duebook.functions.promises import Terms
from duebook.plans.medallion import raw_to_gold
from duebook.session import build_session
from duebook.sources.book import open_book
from duebook.sources.lakehouse import FORMAT_OPTIONS, Lakehouse
from duebook.streaming.alerts import BrokenPromiseAlerts
from duebook.streaming.base import LandingZone
from duebook.streaming.contacts import AgentActivity, ContactEpisodes
from duebook.streaming.ingest import ActivityIngest, OrphanReplay, SilverAccounts
from duebook.streaming.kpis import KeptRates, MonthlyCash

_JOB_PACKAGES = ("plans", "quality", "reports", "incremental", "models")
_RESULTS = "results"

_STREAMS = {
    "activity_ingest": ActivityIngest,
    "silver_accounts": SilverAccounts,
    "orphan_replay": OrphanReplay,
    "monthly_cash": MonthlyCash,
    "kept_rates": KeptRates,
    "broken_promise_alerts": BrokenPromiseAlerts,
    "agent_activity": AgentActivity,
    "contact_episodes": ContactEpisodes,
}

# Option value parsers, keyed by the type of the option's default.
_OPTION_PARSERS = {
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    Terms: lambda text: Terms(*map(float, text.split(","))),
    tuple: lambda text: tuple(map(int, text.split(","))),
}


def discover_book_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``spark`` and ``book_dir``, keyed by name."""
    packages = [importlib.import_module(f"duebook.{name}") for name in _JOB_PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in packages
        for module in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_book_job)
    }


def _is_book_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "book_dir"]


def parse_job_options(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for a job."""
    defaults, options = job.__kwdefaults__ or {}, {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            option_type = type(defaults[name])
            options[name] = _OPTION_PARSERS.get(option_type, option_type)(raw_value)
        except (KeyError, TypeError, ValueError):
            raise SystemExit(
                f"Cannot use {assignment!r}. {job.__name__} takes: {_format_options(defaults) or 'no options'}"
            ) from None
    return options


def _format_options(defaults: dict[str, object] | None) -> str:
    display_values = {
        name: ",".join(map(str, value)) if isinstance(value, tuple) else value
        for name, value in (defaults or {}).items()
    }
    return " ".join(f"{name}={value}" for name, value in display_values.items())


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    return build_session(arguments.master)


def _run(arguments: argparse.Namespace) -> None:
    report = raw_to_gold(
        _create_session(arguments),
        arguments.raw_dir,
        arguments.output_dir,
        resume=arguments.resume,
        ingested_at=arguments.ingested_at,
        file_format=arguments.format,
    )
    report.summary().show(vertical=True, truncate=False)
    for table in (
        report.recovery_by_bucket(),
        report.top_agents(),
        report.total_cash(),
    ):
        table.show(arguments.rows, truncate=False)


def _job(arguments: argparse.Namespace) -> None:
    job = discover_book_jobs().get(arguments.name)
    if job is None:
        raise SystemExit(
            f"There is no job {arguments.name}. The command 'jobs' lists them all."
        )
    options = parse_job_options(job, arguments.options)
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = arguments.output_dir
    if "file_format" in inspect.signature(job).parameters:
        options.setdefault("file_format", arguments.format)
    spark = _create_session(arguments)
    result = job(spark, arguments.book_dir, **options)
    if arguments.output_dir:
        lakehouse = Lakehouse(spark, arguments.output_dir, arguments.format)
        result = lakehouse.replace(_RESULTS, arguments.name, result)
    result.show(arguments.rows, truncate=40)


def _stream(arguments: argparse.Namespace) -> None:
    job_class = _STREAMS[arguments.name]
    needs_accounts = "accounts" in inspect.signature(job_class).parameters
    if needs_accounts and not arguments.book_dir:
        raise SystemExit(
            f"{arguments.name} checks rows against the accounts of a book. Give --book-dir."
        )
    needs_last_day = "last_day" in inspect.signature(job_class).parameters
    if needs_last_day and not arguments.last_day:
        raise SystemExit(
            f"{arguments.name} must know the last day that is over. Give --last-day."
        )
    job_kwargs = {"last_day": arguments.last_day} if needs_last_day else {}
    spark = _create_session(arguments)
    job_args = [open_book(spark, arguments.book_dir).accounts] if needs_accounts else []
    landing = LandingZone(arguments.landing_dir, arguments.landing_format)
    job = job_class(
        landing, Lakehouse(spark, arguments.output_dir), *job_args, **job_kwargs
    )
    job.catch_up()
    job.result().show(arguments.rows, truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(discover_book_jobs().items()):
        print(
            f"{name} {_format_options(job.__kwdefaults__)}\n    {inspect.getdoc(job).splitlines()[0]}"
        )


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    shared.add_argument(
        "--rows", type=int, default=20, help="how many rows of a table to print"
    )
    batch = argparse.ArgumentParser(add_help=False, parents=[shared])
    batch.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="parquet", help="of the output"
    )

    parser = argparse.ArgumentParser(
        prog="duebook", description="Analytics for overdue accounts."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    run = commands.add_parser(
        "run", parents=[batch], help="take raw CSV tables to Gold"
    )
    run.add_argument(
        "raw_dir", help="folder with <feed>.csv or <feed>/ for each of the six feeds"
    )
    run.add_argument("output_dir", help="root of the bronze, silver and gold layers")
    run.add_argument(
        "--resume", action="store_true", help="complete the latest run there"
    )
    run.add_argument(
        "--ingested-at", type=datetime.fromisoformat, help="time to stamp rows with"
    )
    run.set_defaults(command=_run)

    job = commands.add_parser("job", parents=[batch], help="run one job on a book")
    job.add_argument("name")
    job.add_argument(
        "book_dir", help="output of a run, or a folder of <feed>.parquet tables"
    )
    job.add_argument("options", nargs="*", metavar="option=value")
    job.add_argument(
        "--output-dir", help="where to keep the job's tables and its result"
    )
    job.set_defaults(command=_job)

    stream = commands.add_parser(
        "stream", parents=[shared], help="process newly landed files, then stop"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "landing_dir", help="folder with a sub-folder of files for each feed"
    )
    stream.add_argument(
        "output_dir", help="root of the stream's tables and checkpoints"
    )
    stream.add_argument(
        "--book-dir", help="the book with the accounts to check rows against"
    )
    stream.add_argument(
        "--last-day",
        type=date.fromisoformat,
        help="for alerts: the last day that is over",
    )
    stream.add_argument("--landing-format", choices=FORMAT_OPTIONS, default="parquet")
    stream.set_defaults(command=_stream)

    commands.add_parser("jobs", help="list the jobs and their options").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, defaulting to the process's command-line arguments."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
