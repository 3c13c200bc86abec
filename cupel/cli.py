"""Load, check and query a warehouse of CRM and ERP data."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cupel.errors import DataError
from cupel.gold.star import DIM_CUSTOMERS
from cupel.incremental.star import IncrementalStar
from cupel.jobs import JOBS
from cupel.plans.bronze import import_bronze, load_bronze
from cupel.plans.full_run import run_warehouse
from cupel.plans.gold import load_gold
from cupel.plans.load_log import LoadLog
from cupel.plans.runner import LoadFailed
from cupel.plans.silver import load_silver
from cupel.quality.report import write_report
from cupel.reports.stored import publish_reports, get_report_builders
from cupel.schemas import CUSTOMERS, PRODUCTS
from cupel.session import build_session
from cupel.sources.extracts import read_deliveries, read_raw_tables
from cupel.sources.store import Store
from cupel.sources.warehouse import SILVER, Warehouse
from cupel.streaming import dedup, ingest, monitors
from cupel.streaming.runner import LandingZone

_STREAMS = (
    "sales-files",
    "customer-dedup",
    "sales-dedup",
    "daily-sales",
    "quality-monitor",
)

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "root": {"help": "the warehouse's folder"},
    "source": {"help": "the folder with the CSV feeds"},
    "extracts": {"help": "a folder of Parquet extracts"},
    "name": {"help": "which one to run"},
    "stream": {"choices": _STREAMS},
    "landing": {"help": "the folder in which files arrive"},
    "options": {
        "nargs": "*",
        "metavar": "OPTION=VALUE",
        "help": "further arguments of the job",
    },
    "--gold": {"action": "store_true", "help": "go on to build the star model"},
    "--publish": {
        "action": "store_true",
        "help": "then rewrite the silver and gold tables",
    },
    "--reset": {"action": "store_true", "help": "drop every table first"},
    "--allowance": {
        "type": float,
        "default": 1.0,
        "help": "the share of lines that may be bad",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "the load time (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "(default: today)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on impossible dates and overflows",
    },
    "--keep": {"choices": ("earliest", "latest"), "default": "earliest"},
    "--basis": {"choices": ("next_end", "next_start"), "default": "next_end"},
    "--resume": {"action": "store_true", "help": "continue a load that did not finish"},
    "--workers": {
        "type": int,
        "default": 1,
        "help": "how many tables to load side by side",
    },
    "--trailing": {"action": "store_true", "help": "report trailing spaces too"},
    "--every": {"help": "keep running, with a batch every interval like '5 minutes'"},
}

_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    bool: {"true": True, "false": False}.__getitem__,
    date: date.fromisoformat,
    float: float,
    int: int,
}


class UsageError(Exception):
    """Raised when a command-line argument has an unknown name or invalid value."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    try:
        result = args.command(args)
    except UsageError as error:
        parser.error(str(error))
    except (DataError, LoadFailed) as error:
        print(error, file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=80)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cupel", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--prefix", default="", help="put before the catalog names of the layers"
    )
    parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    parser.add_argument("--rows", type=int, default=100, help="how many rows to show")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], DataFrame | None], *arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    cleaning_flags = ("--loaded-at", "--strict", "--keep", "--basis")
    add_command(
        "run",
        _run,
        "root",
        "source",
        "--allowance",
        *cleaning_flags,
        "--workers",
        "--gold",
    )
    add_command("init", _init, "root", "--reset")
    add_command(
        "bronze", _bronze, "root", "source", "--allowance", "--resume", "--workers"
    )
    add_command("import", _import, "root", "extracts")
    add_command("silver", _silver, "root", *cleaning_flags, "--resume", "--workers")
    add_command("check", _check, "root", "--as-of", "--trailing")
    add_command("gold", _gold, "root", "--resume")
    add_command("deliver", _deliver, "root", "extracts", "--publish")
    add_command("views", _views, "root", "--as-of", "--workers")
    add_command("report", _report, "root", "name", "--as-of")
    add_command("log", _log, "root")
    add_command("stream", _stream, "root", "stream", "landing", "--every")
    add_command("jobs", _jobs)
    add_command("job", _job, "name", "extracts", "options")
    return parser


def _run(args: Namespace) -> DataFrame:
    """Set up, load bronze and silver, and check quality."""
    report = run_warehouse(_get_warehouse(args), args.source, **_get_load_options(args))
    return report.orderBy("check_no")


def _init(args: Namespace) -> DataFrame:
    """Create the layers and tables."""
    warehouse = _get_warehouse(args)
    warehouse.initialize(args.reset)
    return warehouse.list_columns()


def _bronze(args: Namespace) -> DataFrame:
    """Refresh the bronze tables from CSV files."""
    log = load_bronze(_get_warehouse(args), args.source, **_get_load_options(args))
    return log.orderBy("attempt", "step")


def _import(args: Namespace) -> DataFrame:
    """Refresh the bronze tables from Parquet extracts."""
    warehouse = _get_warehouse(args)
    return import_bronze(
        warehouse, read_raw_tables(warehouse.spark, args.extracts)
    ).orderBy("step")


def _silver(args: Namespace) -> DataFrame:
    """Refresh the silver tables from bronze."""
    log = load_silver(_get_warehouse(args), **_get_load_options(args))
    return log.orderBy("attempt", "step")


def _check(args: Namespace) -> DataFrame:
    """Run the standard data quality checks on the silver tables."""
    warehouse = _get_warehouse(args)
    silver_tables = warehouse.read_all(SILVER.values())
    return write_report(warehouse, silver_tables, args.as_of, args.trailing).orderBy(
        "check_no"
    )


def _gold(args: Namespace) -> DataFrame:
    """Refresh the star schema and its key metrics view."""
    warehouse = _get_warehouse(args)
    log = load_gold(warehouse, **_get_load_options(args))
    publish_reports(warehouse, date.today(), ["key_metrics"])
    return log.orderBy("attempt", "step")


def _deliver(args: Namespace) -> None:
    """Apply new deliveries and deletions to the star schema incrementally."""
    incremental_star = IncrementalStar(_get_warehouse(args))
    for delivery_date in incremental_star.apply(
        *read_deliveries(incremental_star.store.spark, args.extracts)
    ):
        print(f"Applied the delivery of {delivery_date}")
    if args.publish:
        incremental_star.publish()


def _views(args: Namespace) -> None:
    """Publish the business reports as views of the gold layer."""
    print(
        *publish_reports(_get_warehouse(args), args.as_of, workers=args.workers),
        sep="\n",
    )


def _report(args: Namespace) -> DataFrame:
    """Run a business report on the star schema."""
    return _resolve_choice(
        args.name, get_report_builders(_get_warehouse(args), args.as_of)
    )()


def _log(args: Namespace) -> DataFrame:
    """Show the load log."""
    return (
        LoadLog(_get_warehouse(args)).read().orderBy("layer", "run", "attempt", "step")
    )


def _stream(args: Namespace) -> None:
    """Stream files from the landing zone into a store under the warehouse root."""
    warehouse = _get_warehouse(args)
    store = Store(warehouse.spark, warehouse.folder(f"streams/{args.stream}").path)
    start_stream, lookup_tables = {
        "sales-files": (ingest.stream_sales_files, []),
        "customer-dedup": (dedup.stream_customer_dedup, []),
        "sales-dedup": (dedup.stream_sales_dedup, []),
        "daily-sales": (monitors.stream_daily_sales, [DIM_CUSTOMERS]),
        "quality-monitor": (
            monitors.stream_quality_monitor,
            [SILVER[CUSTOMERS], SILVER[PRODUCTS]],
        ),
    }[args.stream]
    query = start_stream(
        store,
        LandingZone(args.landing, args.every),
        *map(warehouse.read, lookup_tables),
    )
    query.awaitTermination()


def _jobs(_: Namespace) -> None:
    """List the jobs that run on a directory of extracts."""
    for name, job in JOBS.items():
        options = "".join(f" [{option}=]" for option in _get_job_option_types(job))
        print(f"{name}{options}\n    {job.__doc__.splitlines()[0]}")


def _job(args: Namespace) -> DataFrame:
    """Run a job on a directory of extracts."""
    job = _resolve_choice(args.name, JOBS)
    options = {}
    for option in args.options:
        name, _, raw_value = option.partition("=")
        parse = _OPTION_PARSERS.get(
            _resolve_choice(name, _get_job_option_types(job)), str
        )
        try:
            options[name] = parse(raw_value)
        except (KeyError, ValueError) as error:
            raise UsageError(f"{raw_value!r} is not a value of {name}") from error
    return job(_get_session(args), args.extracts, **options)


def _get_job_option_types(job: Callable) -> dict[str, Any]:
    """Return a job's parameter types by name, excluding the session and source directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {parameter.name: parameter.annotation for parameter in parameters}


def _resolve_choice(name: str, choices: Mapping[str, Any]) -> Any:
    if name not in choices:
        raise UsageError(f"{name!r} is not one of: {', '.join(choices)}")
    return choices[name]


def _get_load_options(args: Namespace) -> dict[str, Any]:
    option_names = (
        "allowance",
        "loaded_at",
        "strict",
        "keep",
        "basis",
        "resume",
        "workers",
    )
    return {name: value for name, value in vars(args).items() if name in option_names}


def _get_session(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _get_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.root, args.prefix)
