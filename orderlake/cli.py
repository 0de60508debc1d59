"""The command line: `python -m orderlake <job> --source <folder> [options]`.

Every public function of the job modules that starts with the parameters `spark` and `source` is a command.
Its further parameters are that command's options, and its docstring is the help text.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from orderlake.changes import capture, mart, restatement, timeline, upserts
from orderlake.history import metrics, monitoring, recording, replay
from orderlake.history.store import RunRefused
from orderlake.jobs import (
    accounting,
    analyst,
    current,
    deliveries,
    erasure,
    evolving,
    handover,
    ingest,
    layers,
    outreach,
    publish,
    stored_facts,
)
from orderlake.learning import drift_alerts, outlook, recommendations, segments
from orderlake.marts import (
    backlog,
    call_lists,
    firms,
    loyalty,
    orders,
    products,
    rollups,
)
from orderlake.profiling import (
    approximate,
    composite_keys,
    dependencies,
    discovery,
    exact,
    inclusion,
    json_paths,
)
from orderlake.quality import (
    audit,
    distribution,
    inputs,
    near_repeats,
    quarantine,
    reconcile,
)
from orderlake.quality.gate import CheckFailed, enforce, get_top_failures
from orderlake.session import build_session
from orderlake.sources.catalog import DEFAULT_TABLE_NAMES, Source
from orderlake.sources.scratch import stage
from orderlake.sources.warehouse import MAX_FOLDERS, Warehouse
from orderlake.streaming import order_feed, refresh, shipments, silences

_JOB_MODULES = [
    *(outreach, analyst, ingest, evolving, deliveries, layers, stored_facts, erasure),
    *(publish, accounting, current, handover),
    *(audit, inputs, quarantine, reconcile, distribution, near_repeats),
    *(metrics, recording, monitoring, replay),
    *(upserts, mart, restatement, timeline, capture),
    *(refresh, order_feed, shipments, silences),
    *(orders, rollups, call_lists, loyalty, products, firms, backlog),
    *(
        exact,
        discovery,
        approximate,
        inclusion,
        composite_keys,
        dependencies,
        json_paths,
    ),
    *(segments, outlook, recommendations, drift_alerts),
]

# How many failed rows are fetched to explain why a run was stopped.
_MAX_FAILURES = 1000

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """All jobs of the library by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_option_parser(annotation: Any) -> Callable[[str], Any]:
    """How to read an option's value from text. An optional one also takes the word "none"."""
    kind, *others = get_args(annotation) or (annotation,)

    def value(text: str) -> Any:
        if NoneType in others and text == "none":
            return None
        return kind.fromisoformat(text) if kind in (date, datetime) else kind(text)

    value.__name__ = kind.__name__
    return value


def _table_name(text: str) -> tuple[str, str]:
    role, _, name = text.partition("=")
    if role not in DEFAULT_TABLE_NAMES or not name:
        raise argparse.ArgumentTypeError(
            f"expected INPUT=NAME with an input from {', '.join(DEFAULT_TABLE_NAMES)}"
        )
    return role, name


def _add_job_command(commands: argparse._SubParsersAction, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    command = commands.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    command.set_defaults(run=_run_job, job=job)
    command.add_argument(
        "--source",
        required=True,
        help="the folder, or the catalog database, of the raw tables",
    )
    command.add_argument(
        "--format",
        default="parquet",
        help='their file format, or "catalog" (default: parquet)',
    )
    command.add_argument(
        "--table",
        action="append",
        default=[],
        type=_table_name,
        metavar="INPUT=NAME",
        help="another name for an input",
    )
    command.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many rows to print (default: 10)",
    )
    command.add_argument(
        "--output",
        metavar="FOLDER",
        help="also write the whole result to a new Parquet folder",
    )
    command.add_argument(
        "--enforce",
        action="store_true",
        help="fail on a failed check, or on any listed offender",
    )
    for option in _get_job_options(job):
        is_required = option.default is option.empty
        command.add_argument(
            "--" + option.name.replace("_", "-"),
            type=_get_option_parser(option.annotation),
            required=is_required,
            default=None if is_required else option.default,
            help=None if is_required else "(default: %(default)s)",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake",
        description="Build, check and monitor order analytics on Spark.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, job in discover_jobs().items():
        _add_job_command(commands, name, job)
    maintain = commands.add_parser("maintain", help="Compact appended tables.")
    maintain.set_defaults(run=_maintain)
    maintain.add_argument("--warehouse-root", required=True)
    maintain.add_argument(
        "--max-folders",
        type=int,
        default=MAX_FOLDERS,
        help="compact tables with more (default: %(default)s)",
    )
    return parser


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source = Source(arguments.source, dict(arguments.table), arguments.format)
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_job_options(arguments.job)
    }
    result = arguments.job(spark, source, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
        result = spark.read.schema(result.schema).parquet(arguments.output)
    elif arguments.enforce:
        result = stage(result)
    result.show(arguments.show, truncate=40)
    if arguments.enforce:
        # A result without verdicts, such as that of check_order_totals, lists only offenders.
        report = (
            result
            if "passed" in result.columns
            else result.selectExpr("*", "false AS passed")
        )
        enforce(get_top_failures(report, _MAX_FAILURES))


def _maintain(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, arguments.warehouse_root)
    for table in warehouse.compact(arguments.max_folders, whole=True):
        print(f"compacted {table}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a check or the run history stopped it."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    try:
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
    except (CheckFailed, RunRefused) as stop:
        print(f"{type(stop).__name__}: {stop}", file=sys.stderr)
        return 1
    return 0
