"""Command-line interface for running jobs, importing raw files and querying tables with SQL."""

import inspect
import json
import logging
from argparse import SUPPRESS, ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirefunnel.plans.catalog import jobs
from hirefunnel.schemas import TABLE_SCHEMAS
from hirefunnel.session import build_session
from hirefunnel.sources.folders import import_files
from hirefunnel.storage.tables import Tables
from hirefunnel.streaming.runner import TriggerConfig

# Maps each job parameter to the type converter and help text of its CLI option.
_OPTIONS = {
    "data_dir": (str, "folder with the input tables, or a store"),
    "output_dir": (str, "where to write; without it, nothing outlasts the run"),
    "as_of": (
        datetime.fromisoformat,
        "report time, UTC unless it has an offset (default: now)",
    ),
    "cutoff": (datetime.fromisoformat, "upload time that ends the first load"),
    "earlier_edition": (
        date.fromisoformat,
        "as a drill, first publish the openings found before this day",
    ),
    "first_day": (date.fromisoformat, "first day to report"),
    "train_before": (date.fromisoformat, "first day that is held out from training"),
    "status": (str, "status that counts as waiting"),
    "files_per_batch": (int, "most input files in one micro-batch"),
    "every_seconds": (int, "keep running and look for new files this often"),
    "workbooks": (str, "XLSX file, or a folder of them"),
    "trackers": (str, "Markdown tracker, or a folder of them"),
    "checklists": (str, "Markdown checklist, or a folder of them"),
    "profile": (str, "YAML profile"),
    "statement": (str, "Spark SQL query"),
}
_PACE_OPTIONS = [field.name for field in fields(TriggerConfig)]

# Printed results are sorted by whichever of these columns are present: rank and date columns ascending,
# then wait times, rates and counts descending.
_ASCENDING_COLUMNS = (
    "rank_no",
    "queue_no",
    "chart",
    "bar_no",
    "week_start",
    "month",
    "week",
    "cohort_month",
    "day_no",
)
_DESCENDING_COLUMNS = (
    "days_waiting",
    "age_days",
    "rejection_rate_pct",
    "app_count",
    "job_count",
    "row_count",
)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL query with each table registered as a view of the same name."""
    tables = Tables(spark, data_dir)
    tables.create_views(*[name for name in TABLE_SCHEMAS if name in tables])
    return spark.sql(statement)


def locate(spark: SparkSession, data_dir: str) -> Tables:
    """Print the current table paths and the superseded directories of a data directory."""
    return Tables(spark, data_dir)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hirefunnel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in {
        "import_files": import_files,
        "sql": sql,
        "locate": locate,
        **jobs(),
    }.items():
        description = inspect.getdoc(function)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser


def _add_options(subparser: ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    for name, (converter, help_text) in _OPTIONS.items():
        if name in parameters or (name in _PACE_OPTIONS and "pace" in parameters):
            required = (
                name in parameters
                and parameters[name].default is inspect.Parameter.empty
            )
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=converter,
                help=help_text,
                required=required,
                default=SUPPRESS,
            )
    if "as_of" in parameters:
        subparser.set_defaults(as_of=datetime.now(UTC).replace(microsecond=0))
    if "withhold_private" in parameters:
        help_text = f"leave out values that fail the audit (default: {parameters['withhold_private'].default})"
        subparser.add_argument(
            "--withhold-private",
            action=BooleanOptionalAction,
            default=SUPPRESS,
            help=help_text,
        )
    if "earlier_edition" in parameters:
        subparser.set_defaults(earlier_edition=None)
    subparser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    subparser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of printing",
    )
    subparser.set_defaults(function=function)


def _sort_for_display(df: DataFrame) -> DataFrame:
    ascending = [name for name in _ASCENDING_COLUMNS if name in df.columns]
    descending = [df[name].desc() for name in _DESCENDING_COLUMNS if name in df.columns]
    return df.orderBy(*ascending, *descending, *df.columns[:3])


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    function, num_rows, save_path = (
        arguments.pop(name) for name in ("function", "show", "save")
    )
    if trigger_options := {
        name: arguments.pop(name) for name in _PACE_OPTIONS if name in arguments
    }:
        arguments["pace"] = TriggerConfig(**trigger_options)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hirefunnel").setLevel(logging.INFO)

    result = function(SparkSession.getActiveSession() or build_session(), **arguments)
    if isinstance(result, Tables):
        print(
            json.dumps(
                {"current": result.written(), "superseded": result.superseded()},
                indent=2,
            )
        )
    elif save_path:
        result.write.parquet(save_path)
    else:
        _sort_for_display(result).show(num_rows, truncate=60)
