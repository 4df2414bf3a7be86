"""Load a retail price warehouse, report on it, and update its tables from streams."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pricetide import jobs
from pricetide.catalog import discover_queries
from pricetide.errors import PricetideError
from pricetide.plans.reports import WAREHOUSE_REPORTS
from pricetide.plans.views import register_sql_views
from pricetide.schema import DIMENSIONS
from pricetide.session import build_session
from pricetide.sources.observations import SOURCE_FORMATS
from pricetide.sources.store import TableStore

logger = logging.getLogger(__name__)


def show(spark: SparkSession, store: str, table: str) -> DataFrame:
    """Show or export a published table."""
    return TableStore(spark, store).read(table)


def sql(spark: SparkSession, store: str, statement: str) -> DataFrame:
    """Run Spark SQL over the published tables and the lifecycle view."""
    register_sql_views(spark, store)
    return spark.sql(statement)


def superseded(spark: SparkSession, store: str) -> None:
    """List the folders in a store that its current tables no longer reference."""
    for folder in TableStore(spark, store).superseded_folders():
        print(folder)


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query over a data folder."""
    return discover_queries()[name](spark, data)


COMMANDS = (
    jobs.load,
    jobs.adopt,
    jobs.check,
    jobs.repair,
    jobs.merge_case_variants,
    jobs.refresh,
    jobs.refresh_per_delivery,
    jobs.load_new_data,
    jobs.append_deliveries,
    jobs.define_lifecycle_view,
    jobs.analyst_report,
    jobs.warehouse_reports,
    jobs.findings_report,
    jobs.ingest_arrivals,
    jobs.track,
    show,
    sql,
    superseded,
    query,
)

# Each command parameter maps to the CLI option of the same name.
OPTIONS = {
    "source": {"help": "path of the observations, or the name of a catalog table"},
    "source_format": {"choices": SOURCE_FORMATS},
    "line_breaks_in_values": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV values can span lines; if not, many tasks can share one file",
    },
    "date_layouts": {
        "nargs": "+",
        "help": "accepted layouts of dates, such as yyyy/MM/dd",
    },
    "blank_event": {
        "help": "the label for a blank sale event, in both dimension and fact"
    },
    "ignore_case": {
        "action": "store_true",
        "help": "match labels regardless of case from now on",
    },
    "arrivals": {
        "help": "Parquet files of new observations, with a delivered_at column"
    },
    "store": {"help": "folder of the published tables"},
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "audit time of new rows; now by default",
    },
    "only": {"nargs": "+", "choices": [table.name for table in DIMENSIONS]},
    "answers": {"help": "folder in which to publish the reports"},
    "report": {"nargs": "+", "choices": list(WAREHOUSE_REPORTS)},
    "view": {"help": "name of the view"},
    "stream": {"choices": list(jobs.STREAMS)},
    "every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "table": {"help": "name of a published table"},
    "statement": {"help": "a query that uses the tables by their names"},
    "name": {"choices": list(discover_queries()), "metavar": "QUERY"},
    "data": {"help": "folder that holds each table as <name>.parquet"},
}


def _configure_command_parser(
    parser: argparse.ArgumentParser, command: Callable
) -> None:
    signature = inspect.signature(command)
    for name, parameter in list(signature.parameters.items())[1:]:
        required = parameter.default is parameter.empty
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="write the result to this new folder, as Parquet"
        )
        parser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print otherwise"
        )
    parser.set_defaults(command=command)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pricetide", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting, which overrides the library's own",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _configure_command_parser(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    options = {name: value for name, value in vars(args).items() if name in OPTIONS}
    try:
        result = args.command(build_session(args.master, dict(args.conf)), **options)
    except PricetideError as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=40)
    return 0
