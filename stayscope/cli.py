"""The command line: load CSV exports, read a view, run a ready-made query, or follow the feed."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.operators.csv_import import CAMEL_CASE_HEADERS, SNAKE_CASE_HEADERS
from stayscope.plans.load import load_exports
from stayscope.plans.refresh import LoadRejectedError
from stayscope.plans.views import read_executive_briefing
from stayscope.queries.index import QUERIES
from stayscope.session import build_session
from stayscope.sources.warehouse import (
    AUDIT_FINDINGS,
    DIM_EMPLOYEE,
    DIM_JOB,
    LOAD_REPORT,
    REJECTED_LINES,
    Warehouse,
)
from stayscope.streaming.alerts import HighRiskAlerts
from stayscope.streaming.feed import read_change_feed
from stayscope.streaming.ingest import FactAppend, StagingIngest
from stayscope.streaming.kpis import DepartmentAttrition, WeeklyExits

ROWS_SHOWN = 30

STREAMS = {
    "staging": StagingIngest,
    "facts": FactAppend,
    "department-attrition": DepartmentAttrition,
    "weekly-exits": WeeklyExits,
    "alerts": HighRiskAlerts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.run is _run_stream
        and options.job == "facts"
        and options.warehouse is None
    ):
        parser.error("the facts stream needs --warehouse for its dimensions")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stayscope").setLevel(logging.INFO)
    try:
        options.run(options)
    except LoadRejectedError as exc:
        print(f"load refused: {exc}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stayscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="import CSV exports and rebuild the warehouse"
    )
    load.add_argument("--exports", required=True, help="folder of CSV files")
    load.add_argument("--warehouse", required=True, help="where the tables are stored")
    load.add_argument(
        "--prefix", default="", help="prefix of the schemas stg, dw and rpt"
    )
    load.add_argument(
        "--camel-case", action="store_true", help="headers read like MonthlyIncome"
    )
    load.add_argument(
        "--restage", action="store_true", help="replace the rows staged earlier"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail rather than set rows aside"
    )
    load.set_defaults(run=_run_load)

    view = subparsers.add_parser(
        "view", help="read a view of a stored warehouse, without a load"
    )
    view.add_argument(
        "name", nargs="?", help="leave it out to list the published views"
    )
    view.add_argument("--warehouse", required=True, help="where the tables are stored")
    view.add_argument(
        "--prefix", default="", help="prefix of the schemas stg, dw and rpt"
    )
    view.add_argument("--output", help="new folder for the whole result, as Parquet")
    view.set_defaults(run=_run_view)

    listing = subparsers.add_parser("list", help="name the ready-made queries")
    listing.set_defaults(run=_list_queries)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query.add_argument("--tables", required=True, help="folder of input tables")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    query.set_defaults(run=_run_query)

    stream = subparsers.add_parser(
        "stream", help="keep tables current from the change feed"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--feed", required=True, help="folder in which change files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="folder for the tables and the progress"
    )
    stream.add_argument(
        "--every", help="interval such as '5 minutes'; default: catch up once"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream.add_argument("--warehouse", help="warehouse whose dimensions key the facts")
    stream.add_argument(
        "--prefix", default="", help="prefix of that warehouse's schemas"
    )
    stream.set_defaults(run=_run_stream)
    return parser


def _run_load(options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(build_session(), options.warehouse, options.prefix)
    load_exports(
        warehouse,
        options.exports,
        header_names=CAMEL_CASE_HEADERS if options.camel_case else SNAKE_CASE_HEADERS,
        restage=options.restage,
        strict=options.strict,
    )
    rejection_counts = warehouse.read(REJECTED_LINES).groupBy("reason").count()
    _show("rejected_lines", rejection_counts.orderBy("count", ascending=False))
    findings = warehouse.read(AUDIT_FINDINGS)
    _show(
        "audit_findings",
        findings.orderBy(findings.audit == "duplicate_keys", "audit", "item"),
    )
    _show("load_report", warehouse.read(LOAD_REPORT).orderBy("audit", "item"))
    for title, report in read_executive_briefing(warehouse).items():
        _show(title, report)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_view(options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(build_session(), options.warehouse, options.prefix)
    view_names = warehouse.published_views()
    if options.name is None:
        print(*view_names, sep="\n")
    elif options.name in view_names:
        _write_or_show(warehouse.read_view(options.name), options)
    else:
        sys.exit(f"{options.warehouse} has no view {options.name}")


def _run_query(options: argparse.Namespace) -> None:
    _write_or_show(QUERIES[options.name](build_session(), options.tables), options)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(options.name, df)


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    dimensions = []
    if options.job == "facts":
        warehouse = Warehouse.open(spark, options.warehouse, options.prefix)
        dimensions = [warehouse.read(DIM_JOB), warehouse.read(DIM_EMPLOYEE)]
    job = STREAMS[options.job](spark, options.output, *dimensions)
    changes = read_change_feed(spark, options.feed, options.files_per_batch)
    job.start(changes, options.every).awaitTermination()
    _show(options.job, job.result())


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(ROWS_SHOWN, truncate=False)
