"""Command-line entry point for running jobs directly or from a scheduler via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.batch.etl import run_etl
from tillworks.plans.batch.ingest import UnreadableRecordsError, import_by_header
from tillworks.plans.dashboard.refresh import (
    refresh_dashboard,
    refresh_saved_selections,
)
from tillworks.plans.dashboard.selections import FILTERS, Selection
from tillworks.plans.incremental.consolidation import consolidate
from tillworks.plans.incremental.nightly import NightlyRefresh
from tillworks.plans.models.catalog import build_models, model_totals, query_models
from tillworks.registry import all_queries
from tillworks.session import get_or_create_session
from tillworks.sources.export_files import MissingColumnError, read_records
from tillworks.sources.order_csv import CLEANING_DIALECT, VERBATIM_DIALECT, CsvDialect
from tillworks.sources.published import NotPublishedError, publish
from tillworks.sources.tables import order_lines, read_table
from tillworks.streaming.ingest import ExportIngest, stream_export_files

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _run_etl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = {
        "strict": options.strict,
        "dialect": _resolve_dialect(CLEANING_DIALECT, options),
        "fact_format": options.fact_format,
    }
    return run_etl(spark, options.input, options.output, **settings).control_totals()


def _run_import(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return import_by_header(
        spark, options.input, options.output, strict=options.strict
    ).lines


def _run_consolidate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    history_df = order_lines(spark, options.data)
    feed_df = read_table(spark, options.data, "order_line_feed")
    return consolidate(
        history_df, feed_df, read_records(spark, options.input), options.output
    ).report


def _run_models(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    build_models(
        spark,
        options.input,
        options.output,
        dialect=_resolve_dialect(VERBATIM_DIALECT, options),
    )
    return spark.sql(options.sql) if options.sql else model_totals(spark)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return query_models(spark, options.store, options.sql)


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    state_codes_df = (
        read_table(spark, options.data, "state_codes") if options.data else None
    )
    filters = {name: values for name in FILTERS if (values := getattr(options, name))}
    if options.data and not filters:
        saved_df = read_table(spark, options.data, "filter_selections")
        return refresh_saved_selections(
            options.published, saved_df, state_codes_df, options.output
        ).control_totals()
    dashboard = refresh_dashboard(
        spark, options.published, [Selection(**filters)], state_codes_df, options.output
    )
    return dashboard.control_totals()


def _run_nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = NightlyRefresh(spark, options.output)
    job.start_from(order_lines(spark, options.data))
    job.load(read_table(spark, options.data, "order_line_feed"), options.cutoff)
    return job.report()


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ExportIngest(spark, options.output).catch_up(
        stream_export_files(spark, options.input)
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.name]
    if options.folder and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} stores no tables of its own, so it takes no --folder"
        )
    result_df = (
        query(spark, options.data, folder=options.folder)
        if options.folder
        else query(spark, options.data)
    )
    return (
        publish(result_df, options.output, options.name, "parquet")
        if options.output
        else result_df
    )


def _resolve_dialect(
    base_dialect: CsvDialect, options: argparse.Namespace
) -> CsvDialect:
    return replace(
        base_dialect, by_header=options.by_header, multi_line=options.multi_line
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillworks", description="Retail order-line analytics on Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the outcome to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    input_help = "a CSV export, a folder or pattern of them, or an archive table ending in .parquet"

    def add_command(name: str, job: Job, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        return subparser

    etl = add_command(
        "etl", _run_etl, "publish the fact, four reports and the executive summary"
    )
    etl.add_argument("--input", required=True, help=input_help)
    etl.add_argument("--output", required=True, help="the folder to publish in")
    etl.add_argument("--strict", action="store_true", help="stop on unreadable records")
    etl.add_argument(
        "--fact-format",
        choices=["csv", "parquet"],
        default="csv",
        help="the format of the fact",
    )

    models = add_command(
        "models", _run_models, "load the raw table and expose the SQL models"
    )
    models.add_argument("--input", required=True, help=input_help)
    models.add_argument(
        "--output",
        required=True,
        help="the folder for the raw table and its quarantine",
    )
    models.add_argument("--sql", help="a query to run on the models")

    for load_cmd in (etl, models):
        load_cmd.add_argument(
            "--by-header",
            action="store_true",
            help="match columns by name instead of position",
        )
        load_cmd.add_argument(
            "--multi-line",
            action="store_true",
            help="let quoted fields hold line breaks",
        )

    sql = add_command(
        "sql", _run_sql, "query the models of an earlier load, without its CSV files"
    )
    sql.add_argument("sql", help="a query on raw_orders and the models")
    sql.add_argument(
        "--store", required=True, help="the folder that the models job loaded"
    )

    import_cmd = add_command(
        "import",
        _run_import,
        "import CSV files with columns in any order and multi-line fields",
    )
    import_cmd.add_argument("--input", required=True, help=input_help)
    import_cmd.add_argument(
        "--output", required=True, help="the folder for the records and the quarantine"
    )
    import_cmd.add_argument(
        "--strict", action="store_true", help="stop on unreadable records"
    )

    consolidate_cmd = add_command(
        "consolidate",
        _run_consolidate,
        "build one table from the history, the feed and the exports",
    )
    consolidate_cmd.add_argument(
        "--data", required=True, help="the folder with order_lines and order_line_feed"
    )
    consolidate_cmd.add_argument("--input", required=True, help=input_help)
    consolidate_cmd.add_argument(
        "--output",
        required=True,
        help="the folder for the table, report and quarantine",
    )

    dashboard = add_command(
        "dashboard", _run_dashboard, "store the table behind every dashboard panel"
    )
    dashboard.add_argument(
        "--published", required=True, help="the folder that the etl job published in"
    )
    dashboard.add_argument(
        "--data",
        help="a folder with filter_selections and state_codes; else all lines, US codes",
    )
    dashboard.add_argument(
        "--output",
        help="the folder for the tables; by default inside the published folder",
    )
    filter_group = dashboard.add_argument_group(
        "filters", "one selection to use in place of the saved ones"
    )
    for name in FILTERS:
        filter_group.add_argument(
            "--" + name.replace("_", "-"),
            nargs="+",
            type=int if name == "years" else str,
        )

    nightly = add_command("nightly", _run_nightly, "apply one load of the change feed")
    nightly.add_argument(
        "--data", required=True, help="the folder with order_lines and order_line_feed"
    )
    nightly.add_argument(
        "--output", required=True, help="the folder of the stored lines and report"
    )
    nightly.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="load what arrived before (UTC)",
    )

    ingest = add_command(
        "ingest",
        _run_ingest,
        "append the CSV exports that have arrived since the last run",
    )
    ingest.add_argument(
        "--input", required=True, help="the folder in which exports arrive"
    )
    ingest.add_argument(
        "--output",
        required=True,
        help="the folder of the lines, the quarantine and the checkpoint",
    )

    query = add_command("query", _run_query, "run any named query")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--folder",
        help="where a job keeps its own tables; streams and merges resume from there",
    )
    query.add_argument(
        "--output", help="a folder in which to store the result under the query's name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    try:
        options.job(get_or_create_session(), options).show(options.show, truncate=40)
    except (MissingColumnError, NotPublishedError, UnreadableRecordsError) as error:
        raise SystemExit(str(error)) from error
