"""Refresh a loan warehouse, keep its tables current, or run a single query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import quality
from loanloom.operators.budget import BUDGET_YEARS, GROWTH_FACTOR
from loanloom.operators.cleaning import parse_loans
from loanloom.operators.reports import vintage_open_share, vintage_pivot
from loanloom.operators.sampling import YEARLY_CAP
from loanloom.plans import deliveries, modelling, servicing
from loanloom.plans.dashboard import refresh_dashboard
from loanloom.plans.refresh import RefreshPipeline, RefreshConfig
from loanloom.plans.star_loads import load_delivery
from loanloom.plans.warehouse import Warehouse
from loanloom.queries.catalogue import queries
from loanloom.rules import CALENDAR_RANGE
from loanloom.session import session_builder
from loanloom.sources.buckets import estimate_bucket_count
from loanloom.sources.csv_tables import read_csv
from loanloom.sources.deliveries import read_delivery
from loanloom.sources.folders import Folder
from loanloom.sources.schemas import (
    CSV_RECORD_SCHEMA,
    LOAN_UPDATE_SCHEMA,
    RAW_LOAN_SCHEMA,
    to_ddl,
)
from loanloom.sources.scratch import staging_scope
from loanloom.sources.versioned import VersionedTable
from loanloom.streaming import loans as loan_streams
from loanloom.streaming import servicing as feed_streams
from loanloom.streaming.backfill import read_parquet_stream

MAX_DISPLAY_ROWS = 50

# Maps each streaming job name to its builder function and input schema.
STREAMING_JOBS = {
    "csv_ingest": (loan_streams.csv_ingest, CSV_RECORD_SCHEMA),
    "review_queue": (loan_streams.review_queue, RAW_LOAN_SCHEMA),
    "vintage_monitor": (loan_streams.vintage_monitor, RAW_LOAN_SCHEMA),
    "budget_tracking": (loan_streams.budget_tracking, RAW_LOAN_SCHEMA),
    "latest_status": (feed_streams.latest_status, LOAN_UPDATE_SCHEMA),
    "default_alerts": (feed_streams.default_alerts, LOAN_UPDATE_SCHEMA),
    "weekly_status_counts": (feed_streams.weekly_status_counts, LOAN_UPDATE_SCHEMA),
}


def _get_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(Folder(spark, options.warehouse))


def _get_raw_loans_folder(spark: SparkSession, options: argparse.Namespace) -> Folder:
    if options.loans is None:
        raise SystemExit("this run needs the raw loan book; name it with --loans")
    return Folder(spark, options.loans)


def _run_inspect(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    return [
        deliveries.inspect_delivery(
            Folder(spark, options.source), _get_warehouse(spark, options)
        )
    ]


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    start_year, end_year = options.calendar
    config = RefreshConfig(
        strict=options.strict,
        days=(date(start_year, 1, 1), date(end_year, 12, 31)),
        sample_cap=options.sample_cap,
        growth=options.growth,
        database=options.database,
    )
    pipeline = RefreshPipeline(spark, options.source, options.warehouse, config)
    pipeline.run(resume=options.resume)
    vintages_df = pipeline.report("vintage_report")
    return [
        pipeline.report("profit_by_grade").orderBy("grade"),
        pipeline.report("risk_segment_summary").orderBy("risk_segment"),
        vintage_pivot(vintages_df).orderBy("issue_year"),
        vintage_open_share(vintages_df).orderBy("issue_year"),
    ]


def _run_checks(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    warehouse = _get_warehouse(spark, options)
    extract_df = warehouse.extract.read()
    return [
        quality.status_distribution(extract_df),
        quality.preview(extract_df),
        modelling.check_clean_table(warehouse),
        modelling.check_star(warehouse),
        modelling.reconcile_default_rates(warehouse),
    ]


def _run_dashboard(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    slicers = {"issue_year": options.years, "grade": options.grades}
    filters = {name: values for name, values in slicers.items() if values}
    return [
        refresh_dashboard(
            _get_warehouse(spark, options), filters, budget_years=options.budget_years
        )
    ]


def _run_load(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    warehouse = _get_warehouse(spark, options)
    delivery = read_delivery(Folder(spark, options.source))
    load_delivery(delivery.records, warehouse, delivery.layout, growth=options.growth)
    return [read_csv(warehouse.checks / "control_totals")]


def _initialize_if_empty(
    table: VersionedTable, write_fn: Callable, options: argparse.Namespace
) -> None:
    if table.version() < 0:
        raw_folder = _get_raw_loans_folder(table.folder.spark, options)
        write_fn(
            raw_folder.read(to_ddl(RAW_LOAN_SCHEMA)),
            table,
            estimate_bucket_count(raw_folder),
        )


def _count_quarantined_by_reason(table: VersionedTable, batch_name: str) -> DataFrame:
    return table.set_aside(batch_name).read().groupBy("reason").count()


def _run_merge_delivery(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    book_table = deliveries.book_table(_get_warehouse(spark, options).merged / "book")
    _initialize_if_empty(book_table, deliveries.store_book, options)
    delivery = read_delivery(Folder(spark, options.source))
    deliveries.merge_delivery(
        delivery.records, book_table, options.name, delivery.layout
    )
    return [_count_quarantined_by_reason(book_table, options.name)]


def _run_merge_updates(
    spark: SparkSession, options: argparse.Namespace
) -> list[DataFrame]:
    merged_folder = _get_warehouse(spark, options).merged
    loans_table = servicing.loans_table(merged_folder / "serviced_loans")
    vintage_table = servicing.vintage_table(merged_folder / "vintages")
    _initialize_if_empty(loans_table, servicing.store_loans, options)
    servicing.refresh_vintages(loans_table, vintage_table)
    servicing.merge_batch(
        Folder(spark, options.source).read(to_ddl(LOAN_UPDATE_SCHEMA)),
        loans_table,
        options.name,
    )
    servicing.refresh_vintages(loans_table, vintage_table)
    increased_defaults_df = (
        vintage_table.read()
        .filter("defaults_change > 0")
        .orderBy("defaults_change", ascending=False)
    )
    return [
        _count_quarantined_by_reason(loans_table, options.name),
        increased_defaults_df,
    ]


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    build_job, schema = STREAMING_JOBS[options.job]
    if build_job is feed_streams.default_alerts:
        build_job = partial(
            build_job,
            loans=parse_loans(
                _get_raw_loans_folder(spark, options).read(to_ddl(RAW_LOAN_SCHEMA))
            ),
        )
    stream_df = read_parquet_stream(Folder(spark, options.source), to_ddl(schema))
    job = build_job(stream_df, _get_warehouse(spark, options).streams / options.job)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
    return [job.read()]


def _run_query(spark: SparkSession, options: argparse.Namespace) -> list[DataFrame]:
    result_df = queries()[options.name](spark, options.data_dir)
    if options.output is None:
        return [result_df]
    result_df.write.parquet(options.output)
    return []


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, description: str, source_help: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        if source_help:
            subparser.add_argument("source", help=source_help)
        subparser.add_argument("warehouse", help="the folder that holds all output")
        subparser.set_defaults(run=handler)
        return subparser

    delivery_help = "a CSV file or folder, or a .parquet table of CSV records"
    add_command(
        "inspect",
        _run_inspect,
        "profile a delivery and quarantine its bad records",
        delivery_help,
    )
    refresh_parser = add_command(
        "refresh",
        _run_refresh,
        "take a delivery to the published reports",
        delivery_help,
    )
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep a stopped run's stages"
    )
    refresh_parser.add_argument(
        "--strict", action="store_true", help="refuse unreadable terms and months"
    )
    refresh_parser.add_argument(
        "--database", help="an existing database for the catalog tables"
    )
    refresh_parser.add_argument(
        "--calendar",
        type=int,
        nargs=2,
        default=[day.year for day in CALENDAR_RANGE],
        metavar=("FIRST", "LAST"),
        help="the years of the reporting calendar",
    )
    refresh_parser.add_argument(
        "--sample-cap", type=int, default=YEARLY_CAP, help="loans sampled per year"
    )
    load_parser = add_command(
        "load",
        _run_load,
        "add a delivery to the published star without a rebuild",
        delivery_help,
    )
    for command_parser in (refresh_parser, load_parser):
        command_parser.add_argument(
            "--growth", type=float, default=GROWTH_FACTOR, help="budget over last year"
        )
    add_command(
        "check", _run_checks, "check the extract, the clean table and the star schema"
    )
    dashboard_parser = add_command(
        "dashboard", _run_dashboard, "store the datasets behind the dashboard"
    )
    dashboard_parser.add_argument(
        "--years", type=int, nargs="+", help="the issue years to select"
    )
    dashboard_parser.add_argument("--grades", nargs="+", help="the grades to select")
    dashboard_parser.add_argument(
        "--budget-years",
        type=int,
        nargs="+",
        default=BUDGET_YEARS,
        help="years set against budget",
    )

    for merge_parser in (
        add_command(
            "merge-delivery",
            _run_merge_delivery,
            "upsert a delivery into the stored book",
            delivery_help,
        ),
        add_command(
            "merge-updates",
            _run_merge_updates,
            "apply servicing messages",
            "their Parquet files",
        ),
    ):
        merge_parser.add_argument(
            "--name", required=True, help="the batch's name, for rows set aside"
        )
        merge_parser.add_argument(
            "--loans", help="the raw loan book, which the first merge starts from"
        )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "run a stream job",
        "the folder in which Parquet files land",
    )
    stream_parser.add_argument("--job", required=True, choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument("--loans", help="the raw loan book, for default_alerts")

    query_parser = subparsers.add_parser(
        "query", help="run one query over the input tables"
    )
    query_parser.add_argument("name", choices=sorted(queries()), metavar="name")
    query_parser.add_argument("data_dir", help="the folder that holds the input tables")
    query_parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser


@staging_scope()
def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command using the Spark session configured by the environment or ``spark-submit``."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        results = options.run(session_builder().getOrCreate(), options)
    except modelling.LoanParseError as exc:
        exc.failures.show(MAX_DISPLAY_ROWS, truncate=False)
        raise SystemExit(str(exc)) from exc
    for result_df in results:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
