"""Markdown jobs and reports for perishable inventory."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from sellby import jobs, maintenance, models, plans, reports, streaming
from sellby.clock import RunClock
from sellby.jobs import clearance, daily, expiry, uploads
from sellby.jobs.run import Run
from sellby.maintenance.freshness import FRESH
from sellby.maintenance.orders import merge_delivery
from sellby.maintenance.promotions import merge_offers, read_stored_promotions
from sellby.maintenance.sales import apply_sales_load
from sellby.policy import DEFAULT_POLICY, Policy
from sellby.session import build_session
from sellby.sources import database
from sellby.sources.csv_files import read_csv
from sellby.sources.schemas import (
    LOOKUP_SCHEMAS,
    SOURCE_SCHEMAS,
    SchemaMismatchError,
    check_schema,
)
from sellby.sources.sinks import write_table
from sellby.sources.stock_export import get_ingest_outcomes, ingest_stock_export
from sellby.sources.tables import Tables
from sellby.sources.warehouse_map import read_warehouse_map
from sellby.streaming.feeds import AVAILABLE_NOW, StreamOptions

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, plans, reports, models, maintenance, streaming)
    for name in package.__all__
}
_COMMON_PARAMETERS = {"spark", "data", "data_dir", "as_of", "out_dir", "policy", "pace"}


def _build_clock(args: argparse.Namespace) -> RunClock:
    return RunClock(args.as_of.instant, args.business_date)


def _parse_instant(text: str) -> RunClock:
    try:
        return RunClock.parse(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not an instant like 2022-07-30T15:00Z"
        ) from error


def _parse_local_datetime(text: str) -> str:
    try:
        return str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a time like '2022-07-30 00:01:00'"
        ) from error


def _load_policy(path: str) -> Policy:
    try:
        return DEFAULT_POLICY.overridden(json.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a setting like top=5"
        ) from error


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return the defaults of query parameters that have no dedicated CLI option."""
    parameters = inspect.signature(query).parameters
    return {
        name: parameter.default
        for name, parameter in parameters.items()
        if name not in _COMMON_PARAMETERS
    }


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.databases:
        tables = database.database_tables(
            spark, json.loads(Path(args.databases).read_text())
        )
    elif args.catalog:
        tables = Tables.from_catalog(spark, args.catalog)
    else:
        tables = Tables.from_folder(spark, args.data)
    lookup_paths = {"exemptions": args.exemptions, "price_floors": args.price_floors}
    lookups = {
        name: read_csv(spark, path, LOOKUP_SCHEMAS[name])
        for name, path in lookup_paths.items()
        if path
    }
    if args.warehouse_map:
        lookups["warehouse_map"] = read_warehouse_map(
            spark, args.warehouse_map, args.map_records
        )
    return tables.replacing(**lookups)


def _build_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    tables = _load_tables(spark, args)
    if args.merged_offers:
        tables = tables.replacing(
            promotion=read_stored_promotions(spark, args.merged_offers)
        )
    return Run(tables, args.out, _build_clock(args), args.policy)


def _read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    return check_schema(spark.read.parquet(path), SOURCE_SCHEMAS["order_line"], path)


def _cmd_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the sources before a run, and fail if a table is stale or a rule's failure rate is too high."""
    tables = _load_tables(spark, args)
    validation_df = write_table(
        maintenance.source_validation(spark, tables, args.out),
        args.out,
        "source_checks/rules",
    )
    freshness_df = write_table(
        maintenance.source_freshness(spark, tables, _build_clock(args)),
        args.out,
        "source_checks/loads",
    )
    validation_df.show(truncate=False)
    freshness_df.show(truncate=False)
    failed_rules_df = validation_df.filter(
        validation_df.rows_failed > validation_df.rows_checked * args.max_fault_share
    ).select("table_name", "rule")
    stale_tables_df = freshness_df.filter(freshness_df.verdict != FRESH).select(
        "table_name", "verdict"
    )
    # Safe to collect: at most one row per rule and one per table.
    failures = sorted(
        f"{table}: {reason}"
        for table, reason in failed_rules_df.union(stale_tables_df).collect()
    )
    if failures:
        raise SystemExit(f"the sources are not fit for a run ({', '.join(failures)})")


def _cmd_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run expiry control, clearance and the regional uploads, or resume an incomplete run."""
    run = _build_run(spark, args)
    daily.run_day(run, args.hold_uploads, args.afresh, args.keep_finished)
    if not args.hold_uploads:
        daily.summarize_outputs(run).orderBy("output", "region").show(1_000)


def _cmd_expiry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the expiry report, its price upload and its review table."""
    if args.offer_window and args.offer_window[0] >= args.offer_window[1]:
        raise SystemExit("the offer window must end after it starts")
    if args.collapse_booking_days:
        args.policy = args.policy.overridden(
            {"expiry": {"collapse_booking_days": True}}
        )
    expiry.run_expiry_control(_build_run(spark, args), args.offer_window).groupBy(
        "alert"
    ).count().show()


def _cmd_clearance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the clearance result and its review table."""
    result_df = clearance.run_clearance(_build_run(spark, args), args.keep_workings)
    result_df.groupBy("discount").count().orderBy("discount").show()


def _cmd_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the regional uploads from the clearance result saved in the output directory."""
    run = Run(
        Tables.from_folder(spark, args.out), args.out, _build_clock(args), args.policy
    )
    prices_df, _ = uploads.run_uploads(run, clearance.read_result(spark, args.out))
    prices_df.groupBy("region").count().orderBy("region").show()


def _cmd_merge_offers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the regional price uploads in the output directory into the promotion table stored there."""
    merged = merge_offers(
        uploads.read_regional_prices(spark, args.out),
        _load_tables(spark, args),
        args.out,
    )
    merged.read().groupBy("action").count().show()


def _cmd_snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Snapshot the source data that a run reads into an input directory for that run."""
    jobs.run_input_snapshot(
        spark, _load_tables(spark, args), args.out, _build_clock(args), args.policy
    ).show()


def _cmd_extract_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the order lines that a run needs, and show their control totals."""
    orders_df = database.extract_orders(
        _load_tables(spark, args), args.out, _build_clock(args)
    )
    database.control_totals(orders_df).orderBy("order_day", "org").show()


def _cmd_ingest_stock(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the warehouse system's CSV export of batches, quarantining malformed records."""
    ingested = ingest_stock_export(
        spark, args.path, args.out, line_breaks=not args.no_line_breaks
    )
    get_ingest_outcomes(ingested).groupBy("outcome").count().show()


def _cmd_merge_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet delivery of order lines into the clean order history."""
    merge_delivery(_read_order_lines(spark, args.path), args.out, args.number)


def _cmd_load_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently load a Parquet delivery of order lines into the daily sales table."""
    apply_sales_load(_read_order_lines(spark, args.path), args.out, args.number)


def _cmd_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, report, model or stream by name, and show the result or save it as Parquet."""
    query = QUERIES[args.name]
    parameters = inspect.signature(query).parameters
    if "as_of" in parameters and not args.as_of:
        raise SystemExit(f"{args.name} needs --as-of")
    if "policy" not in parameters and args.policy != DEFAULT_POLICY:
        raise SystemExit(f"{args.name} takes no --policy")
    if "data_dir" in parameters and (
        not args.data or args.warehouse_map or args.exemptions or args.price_floors
    ):
        raise SystemExit(
            f"{args.name} follows arriving files, so its only input is --data"
        )
    if unknown_settings := sorted(
        dict(args.settings).keys() - _get_query_defaults(query).keys()
    ):
        raise SystemExit(f"{args.name} has no setting {', '.join(unknown_settings)}")
    options = {
        **dict(args.settings),
        "data": _load_tables(spark, args),
        "data_dir": args.data,
        "as_of": args.as_of and _build_clock(args),
        "out_dir": args.out,
        "policy": args.policy,
        "pace": StreamOptions(args.files_per_batch, args.interval),
    }
    result_df = query(
        spark, **{name: value for name, value in options.items() if name in parameters}
    )
    (
        write_table(result_df, args.out, f"results/{args.name}")
        if args.out
        else result_df
    ).show()


def _add_run_options(
    parser: argparse.ArgumentParser, needs_instant: bool = True
) -> None:
    add_argument = parser.add_argument
    add_argument(
        "--as-of",
        type=_parse_instant,
        required=needs_instant,
        help="run instant, like 2022-07-30T15:00Z",
    )
    add_argument(
        "--business-date",
        type=date.fromisoformat,
        help="date of the offers, if not the instant's UTC date",
    )
    add_argument(
        "--policy",
        type=_load_policy,
        default=DEFAULT_POLICY,
        help="JSON file of rules to change",
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder that holds each table as <name>.parquet"
    )
    source_group.add_argument(
        "--catalog", help="catalog database that holds the tables"
    )
    source_group.add_argument(
        "--databases", help="JSON file with the JDBC source of each table"
    )
    add_argument = parser.add_argument
    add_argument(
        "--warehouse-map",
        help="CSV mapping file to use instead of the mapping in warehouse_dim",
    )
    add_argument(
        "--map-records", type=int, help="use only this many records of the mapping file"
    )
    add_argument(
        "--exemptions",
        help="CSV of sku,exempt_from to use instead of the products' own",
    )
    add_argument(
        "--price-floors",
        help="CSV of sku,floor_price to use instead of the products' own",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sellby", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    describe_parser = subparsers.add_parser(
        "describe", help="Say what a query returns, and which settings it has."
    )
    describe_parser.add_argument("name", choices=QUERIES, metavar="name")

    def add_command(
        name: str, handler: Callable, needs_out: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--out", required=needs_out, help="output folder")
        subparser.set_defaults(action=handler)
        return subparser

    def add_job_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        _add_input_options(subparser)
        _add_run_options(subparser)
        subparser.set_defaults(merged_offers=None)
        return subparser

    check_parser = add_job_command("check", _cmd_check)
    check_parser.add_argument(
        "--max-fault-share",
        type=float,
        default=0.1,
        help="share of a table that may break a rule",
    )
    daily_parser = add_job_command("daily", _cmd_daily)
    daily_parser.add_argument(
        "--hold-uploads", action="store_true", help="stop before the regional uploads"
    )
    daily_parser.add_argument(
        "--afresh",
        action="store_true",
        help="redo finished outputs too, and any edits made to them",
    )
    daily_parser.add_argument(
        "--keep-finished",
        action="store_true",
        help="finish the day although its inputs have changed",
    )
    expiry_parser = add_job_command("expiry", _cmd_expiry)
    expiry_parser.add_argument(
        "--collapse-booking-days",
        action="store_true",
        help="sum bookings over their days",
    )
    expiry_parser.add_argument(
        "--offer-window",
        type=_parse_local_datetime,
        nargs=2,
        metavar=("START", "END"),
        help="in local time",
    )
    clearance_parser = add_job_command("clearance", _cmd_clearance)
    clearance_parser.add_argument(
        "--keep-workings",
        action="store_true",
        help="also save the figures behind each markdown",
    )
    for markdown_parser in (daily_parser, clearance_parser):
        markdown_parser.add_argument(
            "--merged-offers",
            help="take previous discounts from the table in this folder",
        )
    _add_run_options(add_command("uploads", _cmd_uploads))
    _add_input_options(add_command("merge-offers", _cmd_merge_offers))
    add_job_command("snapshot", _cmd_snapshot)
    add_job_command("extract-orders", _cmd_extract_orders)
    ingest_parser = add_command("ingest-stock", _cmd_ingest_stock)
    ingest_parser.add_argument("path")
    ingest_parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field spans lines, so files can be split",
    )
    for delivery_parser in (
        add_command("merge-orders", _cmd_merge_orders),
        add_command("load-sales", _cmd_load_sales),
    ):
        delivery_parser.add_argument("path")
        delivery_parser.add_argument(
            "--number", type=int, required=True, help="the delivery's number, from 0"
        )
    query_parser = add_command("query", _cmd_query, needs_out=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    _add_input_options(query_parser)
    query_parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    query_parser.add_argument(
        "--interval", help="keep a stream running, with this pause between batches"
    )
    query_parser.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )
    _add_run_options(query_parser, needs_instant=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if args.command == "describe":
        print(inspect.getdoc(QUERIES[args.name]))
        for name, default in _get_query_defaults(QUERIES[args.name]).items():
            print(f"  --set {name}={json.dumps(default, separators=(',', ':'))}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sellby").setLevel(logging.INFO)
    try:
        args.action(build_session(), args)
    except SchemaMismatchError as error:
        raise SystemExit(f"schema mismatch in {error}") from error
    except (
        FileExistsError,
        FileNotFoundError,
        clearance.InvalidResultError,
        daily.InputsChangedError,
    ) as error:
        raise SystemExit(str(error)) from error
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        raise SystemExit(str(error)) from error
