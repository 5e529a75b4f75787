"""The command line: run a job or a stream on a warehouse, or print a report from it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from rental_lake.clock import utc_today
from rental_lake.geo.key_ranges import Box
from rental_lake.lake import Lake
from rental_lake.plans import details, intake, kpis
from rental_lake.plans.calendar_history import load_calendar_days
from rental_lake.plans.compaction import compact
from rental_lake.plans.stages import StageResult
from rental_lake.plans.sync import STAGES, sync
from rental_lake.plans.targets import RefreshBudget
from rental_lake.reports import REPORTS
from rental_lake.serving.listings import ListingSearch, search_listings
from rental_lake.serving.search_index import refresh_search_index
from rental_lake.serving.views import VIEWS, publish_views
from rental_lake.session import build_session
from rental_lake.sources.config import ALL_MARKETS, read_configuration
from rental_lake.sources.dataset import Dataset
from rental_lake.sources.warehouse import DEFAULT_ROOM_BUCKETS, Warehouse
from rental_lake.streaming import calendars, search
from rental_lake.streaming.files import read_stream

log = logging.getLogger(__name__)

_LOADERS = {
    "quarantine": intake.quarantine_fetches,
    "skipped": intake.report_all_skipped,
    "reviews": intake.load_reviews,
    "property-feeds": intake.load_property_feeds,
}

# Stream name -> (source table, function that incrementally updates the warehouse).
_STREAMS = {
    "flips": ("calendar_scrapes", calendars.maintain_flips),
    "night-history": ("calendar_scrapes", calendars.maintain_night_history),
    "forward-demand": ("calendar_scrapes", calendars.maintain_forward_demand),
    "discover": ("raw_fetches", search.maintain_listings),
    "price-periods": ("search_snapshots", search.maintain_price_periods),
}

_REPORT_OPTIONS = {
    "market_id": str,
    "room_id": int,
    "host_id": str,
    "table": str,
    "limit": int,
    "offset": int,
    "after": str,
}

_SEARCH_BOUNDS = ("price_min", "price_max", "min_bedrooms", "min_beds", "min_bathrooms")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 0 on success, 1 if anything failed, 2 for bad usage."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "report":
        try:
            inspect.signature(REPORTS[args.name]).bind(
                None, **_get_report_options(args)
            )
        except TypeError as error:
            parser.error(f"report {args.name}: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rental_lake").setLevel(logging.INFO)
    try:
        results = list(args.run(_open_warehouse(args), args) or ())
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    for result in results:
        status = (
            f"failed: {result.error}" if result.error else f"{result.rows_written} rows"
        )
        print(f"{result.stage} {result.market_id}: {status}")
    return int(any(result.error for result in results))


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = build_session(args.master)
    config_tables = {}
    for path in args.config:
        config_tables |= read_configuration(spark, path)
    inputs = Dataset(spark, args.input, config_tables)
    return Warehouse(spark, args.warehouse, inputs, args.room_buckets)


def _run_sync(warehouse: Warehouse, args: argparse.Namespace) -> Iterable[StageResult]:
    limits = {"details": args.details_limit, "calendars": args.calendar_limit}
    overrides = {task: limit for task, limit in limits.items() if limit is not None}
    budget = RefreshBudget(**overrides) if overrides else None
    return sync(
        warehouse, args.as_of, args.stage, args.markets, args.max_listings, budget
    )


def _run_history(
    warehouse: Warehouse, args: argparse.Namespace
) -> Iterable[StageResult]:
    first_day = args.day or args.first_day
    last_day = args.day or args.last_day
    return [load_calendar_days(warehouse, args.as_of, first_day, last_day)]


def _run_backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    with warehouse.atomic():
        kpis.write_kpi_backfill(warehouse, args.first_day, args.last_day)
        kpis.write_segment_facts(warehouse, args.first_day, args.last_day)
        kpis.write_seasonality_history(warehouse, args.first_day, args.last_day)
        for table in kpis.HISTORY_BUILDERS:
            kpis.write_history(warehouse, table, args.first_day, args.last_day)


def _sizes(warehouse: Warehouse, args: argparse.Namespace) -> Iterable[StageResult]:
    return [details.fill_sizes(warehouse, args.as_of)]


def _run_load(warehouse: Warehouse, args: argparse.Namespace) -> Iterable[StageResult]:
    return [_LOADERS[args.what](warehouse)]


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    table, start_query = _STREAMS[args.name]
    stream_df = read_stream(warehouse.spark, table, args.folder, args.files_per_batch)
    start_query(stream_df, warehouse, args.every).awaitTermination()


def _get_report_options(args: argparse.Namespace) -> dict[str, Any]:
    return {
        name: vars(args)[name]
        for name in _REPORT_OPTIONS
        if vars(args)[name] is not None
    }


def _run_report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    _write_or_show(
        REPORTS[args.name](Lake(warehouse, args.as_of), **_get_report_options(args)),
        args,
    )


def _run_search(warehouse: Warehouse, args: argparse.Namespace) -> None:
    bounds = {name: vars(args)[name] for name in _SEARCH_BOUNDS}
    box = Box(*args.box) if args.box else None
    amenities = tuple(args.amenity)
    criteria = ListingSearch(
        box, args.property_type, amenities=amenities, url=args.url, **bounds
    )
    _write_or_show(search_listings(Lake(warehouse, args.as_of), criteria), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).save(args.output)
    else:
        df.show(args.show, truncate=100)


def _run_views(warehouse: Warehouse, args: argparse.Namespace) -> None:
    views = publish_views(warehouse, args.as_of)
    _write_or_show(views.sql(args.sql) if args.sql else views.control_totals(), args)


def _run_index(warehouse: Warehouse, args: argparse.Namespace) -> None:
    refresh_search_index(warehouse, args.slices)


def _run_compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    for stats in compact(warehouse, args.tables or None):
        before = f"{stats.files_before} files of {stats.bytes_before} bytes"
        print(
            f"{stats.table}: {before}, now {stats.files_after} of {stats.bytes_after}"
        )


def _run_superseded(warehouse: Warehouse, _args: argparse.Namespace) -> None:
    for folder in warehouse.superseded_folders():
        print(folder)


def _parse_market_list(text: str) -> list[str] | None:
    markets = text.replace(",", " ").split()
    return None if markets in ([], [ALL_MARKETS]) else markets


def _format_report_summaries() -> str:
    docs = {name: inspect.getdoc(report) or name for name, report in REPORTS.items()}
    return "\n".join(f"{name:18}{doc.splitlines()[0]}" for name, doc in docs.items())


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    parser = argparse.ArgumentParser(prog="rental_lake", description=__doc__)
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--warehouse", required=True, help="folder of output tables")
    parser.add_argument(
        "--config", action="append", default=[], help="file of markets or events"
    )
    parser.add_argument(
        "--as-of", type=parse_date, default=utc_today(), help="reporting day; today"
    )
    parser.add_argument("--room-buckets", type=int, default=DEFAULT_ROOM_BUCKETS)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, summary: str, **kwargs: Any
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, **kwargs
        )
        subparser.set_defaults(run=handler)
        return subparser

    sync_cmd = add_command(
        "sync", _run_sync, "seed, discover, enrich and compute metrics"
    )
    sync_cmd.add_argument("--stage", choices=STAGES, default="all")
    sync_cmd.add_argument(
        "--markets", type=_parse_market_list, help="comma-separated ids; all"
    )
    sync_cmd.add_argument(
        "--max-listings", type=int, default=0, help="results per crawl; 0 for all"
    )
    sync_cmd.add_argument(
        "--details-limit", type=int, help="listing pages to refresh per market"
    )
    sync_cmd.add_argument(
        "--calendar-limit", type=int, help="calendars to refresh per market"
    )

    history_cmd = add_command(
        "history", _run_history, "load days of the calendar feed; resumes by default"
    )
    history_cmd.add_argument("--day", type=parse_date)
    history_cmd.add_argument("--first-day", type=parse_date)
    history_cmd.add_argument("--last-day", type=parse_date)

    backfill_cmd = add_command(
        "backfill", _run_backfill, "rebuild market and segment KPIs of past days"
    )
    backfill_cmd.add_argument("--first-day", type=parse_date, required=True)
    backfill_cmd.add_argument("--last-day", type=parse_date, required=True)

    load_cmd = add_command("load", _run_load, "run a load that the sync leaves out")
    load_cmd.add_argument("what", choices=_LOADERS)

    stream_cmd = add_command(
        "stream", _run_stream, "keep tables current from arriving files"
    )
    stream_cmd.add_argument("name", choices=_STREAMS)
    stream_cmd.add_argument(
        "--folder", required=True, help="where the Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and stop"
    )
    stream_cmd.add_argument("--files-per-batch", type=int)

    report_cmd = add_command(
        "report",
        _run_report,
        "print a report, or write it whole to a new folder",
        epilog=_format_report_summaries(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_cmd.add_argument("name", choices=REPORTS, metavar="name")
    for option, option_type in _REPORT_OPTIONS.items():
        report_cmd.add_argument(f"--{option.replace('_', '-')}", type=option_type)

    search_cmd = add_command(
        "search", _run_search, "find listings by place, type, price, size and amenities"
    )
    search_cmd.add_argument(
        "--box", type=float, nargs=4, metavar=("SOUTH", "WEST", "NORTH", "EAST")
    )
    search_cmd.add_argument(
        "--url", default="", help="apply the filters of this search URL"
    )
    search_cmd.add_argument("--property-type", default="")
    search_cmd.add_argument("--amenity", action="append", default=[])
    for bound in _SEARCH_BOUNDS:
        search_cmd.add_argument(f"--{bound.replace('_', '-')}", type=float, default=0)

    views_cmd = add_command(
        "views", _run_views, "query the front end's views", epilog=", ".join(VIEWS)
    )
    views_cmd.add_argument(
        "--sql", help="a query; without it, list every view's control totals"
    )

    for cmd in (report_cmd, search_cmd, views_cmd):
        cmd.add_argument("--show", type=int, default=100, help="rows to print")
        cmd.add_argument("--output")
        cmd.add_argument("--format", choices=("parquet", "json"), default="parquet")

    add_command(
        "sizes",
        _sizes,
        "carry bedrooms, beds and bathrooms from pages into the listings",
    )
    index_cmd = add_command("index", _run_index, "bring the search index up to date")
    index_cmd.add_argument(
        "--slices", type=int, help="parts of the map; one per room bucket"
    )
    compact_cmd = add_command(
        "compact", _run_compact, "merge small files and drop superseded rows"
    )
    compact_cmd.add_argument("tables", nargs="*", help="all, unless some are named")
    add_command(
        "superseded", _run_superseded, "list the folders that no table uses any more"
    )
    return parser
