"""Build, load and query a star schema on Spark.

A SOURCE is a Latin-1 CSV file (*.csv, or any path prefixed with csv:), a Parquet path or catalog:TABLE.
A DESTINATION is a directory, fixed:FOLDER for tables at fixed paths, or catalog:DATABASE.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

from starloom.deliveries.exports import load_exports
from starloom.deliveries.staging import QUARANTINE, STAGING, stage_with_quarantine
from starloom.errors import ModelError, SourceError, WarehouseError
from starloom.functions.dates import DATE_STYLES
from starloom.functions.fields import NULL_MARKERS
from starloom.maintenance.archive import archive_facts
from starloom.maintenance.dimensions import (
    append_members,
    merge_versions,
    upsert_members,
)
from starloom.maintenance.journal import JOURNAL, post_corrections
from starloom.maintenance.loads import load_feed_inserts
from starloom.maintenance.star import (
    KEY_MAP,
    repair_orphan_keys,
    merge_duplicate_members,
    restore_orphan_keys,
    sample_star,
)
from starloom.plans.model import Calendar, StarModel
from starloom.plans.refresh import LoadReport, load_model
from starloom.registry import QUERIES
from starloom.retail.loads import (
    ExportOptions,
    load_dimension,
    load_fact,
    load_star,
    load_star_from_deliveries,
    open_export,
    star_paths,
)
from starloom.retail.model import EXPORT, SALES, SALES_STAR
from starloom.retail.tables import StoredStar
from starloom.session import open_session
from starloom.sources.csv_files import CsvFiles
from starloom.sources.csv_records import read_records
from starloom.sources.warehouse import open_warehouse
from starloom.streaming.batches import StreamTarget
from starloom.streaming.feed import grow_customers, load_facts, read_feed, track_lines
from starloom.streaming.files import land_folder
from starloom.streaming.shipments import match_shipments
from starloom.streaming.totals import monitor_feed, total_daily_sales

_FEED_JOBS = {
    "lines": track_lines,
    "facts": load_facts,
    "customers": grow_customers,
    "daily-sales": total_daily_sales,
    "feed-health": monitor_feed,
    "shipments": match_shipments,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(args)
    except (ModelError, SourceError, WarehouseError) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the sales star schema, or one of its tables, from an export."""
    spark = open_session()
    source = args.source
    destination = args.destination
    options = _build_export_options(args)
    if args.table is None:
        _print_reports(load_star(spark, source, destination, options=options))
    elif args.table == SALES:
        _print_reports([load_fact(spark, source, destination, options=options)])
    else:
        _print_reports(
            [load_dimension(spark, args.table, source, destination, options=options)]
        )


def _refresh_from_files(args: argparse.Namespace) -> None:
    """Rebuild the sales star schema from the valid CSV files in a directory, and list the rejected files."""
    options = _build_export_options(args)
    _print_reports(
        load_star_from_deliveries(
            open_session(), args.folder, args.destination, options=options
        )
    )


def _stage_files(args: argparse.Namespace) -> None:
    """Stage a directory of CSV files, quarantining invalid records with their rejection reason."""
    spark = open_session()
    files = CsvFiles(read_records(spark, args.folder))
    snapshot = stage_with_quarantine(
        files,
        _build_export_options(args).layout,
        open_warehouse(spark, args.destination),
    )
    for table in (STAGING, QUARANTINE):
        print(json.dumps({"table_name": table, "rows_loaded": snapshot[table].count()}))


def _gather(args: argparse.Namespace) -> None:
    """Load CSV exports, each with its own date format, into one typed table to use as a refresh source."""
    options = _build_export_options(args)
    date_styles = dict(args.style_of)
    if unknown_paths := sorted(set(date_styles) - set(args.exports)):
        raise SourceError(
            f"--style-of names what is not among the exports: {', '.join(unknown_paths)}"
        )
    exports = {
        path: replace(options, date_style=date_styles.get(path, options.date_style))
        for path in args.exports
    }
    _print_reports(
        [
            load_exports(
                open_session(),
                exports,
                args.destination,
                row_id_header=args.row_id_header,
            )
        ]
    )


def _build(args: argparse.Namespace) -> None:
    """Rebuild the star schema defined in a JSON model file."""
    model = StarModel.from_dict(json.loads(Path(args.model).read_text("utf-8")))
    _print_reports(load_model(open_session(), model, args.source, args.destination))


def _merge(args: argparse.Namespace) -> None:
    """Merge an export into a published dimension, preserving existing keys."""
    dimension = SALES_STAR.dimension(args.table)
    if isinstance(dimension, Calendar) and args.mode != "append":
        raise ModelError("Days never change, so a calendar can only be appended to")
    spark = open_session()
    lines_df = open_export(
        spark, args.source, dimension.table, options=_build_export_options(args)
    )
    warehouse = open_warehouse(spark, args.destination)
    if args.mode == "append":
        append_members(warehouse, lines_df, SALES_STAR, dimension)
    elif args.mode == "upsert":
        upsert_members(warehouse, lines_df, SALES_STAR, dimension)
    else:
        merge_versions(warehouse, lines_df, SALES_STAR, dimension, args.load_date)
    print(
        json.dumps(
            {
                "table_name": dimension.table,
                "members": warehouse.read(dimension.table).count(),
            }
        )
    )


def _increment(args: argparse.Namespace) -> None:
    """Append the inserts from a Parquet change feed to the published star schema, loading each line once."""
    spark = open_session()
    feed_df = spark.read.parquet(args.feed)
    rows_appended = load_feed_inserts(
        spark, feed_df, args.destination, options=_build_export_options(args)
    )
    print(json.dumps({"table_name": SALES, "rows_appended": rows_appended}))


def _journal(args: argparse.Namespace) -> None:
    """Post a Parquet change feed as journal entries and reversals against its base Parquet export."""
    spark = open_session()
    lines_df = spark.read.parquet(args.lines)
    feed_df = spark.read.parquet(args.feed)
    rows_appended = post_corrections(
        open_warehouse(spark, args.destination), lines_df, feed_df
    )
    print(json.dumps({"table_name": JOURNAL, "rows_appended": rows_appended}))


def _archive(args: argparse.Namespace) -> None:
    """Move orders before a cutoff date to an archive star schema, and retire dimension members only they reference."""
    spark = open_session()
    live = open_warehouse(spark, args.destination)
    archive = open_warehouse(spark, args.archive)
    rows_archived = archive_facts(
        live,
        archive,
        SALES_STAR,
        unit="orden_ID",
        role="order_date",
        before=args.before,
    )
    print(json.dumps({"table_name": SALES, "rows_archived": rows_archived}))


def _merge_duplicates(args: argparse.Namespace) -> None:
    """Deduplicate the published dimensions by natural key and remap the fact table's foreign keys."""
    warehouse = open_warehouse(open_session(), args.destination)
    merge_duplicate_members(warehouse.snapshot(), SALES_STAR, warehouse)
    print(json.dumps({"members_removed": warehouse.read(KEY_MAP).count()}))


def _adopt_orphans(args: argparse.Namespace) -> None:
    """Map null and orphaned foreign keys in the published star schema to each dimension's unknown member."""
    warehouse = open_warehouse(open_session(), args.destination)
    repair_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)


def _release_orphans(args: argparse.Namespace) -> None:
    """Restore the original foreign keys of facts that were mapped to an unknown member."""
    warehouse = open_warehouse(open_session(), args.destination)
    restore_orphan_keys(warehouse.snapshot(), SALES_STAR, warehouse)


def _sample(args: argparse.Namespace) -> None:
    """Publish a deterministic sample of orders, with the dimension members they reference, for development."""
    spark = open_session()
    warehouse = open_warehouse(spark, args.destination)
    sample_star(
        StoredStar(spark, args.star), SALES_STAR, warehouse, "orden_ID", args.fraction
    )
    print(
        json.dumps({"table_name": SALES, "rows_loaded": warehouse.read(SALES).count()})
    )


def _stream(args: argparse.Namespace) -> None:
    """Stream change events (Parquet) or delivered files (CSV) from an input directory into the destination."""
    spark = open_session()
    target = StreamTarget(
        open_warehouse(spark, args.destination), args.checkpoint, args.interval
    )
    if args.job == "files":
        land_folder(spark, args.inbox, target, EXPORT).awaitTermination()
    else:
        feed_df = _build_export_options(args).apply(read_feed(spark, args.inbox))
        _FEED_JOBS[args.job](feed_df, target).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory or published star schema, and preview or publish the result."""
    spark = open_session()
    result_df = QUERIES[args.name](spark, args.data_dir)
    if args.destination:
        open_warehouse(spark, args.destination).replace({args.name: result_df})
    else:
        result_df.show()


def _show(args: argparse.Namespace) -> None:
    """Show the first rows of a published table."""
    open_warehouse(open_session(), args.destination).read(args.table).show()


def _locate(args: argparse.Namespace) -> None:
    """Print the current Parquet directories of each published table, for use by external tools."""
    print(
        json.dumps(
            open_warehouse(open_session(), args.destination).snapshot().locations()
        )
    )


def _paths(args: argparse.Namespace) -> None:
    """Print the fixed path of each table in a star schema loaded into fixed:FOLDER."""
    print(json.dumps(star_paths(open_session(), args.destination)))


def _superseded(args: argparse.Namespace) -> None:
    """List directories no longer referenced by any published table, for a retention job to expire."""
    for folder in open_warehouse(open_session(), args.destination).superseded_folders():
        print(folder)


def _list(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _describe(args: argparse.Namespace) -> None:
    """Describe the output and purpose of a built-in query."""
    print(inspect.getdoc(QUERIES[args.name]))


def _build_export_options(args: argparse.Namespace) -> ExportOptions:
    null_markers = tuple(
        marker for marker in NULL_MARKERS if marker not in args.not_missing
    )
    return ExportOptions(
        null_markers, args.date_style, args.legacy_postal, args.lenient_numbers
    )


def _print_reports(reports: Iterable[LoadReport]) -> None:
    for report in reports:
        print(json.dumps(asdict(report)))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("starloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh = add_command("refresh", _refresh, "source", "destination")
    refresh.add_argument(
        "--table", choices=SALES_STAR.tables, help="load this table alone"
    )
    from_files = add_command(
        "refresh-from-files", _refresh_from_files, "folder", "destination"
    )
    stage_files = add_command("stage-files", _stage_files, "folder", "destination")
    gather = add_command("gather", _gather)
    gather.add_argument("exports", nargs="+")
    gather.add_argument("destination")
    gather.add_argument(
        "--style-of",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPORT", "DATE_STYLE"),
    )
    gather.add_argument(
        "--row-id-header",
        help="the column that orders the lines; by default they are numbered",
    )
    add_command("build", _build, "model", "source", "destination")

    merge = add_command("merge", _merge, "source", "destination")
    merge.add_argument(
        "--table",
        choices=[dimension.table for dimension in SALES_STAR.dimensions],
        required=True,
    )
    merge.add_argument(
        "--mode",
        choices=["append", "upsert", "version"],
        default="append",
        help="whether a changed description is ignored, overwritten or opened as a new version",
    )
    merge.add_argument(
        "--load-date",
        type=date.fromisoformat,
        default=date.today(),
        help="the day new versions start",
    )
    increment = add_command("increment", _increment, "feed", "destination")
    add_command("journal", _journal, "lines", "feed", "destination")
    archive = add_command("archive", _archive, "destination", "archive")
    archive.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first day that stays live",
    )
    add_command("merge-duplicates", _merge_duplicates, "destination")
    add_command("adopt-orphans", _adopt_orphans, "destination")
    add_command("release-orphans", _release_orphans, "destination")
    add_command("sample", _sample, "star", "destination").add_argument(
        "--fraction", type=float, default=0.1
    )

    stream = add_command("stream", _stream, "inbox", "destination", "checkpoint")
    stream.add_argument("--job", choices=[*_FEED_JOBS, "files"], required=True)
    stream.add_argument(
        "--interval",
        help='keep running, with a batch as often as this, e.g. "1 minute"',
    )

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--destination", help="publish the result there, as a table of the query's name"
    )
    add_command("list", _list)
    add_command("describe", _describe).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    add_command("show", _show, "destination", "table")
    add_command("locate", _locate, "destination")
    add_command("paths", _paths, "destination")
    add_command("superseded", _superseded, "destination")

    parser.set_defaults(
        date_style=None, not_missing=[], lenient_numbers=False, legacy_postal=False
    )
    style_help = f"one of {', '.join(DATE_STYLES)}, or a Spark datetime pattern; detected per CSV file by default"
    for command in (refresh, from_files, stage_files, gather, merge):
        command.add_argument("--date-style", help=style_help)
        command.add_argument(
            "--not-missing",
            nargs="+",
            default=[],
            metavar="MARKER",
            help="markers to keep as text",
        )
        command.add_argument(
            "--lenient-numbers",
            action="store_true",
            help="take padded numbers, and 2.0 as a quantity",
        )
    for load_command in (refresh, from_files, merge, increment, stream):
        load_command.add_argument(
            "--legacy-postal",
            action="store_true",
            help="pass postal codes through numbers",
        )
    return parser
