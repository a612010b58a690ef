"""Command-line interface for scheduled daily jobs and ad hoc analyst queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwatch.catalog import AREAS, discover_queries
from tillwatch.functions.times import utc_now
from tillwatch.plans.backfill import Backfill
from tillwatch.plans.daily import DailyJob, RunRefused
from tillwatch.rules.report import RUSSIAN_LABELS, with_labels
from tillwatch.rules.settings import RuleConfig
from tillwatch.runtime import build_session
from tillwatch.schemas import BANK_TABLES
from tillwatch.sources.database import BankDatabase
from tillwatch.sources.extracts import UTF_8, read_extract
from tillwatch.sources.inbox import FolderInbox
from tillwatch.sources.staged import StagedTables
from tillwatch.sources.tables import CsvExtractTable
from tillwatch.warehouse.dimensions import DuplicateKeyError, extract_bank
from tillwatch.warehouse.erasure import erase_clients
from tillwatch.warehouse.layout import Warehouse
from tillwatch.warehouse.retention import apply_retention, find_stale_directories

log = logging.getLogger("tillwatch")


def _json_settings_type(settings_cls: type) -> Callable[[str], object]:
    """Return an argparse type that instantiates ``settings_cls`` from a JSON file."""

    def load_settings(path: str) -> object:
        try:
            return settings_cls(**json.loads(Path(path).read_text()))
        except (OSError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return load_settings


def _load_bank_tables(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, DataFrame]:
    if args.database:
        return args.database.read_bank(spark)
    if args.staged:
        return StagedTables(spark, args.staged).bank

    def load_extract(name: str) -> DataFrame:
        table = CsvExtractTable(spark, f"{args.extracts}/{name}", BANK_TABLES[name])
        charset = args.clients_charset if name == "bank_clients" else UTF_8
        return (
            table.read()
            if table.exists()
            else read_extract(spark, f"{table.path}.csv", table.schema, charset)
        )

    return {name: load_extract(name) for name in BANK_TABLES}


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    inbox = FolderInbox(spark, args.inbox, args.archive)
    warehouse = Warehouse(spark, args.warehouse)
    job = DailyJob(
        inbox, _load_bank_tables(spark, args), warehouse, args.run_time, args.rules
    )
    if not args.catch_up:
        job.run_next()
    elif reason := job.catch_up().reason:
        raise RunRefused(reason)


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    job = Backfill(
        StagedTables(spark, args.staged),
        Warehouse(spark, args.warehouse),
        args.run_time,
        args.rules,
    )
    log.info("Loaded %d batches.", len(job.run()))


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    extract_bank(spark, args.database.read_bank(spark), args.extracts)
    for name, schema in BANK_TABLES.items():
        print(
            *CsvExtractTable(spark, f"{args.extracts}/{name}", schema).current_folders()
        )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.ledger.exists():
        # Fail here, because an empty report could be mistaken for "no fraud".
        raise RunRefused(f"No batch has been loaded into {args.warehouse}.")
    report = warehouse.finished_report()
    _write_or_show(
        with_labels(report, RUSSIAN_LABELS) if args.russian else report, args
    )


def _list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for stale_dir in find_stale_directories(
        Warehouse(spark, args.warehouse), args.streams, scratch=True
    ):
        print(*stale_dir, sep="\t")


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    for stale_dir in apply_retention(
        Warehouse(spark, args.warehouse), args.keep_batches
    ):
        print(*stale_dir, sep="\t")


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in erase_clients(
        Warehouse(spark, args.warehouse),
        spark.read.text(args.clients).toDF("client_id"),
    ):
        print(folder)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    options = {"run_time": args.run_time, "cutoff": args.cutoff}
    kwargs = {
        name: value
        for name, value in options.items()
        if value and name in inspect.signature(query).parameters
    }
    _write_or_show(query(spark, args.tables, **kwargs), args)


def _list_queries() -> None:
    for area in AREAS:
        print(f"{area}:")
        for name, query in discover_queries(area).items():
            summary = " ".join(inspect.getdoc(query).split("\n\n")[0].split())
            print(f"  {name}: {summary}")


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="default: now, UTC",
    )
    load_args = argparse.ArgumentParser(
        add_help=False, parents=[warehouse_args, run_time_args]
    )
    load_args.add_argument(
        "--rules",
        type=_json_settings_type(RuleConfig),
        default=RuleConfig(),
        help="a JSON file of rule settings",
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )
    database_kwargs = {
        "type": _json_settings_type(BankDatabase),
        "help": "a JSON file with the JDBC url, properties and table_names",
    }

    parser = argparse.ArgumentParser(
        prog="tillwatch", description="A card warehouse and fraud report."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    daily = add_command(
        "daily",
        _run_daily,
        "load the oldest pending batch and extend the report",
        load_args,
    )
    daily.add_argument(
        "--inbox", required=True, help="the folder tree of the offices' files"
    )
    daily.add_argument(
        "--catch-up", action="store_true", help="go on until a batch cannot be loaded"
    )
    daily.add_argument(
        "--archive",
        action="store_true",
        help="move consumed files to archive/<name>.backup",
    )
    bank_source = daily.add_mutually_exclusive_group(required=True)
    bank_source.add_argument("--database", **database_kwargs)
    bank_source.add_argument(
        "--extracts",
        help="a folder made by 'extract', or holding bank_clients.csv and so on",
    )
    bank_source.add_argument(
        "--staged", help="a folder holding bank_clients.parquet and so on"
    )
    daily.add_argument(
        "--clients-charset", default=UTF_8, help="the encoding of bank_clients.csv"
    )

    backfill = add_command(
        "backfill",
        _run_backfill,
        "load all complete staged batches not yet finished",
        load_args,
    )
    backfill.add_argument("--staged", required=True, help="the folder of staged tables")

    extract = add_command(
        "extract",
        _run_extract,
        "copy the bank's tables into CSV extracts, and name their folders",
    )
    extract.add_argument("--database", required=True, **database_kwargs)
    extract.add_argument("--extracts", required=True, help="the folder of the extracts")

    report = add_command(
        "report", _run_report, "read the cumulative report", warehouse_args, output_args
    )
    report.add_argument(
        "--russian", action="store_true", help="name the rules in Russian"
    )

    query = add_command(
        "query", _run_query, "run a ready-made query", run_time_args, output_args
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="a warehouse, or a folder of staged tables"
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="the first day that a model must not train on",
    )

    superseded = add_command(
        "superseded",
        _list_superseded,
        "list old copies, stream state and scratch data",
        warehouse_args,
    )
    superseded.add_argument(
        "--streams", nargs="*", default=[], help="the roots of streaming jobs"
    )

    expire = add_command(
        "expire",
        _run_expire,
        "withdraw old feeds, and list the folders to remove",
        warehouse_args,
    )
    expire.add_argument(
        "--keep-batches",
        type=int,
        required=True,
        help="how many batches keep their feeds",
    )

    erase = add_command(
        "erase",
        _run_erase,
        "erase clients' personal data, and list the old copies to remove",
        warehouse_args,
    )
    erase.add_argument(
        "--clients", required=True, help="a text file with one client id per line"
    )

    add_command("list", None, "describe the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the run was refused, so a scheduler sees the failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    if args.run is None:
        _list_queries()
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (RunRefused, DuplicateKeyError) as error:
        log.error("Refused: %s", error)
        return 1
    return 0
