"""Command-line interface for reports, file ingestion, streaming jobs and predefined queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulshare.errors import InputError
from haulshare.jobs import file_load, report_run
from haulshare.jobs.asset_month_table import open_asset_month_table, read_asset_months
from haulshare.jobs.folder_sync import FolderSync
from haulshare.jobs.ledger_repair import repair_ledger
from haulshare.jobs.plate_counts import PlateCounts
from haulshare.jobs.restatement import RegistryRestatement
from haulshare.jobs.resumable_load import ResumableLoad
from haulshare.jobs.scenario_reports import run_scenario_reports
from haulshare.operators.filters import DEFAULT_RULES, FIELDS, Rule, build_predicate
from haulshare.operators.plate_bitmaps import DIMENSIONS
from haulshare.operators.tariff_search import (
    DEFAULT_EDGES,
    DEFAULT_FEES,
    find_pareto_tariffs,
)
from haulshare.operators.tariffs import DEFAULT_TARIFF, reprice
from haulshare.plans.catalog import all_plans
from haulshare.session import build_session, stage
from haulshare.sources.drop_folder import read_files
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import Table
from haulshare.streaming import charges
from haulshare.streaming.drop_folder import WatchedFolderSync
from haulshare.streaming.folder_source import watch_files
from haulshare.streaming.job import StreamJob, watch_folder
from haulshare.streaming.registry_files import RegistryIngest

_STREAM_JOBS = (
    "ledger",
    "asset-months",
    "tier-revenue",
    "daily-postings",
    "alerts",
    "fences",
    "registry",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name}: {inspect.getdoc(plan)}")
        return 0
    try:
        options.run(SparkSession.getActiveSession() or build_session(), options).show(
            options.show, truncate=False
        )
    except InputError as error:
        print(f"haulshare: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write every report table and the CSV export."""
    fleet = Fleet(spark, options.tables or options.input)
    tariff = (
        _get_by_name(fleet.tariffs(), options.tariff)
        if options.tariff
        else options.tier or DEFAULT_TARIFF
    )
    rules = [
        *(fleet.view(options.view) if options.view else DEFAULT_RULES),
        *(
            Rule(_validate_field(field), "in", values)
            for field, *values in options.only
        ),
        *(
            Rule(_validate_field(field), "not in", values)
            for field, *values in options.without
        ),
        *(
            Rule(_validate_field(field), "contains", search_text=pattern)
            for field, pattern in options.matching
        ),
    ]
    report_fn = (
        report_run.run_folder_report if options.raw_files else report_run.run_report
    )
    if options.loaded or options.kept:
        table_report_fn = (
            report_run.run_kept_report if options.kept else report_run.run_ledger_report
        )
        report_fn = partial(table_report_fn, tables_folder=options.tables)
    return report_fn(
        spark, options.input, options.output, tariff, rules, options.as_of_year
    ).orderBy("output_name")


def _scenario_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the summary tables for every proposed tariff under every saved view."""
    manifest = run_scenario_reports(
        spark, options.input, options.output, options.as_of_year
    )
    return manifest.orderBy("scenario", "view_name", "output_name")


def _search_tariffs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the Pareto-optimal tariffs, which reach each revenue level with the least increase in monthly charges."""
    pareto_df = find_pareto_tariffs(
        Fleet(spark, options.input).reported(),
        options.edges,
        options.fees,
        options.tiers,
    )
    return Table(spark, options.output).replace(pareto_df).orderBy("tariff_no")


def _index_plates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the plate bitmaps of the asset-months that another command keeps, under the default tariff and filters."""
    counts = PlateCounts(spark, options.output)
    priced = reprice(read_asset_months(open_asset_month_table(spark, options.input)))
    counts.store(
        priced.filter(build_predicate()), ["brand_model"] if options.by_model else []
    )
    return counts.count()


def _count_plates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the vehicles of any months, funds and tiers exactly, from the output of index-plates."""
    counts = PlateCounts(spark, options.input).count(
        options.months, options.funds, options.tiers, options.by
    )
    return Table(spark, options.output).replace(counts) if options.output else counts


def _build_asset_months(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the asset-month table from a drop folder."""
    return file_load.load_folder(
        spark, options.input, options.output, options.as_of_year
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Append a drop folder's new files to the ledger and registry tables."""
    return ResumableLoad(spark, options.output).run(
        read_files(spark, options.input), options.max_batches
    )


def _load_csv(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load one very large CSV ledger, preserving record order."""
    return file_load.load_consolidated_csv(spark, options.input, options.output)


def _load_workbooks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the ledger and vehicle registry from a few very large workbooks."""
    return file_load.load_consolidated_workbooks(
        spark, options.input, options.output, options.as_of_year
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the registry master and the asset-months current while files arrive in a drop folder."""
    return _run_stream_job(
        WatchedFolderSync(spark, options.output, options.as_of_year),
        watch_files(spark, options.input),
        options,
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Sync the asset-month table with a drop folder whose files have changed."""
    changes = FolderSync(spark, options.output, options.as_of_year).sync_folder(
        options.input
    )
    return changes.groupBy("change_kind").count()


def _repair(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a repaired ledger with an audit log of every change."""
    return repair_ledger(
        Fleet(spark, options.input).table("charge_ledger"), options.output
    )


def _restate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the asset-months; on later runs, restate the plates whose registry entry has changed."""
    fleet = Fleet(spark, options.input)
    restatement = RegistryRestatement(spark, options.output, options.as_of_year)
    master = stage(fleet.registry())
    restatement.start(fleet.ledger(), master)
    restatement.apply(master)
    return restatement.read_with_changes().filter("change_kind = 'updated'")


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update tables incrementally as Parquet files arrive in a folder."""

    def require_option(name: str) -> object:
        if getattr(options, name) is None:
            raise InputError(f"The job {options.job} needs --{name}.")
        return getattr(options, name)

    def get_fleet() -> Fleet:
        return Fleet(spark, require_option("tables"))

    output = options.output
    job = {
        "ledger": lambda: charges.LedgerIngest(spark, output),
        "asset-months": lambda: charges.AssetMonths(
            spark, output, stage(get_fleet().registry()), options.as_of_year
        ),
        "tier-revenue": lambda: charges.TierRevenue(
            spark, output, stage(get_fleet().registry())
        ),
        "daily-postings": lambda: charges.DailyPostings(spark, output),
        "alerts": lambda: charges.OutlierAlerts(
            spark, output, get_fleet().ledger(), require_option("since")
        ),
        "fences": lambda: charges.RollingFences(spark, output),
        "registry": lambda: RegistryIngest(spark, output),
    }[options.job]()
    stream = watch_folder(
        spark,
        options.input,
        "source_files" if options.job == "registry" else "charge_ledger",
    )
    return _run_stream_job(job, stream, options)


def _run_stream_job(
    job: StreamJob, stream: DataFrame, options: argparse.Namespace
) -> DataFrame:
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    job.start(stream, **trigger).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query."""
    result = all_plans()[options.name](spark, options.input)
    return Table(spark, options.output).replace(result) if options.output else result


def _get_by_name[Item](items: Sequence[Item], name: str) -> Item:
    by_name = {item.name: item for item in items}
    if name not in by_name:
        raise InputError(f"{name!r} is none of {sorted(by_name)}.")
    return by_name[name]


def _validate_field(name: str) -> str:
    if name not in FIELDS:
        raise InputError(f"{name!r} is none of the fields {list(FIELDS)}.")
    return name


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "haulshare", description="Cost-sharing analytics for truck fleets."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Callable, takes_year: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        sub.add_argument("--input", required=True, help="where to read")
        sub.add_argument(
            "--output",
            required=handler not in (_query, _count_plates),
            help="the folder to write to",
        )
        sub.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows of the result to print",
        )
        if takes_year:
            sub.add_argument(
                "--as-of-year",
                type=int,
                help="the year at which ages are taken; this year by default",
            )
        return sub

    report = add_command("report", _report, takes_year=True)
    source = report.add_mutually_exclusive_group()
    source.add_argument(
        "--raw-files",
        action="store_true",
        help="the input is a drop folder, not a folder of tables",
    )
    source.add_argument(
        "--loaded",
        action="store_true",
        help="the input is the output of load, load-csv or repair",
    )
    source.add_argument(
        "--kept",
        action="store_true",
        help="the input is a job's output with a table asset_months",
    )
    report.add_argument(
        "--tables",
        help="the folder of tariffs and views, and of what a loaded or kept table lacks",
    )
    tariff = report.add_mutually_exclusive_group()
    tariff.add_argument("--tariff", help="a scenario of the table tariff_tiers")
    tariff.add_argument(
        "--tier",
        nargs=4,
        action="append",
        metavar=("LABEL", "START", "END", "FEE"),
        help="one tier",
    )
    report.add_argument(
        "--view",
        help="a saved view of the table filter_rules, in place of the default filters",
    )
    rule_kwargs = {"action": "append", "default": []}
    report.add_argument(
        "--only",
        nargs="+",
        metavar=("FIELD", "VALUE"),
        help="keep these values",
        **rule_kwargs,
    )
    report.add_argument(
        "--without",
        nargs="+",
        metavar=("FIELD", "VALUE"),
        help="drop these values",
        **rule_kwargs,
    )
    report.add_argument(
        "--matching",
        nargs=2,
        metavar=("FIELD", "PATTERN"),
        help="keep what matches",
        **rule_kwargs,
    )

    add_command("scenario-reports", _scenario_reports, takes_year=True)
    search = add_command("search-tariffs", _search_tariffs)
    search.add_argument(
        "--edges",
        nargs="+",
        type=Decimal,
        default=DEFAULT_EDGES,
        help="where a tier may end",
    )
    search.add_argument(
        "--fees",
        nargs="+",
        type=Decimal,
        default=DEFAULT_FEES,
        help="what a tier may cost",
    )
    search.add_argument(
        "--tiers", type=int, default=3, help="how many tiers a tariff has"
    )
    add_command("index-plates", _index_plates).add_argument(
        "--by-model", action="store_true", help="also per model"
    )
    count = add_command("count-plates", _count_plates)
    for name in ("months", "funds", "tiers"):
        count.add_argument(
            f"--{name}", nargs="+", help=f"the {name} to count; all by default"
        )
    count.add_argument(
        "--by",
        nargs="+",
        default=[],
        choices=[*DIMENSIONS, "brand_model"],
        help="count per group",
    )

    add_command("roll-up", _build_asset_months, takes_year=True)
    add_command("load", _load).add_argument(
        "--max-batches", type=int, help="stop after this many batches"
    )
    add_command("load-csv", _load_csv)
    add_command("load-workbooks", _load_workbooks, takes_year=True)
    add_command("sync", _sync, takes_year=True)
    add_command("repair", _repair)
    add_command("restate", _restate, takes_year=True)

    stream = add_command("stream", _stream, takes_year=True)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--tables",
        help="the folder of tables with the registry, or with the history for alerts",
    )
    stream.add_argument(
        "--since",
        type=_parse_timestamp,
        help="for alerts: the instant at which history ends, in UTC",
    )
    for stream_parser in (stream, add_command("watch", _watch, takes_year=True)):
        stream_parser.add_argument(
            "--every",
            help="keep running, as in '5 minutes'; by default stop once caught up",
        )

    add_command("query", _query).add_argument(
        "name", choices=sorted(all_plans()), metavar="NAME"
    )
    return parser
