"""Restartable jobs that build the full report, and a standalone CSV export."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from haulshare.errors import InputError
from haulshare.jobs.asset_month_table import open_asset_month_table, read_asset_months
from haulshare.jobs.outputs import ASSET_MONTHS, EXPORT, OutputStore, digest
from haulshare.operators import (
    asset_months,
    billing,
    composition,
    filters,
    outliers,
    registry,
    revenue,
)
from haulshare.operators.calendar import month_calendar
from haulshare.operators.frames import local_table
from haulshare.operators.tariffs import (
    DEFAULT_TARIFF,
    Tariff,
    RawTier,
    parse_tariff,
    reprice,
)
from haulshare.operators.view_index import ViewIndex, build_rule_table
from haulshare.schemas import SCHEMAS
from haulshare.session import run_concurrently
from haulshare.sources import drop_folder, inputs
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import CsvTable, Table

_SIDE_INPUTS = ("registry_sheets", "registry_rows", "cost_inputs")
_INPUTS = ("charge_ledger", *_SIDE_INPUTS)
_MANIFEST_SCHEMA = (
    "output_name string, row_count bigint, control_total double, location string"
)


def export_repricing(
    fleet: Fleet, output_folder: str, tariff: Tariff = DEFAULT_TARIFF
) -> DataFrame:
    """Replace the CSV export by the priced asset-months that pass the default filters, and return it as read back."""
    return CsvTable(fleet.spark, f"{output_folder}/{EXPORT}").replace(
        fleet.reported(tariff)
    )


def run_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tariff: Tariff | Sequence[RawTier] = DEFAULT_TARIFF,
    rules: Sequence[filters.Rule] | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Write every report table and the CSV export to ``output_folder``, then publish and return the manifest.

    A restarted run reuses completed outputs unless an input file or a parameter has changed.

    Args:
        tariff: a tariff or raw user-entered tiers. Raw tiers are validated, and invalid ones are logged and skipped.
        rules: the report filters, or None for the defaults. A tier selection is reset to all tiers if it includes a
            tier that has no asset-months under this tariff.
        as_of_year: the reference year for vehicle ages. Defaults to the current year.
    """
    run_concurrently(
        spark,
        *(partial(inputs.check_input, spark, input_folder, name) for name in _INPUTS),
    )
    fleet = Fleet(
        spark, input_folder, date.today().year if as_of_year is None else as_of_year
    )
    version = (
        digest(inputs.list_input_files(spark, input_folder, *_INPUTS)),
        fleet.as_of_year,
    )
    return ReportRun(spark, output_folder, version, tariff, rules).run(
        fleet.asset_months, fleet.table("cost_inputs")
    )


def run_folder_report(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    tariff: Tariff | Sequence[RawTier] = DEFAULT_TARIFF,
    rules: Sequence[filters.Rule] | None = None,
    as_of_year: int | None = None,
    patterns: drop_folder.Patterns = drop_folder.DEFAULT_PATTERNS,
) -> DataFrame:
    """Like ``run_report``, but read directly from a drop folder of ledger files and registry workbooks.

    Unreadable files are listed in the ``quarantine`` table. Without a ``cost_inputs`` table the bill is all zeros.
    """
    files = drop_folder.read_files(spark, input_folder)
    drop_folder.require_ledger(files, input_folder, patterns)
    as_of_year = date.today().year if as_of_year is None else as_of_year

    def build_asset_months() -> DataFrame:
        decoded = drop_folder.DecodedFiles(files, patterns=patterns)
        Table(spark, f"{output_folder}/quarantine").replace(decoded.skipped())
        return decoded.asset_months(as_of_year)

    cost_inputs = inputs.read_optional_input(spark, input_folder, "cost_inputs")
    version = (
        digest(drop_folder.get_file_versions(files, patterns)),
        digest(cost_inputs),
        as_of_year,
        patterns,
    )
    return ReportRun(spark, output_folder, version, tariff, rules).run(
        build_asset_months, cost_inputs
    )


def run_ledger_report(
    spark: SparkSession,
    loaded_folder: str,
    output_folder: str,
    tariff: Tariff | Sequence[RawTier] = DEFAULT_TARIFF,
    rules: Sequence[filters.Rule] | None = None,
    as_of_year: int | None = None,
    tables_folder: str | None = None,
) -> DataFrame:
    """Like ``run_report``, but read the typed ``ledger`` table that a load or repair job wrote to ``loaded_folder``.

    The registry and cost inputs are read from ``tables_folder``. If it is omitted, the registry is built from any
    registry rows loaded alongside the ledger, and the bill is all zeros.
    """
    ledger = Table(spark, f"{loaded_folder}/ledger")
    if ledger.last_batch() is None:
        raise InputError(
            f"The ledger is absent: none has been loaded into {loaded_folder}."
        )
    as_of_year = date.today().year if as_of_year is None else as_of_year

    if tables_folder is None:
        registry_table = Table(
            spark, f"{loaded_folder}/registry_rows", drop_folder.REGISTRY_ROWS_SCHEMA
        )
        master = registry.master(
            registry.read_fields(registry.with_own_layout(registry_table.read()))
        )
        cost_inputs = local_table(spark, [], SCHEMAS["cost_inputs"])
        side_input_version = registry_table.version()
    else:
        run_concurrently(
            spark,
            *(
                partial(inputs.check_input, spark, tables_folder, name)
                for name in _SIDE_INPUTS
            ),
        )
        fleet = Fleet(spark, tables_folder)
        master, cost_inputs = fleet.registry(), fleet.table("cost_inputs")
        side_input_version = digest(
            inputs.list_input_files(spark, tables_folder, *_SIDE_INPUTS)
        )

    charges = ledger.read()
    report = ReportRun(
        spark,
        output_folder,
        (ledger.version(), side_input_version, as_of_year),
        tariff,
        rules,
    )
    return report.run(
        lambda: asset_months.build(charges, master, as_of_year, _load_order(charges)),
        cost_inputs,
    )


def run_kept_report(
    spark: SparkSession,
    kept_folder: str,
    output_folder: str,
    tariff: Tariff | Sequence[RawTier] = DEFAULT_TARIFF,
    rules: Sequence[filters.Rule] | None = None,
    as_of_year: int | None = None,
    tables_folder: str | None = None,
) -> DataFrame:
    """Like ``run_report``, but from the asset-months that any job built, synced, merged or streamed into a folder.

    No charge and no file is read again. The report describes the table's latest complete write, even if a job is at
    work on it, and every earlier edition stays where its manifest says. The cost inputs are those of ``tables_folder``;
    without one the bill is all zeros.
    """
    table, as_of_year = open_asset_month_table(spark, kept_folder), (
        date.today().year if as_of_year is None else as_of_year
    )
    cost_inputs = local_table(spark, [], SCHEMAS["cost_inputs"])
    if tables_folder is not None:
        cost_inputs = inputs.read_optional_input(spark, tables_folder, "cost_inputs")
    report = ReportRun(
        spark,
        output_folder,
        (table.version(), digest(cost_inputs), as_of_year),
        tariff,
        rules,
    )
    return report.run(lambda: read_asset_months(table, as_of_year), cost_inputs)


def _load_order(charges: DataFrame) -> Column:
    """Return the sort key for the charges' load order, which depends on the job that wrote them."""
    sequence_cols = [
        name for name in ("row_seq", "record_no") if name in charges.columns
    ]
    return col(sequence_cols[0]) if sequence_cols else struct("file_path", "row_no")


class ReportRun:
    """Builds the eleven outputs of one report. ``version`` must change whenever the input does."""

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        version: object,
        tariff: Tariff | Sequence[RawTier] = DEFAULT_TARIFF,
        rules: Sequence[filters.Rule] | None = None,
    ):
        filters.validate_rules(spark, rules or ())
        self.spark = spark
        self.tariff = (
            tariff
            if isinstance(tariff, Tariff)
            else parse_tariff(spark, "typed", tariff)
        )
        self.rules = rules
        self.outputs = OutputStore(spark, output_folder, (version, self.tariff, rules))

    def run(
        self, build_asset_months: Callable[[], DataFrame], cost_inputs: DataFrame
    ) -> DataFrame:
        """Store the asset-months in buckets by plate, derive all other outputs from them, and publish the manifest."""
        months = self.outputs.store(ASSET_MONTHS, build_asset_months)
        calendar = month_calendar(months).select("month_label", "month_position")
        priced = reprice(months, self.tariff)
        annotated, predicate = self._judged(priced)
        filtered = annotated.filter(predicate).select(*priced.columns)
        tier_mix = composition.tier_mix(composition.tier_counts(filtered))
        store_series = partial(
            self.outputs.store_together,
            tier_distribution=lambda: composition.tier_distribution(
                filtered, self.tariff
            ),
            fund_tier_composition=lambda: composition.with_chart_labels(
                tier_mix, calendar
            ),
            top_models_by_slice=lambda: composition.top_models(filtered),
            fleet_age_report=lambda: composition.fleet_age(annotated, predicate),
        )
        self.outputs.store_together(
            outlier_report=lambda: outliers.report_outliers(
                *store_series(), self.tariff
            ),
            monthly_bill=lambda: billing.monthly_bill(calendar, cost_inputs),
            reprice_export=lambda: filtered,
            detail_table=lambda: revenue.detail_table(filtered),
            headline_summary=lambda: revenue.headline(annotated, predicate),
            top_entry_types_by_age=lambda: composition.top_entry_types(filtered),
        )
        entries = [
            (name, *metadata) for name, metadata in sorted(self.outputs.written.items())
        ]
        return self.outputs.publish(
            lambda: local_table(self.spark, entries, _MANIFEST_SCHEMA)
        )

    def _judged(self, priced: DataFrame) -> tuple[DataFrame, Column]:
        """Return the rows with any columns the filters need, and the predicate. Patterns run once per distinct value."""
        if self.rules is None or tuple(self.rules) == filters.DEFAULT_RULES:
            return priced, filters.build_predicate()
        index = ViewIndex(
            build_rule_table(
                self.spark,
                {"report": filters.reset_stale_tier_selections(self.rules, priced)},
            )
        )
        return index.with_view_ids(priced), size("view_ids") > 0
