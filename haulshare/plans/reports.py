"""Queries for report tables under the default tariff, filters, saved views and the monthly bill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from haulshare.jobs.asset_month_table import (
    build_asset_months,
    open_asset_month_table,
    read_asset_months,
)
from haulshare.jobs.cost_inputs import sync_cost_inputs
from haulshare.jobs.ledger_repair import repair_ledger
from haulshare.jobs.plate_counts import PlateCounts
from haulshare.jobs.report_run import export_repricing, run_ledger_report, run_report
from haulshare.jobs.scenario_reports import run_scenario_reports
from haulshare.operators import (
    asset_months,
    billing,
    composition,
    filters,
    outliers,
    revenue,
    segments,
    views,
)
from haulshare.operators.calendar import month_calendar
from haulshare.operators.frames import as_doubles
from haulshare.operators.funnel import filter_funnel
from haulshare.operators.tariffs import reprice
from haulshare.operators.view_index import ViewIndex
from haulshare.session import new_work_folder, stage
from haulshare.sources.fleet import REPORT_YEAR, Fleet
from haulshare.sources.tables import Table


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all report tables and the CSV export in one restartable run, and return the manifest."""
    return run_report(
        spark, data_dir, new_work_folder(spark, "report"), as_of_year=REPORT_YEAR
    ).drop("control_total")


def repaired_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the ledger, write the full report from the repaired table, and return the manifest."""
    work_dir = new_work_folder(spark, "repaired_report")
    repair_ledger(Fleet(spark, data_dir).table("charge_ledger"), work_dir)
    return run_ledger_report(
        spark,
        work_dir,
        f"{work_dir}/report",
        as_of_year=REPORT_YEAR,
        tables_folder=data_dir,
    )


def reprice_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every asset-month with its tier, fee and difference to CSV, then read back and return the export."""
    return as_doubles(
        export_repricing(Fleet(spark, data_dir), new_work_folder(spark, "export"))
    )


def detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return priced asset-months with amounts formatted as R$ currency strings."""
    return revenue.detail_table(Fleet(spark, data_dir).reported())


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the default tariff's revenue impact and the number of monthly charges that decrease or increase."""
    return as_doubles(revenue.headline(Fleet(spark, data_dir).priced()))


def stored_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the asset-months in buckets, and give each year's headline and fleet age without shuffling them again."""
    work_dir = new_work_folder(spark, "yearly")
    by = ["label_year"]
    build_asset_months(spark, data_dir, work_dir, REPORT_YEAR)
    reported = reprice(
        read_asset_months(open_asset_month_table(spark, work_dir), REPORT_YEAR)
    ).filter(filters.build_predicate())
    ages = (
        composition.fleet_age(reported, by=by)
        .filter("bucket_position = 1")
        .select(*by, "mean_age", "aged_plates")
    )
    metrics = (
        revenue.headline(reported, by=by).drop("base_plates").join(ages, by, "left")
    )
    return as_doubles(
        metrics.withColumn("aged_plates", coalesce("aged_plates", lit(0)))
    )


def impact_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue impact by year, fund, equipment type and tier, including all subtotals."""
    return as_doubles(revenue.subtotals(Fleet(spark, data_dir).reported()))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's current and repriced monthly revenue, with the cumulative surplus or shortfall."""
    return as_doubles(revenue.monthly_trend(Fleet(spark, data_dir).reported()))


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How asset-months and repriced revenue spread over the value tiers."""
    return as_doubles(composition.tier_distribution(Fleet(spark, data_dir).reported()))


def fund_tier_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's monthly tier mix as counts and percentages."""
    counts = stage(composition.tier_counts(Fleet(spark, data_dir).priced()))
    return composition.with_chart_labels(
        composition.tier_mix(counts.filter(filters.build_predicate())),
        month_calendar(counts),
    )


def top_models_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common brand-model pairs for each drill-down by fund, tier and month."""
    return composition.top_models(Fleet(spark, data_dir).reported())


def fleet_age_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's mean age and the vehicle count per age bucket."""
    return composition.fleet_age(Fleet(spark, data_dir).priced())


def payments_by_age_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by age bucket and entry type; the full breakdown behind ``top_entry_types_by_age``."""
    return as_doubles(composition.payments_by_age(Fleet(spark, data_dir).reported()))


def top_entry_types_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three entry types by cost in each age bucket."""
    return as_doubles(composition.top_entry_types(Fleet(spark, data_dir).reported()))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in all report series to flag data entry errors or exceptional events."""
    columns = (
        *asset_months.KEY,
        "label_year",
        "fund",
        "tier",
        "simulated_payment",
        "brand_model",
        "fleet_age",
    )
    priced = stage(Fleet(spark, data_dir).priced().select(*columns))
    reported = priced.filter(filters.build_predicate())
    flagged = outliers.report_outliers(
        composition.tier_distribution(reported),
        composition.tier_mix(composition.tier_counts(reported)),
        composition.top_models(reported, by_month=False),
        composition.fleet_age(priced),
    )
    return as_doubles(flagged)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available values for each of the nine filter fields, in display order."""
    return filters.options(Fleet(spark, data_dir).priced())


def drilldown_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each fund's available drill-down tiers and periods, in display order."""
    return filters.drilldown_choices(Fleet(spark, data_dir).reported())


def saved_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset-months that each saved view keeps. Views with an invalid pattern are logged and keep nothing."""
    fleet = Fleet(spark, data_dir)
    rows = ViewIndex(fleet.table("filter_rules")).view_rows(fleet.priced())
    return as_doubles(
        rows.select(
            "view_name",
            "month_label",
            "license_plate",
            "tier",
            "current_payment",
            "difference",
        )
    )


def saved_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's headline metrics, or the reason they are unavailable."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(
        revenue.view_headlines(fleet.priced(), ViewIndex(fleet.table("filter_rules")))
    )


def scenario_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics per proposed tariff and saved view, applying tier rules to each tariff's own labels."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(
        views.ScenarioViews(
            fleet.priced(), fleet.tariffs(), fleet.table("filter_rules")
        ).headlines()
    )


def scenario_view_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary tables for each combination of proposed tariff and saved view, and return the manifest."""
    return run_scenario_reports(
        spark, data_dir, new_work_folder(spark, "scenario_reports"), REPORT_YEAR
    )


def segment_view_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics for a view per brand, entry type and year, and for one excluding the main fund."""
    priced = reprice(
        build_asset_months(
            spark, data_dir, new_work_folder(spark, "segments"), REPORT_YEAR
        )
    )
    return as_doubles(
        revenue.view_headlines(priced, ViewIndex(segments.segment_rules(priced)))
    )


def model_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline metrics for a search on each model name, ignoring case, whitespace and annotations."""
    priced = reprice(
        build_asset_months(
            spark, data_dir, new_work_folder(spark, "model_search"), REPORT_YEAR
        )
    )
    return as_doubles(
        revenue.view_headlines(priced, ViewIndex(segments.model_search_rules(priced)))
    )


def selection_plate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write plate bitmaps and use them to count distinct vehicles per month range and selection of funds and tiers."""
    counts = PlateCounts(spark, new_work_folder(spark, "plate_counts"))
    counts.store(Fleet(spark, data_dir).reported())
    return counts.count_spans()


def added_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles and revenue remaining as each view's rules are added in turn to the default filters."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(filter_funnel(fleet.priced(), fleet.table("filter_rules")))


def monthly_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FAP bill per tractor for every ledger month, from the hand-entered costs."""
    fleet = Fleet(spark, data_dir)
    months = month_calendar(fleet.ledger()).select("month_label", "month_position")
    return billing.monthly_bill(months, fleet.table("cost_inputs"))


def bill_versus_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manually entered FAP bill inputs with the ledger's tractor counts and payments."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(
        billing.bill_versus_ledger(fleet.asset_months(), fleet.table("cost_inputs"))
    )


def cost_inputs_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the cost inputs, sync it with the ledger's months, and report the changes."""
    fleet = Fleet(spark, data_dir)
    table = Table(spark, new_work_folder(spark, "cost_inputs"))
    table.replace(fleet.table("cost_inputs"))
    return sync_cost_inputs(table, fleet.ledger())
