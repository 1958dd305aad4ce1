"""Build the report's summary tables for every combination of proposed tariff and saved view in one restartable run."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from haulshare.functions.figures import coalesce_zero
from haulshare.jobs.outputs import ASSET_MONTHS, CONTROL_COLUMNS, OutputStore, digest
from haulshare.operators import composition, outliers
from haulshare.operators.calendar import month_calendar
from haulshare.operators.tariffs import VALID, reprice, validate_tiers
from haulshare.operators.views import SCENARIO_VIEW_KEY, WEIGHT, ScenarioViews
from haulshare.session import run_concurrently
from haulshare.sources import inputs
from haulshare.sources.fleet import Fleet

SUMMARY_TABLES = (
    "headline_summary",
    "tier_distribution",
    "fund_tier_composition",
    "top_models_by_slice",
    "fleet_age_report",
    "top_entry_types_by_age",
    "outlier_report",
)

_INPUTS = (
    "charge_ledger",
    "registry_sheets",
    "registry_rows",
    "tariff_tiers",
    "filter_rules",
)


def run_scenario_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Write the ``SUMMARY_TABLES`` with a ``scenario`` and ``view_name`` on every row, then publish the manifest.

    The returned manifest has one row per scenario, accepted view and table. Rejections and resets are recorded in
    ``rejected_tiers``, ``rejected_views`` and ``tier_resets``. Asset-months are pre-aggregated by view and value band
    before tariffs are applied. A restarted run reuses completed tables unless an input file or the year has changed.
    """
    run_concurrently(
        spark,
        *(partial(inputs.check_input, spark, input_folder, name) for name in _INPUTS)
    )
    fleet = Fleet(
        spark, input_folder, date.today().year if as_of_year is None else as_of_year
    )
    version = (
        "scenarios",
        digest(inputs.list_input_files(spark, input_folder, *_INPUTS)),
        fleet.as_of_year,
    )
    outputs = OutputStore(spark, output_folder, version)
    months = outputs.store(ASSET_MONTHS, fleet.asset_months)
    views = ScenarioViews(reprice(months), fleet.tariffs(), fleet.table("filter_rules"))
    accepted_pairs = views.pairs.filter("NOT is_rejected").select(*SCENARIO_VIEW_KEY)

    outputs.store_together(
        rejected_tiers=lambda: validate_tiers(fleet.table("tariff_tiers")).filter(
            col("status") != VALID
        ),
        rejected_views=views.index.rejections,
        tier_resets=lambda: views.pairs.filter("tiers_reset").select(
            *SCENARIO_VIEW_KEY
        ),
    )
    tables = _store_summaries(outputs, months, views, accepted_pairs)
    return outputs.publish(lambda: _build_manifest(outputs, tables, accepted_pairs))


def _store_summaries(
    outputs: OutputStore, months: DataFrame, views: ScenarioViews, pairs: DataFrame
) -> list[DataFrame]:
    base_aged_plates = lit(
        months.dropna(subset="fleet_age").select("license_plate").distinct().count()
    ).cast("long")
    calendar = month_calendar(months).select("month_label", "month_position")
    by_month = views.sums("fund", "month_label", "label_year")
    tier_mix = composition.tier_mix(
        composition.tier_counts(by_month, SCENARIO_VIEW_KEY, WEIGHT), SCENARIO_VIEW_KEY
    )
    by_age = views.sums("fleet_age", "age_bucket", "entry_type")
    fleet_ages = composition.fleet_age(
        views.plate_ages(), lit(True), SCENARIO_VIEW_KEY, WEIGHT
    )
    _, tiers, monthly, models, ages, _ = tables = outputs.store_together(
        headline_summary=lambda: pairs.join(views.headlines(), SCENARIO_VIEW_KEY).drop(
            "status", "tiers_reset", "out_of_range"
        ),
        tier_distribution=lambda: composition.tier_distribution(
            by_month, col("tier_rank"), SCENARIO_VIEW_KEY, WEIGHT
        ),
        fund_tier_composition=lambda: composition.with_chart_labels(tier_mix, calendar),
        top_models_by_slice=lambda: composition.rank_models(
            views.model_tallies(), by=SCENARIO_VIEW_KEY, weight=WEIGHT
        ),
        fleet_age_report=lambda: fleet_ages.withColumn(
            "base_aged_plates", base_aged_plates
        ),
        top_entry_types_by_age=lambda: composition.top_entry_types(
            by_age, by=SCENARIO_VIEW_KEY
        ),
    )
    models_with_position = models.join(
        tiers.select(*SCENARIO_VIEW_KEY, "tier", "tier_position"),
        [*SCENARIO_VIEW_KEY, "tier"],
    )
    build_outliers = partial(
        outliers.report_outliers,
        tiers,
        monthly,
        models_with_position,
        ages,
        col("tier_position"),
        SCENARIO_VIEW_KEY,
    )
    return [*tables, outputs.store("outlier_report", build_outliers)]


def _build_manifest(
    outputs: OutputStore, tables: Sequence[DataFrame], pairs: DataFrame
) -> DataFrame:
    def build_entries(name: str, table: DataFrame) -> DataFrame:
        stored = table.select(
            *SCENARIO_VIEW_KEY,
            lit(1).alias("row"),
            col(CONTROL_COLUMNS[name]).alias("control")
        )
        metrics = count("row").alias("row_count"), coalesce_zero(F.sum("control")).cast(
            "double"
        ).alias("control_total")
        grouped = stored.unionByName(pairs, allowMissingColumns=True).groupBy(
            *SCENARIO_VIEW_KEY, lit(name).alias("output_name")
        )
        return grouped.agg(*metrics).withColumn(
            "location", lit(outputs.written[name].location)
        )

    return reduce(DataFrame.union, map(build_entries, SUMMARY_TABLES, tables))
