"""Queries that simulate alternative pricing: proposed tariffs, different tier boundaries and value-based allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulshare.operators import allocation, asset_months, history, scenarios, tariffs
from haulshare.operators.frames import as_doubles
from haulshare.operators.tariff_search import find_pareto_tariffs
from haulshare.sources.fleet import Fleet


def tier_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually entered tiers, flag invalid ones with a reason, and order the rest by match priority."""
    return as_doubles(
        tariffs.validate_tiers(Fleet(spark, data_dir).table("tariff_tiers"))
    )


def reprice_all_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice every asset-month under each proposed tariff, using the first matching tier."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.reprice_all(fleet.reported(), fleet.tariffs()))


def tariff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare proposed tariffs by revenue impact and the number of charges that decrease or increase."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.compare(fleet.reported(), fleet.tariffs()))


def tariff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each proposed tariff's sensitivity to changes of up to 20% in tier boundaries and 10% in fees."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.sensitivity(fleet.reported(), fleet.tariffs()))


def tariff_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three-tier tariffs that reach each revenue level with the smallest total increase in monthly charges."""
    pareto_front = find_pareto_tariffs(Fleet(spark, data_dir).reported(), tiers=3)
    aliases = {
        "edges": ("low_edge", "high_edge"),
        "fees": ("low_fee", "mid_fee", "high_fee"),
    }
    flattened = [
        col(array)[i].cast("long").alias(name)
        for array in aliases
        for i, name in enumerate(aliases[array])
    ]
    return as_doubles(
        pareto_front.select(
            "tariff_no", *flattened, *pareto_front.drop("tariff_no", *aliases).columns
        )
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How asset-months move from the default tiers to each proposed tariff's, and what that does to fees."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.migration(fleet.reported(), fleet.tariffs()))


def tier_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify tiers in each proposed tariff that are unused or shadowed by an earlier overlapping tier."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.overlap_audit(fleet.reported(), fleet.tariffs()))


def break_even_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each proposed tariff's fees per year to match current revenue exactly."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.break_even_fees(fleet.reported(), fleet.tariffs()))


def most_affected_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 vehicles by cost increase and by savings for each year and proposed tariff."""
    fleet = Fleet(spark, data_dir)
    return as_doubles(scenarios.most_affected_plates(fleet.reported(), fleet.tariffs()))


def tier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and charge decreases and increases for each candidate boundary between the two default tiers."""
    return as_doubles(scenarios.threshold_sweep(Fleet(spark, data_dir).reported()))


def latest_value_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each month at the vehicle's latest recorded value, to compare with backfilling the maximum value."""
    fleet = Fleet(spark, data_dir)
    filled = asset_months.fill_values(
        asset_months.summarise_money(fleet.ledger()), fleet.registry()
    )
    return as_doubles(history.latest_value_fees(filled))


def value_based_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each fund's monthly cost to its vehicles in proportion to their value, exact to the cent."""
    return as_doubles(allocation.proportional_shares(Fleet(spark, data_dir).reported()))


def capped_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each fund's monthly cost by vehicle value, capping each share at 1.5 times the mean."""
    return as_doubles(allocation.capped_shares(Fleet(spark, data_dir).reported()))
