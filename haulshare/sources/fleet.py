"""A data folder, seen as the stages from raw input tables to priced asset-months."""

from pyspark.sql import DataFrame, SparkSession

from haulshare.operators import asset_months, filters, ledger, registry, tariffs
from haulshare.sources.inputs import read_input

# Fixed reference year for asset ages in the built-in reports, so their results do not depend on the current date.
REPORT_YEAR = 2025


class Fleet:
    """Input tables and derived DataFrames for one fleet. Methods return lazy plans unless noted otherwise."""

    def __init__(
        self, spark: SparkSession, folder: str, as_of_year: int | None = REPORT_YEAR
    ):
        self.spark = spark
        self.folder = folder
        self.as_of_year = as_of_year

    def table(self, name: str) -> DataFrame:
        """Read a raw input table."""
        return read_input(self.spark, self.folder, name)

    def ledger(self) -> DataFrame:
        """Return the cleaned charge ledger."""
        return ledger.clean(self.table("charge_ledger"))

    def registry_rows(self) -> DataFrame:
        """Return the raw registry rows with their sheet layouts attached."""
        return registry.attach_layout(
            self.table("registry_rows"), self.table("registry_sheets")
        )

    def registry(self) -> DataFrame:
        """Return the master registry, with the best available value and years for each plate."""
        return registry.master(registry.read_fields(self.registry_rows()))

    def asset_months(self) -> DataFrame:
        """Return one row per month and plate."""
        return asset_months.build(self.ledger(), self.registry(), self.as_of_year)

    def priced(self, tariff: tariffs.Tariff = tariffs.DEFAULT_TARIFF) -> DataFrame:
        """All asset-months under a tariff, before any filter."""
        return tariffs.reprice(self.asset_months(), tariff)

    def reported(self, tariff: tariffs.Tariff = tariffs.DEFAULT_TARIFF) -> DataFrame:
        """The priced asset-months that pass the default filters."""
        return self.priced(tariff).filter(filters.build_predicate())

    def tariffs(self) -> list[tariffs.Tariff]:
        """Eagerly load and validate the proposed tariffs."""
        return tariffs.load_tariffs(self.table("tariff_tiers"))

    def view(self, name: str) -> list[filters.Rule]:
        """Eagerly load the filter rules of a saved view."""
        return filters.view_rules(self.table("filter_rules"), name)
