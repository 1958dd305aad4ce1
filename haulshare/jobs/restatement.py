"""Restating the stored asset-months when the vehicle registry changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulshare.functions import vehicles
from haulshare.jobs.asset_month_table import AssetMonthTable, value_before_batch
from haulshare.operators import registry
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff
from haulshare.sources.tables import Table, change_kind_as_of


class RegistryRestatement:
    """Keeps the ``asset_months`` and ``registry_master`` tables in a folder consistent with each other.

    The stored asset-months retain their summaries, so a restatement does not reread charges. It first records the
    affected plates in ``changed_plates`` and commits the new master last; a rerun after a failure reprocesses them.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of_year: int | None = None):
        self.master = Table(spark, f"{folder}/registry_master")
        self.changed_plates = Table(spark, f"{folder}/changed_plates")
        self.as_of_year = date.today().year if as_of_year is None else as_of_year
        self.asset_months = AssetMonthTable(
            spark, f"{folder}/asset_months", self.as_of_year
        )

    def start(self, ledger: DataFrame, master: DataFrame) -> None:
        """Write the first master and the asset-months of a cleaned ledger, unless they are there."""
        if self.master.last_batch() is None:
            self.master.replace(master, 0)
        self.asset_months.merge(ledger, self.master.read(), "opening")

    def apply(self, master: DataFrame) -> None:
        """Restate the plates added, changed or removed in the new, already materialised ``master``, then commit it."""
        changed = registry.changed_plates(self.master.read(), master)
        last_started = self.changed_plates.last_batch() or "0"
        if last_started != self.master.last_batch():
            changed = changed.union(
                self.changed_plates.read().join(changed, "license_plate", "left_anti")
            )
        elif changed.isEmpty():
            return
        batch_id = int(last_started) + 1
        plates = self.changed_plates.replace(changed, batch_id).select("license_plate")
        self.asset_months.restate(plates, master, f"registry.{batch_id}")
        self.master.replace(master, batch_id)

    def read_with_changes(self, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
        """The asset-months, with the value and age that they had before the latest restatement and its fee change."""
        batch_id = f"registry.{self.master.last_batch()}"
        previous_value = value_before_batch(batch_id, "previous_value")
        return self.asset_months.read(
            previous_value.alias("previous_value"),
            vehicles.age(
                value_before_batch(batch_id, "previous_year_base"), self.as_of_year
            ).alias("previous_age"),
            (
                tariff.fee_of(col("equipment_value")) - tariff.fee_of(previous_value)
            ).alias("fee_change"),
            change_kind_as_of(batch_id),
        )
