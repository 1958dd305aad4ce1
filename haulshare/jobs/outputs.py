"""Write each output of a restartable report run once, and publish a manifest when all outputs are complete."""

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from haulshare.functions.cells import MONEY_TOTAL
from haulshare.session import run_concurrently
from haulshare.sources.tables import BucketedTable, CsvTable, Table

ASSET_MONTHS = "asset_month_build"
EXPORT = "reprice_export"

# For each output, the column that is summed to give its control total in the manifest.
CONTROL_COLUMNS = {
    ASSET_MONTHS: "equipment_value",
    "monthly_bill": "bill_amount",
    EXPORT: "difference",
    "headline_summary": "current_total",
    "tier_distribution": "simulated_revenue",
    "fund_tier_composition": "asset_months",
    "top_models_by_slice": "plates",
    "fleet_age_report": "plates",
    "top_entry_types_by_age": "payment_total",
    "outlier_report": "measure",
}


class OutputMetadata(NamedTuple):
    """The manifest entry for one output."""

    row_count: int
    control_total: float | None
    location: str


def digest(df: DataFrame) -> str:
    """Return a checksum that changes whenever a row of ``df`` is added, removed or modified."""
    return str(
        df.agg(F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20, 0)"))).first()[0]
    )


class OutputStore:
    """Output tables in a folder, each tagged with a hash of ``version``, which must cover all the run depends on."""

    def __init__(self, spark: SparkSession, folder: str, version: object):
        self.spark = spark
        self.folder = folder
        self.run_id = hashlib.sha256(repr(version).encode()).hexdigest()[:16]
        self.written: dict[str, OutputMetadata] = {}
        self._has_news = False

    def store(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the named output, building and writing it only if this version is not already stored."""
        table = self._table(name)
        control_col = col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else lit(0)
        if (needs_write := table.last_batch() != self.run_id) and name != ASSET_MONTHS:
            # Collect metrics during the write to avoid rereading the output, which is a full parse for the CSV export.
            # Observed metrics are exact only in the write stage, so the table that is shuffled into buckets is excluded.
            observation = Observation()
            metrics = count("*").alias("rows"), F.sum(control_col).alias("total")
            stored = table.replace(build().observe(observation, *metrics), self.run_id)
            row_count = observation.get["rows"]
            total = observation.get["total"]
        else:
            stored = (
                table.replace(build(), self.run_id) if needs_write else table.read()
            )
            numeric_col = (
                control_col.cast(MONEY_TOTAL) if name == EXPORT else control_col
            )
            row_count, total = stored.agg(count("*"), F.sum(numeric_col)).first()
        self._has_news |= needs_write
        self.written[name] = OutputMetadata(
            row_count,
            float(total or 0) if name in CONTROL_COLUMNS else None,
            table.location(),
        )
        return stored

    def store_together(self, **builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run ``store`` for several outputs concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.store, name, build) for name, build in builders.items()),
        )

    def publish(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the ``manifest`` table unless it is already up to date, and return it."""
        manifest = self._table("manifest")
        if manifest.last_batch() == self.run_id and not self._has_news:
            return manifest.read()
        return manifest.replace(build(), self.run_id)

    def _table(self, name: str) -> Table:
        path = f"{self.folder}/{name}"
        if name == ASSET_MONTHS:
            return BucketedTable(self.spark, path, "license_plate")
        return (CsvTable if name == EXPORT else Table)(self.spark, path)
