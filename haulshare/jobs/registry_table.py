"""Maintain the registry master table through full rebuilds or incremental merges of new sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, when

from haulshare.operators import registry
from haulshare.session import run_concurrently, stage
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import KeyedTable, Table, change_kind, change_kind_as_of


def build_registry_master(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Overwrite the ``registry_master`` and ``skipped_sheets`` tables and return the master."""
    fleet = Fleet(spark, input_folder)
    skipped = registry.skipped_sheets(fleet.table("registry_sheets"))
    master, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{output_folder}/registry_master").replace(
            fleet.registry()
        ),
        lambda: Table(spark, f"{output_folder}/skipped_sheets").replace(skipped),
    )
    return master


class RegistryTable:
    """A registry master updated by merging in partial masters. A known value or year never decreases.

    ``counters`` lists additional columns of the partial masters, which are summed on merge.
    """

    def __init__(self, spark: SparkSession, path: str, counters: Sequence[str] = ()):
        self.table = KeyedTable(spark, path)
        self.counters = counters
        self.columns = ["license_plate", *registry.MEASURES, *counters]

    def merge(self, updates: DataFrame, batch_id: int | str) -> None:
        """Upsert ``updates``, which has one row per plate. Replaying an already merged batch ID is a no-op."""
        if self.table.has_batch(batch_id):
            return
        row_struct = struct(*self.columns)
        is_first_batch = self.table.last_batch() is None
        updates = updates if is_first_batch else stage(updates)
        plates = updates.select("license_plate")
        rows = updates.withColumn("previous", when(lit(False), row_struct))
        if not is_first_batch:
            rows = rows.unionByName(
                self.table.read_keys(plates).select(
                    *self.columns, row_struct.alias("previous")
                )
            )
        merged = rows.groupBy("license_plate").agg(
            *registry.best_figures(),
            *(F.sum(name).alias(name) for name in self.counters),
            first("previous", ignorenulls=True).alias("previous"),
        )
        changes = merged.withColumns(change_kind(col("previous"), row_struct, batch_id))
        self.table.replace_keys(plates, changes.drop("previous"), batch_id)

    def read(self) -> DataFrame:
        """Return the master built from all batches merged so far."""
        return self.table.read().select(*self.columns)

    def read_with_changes(self, batch_id: int | str) -> DataFrame:
        """Return the master with each row's ``change_kind`` for ``batch_id``, which must be the latest batch."""
        return self.table.read().select(*self.columns, change_kind_as_of(batch_id))
