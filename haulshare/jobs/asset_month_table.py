"""The stored asset-months: built whole, or kept current by merging batches of charges."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, stack, struct, when

from haulshare.errors import InputError
from haulshare.functions import vehicles
from haulshare.operators import asset_months
from haulshare.session import stage
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import (
    UNCHANGED,
    BucketedTable,
    KeyedTable,
    Table,
    change_kind,
    change_kind_as_of,
)

# Maps each history column to the column whose previous value it stores.
_HISTORY_COLUMNS = {
    "previous_payment": "current_payment",
    "previous_value": "equipment_value",
    "previous_year_base": "fleet_year_base",
}


def get_bucketed_table(spark: SparkSession, folder: str) -> BucketedTable:
    """Return the ``asset_months`` table of a full-refresh job, bucketed by plate so reports avoid a shuffle."""
    return BucketedTable(spark, f"{folder}/asset_months", "license_plate")


def open_asset_month_table(spark: SparkSession, folder: str) -> Table:
    """Open the ``asset_months`` table in the output folder of a full-refresh, merge, sync or streaming job."""
    for table in (
        KeyedTable(spark, f"{folder}/asset_months"),
        get_bucketed_table(spark, folder),
    ):
        if table.last_batch() is not None:
            return table
    raise InputError(f"The asset-months are absent: no job has stored any in {folder}.")


def read_asset_months(table: Table, as_of_year: int | None = None) -> DataFrame:
    """The asset-months of a ``kept_table``, all with the ages of one year."""
    return asset_months.select_asset_months(
        asset_months.with_ages(table.read(), as_of_year)
    )


def build_asset_months(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Aggregate the input tables, overwrite the ``asset_months`` table, and return its rows."""
    return get_bucketed_table(spark, output_folder).replace(
        Fleet(spark, input_folder, as_of_year).asset_months()
    )


class AssetMonthTable:
    """An asset-month table that incrementally merges batches of charges, in any order.

    Each row stores its partial aggregates alongside its output columns. One new charge can raise a plate's maximum
    value and restate all of its months, so a merge recomputes every stored row for the batch's plates, and no others.
    Each merge is a single atomic write.

    Ages are computed on read as of ``as_of_year`` rather than stored, so a new year requires no rewrite.
    With ``money_only`` the table stores just payment and value, which is all that pricing needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        as_of_year: int | None = None,
        money_only: bool = False,
    ):
        self.table = KeyedTable(spark, path)
        self.as_of_year = as_of_year
        self.money_only = money_only
        self.columns = (
            asset_months.MONEY_COLUMNS if money_only else asset_months.COLUMNS
        )
        self._stored_row = struct(
            *(
                asset_months.MONEY_COLUMNS
                if money_only
                else asset_months.COLUMNS_WITHOUT_AGE
            )
        )
        self._summarise = (
            asset_months.summarise_money if money_only else asset_months.summarise
        )
        self._fill = asset_months.fill_values if money_only else asset_months.fill

    def merge(
        self, ledger: DataFrame, registry: DataFrame, batch_id: int | str
    ) -> None:
        """Merge a batch of cleaned charges. Idempotent per ``batch_id``."""
        if self.table.last_batch() is None:
            filled = self._fill(self._summarise(ledger), registry)
            null_struct = when(lit(False), self._stored_row)
            self.table.replace(
                self._marked(filled.withColumn("previous", null_struct), batch_id),
                batch_id,
            )
        elif not self.table.has_batch(batch_id):
            self._refill(
                stage(ledger.select("license_plate").distinct()),
                registry,
                batch_id,
                self._summarise(ledger),
            )

    def restate(
        self, plates: DataFrame, registry: DataFrame, batch_id: int | str
    ) -> None:
        """Re-impute missing values for ``plates`` from an updated registry. Idempotent per ``batch_id``."""
        self._refill(plates, registry, batch_id)

    def read(self, *extra_columns: Column) -> DataFrame:
        """The asset-months of all charges merged so far, and any further expressions on the stored rows."""
        stored = (
            self.table.read()
            if self.money_only
            else asset_months.with_ages(self.table.read(), self.as_of_year)
        )
        return asset_months.select_asset_months(stored, [*self.columns, *extra_columns])

    def read_with_changes(self, batch_id: int | str) -> DataFrame:
        """The asset-months, each with the ``change_kind`` that the latest batch, ``batch_id``, gave it."""
        return self.read(change_kind_as_of(batch_id))

    def read_with_earlier_ages(
        self, batch_id: int | str, earlier_year: int
    ) -> DataFrame:
        """The asset-months, each with the age and bucket that it had in that year, before the latest batch.

        Both are null for a row that the batch inserted.
        """
        age = vehicles.age(
            value_before_batch(batch_id, "previous_year_base"), earlier_year
        )
        bucket = when(
            change_kind_as_of(batch_id) != "inserted", vehicles.age_bucket(age)
        )
        return self.read(age.alias("previous_age"), bucket.alias("previous_bucket"))

    def movements(self, batch_id: int | str) -> DataFrame:
        """Return a batch's deltas to the totals: changed rows with ``sign`` 1 and their previous versions with -1."""
        deltas = stack(
            lit(2),
            *(lit(1), "current_payment", "equipment_value"),
            *(lit(-1), "previous_payment", "previous_value"),
        )
        changed_df = self.table.read_batch(batch_id).filter(
            change_kind_as_of(batch_id) != UNCHANGED
        )
        return changed_df.select(
            "month_label", deltas.alias("sign", "current_payment", "equipment_value")
        ).dropna()

    def _refill(
        self,
        plates: DataFrame,
        registry: DataFrame,
        batch_id: int | str,
        new_summaries: DataFrame | None = None,
    ) -> None:
        summaries = self.table.read_keys(plates).withColumn(
            "previous", self._stored_row
        )
        if new_summaries is not None:
            summaries = summaries.unionByName(new_summaries, allowMissingColumns=True)
        # Shuffle by plate once and reuse the partitioning for aggregation, imputation and, on large tables, the write.
        if num_partitions := self.table.aligned_tasks(summaries, registry):
            summaries, registry = (
                df.repartition(num_partitions, "license_plate")
                for df in (summaries, registry)
            )
        else:
            summaries = summaries.repartition("license_plate")
        previous = first("previous", ignorenulls=True).alias("previous")
        filled = self._fill(asset_months.combine(summaries, previous), registry)
        self.table.replace_keys(
            plates,
            self._marked(filled, batch_id),
            batch_id,
            is_aligned=bool(num_partitions),
        )

    def _marked(self, filled: DataFrame, batch_id: int | str) -> DataFrame:
        previous = col("previous")
        history = {
            name: previous[column]
            for name, column in _HISTORY_COLUMNS.items()
            if column in self.columns
        }
        return filled.withColumns(
            history | change_kind(previous, self._stored_row, batch_id)
        ).drop("previous")


def value_before_batch(batch_id: int | str, history_col: str) -> Column:
    """Return a row's ``previous_value``, ``previous_payment`` or ``previous_year_base`` as of the latest batch."""
    return when(col("batch_id") == str(batch_id), col(history_col)).otherwise(
        col(_HISTORY_COLUMNS[history_col])
    )
