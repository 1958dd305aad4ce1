"""Keeping the stored asset-months in step with a drop folder whose files are added, mended, replaced and removed."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from haulshare.operators import asset_months, registry
from haulshare.session import run_concurrently, stage
from haulshare.sources import drop_folder
from haulshare.sources.drop_folder import (
    DEFAULT_PATTERNS,
    VERSION_COLUMNS,
    Patterns,
    DecodedFiles,
)
from haulshare.sources.tables import KeyedTable, Table, change_kind, change_kind_as_of

DELETED = "deleted"

_FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"
_AFFECTED_PLATES_SCHEMA = "file_path string, license_plate string"
_QUARANTINE_SCHEMA = "file_path string, role string, sheet_name string, reason string"


class FolderSync:
    """Incrementally maintains the ``asset_months``, ``registry_master`` and ``quarantine`` tables in a folder.

    Each file version is decoded once. Its per-plate aggregates are stored in ``charges`` and ``vehicles``, and
    ``file_plates`` maps files to plates. A sync replaces the aggregates of added, modified and removed files and
    rebuilds the affected plates, reading and writing only those plates' buckets.

    A sync first records the affected files and plates in ``touched`` and commits ``files`` last. If it is interrupted,
    the next sync reprocesses those entries, even if the folder has changed since. The asset-months are updated in a
    single write, so readers always see a consistent snapshot of the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        as_of_year: int | None = None,
        patterns: Patterns = DEFAULT_PATTERNS,
    ):
        self.spark = spark
        self.as_of_year = as_of_year
        self.patterns = patterns
        self.files = Table(spark, f"{output_folder}/files", _FILES_SCHEMA)
        self.touched = Table(spark, f"{output_folder}/touched", _AFFECTED_PLATES_SCHEMA)
        self.file_plates = KeyedTable(
            spark, f"{output_folder}/file_plates", "file_path"
        )
        self.charges = KeyedTable(spark, f"{output_folder}/charges")
        self.vehicles = KeyedTable(spark, f"{output_folder}/vehicles")
        self.master = KeyedTable(spark, f"{output_folder}/registry_master")
        self.months = KeyedTable(spark, f"{output_folder}/asset_months")
        self.quarantine = Table(
            spark, f"{output_folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def sync_folder(self, input_folder: str) -> DataFrame:
        """Run ``sync`` on the files currently in a drop folder."""
        return self.sync(drop_folder.read_files(self.spark, input_folder))

    def sync(self, files: DataFrame) -> DataFrame:
        """Bring the tables in step with ``files``, and return the asset-months with the ``change_kind`` it gave them.

        Rows that it deleted are among them, with their earlier values. If no file has changed, nothing is written.
        """
        last_started = self.touched.last_batch()
        last_committed = self.files.last_batch()
        batch_id = int(last_started or 0) + 1
        pending = self.touched.read().filter(lit(last_started != last_committed))
        versions = stage(drop_folder.get_file_versions(files, self.patterns))
        changed = (
            versions.union(self.files.read())
            .groupBy(*VERSION_COLUMNS)
            .count()
            .filter("count = 1")
            .select("file_path")
        )
        paths = stage(changed.union(pending.select("file_path")).dropna().distinct())
        if (
            last_committed is not None
            and last_started == last_committed
            and paths.isEmpty()
        ):
            return self._with_changes(self.months.read(), batch_id)

        decoded = DecodedFiles(
            drop_folder.filter_by_paths(files, paths), patterns=self.patterns
        )
        deleted = self._exchange(paths, decoded, pending, batch_id)
        self.files.replace(versions, batch_id)
        return self._with_changes(self.months.read().unionByName(deleted), batch_id)

    def read(self) -> DataFrame:
        """The asset-months of the folder as it was at the last sync, all with the ages of one year."""
        return asset_months.with_ages(self.months.read(), self.as_of_year).select(
            *asset_months.COLUMNS
        )

    def _with_changes(self, df: DataFrame, batch_id: int) -> DataFrame:
        return asset_months.with_ages(df, self.as_of_year).select(
            *asset_months.COLUMNS, change_kind_as_of(batch_id)
        )

    def _exchange(
        self, paths: DataFrame, decoded: DecodedFiles, pending: DataFrame, batch_id: int
    ) -> DataFrame:
        """Put what the unpacked files hold in place of all that ``paths`` held, and return the deleted asset-months."""
        summaries = asset_months.summarise(
            decoded.ledger_rows(), struct("file_path", "row_no"), ["file_path"]
        )
        vehicles = (
            decoded.vehicles()
            .groupBy("license_plate", "file_path")
            .agg(*registry.best_figures())
        )
        summaries, vehicles = run_concurrently(
            self.spark, partial(stage, summaries), partial(stage, vehicles)
        )
        file_plates = reduce(
            DataFrame.union,
            (df.select(*pending.columns) for df in (summaries, vehicles)),
        ).distinct()

        affected = _union_with_stored(
            file_plates.union(pending), self.file_plates, paths
        ).select("license_plate")
        touched = self.touched.replace(
            paths.unionByName(affected.distinct(), allowMissingColumns=True), batch_id
        )
        plates = touched.select("license_plate").dropna()

        def replace_file_rows(table: KeyedTable, updates: DataFrame) -> DataFrame:
            table.replace_keys(
                plates,
                _union_with_stored(updates, table, plates, without=paths),
                batch_id,
            )
            return table.read_keys(plates)

        still_quarantined = self.quarantine.read().join(paths, "file_path", "left_anti")
        summaries, vehicles, *_ = run_concurrently(
            self.spark,
            partial(replace_file_rows, self.charges, summaries),
            partial(replace_file_rows, self.vehicles, vehicles),
            lambda: self.file_plates.replace_keys(paths, file_plates, batch_id),
            lambda: self.quarantine.replace(
                still_quarantined.union(decoded.problems()), batch_id
            ),
        )
        deleted, _ = run_concurrently(
            self.spark,
            lambda: self._rebuild(
                plates, summaries, registry.master(vehicles), batch_id
            ),
            lambda: self.master.replace_keys(
                plates, registry.master(vehicles), batch_id
            ),
        )
        return deleted

    def _rebuild(
        self, plates: DataFrame, summaries: DataFrame, master: DataFrame, batch_id: int
    ) -> DataFrame:
        key_cols = list(asset_months.KEY)
        row_struct = struct(*asset_months.COLUMNS_WITHOUT_AGE)
        before, after = col("before"), col("after")
        change_cols = change_kind(before, after, batch_id)
        change_cols["change_kind"] = when(after.isNull(), DELETED).otherwise(
            change_cols["change_kind"]
        )

        def with_change_columns(df: DataFrame) -> DataFrame:
            return df.withColumns(
                change_cols | {"shown": coalesce(after, before)}
            ).select("shown.*", *change_cols)

        filled = asset_months.fill(asset_months.combine(summaries), master)
        rebuilt = asset_months.select_asset_months(
            filled, [*key_cols, row_struct.alias("after")]
        )
        if self.months.last_batch() is None:
            inserted = with_change_columns(
                rebuilt.withColumn("before", when(lit(False), after))
            )
            return self.months.replace(inserted, batch_id).limit(0)
        stored = self.months.read_keys(plates).select(
            *key_cols, row_struct.alias("before")
        )
        changes = stage(with_change_columns(rebuilt.join(stored, key_cols, "full")))
        is_deleted = col("change_kind") == DELETED
        self.months.replace_keys(plates, changes.filter(~is_deleted), batch_id)
        return changes.filter(is_deleted)


def _union_with_stored(
    df: DataFrame, table: KeyedTable, keys: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Union ``df`` with the table's rows for ``keys``, excluding stored rows from the file paths in ``without``."""
    if table.last_batch() is None:
        return df
    stored = table.read_keys(keys)
    return df.unionByName(
        stored if without is None else stored.join(without, "file_path", "left_anti")
    )
