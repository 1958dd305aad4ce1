"""Ingestion from the drop folder, where branch offices upload ledger files and registry workbooks among other files."""

import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    lit,
    nullif,
    nullifzero,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from haulshare import filesystem
from haulshare.errors import InputError
from haulshare.operators import asset_months, ledger, registry
from haulshare.operators.frames import local_table
from haulshare.operators.joins import join_lookup, prepare_join_side
from haulshare.session import stage
from haulshare.sources import csv_text, loose_files, workbooks
from haulshare.sources.inputs import read_input

REGISTRY = "registry"
LEDGER_CSV = "ledger_csv"
LEDGER_WORKBOOK = "ledger_workbook"
IGNORED = "ignored"
LEDGER_ROLES = (LEDGER_CSV, LEDGER_WORKBOOK)

LEDGER_SHEET = "MASTER_DATA"
# Columns that identify a file version.
VERSION_COLUMNS = ["file_path", "size_bytes", "modified_at"]
OUTCOME_SCHEMA = (
    "file_path string, role string, status string, stored_rows bigint, reason string"
)
REGISTRY_ROWS_SCHEMA = "file_path string, sheet_name string, row_no bigint, headers array<string>, cells array<string>"

# A large sheet is decoded by a single task; staging it as multiple files parallelizes the downstream steps.
_STAGED_ROWS_PER_FILE = 100_000

_RECORD_SCHEMA = StructType(
    [*workbooks.SPARK_RECORD_SCHEMA, StructField("layout", ArrayType(IntegerType()))]
)
_IS_ROW = "row_no IS NOT NULL"
_IS_READABLE_SHEET = "row_no IS NULL AND problem IS NULL"

Patterns = Mapping[str, Sequence[str]]
_Reader = Callable[[DataFrame], DataFrame]

# Glob patterns that assign a role by relative path; the first matching role wins. "*" matches any text without a
# slash, and "**/" matches any number of folders.
DEFAULT_PATTERNS: Patterns = {
    REGISTRY: (
        "*Base_Veiculos_Unificada*.xlsx",
        "backup_unused*/*_Base_Veiculos_Unificada.xlsx",
        "**/*RELATÓRIO DE VEÍCULOS ATIVOS*.xlsx",
    ),
    LEDGER_CSV: ("**/*Rateios_Consolidado*.csv",),
    LEDGER_WORKBOOK: ("**/*Rateios_Consolidado*.xlsx",),
}


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder``, of any name or size, with ``file_path``, ``modified_at`` and ``size_bytes``.

    Loose files have a ``location`` and are not read yet. Files can also be packed into a ``source_files`` table, which
    is cheaper for millions of small files; these have ``file_bytes``. Loose files alongside that table are included
    and override packed files with the same path; only the other tables are excluded.
    """
    if not filesystem.exists(spark, folder):
        raise InputError(f"The drop folder is absent: nothing lies at {folder}.")
    if not filesystem.exists(spark, f"{folder}/source_files.parquet"):
        return loose_files.list_files(spark, folder)

    packed_df = with_sizes(read_input(spark, folder, "source_files"))
    if all(name.endswith(".parquet") for name in filesystem.entries(spark, folder)):
        return packed_df
    loose_df = loose_files.list_files(spark, folder, skip_tables=True)
    return filter_by_paths(packed_df, loose_df, "left_anti").unionByName(
        loose_df, allowMissingColumns=True
    )


def with_sizes(packed_df: DataFrame) -> DataFrame:
    """Add ``size_bytes`` to packed files."""
    return packed_df.withColumn("size_bytes", octet_length("file_bytes").cast("long"))


def filter_by_paths(
    files: DataFrame, paths: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the files in ``paths``, or exclude them with ``left_anti``. Small lists are broadcast to avoid a shuffle."""
    return files.join(prepare_join_side(paths.select("file_path"))[0], "file_path", how)


def file_role(path: Column, patterns: Patterns = DEFAULT_PATTERNS) -> Column:
    """Return a file's role based on its relative path. Matching is case-sensitive."""
    roles = [
        when(path.rlike(rf"(?s)\A(?:{'|'.join(map(_glob_to_regex, globs))})\z"), role)
        for role, globs in patterns.items()
        if globs
    ]
    return coalesce(*roles, lit(IGNORED))


def discover_files(
    files: DataFrame, patterns: Patterns = DEFAULT_PATTERNS
) -> DataFrame:
    """Return one row per distinct file, with its ``role`` and ``size_bytes``."""
    sizes = files.select("file_path", "size_bytes").distinct()
    return sizes.select(
        "file_path", file_role(col("file_path"), patterns).alias("role"), "size_bytes"
    )


def require_ledger(
    files: DataFrame, folder: str, patterns: Patterns = DEFAULT_PATTERNS
) -> None:
    """Raise ``InputError`` if no file in ``folder`` matches a ledger pattern."""
    if files.filter(
        file_role(col("file_path"), patterns).isin(*LEDGER_ROLES)
    ).isEmpty():
        raise InputError(
            f"The ledger is absent: no file in {folder} is named like one."
        )


def get_file_versions(
    files: DataFrame, patterns: Patterns = DEFAULT_PATTERNS
) -> DataFrame:
    """Return the distinct ``VERSION_COLUMNS`` values of all files that are not ignored."""
    return (
        files.filter(file_role(col("file_path"), patterns) != IGNORED)
        .select(*VERSION_COLUMNS)
        .distinct()
    )


def select_files(
    files: DataFrame, roles: Sequence[str] = (), patterns: Patterns = DEFAULT_PATTERNS
) -> DataFrame:
    """Add ``role``, filter to the given roles (by default, all but ignored files), and deduplicate by path.

    Only duplicated packed files are shuffled, unless there are too many duplicate paths to broadcast.
    """
    classified_df = files.withColumn("role", file_role(col("file_path"), patterns))
    selected_df = classified_df.filter(col("role").isin(*(roles or patterns)))
    if "file_bytes" not in files.columns:
        return selected_df
    duplicate_paths = stage(
        selected_df.groupBy("file_path").count().filter("count > 1").select("file_path")
    )
    if duplicate_paths.isEmpty():
        return selected_df
    duplicate_paths, can_broadcast = prepare_join_side(duplicate_paths)
    if not can_broadcast:
        return selected_df.dropDuplicates(["file_path"])
    deduplicated_df = selected_df.join(
        duplicate_paths, "file_path", "left_semi"
    ).dropDuplicates(["file_path"])
    return selected_df.join(duplicate_paths, "file_path", "left_anti").unionByName(
        deduplicated_df
    )


class DecodedFiles:
    """The contents of the files with the given roles, decoded once on construction and reused by all outputs.

    Decoding is parallelized across files, blocks of loose CSV files and sheets of loose workbooks. An unreadable file
    is reported in ``problems`` and never fails the job.
    """

    def __init__(
        self,
        files: DataFrame,
        roles: Sequence[str] = (),
        patterns: Patterns = DEFAULT_PATTERNS,
    ):
        self._roles = set(roles or patterns)
        selected_df = select_files(files, roles, patterns)
        is_csv = col("role") == LEDGER_CSV
        decoded_dfs = [local_table(files.sparkSession, [], _RECORD_SCHEMA)]
        if LEDGER_CSV in self._roles:
            decoded_dfs.append(_read_csv_records(selected_df.filter(is_csv)))
        if self._roles != {LEDGER_CSV}:
            decoded_dfs.append(_read_workbook_records(selected_df.filter(~is_csv)))
        staged_df = stage(_union_by_name(decoded_dfs), _STAGED_ROWS_PER_FILE)
        self._records = (
            staged_df
            if self._roles == {LEDGER_CSV}
            else workbooks.finalize_records(staged_df)
        )
        self._registries = self._of_role(REGISTRY)

    def ledger_rows(self) -> DataFrame:
        """Return the cleaned charges from the ledger files, resolving each file's columns from its own header."""
        rows = self._records.filter(col("role") != REGISTRY).filter(_IS_ROW)
        if LEDGER_WORKBOOK in self._roles:
            headers = _distinct_headers(self._of_role(LEDGER_WORKBOOK))
            rows = _join_rows_to_layouts(
                rows,
                headers.select(
                    "layout_id", ledger.column_positions().alias("sheet_layout")
                ),
            )
            rows = rows.withColumn("layout", coalesce("layout", "sheet_layout"))
        return ledger.conform(rows, ["file_path", "row_no"])

    def registry_rows(self) -> DataFrame:
        """Return the raw rows of all registry workbook sheets, each with its sheet's headers."""
        rows = _join_rows_to_layouts(
            self._registries, _distinct_headers(self._registries)
        )
        return rows.select("file_path", "sheet_name", "row_no", "headers", "cells")

    def vehicles(self) -> DataFrame:
        """Return the valid, typed rows of the registry workbooks."""
        layouts = registry.resolve_columns(_distinct_headers(self._registries))
        return registry.valid_rows(
            _join_rows_to_layouts(self._registries, layouts.drop("headers"))
        )

    def asset_months(self, as_of_year: int | None = None) -> DataFrame:
        """Roll up all ledger files and enrich them from all registry files. Charges are ordered by path, then row."""
        sort_key = struct("file_path", "row_no")
        return asset_months.build(
            self.ledger_rows(), registry.master(self.vehicles()), as_of_year, sort_key
        )

    def problems(self) -> DataFrame:
        """Return the rejected files and sheets with their ``reason``. ``sheet_name`` is null for file-level errors."""
        failed_df = self._records.dropna(subset="problem")
        return failed_df.select(
            "file_path", "role", "sheet_name", col("problem").alias("reason")
        )

    def skipped(self) -> DataFrame:
        """Return ``problems`` plus the readable registry sheets that have no plate column or no measure columns."""
        skipped_sheets = registry.skipped_sheets(
            self._registries.filter(_IS_READABLE_SHEET)
        )
        return self.problems().unionByName(
            skipped_sheets.withColumn("role", lit(REGISTRY))
        )

    def outcomes(self) -> DataFrame:
        """Return each file's load status (``loaded``, ``partial`` or ``failed``), row count and failure reasons."""
        num_readable = count_if(expr(_IS_READABLE_SHEET))
        status = (
            when(count("problem") == 0, "loaded")
            .when(num_readable > 0, "partial")
            .otherwise("failed")
        )
        reasons = array_join(sort_array(collect_list("problem")), "; ")
        return self._records.groupBy("file_path", "role").agg(
            status.alias("status"),
            count("row_no").alias("stored_rows"),
            nullif(reasons, lit("")).alias("reason"),
        )

    def _of_role(self, role: str) -> DataFrame:
        return self._records.filter(col("role") == role)


def _read_csv_records(files: DataFrame) -> DataFrame:
    """Return one row per record with its file's layout, plus a trailer with any error from each file's first block."""
    blocks = _read_by_storage_type(
        files, _read_packed_csv_blocks, loose_files.csv_blocks
    )
    valid_records = when(isnull("problem"), col("records")).otherwise(array())
    parsed_df = csv_text.with_records(blocks).withColumn(
        "layout", ledger.column_positions()
    )
    rows = parsed_df.select(
        "*",
        posexplode(concat(array(lit(None)), valid_records)).alias("number", "record"),
    )
    return rows.filter("number > 0 OR block_start = 0").select(
        "file_path",
        "role",
        (col("earlier_rows") + nullifzero("number")).alias("row_no"),
        "layout",
        csv_text.cells(col("record")).alias("cells"),
        concat(lit("unreadable CSV: "), "problem").alias("problem"),
    )


def _read_packed_csv_blocks(files: DataFrame) -> DataFrame:
    offset_cols = dict.fromkeys(("block_start", "earlier_rows"), lit(0).cast("bigint"))
    null_cols = {
        "headers": lit(None).cast("array<string>"),
        "problem": lit(None).cast("string"),
    }
    return files.select(
        "file_path", "role", col("file_bytes").alias("content")
    ).withColumns(offset_cols | null_cols)


def _read_workbook_records(files: DataFrame) -> DataFrame:
    only_sheet = when(col("role") == LEDGER_WORKBOOK, LEDGER_SHEET)
    return _read_by_storage_type(
        files.withColumn("only_sheet", only_sheet),
        workbooks.packed_records,
        workbooks.loose_records,
    )


def _read_by_storage_type(
    files: DataFrame, read_packed: _Reader, read_loose: _Reader
) -> DataFrame:
    """Read packed and loose files with their respective readers and union the results."""
    dfs = []
    if "file_bytes" in files.columns:
        dfs.append(read_packed(files.dropna(subset="file_bytes")))
    if "location" in files.columns:
        dfs.append(
            read_loose(
                files.dropna(subset="location").drop("file_bytes", "modified_at")
            )
        )
    return _union_by_name(dfs)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _distinct_headers(records: DataFrame) -> DataFrame:
    """Deduplicate headers so that the few layouts sheets share are each resolved once, not once per sheet or row."""
    return records.filter(_IS_READABLE_SHEET).select("layout_id", "headers").distinct()


def _join_rows_to_layouts(records: DataFrame, layouts: DataFrame) -> DataFrame:
    rows = records.filter(_IS_ROW).drop("headers")
    return join_lookup(
        rows, layouts, ["layout_id"], "left", spread_by=["file_path", "row_no"]
    )


def _glob_to_regex(glob: str) -> str:
    return re.escape(glob).replace(r"\*\*/", "(?:.*/)?").replace(r"\*", "[^/]*")
