"""Read workbooks of any size by distributing sheets across tasks and post-processing the decoded records.

A task caches only a workbook's first shared strings, and emits rows before it knows that their sheet is valid. This
module resolves the remaining strings with a join and drops the rows of corrupt sheets and workbooks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    isnull,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    struct,
    transform,
    try_element_at,
    udf,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from haulshare.operators.joins import join_lookup, null_safe_join, prepare_join_side
from haulshare.operators.ordering import with_row_number
from haulshare.session import get_conf_bytes, get_shuffle_partitions, stage
from haulshare.sources import decoding

SPARK_RECORD_SCHEMA = from_arrow_schema(decoding.RECORD_SCHEMA)
# Per-task limits: bytes of compressed sheet data to decode, and bytes of shared strings to cache.
PART_BYTES_KEY = "spark.haulshare.workbookPartBytes"
DEFAULT_PART_BYTES = "1m"
SHARED_STRING_BYTES_KEY = "spark.haulshare.sharedStringBytes"
DEFAULT_SHARED_STRING_BYTES = "64m"

_SHEET_KEY = ["file_path", "sheet_name"]
_ROW_KEY = [*_SHEET_KEY, "row_no"]


def packed_records(files: DataFrame) -> DataFrame:
    """Decode workbooks from their ``file_bytes``, reading all sheets unless ``only_sheet`` is set."""
    return _decode_parts(
        files.select(
            "file_path", "role", "only_sheet", col("file_bytes").alias("content")
        )
    )


def loose_records(files: DataFrame) -> DataFrame:
    """Decode workbooks from their ``location``. Each large sheet gets a task, which fetches only the bytes it needs."""
    spark = files.sparkSession
    source_cols = ["location", "size_bytes", "only_sheet"]
    part_bytes = get_conf_bytes(spark, PART_BYTES_KEY, DEFAULT_PART_BYTES)
    plan = udf(
        partial(decoding.plan_parts, part_bytes), "array<array<string>>", useArrow=False
    )(*source_cols)
    parts = stage(
        files.select(
            "file_path",
            "role",
            *source_cols,
            posexplode(plan).alias("part_no", "sheets")
        )
    )
    # Each row is tiny but expensive to process, so assign rows to tasks round-robin, largest files first.
    num_tasks = max(min(parts.count(), get_shuffle_partitions(spark)), 1)
    ranked = with_row_number(
        parts, "rank", [desc("size_bytes"), "file_path", "part_no"]
    )
    return _decode_parts(
        ranked.repartitionById(num_tasks, ((col("rank") - 1) % num_tasks).cast("int"))
    )


def finalize_records(records: DataFrame) -> DataFrame:
    """Resolve shared strings in materialized records, and replace corrupt sheets and workbooks with failure records."""
    pending = records.where("is_open")
    if pending.isEmpty():
        return records
    resolved = stage(
        _resolve_shared_strings(
            pending.dropna(subset="string_nos"), pending.dropna(subset="string_no")
        )
    )
    failures = stage(_get_failure_records(records.unionByName(resolved)))
    completed = (
        records.where(~col("is_open").eqNullSafe(True))
        .unionByName(resolved)
        .where("problem IS NULL")
    )

    corrupt_files, _ = prepare_join_side(
        failures.where("sheet_name IS NULL").select("file_path")
    )
    corrupt_sheets, _ = prepare_join_side(failures.select(*_SHEET_KEY))
    valid = completed.join(corrupt_files, "file_path", "left_anti").join(
        corrupt_sheets, _SHEET_KEY, "left_anti"
    )
    return valid.unionByName(failures, allowMissingColumns=True)


def _decode_parts(parts: DataFrame) -> DataFrame:
    string_cache_bytes = get_conf_bytes(
        parts.sparkSession, SHARED_STRING_BYTES_KEY, DEFAULT_SHARED_STRING_BYTES
    )
    return parts.mapInArrow(
        partial(decoding.decode_workbooks, string_cache_bytes), SPARK_RECORD_SCHEMA
    )


def _resolve_shared_strings(
    unresolved: DataFrame, shared_strings: DataFrame
) -> DataFrame:
    """Resolve shared string references in rows and headers, setting ``problem`` if a string is missing."""
    string_lookup = shared_strings.select(
        "file_path", "string_no", col("cells")[0].alias("text")
    )
    references = unresolved.select(
        *_ROW_KEY, explode("string_nos").alias("column", "string_no")
    )
    joined = join_lookup(
        references,
        string_lookup,
        ["file_path", "string_no"],
        "left",
        spread_by=_ROW_KEY,
    )
    by_row = joined.groupBy(*_ROW_KEY).agg(
        map_from_entries(collect_list(struct("column", nullif("text", lit(""))))).alias(
            "texts"
        ),
        F.min(when(isnull("text"), col("string_no"))).alias("absent"),
    )

    def fill_cells(col_name: str) -> Column:
        cells = transform(
            col_name, lambda cell, index: coalesce(cell, try_element_at("texts", index))
        )
        last_non_null = array_max(
            transform(cells, lambda cell, index: when(cell.isNotNull(), index + 1))
        )
        return F.slice(cells, 1, coalesce(last_non_null, lit(0)))

    error_message = concat(
        lit("broken sheet "),
        "sheet_name",
        lit(": there is no shared string "),
        "absent",
    )
    updates = {
        "cells": fill_cells("cells"),
        "headers": fill_cells("headers"),
        "problem": error_message,
    }
    resolved = (
        null_safe_join(unresolved, by_row, _ROW_KEY)
        .withColumns(updates)
        .select(*unresolved.columns)
    )
    return resolved.where("row_no IS NULL OR size(cells) > 0 OR problem IS NOT NULL")


def _get_failure_records(records: DataFrame) -> DataFrame:
    """Return one record per unreadable file, and one per corrupt sheet in the remaining files."""
    failures = (
        records.dropna(subset="problem")
        .groupBy(*_SHEET_KEY, "role")
        .agg(F.min("problem").alias("problem"))
    )
    file_failures = failures.where("sheet_name IS NULL")
    return file_failures.unionByName(
        failures.join(file_failures.select("file_path"), "file_path", "left_anti")
    )
