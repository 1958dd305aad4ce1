"""Read a very large CSV ledger, or a folder of part files, and assign each record a global sequence number.

Files are split into record-aligned blocks, like any loose CSV file. Record offsets are computed from one metadata row
per block, so no text is shuffled. Unlike drop folder ingestion, nothing is quarantined: a malformed record fails the load.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    posexplode_outer,
    raise_error,
    when,
)

from haulshare import filesystem
from haulshare.errors import InputError
from haulshare.operators.ordering import with_running_totals
from haulshare.session import stage
from haulshare.sources import csv_text, loose_files

# Artifacts that Spark and Hadoop write alongside part files: markers, checksums and uncommitted attempts.
_WRITER_ARTIFACT_PATTERN = r"(?s)(?:\A|/)(?:_SUCCESS\z|\.[^/]*\.crc\z|_temporary/|_spark_metadata/|\.spark-staging-)"


def read_records(spark: SparkSession, path: str, layout: Column) -> DataFrame:
    """Read the data records of a UTF-8 CSV file, or of all files under a folder in name order. Each needs a header.

    All part files are read regardless of name; only Spark's writer artifacts are skipped. Returns ``record_no``
    (1-based and contiguous across files), ``layout`` and the ``cells`` array. ``layout`` is an expression over the
    ``headers`` array, evaluated once per block rather than per record. A record that cannot be fully loaded fails the
    job that reads it, reporting its file and record number; see ``errors.explaining_bad_rows``.
    """
    if not filesystem.exists(spark, path):
        raise InputError(f"The ledger is absent: nothing lies at {path}.")
    part_files = (
        loose_files.list_files(spark, path)
        .filter(~col("file_path").rlike(_WRITER_ARTIFACT_PATTERN))
        .filter("size_bytes > 0")
    )
    blocks = stage(loose_files.plan_csv_blocks(part_files))
    read_error = when(isnull("rows"), concat_ws(": ", "file_path", "problem"))
    header_count, error = blocks.agg(count("headers"), F.min(read_error)).first()
    if error is not None:
        raise InputError(f"The ledger is unreadable: {error}.")
    if not header_count:
        raise InputError(f"The ledger is absent: there is no CSV text at {path}.")

    # Any remaining errors are detected again below, where they can be reported with a record number.
    blocks_with_offsets = with_running_totals(
        blocks, ["rows"], ["file_path", "block_start"]
    )
    loaded_blocks = loose_files.with_content(
        blocks_with_offsets.withColumn("problem", lit(None).cast("string"))
    )
    records = loaded_blocks.withColumn("layout", layout).select(
        "*", posexplode_outer(csv_text.extract_raw_records())
    )
    row_in_block = coalesce("pos", lit(0)) + (col("block_start") > 0).cast("int")
    record = col("col")
    numbered_records = records.withColumn("row_no", col("earlier_rows") + row_in_block)

    record_label = when(
        col("row_no") > 0, format_string("record %d of %s", "row_no", "file_path")
    )
    error_prefix = coalesce(
        record_label, concat("file_path", lit(" has a header that"))
    )
    error = coalesce(
        concat(lit("was not read: "), "problem"), csv_text.record_error(record)
    )
    raise_expr = raise_error(
        format_string("The ledger is unreadable: %s %s.", error_prefix, error)
    )
    is_data = when(error.isNotNull(), raise_expr).otherwise(
        record.isNotNull() & (col("row_no") > 0)
    )
    record_no = (col("rows_before") + row_in_block).alias("record_no")
    return numbered_records.filter(is_data).select(
        record_no, "layout", csv_text.cells(record).alias("cells")
    )
