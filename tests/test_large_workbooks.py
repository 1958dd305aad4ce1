"""Tests for reading large workbooks with bounded task memory. All malformed sheets and files here are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id, substring_index

from haulshare.errors import InputError
from haulshare.jobs.file_load import load_consolidated_workbooks
from haulshare.sources import decoding, workbooks
from haulshare.sources.drop_folder import DecodedFiles, read_files
from haulshare.sources.tables import Table
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    make_workbook,
)

LEDGER = "Rateios_Consolidado"
BASE = "Base_Veiculos_Unificada"
SMALL_TASKS_CONF = {
    "spark.sql.sources.binaryFile.maxLength": "1000",
    workbooks.PART_BYTES_KEY: "1",
    workbooks.SHARED_STRING_BYTES_KEY: "100",
}


def shared_string_rows_xml(*rows):
    """Build worksheet row XML from rows of shared string indices."""
    return "".join(
        "<row>" + "".join(f'<c t="s"><v>{index}</v></c>' for index in row) + "</row>"
        for row in rows
    )


def strings(*texts):
    return "".join(f"<si><t>{text}</t></si>" for text in texts)


def test_loads_workbook_over_binary_file_limit_and_discards_rows_of_failed_sheets(
    spark, tmp_path
):
    shared_strings = strings("Placa", "A", "FIPE", "B", "500", "900", "")
    sheets = {
        "good": shared_string_rows_xml([0, 2, 6], [1, 4], [6, 6], [3, 4, 6]),
        "breaks late": shared_string_rows_xml([0, 2], *[[1, 5]] * 6000) + "<row>",
        "lacks a string": shared_string_rows_xml([0, 2], [3, 5], [1, 7]),
    }
    charges = [
        ["MONTH_LABEL", "PLACA", "VALOR"],
        *(["m1", plate, 1] for plate in "AB" * 3000),
    ]
    (tmp_path / f"{LEDGER}.xlsx").write_bytes(
        make_workbook({"notes": "<row>", "MASTER_DATA": charges})
    )
    (tmp_path / f"{BASE}.xlsx").write_bytes(make_workbook(sheets, shared_strings))
    truncated_strings_workbook = make_workbook(
        dict.fromkeys("ab", shared_string_rows_xml([0, 2], [3, 5])),
        shared_strings * 999 + "<",
    )
    (tmp_path / f"{BASE}_cut.xlsx").write_bytes(truncated_strings_workbook)

    with session_settings(spark, SMALL_TASKS_CONF):
        registry_file_df = read_files(spark, str(tmp_path)).filter(
            col("file_path") == f"{BASE}.xlsx"
        )
        records_df = workbooks.loose_records(
            registry_file_df.selectExpr(
                "*", "'registry' AS role", "string(NULL) AS only_sheet"
            )
        )
        assert (
            records_df.dropna(subset="sheet_name")
            .select(spark_partition_id())
            .distinct()
            .count()
            == 3
        )
        asset_months_df = load_consolidated_workbooks(
            spark, str(tmp_path), f"{tmp_path}/out"
        )

    actual_df = asset_months_df.select(
        "license_plate", "current_payment", "equipment_value"
    )
    assert collect_sorted_rows(actual_df) == [("A", 3000, 500), ("B", 3000, 500)]
    stored_dfs = [
        Table(spark, f"{tmp_path}/out/{name}").read()
        for name in ("ledger", "registry_master")
    ]
    assert [df.count() for df in stored_dfs] == [6000, 2]
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine").read()
    assert collect_sorted_rows(
        quarantine_df.select(
            "file_path", "sheet_name", substring_index("reason", " ", 2)
        )
    ) == [
        (f"{BASE}.xlsx", "breaks late", "broken sheet"),
        (f"{BASE}.xlsx", "lacks a string", "broken sheet"),
        (f"{BASE}_cut.xlsx", None, "unreadable workbook:"),
    ]


def test_shared_string_join_matches_in_memory_lookup(spark, sample_dir):
    roles = ["registry", "ledger_workbook"]
    in_memory = DecodedFiles(read_files(spark, sample_dir), roles)
    with session_settings(spark, SMALL_TASKS_CONF):
        joined = DecodedFiles(read_files(spark, sample_dir), roles)

    for get_output in (
        DecodedFiles.registry_rows,
        DecodedFiles.ledger_rows,
        DecodedFiles.outcomes,
    ):
        assert_same_rows(
            get_output(joined).drop("reason"), get_output(in_memory).drop("reason")
        )


def test_task_memory_does_not_grow_with_sheet_size_or_shared_strings(tmp_path):
    def measure_peak_bytes(num_rows):
        content = make_workbook(
            {"a": shared_string_rows_xml(*zip(range(num_rows)))},
            strings(*range(num_rows)),
        )
        (tmp_path / "a.xlsx").write_bytes(content)
        file_metadata = {
            "location": f"file:{tmp_path}/a.xlsx",
            "size_bytes": len(content),
        }
        input_batch = pa.RecordBatch.from_pylist(
            [{"file_path": "", "role": "", "only_sheet": None} | file_metadata]
        )
        tracemalloc.start()
        assert (
            sum(
                len(batch["row_no"].drop_null())
                for batch in decoding.decode_workbooks(1000, [input_batch])
            )
            == num_rows - 1
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(45_000) < 1.3 * measure_peak_bytes(15_000)


def test_missing_or_unreadable_ledger_workbook_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="ledger is absent"):
        load_consolidated_workbooks(spark, str(tmp_path), f"{tmp_path}/out")

    (tmp_path / f"{LEDGER}_2.xlsx").write_bytes(
        make_workbook({"MASTER_DATA": '<row r="3"/><row r="2"/>'})
    )
    with pytest.raises(
        InputError,
        match=f"unreadable: {LEDGER}_2.xlsx: broken sheet MASTER_DATA: row 2 follows row 3",
    ):
        load_consolidated_workbooks(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out" / "asset_months").exists()
