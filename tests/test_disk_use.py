"""Test that shuffle data and output files for large ledgers stay compact without data loss."""

import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, struct

from haulshare.jobs.file_load import load_consolidated_csv
from haulshare.operators import asset_months
from haulshare.operators.codebook import Codebook
from haulshare.operators.frames import as_doubles, local_table
from haulshare.session import TASK_BYTES_KEY
from haulshare.sources.fleet import REPORT_YEAR, Fleet
from haulshare.sources.tables import CsvTable
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    run_reference_sql,
)

SMALL_TASKS_CONF = {TASK_BYTES_KEY: "16k"}


@pytest.mark.parametrize("known", [0, 6])
def test_codebook_round_trips_and_inlines_only_unknown_or_long_values(spark, known):
    labels = [
        ("Alfa", "A1"),
        ("Alfa", None),
        (None, "Alfa"),
        (None, None),
        ("", " "),
        ("x" * 999, ""),
        ("Rara", "R1"),
    ]
    rows = [
        (row_id, *label, [None, 0.0, 2020.0][row_id % 3])
        for row_id, label in enumerate(labels)
    ]
    df = local_table(spark, rows, "id int, brand string, model string, year double")
    codebook = Codebook(df.filter(col("id") < known), [["brand", "model"], ["year"]])

    encoded_df = codebook.encode(df)

    payload = str(encoded_df.collect())
    assert (
        "Rara" in payload
        and "x" * 999 in payload
        and ("Alfa" in payload) == ("2020" in payload) == (not known)
    )
    assert collect_sorted_rows(
        codebook.decode(encoded_df).select(*df.columns)
    ) == collect_sorted_rows(rows)


def test_large_rollup_excludes_labels_from_shuffle_and_prunes_unused_columns(
    spark, odd_dir, capsys
):
    with session_settings(spark, SMALL_TASKS_CONF):
        asset_months_df = Fleet(spark, odd_dir, REPORT_YEAR).asset_months()

    asset_months_df.explain("formatted")
    [shuffled_columns] = re.findall(
        r"\) Exchange\nInput (.*current_payment.*)\n.*REPARTITION",
        capsys.readouterr().out,
    )
    assert not re.search("month_label|entry_type|equipment_|year#", shuffled_columns)
    asset_months_df.select(*asset_months.MONEY_COLUMNS).explain("formatted")
    assert not re.search("ReadSchema.*equipment_model", capsys.readouterr().out)
    assert_same_rows(
        as_doubles(asset_months_df), run_reference_sql(odd_dir, "asset_month_build")
    )


def test_large_rollup_respects_custom_ordering_and_grouping_columns(spark, odd_dir):
    fleet = Fleet(spark, odd_dir)
    custom_order = struct(col("row_seq") % 3, -col("row_seq"))

    def build_rollup():
        return asset_months.build(
            fleet.ledger(),
            fleet.registry(),
            REPORT_YEAR,
            custom_order,
            ["fund", "entry_type"],
        )

    with session_settings(spark, SMALL_TASKS_CONF):
        large_rollup_df = build_rollup()
    assert collect_sorted_rows(large_rollup_df) == collect_sorted_rows(build_rollup())


def test_csv_round_trips_decimals_without_zero_padding(spark, tmp_path):
    texts = [
        "0.0",
        "350.0",
        "-1378.27",
        "0.000001",
        "100.1001",
        "1234567890123456789012.123456",
        "",
    ]
    rows = [
        (row_id, Decimal(text) if text else None, "1.500")
        for row_id, text in enumerate(texts)
    ]
    df = local_table(spark, rows, "id int, `net.amount` decimal(28, 6), label string")

    stored_df = CsvTable(spark, str(tmp_path)).replace(df.coalesce(1))

    [csv_path] = tmp_path.glob("*/*.csv")
    assert csv_path.read_text().split() == [
        "id,net.amount,label",
        *(f"{n},{text},1.500" for n, text in enumerate(texts)),
    ]
    assert stored_df.dtypes == df.dtypes and sorted(stored_df.collect()) == rows


def test_consolidated_ledger_uses_zstd_compression(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text("PLACA,VALOR\nAAA1111,1.5\n")
    [charge] = load_consolidated_csv(
        spark, f"{tmp_path}/ledger.csv", f"{tmp_path}/out"
    ).collect()

    footers = map(pq.read_metadata, tmp_path.glob("out/ledger/*/*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert (charge.record_no, charge.license_plate, charge.transaction_amount) == (
        1,
        "AAA1111",
        1.5,
    )
