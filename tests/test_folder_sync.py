"""Keeping asset-months in step with a changing drop folder. The broken files in here are made up for the tests."""

import os

import pytest

from haulshare.cli import main
from haulshare.jobs.folder_sync import FolderSync
from haulshare.jobs.report_run import run_folder_report
from haulshare.sources.tables import Table
from tests.support import assert_same_rows, collect_sorted_rows, make_workbook

LEDGER = "Rateios_Consolidado"
HEADER = "MONTH_LABEL,PLACA,VALOR,Valor Equipamento\n"
RESULT_COLUMNS = ("license_plate", "month_label", "current_payment", "equipment_value")


@pytest.fixture
def drop(tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / f"_{LEDGER}_stays.csv").write_text(
        f"{HEADER}m1,A,10,\nm1,B,20,\nm1,C,30,300\n"
    )
    (drop_dir / f".{LEDGER}_goes.csv").write_text(f"{HEADER}m2,A,1,900\n")
    (drop_dir / f"{LEDGER}_mended.csv").write_text("")
    (drop_dir / "Base_Veiculos_Unificada.xlsx").write_bytes(
        make_workbook({"a": [["Placa", "FIPE"], ["B", 500]]})
    )
    return drop_dir


def test_syncs_added_corrected_replaced_and_deleted_files(spark, drop, tmp_path):
    output_dir = tmp_path / "out"
    sync = FolderSync(spark, str(output_dir))
    assert {row.change_kind for row in sync.sync_folder(str(drop)).collect()} == {
        "inserted"
    }
    assert collect_sorted_rows(sync.quarantine.read().select("file_path")) == [
        (f"{LEDGER}_mended.csv",)
    ]

    (drop / f".{LEDGER}_goes.csv").unlink()
    original_stat = (drop / f"{LEDGER}_mended.csv").stat()
    (drop / f"{LEDGER}_mended.csv").write_text(f"{HEADER}m3,D,4,\n")
    os.utime(
        drop / f"{LEDGER}_mended.csv",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    (drop / "Base_Veiculos_Unificada.xlsx").write_bytes(
        make_workbook({"a": [["Placa", "FIPE"], ["B", 50]]})
    )
    sync = FolderSync(spark, str(output_dir))

    assert collect_sorted_rows(
        sync.sync_folder(str(drop)).select(*RESULT_COLUMNS, "change_kind")
    ) == [
        ("A", "m1", 10, 0, "updated"),
        ("A", "m2", 1, 900, "deleted"),
        ("B", "m1", 20, 50, "updated"),
        ("C", "m1", 30, 300, "unchanged"),
        ("D", "m3", 4, 0, "inserted"),
    ]
    assert sync.quarantine.read().isEmpty()
    assert collect_sorted_rows(sync.master.read()) == [("B", 50, None, None)]
    source_paths = {row.file_path for row in sync.charges.read().collect()}
    assert source_paths == {f"_{LEDGER}_stays.csv", f"{LEDGER}_mended.csv"}
    affected_keys = {key for row in sync.touched.read().collect() for key in row}
    assert affected_keys >= {"A", "B", "D"} and not affected_keys & {
        "C",
        f"_{LEDGER}_stays.csv",
    }

    paths_before = set(output_dir.rglob("*"))
    assert [row.change_kind for row in sync.sync_folder(str(drop)).collect()] == [
        "unchanged"
    ] * 4
    assert set(output_dir.rglob("*")) == paths_before


def test_reverting_file_changes_after_interrupted_sync_restores_original_rows(
    spark, drop, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("stopped")

    sync = FolderSync(spark, str(tmp_path / "out"))
    expected = collect_sorted_rows(sync.sync_folder(str(drop)).select(*RESULT_COLUMNS))
    (drop / f"{LEDGER}_briefly.csv").write_text(f"{HEADER}m1,C,5,7000\nm1,E,5,\n")
    moved_path = (drop / f".{LEDGER}_goes.csv").rename(tmp_path / "away")
    monkeypatch.setattr(sync.files, "replace", crash)
    with pytest.raises(OSError, match="stopped"):
        sync.sync_folder(str(drop))

    (drop / f"{LEDGER}_briefly.csv").unlink()
    moved_path.rename(drop / f".{LEDGER}_goes.csv")
    resumed_sync = FolderSync(spark, str(tmp_path / "out"))
    resumed_sync.sync_folder(str(drop))
    assert collect_sorted_rows(resumed_sync.read().select(*RESULT_COLUMNS)) == expected


def test_new_year_recomputes_ages_and_synced_report_matches_folder_report(
    spark, tmp_path
):
    drop_dir = tmp_path / "drop"
    sync_dir = str(tmp_path / "kept")
    drop_dir.mkdir()
    for year, plate in ((2025, "A"), (2026, "B")):
        (drop_dir / f"{LEDGER}_{plate}.csv").write_text(
            f"MONTH_LABEL,PLACA,VALOR,Ano Modelo\nMaio/2025,{plate},7,2020\n"
        )
        synced_df = FolderSync(spark, sync_dir, year).sync_folder(str(drop_dir))
    ages_df = synced_df.select(
        "license_plate", "fleet_age", "age_bucket", "change_kind"
    )
    assert collect_sorted_rows(ages_df) == [
        ("A", 6, "6 a 8 anos", "unchanged"),
        ("B", 6, "6 a 8 anos", "inserted"),
    ]

    expected = run_folder_report(
        spark, str(drop_dir), f"{tmp_path}/direct", as_of_year=2030
    ).collect()
    drop_dir.rename(tmp_path / "gone")
    assert (
        main(
            [
                "report",
                "--kept",
                "--input",
                sync_dir,
                "--output",
                f"{tmp_path}/report",
                "--as-of-year",
                "2030",
            ]
        )
        == 0
    )

    manifest = Table(spark, f"{tmp_path}/report/manifest").read().collect()
    assert_same_rows([row[:3] for row in manifest], [row[:3] for row in expected])
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/report/fleet_age_report")
        .read()
        .select("plates", "mean_age")
    ) == [(2, 10)]
