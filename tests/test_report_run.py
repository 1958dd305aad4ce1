"""End-to-end tests for the report job and the CLI."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from haulshare.cli import main
from haulshare.errors import InputError
from haulshare.jobs.asset_month_table import open_asset_month_table
from haulshare.jobs.report_run import run_folder_report, run_report
from haulshare.operators import outliers
from haulshare.operators.frames import as_doubles
from haulshare.plans import reports
from haulshare.sources.tables import CsvTable, Table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_ledger_rows,
    collect_sorted_rows,
    run_reference_sql,
    make_workbook,
    write_tables,
)


def test_report_resumes_after_failure_and_outputs_match_reference_sql(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(outliers, "report_outliers", simulate_failure)
        run_report(spark, odd_dir, str(tmp_path), as_of_year=2025)
    assert not (tmp_path / "manifest").exists()

    manifest = run_report(spark, odd_dir, str(tmp_path), as_of_year=2025).collect()

    totals = {row.output_name: row.control_total for row in manifest}
    assert totals["reprice_export"] == pytest.approx(
        run_reference_sql(odd_dir, "headline_summary")["difference_total"][0].as_py()
    )
    assert len(manifest) == 11
    for name, row_count, _, location in manifest:
        expected = run_reference_sql(odd_dir, name)
        assert row_count == expected.num_rows
        assert [path.name for path in (tmp_path / name).iterdir()] == [
            Path(location).name
        ]
        if name == "reprice_export":
            assert (
                CsvTable(spark, str(tmp_path / name)).read().columns
                == expected.schema.names
            )
        else:
            assert_same_rows(as_doubles(spark.read.parquet(location)), expected)


def test_repaired_ledger_report_deduplicates_charges_and_parses_currency_strings(
    spark, tmp_path
):
    charges = make_ledger_rows(
        [
            {"transaction_amount": "10"},
            {"transaction_amount": "10"},
            {"transaction_amount": "R$ 2,50"},
        ]
    )
    manifest = reports.repaired_ledger_report(
        spark, write_tables(tmp_path, charge_ledger=charges)
    )
    assert (
        manifest.filter("output_name = 'headline_summary'").first().control_total
        == 12.5
    )


def test_missing_or_unreadable_ledger_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="charge_ledger is absent"):
        run_report(spark, str(tmp_path), str(tmp_path / "out"))

    write_tables(tmp_path)
    (tmp_path / "charge_ledger.parquet").write_text(
        "Made up for the test: this is no Parquet."
    )
    with pytest.raises(InputError, match="charge_ledger .* is unreadable"):
        run_report(spark, str(tmp_path), str(tmp_path / "out"))


def test_raw_file_report_applies_cli_options(spark, tmp_path, caplog):
    def read_output(name, *columns):
        return collect_sorted_rows(
            Table(spark, f"{tmp_path}/out/{name}").read().select(*columns)
        )

    rows = [
        ["MONTH_LABEL", "PLACA", "VALOR"],
        ["Maio/2025", "a", 10],
        ["Maio/2025", "b", 20],
        ["sem ano", "a", 5],
    ]
    registry = [["Placa", "FIPE", "Ano Modelo"], ["A", 5000, 2020]]
    (tmp_path / "Rateios_Consolidado.xlsx").write_bytes(
        make_workbook({"MASTER_DATA": rows})
    )
    (tmp_path / "RELATÓRIO DE VEÍCULOS ATIVOS.xlsx").write_bytes(
        make_workbook({"Ativos": registry})
    )
    command = [
        "report",
        "--raw-files",
        "--input",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
        "--as-of-year",
        "2030",
    ]

    tier_args = [
        "--tier",
        "Única",
        "0",
        "",
        "R$ 12,50",
        "--tier",
        "Torta",
        "9",
        "1",
        "1",
    ]
    assert main([*command, *tier_args, "--matching", "LICENSE_PLATE", "^a"]) == 0
    assert "tier 2 (Torta) is rejected: end_below_start" in caplog.text
    assert read_output(
        "headline_summary", "plates", "base_plates", "difference_total"
    ) == [(1, 2, 2.5)]
    assert read_output("fleet_age_report", "mean_age") == [(10,)]

    assert main([*command, "--only", "YEAR", "1999"]) == 0
    assert read_output("headline_summary", "plates", "base_plates") == [(0, 2)]
    assert read_output("detail_table", "license_plate", "difference") == []
    assert len(read_output("manifest", "output_name")) == 11


def test_folder_report_requires_ledger_and_detects_size_change_with_same_mtime(
    spark, tmp_path
):
    def run_and_get_total():
        manifest = run_folder_report(
            spark,
            f"{tmp_path}/drop",
            f"{tmp_path}/out",
            patterns={"ledger_csv": ["*.txt"]},
        )
        return manifest.filter("output_name = 'headline_summary'").first().control_total

    ledger_path = tmp_path / "drop" / "ledger.txt"
    ledger_path.parent.mkdir()
    with pytest.raises(InputError, match="ledger is absent"):
        run_and_get_total()
    for amount in (10, 1000):
        ledger_path.write_text(f"MONTH_LABEL,PLACA,VALOR\nMaio/2025,A,{amount}\n")
        os.utime(ledger_path, (0, 0))
        assert run_and_get_total() == amount


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "monthly_bill: The FAP bill per tractor" in capsys.readouterr().out

    assert (
        main(
            ["query", "monthly_bill", "--input", sample_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert_same_rows(
        Table(spark, str(tmp_path)).read(),
        run_reference_sql(sample_dir, "monthly_bill"),
    )


@pytest.mark.parametrize(
    "command", ["roll-up", "load", "load-csv", "load-workbooks", "sync", "watch"]
)
def test_cli_loads_files(spark, tmp_path, command):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "Rateios_Consolidado.csv").write_text("PLACA\n abc1234 \n")

    assert (
        main([command, "--input", f"{tmp_path}/drop", "--output", f"{tmp_path}/out"])
        == 0
    )
    is_ledger = command in ("load", "load-csv")
    table = (
        Table(spark, f"{tmp_path}/out/ledger")
        if is_ledger
        else open_asset_month_table(spark, f"{tmp_path}/out")
    )
    assert collect_sorted_rows(table.read().select("license_plate")) == [("ABC1234",)]


def test_cli_runs_streaming_query(spark, empty_dir, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("charge_ledger", make_ledger_rows([{"model_year": "2020"}])),
        tmp_path / "inbox" / "a.parquet",
    )
    command = [
        "stream",
        "asset-months",
        "--input",
        f"{tmp_path}/inbox",
        "--output",
        f"{tmp_path}/out",
    ]

    assert main(command) == 1
    assert "needs --tables" in capsys.readouterr().err
    assert main([*command, "--tables", empty_dir, "--as-of-year", "2030"]) == 0
    assert "9 a 12 anos" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--view", "busca_quebrada"], "Invalid pattern"),
        (["--view", "nenhuma"], "none of the saved views"),
        (["--tariff", "nowhere"], "'nowhere' is none of"),
        (["--only", "FILIAL", "norte"], "none of the fields"),
    ],
)
def test_cli_reports_invalid_options(
    spark, sample_dir, tmp_path, capsys, options, message
):
    assert (
        main(["report", "--input", sample_dir, "--output", str(tmp_path), *options])
        == 1
    )
    assert message in capsys.readouterr().err
