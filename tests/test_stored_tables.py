"""Tests for stored tables and the jobs that merge into them."""

import re
from pathlib import Path

import pytest

from haulshare.errors import InputError
from haulshare.jobs.asset_month_table import (
    AssetMonthTable,
    build_asset_months,
    open_asset_month_table,
    read_asset_months,
)
from haulshare.jobs.cost_inputs import sync_cost_inputs
from haulshare.jobs.restatement import RegistryRestatement
from haulshare.operators import composition, revenue
from haulshare.operators.frames import as_doubles, local_table
from haulshare.operators.tariffs import reprice
from haulshare.plans import charges
from haulshare.session import BUCKET_BYTES_KEY, stage
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import CsvTable, KeyedTable, Table
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    make_ledger_rows,
    read_rows,
    collect_sorted_rows,
    session_settings,
    run_reference_sql,
    write_tables,
)


def test_replace_exposes_only_last_successful_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(5))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )

    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.replace(spark.range(1))) == [(0,)]


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for batch_id in ("2025-1", 1, 1, "2025-1"):
        table.append(spark.range(1), batch_id)

    assert table.read().count() == 2
    with pytest.raises(InputError, match="batch id"):
        table.append(spark.range(1), "../elsewhere")


def test_keyed_table_upserts_and_deletes_are_idempotent_per_batch(spark, tmp_path):
    def apply_batch(batch_id, keys, rows):
        keys = local_table(spark, list(zip(keys)), "key string")
        rows = local_table(spark, rows, "key string, n int")
        KeyedTable(spark, f"{tmp_path}/a=b [1]", "key").replace_keys(
            keys, rows, batch_id
        )
        return collect_sorted_rows(
            KeyedTable(spark, f"{tmp_path}/a=b [1]", "key").read()
        )

    assert apply_batch(0, "", []) == []
    assert apply_batch(1, "abc", [("a", 1), ("a", 2), ("b", 1), ("c", 1)]) == [
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]
    assert (
        apply_batch(2, "ab", [("a", 3)])
        == apply_batch(1, "c", [])
        == apply_batch(3, "", [])
        == [("a", 3), ("c", 1)]
    )
    assert apply_batch(4, "ac", []) == []


def test_bucket_count_scales_with_table_size_and_upsert_rewrites_only_affected_buckets(
    spark, tmp_path, capsys
):
    def count_written_buckets():
        return len(list(Path(table.location().removeprefix("file:")).glob("bucket=*")))

    table = KeyedTable(spark, str(tmp_path), "id")
    single_key_df = spark.range(7, 8)
    with session_settings(spark, {BUCKET_BYTES_KEY: "8k"}):
        table.replace(stage(spark.range(12_000)))
        initial_bucket_count = count_written_buckets()
        table.replace_keys(spark.range(40_000), spark.range(40_000), "grown")
        table.replace_keys(single_key_df, single_key_df, "spread")
        assert count_written_buckets() > 2 * initial_bucket_count > 8
        table.replace_keys(single_key_df, single_key_df.union(single_key_df), "small")

    assert (
        count_written_buckets(),
        table.read().count(),
        collect_sorted_rows(table.read_keys(single_key_df)),
    ) == (1, 40_001, [(7,), (7,)])
    table.read_keys(single_key_df).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*bucket#\d+ = \d+-of-", capsys.readouterr().out
    )


def test_reports_on_stored_asset_months_do_not_shuffle_by_plate(
    spark, odd_dir, tmp_path, capsys
):
    build_asset_months(spark, odd_dir, f"{tmp_path}/it's [100%]", as_of_year=1999)
    priced_df = reprice(
        read_asset_months(
            open_asset_month_table(spark.newSession(), f"{tmp_path}/it's [100%]"),
            as_of_year=2025,
        )
    )

    for name, report in {
        "headline_summary": revenue.headline,
        "fleet_age_report": composition.fleet_age,
    }.items():
        report(priced_df).explain()
        plan = capsys.readouterr().out
        assert "Bucketed: true" in plan and "partitioning(license_plate" not in plan
        assert_same_rows(
            as_doubles(report(priced_df)), run_reference_sql(odd_dir, name)
        )
    assert spark.catalog.listTables() == []


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    rows = [
        (text, text)
        for text in (None, "", " a ", '"', "a\\", "#a", "a,b", "a\r\nb", "\r", "ação")
    ]
    table = CsvTable(spark, str(tmp_path))
    assert_same_rows(
        table.replace(local_table(spark, rows, "first string, last string")), rows
    )


def test_merging_late_charges_matches_full_rebuild(spark, odd_dir, tmp_path):
    tables = {
        name: read_rows(odd_dir, name)
        for name in ("charge_ledger", "registry_sheets", "registry_rows")
    }
    tables["charge_ledger"] = [
        charge
        for charge in tables["charge_ledger"]
        if (charge["posted_at"] or SAMPLE_TIMESTAMP) < charges.LATE_BATCH_SINCE
    ]
    old_rows = {
        row[:2]: row
        for row in collect_sorted_rows(
            run_reference_sql(write_tables(tmp_path, **tables), "asset_month_build")
        )
    }
    expected = [
        (
            *row,
            (
                "inserted"
                if row[:2] not in old_rows
                else "unchanged" if old_rows[row[:2]] == row else "updated"
            ),
        )
        for row in collect_sorted_rows(run_reference_sql(odd_dir, "asset_month_build"))
    ]

    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(charges.asset_month_upsert(spark, odd_dir), expected)


def test_late_value_without_month_restates_only_affected_plate(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        charge_ledger=make_ledger_rows(
            [
                {"license_plate": "A", "transaction_amount": "10"},
                {"license_plate": "B", "transaction_amount": "20"},
                {"license_plate": "A", "month_label": None, "equipment_value": "100"},
            ]
        ),
        registry_sheets=[(1, "a.xlsx", "a", ["Placa", "FIPE"], SAMPLE_TIMESTAMP)],
        registry_rows=[(1, 2, ["A", "900"])],
    )
    fleet = Fleet(spark, input_dir)
    table = AssetMonthTable(spark, str(tmp_path / "table"))
    for batch_id, condition in (
        (1, "row_seq < 3"),
        (2, "row_seq = 3"),
        (1, "row_seq < 3"),
    ):
        table.merge(fleet.ledger().filter(condition), fleet.registry(), batch_id)

    merged_df = table.read_with_changes(2).select(
        "license_plate", "current_payment", "equipment_value", "change_kind"
    )
    assert collect_sorted_rows(merged_df) == [
        ("A", 10, 100, "updated"),
        ("B", 20, 0, "unchanged"),
    ]
    assert collect_sorted_rows(table.movements(2)) == [
        ("Janeiro/2025", -1, 10, 900),
        ("Janeiro/2025", 1, 10, 100),
    ]


def test_registry_change_restatement_matches_full_rebuild(spark, odd_dir, tmp_path):
    def build_reference_rows(name, include_sheet):
        tables = {
            table: read_rows(odd_dir, table)
            for table in ("charge_ledger", "registry_sheets", "registry_rows")
        }
        tables["registry_sheets"] = [
            sheet
            for sheet in tables["registry_sheets"]
            if include_sheet(sheet["modified_at"])
        ]
        input_dir = write_tables(tmp_path / name, **tables)
        columns = [
            "month_label",
            "license_plate",
            "equipment_value",
            "fleet_age",
            "simulated_payment",
        ]
        months = run_reference_sql(input_dir, "asset_month_build")
        prices = run_reference_sql(input_dir, "priced_months").select(columns)
        return zip(
            collect_sorted_rows(months), collect_sorted_rows(prices), strict=True
        )

    old = build_reference_rows(
        "old", lambda modified_at: modified_at < charges.NEW_SHEETS_SINCE
    )
    new = build_reference_rows(
        "new", lambda modified_at: modified_at >= charges.SHEETS_WITHDRAWN_BEFORE
    )
    expected = [
        (
            *row,
            float(value),
            age,
            float(new_priced_row[-1] - fee),
            "unchanged" if row == old_row else "updated",
        )
        for (old_row, (*_, value, age, fee)), (row, new_priced_row) in zip(
            old, new, strict=True
        )
    ]

    assert {row[-1] for row in expected} == {"updated", "unchanged"}
    assert_same_rows(charges.registry_change_restatement(spark, odd_dir), expected)


def test_restatement_recovers_from_partial_failure_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    input_dir = write_tables(
        tmp_path / "input",
        charge_ledger=make_ledger_rows(
            [{"license_plate": "A"}, {"license_plate": "B"}]
        ),
        registry_sheets=[(1, "a.xlsx", "a", ["Placa", "FIPE"], SAMPLE_TIMESTAMP)],
        registry_rows=[(1, 2, ["A", "900"]), (1, 3, ["B", "700"])],
    )
    fleet = Fleet(spark, input_dir)
    failing_job = RegistryRestatement(spark, str(tmp_path / "tables"))
    failing_job.start(fleet.ledger(), fleet.registry())
    monkeypatch.setattr(failing_job.master, "replace", fail_write)
    with pytest.raises(OSError, match="stopped"):
        failing_job.apply(fleet.registry().filter("license_plate = 'B'"))

    job = RegistryRestatement(spark, str(tmp_path / "tables"))
    registry_a_df = fleet.registry().filter("license_plate = 'A'")
    job.apply(registry_a_df)
    written_paths = set(tmp_path.rglob("*"))
    job.apply(registry_a_df)

    assert collect_sorted_rows(
        job.asset_months.read().select("license_plate", "equipment_value")
    ) == [("A", 900), ("B", 0)]
    assert set(tmp_path.rglob("*")) == written_paths


def test_sync_cost_inputs_is_idempotent(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "input",
        charge_ledger=make_ledger_rows(
            [{"month_label": "kept"}, {"month_label": "added"}, {"month_label": "N/A"}]
        ),
        cost_inputs=[("kept", 4, None, 2.0), ("dropped", 1, 1.0, 1.0)],
    )
    fleet = Fleet(spark, input_dir)
    table = Table(spark, str(tmp_path / "costs"))
    table.replace(fleet.table("cost_inputs"))
    sync_cost_inputs(table, fleet.ledger())
    location = table.location()

    assert {
        row.sync_action for row in sync_cost_inputs(table, fleet.ledger()).collect()
    } == {"kept"}
    assert table.location() == location
    assert collect_sorted_rows(table.read()) == [
        ("added", 0, 0.0, 0.0),
        ("kept", 4, 0.0, 2.0),
    ]
