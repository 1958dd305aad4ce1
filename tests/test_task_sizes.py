"""Test that task counts scale with ledger size without changing the results."""

import re

import pytest

from haulshare.jobs.asset_month_table import AssetMonthTable
from haulshare.operators import composition, joins, plate_bitmaps
from haulshare.operators.frames import as_doubles
from haulshare.operators.view_index import build_rule_table
from haulshare.operators.views import SCENARIO_VIEW_KEY, WEIGHT, ScenarioViews
from haulshare.plans import charges, pricing, quality, reports
from haulshare.session import TASK_BYTES_KEY, stage
from haulshare.sources.fleet import Fleet
from tests.support import (
    assert_same_rows,
    make_ledger_rows,
    session_settings,
    run_reference_sql,
    write_tables,
)

TASK_COUNT = 24


@pytest.fixture
def large_dir(spark, tmp_path):
    """Write a ledger with null-plate skew and duplicates, and set a task size that needs over ``TASK_COUNT`` tasks."""
    rows = [
        {
            "license_plate": f"AAA{n % 199:04}" if n % 3 else None,
            "month_label": ["Janeiro/2025", "Maio/2024", "sem data", None][n % 4],
            "transaction_amount": str(n),
            "equipment_value": str(n % 7 * 90_000),
            "model_year": [None, "0", "2019", "2021", "2010"][n % 5],
            "fund": [None, "FAP", "DPA"][n % 11 % 3],
        }
        for n in range(900)
    ]
    ledger = make_ledger_rows(rows + rows[:20] + rows[:1] * 200)
    tiers = [(1, "flat", "all", "0", None, "400")]
    input_dir = write_tables(tmp_path, charge_ledger=ledger, tariff_tiers=tiers)
    with session_settings(
        spark,
        {
            TASK_BYTES_KEY: str(
                (tmp_path / "charge_ledger.parquet").stat().st_size // TASK_COUNT
            )
        },
    ):
        yield input_dir


def min_partition_count(key, df, capsys):
    df.explain("formatted")
    return min(
        map(
            int,
            re.findall(
                rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION",
                capsys.readouterr().out,
            ),
        )
    )


def test_asset_month_bucket_count_scales_with_ledger_size(spark, large_dir):
    months_df = charges.asset_month_build(spark, large_dir)
    assert len(months_df.inputFiles()) > TASK_COUNT - 4
    assert_same_rows(months_df, run_reference_sql(large_dir, "asset_month_build"))


def test_asset_months_are_aggregated_before_applying_tariffs(spark, large_dir):
    fleet = Fleet(spark, large_dir)
    views = ScenarioViews(
        stage(fleet.priced().coalesce(1)),
        fleet.tariffs(),
        build_rule_table(spark, {"all": []}),
    )
    detail_df = views.rows()
    fund_totals = views.sums("fund").collect()

    assert (
        len(fund_totals) <= 6
        and sum(row[WEIGHT] for row in fund_totals) == detail_df.count() > 300
    )
    ranked_df = composition.rank_models(
        views.model_tallies(), by=SCENARIO_VIEW_KEY, weight=WEIGHT
    )
    assert_same_rows(ranked_df, composition.top_models(detail_df, by=SCENARIO_VIEW_KEY))


def test_plate_ranking_partition_count_scales_with_ledger_size(
    spark, large_dir, capsys
):
    ranked_df = pricing.most_affected_plates(spark, large_dir)
    assert min_partition_count("license_plate", ranked_df, capsys) > TASK_COUNT
    assert_same_rows(ranked_df, run_reference_sql(large_dir, "most_affected_plates"))


def test_duplicate_detection_partition_count_scales_with_ledger_size(
    spark, large_dir, capsys
):
    duplicates_df = quality.repeated_charges(spark, large_dir)
    assert min_partition_count("month_label", duplicates_df, capsys) > TASK_COUNT
    assert_same_rows(duplicates_df, run_reference_sql(large_dir, "repeated_charges"))


def test_plate_bitmap_shard_count_scales_with_ledger_size(spark, large_dir):
    summaries_df = stage(plate_bitmaps.summarise(Fleet(spark, large_dir).priced()))
    plates = run_reference_sql(large_dir, "asset_month_build")[
        "license_plate"
    ].to_pylist()
    assert summaries_df.select("lane").distinct().count() > TASK_COUNT - 4
    assert_same_rows(
        plate_bitmaps.count_plates(summaries_df), [(len(plates), len(set(plates)))]
    )


def test_ledger_repair_counts_plates_without_deduplicating(
    spark, large_dir, as_if_large, monkeypatch, capsys
):
    original_checkpoint = joins.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(joins, "checkpoint", explain_and_checkpoint)
    assert_same_rows(
        charges.ledger_repair(spark, large_dir),
        run_reference_sql(large_dir, "ledger_repair"),
    )
    plans = capsys.readouterr().out
    assert "license_plate" in plans and "posted_at" not in plans


def test_merged_rows_are_not_reshuffled_on_write(
    spark, large_dir, tmp_path, monkeypatch
):
    fleet = Fleet(spark, large_dir)
    asset_months = AssetMonthTable(spark, f"{tmp_path}/months", 2025)
    asset_months.merge(fleet.ledger().filter("row_seq < 100"), fleet.registry(), 0)
    shuffled_row_counts = []
    original_in_buckets = asset_months.table._in_buckets

    def record_row_count(df, bucket_count):
        shuffled_row_counts.append(df.count())
        return original_in_buckets(df, bucket_count)

    monkeypatch.setattr(asset_months.table, "_in_buckets", record_row_count)
    with session_settings(spark, {TASK_BYTES_KEY: "8k"}):
        asset_months.merge(fleet.ledger().filter("row_seq >= 100"), fleet.registry(), 1)
    assert shuffled_row_counts == [0]
    assert_same_rows(
        as_doubles(asset_months.read()),
        run_reference_sql(large_dir, "asset_month_build"),
    )


def test_export_task_count_scales_with_ledger_size(spark, large_dir):
    export_df = reports.reprice_export(spark, large_dir)
    assert len(export_df.inputFiles()) > TASK_COUNT - 4
    assert_same_rows(export_df, run_reference_sql(large_dir, "reprice_export"))
