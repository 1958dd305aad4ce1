"""Test the combined summary tables for all tariffs and views against a standalone report for one pair."""

import pytest
from pyspark.sql.functions import col

from haulshare.cli import main
from haulshare.jobs.scenario_reports import SUMMARY_TABLES, run_scenario_reports
from haulshare.operators import outliers
from haulshare.operators.frames import as_doubles
from haulshare.plans import reports
from haulshare.sources.tables import Table
from tests.support import assert_same_rows, run_reference_sql


def test_run_resumes_after_failure_and_reports_every_scenario_view_pair(
    spark, odd_dir, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    def read_output(run, name):
        return as_doubles(Table(spark, f"{tmp_path}/{run}/{name}").read())

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(outliers, "report_outliers", simulate_failure)
        run_scenario_reports(spark, odd_dir, f"{tmp_path}/all", 2025)
    assert not (tmp_path / "all" / "manifest").exists()
    manifest = {
        row[:3]: row[3:5]
        for row in run_scenario_reports(
            spark, odd_dir, f"{tmp_path}/all", 2025
        ).collect()
    }
    assert all(
        len(list((tmp_path / "all" / name).iterdir())) == 1 for name in SUMMARY_TABLES
    )

    summary = [
        row
        for row in reports.scenario_view_summary(spark, odd_dir).collect()
        if row.status != "rejected"
    ]
    assert len(manifest) == 7 * len(summary)
    assert_same_rows(
        read_output("all", "headline_summary"),
        [(*row[:2], *row[4:-1]) for row in summary],
    )
    assert_same_rows(
        read_output("all", "tier_resets"),
        [row[:2] for row in summary if row.tiers_reset],
    )
    assert {
        row.view_name for row in read_output("all", "rejected_views").collect()
    } == {"busca_quebrada", "dangling"}
    assert (
        read_output("all", "rejected_tiers").count()
        == run_reference_sql(odd_dir, "tier_validation")["match_order"].null_count
    )
    assert [manifest["odd", "selecao_vazia", name] for name in SUMMARY_TABLES] == [
        (1, 0),
        *[(0, 0)] * 6,
    ]

    reset_pairs = (row[:2] for row in summary if row.tiers_reset)
    scenario, view = max(
        reset_pairs, key=lambda pair: manifest[*pair, "outlier_report"]
    )
    options = ["--tariff", scenario, "--view", view, "--as-of-year", "2025"]
    assert (
        main(["report", "--input", odd_dir, "--output", f"{tmp_path}/one", *options])
        == 0
    )
    standalone_manifest = {
        row[0]: row[1:3] for row in read_output("one", "manifest").collect()
    }
    for name in SUMMARY_TABLES:
        expected = read_output("one", name)
        pair_filter = (col("scenario") == scenario) & (col("view_name") == view)
        assert_same_rows(
            read_output("all", name).filter(pair_filter).select(*expected.columns),
            expected,
        )
        assert standalone_manifest[name][0] > 0 and manifest[
            scenario, view, name
        ] == pytest.approx(standalone_manifest[name])
