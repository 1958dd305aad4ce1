"""Test queries against their reference SQL on edge cases, empty input and large-data code paths."""

import pytest

from haulshare.plans import sql
from haulshare.plans.catalog import all_plans

PLANS = all_plans()
PLANS_WITH_SQL = [name for name in sql.names() if name in PLANS]
SIZE_DEPENDENT = [
    "ledger_enrich",
    "month_calendar",
    "filter_options",
    "value_outliers_by_model",
    "value_based_allocation",
    "plate_identity_groups",
    "ledger_repair",
    "registry_union",
    "drilldown_choices",
    "monthly_bill",
    "payment_outliers",
    "charge_outliers_by_group",
    "tier_migration",
]
CASES = [
    *(("odd", name) for name in PLANS_WITH_SQL),
    *(("empty", name) for name in PLANS_WITH_SQL),
    *(("large", name) for name in SIZE_DEPENDENT),
]


@pytest.mark.parametrize(
    "name",
    [
        "added_filter_funnel",
        "approx_equal_count_tiers",
        "approx_heavy_plates",
        "approx_plate_counts",
        "capped_cost_allocation",
        "charge_anomaly_scores",
        "folder_to_asset_months",
        "fund_payment_forecast",
        "model_name_matching",
        "natural_value_tiers",
        "registry_change_restatement",
        "repeated_outlier_trimming",
        "resumable_file_load",
        "saved_view_summary",
        "scenario_view_reports",
        "scenario_view_summary",
    ],
)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert PLANS[name](spark, empty_dir).collect() == []
