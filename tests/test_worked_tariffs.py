"""Tests against hand-calculated results for three vehicles, two tariff scenarios and three saved views."""

from datetime import UTC, date, datetime

import pytest

from haulshare.jobs.ledger_repair import repair_ledger
from haulshare.jobs.registry_table import build_registry_master
from haulshare.operators import outliers
from haulshare.operators.frames import local_table
from haulshare.operators.tariffs import OUT_OF_RANGE, UNVALUED
from haulshare.plans.catalog import all_plans
from haulshare.sources.fleet import Fleet
from haulshare.sources.tables import Table
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    make_ledger_rows,
    collect_sorted_rows,
    write_tables,
)

LOW, HIGH = "Até R$ 300k", "R$ 301k ao Infinito"
JANUARY = "Janeiro/2025"
FEBRUARY = "Fevereiro/2025"
MARCH = "Março/2025"
LATER = datetime(2025, 6, 1, tzinfo=UTC)

# (month label, license plate, transaction amount, equipment value). All charges belong to the FAP fund.
CHARGES = [
    (JANUARY, "A", "100", "100000"),
    (JANUARY, "B", "200", "400000"),
    (FEBRUARY, "A", "40", "100000"),
    (MARCH, "B", "150", "400000"),
    (MARCH, "C", "10", None),
]
TIERS = [
    (1, "overlap", "small", "0", "200000", "50"),
    (2, "overlap", "large", "100000", "", "200"),
    (3, "gap", "small", "0", "100000", "125"),
    (4, "gap", "broken", "x", "", "1"),
]
REGISTRY_ROWS = [
    (1, 2, ["X", "5"]),
    (1, 3, ["Y", "5"]),
    (2, 2, ["9", "X"]),
    (2, 3, ["1", "Y"]),
    (2, 4, ["2", "Z"]),
]
RULES = [
    (1, "small", "EQUIP_VAL_BUCKET", "in", ["small"], None),
    (2, "not large", "EQUIP_VAL_BUCKET", "not in", ["large"], None),
    (4, "early B", "MONTH", "in", [JANUARY], None),
    (3, "early B", "LICENSE_PLATE", "contains", None, "b"),
]

# Query name -> (columns to compare, complete set of expected rows).
EXPECTED_OUTPUTS = {
    "tariff_comparison": (
        "scenario valid_tiers rejected_tiers simulated_total change_pct cheaper dearer unvalued out_of_range",
        [
            ("overlap", 2, 0, 500.0, 0.0, 2, 2, 1, 0),
            ("gap", 1, 1, 250.0, -50.0, 3, 2, 1, 2),
        ],
    ),
    "tier_migration": (
        "scenario from_tier to_tier asset_months plates fee_change",
        [
            ("overlap", LOW, "small", 2, 1, -60.0),
            ("overlap", HIGH, "large", 2, 1, -300.0),
            ("overlap", UNVALUED, UNVALUED, 1, 1, 0.0),
            ("gap", LOW, "small", 2, 1, 90.0),
            ("gap", HIGH, OUT_OF_RANGE, 2, 1, -700.0),
            ("gap", UNVALUED, UNVALUED, 1, 1, 0.0),
        ],
    ),
    "tier_overlap_audit": (
        "tier_seq rows_in_range rows_won rows_hidden revenue",
        [(1, 2, 2, 0, 100.0), (2, 4, 2, 2, 400.0), (3, 2, 2, 0, 250.0)],
    ),
    "break_even_fees": (
        "tier_seq scale_factor break_even_fee",
        [(1, 1.0, 50.0), (2, 1.0, 200.0), (3, 2.0, 250.0)],
    ),
    "most_affected_plates": (
        "scenario license_plate direction plate_rank difference_total",
        [
            ("overlap", "A", "cheaper", 1, -40.0),
            ("overlap", "C", "cheaper", 2, -10.0),
            ("overlap", "B", "dearer", 1, 50.0),
            ("gap", "B", "cheaper", 1, -350.0),
            ("gap", "C", "cheaper", 2, -10.0),
            ("gap", "A", "dearer", 1, 110.0),
        ],
    ),
    "scenario_view_summary": (
        "scenario view_name status tiers_reset asset_months plates base_plates simulated_total out_of_range",
        [
            ("overlap", "small", "ok", False, 2, 1, 3, 100.0, 0),
            ("overlap", "not large", "ok", False, 3, 2, 3, 100.0, 0),
            ("overlap", "early B", "ok", False, 1, 1, 3, 200.0, 0),
            ("gap", "small", "ok", False, 2, 1, 3, 250.0, 0),
            ("gap", "not large", "empty", True, 0, 0, 3, 0.0, 0),
            ("gap", "early B", "ok", False, 1, 1, 3, 0.0, 1),
        ],
    ),
    "added_filter_funnel": (
        "view_name step_no rule_id asset_months plates current_total removed",
        [
            *(
                (view, 0, None, 5, 3, 500.0, 0)
                for view in ("small", "not large", "early B")
            ),
            ("small", 1, 1, 0, 0, 0.0, 5),
            ("not large", 1, 2, 5, 3, 500.0, 0),
            ("early B", 1, 3, 2, 1, 350.0, 3),
            ("early B", 2, 4, 1, 1, 200.0, 1),
        ],
    ),
    "registry_master_upsert": (
        "license_plate equipment_value change_kind",
        [("X", 9.0, "updated"), ("Y", 5.0, "unchanged"), ("Z", 2.0, "inserted")],
    ),
    "monthly_bill": (
        "month_label bill_amount",
        [(JANUARY, 30.0), (FEBRUARY, 0.0), (MARCH, 0.0)],
    ),
    "value_based_allocation": (
        "month_label license_plate allocated_cents",
        [
            (JANUARY, "A", 6000),
            (JANUARY, "B", 24000),
            (FEBRUARY, "A", 4000),
            (MARCH, "B", 16000),
        ],
    ),
    "fleet_turnover": (
        "month_start active joined returned dropped",
        [
            (date(2025, 1, 1), 2, 2, 0, 0),
            (date(2025, 2, 1), 1, 0, 0, 1),
            (date(2025, 3, 1), 2, 1, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    columns = ("month_label", "license_plate", "transaction_amount", "equipment_value")
    return write_tables(
        tmp_path_factory.mktemp("tariffs"),
        charge_ledger=make_ledger_rows(
            dict(zip(columns, charge, strict=True), fund="FAP") for charge in CHARGES
        ),
        tariff_tiers=TIERS,
        filter_rules=RULES,
        cost_inputs=[
            (JANUARY, 4, 100.0, 20.0),
            (FEBRUARY, 0, 50.0, 0.0),
            ("Abril/2025", 1, 1.0, 1.0),
        ],
        registry_sheets=[
            (1, "old.xlsx", "a", ["Placa", "FIPE"], SAMPLE_TIMESTAMP),
            (2, "new.xlsx", "a", ["FIPE", "Placa"], LATER),
            (3, "new.xlsx", "b", ["FIPE"], LATER),
            (4, "new.xlsx", "c", ["Placa"], LATER),
            (5, "new.xlsx", "d", None, LATER),
        ],
        registry_rows=REGISTRY_ROWS,
    )


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_query_matches_expected_output(spark, folder, name):
    columns, expected = EXPECTED_OUTPUTS[name]
    assert_same_rows(
        all_plans()[name](spark, folder).select(*columns.split()), expected
    )


def test_revenue_decreases_as_threshold_reaches_each_equipment_value(spark, folder):
    sweep = all_plans()["tier_threshold_sweep"](spark, folder).filter(
        "threshold IN (99000, 100000, 400000)"
    )
    assert_same_rows(
        sweep,
        [
            (99000, 0, 4, 1400.0, 1, 4),
            (100000, 2, 2, 860.0, 2, 3),
            (400000, 4, 0, 320.0, 4, 1),
        ],
    )


def test_skipped_sheets_are_stored_with_their_reason(spark, folder, tmp_path):
    build_registry_master(spark, folder, str(tmp_path))
    skipped_df = (
        Table(spark, f"{tmp_path}/skipped_sheets").read().select("sheet_name", "reason")
    )
    assert collect_sorted_rows(skipped_df) == [
        ("b", "no_plate"),
        ("c", "no_measure"),
        ("d", "unreadable"),
    ]


def test_outlier_report_skips_series_shorter_than_four_months(spark):
    counts = {"low": [10, 11, 12, 13, 100], "high": [1, 1, 900]}
    tier_mix = [
        ("FAP", f"m{month}", tier, count, 50.0)
        for tier in counts
        for month, count in enumerate(counts[tier])
    ]
    outliers_df = outliers.report_outliers(
        local_table(spark, [], "tier string, asset_months bigint"),
        local_table(
            spark,
            tier_mix,
            "fund string, month_label string, tier string, asset_months bigint, share_pct double",
        ),
        local_table(
            spark,
            [],
            "fund string, tier string, period string, brand_model string, share_pct double",
        ),
        local_table(
            spark,
            [("a", 1), ("b", 2), ("c", 3), ("d", 50)],
            "age_bucket string, plates bigint",
        ),
    )
    assert collect_sorted_rows(outliers_df) == [
        (
            "Distribuição da Frota por Faixa de Idade",
            "Acumulado",
            "d",
            50,
            -17.75,
            34.25,
        ),
        ("FAP — Quantidade por Faixa e Mês", "m4", "low", 100, 8, 16),
    ]


def test_repair_logs_changed_cells_and_keeps_post_repair_duplicates(spark, tmp_path):
    valid_row = {
        "license_plate": "ABC1234",
        "transaction_amount": "1234.5",
        "month_date": date(2025, 1, 9),
    }
    dirty_row = valid_row | {
        "license_plate": "abc-1234",
        "transaction_amount": "R$ 1.234,50",
        "month_label": "jan/25",
    }
    unparseable_row = {
        "license_plate": "ABC1234",
        "month_label": "sem data",
        "equipment_value": "n/d",
    }
    fleet = Fleet(
        spark,
        write_tables(
            tmp_path,
            charge_ledger=make_ledger_rows(
                [valid_row, dirty_row, valid_row, unparseable_row]
            ),
        ),
    )

    repaired_df = repair_ledger(fleet.table("charge_ledger"), f"{tmp_path}/out")

    columns = "row_seq month_label license_plate transaction_amount changed_cells dropped_copies"
    assert collect_sorted_rows(repaired_df.select(*columns.split())) == [
        (1, JANUARY, "ABC1234", 1234.5, 0, 1),
        (2, JANUARY, "ABC1234", 1234.5, 3, 0),
        (4, "sem data", "ABC1234", 0, 0, 0),
    ]
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/out/change_log").read()) == [
        (2, "license_plate", "ABC-1234", "ABC1234"),
        (2, "month_label", "jan/25", JANUARY),
        (2, "transaction_amount", "0.000000", "1234.500000"),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/dropped_copies").read().select("row_seq")
    ) == [(3,)]


def test_revenue_trend_uses_calendar_month_windows_and_skips_missing_months(
    spark, tmp_path
):
    # (month label, fund, transaction amount) for a single vehicle with a simulated fee of 80.
    charges = [
        ("Janeiro/2024", "FAP", "100"),
        ("Fevereiro/2024", "FAP", "0"),
        ("Dezembro/2024", "FAP", "50"),
        (JANUARY, "FAP", "130"),
        (FEBRUARY, "FAP", "30"),
        (MARCH, "DPA", "60"),
        ("Someday/2025", "FAP", "999"),
    ]
    vehicle = {"license_plate": "A", "equipment_value": "100000"}
    ledger = (
        dict(
            zip(("month_label", "fund", "transaction_amount"), row, strict=True),
            **vehicle,
        )
        for row in charges
    )
    trend_df = all_plans()["monthly_revenue_trend"](
        spark, write_tables(tmp_path, charge_ledger=make_ledger_rows(ledger))
    )

    metrics_df = trend_df.select(
        "fund",
        "month_start",
        "running_difference",
        "trailing_mean",
        "yearly_change_pct",
    )
    assert sorted(map(tuple, metrics_df.collect())) == [
        ("DPA", date(2025, 3, 1), 20.0, 60.0, None),
        ("FAP", date(2024, 1, 1), -20.0, 100.0, None),
        ("FAP", date(2024, 2, 1), 60.0, 50.0, None),
        ("FAP", date(2024, 12, 1), 90.0, 50.0, None),
        ("FAP", date(2025, 1, 1), 40.0, 60.0, pytest.approx(30.0)),
        ("FAP", date(2025, 2, 1), 90.0, 70.0, None),
    ]
