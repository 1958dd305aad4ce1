"""Test audit queries against hand-computed results for seven charges and three registry sheets."""

from datetime import timedelta

import pytest

from haulshare.operators.tariffs import UNVALUED
from haulshare.plans.catalog import all_plans
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    make_ledger_rows,
    write_tables,
)

LOW, HIGH = "Até R$ 300k", "R$ 301k ao Infinito"
MARCH = "Março/2025"
APRIL = "Abril/2025"
UNDATED = "sem data"

CHARGE_COLUMNS = (
    "month_label",
    "license_plate",
    "transaction_amount",
    "equipment_value",
    "equipment_type",
    "fund",
)
CHARGES = [
    (MARCH, "A", "100", "200000", "cavalo", "FAP"),
    (MARCH, "A", "30", None, "cavalo", "DPA"),
    (APRIL, "B", "50", "N/A", "Cavalo", "FAP"),
    (APRIL, "C", "R$ 9", None, "semi", "FAP"),
    (APRIL, "D", "7", None, None, "RESERVA"),
    (UNDATED, "A", "2", None, None, "FAP"),
    (None, "A", "1", None, None, "FAP"),
]
SHEETS = [
    (1, "old.xlsx", "a", ["FIPE", " PLACA ", "Valor Equipamento"], SAMPLE_TIMESTAMP),
    (
        2,
        "new.xlsx",
        "a",
        ["placa", "Placa", "fipe", "Ano Modelo"],
        SAMPLE_TIMESTAMP + timedelta(1),
    ),
    (3, "new.xlsx", "b", ["Placa"], SAMPLE_TIMESTAMP),
]
REGISTRY_ROWS = [
    (1, 2, ["1", "A", "350000"]),
    (1, 3, ["1", "B", "400000"]),
    (2, 2, ["not this column", "A", "310000", "2020"]),
    (2, 3, ["not this column", "Z", "5", "2019"]),
]
TIERS = [
    (1, "t", "b", "R$ 1.000,50", "", "9,90"),
    (2, "t", " ", "0", "1 000", "x"),
    (3, "t", "c", "5", "4", "1"),
]

# Query name -> (filter condition, selected columns, expected rows after filtering).
WORKED_EXAMPLES = {
    "registry_column_resolution": (
        "true",
        "sheet_id plate_col value_col model_year_col status",
        [
            (1, 2, 3, None, "usable"),
            (2, 2, 3, 4, "usable"),
            (3, 1, None, None, "no_measure"),
        ],
    ),
    "registry_conflicts": (
        "true",
        "*",
        [("A", 2, 2, 0, 1, 310000.0, 350000.0, 310000.0)],
    ),
    "filter_options": (
        "field_name IN ('MONTH', 'FUNDO')",
        "option_value option_position",
        [(MARCH, 1), (APRIL, 2), (UNDATED, 3), ("FAP", 1), ("RESERVA", 2)],
    ),
    "drilldown_choices": (
        "true",
        "choice choice_position",
        [(LOW, 1), (HIGH, 2), (UNVALUED, 3), ("Acumulado", 1), (MARCH, 2), (APRIL, 3)],
    ),
    "tier_validation": (
        "true",
        "tier_label range_start range_end monthly_fee status match_order",
        [
            ("b", 1000.5, None, 9.9, "valid", 2),
            ("Faixa sem nome", 0.0, 1000.0, 0.0, "valid", 1),
            ("c", 5.0, 4.0, 1.0, "end_below_start", None),
        ],
    ),
    "bill_versus_ledger": (
        "true",
        "month_label ledger_tractors tractor_gap ledger_total bill_amount recomputed_bill",
        [
            (MARCH, 1, -3, 130.0, 30.0, 120.0),
            (APRIL, 1, 1, 50.0, 0.0, 0.0),
            (UNDATED, 0, 0, 2.0, 0.0, 0.0),
        ],
    ),
    "ledger_cell_profile": (
        "column_name IN ('transaction_amount', 'equipment_value')",
        "*",
        [
            ("transaction_amount", 0, 0, 6, 1, 7, 4),
            ("equipment_value", 5, 1, 1, 0, 1, 6),
        ],
    ),
    "ledger_reconciliation": (
        "true",
        "outcome charges plates unread_amounts amount",
        [
            ("no_month", 1, 1, 0, 1),
            ("no_year", 1, 1, 0, 2),
            ("other_fund", 1, 1, 0, 7),
            ("reported", 4, 3, 1, 180),
        ],
    ),
    "value_source_coverage": (
        f"month_label != '{UNDATED}'",
        "month_label value_source charges amount share_pct",
        [
            (MARCH, "own", 1, 100.0, 50.0),
            (MARCH, "ledger", 1, 30.0, 50.0),
            (APRIL, "registry", 1, 50.0, 100 / 3),
            (APRIL, "none", 2, 7.0, 200 / 3),
        ],
    ),
    "fund_attribution_gap": (
        "gap != 0",
        "month_label fund booked_amount reported_amount charges_moved_out",
        [(MARCH, "FAP", 100.0, 130.0, 0), (MARCH, "DPA", 30.0, 0.0, 1)],
    ),
    "ledger_registry_match": (
        "license_plate != 'D'",
        "license_plate presence charges amount value_gap tier_differs",
        [
            ("A", "both", 4, 133.0, 150000.0, True),
            ("B", "both", 1, 50.0, None, None),
            ("C", "ledger_only", 1, 0.0, None, None),
            ("Z", "registry_only", 0, 0.0, None, None),
        ],
    ),
    "loaded_folder_report": (
        "output_name = 'headline_summary'",
        "row_count control_total",
        [(1, 12.5)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("audits"),
        charge_ledger=make_ledger_rows(
            dict(zip(CHARGE_COLUMNS, charge, strict=True)) for charge in CHARGES
        ),
        registry_sheets=SHEETS,
        registry_rows=REGISTRY_ROWS,
        tariff_tiers=TIERS,
        cost_inputs=[(MARCH, 4, 100.0, 20.0)],
        source_files=[
            (
                "Rateios_Consolidado.csv",
                SAMPLE_TIMESTAMP,
                b"MONTH_LABEL,PLACA,VALOR\nMaio/2025,A,12.5\n",
            )
        ],
    )


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_computed_result(spark, folder, name):
    condition, columns, expected = WORKED_EXAMPLES[name]
    assert_same_rows(
        all_plans()[name](spark, folder).filter(condition).select(*columns.split()),
        expected,
    )


def test_depreciation_curve_fits_fifty_percent_annual_retention(spark, tmp_path):
    values = [
        {"manufacture_year": str(2025 - age), "equipment_value": str(800 >> age)}
        for age in (1, 2, 3)
    ]
    charges = [
        value | {"equipment_model": model}
        for model, n in (("X", 10), ("rare", 9))
        for value in values * n
    ]
    curves_df = all_plans()["depreciation_curves"](
        spark, write_tables(tmp_path, charge_ledger=make_ledger_rows(charges))
    )
    assert_same_rows(curves_df, [("Desconhecido — X", 30, 800.0, 0.5)])
