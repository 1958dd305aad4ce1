"""Tests for column functions against hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, regexp_extract

from haulshare.functions import cells, figures, months, vehicles
from haulshare.operators.frames import local_table
from tests.support import session_settings

TEXT_CASES = {
    cells.missing_to_null: {
        None: None,
        "": None,
        "#N/A N/A": None,
        " NA": " NA",
        "none": "none",
        " ": " ",
    },
    cells.trimmed: {
        "\t a b\N{NO-BREAK SPACE}\n": "a b",
        "  ": "",
        "a\n\nb": "a\n\nb",
        None: None,
    },
    cells.code: {" wab-1234 ": "WAB-1234", "  ": "", "n/a": None},
    cells.number: {
        "+80": 80.0,
        " 2019.5 ": 2019.5,
        "3.5e2": 350.0,
        ".5": 0.5,
        "5.": 5.0,
        "0e999": 0.0,
        "999999999999": 1e12 - 1,
        "1e12": None,
        "-1e12": None,
        "inf": None,
        "NaN": None,
        "80,5": None,
        "1d": None,
        ".": None,
        "1e": None,
    },
    cells.money: {
        "0.0000005": Decimal("0.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0.00000049": 0,
        "1e-99999999": 0,
        "1e99999999": None,
        "25e00000001": 250,
        "0.0e99": 0,
        " 0.05e2": 5,
        "1000000000000": None,
        "R$ 80": None,
    },
    cells.local_money: {
        "R$ 1.234,56": Decimal("1234.56"),
        "80,5": Decimal("80.5"),
        "300.000": 300,
        "1,234.56": Decimal("1.23456"),
        "180 000": 180_000,
        "R$ -80,00": -80,
        "1.234.567": None,
        "1,2,3": None,
        "": None,
    },
    vehicles.equipment_class: {
        "SEMI CAV": "CAVALO",
        "SEMI": "CARRETA",
        "NONE": "DESCONHECIDO",
        None: "DESCONHECIDO",
        "TOCO": "TOCO",
    },
    vehicles.canonical_plate: {
        "WAB-1234": "WAB1C34",
        "WAB 1C34": "WAB1C34",
        "WAB1Z34": "WAB1Z34",
        "TOTAL": None,
    },
    months.sort_year: {
        "Março/2025": 2025,
        "x/ -5 ": -5,
        "2025-03": 9999,
        "01/03/2025": 9999,
        "Maio/1234567890": 9999,
    },
    months.sort_month: {
        " Março /2025": 3,
        "março/2025": 0,
        "Março/x": 0,
        "Janeiro,Fevereiro/2025": 0,
    },
    months.label_year: {
        "Março/2025": "2025",
        "01/03/2025": "2025",
        "Março/25": None,
        "Março/2025\n": None,
    },
    months.month_start: {
        "Março/2025": date(2025, 3, 1),
        " Março/2025": None,
        "Março/0999": None,
        "sem data": None,
    },
}


def apply(spark, function, inputs, data_type):
    df = local_table(spark, [(cell,) for cell in inputs], f"cell {data_type}")
    return dict(df.select("cell", function(col("cell"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES)
def test_text_function(spark, function, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            apply(spark, function, TEXT_CASES[function], "string")
            == TEXT_CASES[function]
        )


def test_age_is_null_outside_zero_to_eighty(spark):
    expected = {2025.0: 0.0, 1945.0: 80.0, 1944.0: None, 2026.0: None, None: None}
    assert (
        apply(spark, lambda year: vehicles.age(year, 2025), expected, "double")
        == expected
    )


def test_age_bucket_upper_bounds_are_inclusive(spark):
    expected = {
        2.0: "0 a 2 anos",
        2.5: "3 a 5 anos",
        12.0: "9 a 12 anos",
        12.5: "13+ anos",
        None: "Não informado",
    }
    assert apply(spark, vehicles.age_bucket, expected, "double") == expected


def test_percentages_round_half_to_even(spark):
    expected = {1: 6.2, 3: 18.8, 16: 100.0}
    assert (
        apply(
            spark,
            lambda numerator: figures.rounded_percent(numerator, lit(16)),
            expected,
            "int",
        )
        == expected
    )


def test_money_labels_have_two_decimals_and_no_signed_zero(spark):
    expected = {
        Decimal("1234.5"): "R$ 1234.50",
        Decimal("-0.745"): "R$ -0.75",
        Decimal("-0.004"): "R$ 0.00",
        Decimal("1e11"): "R$ 100000000000.00",
    }
    assert apply(spark, figures.money_label, expected, "decimal(18, 6)") == expected


def test_trim_strips_exactly_unicode_whitespace_without_regex(spark, capsys):
    df = local_table(
        spark,
        [
            (f"{chr(code_point)}a b{chr(code_point)}",)
            for code_point in [*range(0x3100), 0xFEFF]
        ],
        "text string",
    )
    trimmed = cells.trimmed(col("text"))
    assert df.filter(
        trimmed != regexp_extract("text", r"(?sU)\A\s*+(.*\S)?", 1)
    ).isEmpty()
    spark.range(1).selectExpr("string(id) AS text").select(trimmed).explain()
    assert "regexp" not in capsys.readouterr().out
