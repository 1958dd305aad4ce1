"""Test operators against hand-computed results for a ten-charge ledger."""

from decimal import Decimal

import pytest

from haulshare.operators import asset_months, composition, filters, revenue
from haulshare.operators.frames import as_doubles, local_table
from haulshare.operators.ledger import CHARGE_COLUMNS
from haulshare.operators.tariffs import UNVALUED, parse_tariff
from haulshare.sources.fleet import Fleet
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    make_ledger_rows,
    write_tables,
)

LEDGER = """\
Janeiro/2025, aaa1 ,100,,cavalo mec,,M1,2019,2020,COLISAO,
Janeiro/2025,AAA1,50,250000,CAVALO,B1,M1,2019,2020,ROUBO,FAP
Fevereiro/2025,AAA1,120,320000,CAVALO,B1,M1,2019,2020,COLISAO,FAP
Janeiro/2025,BBB2,80,300000,semi-reboque,B2,M2,2012,0,COLISAO,DPA
Janeiro/2025,CCC3,abc,0,,B3,M3,,,VIDRO,DPA
Dezembro/2024,DDD4,60,-5,truck,B1,M4,2025,2026,VIDRO,FAP
,EEE5,999,150000,CARRETA,B2,M2,2016,2017,ROUBO,DPA
Fevereiro/2025,EEE5,90,,CARRETA,B2,M2,2016,2017,ROUBO,DPA
Fevereiro/2025,TOTAL,10,,,,,,,,
2025-03,FFF6,70,100000,CAVALO,B1,M1,1900,,COLISAO,FAP
"""
REGISTRY = [
    ["ccc3", "400000", "2022", "2021"],
    ["CCC3", "410000", "2020", "2023"],
    ["EEE5", "900000", "2001", "2002"],
    ["DDD4", "0"],
    ["TOTAL", "1310000", "2020", "2020"],
]


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    input_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        charge_ledger=make_ledger_rows(
            dict(zip(CHARGE_COLUMNS, line.split(","), strict=True))
            for line in LEDGER.splitlines()
        ),
        registry_sheets=[
            (
                1,
                "a.xlsx",
                "a",
                ["Placa", "FIPE", "Ano Fabricação", "Ano Modelo"],
                SAMPLE_TIMESTAMP,
            )
        ],
        registry_rows=[
            (1, row_no, cells) for row_no, cells in enumerate(REGISTRY, start=2)
        ],
    )
    return Fleet(spark, input_dir)


@pytest.fixture(scope="module")
def priced(spark, fleet):
    tariff = parse_tariff(
        spark, "two", [("high", "300000", "", "350"), ("low", "0", "300000", "80")]
    )
    return fleet.priced(tariff).checkpoint()


def test_priced_asset_months(priced):
    columns = "month_label license_plate current_payment equipment_value equipment_brand fund fleet_age tier difference"
    assert_same_rows(
        as_doubles(priced).select(*columns.split()),
        [
            (
                "Janeiro/2025",
                "AAA1",
                150.0,
                320000.0,
                "Desconhecido",
                "FAP",
                5.0,
                "high",
                200.0,
            ),
            (
                "Fevereiro/2025",
                "AAA1",
                120.0,
                320000.0,
                "B1",
                "FAP",
                5.0,
                "high",
                230.0,
            ),
            ("Janeiro/2025", "BBB2", 80.0, 300000.0, "B2", "DPA", 13.0, "low", 0.0),
            ("Janeiro/2025", "CCC3", 0.0, 410000.0, "B3", "DPA", 2.0, "high", 350.0),
            ("Dezembro/2024", "DDD4", 60.0, -5.0, "B1", "FAP", None, UNVALUED, -60.0),
            ("Fevereiro/2025", "EEE5", 90.0, 150000.0, "B2", "DPA", 8.0, "low", -10.0),
            (
                "Fevereiro/2025",
                "TOTAL",
                10.0,
                0.0,
                "Desconhecido",
                None,
                None,
                UNVALUED,
                -10.0,
            ),
            ("2025-03", "FFF6", 70.0, 100000.0, "B1", "FAP", None, "low", 10.0),
        ],
    )


def test_asset_months_can_be_split_by_entry_type(fleet):
    split_df = asset_months.build(
        fleet.ledger(), fleet.registry(), split_by=["entry_type"]
    )
    january_df = split_df.filter(
        "license_plate = 'AAA1' AND month_label = 'Janeiro/2025'"
    )

    expected = [("COLISAO", 100, 320000), ("ROUBO", 50, 250000)]
    assert_same_rows(
        january_df.select("entry_type", "current_payment", "equipment_value"), expected
    )


def test_headline_excludes_month_without_year(priced):
    expected = (7, 6, 7, 300000.0, 510.0, 1210.0, 700.0, 700 / 510 * 100, 3, 3, 2)
    assert_same_rows(as_doubles(revenue.headline(priced)), [expected])


@pytest.mark.parametrize(
    ("choice", "plates"),
    [
        (("DPA",), "BBB2 CCC3 EEE5"),
        (("DPA", "low"), "BBB2 EEE5"),
        (("DPA", "low", "Janeiro/2025"), "BBB2"),
    ],
)
def test_drill_down(priced, choice, plates):
    assert (
        sorted(
            row.license_plate for row in filters.drill_down(priced, *choice).collect()
        )
        == plates.split()
    )


def test_fleet_age_is_empty_when_no_matching_plate_has_age(priced):
    total_plate_predicate = filters.build_predicate(
        [filters.Rule("LICENSE_PLATE", "in", ["TOTAL"])]
    )
    assert composition.fleet_age(priced, total_plate_predicate).collect() == []


def test_tariff_uses_first_matching_tier(spark):
    raw_tiers = [
        ("y", "50", "200", "2"),
        ("x", "0", "100", "1"),
        ("z", "300", "abc", "3"),
        ("reversed", "10", "5", "4"),
    ]
    tariff = parse_tariff(spark, "gaps", raw_tiers)
    values_df = local_table(
        spark, [(None,), (0,), (75,), (200,), (250,), (300,)], "value int"
    )

    priced_rows = values_df.select(
        tariff.label_of(values_df.value), tariff.fee_of(values_df.value)
    ).collect()

    assert priced_rows == [
        (UNVALUED, 0),
        (UNVALUED, 0),
        ("x", 1),
        ("y", 2),
        ("Fora da Faixa", 0),
        ("z", 3),
    ]
    assert tariff.rejections == ("tier 4 (reversed) is rejected: end_below_start",)


def test_entry_type_shares_include_only_top_three(spark):
    payments = {
        "young": {"a": 30, "b": 20, "c": 10, "d": 10},
        "old": {"a": 10, "d": 40},
    }
    rows = [
        (bucket, 1.0, entry_type, Decimal(amount))
        for bucket in payments
        for entry_type, amount in payments[bucket].items()
    ]
    priced_df = local_table(
        spark,
        rows,
        "age_bucket string, fleet_age double, entry_type string, current_payment decimal",
    )

    shares = {
        row[:2]: row.share_pct
        for row in composition.top_entry_types(priced_df).collect()
    }

    assert shares == {
        ("young", "a"): 75,
        ("young", "b"): 100,
        ("young", "c"): 100,
        ("old", "d"): 100,
        ("old", "a"): 25,
    }
