"""Tests for the dyadic index of value bands, pricing with large tariff sets, and the Pareto tariff search."""

import math
import random
from decimal import Decimal
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, count, size

from haulshare.errors import InputError
from haulshare.operators import scenarios
from haulshare.operators.bands import Bands
from haulshare.operators.frames import local_table
from haulshare.operators.tariff_search import find_pareto_tariffs
from haulshare.operators.tariffs import Tariff, Tier


def make_asset_months(spark, asset_months):
    rows = [tuple(map(Decimal, row)) for row in asset_months]
    return local_table(
        spark, rows, "equipment_value decimal(18, 6), current_payment decimal(28, 6)"
    )


def test_band_shares_one_node_with_containing_ranges_and_none_with_others(spark):
    bands = Bands(map(Decimal, range(15)))
    cases = [
        (first, stop, band)
        for first in range(17)
        for stop in range(17)
        for band in range(16)
    ]
    covering_nodes = bands.nodes_covering(col("first"), col("stop"))
    size_cols = size(
        array_intersect(covering_nodes, bands.nodes_above(col("band")))
    ), size(covering_nodes)
    results = (
        local_table(spark, cases, "first int, stop int, band int")
        .select("*", *size_cols)
        .collect()
    )
    assert all(
        num_shared == (first <= band < stop) and num_nodes <= 6
        for first, stop, band, num_shared, num_nodes in results
    )


def test_ten_thousand_tariffs_match_brute_force_with_logarithmic_nodes_per_tier(spark):
    rng = random.Random(5)

    def make_random_tariff(name):
        starts = sorted(Decimal(rng.randrange(-9, 4000)) for _ in range(3))
        tiers = (
            Tier(0, "", start, start + rng.randrange(2000), Decimal(rng.randrange(9)))
            for start in starts
        )
        return Tariff(str(name), tuple(tiers))

    def compute_impact(tariff):
        fees = [
            next((t.fee for t in tariff.tiers if max(t.start, 1) <= value <= t.end), 0)
            for value, _ in asset_months
        ]
        deltas = [fee - paid for fee, (_, paid) in zip(fees, asset_months, strict=True)]
        return (
            tariff.name,
            sum(fees),
            sum(delta < 0 for delta in deltas),
            sum(delta > 0 for delta in deltas),
        )

    tariffs = list(map(make_random_tariff, range(10_000)))
    asset_months = [(rng.randrange(-200, 6000), rng.randrange(9)) for _ in range(40)]
    prices = scenarios.PriceList(tariffs)
    asset_months_df = make_asset_months(spark, asset_months)
    expected = sorted(map(compute_impact, tariffs))

    comparison_df = scenarios.compare(asset_months_df, tariffs).select(
        "scenario", "simulated_total", "cheaper", "dearer"
    )
    row_level_totals_df = (
        prices.with_prices(prices.with_band(asset_months_df))
        .groupBy("scenario")
        .agg(F.sum("fee"), count("*"))
    )
    assert sorted(comparison_df.collect()) == expected
    assert sorted(row_level_totals_df.collect()) == [
        (*row[:2], len(asset_months)) for row in expected
    ]
    num_nodes = prices.split_into_nodes(prices.stretches(spark)).count()
    assert prices.values.count > 5000 and num_nodes < 2 * 30_000 * math.log2(
        prices.values.count
    )


@pytest.mark.parametrize("tiers", [1, 4])
def test_pareto_search_matches_brute_force(spark, tiers):
    rng = random.Random(tiers)
    edges = [10, 20, 30, 40, 900]
    fees = [0, Decimal("2.5"), 5, 8, 9]
    first_by_totals = {}
    asset_months = [(rng.randrange(-5, 55, 5), rng.randrange(-2, 9)) for _ in range(50)]
    for tariff_edges in combinations(edges, tiers - 1):
        for tariff_fees in combinations_with_replacement(fees, tiers):
            costs = [
                tariff_fees[sum(value > edge for edge in tariff_edges)] * (value > 0)
                for value, _ in asset_months
            ]
            increases = [
                cost - paid
                for cost, (_, paid) in zip(costs, asset_months, strict=True)
                if cost > paid
            ]
            first_by_totals.setdefault(
                (sum(costs), sum(increases)),
                (list(tariff_edges), list(tariff_fees), len(increases)),
            )
    pareto_front = [
        point
        for point in sorted(first_by_totals)
        if not any(
            other != point and other[0] >= point[0] and other[1] <= point[1]
            for other in first_by_totals
        )
    ]

    pareto_df = find_pareto_tariffs(
        make_asset_months(spark, asset_months), edges, fees, tiers
    )

    actual = pareto_df.select(
        "tariff_no", "simulated_total", "increase_total", "edges", "fees", "dearer"
    ).collect()
    assert sorted(actual) == [
        (tariff_no, *totals, *first_by_totals[totals])
        for tariff_no, totals in enumerate(pareto_front, start=1)
    ]


def test_too_few_edges_raises_input_error(spark):
    with pytest.raises(InputError, match="3 tiers need at least 2 edges"):
        find_pareto_tariffs(make_asset_months(spark, []), [10], [1])
