"""Test IQR outlier detection, iterative trimming and sketch-based approximations."""

import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import quantiles

import pytest
from pyspark.sql.functions import col, when

from haulshare.operators.frames import as_doubles, local_table
from haulshare.operators.outliers import find_outliers
from haulshare.operators.sketches import find_frequent_plates
from haulshare.operators.trimming import trim_outliers
from haulshare.plans import estimates, quality
from tests.support import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["10", "11", "12", "13", "100", "no number", None], [("100", 8.0, 16.0)]),
        (["5", "5", "5", "5", "6"], [("6", 5.0, 5.0)]),
        (["8", "11", "12", "13", "16"], []),
    ],
)
def test_finds_outliers_across_table_when_group_column_is_missing(
    spark, values, expected
):
    df = local_table(spark, [(value,) for value in values], "x string")
    assert_same_rows(as_doubles(find_outliers(df, "x", ["no such group"])), expected)


def test_null_keys_form_a_group_and_small_groups_are_skipped(spark):
    rows = [
        (None, 1),
        (None, 2),
        (None, 3),
        (None, 100),
        ("g", 1),
        ("g", 2),
        ("g", 100),
    ]
    outliers = find_outliers(
        local_table(spark, rows, "key string, x int"), "x", ["key"]
    )
    assert_same_rows(as_doubles(outliers), [(None, 100, -36.5, 65.5)])


def test_missing_measure_column_returns_no_outliers(spark):
    assert find_outliers(spark.range(5), "x").collect() == []


def reference_trim_outliers(groups):
    for key, amounts in groups.items():
        remaining, iterations = amounts, 0
        while len(remaining) >= 4:
            q1, _, q3 = quantiles(remaining, method="inclusive")
            margin = (q3 - q1) * Decimal("1.5")
            lower, upper = (
                fence.quantize(Decimal("1e-6"), ROUND_HALF_UP)
                for fence in (q1 - margin, q3 + margin)
            )
            inliers = [amount for amount in remaining if lower <= amount <= upper]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        stats = min(remaining), max(remaining), sum(remaining) / len(remaining)
        yield key, iterations, len(remaining), len(amounts) - len(remaining), *map(
            float, stats
        )


def group_valid_amounts(data_dir, *keys):
    groups = defaultdict(list)
    for charge in run_reference_sql(data_dir, "cleaned_charges").to_pylist():
        if charge["amount_read"]:
            groups[tuple(charge[key] for key in keys)].append(
                charge["transaction_amount"]
            )
    return groups


def test_trimming_matches_brute_force(spark, odd_dir):
    groups = {
        entry_type: amounts
        for (entry_type,), amounts in group_valid_amounts(odd_dir, "entry_type").items()
    }
    assert_same_rows(
        quality.repeated_outlier_trimming(spark, odd_dir),
        reference_trim_outliers(groups),
    )


def test_trimming_handles_groups_too_large_for_one_task(spark, as_if_large):
    groups = {
        None: [1, 2, 3, 4, 5, 6, 7, 13, 90],
        "low tail": [-90, -13, -7, -6, -5, -4, -3, -2, -1],
        "calm": range(9),
        "small": [1, 1, 1, 1, 9],
        "three": [1, 2, 900],
    }
    groups = {key: list(map(Decimal, amounts)) for key, amounts in groups.items()}
    df = local_table(
        spark,
        [(key, x) for key in groups for x in groups[key]],
        "kind string, x decimal(18, 6)",
    )

    expected = list(reference_trim_outliers(groups))

    assert expected[0][1] == 2
    assert_same_rows(as_doubles(trim_outliers(df, "x", "kind")), expected)


def test_approx_quartile_rank_error_is_within_one_percent(spark, sample_dir):
    groups = group_valid_amounts(sample_dir, "month_label", "equipment_type")
    rows = estimates.approx_outlier_fences(spark, sample_dir).collect()

    assert {row[:2] for row in rows} == {
        key for key in groups if key[0] is not None and len(groups[key]) >= 4
    }
    for row in rows:
        amounts = sorted(map(float, groups[row[:2]]))
        assert row.charges == len(amounts)
        assert row.upper_fence == pytest.approx(row.q3 + 1.5 * (row.q3 - row.q1))
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            min_rank = math.floor((quantile - 0.01) * row.charges)
            max_rank = math.ceil((quantile + 0.01) * row.charges) + 1
            assert (
                amounts[max(min_rank, 1) - 1]
                <= estimate
                <= amounts[min(max_rank, row.charges) - 1]
            )


def test_approx_tier_edges_split_each_year_into_deciles(spark, sample_dir):
    values = defaultdict(list)
    for month in run_reference_sql(sample_dir, "reprice_export").to_pylist():
        if month["equipment_value"] > 0:
            values[month["label_year"]].append(month["equipment_value"])
    rows = estimates.approx_equal_count_tiers(spark, sample_dir).collect()

    assert {row[:2] for row in rows} == {
        (year, edge) for year in values for edge in range(1, 10)
    }
    for year, edge_no, count, edge in rows:
        assert count == len(values[year])
        assert edge in values[year]
        assert (
            sum(value < edge for value in values[year])
            <= (edge_no / 10 + 0.005) * count + 1
        )
        assert (
            sum(value <= edge for value in values[year])
            >= (edge_no / 10 - 0.005) * count - 1
        )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_approx_plate_counts_are_within_five_percent(spark, request, folder):
    folder = request.getfixturevalue(folder)
    years = {
        month["month_label"]: month["label_year"]
        for month in run_reference_sql(folder, "month_calendar").to_pylist()
    }
    plates = defaultdict(list)
    for charge in run_reference_sql(folder, "ledger_clean").to_pylist():
        if year := years.get(charge["month_label"]):
            for period in (charge["month_label"], year, "Acumulado"):
                plates[period, charge["equipment_brand"]].append(
                    charge["license_plate"]
                )
    rows = estimates.approx_plate_counts(spark, folder).collect()

    assert {row[:2]: row.charges for row in rows} == {
        key: len(group) for key, group in plates.items()
    }
    for row in rows:
        assert row.plates_estimate == pytest.approx(len(set(plates[row[:2]])), rel=0.05)


def test_finds_all_heavy_hitter_plates(spark, odd_dir):
    counts = Counter(
        run_reference_sql(odd_dir, "ledger_clean")["license_plate"].to_pylist()
    )
    rows = estimates.approx_heavy_plates(spark, odd_dir).collect()

    assert {row.license_plate for row in rows} >= {
        plate for plate in counts if counts[plate] >= 0.002 * counts.total()
    }
    for plate, estimate, ledger_rows in rows:
        assert ledger_rows == counts.total()
        assert counts[plate] >= 0.001 * ledger_rows >= abs(estimate - counts[plate])


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    plate = (
        when(row_id % 3 == 0, "THIRD")
        .when(row_id % 300 == 1, "HEAVY")
        .when(row_id % 1200 == 2, "LIGHT")
    )
    ledger = spark.range(600_000).select(
        plate.otherwise(row_id.cast("string")).alias("license_plate")
    )

    actual = {
        row.license_plate: row.charges_estimate
        for row in find_frequent_plates(ledger).collect()
    }

    assert actual == pytest.approx({"THIRD": 200_000, "HEAVY": 2000}, abs=600)
