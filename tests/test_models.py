"""Test models and iterative algorithms against brute-force references or held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from haulshare.functions.months import MONTH_NAMES
from haulshare.models import anomalies, equipment_type, forecast, values
from haulshare.operators import ledger
from haulshare.plans import estimates, pricing, vehicles
from haulshare.sources.fleet import Fleet
from tests.support import (
    assert_same_rows,
    make_ledger_rows,
    run_reference_sql,
    write_tables,
)


def reference_capped_allocation(pool, weights):
    cap = 1.5 * pool / len(weights)
    capped = np.zeros(len(weights), bool)
    while True:
        shares = np.where(
            capped, cap, weights * (pool - cap * capped.sum()) / weights[~capped].sum()
        )
        if (shares <= cap).all():
            return cap, shares
        capped |= shares > cap


def test_capped_allocation_matches_iterative_redistribution(spark, odd_dir):
    pools, expected = defaultdict(list), []
    for month in run_reference_sql(odd_dir, "reported_months").to_pylist():
        pools[month["fund"], month["month_label"]].append(month)
    for (fund, label), members in pools.items():
        pool = float(sum(month["current_payment"] for month in members))
        plate_values = {
            month["license_plate"]: month["equipment_value"]
            for month in members
            if month["equipment_value"] > 0
        }
        if fund in ("FAP", "DPA") and pool > 0 and plate_values:
            cap, shares = reference_capped_allocation(
                pool, np.array(list(plate_values.values()), float)
            )
            for plate, share in zip(plate_values, shares, strict=True):
                expected.append(
                    (label, plate, fund, float(plate_values[plate]), cap, share)
                )

    assert_same_rows(pricing.capped_cost_allocation(spark, odd_dir), expected)


def test_natural_tiers_match_reference_k_means(spark, odd_dir):
    months = (
        run_reference_sql(odd_dir, "reprice_export")
        .to_pandas()
        .query("equipment_value > 0")
    )
    points = np.log(months["equipment_value"].to_numpy())
    centroids = np.quantile(points, [0.1, 0.3, 0.5, 0.7, 0.9])
    for _ in range(20):
        labels = np.abs(points[:, None] - centroids).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean()

    expected = []
    for cluster, members in months.groupby(labels):
        tier_values = members["equipment_value"]
        mean_payment = members["current_payment"].mean()
        expected.append(
            (
                int(cluster) + 1,
                np.exp(centroids[cluster]),
                tier_values.min(),
                tier_values.max(),
                len(tier_values),
                mean_payment,
            )
        )
    assert_same_rows(estimates.natural_value_tiers(spark, odd_dir), expected)


def test_identical_values_are_assigned_to_first_centroid(spark, tmp_path):
    charges = make_ledger_rows(
        {"license_plate": f"P{plate}", "equipment_value": "123457"}
        for plate in range(49)
    )
    tiers = estimates.natural_value_tiers(
        spark, write_tables(tmp_path, charge_ledger=charges)
    )
    assert_same_rows(tiers, [(1, 123457.0, 123457.0, 123457.0, 49, 0.0)])


def test_value_estimates_beat_median_baseline_without_target_leakage(spark, sample_dir):
    months = Fleet(spark, sample_dir).asset_months().checkpoint()
    plates = values.estimate_values(months).toPandas().set_index("license_plate")
    labeled = plates.dropna(subset="known_value")
    reference = (
        run_reference_sql(sample_dir, "asset_month_build")
        .to_pandas()
        .query("equipment_value > 0")
    )

    assert (
        labeled["known_value"].to_dict()
        == reference.groupby("license_plate")["equipment_value"].median().to_dict()
    )
    assert plates["estimated_value"].between(0, np.inf, inclusive="neither").all()
    error = (labeled["estimated_value"] / labeled["known_value"] - 1).abs().median()
    assert (
        error
        <= (labeled["known_value"].median() / labeled["known_value"] - 1).abs().median()
        / 2
    )

    value = col("equipment_value")
    altered = months.withColumn(
        "equipment_value", when(col("license_plate") == "VXQ0A00", 7).otherwise(value)
    )
    reestimated = (
        values.estimate_values(altered).where("license_plate = 'VXQ0A00'").first()
    )
    assert (reestimated.known_value, reestimated.estimated_value) == (
        7,
        pytest.approx(plates["estimated_value"]["VXQ0A00"]),
    )


def test_type_predictions_are_accurate_without_target_leakage(spark, sample_dir):
    charges = Fleet(spark, sample_dir).ledger()
    plates = (
        equipment_type.classify_vehicles(charges).toPandas().set_index("license_plate")
    )
    labeled = plates.dropna(subset="known_type")

    assert set(plates.index) == set(
        run_reference_sql(sample_dir, "ledger_clean")["license_plate"].to_pylist()
    )
    assert plates["predicted_type"].isin(equipment_type.CLASSES).all()
    assert plates["confidence"].between(0, 1).all()
    assert (labeled["predicted_type"] == labeled["known_type"]).mean() >= 0.9

    altered_type = when(col("license_plate") == "VXQ0A00", "TOCO").otherwise(
        col("equipment_type")
    )
    reclassified = equipment_type.classify_vehicles(
        charges.withColumn("equipment_type", altered_type)
    )
    _, *prediction = plates.loc["VXQ0A00"]
    assert_same_rows(
        reclassified.where("license_plate = 'VXQ0A00'"),
        [("VXQ0A00", "OUTRO", *prediction)],
    )


def test_known_type_is_most_frequent_class(spark, tmp_path):
    types = {
        "A": ["toco", "truck", "cavalo"],
        "B": ["cavalo", "semi", None, None],
        "C": [None],
    }
    charges = make_ledger_rows(
        {"license_plate": plate, "equipment_type": label}
        for plate in types
        for label in types[plate]
    )

    rows = estimates.equipment_type_model(
        spark, write_tables(tmp_path, charge_ledger=charges)
    ).collect()

    assert {row.license_plate: row.known_type for row in rows} == {
        "A": "OUTRO",
        "B": "CARRETA",
        "C": None,
    }
    assert all(row.predicted_type and row.confidence for row in rows)


def test_backtest_error_is_within_ten_percent(spark, data_root):
    rows = estimates.fund_payment_forecast(spark, str(data_root / "sf0.1")).toPandas()
    backtest = rows.query("phase == 'backtest'")

    assert rows.groupby(["fund", "phase"]).size().tolist() == [6, 6, 6, 6]
    assert (
        backtest["forecast_total"] - backtest["actual_total"]
    ).abs().sum() <= 0.1 * backtest["actual_total"].sum()


def test_backtest_excludes_holdout_months_from_training(spark, tmp_path):
    charges = [
        {
            "fund": "FAP",
            "month_label": f"{name}/2025",
            "transaction_amount": "100" if index < 6 else "9000",
        }
        for index, name in enumerate(MONTH_NAMES)
    ]
    charges.append(
        {"fund": "DPA", "month_label": "Agosto/2025", "transaction_amount": "5"}
    )
    data_dir = write_tables(tmp_path, charge_ledger=make_ledger_rows(charges))

    rows = {
        row[:2]: row[2:]
        for row in forecast.forecast_funds(Fleet(spark, data_dir).ledger()).collect()
    }

    assert len(rows) == 24
    assert rows["FAP", date(2025, 12, 1)] == ("backtest", 9000, pytest.approx(100))
    assert rows["DPA", date(2025, 12, 1)] == ("backtest", 0, 0)
    assert rows["DPA", date(2026, 6, 1)] == ("future", None, pytest.approx(5))


def test_injected_anomalies_rank_high_for_review(spark, sample_dir):
    fleet = Fleet(spark, sample_dir)
    amount = col("transaction_amount")
    is_injected = (col("row_seq") % 400 == 0) & (amount > 0)
    charges = fleet.ledger().withColumn(
        "transaction_amount", when(is_injected, amount * 10).otherwise(amount)
    )

    scored = (
        anomalies.score_charges(ledger.enrich(charges, fleet.registry()))
        .withColumn("planted", is_injected)
        .toPandas()
    )

    assert sorted(scored["review_rank"]) == list(range(1, charges.count() + 1))
    assert np.isfinite(scored["anomaly_score"]).all()
    assert scored.sort_values("review_rank")["anomaly_score"].is_monotonic_decreasing
    assert (scored.query("planted")["review_rank"] <= len(scored) * 0.02).mean() >= 0.9


def test_name_matching_merges_spelling_variants_but_not_distinct_models(
    spark, tmp_path
):
    # The names and their misspellings are synthetic test data.
    spellings = {
        ("Implavéx", "SR Graneleiro 3E"): [
            ("IMPLAVEX ", "sr graneleiro 3e"),
            ("Impavéx", "SRGraneleiro3E"),
            ("Implave\N{COMBINING ACUTE ACCENT}x", "SR Granelerio 3E"),
            ("Impl.", "SR Gran. 3E"),
            ("Implavéx", "SR Graneleiro 3E - lona nova,\n" + "eixo trocado " * 500),
            ("Implavéx", "SR-Graneleiro 3E (vistoria)"),
        ],
        ("Implavéx", "SR Graneleiro 2E"): [],
        ("Valdrusk", "VQ 365 6x2"): [("Valdrusc", "VQ3656x2")],
    }
    rare_names = [
        ("Valdrusk", "VQ 366 6x2"),
        ("Valdrusk", "KQ 365 6x2"),
        ("Ostrelk", "VQ 365 6x2"),
        ("?", "-"),
    ]
    expected = {name: name for name in [*spellings, *rare_names]}
    expected |= {
        variant: name for name, variants in spellings.items() for variant in variants
    }
    names = [*spellings] * 40 + [*expected]
    data_dir = write_tables(
        tmp_path,
        charge_ledger=make_ledger_rows(
            {
                "license_plate": str(plate),
                "equipment_brand": brand,
                "equipment_model": model,
                "fund": "FAP",
            }
            for plate, (brand, model) in enumerate(names)
        ),
    )

    matches = vehicles.model_name_matching(spark, data_dir).collect()
    ranking = (
        vehicles.top_matched_models(spark, data_dir).orderBy("model_rank").collect()
    )

    assert {
        row[:2]: (row.matched_brand, row.matched_model) for row in matches
    } == expected
    assert [row.plates for row in ranking] == [47, 42, 41, 1, 1, 1, 1]


def test_name_matching_distinguishes_model_numbers_and_brands_and_infers_unknown_brand(
    spark, tmp_path
):
    # The names are synthetic test data.
    distinct_names = {
        ("Valdrusk", "FH"): 50,
        ("Valdrusk", "FH - 540"): 2,
        ("Valdrusk", "FH - 460"): 2,
        ("Ostrelk", "Axor (2544)"): 9,
        ("Ostrelk", "Axor (3344)"): 1,
        ("Ostrelk", "Baú (seco)"): 3,
        ("Ostrelk", "Baú (frigorífico)"): 3,
        ("Ostrelk", "Cargo"): 4,
        ("Ostrelk", "Cargomax"): 9,
        ("Valdrusk", "Cargomax"): 40,
        ("Desconhecido", "Cargomax"): 1,
    }
    merged = {
        ("Desconhecido", "axor 2544"): ("Ostrelk", "Axor (2544)"),
        ("Valdrusk", "FH; pneus"): ("Valdrusk", "FH"),
    }
    names = [
        *merged,
        *(name for name, count in distinct_names.items() for _ in range(count)),
    ]
    charges = make_ledger_rows(
        {"equipment_brand": brand, "equipment_model": model} for brand, model in names
    )

    matches = vehicles.model_name_matching(
        spark, write_tables(tmp_path, charge_ledger=charges)
    ).collect()

    assert {row[:2]: (row.matched_brand, row.matched_model) for row in matches} == dict(
        zip(distinct_names, distinct_names)
    ) | merged


def test_two_plates_with_known_values_are_estimated_from_each_other(spark, tmp_path):
    charges = make_ledger_rows(
        [{"equipment_value": "10"}, {"license_plate": "B", "equipment_value": "40"}]
    )
    estimated = estimates.value_estimation_model(
        spark, write_tables(tmp_path, charge_ledger=charges)
    )
    assert_same_rows(
        estimated.select("license_plate", "estimated_value"),
        [("AAA1111", 40.0), ("B", 10.0)],
    )
