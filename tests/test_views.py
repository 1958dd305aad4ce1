"""Test saved views against a row-by-row reference implementation of their filter rules."""

import re
from collections import defaultdict
from statistics import mean

import pytest

from haulshare.operators.filters import FIELDS
from haulshare.operators.tariffs import OUT_OF_RANGE, UNVALUED
from haulshare.plans import reports
from tests.support import assert_same_rows, read_rows, run_reference_sql


def matches_rule(rule, month):
    if rule["field_name"] not in FIELDS:
        return True
    value = month[FIELDS[rule["field_name"]]]
    pattern = (rule["search_text"] or "").strip()
    if rule["op_name"] == "contains" and pattern:
        return (
            re.search(pattern, value or "", re.IGNORECASE) is not None
            and value is not None
        )
    if rule["op_name"] in ("in", "not in") and rule["selected"] is not None:
        return (value is not None and value in rule["selected"]) == (
            rule["op_name"] == "in"
        )
    return True


@pytest.fixture(scope="module")
def rules(odd_dir):
    rules_by_view = defaultdict(list)
    for rule in read_rows(odd_dir, "filter_rules"):
        rules_by_view[rule["view_name"]].append(rule)
    return rules_by_view


@pytest.fixture(scope="module")
def kept_by_view(odd_dir, rules):
    """The asset-months of each view; None for a rejected one."""
    months = run_reference_sql(odd_dir, "priced_months").to_pylist()
    matches_by_view = {}
    for view in rules:
        try:
            matches_by_view[view] = [
                month
                for month in months
                if all([matches_rule(rule, month) for rule in rules[view]])
            ]
        except re.error:
            matches_by_view[view] = None
    return matches_by_view


def test_saved_view_rows_match_reference(spark, odd_dir, kept_by_view, caplog):
    expected = [
        (
            view,
            *map(month.get, ("month_label", "license_plate", "tier")),
            *payment_and_difference(month),
        )
        for view, months in kept_by_view.items()
        for month in months or []
    ]
    assert_same_rows(reports.saved_view_rows(spark, odd_dir), expected)
    assert (
        "View busca_quebrada is rejected. Invalid pattern '(wx' for LICENSE_PLATE: Unclosed group."
        in caplog.text
    )


def test_saved_view_summary_matches_reference(spark, odd_dir, kept_by_view):
    base_plates = run_reference_sql(odd_dir, "headline_summary")["base_plates"][
        0
    ].as_py()
    expected = []
    for view, months in kept_by_view.items():
        status = "rejected" if months is None else "ok" if months else "empty"
        expected.append(
            (view, status, *reference_summary_metrics(months or [], base_plates))
        )

    assert {row[1] for row in expected} == {"ok", "empty", "rejected"}
    assert_same_rows(reports.saved_view_summary(spark, odd_dir), expected)


def test_scenario_view_summary_matches_reference(spark, odd_dir, rules, kept_by_view):
    months, tiers = (
        run_reference_sql(odd_dir, name).to_pylist()
        for name in ("priced_months", "parsed_tiers")
    )
    base_plates = len({month["license_plate"] for month in months})
    expected = []
    for scenario in {tier["scenario"] for tier in tiers}:
        valid_tiers = [
            tier
            for tier in tiers
            if tier["scenario"] == scenario and tier["status"] == "valid"
        ]
        priced_months = [
            reference_reprice(
                month, sorted(valid_tiers, key=lambda tier: tier["match_order"])
            )
            for month in months
        ]
        tier_labels = {month["tier"] for month in priced_months}
        for view, view_rules in rules.items():
            is_rejected, effective_rules = kept_by_view[view] is None, [
                reset_stale_tier_rule(rule, tier_labels) for rule in view_rules
            ]
            matches = (
                []
                if is_rejected
                else [
                    month
                    for month in priced_months
                    if all(matches_rule(rule, month) for rule in effective_rules)
                ]
            )
            status = "rejected" if is_rejected else "ok" if matches else "empty"
            metrics = *reference_summary_metrics(matches, base_plates), sum(
                month["is_out_of_range"] for month in matches
            )
            expected.append(
                (
                    scenario,
                    view,
                    status,
                    effective_rules != view_rules and not is_rejected,
                    *metrics,
                )
            )

    assert any(row[3] for row in expected)
    assert_same_rows(reports.scenario_view_summary(spark, odd_dir), expected)


def test_added_filter_funnel_matches_reference(spark, odd_dir, rules, kept_by_view):
    months = run_reference_sql(odd_dir, "priced_months").to_pylist()
    expected = []
    for view in (view for view in rules if kept_by_view[view] is not None):
        remaining = months
        for step_no, rule in enumerate(
            [None, *sorted(rules[view], key=lambda rule: rule["rule_id"])]
        ):
            previous, remaining = remaining, [
                month
                for month in remaining
                if (matches_rule(rule, month) if rule else month["label_year"])
            ]
            row_count, plate_count, _, _, current, simulated, *_ = (
                reference_summary_metrics(remaining, 0)
            )
            metrics = (
                row_count,
                plate_count,
                current,
                simulated,
                len(previous) - row_count,
            )
            expected.append((view, step_no, rule and rule["rule_id"], *metrics))

    assert_same_rows(reports.added_filter_funnel(spark, odd_dir), expected)


def reference_reprice(month, tiers):
    value = month["equipment_value"]
    candidate_tiers = [tier for tier in tiers if tier["range_start"] <= value]
    matching_tiers = [
        tier
        for tier in candidate_tiers
        if tier["range_end"] is None or value <= tier["range_end"]
    ]
    label, fee = (
        (matching_tiers[0]["tier_label"], matching_tiers[0]["monthly_fee"])
        if matching_tiers
        else (OUT_OF_RANGE, 0)
    )
    label, fee = (label, fee) if value > 0 else (UNVALUED, 0)
    pricing_fields = {
        "tier": label,
        "simulated_payment": fee,
        "difference": fee - month["current_payment"],
    }
    return (
        month | pricing_fields | {"is_out_of_range": value > 0 and not matching_tiers}
    )


def reset_stale_tier_rule(rule, tier_labels):
    is_tier_selection = rule["field_name"] == "EQUIP_VAL_BUCKET" and rule[
        "op_name"
    ] in ("in", "not in")
    return (
        rule | {"selected": tier_labels}
        if is_tier_selection and set(rule["selected"] or []) - tier_labels - {None}
        else rule
    )


def payment_and_difference(month):
    return float(month["current_payment"]), float(month["difference"])


def reference_summary_metrics(months, base_plates):
    current, simulated, difference = (
        float(sum(month[name] for month in months))
        for name in ("current_payment", "simulated_payment", "difference")
    )
    return (
        len(months),
        len({month["license_plate"] for month in months}),
        base_plates,
        float(
            mean(
                [
                    month["equipment_value"]
                    for month in months
                    if month["equipment_value"] > 0
                ]
                or [0]
            )
        ),
        current,
        simulated,
        difference,
        difference / current * 100 if current else 0.0,
        sum(month["difference"] < 0 for month in months),
        sum(month["difference"] > 0 for month in months),
        sum(month["equipment_value"] <= 0 for month in months),
    )
