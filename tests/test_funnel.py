"""Tests for the filter funnel over many saved views, against a reference that applies rules sequentially."""

import random
import re

import pytest

from haulshare.operators.filters import Rule
from haulshare.operators.frames import local_table
from haulshare.operators.funnel import filter_funnel, rule_steps
from haulshare.operators.view_index import build_rule_table
from haulshare.session import stage
from tests.support import collect_sorted_rows

FIELDS = ["LICENSE_PLATE", "YEAR", "FUNDO"]
ASSET_MONTHS_SCHEMA = "license_plate string, label_year string, fund string, current_payment bigint, simulated_payment bigint"
VALUES = [None, *(f"v{i:03}" for i in range(6))]


def keeps(rule, row):
    value = row[FIELDS.index(rule.field)]
    if rule.operator == "contains":
        return bool(re.search(rule.search_text, value or "", re.IGNORECASE))
    return (value is not None and value in rule.selected) == (rule.operator == "in")


def reference_funnel(asset_months, views):
    for name, rules in views.items():
        remaining = asset_months
        for step_no, rule in enumerate(
            [Rule("YEAR", "contains", search_text="."), *rules]
        ):
            previous, remaining = remaining, [
                row for row in remaining if keeps(rule, row)
            ]
            totals = (sum(row[column] for row in remaining) for column in (3, 4))
            yield name, step_no, len(remaining), len(
                {row[0] for row in remaining}
            ), *totals, len(previous) - len(remaining)


@pytest.mark.parametrize(
    ("view_count", "settings"), [(10_000, "spark"), (50, "as_if_large")]
)
def test_funnel_matches_brute_force_for_all_views_and_steps(
    spark, request, caplog, view_count, settings
):
    request.getfixturevalue(settings)
    rng = random.Random(3)

    def make_random_rule():
        operator = rng.choice(["in", "not in", "contains"])
        pattern = f"V00[{rng.randrange(5)}-5]"
        return Rule(
            rng.choice(FIELDS), operator, rng.sample(VALUES, rng.randrange(6)), pattern
        )

    rules = [make_random_rule() for _ in range(60)]
    views = {str(i): rng.choices(rules, k=rng.randint(1, 4)) for i in range(view_count)}
    asset_months = [
        (rng.choice(VALUES[1:]), *rng.choices(VALUES, k=2), i - 5, 2**i)
        for i in range(30)
    ]
    invalid_views = {"broken": [rules[0], Rule("FUNDO", "contains", search_text="(v")]}
    funnel_df = filter_funnel(
        local_table(spark, asset_months, ASSET_MONTHS_SCHEMA),
        stage(build_rule_table(spark, views | invalid_views)),
    )

    assert collect_sorted_rows(funnel_df.drop("rule_id")) == collect_sorted_rows(
        list(reference_funnel(asset_months, views))
    )
    assert (
        caplog.text.count("is rejected") == 1
        and "View broken is rejected" in caplog.text
    )


def test_steps_with_same_cumulative_rules_share_a_selection(spark):
    fund_rule = Rule("FUNDO", "in", ["FAP"])
    year_rule = Rule("YEAR", "in", ["2025"])
    views = {
        "a": [fund_rule, year_rule],
        "b": [fund_rule, fund_rule],
        "c": [year_rule, fund_rule],
        "d": [Rule("YEAR", "in", [])],
    }
    steps_df = rule_steps(
        build_rule_table(spark, views | {"e": [Rule("YEAR", "in")]})
    ).orderBy("rule_id")
    selections = [step.selection for step in steps_df.collect()]

    assert [selections.index(selection) for selection in selections] == [
        0,
        1,
        0,
        0,
        4,
        1,
        6,
        7,
    ]
