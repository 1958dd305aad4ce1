"""Test the view index and dictionary pattern search against brute-force evaluation of every rule on every row."""

import random
import re

from pyspark.sql.functions import col, explode, lit

from haulshare.operators import pattern_search, view_index
from haulshare.operators.filters import FIELDS, Rule
from haulshare.operators.frames import local_table
from haulshare.operators.view_index import ViewIndex, build_rule_table
from haulshare.session import stage
from tests.support import collect_sorted_rows

PATTERN_PARTS = [
    *"abc ski abc ski 12- a b k . ^ $ | | * + ? {2} {0,1}? \\d \\| \\. \\b [ab] [^|] []a] (abc|12)".split(),
    *[
        "(a(b))",
        "(?:ab)",
        "(?x)",
        "(?-i)",
        " ",
        "\\Qa*\\E",
        "\\x61",
        "\\p{L}",
        "(?!abc)",
        "(",
        "é",
        "SKI",
    ],
]
VALUE_PARTS = [
    "abc",
    "ABC",
    "ab",
    "ski",
    "ſKİ",
    "skı",
    "12-",
    "1",
    " ",
    "|",
    ".",
    "É",
    "c",
    "]",
    "\n",
]


def test_trigram_filter_has_no_false_negatives(spark):
    rng = random.Random(1)
    patterns = {
        "".join(rng.choices(PATTERN_PARTS, k=rng.randint(1, 5))) for _ in range(1500)
    }
    values = sorted(
        {"".join(rng.choices(VALUE_PARTS, k=rng.randint(0, 4))) for _ in range(150)}
    )
    patterns_df = local_table(
        spark, [("f", pattern) for pattern in patterns], "field string, pattern string"
    )
    patterns_df = stage(patterns_df.filter(pattern_search.is_valid(col("pattern"))))
    all_pairs_df = patterns_df.select(
        "field", explode(lit(values)).alias("value"), "pattern"
    )
    dictionary_df = local_table(
        spark,
        [("f", value) for value in [*values, *values, None]],
        "field string, value string",
    )

    expected = collect_sorted_rows(
        all_pairs_df.filter(pattern_search.contains(col("value"), col("pattern")))
    )
    assert (
        len(expected) > 5000
        and collect_sorted_rows(pattern_search.find_matches(dictionary_df, patterns_df))
        == expected
    )


def test_pattern_is_evaluated_once_per_distinct_candidate_value(spark, capsys):
    # Backtracking would take hours if this pattern were evaluated against the long string of repeated letters.
    slow_pattern = ".*.*.*.*.*.*.*.*volvo|^x1\\d"
    rows = [
        ("model", value) for value in ("a" * 500, "Volvo FH", "vol olv lvo")
    ] * 1000 + [("brand", "Volvo")]
    values_df = local_table(spark, rows, "field string, value string")
    patterns_df = local_table(
        spark,
        [("model", slow_pattern.replace("x1", "x12"))] * 3,
        "field string, pattern string",
    )

    assert collect_sorted_rows(
        pattern_search.find_candidates(values_df, patterns_df).select("value")
    ) == [("Volvo FH",), ("vol olv lvo",)]
    matches_df = pattern_search.find_matches(values_df, patterns_df).select("value")
    matches_df.explain()
    assert collect_sorted_rows(matches_df) == [("Volvo FH",)]
    plan = capsys.readouterr().out
    assert plan.count("RLIKE(value") == 1 and plan.index("RLIKE(value") < plan.index(
        "Aggregate"
    )


def test_view_index_matches_brute_force_and_plan_size_is_independent_of_view_count(
    spark, capsys
):
    rng = random.Random(2)
    fields = ["LICENSE_PLATE", "MONTH", "FUNDO", "EQUIPMENT_MODEL"]
    values = [None, *(f"v{number:03}" for number in range(12))]

    def make_random_rule():
        operator = rng.choice(["in", "in", "not in", "contains"])
        pattern = f"V00[{rng.randrange(9)}-9]|v011"
        return Rule(
            rng.choice(fields), operator, rng.sample(values, rng.randrange(7)), pattern
        )

    def matches_rule(rule, value):
        if rule.operator == "contains":
            return bool(re.search(rule.search_text, value or "", re.IGNORECASE))
        return (value is not None and value in rule.selected) == (rule.operator == "in")

    views = [
        (str(number), [make_random_rule() for _ in range(rng.randrange(5))])
        for number in range(10_000)
    ]
    months = [tuple(rng.choices(values, k=4)) for _ in range(25)]
    months_df = local_table(
        spark, months, ", ".join(f"{FIELDS[field]} string" for field in fields)
    )
    expected = [
        (*month, name)
        for name, rules in views
        for month in months
        if all(matches_rule(rule, month[fields.index(rule.field)]) for rule in rules)
    ]

    plan_lengths = []
    for view_count in (100, 10_000):
        matched_df = ViewIndex(
            stage(build_rule_table(spark, dict(views[:view_count])))
        ).view_rows(months_df)
        matched_df.explain()
        plan_lengths.append(len(re.sub(r"\d+", "", capsys.readouterr().out)))
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(expected)
    assert plan_lengths[1] < 1.05 * plan_lengths[0]


def test_many_views_are_evaluated_once_per_distinct_value_combination(
    spark, monkeypatch
):
    row_counts = []
    original_with_counted_views = view_index._with_counted_views

    def record_row_count(df, *args):
        row_counts.append(df.count())
        return original_with_counted_views(df, *args)

    monkeypatch.setattr(view_index, "_with_counted_views", record_row_count)
    views = {
        str(n): [Rule("MONTH", "in", [str(n)]), Rule("FUNDO", "not in", ["FAP"])]
        for n in range(400)
    }
    months = [(str(n), str(n % 3), [None, "FAP"][n % 2]) for n in range(600)]
    months_df = local_table(
        spark, months, "license_plate string, month_label string, fund string"
    )

    matched_df = ViewIndex(build_rule_table(spark, views)).view_rows(months_df)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        (*month, month[1]) for month in months if month[2] is None
    )
    assert row_counts == [6]
