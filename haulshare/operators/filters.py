"""Report filters, saved views (named sets of filters), and the options available to filters and drill-downs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from haulshare.errors import InputError
from haulshare.functions.figures import label_sort_key
from haulshare.functions.months import ALL_MONTHS, month_sort_key
from haulshare.operators.frames import unpivot_columns
from haulshare.operators.ledger import REPORTED_FUNDS
from haulshare.operators.ordering import with_row_number
from haulshare.operators.pattern_search import SEARCH_FLAGS
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff

# Maps each filterable field to its column in the priced asset-months.
FIELDS = {
    "YEAR": "label_year",
    "MONTH": "month_label",
    "EQUIP_VAL_BUCKET": "tier",
    "FUNDO": "fund",
    "LICENSE_PLATE": "license_plate",
    "EQUIPMENT_TYPE": "equipment_type",
    "EQUIPMENT_BRAND": "equipment_brand",
    "EQUIPMENT_MODEL": "equipment_model",
    "ENTRY_TYPE": "entry_type",
}


@dataclass(frozen=True)
class Rule:
    """A filter on one field: ``in`` or ``not in`` a list of values, or ``contains`` a regular expression.

    A rule with an unknown field or operator, a selection of None or a blank pattern matches every row.
    """

    field: str
    operator: str
    selected: Sequence[str | None] | None = None
    search_text: str | None = None

    @property
    def pattern(self) -> str | None:
        """The regular expression that the rule searches for, if any."""
        text = (self.search_text or "").strip()
        return (
            SEARCH_FLAGS + text
            if text and self.operator == "contains" and self.field in FIELDS
            else None
        )

    def keeps(self) -> Column:
        """Return the rule's non-null predicate. Nulls match no selection, so unlike in SQL ``not in`` keeps them."""
        if self.pattern is not None:
            return col(FIELDS[self.field]).rlike(self.pattern).eqNullSafe(True)
        if (
            self.field not in FIELDS
            or self.operator not in ("in", "not in")
            or self.selected is None
        ):
            return lit(True)
        is_selected = (
            col(FIELDS[self.field])
            .isin(sorted(set(self.selected) - {None}))
            .eqNullSafe(True)
        )
        return is_selected if self.operator == "in" else ~is_selected


# The default filters as a rule that can be combined with others: the month label must end in a year.
DEFAULT_RULES = (Rule("YEAR", "contains", search_text="."),)


def build_predicate(rules: Iterable[Rule] | None = None) -> Column:
    """Build a predicate for priced asset-months matching all rules. None applies the default: a parseable year."""
    if rules is None:
        return isnotnull("label_year")
    return all_of([rule.keeps() for rule in rules])


def all_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with AND in a balanced tree, since a chain of thousands would overflow the planner's stack."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(True)
    return all_of(conditions[: len(conditions) // 2]) & all_of(
        conditions[len(conditions) // 2 :]
    )


def get_pattern_error(spark: SparkSession, rule: Rule) -> str | None:
    """Return an error message if the rule's pattern is invalid for the Java regex engine that Spark uses, else None."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(rule.pattern)
    except IllegalArgumentException as error:
        reason = str(error).splitlines()[0].partition(" near index")[0]
        return f"Invalid pattern {rule.search_text!r} for {rule.field}: {reason}."
    return None


def validate_rules(spark: SparkSession, rules: Iterable[Rule]) -> None:
    """Raise ``InputError`` if a pattern is invalid."""
    for rule in rules:
        if rule.pattern is not None and (error := get_pattern_error(spark, rule)):
            raise InputError(error)


def reset_stale_tier_selections(rules: Sequence[Rule], priced: DataFrame) -> list[Rule]:
    """Return the rules, resetting any selection that includes a tier missing from ``priced`` to all tiers in use.

    Such a selection was made under another tariff, and would otherwise hide rows only because a label has changed.
    """
    selections = [
        set(rule.selected or ()) - {None} if FIELDS.get(rule.field) == "tier" else set()
        for rule in rules
    ]
    active_tiers = (
        {row.tier for row in priced.select("tier").distinct().collect()}
        if any(selections)
        else set()
    )
    pairs = zip(rules, selections, strict=True)
    return [
        replace(rule, selected=sorted(active_tiers)) if tiers - active_tiers else rule
        for rule, tiers in pairs
    ]


def view_rules(rule_table: DataFrame, view_name: str) -> list[Rule]:
    """Collect only the given saved view's rules, in order. Raise ``InputError`` if the view does not exist."""
    rows = sorted(
        rule_table.filter(col("view_name") == view_name).collect(),
        key=lambda row: row.rule_id,
    )
    if not rows:
        raise InputError(f"{view_name!r} is none of the saved views.")
    return [
        Rule(row.field_name, row.op_name, row.selected, row.search_text) for row in rows
    ]


def in_reported_funds(
    df: DataFrame, funds: Sequence[str] = REPORTED_FUNDS
) -> DataFrame:
    """Filter to the funds that have dedicated reports."""
    return df.filter(col("fund").isin(*funds))


def drill_down(
    priced: DataFrame, fund: str, tier: str | None = None, period: str = ALL_MONTHS
) -> DataFrame:
    """Filter to one fund and, optionally, one tier and one month."""
    return priced.filter(
        build_predicate(
            [
                Rule("FUNDO", "in", [fund]),
                Rule("EQUIP_VAL_BUCKET", "in", None if tier is None else [tier]),
                Rule("MONTH", "in", None if period == ALL_MONTHS else [period]),
            ]
        )
    )


def options(priced: DataFrame) -> DataFrame:
    """Return each field's distinct values, numbered in display order: chronological for months, else lexicographic."""
    values = (
        priced.select(*(col(column).alias(field) for field, column in FIELDS.items()))
        .unpivot([], list(FIELDS), "field_name", "option_value")
        .dropna()
        .distinct()
    )
    month_order = when(
        col("field_name") == "MONTH", month_sort_key(col("option_value"))
    )
    return with_row_number(
        values, "option_position", [month_order, "option_value"], ["field_name"]
    )


def drilldown_choices(priced: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Return the tiers and periods available for drill-down in each fund, numbered in display order."""
    kind = col("choice_kind")
    choice = col("choice")
    unpivoted = unpivot_columns(
        [
            ("tier", col("tier")),
            ("period", lit(ALL_MONTHS)),
            ("period", col("month_label")),
        ]
    )
    choices = (
        in_reported_funds(priced)
        .select("fund", unpivoted.alias("choice_kind", "choice"))
        .distinct()
    )
    sort_key = when(kind == "tier", label_sort_key(choice, tariff.labels)).when(
        choice != ALL_MONTHS, month_sort_key(choice)
    )
    return with_row_number(
        choices,
        "choice_position",
        [sort_key.asc_nulls_first(), choice],
        ["fund", "choice_kind"],
        "int",
    )
