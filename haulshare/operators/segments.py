"""Generate saved views from the fleet data as rule tables for ``ViewIndex``. This produces thousands of views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    format_string,
    inline,
    lit,
    regexp_extract,
    struct,
    to_json,
    upper,
)

from haulshare.operators.ledger import REPORTED_FUNDS

# Matches a model designation: a word followed by a number, such as "FH 540" or "Titan-2".
_DESIGNATION = r"\A[^A-Za-z0-9]*([A-Za-z]+)[ -]*([0-9]+)"


def segment_rules(priced: DataFrame, main_fund: str = REPORTED_FUNDS[0]) -> DataFrame:
    """Build two views per distinct (brand, entry type, year): one over all funds and one excluding ``main_fund``."""
    field_to_column = {
        "EQUIPMENT_BRAND": "equipment_brand",
        "ENTRY_TYPE": "entry_type",
        "YEAR": "label_year",
    }
    excluded_fund = explode(array(lit(None), lit(main_fund))).alias("without_fund")
    views = (
        priced.select(*field_to_column.values())
        .dropna()
        .distinct()
        .select("*", excluded_fund)
    )
    rules = [
        _rule(field, "in", selected=col(column))
        for field, column in field_to_column.items()
    ]
    rules.append(_rule("FUNDO", "not in", selected=col("without_fund")))
    return _rule_table(views, to_json(struct("*")), *rules)


def model_search_rules(priced: DataFrame) -> DataFrame:
    """Build a view per designation that starts a model name. Each matches it anywhere, with any spaces or hyphens."""
    word, number = (
        upper(regexp_extract("equipment_model", _DESIGNATION, group))
        for group in (1, 2)
    )
    models = priced.select("equipment_model").distinct()
    views = (
        models.select(word.alias("word"), number.alias("number"))
        .filter("word != ''")
        .distinct()
    )
    pattern = format_string("%s[ -]*%s", "word", "number")
    return _rule_table(
        views,
        concat_ws(" ", "word", "number"),
        _rule("EQUIPMENT_MODEL", "contains", pattern=pattern),
    )


def _rule(
    field: str,
    operator: str,
    selected: Column | None = None,
    pattern: Column | None = None,
) -> Column:
    struct_fields = {
        "field_name": lit(field),
        "op_name": lit(operator),
        "selected": (
            lit(None).cast("array<string>") if selected is None else array(selected)
        ),
        "search_text": lit(pattern).cast("string"),
    }
    return struct(*(column.alias(name) for name, column in struct_fields.items()))


def _rule_table(views: DataFrame, view_name: Column, *rules: Column) -> DataFrame:
    return views.select(view_name.alias("view_name"), inline(array(*rules)))
