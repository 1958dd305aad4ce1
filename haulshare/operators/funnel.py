"""Filter funnels showing what each rule of a saved view removes, in one fixed-size plan for any number of views.

A selection is the cumulative set of a view's rules up to a given step. Views with the same leading rules, in any order,
share a selection, so each distinct selection is indexed and aggregated once. An asset-month is paired only with the
selections it matches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    when,
)

from haulshare.functions.figures import coalesce_zero
from haulshare.operators import filters
from haulshare.operators.joins import join_lookup
from haulshare.operators.view_index import ViewIndex
from haulshare.session import stage

_METRICS = ("asset_months", "plates", "current_total", "simulated_total")
# Sentinel ids for every view's baseline selections, at steps -1 and 0. Index ids are positive, so they cannot collide.
_ALL_ROWS, _DEFAULT_FILTERS = -1, 0


def filter_funnel(priced: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the report metrics after applying each of a view's rules in turn. Step 0 is the default filters.

    Rules are applied in ``rule_id`` order, and each gets a row, even if it is a duplicate or has no effect.
    ``removed`` counts the asset-months that a step filters out. Views with an invalid pattern are logged and skipped.
    """
    valid_views = ViewIndex(rules).views.filter("NOT is_rejected").select("view_name")
    steps = stage(rule_steps(rules.join(valid_views, "view_name")))
    selections = steps.dropDuplicates(["selection"]).select(
        col("selection").alias("view_name"), inline("rules")
    )
    index = ViewIndex(selections)

    indexed_steps = steps.join(
        index.views.select(col("view_name").alias("selection"), "view_id"), "selection"
    )
    baseline = valid_views.withColumn(
        "step_no", explode(lit([_ALL_ROWS, _DEFAULT_FILTERS]))
    )
    all_steps = indexed_steps.unionByName(
        baseline.withColumn("view_id", col("step_no")), allowMissingColumns=True
    )
    previous_count = lag("asset_months").over(
        Window.partitionBy("view_name").orderBy("step_no")
    )
    return (
        join_lookup(
            all_steps,
            stage(_totals_by_selection(priced, index)),
            ["view_id"],
            "left",
            spread_by=["view_name"],
        )
        .select(
            "view_name",
            "step_no",
            "rule_id",
            *(coalesce_zero(name).alias(name) for name in _METRICS)
        )
        .withColumn("removed", previous_count - col("asset_months"))
        .filter(col("step_no") != _ALL_ROWS)
    )


def rule_steps(rules: DataFrame) -> DataFrame:
    """Return each rule's ``step_no`` in its view, the cumulative set of ``rules``, and its hash as ``selection``."""
    window = Window.partitionBy("view_name").orderBy("rule_id")
    rule_set = sort_array(
        collect_set(struct("field_name", "op_name", "selected", "search_text")).over(
            window
        )
    )
    steps = rules.select(
        "view_name",
        row_number().over(window).alias("step_no"),
        "rule_id",
        rule_set.alias("rules"),
    )
    return steps.withColumn("selection", sha2(to_json("rules"), 256))


def _totals_by_selection(priced: DataFrame, index: ViewIndex) -> DataFrame:
    """Aggregate the metrics of each non-empty selection. Rows are grouped by plate first, which needs no shuffle."""
    view_ids = when(
        filters.build_predicate(), array_append("view_ids", lit(_DEFAULT_FILTERS))
    ).otherwise(array())
    metrics = {
        "asset_months": lit(1),
        "current_total": "current_payment",
        "simulated_total": "simulated_payment",
    }
    return (
        index.with_view_ids(priced)
        .withColumn("view_id", explode(array_append(view_ids, lit(_ALL_ROWS))))
        .groupBy("license_plate", "view_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
        .groupBy("view_id")
        .agg(count("*").alias("plates"), *(F.sum(name).alias(name) for name in metrics))
    )
