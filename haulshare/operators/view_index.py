"""Saved views as data: any number of them applied to the asset-months by a plan whose size does not depend on it.

Rules are first settled per view, field and distinct value. The result is inverted, so that each value lists the views
that it satisfies on its field and the views that it rules out. A row looks up its few values, and belongs to the views
that it meets once for every field they restrict (the counting algorithm of Yan and García-Molina, "Index Structures for
Selective Dissemination of Information", 1994). A row never meets a view that mentions none of its values.

A value such as a year can still be mentioned by thousands of views. The counting is then done once for each combination
of values that occurs, and a row only looks up the result.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    create_map,
    explode,
    format_string,
    get,
    greatest,
    isnotnull,
    isnull,
    left,
    lit,
    monotonically_increasing_id,
    nullif,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from haulshare.functions.cells import trimmed
from haulshare.operators import pattern_search
from haulshare.operators.filters import FIELDS, Rule, get_pattern_error
from haulshare.operators.frames import local_table, unpivot_columns
from haulshare.operators.joins import join_lookup
from haulshare.schemas import SCHEMAS
from haulshare.session import get_shuffle_partitions, stage

log = logging.getLogger(__name__)

# The low bits of a view ID encode the number of fields it restricts, so matching needs only the IDs.
_COUNT_BITS = 4
# Synthetic field used to index unrestricted views. It has the same value in every row.
_MATCH_ALL = "every_row"
_MAX_LOGGED_REJECTIONS = 100
# Up to this many postings per row, matching each row is cheaper than an extra pass to find distinct combinations.
_MAX_LISTED_PER_ROW = 256


def build_rule_table(
    spark: SparkSession, views: Mapping[str, Iterable[Rule]]
) -> DataFrame:
    """Build a ``filter_rules`` DataFrame from named rule sets. A view without rules gets a match-all rule."""
    rules = [
        (name, rule)
        for name, view_rules in views.items()
        for rule in list(view_rules) or [Rule("MONTH", "in")]
    ]
    rows = [
        (name, rule.field, rule.operator, rule.selected, rule.search_text)
        for name, rule in rules
    ]
    return local_table(
        spark,
        [(rule_id, *row) for rule_id, row in enumerate(rows)],
        SCHEMAS["filter_rules"],
    )


class ViewIndex:
    """Validated, materialised views from a rule table. A view with an invalid pattern is logged and matches no rows.

    ``views`` has one row per view: ``view_id``, ``view_name``, ``is_rejected`` and the effective ``rules``. Each rule
    has a ``field``, an ``excludes`` flag, and either ``selected`` values or a ``pattern``.

    Args:
        ignoring: columns whose rules the caller applies, such as ``tier`` when it depends on the tariff.
    """

    def __init__(self, rules: DataFrame, ignoring: Sequence[str] = ()):
        field = col("rule.field")
        pattern = col("rule.pattern")
        is_indexed = ~field.isin(list(ignoring))
        invalid = when(
            pattern.isNotNull() & ~pattern_search.is_valid(pattern),
            struct("field_name", "search_text"),
        )
        by_view = (
            rules.withColumn("rule", _parse_rule())
            .withColumn("faulty", invalid)
            .groupBy("view_name")
            .agg(
                collect_set("rule").alias("rules"),
                size(
                    collect_set(when(is_indexed & ~col("rule.excludes"), field))
                ).alias("restricted"),
                F.min("faulty").alias("faulty"),
            )
        )
        view_id = shiftleft(monotonically_increasing_id(), _COUNT_BITS) + greatest(
            "restricted", lit(1)
        )
        staged = stage(
            by_view.withColumns(
                {"view_id": view_id, "is_rejected": isnotnull("faulty")}
            )
        )
        valid_views = staged.filter("NOT is_rejected")
        self.views = staged.select("view_id", "view_name", "is_rejected", "rules")
        self._faults = staged.filter("is_rejected").select("view_name", "faulty.*")
        self._unrestricted = valid_views.filter("restricted = 0").select("view_id")
        self._rules = (
            valid_views.withColumn("rule", explode("rules"))
            .filter(is_indexed)
            .select("view_id", "rule.*")
        )
        for name, field_name, search_text in self._faults.orderBy("view_name").take(
            _MAX_LOGGED_REJECTIONS
        ):
            error = get_pattern_error(
                rules.sparkSession,
                Rule(field_name, "contains", search_text=search_text),
            )
            log.warning("View %s is rejected. %s", name, error)

    def rejections(self) -> DataFrame:
        """Return all rejected views with their ``reason``, including those beyond the logging limit."""
        reason = format_string(
            "Invalid pattern '%s' for %s.", "search_text", "field_name"
        )
        return self._faults.select("view_name", reason.alias("reason"))

    def with_view_ids(self, priced: DataFrame) -> DataFrame:
        """Add each row's matching ``view_ids``. Columns referenced by rules may be scanned more than once."""
        has_pattern = dict(
            self._rules.groupBy("field").agg(count("pattern") > 0).collect()
        )
        fields = sorted(has_pattern)
        postings = stage(
            self._postings(priced, [field for field in fields if has_pattern[field]])
        )
        max_lengths = postings.groupBy("field").agg(
            F.max(size("lists.met") + size("lists.out"))
        )
        if (
            not fields
            or sum(length for _, length in max_lengths.collect()) <= _MAX_LISTED_PER_ROW
        ):
            return _with_counted_views(priced, postings, fields)

        # Repartition explicitly: the data is small but expensive to process, so Spark would use too few tasks.
        combinations = stage(priced.select(*fields).distinct()).repartition(
            get_shuffle_partitions(priced.sparkSession)
        )
        matched = stage(
            _with_counted_views(combinations, postings, fields).hint("rebalance")
        )
        return join_lookup(
            priced, matched, fields, "left", spread_by=priced.columns[:2]
        )

    def view_rows(self, priced: DataFrame) -> DataFrame:
        """Return one row per view and matching asset-month, with its ``view_name``."""
        rows = self.with_view_ids(priced).select(
            *priced.columns, explode("view_ids").alias("view_id")
        )
        view_names = self.views.select("view_id", "view_name")
        return join_lookup(
            rows, view_names, ["view_id"], spread_by=priced.columns[:2]
        ).drop("view_id")

    def _postings(self, priced: DataFrame, regex_fields: Sequence[str]) -> DataFrame:
        """Build posting ``lists`` of satisfied (``met``) and excluded (``out``) views per ``field`` and ``value``."""
        include_count = count_if(~col("excludes"))
        rules = self._rules.withColumn(
            "needed", include_count.over(Window.partitionBy("view_id", "field"))
        )
        rule_columns = ["view_id", "field", "excludes", "needed"]
        matches = rules.select(*rule_columns, explode("selected").alias("value"))
        if regex_fields:
            values = priced.select(
                unpivot_columns((name, col(name)) for name in regex_fields).alias(
                    "field", "value"
                )
            )
            pattern_matches = pattern_search.find_matches(
                values, self._rules.dropna(subset="pattern")
            )
            matches = matches.union(
                rules.join(pattern_matches, ["field", "pattern"]).select(
                    *rule_columns, "value"
                )
            )
        matches = matches.union(
            self._unrestricted.select("view_id", *map(lit, (_MATCH_ALL, False, 1, "")))
        )

        passes = ~bool_or("excludes") & (include_count == col("needed"))
        evaluated = matches.groupBy("field", "value", "view_id", "needed").agg(
            passes.alias("passes")
        )
        conditions = {"met": col("passes"), "out": col("needed") == 0}
        id_lists = [
            collect_list(when(cond, col("view_id"))).alias(name)
            for name, cond in conditions.items()
        ]
        return evaluated.groupBy("field", "value").agg(struct(*id_lists).alias("lists"))


def _with_counted_views(
    priced: DataFrame, postings: DataFrame, ruled: Sequence[str]
) -> DataFrame:
    """Add ``view_ids`` by counting each view's occurrences in ``postings`` across the row's ``ruled`` fields."""
    # Prevent constant folding of the join key, or Spark would turn the lookup into a cross join.
    rows = priced.withColumn(
        _MATCH_ALL, left(isnull(priced.columns[0]).cast("string"), lit(0))
    )
    fields = [_MATCH_ALL, *ruled]
    empty_ids = array().cast("array<bigint>")
    for field in fields:
        lookup = postings.filter(col("field") == field).select(
            col("value").alias(field), "lists"
        )
        lookup = lookup.withColumnRenamed("lists", f"_{field}")
        if field == "license_plate":
            # Asset-months are already partitioned by plate, and this key is not skewed.
            rows = rows.join(lookup, field, "left")
        else:
            rows = join_lookup(
                rows, lookup, [field], "left", spread_by=priced.columns[:2]
            )

    def concat_ids(kind: str) -> Column:
        return concat(*(coalesce(f"_{field}.{kind}", empty_ids) for field in fields))

    def match_views(ids: Column) -> Column:
        return F.filter(
            ids,
            lambda id_, i: get(ids, i + (id_ % (1 << _COUNT_BITS)).cast("int") - 1)
            == id_,
        )

    # Wrap the IDs in a single-element array so they are sorted once; otherwise Spark might re-sort them for each ID.
    view_ids = array_except(
        transform(array(sort_array(concat_ids("met"))), match_views)[0],
        concat_ids("out"),
    )
    return rows.select(*priced.columns, view_ids.alias("view_ids"))


def _parse_rule() -> Column:
    """Parse a rule table row into a struct, or null if the rule is a no-op."""
    field = try_element_at(
        create_map(*map(lit, chain(*FIELDS.items()))), col("field_name")
    )
    operator = col("op_name")
    selected = when(
        operator.isin("in", "not in"), array_distinct(array_compact("selected"))
    )
    pattern = when(operator == "contains", nullif(trimmed(col("search_text")), lit("")))
    columns = {
        "field": field,
        "excludes": operator == "not in",
        "selected": selected,
        "pattern": pattern,
    }
    rule = struct(*(column.alias(name) for name, column in columns.items()))
    return when(field.isNotNull() & (selected.isNotNull() | pattern.isNotNull()), rule)
