"""Mixing a corpus to target weights by hierarchical budgeting, with built-in functions only.

Documents are the contents of a tree's leaves, such as domain, then language, then source. A token budget flows down the
tree in proportion to the weights of siblings. A node can take no more than its documents give in the allowed number of
epochs; what it cannot take goes to its siblings, and only what none of them can take goes to the siblings of its
parent. Each leaf then reads its documents in a seeded order, shuffled anew for each epoch, until its budget is used up.

Only token counts are shuffled. They give each leaf a cut-off in its last epoch's order, and the documents are then
compared with the cut-off of their leaf, which is broadcast if the list of leaves is small enough.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    format_string,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_substr,
    sequence,
    sqrt,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from haulshare.llm.rows import (
    WORD_PATTERN,
    KeyedRows,
    column,
    unique_column_name,
    settle,
    text_or_empty,
)
from haulshare.operators.joins import join_lookup
from haulshare.operators.ordering import with_running_totals
from haulshare.session import get_rows_per_task

# Exact, so that sums of weights do not depend on the order of rows.
_WEIGHT_TYPE = "decimal(27, 12)"


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column whose values are its nodes, and their weights relative to their siblings.

    Null is a value like any other. Values that are not listed weigh ``other_weight``; weight 0 leaves a node out.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            weight >= 0 for weight in [self.other_weight, *self.weights.values()]
        ):
            raise ValueError(f"The weights of {self.column} must not be negative.")

    def weight(self, value: Column) -> Column:
        """The weight of the node with this value."""
        names = lit(list(self.weights)).cast("array<string>")
        weights = lit(list(map(float, self.weights.values()))).cast("array<double>")
        listed = try_element_at(map_from_arrays(names, weights), value)
        return coalesce(listed, lit(self.other_weight)).cast(_WEIGHT_TYPE)


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    max_epochs: int = 1,
    seed: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """One row per chosen document and epoch, with ``epoch`` from 0, ``n_tokens``, ``tokens_used`` and ``leaf_budget``.

    ``tokens_used`` is ``n_tokens`` but for a leaf's last document, of which it may count only the first tokens; texts
    are not cut, which ``used_text`` does. It adds up to exactly each leaf's budget, which is rounded to a whole token.
    If the whole corpus is short of ``total_tokens``, everything with a weight is taken ``max_epochs`` times.

    Documents without tokens, such as null and empty texts, are never chosen. Every row is a document of its own
    whatever its id. The order depends on seed, epoch and id alone and has no ties, so partitioning does not matter.
    Unless the ids are unique integers, a row's rank by id and content takes the place of its id.

    Args:
        total_tokens: the budget; by default as many tokens as the corpus has.
        tokens_col: a column of token counts. Without one, a token is a word between ASCII white space.
    """
    keyed = KeyedRows(docs, id_col, text_col)
    path = array(*(column(level.column).cast("string") for level in levels))
    counted = (
        column(tokens_col)
        if tokens_col
        else regexp_count(text_or_empty(text_col), lit(WORD_PATTERN))
    )
    tokens = greatest(counted.cast("bigint"), lit(0))

    sizes = settle(
        keyed.select(to_json(path).alias("leaf"), tokens.alias("tokens"))
    ).filter("tokens > 0")
    leaves = settle(
        sizes.groupBy("leaf").agg(
            F.sum("tokens").alias("leaf_tokens"), F.count("*").alias("documents")
        )
    )
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("leaf_tokens")).first()[0] or 0
    cut_offs = _compute_cutoffs(
        sizes, _allocate_budgets(leaves, levels, total_tokens, max_epochs), seed
    )

    leaf_col, plan_col, count_col, epoch_col = (
        unique_column_name(docs, stem) for stem in ("leaf", "plan", "count", "epoch")
    )
    rows = keyed.rows.withColumn(leaf_col, to_json(path))
    rows = _join_plan(
        rows, cut_offs.toDF(leaf_col, plan_col), leaf_col, keyed.key
    ).withColumn(count_col, tokens)

    plan = col(plan_col)
    count = col(count_col)
    epoch = col(epoch_col)
    rank = _epoch_sort_key(seed, plan["last_epoch"], col(keyed.key))
    epochs = when(rank <= plan["last_rank"], plan["last_epoch"] + 1).otherwise(
        plan["last_epoch"]
    )
    is_last = (epoch == plan["last_epoch"]) & (rank == plan["last_rank"])
    results = {
        "epoch": epoch,
        "n_tokens": count,
        "tokens_used": when(is_last, plan["last_tokens"]).otherwise(count),
        "leaf_budget": plan["budget"],
    }
    repeated = rows.withColumn(
        epoch_col, explode(when(epochs * count > 0, sequence(lit(0), epochs - 1)))
    )
    return repeated.withColumns(results).drop(
        keyed.key, leaf_col, plan_col, count_col, epoch_col
    )


def truncate_to_used_tokens(text_col: str = "text") -> Column:
    """The text of a row of ``mix`` up to the end of its last used token, where tokens are words."""
    opening = regexp_substr(
        column(text_col), format_string(r"\A(?:\s*+\S++){%d}+", "tokens_used")
    )
    return when(col("tokens_used") < col("n_tokens"), opening).otherwise(
        column(text_col)
    )


def _join_plan(
    rows: DataFrame, plans: DataFrame, leaf_col: str, key_col: str
) -> DataFrame:
    """Join by leaf, with the caller's columns under neutral names so that none can clash with those of the join."""
    neutral = [
        name if name in (leaf_col, key_col) else f"column_{number}"
        for number, name in enumerate(rows.columns)
    ]
    joined = join_lookup(rows.toDF(*neutral), plans, [leaf_col], spread_by=[key_col])
    return joined.toDF(*rows.columns, *plans.drop(leaf_col).columns)


def _allocate_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: int,
) -> DataFrame:
    """The leaves that get tokens, with their ``budget``. A leaf is named by its path, as a JSON array."""
    path = from_json("leaf", "array<string>")
    for depth, level in enumerate(levels):
        leaves = leaves.filter(level.weight(path[depth]) > 0)
    # The tree is usually far smaller than the corpus for which the session's partitions are chosen.
    tasks = leaves.count() // get_rows_per_task(leaves.sparkSession) + 1

    budgets = leaves.sparkSession.sql(
        "VALUES ('[]', double(:total)) AS root(node, budget)", {"total": total_tokens}
    )
    for depth, level in enumerate(levels):
        nodes = leaves.groupBy(
            to_json(F.slice(path, 1, depth)).alias("parent"),
            to_json(F.slice(path, 1, depth + 1)).alias("node"),
            level.weight(path[depth]).alias("weight"),
        ).agg((F.sum("leaf_tokens") * max_epochs).alias("capacity"))
        budgets = settle(
            _allocate_among_siblings(nodes, budgets.toDF("parent", "budget"), tasks)
        )
    whole = budgets.select(
        col("node").alias("leaf"), F.round("budget").cast("bigint").alias("budget")
    )
    return leaves.join(whole.filter("budget > 0"), "leaf")


def _allocate_among_siblings(
    nodes: DataFrame, parents: DataFrame, tasks: int
) -> DataFrame:
    """Give each node its weight times its parent's rate, or its capacity if that is less.

    Siblings run out in the order of capacity per weight. For each, take the rate that uses up the parent's budget if
    just those before it run out; the highest of these rates is the true one.
    """
    order = [col("capacity").cast("double") / col("weight"), "node"]
    summed = with_running_totals(
        nodes.coalesce(tasks), ["capacity", "weight"], order, ["parent"]
    )
    ranked = settle(summed.coalesce(tasks))
    rate = (col("budget") - col("capacity_before")) / (
        col("weight_total") - col("weight_before")
    )
    funded = join_lookup(ranked, parents, ["parent"], spread_by=["node"])
    rates = settle(
        funded.groupBy("parent").agg(F.max(rate).alias("rate")).coalesce(tasks)
    )
    shared = join_lookup(ranked, rates, ["parent"], spread_by=["node"])
    return shared.select(
        "node", least(col("capacity"), col("rate") * col("weight")).alias("budget")
    )


def _epoch_sort_key(seed: int, epoch: Column, key: Column) -> Column:
    """A document's place in an epoch's order. XXH64 is one-to-one on a last input of eight bytes, so none ties."""
    return xxhash64(lit(seed).cast("bigint"), epoch.cast("bigint"), key)


def _compute_cutoffs(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Each ``leaf`` and a struct of its budget and of the epoch, rank and used tokens of its last document.

    A leaf of n documents is cut into √n slices of the order. The slices' sums show in which one the budget ends, and
    only that one is sorted. So no task sees more than about √n rows of a leaf.
    """
    last_epoch = expr("(budget - 1) div leaf_tokens")
    needs = budgets.select(
        "leaf",
        "budget",
        "documents",
        last_epoch.cast("int").alias("last_epoch"),
        (col("budget") - last_epoch * col("leaf_tokens")).alias("needed"),
    )
    rank = _epoch_sort_key(seed, col("last_epoch"), col("key"))
    slice_number = floor((rank / 2.0**64 + 0.5) * sqrt("documents"))

    def documents_with(leaves: DataFrame) -> DataFrame:
        return join_lookup(sizes, settle(leaves), ["leaf"], spread_by=["key"])

    slices = documents_with(needs).groupBy(*needs.columns, slice_number.alias("slice"))
    last_slices = _find_budget_boundary(
        slices.agg(F.sum("tokens").alias("tokens")), "slice"
    )
    in_last_slice = documents_with(last_slices).filter(slice_number == col("slice"))
    last = _find_budget_boundary(
        in_last_slice.withColumn("last_rank", rank), "last_rank"
    )
    plan = struct(
        "budget", "last_epoch", "last_rank", col("needed").alias("last_tokens")
    )
    return settle(last.select("leaf", plan.alias("plan")))


def _find_budget_boundary(parts: DataFrame, order: str) -> DataFrame:
    """The part of each leaf in which its ``needed`` tokens are reached, with what is still needed from that part."""
    so_far = (
        Window.partitionBy("leaf")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining = parts.withColumn(
        "needed", col("needed") - F.sum("tokens").over(so_far) + col("tokens")
    )
    return remaining.filter("needed BETWEEN 1 AND tokens").drop("tokens")
