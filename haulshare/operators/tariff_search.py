"""Search tier edges and fees jointly for the tariffs that minimize charge increases at each revenue level.

One pass over the asset-months computes the impact of every candidate tier. Tariffs are then built tier by tier using
dynamic programming. Partial tariffs that end at the same edge with the same fee have the same possible extensions, so
dominated ones are pruned immediately and only a small fraction of all combinations is generated.
"""

from collections.abc import Iterable, Sequence
from decimal import Decimal
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    desc,
    expr,
    row_number,
)

from haulshare.errors import InputError
from haulshare.functions.cells import MONEY, MONEY_TOTAL
from haulshare.functions.figures import coalesce_zero, percent
from haulshare.operators.bands import SMALLEST_AMOUNT, Grid
from haulshare.operators.frames import local_table
from haulshare.session import stage

DEFAULT_EDGES = range(50_000, 1_000_001, 50_000)
DEFAULT_FEES = range(10, 601, 10)

_TOTALS = (
    "asset_months",
    "current_total",
    "simulated_total",
    "cheaper",
    "dearer",
    "increase_total",
)


def find_pareto_tariffs(
    asset_months: DataFrame,
    edges: Iterable[int | Decimal] = DEFAULT_EDGES,
    fees: Iterable[int | Decimal] = DEFAULT_FEES,
    tiers: int = 3,
) -> DataFrame:
    """Return the Pareto-optimal tariffs, numbered in ``tariff_no`` by ascending revenue.

    A tariff has increasing ``edges`` (inclusive tier upper bounds) and non-decreasing ``fees``. Unvalued rows pay
    nothing. A tariff dominates another if its ``simulated_total`` is no lower and its ``increase_total``, the sum of
    all monthly charge increases, is no higher. Ties on both are broken by the lowest edges, then the lowest fees.
    The result is empty if there are no asset-months.
    """
    edges = sorted(set(map(Decimal, edges)))
    fees = sorted(set(map(Decimal, fees)))
    if (
        not (fees and 0 < tiers <= len(edges) + 1)
        or fees[0] < 0
        or min(edges, default=1) <= 0
    ):
        raise InputError(
            f"{tiers} tiers need at least {tiers - 1} edges, all positive, and fees of 0 or more."
        )
    candidates = stage(_build_tier_candidates(asset_months, edges, fees))
    stop = col("stop")
    num_bands = len(edges) + 2

    empty_array = array().cast(f"array<{MONEY.simpleString()}>")
    frontier = candidates.filter("first = 0").withColumns(
        {"edges": empty_array, "fees": empty_array}
    )
    for is_last in [False] * (tiers - 1) + [True]:
        frontier = _filter_pareto_optimal(
            _extend_partial_tariffs(
                frontier, candidates.filter((stop == num_bands) == is_last)
            ),
            ["stop", "fee"],
        )

    # The frontier's size is bounded by the number of candidates, not by the input size.
    revenue = col("simulated_total")
    current = col("current_total")
    return _filter_pareto_optimal(frontier.filter("asset_months > 0"), ["stop"]).select(
        row_number().over(Window.partitionBy(stop).orderBy(revenue)).alias("tariff_no"),
        array_compact("edges").alias("edges"),
        "fees",
        revenue,
        coalesce_zero(percent(revenue - current, current)).alias("change_pct"),
        "cheaper",
        "dearer",
        "increase_total",
    )


def _build_tier_candidates(
    asset_months: DataFrame, edges: Sequence[Decimal], fees: Sequence[Decimal]
) -> DataFrame:
    """Compute totals for every fee and band range, plus a zero fee on band 0. ``edge`` is null for unbounded ranges."""
    grid = Grid((edge + SMALLEST_AMOUNT for edge in edges), fees)
    money_type = MONEY.simpleString()
    ranges = combinations(range(1, grid.values.count + 1), 2)
    upper_edges = [None, None, *edges, None]
    priced_ranges = [
        (0, 1, Decimal(0)),
        *((first, stop, fee) for first, stop in ranges for fee in fees),
    ]
    candidate_rows = [
        (first, stop, upper_edges[stop], fee, grid.payments.of(fee))
        for first, stop, fee in priced_ranges
    ]
    candidates = local_table(
        asset_months.sparkSession,
        candidate_rows,
        f"first int, stop int, edge {money_type}, fee {money_type}, payment_band int",
    )
    revenue = (col("fee") * col("rows")).cast(MONEY_TOTAL)
    measures = zip(
        _TOTALS, ["rows", "paid", revenue, "cheaper", "dearer", "increase"], strict=True
    )
    return (
        grid.effects(asset_months, candidates)
        .groupBy(*candidates.columns)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures))
    )


def _extend_partial_tariffs(
    partial_tariffs: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Extend each partial tariff with every candidate tier that starts where it ends and has an equal or higher fee."""
    # The join fans out, so repartition first, using the same keys as the Pareto filter that follows.
    num_partitions = candidates.sparkSession.sparkContext.defaultParallelism
    partial_df = stage(partial_tariffs).alias("so_far")
    tiers_df = candidates.repartition(num_partitions, "stop", "fee").alias("tier")
    return tiers_df.join(
        partial_df, expr("so_far.stop = tier.first AND so_far.fee <= tier.fee")
    ).select(
        "tier.stop",
        "tier.fee",
        array_append("so_far.edges", col("tier.edge")).alias("edges"),
        array_append("so_far.fees", col("tier.fee")).alias("fees"),
        *(
            (col(f"so_far.{name}") + col(f"tier.{name}")).alias(name)
            for name in _TOTALS
        ),
    )


def _filter_pareto_optimal(tariffs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep each group's non-dominated tariffs, maximizing ``simulated_total`` and minimizing ``increase_total``."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("simulated_total"), "increase_total", "edges", "fees"
    )
    min_prior_increase = F.min("increase_total").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        tariffs.withColumn("to_beat", min_prior_increase)
        .filter("to_beat IS NULL OR increase_total < to_beat")
        .drop("to_beat")
    )
