"""Price the fleet under many proposed tariffs at once.

The tier edges of all tariffs split equipment values into *bands* within which every tariff's fee is constant. Each row
is assigned a band by one binary search. Each tier is expanded into the few dyadic index nodes that cover its bands, so
the price list has O(tiers * log(bands)) rows and the range lookup becomes an equi-join on the node. Summaries
pre-aggregate by band before the join, so their cost is nearly independent of the number of tariffs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, least, lit, row_number, when

from haulshare.functions.cells import MONEY
from haulshare.functions.figures import coalesce_zero, percent, ratio
from haulshare.operators.bands import SMALLEST_AMOUNT, Grid
from haulshare.operators.frames import local_table
from haulshare.operators.tariffs import (
    DEFAULT_TARIFF,
    OUT_OF_RANGE,
    UNVALUED,
    Tariff,
    Tier,
)

# One more digit of precision than MONEY, to fit the fees of shifted tariffs.
_MONEY_TYPE = f"decimal({MONEY.precision + 1}, {MONEY.scale})"
_PRICE_RANGE_SCHEMA = (
    f"scenario string, first int, stop int, to_tier string, fee {_MONEY_TYPE}, in_tier boolean, tier_rank int, "
    "payment_band int"
)
_MAX_BROADCAST_PRICES = 200_000
_CENT = Decimal("0.01")


class PriceList(Grid):
    """Fee lookup by tariff and equipment value band."""

    def __init__(self, tariffs: Sequence[Tariff]):
        tiers = [tier for tariff in tariffs for tier in tariff.tiers]
        edges = [tier.start for tier in tiers] + [
            tier.end + SMALLEST_AMOUNT for tier in tiers if tier.end is not None
        ]
        super().__init__(edges, (tier.fee for tier in tiers))
        self.tariffs = tariffs

    def stretches(self, spark: SparkSession) -> DataFrame:
        """Return each ``scenario`` as contiguous, non-overlapping band ranges ``[first, stop)``.

        Each range has a ``to_tier`` label, a ``fee``, an ``in_tier`` flag, the label's ``tier_rank`` in display order
        and the fee's ``payment_band``.
        """
        range_rows, zero_fee = [], Decimal(0)
        for tariff in self.tariffs:
            tariff_ranges, prev_stop = [(0, 1, UNVALUED, zero_fee, False)], 1
            for tier, _, first_matched, stop in self.reaches(tariff):
                if first_matched < stop:
                    tariff_ranges.append(
                        (prev_stop, first_matched, OUT_OF_RANGE, zero_fee, False)
                    )
                    tariff_ranges.append(
                        (first_matched, stop, tier.label, tier.fee, True)
                    )
                    prev_stop = stop
            tariff_ranges.append(
                (prev_stop, self.values.count, OUT_OF_RANGE, zero_fee, False)
            )
            ranks = {label: rank for rank, label in enumerate(tariff.labels)}
            range_rows += [
                (
                    tariff.name,
                    first,
                    stop,
                    label,
                    fee,
                    in_tier,
                    ranks[label],
                    self.payments.of(fee),
                )
                for first, stop, label, fee, in_tier in tariff_ranges
                if first < stop
            ]
        return local_table(spark, range_rows, _PRICE_RANGE_SCHEMA)

    def with_prices(self, banded: DataFrame) -> DataFrame:
        """Join each row to the price range containing its band, producing one row per input row and ``scenario``."""
        prices = self.split_into_nodes(self.stretches(banded.sparkSession)).drop(
            "first", "stop", "payment_band"
        )
        # Spark estimates the price list's size from the unexpanded ranges, so it would always broadcast it by default.
        max_rows = (
            sum(2 * len(tariff.tiers) + 2 for tariff in self.tariffs)
            * 2
            * self.values.height
        )
        join_strategy = "broadcast" if max_rows <= _MAX_BROADCAST_PRICES else "merge"
        return (
            self.by_node(banded).join(prices.hint(join_strategy), "node").drop("node")
        )

    def reaches(self, tariff: Tariff) -> Iterator[tuple[Tier, int, int, int]]:
        """Yield each tier with its first band, first band not shadowed by an earlier tier, and exclusive end band."""
        max_stop = 1
        for tier in tariff.tiers:
            first = max(self.values.of(tier.start), 1)
            stop = (
                self.values.count if tier.end is None else self.values.of(tier.end) + 1
            )
            yield tier, first, min(max(first, max_stop), stop), stop
            max_stop = max(max_stop, stop)


def cell_sums() -> dict[str, Column]:
    """Return the expressions for one priced cell's contribution to each tariff total."""
    count = col("rows")
    fee = col("fee")
    band = col("band")
    return {
        "asset_months": count,
        "valued": when(band > 0, count),
        "value_total": when(band > 0, col("worth")),
        "current_total": col("paid"),
        "simulated_total": fee * count,
        "cheaper": when(fee < col("payment"), count),
        "dearer": when(fee > col("payment"), count),
        "unvalued": when(band == 0, count),
        "out_of_range": when((band > 0) & ~col("in_tier"), count),
    }


def reprice_all(asset_months: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    """Return one row per tariff and asset-month, with the tier, fee and difference under that tariff."""
    prices = PriceList(tariffs)
    return prices.with_prices(prices.with_band(asset_months)).select(
        "scenario",
        "month_label",
        "license_plate",
        "equipment_value",
        "current_payment",
        col("to_tier").alias("tier"),
        col("fee").alias("simulated_payment"),
        (col("fee") - col("current_payment")).alias("difference"),
    )


def compare(asset_months: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    """Return one row per tariff with its revenue impact and the number of charges that decrease or increase."""
    tier_counts = [
        (tariff.name, len(tariff.tiers), len(tariff.rejections)) for tariff in tariffs
    ]
    scenarios_df = local_table(
        asset_months.sparkSession,
        tier_counts,
        "scenario string, valid_tiers bigint, rejected_tiers bigint",
    )
    return scenarios_df.join(_scenario_impacts(asset_months, tariffs), "scenario")


def sensitivity(
    asset_months: DataFrame,
    tariffs: Sequence[Tariff],
    edge_shifts: Iterable[int] = range(-20, 21, 2),
    fee_shifts: Iterable[int] = range(-10, 11, 2),
) -> DataFrame:
    """Compute the ``compare`` metrics for every tariff with all its edges and fees shifted by the given percentages.

    Shifted amounts are rounded to the cent, and tiers keep their matching order.
    """
    variants = list(product(tariffs, edge_shifts, fee_shifts))
    shifted_tariffs = [
        replace(_shift_tariff(*variant), name=str(index))
        for index, variant in enumerate(variants)
    ]
    variant_rows = [
        (str(index), tariff.name, *shifts)
        for index, (tariff, *shifts) in enumerate(variants)
    ]
    variants_df = local_table(
        asset_months.sparkSession,
        variant_rows,
        "variant string, scenario string, edge_pct int, fee_pct int",
    )
    return variants_df.join(
        _scenario_impacts(asset_months, shifted_tariffs).withColumnRenamed(
            "scenario", "variant"
        ),
        "variant",
    ).drop("variant")


def migration(priced: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    """Summarize the transitions from current tiers to each tariff's tiers, with the resulting fee changes."""
    prices = PriceList(tariffs)
    transition_keys = ["scenario", "from_tier", "to_tier"]
    by_plate = (
        prices.with_band(priced)
        .groupBy("license_plate", "band", col("tier").alias("from_tier"))
        .agg(
            F.count("*").alias("rows"), F.sum("simulated_payment").alias("present_fees")
        )
    )
    fee_change = col("fee") * col("rows") - col("present_fees")
    return (
        prices.with_prices(by_plate)
        .groupBy("license_plate", *transition_keys)
        .agg(F.sum("rows").alias("rows"), F.sum(fee_change).alias("fee_change"))
        .groupBy(*transition_keys)
        .agg(
            F.sum("rows").alias("asset_months"),
            F.count("*").alias("plates"),
            F.sum("fee_change").alias("fee_change"),
        )
    )


def overlap_audit(asset_months: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    """Count the valued rows in each tier's range, and how many of them match an earlier tier instead."""
    spark = asset_months.sparkSession
    prices = PriceList(tariffs)
    range_rows = [
        (tariff.name, tier.seq, start, stop, is_matched)
        for tariff in tariffs
        for tier, first, first_matched, stop in prices.reaches(tariff)
        for start, is_matched in ((first, False), (first_matched, True))
    ]
    ranges_df = local_table(
        spark,
        range_rows,
        "scenario string, tier_seq bigint, first int, stop int, is_won boolean",
    )
    by_band = prices.with_band(asset_months).groupBy("band").count()
    by_node = prices.by_node(by_band).groupBy("node").agg(F.sum("count").alias("rows"))
    count, is_matched = col("rows"), col("is_won")
    counts = (
        prices.split_into_nodes(ranges_df)
        .join(by_node, "node")
        .groupBy("scenario", "tier_seq")
        .agg(
            F.sum(when(~is_matched, count)).alias("in_range"),
            F.sum(when(is_matched, count)).alias("won"),
        )
    )
    in_range_count = coalesce_zero("in_range")
    matched_count = coalesce_zero("won")
    return (
        _tier_table(spark, tariffs)
        .join(counts, ["scenario", "tier_seq"], "left")
        .select(
            "tier_seq",
            "scenario",
            "tier_label",
            in_range_count.alias("rows_in_range"),
            matched_count.alias("rows_won"),
            (in_range_count - matched_count).alias("rows_hidden"),
            (matched_count * col("monthly_fee")).alias("revenue"),
        )
    )


def break_even_fees(priced: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    """Scale each tier's fee per year so that its tariff's simulated revenue equals current revenue."""
    scale_factors = _yearly_totals(priced, tariffs).select(
        "scenario",
        "label_year",
        ratio(col("current_total"), col("simulated_total")).alias("scale_factor"),
    )
    return (
        _tier_table(priced.sparkSession, tariffs)
        .join(scale_factors, "scenario")
        .select("tier_seq", "label_year", "scenario", "monthly_fee", "scale_factor")
        .withColumn("break_even_fee", col("monthly_fee") * col("scale_factor"))
    )


def most_affected_plates(
    priced: DataFrame, tariffs: Sequence[Tariff], top_n: int = 20
) -> DataFrame:
    """Return the plates with the largest payment increases and decreases, per tariff and year."""
    difference = col("difference_total")
    rank_window = Window.partitionBy("scenario", "label_year", "direction").orderBy(
        F.abs(difference).desc(), "license_plate"
    )
    return (
        _yearly_totals(priced, tariffs, "license_plate")
        .withColumn("difference_total", col("simulated_total") - col("current_total"))
        .filter(difference != 0)
        .withColumn("direction", when(difference > 0, "dearer").otherwise("cheaper"))
        .withColumn("plate_rank", row_number().over(rank_window))
        .filter(col("plate_rank") <= top_n)
        .select(
            "scenario",
            "label_year",
            "license_plate",
            "direction",
            "plate_rank",
            "months",
            "current_total",
            difference,
        )
    )


def threshold_sweep(
    asset_months: DataFrame,
    low_fee: Decimal = DEFAULT_TARIFF.tiers[0].fee,
    high_fee: Decimal = DEFAULT_TARIFF.tiers[1].fee,
    step: int = 1_000,
    num_steps: int = 1_000,
) -> DataFrame:
    """Compute a two-tier tariff's revenue and charge decrease/increase counts at each ``step`` multiple as its edge.

    Each row is counted once, at the first edge that puts it in the low tier. Cumulative sums give all other edges.
    """
    value = col("equipment_value")
    payment = col("current_payment")
    first_low_edge = when(
        value > 0, least(ceil(value / step), lit(num_steps + 1))
    ).otherwise(0)
    conditions = {"rows": lit(True)}
    for name, fee in {"free": Decimal(0), "low": low_fee, "high": high_fee}.items():
        conditions |= {
            f"{name}_cheaper": payment > fee,
            f"{name}_dearer": payment < fee,
        }
    by_edge = asset_months.groupBy(first_low_edge.cast("long").alias("edge")).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    edges = (
        asset_months.sparkSession.range(0, num_steps + 2, numPartitions=1)
        .toDF("edge")
        .join(by_edge, "edge", "left")
        .fillna(0)
    )

    edge = col("edge")
    edge_window = Window.orderBy("edge")

    def sum_unvalued(name: str) -> Column:
        return F.first(name).over(edge_window)

    def sum_low_tier(name: str) -> Column:
        return F.sum(name).over(edge_window) - sum_unvalued(name)

    def sum_high_tier(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy()) - F.sum(name).over(edge_window)

    return edges.select(
        (edge * step).alias("threshold"),
        sum_low_tier("rows").alias("low_rows"),
        sum_high_tier("rows").alias("high_rows"),
        (sum_low_tier("rows") * low_fee + sum_high_tier("rows") * high_fee).alias(
            "simulated_total"
        ),
        (
            sum_unvalued("free_cheaper")
            + sum_low_tier("low_cheaper")
            + sum_high_tier("high_cheaper")
        ).alias("cheaper"),
        (
            sum_unvalued("free_dearer")
            + sum_low_tier("low_dearer")
            + sum_high_tier("high_dearer")
        ).alias("dearer"),
    ).filter(col("threshold").between(step, num_steps * step))


def _scenario_impacts(asset_months: DataFrame, tariffs: Sequence[Tariff]) -> DataFrame:
    prices = PriceList(tariffs)
    count = col("rows")
    is_valued = col("first") > 0
    current = F.sum("paid")
    simulated = F.sum(col("fee") * count)
    metrics = {
        "current_total": current,
        "simulated_total": simulated,
        "difference_total": simulated - current,
        "change_pct": percent(simulated - current, current),
        "cheaper": F.sum("cheaper"),
        "dearer": F.sum("dearer"),
        "unvalued": F.sum(when(~is_valued, count)),
        "out_of_range": F.sum(when(is_valued & ~col("in_tier"), count)),
    }
    range_impacts = prices.effects(
        asset_months, prices.stretches(asset_months.sparkSession)
    )
    return range_impacts.groupBy("scenario").agg(
        *(coalesce_zero(metric).alias(name) for name, metric in metrics.items())
    )


def _shift_tariff(tariff: Tariff, edge_shift: int, fee_shift: int) -> Tariff:
    def shift_amount(amount: Decimal | None, pct: int) -> Decimal | None:
        return (
            (amount * (100 + pct) / 100).quantize(_CENT, ROUND_HALF_UP)
            if amount and pct
            else amount
        )

    def shift_tier(tier: Tier) -> Tier:
        start = shift_amount(tier.start, edge_shift)
        end = shift_amount(tier.end, edge_shift)
        return replace(
            tier, start=start, end=end, fee=shift_amount(tier.fee, fee_shift)
        )

    return replace(tariff, tiers=tuple(map(shift_tier, tariff.tiers)))


def _yearly_totals(
    priced: DataFrame, tariffs: Sequence[Tariff], *keys: str
) -> DataFrame:
    prices = PriceList(tariffs)
    grouped = prices.with_band(priced).groupBy(*keys, "label_year", "band")
    by_band = grouped.agg(
        F.count("*").alias("rows"), F.sum("current_payment").alias("paid")
    )
    return (
        prices.with_prices(by_band)
        .groupBy(*keys, "scenario", "label_year")
        .agg(
            F.sum("rows").alias("months"),
            F.sum("paid").alias("current_total"),
            F.sum(col("fee") * col("rows")).alias("simulated_total"),
        )
    )


def _tier_table(spark: SparkSession, tariffs: Sequence[Tariff]) -> DataFrame:
    rows = [
        (tier.seq, tariff.name, tier.label, tier.fee)
        for tariff in tariffs
        for tier in tariff.tiers
    ]
    return local_table(
        spark,
        rows,
        f"tier_seq bigint, scenario string, tier_label string, monthly_fee {_MONEY_TYPE}",
    )
