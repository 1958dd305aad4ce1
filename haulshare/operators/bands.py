"""Monetary bands with a dyadic index (segment tree) that turns range joins on value into equi-joins.

Bands are the leaves of a binary tree with heap-style node numbering. Each band belongs to one node per level, and any
range of bands is the disjoint union of at most two nodes per level. A row and a range containing it therefore share
exactly one node, and a range expands to a logarithmic number of rows however many bands it spans.
"""

from bisect import bisect_right
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    get,
    lit,
    shiftright,
    split,
    when,
)
from pyspark.sql.types import ArrayType

from haulshare.functions.cells import MONEY, MONEY_TOTAL
from haulshare.functions.figures import coalesce_zero

SMALLEST_AMOUNT = Decimal(1).scaleb(-MONEY.scale)


class Bands:
    """Monetary intervals defined by cut points. Band i starts at the i-th cut; band 0 is below the first cut."""

    def __init__(self, cuts: Iterable[Decimal]):
        self.cuts = sorted(set(cuts))
        self.count = len(self.cuts) + 1
        self.height = len(self.cuts).bit_length()

    def of(self, amount: Decimal) -> int:
        """Return the index of the band containing ``amount``."""
        return bisect_right(self.cuts, amount)

    def assign(self, df: DataFrame, amount_col: str, band_col: str) -> DataFrame:
        """Add the band index of ``amount_col``. The binary search is unrolled into projections to stay in codegen."""
        cuts = split(lit(",".join(map(str, self.cuts))), ",").cast(
            ArrayType(MONEY_TOTAL)
        )
        band, value = col(band_col), col(amount_col)
        df = df.withColumn(band_col, lit(0))
        for bit in reversed(range(self.height)):
            step = 1 << bit
            df = df.withColumn(
                band_col,
                band + when(get(cuts, band + (step - 1)) <= value, step).otherwise(0),
            )
        return df

    def nodes_above(self, band: Column) -> Column:
        """Return an array of the nodes that contain ``band``, from its leaf to the root."""
        leaf = band + (1 << self.height)
        return array(*(shiftright(leaf, level) for level in range(self.height + 1)))

    def nodes_covering(self, start: Column, stop: Column) -> Column:
        """Return the minimal array of nodes that exactly covers the band range ``[start, stop)``."""
        nodes, num_leaves = [], 1 << self.height
        for level in range(self.height + 1):
            # Nodes in [low, high) are fully inside the range. Emit a boundary node only if its sibling is not.
            low = shiftright(start + (num_leaves - 1), level) + 1
            high = shiftright(stop + num_leaves, level)
            nodes += [
                when((low < high) & (low % 2 == 1), low),
                when((low < high) & (high % 2 == 1), high - 1),
            ]
        return array_compact(array(*nodes))


class Grid:
    """A grid of equipment value and payment bands, in which all payments in a cell compare the same way to each fee.

    Value band 0 holds rows without a positive value, and each fee has its own payment band.
    """

    def __init__(self, value_cuts: Iterable[Decimal], fees: Iterable[Decimal]):
        self.values = Bands([SMALLEST_AMOUNT, *(cut for cut in value_cuts if cut > 0)])
        self.payments = Bands(
            fee + offset
            for fee in {Decimal(0), *fees}
            for offset in (0, SMALLEST_AMOUNT)
        )

    def with_band(self, df: DataFrame) -> DataFrame:
        """Add the ``band`` of each row's equipment value."""
        return self.values.assign(df, "equipment_value", "band")

    def cells(self, asset_months: DataFrame, *keys: str) -> DataFrame:
        """Aggregate asset-months by ``keys``, value band and payment band."""
        payment = col("current_payment")
        row_metrics = {
            "rows": lit(1),
            "paid": payment,
            "payment": payment,
            "worth": col("equipment_value"),
        }
        banded = self.payments.assign(
            self.with_band(asset_months), "current_payment", "payment_band"
        )
        return merge_cells(banded.withColumns(row_metrics), *keys)

    def by_node(self, banded: DataFrame) -> DataFrame:
        """Explode each row into one row per ``node`` that contains its ``band``."""
        return banded.withColumn("node", explode(self.values.nodes_above(col("band"))))

    def split_into_nodes(self, ranges: DataFrame) -> DataFrame:
        """Explode each band range ``[first, stop)`` into one row per covering ``node``."""
        return ranges.withColumn(
            "node", explode(self.values.nodes_covering(col("first"), col("stop")))
        )

    def effects(self, asset_months: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute the impact of each candidate (a band range with a ``fee`` and ``payment_band``) per covering node.

        Adds the node's ``rows`` and ``paid`` totals, how many would pay less (``cheaper``) or more (``dearer``), and
        the latter's total ``increase``. Cells and candidates are ordered by payment, so running sums give all metrics.
        """
        sums = [
            F.sum(name).cast(dtype).alias(name)
            for name, dtype in (("rows", "bigint"), ("paid", MONEY_TOTAL))
        ]
        node_totals = (
            self.by_node(self.cells(asset_months))
            .groupBy("node", "payment_band")
            .agg(*sums)
        )
        payment_window = Window.partitionBy("node").orderBy("payment_band")

        def running_sum(name: str, frame_end: int) -> Column:
            return coalesce_zero(
                F.sum(name).over(
                    payment_window.rangeBetween(Window.unboundedPreceding, frame_end)
                )
            )

        exclusive = -1
        inclusive = Window.currentRow
        unbounded = Window.unboundedFollowing
        metrics = {
            "rows": running_sum("rows", unbounded),
            "paid": running_sum("paid", unbounded).cast(MONEY_TOTAL),
            "cheaper": running_sum("rows", unbounded) - running_sum("rows", inclusive),
            "dearer": running_sum("rows", exclusive),
            "increase": (
                col("fee") * running_sum("rows", exclusive)
                - running_sum("paid", exclusive)
            ).cast(MONEY_TOTAL),
        }
        combined = self.split_into_nodes(candidates).unionByName(
            node_totals, allowMissingColumns=True
        )
        return combined.withColumns(metrics).dropna(subset="fee")


def merge_cells(cells: DataFrame, *keys: str) -> DataFrame:
    """Roll cells up to ``keys`` and both bands, keeping the minimum ``payment`` as a representative value."""
    sums = [F.sum(name).alias(name) for name in ("rows", "paid", "worth")]
    return cells.groupBy(*keys, "band", "payment_band").agg(
        *sums, F.min("payment").alias("payment")
    )
