"""Tariffs: lists of equipment-value tiers, each with a monthly fee."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, row_number, when

from haulshare.functions import cells
from haulshare.functions.figures import label_sort_key, coalesce_zero
from haulshare.functions.months import label_year
from haulshare.functions.vehicles import brand_model
from haulshare.operators.frames import local_table
from haulshare.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Fallback labels for vehicles without a value, vehicles that match no tier, and tiers entered without a name.
UNVALUED = "Sem Valor Definido"
OUT_OF_RANGE = "Fora da Faixa"
UNNAMED_TIER = "Faixa sem nome"

VALID = "valid"

# Unparsed tier input: label, start, end and monthly fee.
RawTier = tuple[str | None, str | None, str | None, str | None]


@dataclass(frozen=True)
class Tier:
    """A range of equipment values, inclusive at both ends and unbounded above if ``end`` is None."""

    seq: int
    label: str
    start: Decimal
    end: Decimal | None
    fee: Decimal


@dataclass(frozen=True)
class Tariff:
    """Valid tiers in matching order. Tiers may overlap or leave gaps; the first matching tier sets the fee."""

    name: str
    tiers: tuple[Tier, ...]
    rejections: tuple[str, ...] = ()

    @property
    def labels(self) -> list[str]:
        """All labels this tariff can assign, in display order."""
        return list(
            dict.fromkeys(
                [*(tier.label for tier in self.tiers), UNVALUED, OUT_OF_RANGE]
            )
        )

    def label_of(self, value: Column) -> Column:
        """Return the label of the first tier that matches ``value``."""
        return self._first_match(
            value, [lit(tier.label) for tier in self.tiers], UNVALUED, OUT_OF_RANGE
        )

    def fee_of(self, value: Column) -> Column:
        """Return the monthly fee for ``value``, or zero for unvalued and out-of-range vehicles."""
        return self._first_match(
            value, [lit(tier.fee) for tier in self.tiers], 0, 0
        ).cast(cells.MONEY)

    def _first_match(
        self, value: Column, results: list[Column], unvalued: object, unmatched: object
    ) -> Column:
        case_expr = when(value.isNull() | (value <= 0), unvalued)
        for tier, result in zip(self.tiers, results, strict=True):
            case_expr = case_expr.when(
                (
                    value >= tier.start
                    if tier.end is None
                    else value.between(tier.start, tier.end)
                ),
                result,
            )
        return case_expr.otherwise(unmatched)


# The default tariff. A value of exactly 300000 falls in the lower tier.
DEFAULT_TARIFF = Tariff(
    "default",
    (
        Tier(1, "Até R$ 300k", Decimal(0), Decimal(300_000), Decimal(80)),
        Tier(2, "R$ 301k ao Infinito", Decimal(300_000), None, Decimal(350)),
    ),
)


def tier_sort_key(order: Tariff | Column) -> Column:
    """Return a sort key for ``tier``: a tariff's display order, or the given column for rows from several tariffs."""
    return (
        label_sort_key(col("tier"), order.labels)
        if isinstance(order, Tariff)
        else order
    )


def validate_tiers(typed: DataFrame) -> DataFrame:
    """Parse manually entered tiers, assign each a ``status`` and rank each scenario's valid ones in ``match_order``."""
    is_valid = col("status") == VALID
    match_window = Window.partitionBy("scenario", is_valid).orderBy(
        "range_start", "tier_seq"
    )
    return _parse_tiers(typed).withColumn(
        "match_order", when(is_valid, row_number().over(match_window))
    )


def load_tariffs(typed: DataFrame) -> list[Tariff]:
    """Build one tariff per scenario from manually entered tiers, even if none is valid. Rejected tiers are logged."""
    tiers = defaultdict(list)
    rejections = defaultdict(list)
    for row in _parse_tiers(typed).collect():
        if row.status == VALID:
            tier = Tier(
                row.tier_seq,
                row.tier_label,
                row.range_start,
                row.range_end,
                row.monthly_fee,
            )
            tiers[row.scenario].append(tier)
        else:
            rejection = (
                f"tier {row.tier_seq} ({row.tier_label}) is rejected: {row.status}"
            )
            log.warning("Tariff %s: %s", row.scenario, rejection)
            rejections[row.scenario].append(rejection)
    return [
        Tariff(
            name,
            tuple(sorted(tiers[name], key=lambda tier: (tier.start, tier.seq))),
            tuple(rejections[name]),
        )
        for name in sorted(tiers.keys() | rejections.keys())
    ]


def parse_tariff(spark: SparkSession, name: str, typed: Sequence[RawTier]) -> Tariff:
    """Parse a tariff from tiers given as strings, such as ``("Leve", "0", "R$ 250.000,00", "95")``."""
    rows = [(seq, name, *tier) for seq, tier in enumerate(typed, start=1)]
    return next(
        iter(load_tariffs(local_table(spark, rows, SCHEMAS["tariff_tiers"]))),
        Tariff(name, ()),
    )


def reprice(asset_months: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Add each asset-month's tier, simulated fee, difference from its current payment, and reporting labels."""
    return asset_months.withColumns(_price_columns(tariff))


@lru_cache
def _price_columns(tariff: Tariff) -> dict[str, Column]:
    value = col("equipment_value")
    fee = tariff.fee_of(value)
    return {
        "label_year": label_year(col("month_label")),
        "tier": tariff.label_of(value),
        "simulated_payment": fee,
        "difference": fee - col("current_payment"),
        "brand_model": brand_model(col("equipment_brand"), col("equipment_model")),
    }


def _parse_tiers(typed: DataFrame) -> DataFrame:
    label = nullif(cells.trimmed(col("tier_label")), lit(""))
    parsed = typed.select(
        "tier_seq",
        "scenario",
        coalesce(label, lit(UNNAMED_TIER)).alias("tier_label"),
        cells.local_money(col("range_start")).alias("range_start"),
        cells.local_money(col("range_end")).alias("range_end"),
        coalesce_zero(cells.local_money(col("monthly_fee"))).alias("monthly_fee"),
    )
    status = (
        when(isnull("range_start"), "bad_start")
        .when(col("range_end") < col("range_start"), "end_below_start")
        .otherwise(VALID)
    )
    return parsed.withColumn("status", status)
