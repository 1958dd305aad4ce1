"""The stored plate bitmaps, from which vehicles are counted exactly without reading the asset-months again."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulshare.operators import plate_bitmaps
from haulshare.operators.ledger import REPORTED_FUNDS
from haulshare.operators.tariffs import DEFAULT_TARIFF, UNVALUED, Tariff
from haulshare.sources.tables import Table

FilterValues = Iterable[str | None] | None


class PlateCounts:
    """Writes and queries the ``plate_bitmaps`` table in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(spark, f"{folder}/plate_bitmaps")

    def store(self, priced: DataFrame, extra_dimensions: Sequence[str] = ()) -> None:
        """Overwrite the summaries, grouped by month, fund, tier and any extra dimensions such as ``brand_model``."""
        self.table.replace(
            plate_bitmaps.summarise(
                priced, [*plate_bitmaps.DIMENSIONS, *extra_dimensions]
            )
        )

    def count(
        self,
        months: FilterValues = None,
        funds: FilterValues = None,
        tiers: FilterValues = None,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """The asset-months and distinct plates in any sets of month labels, funds and tiers; None stands for all."""
        filtered = plate_bitmaps.select(
            self.table.read(), month_label=months, fund=funds, tier=tiers
        )
        return plate_bitmaps.count_plates(filtered, *by)

    def count_spans(self, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
        """Like ``count``, for every month range and each standard filter on funds and the stored tariff's tiers."""
        fund = col("fund")
        tier = col("tier")
        match_all = {"all": lit(True)}
        fund_filters = {name: fund == name for name in REPORTED_FUNDS} | {
            "both": fund.isin(*REPORTED_FUNDS)
        }
        labels = [*(tariff_tier.label for tariff_tier in tariff.tiers), UNVALUED]
        tier_filters = {label: tier == label for label in labels} | {
            "valued": tier != UNVALUED
        }
        filters = {
            "fund_choice": fund_filters | match_all,
            "tier_choice": tier_filters | match_all,
        }
        return plate_bitmaps.count_spans(self.table.read(), filters)
