"""Streaming jobs over raw charges. None uses a watermark, because late-arriving charges are still owed."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    isnull,
    last_day,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    unix_seconds,
    when,
)

from haulshare.functions.months import label_year, month_start
from haulshare.jobs.asset_month_table import AssetMonthTable
from haulshare.operators import amount_sketches, ledger, outliers
from haulshare.operators.joins import join_lookup
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff
from haulshare.session import stage
from haulshare.sources.tables import KeyedTable, PartitionedTable, Table
from haulshare.streaming.job import StreamJob, add_to_totals, deduplicate_stream

_SECONDS_PER_DAY = 86_400
_TARGET_TABLES = ("main", "no_month")


class LedgerIngest(StreamJob):
    """Cleans charges and appends each to the ``main`` table, or to ``no_month`` if it has no usable month label.

    Both are partitions of ``charges``, so a batch is read once and committed to both atomically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.charges = PartitionedTable(
            spark, f"{folder}/charges", "target", _TARGET_TABLES
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        target = (
            when(isnull("month_label"), "no_month").otherwise("main").alias("target")
        )
        self.charges.append(
            ledger.clean(batch).select("row_seq", *ledger.CHARGE_COLUMNS, target),
            batch_id,
        )

    def read(self, targets: Sequence[str] = _TARGET_TABLES) -> DataFrame:
        return self.charges.read().filter(col("target").isin(*targets))


class AssetMonths(StreamJob):
    """Maintains the ``asset_months`` table, restating past months when a plate's maximum value increases.

    Every batch reads ``registry``, so pass a materialized master table to avoid recomputing it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        as_of_year: int | None = None,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.asset_months = AssetMonthTable(spark, f"{folder}/asset_months", as_of_year)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.asset_months.merge(ledger.clean(batch), self.registry, batch_id)

    def read(self) -> DataFrame:
        return self.asset_months.read()


class TierRevenue(StreamJob):
    """Maintains ``tier_revenue``, the current and repriced revenue per month and tier.

    Totals are updated incrementally: for each changed asset-month, the old row is retracted and the new row is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        tariff: Tariff = DEFAULT_TARIFF,
    ):
        super().__init__(spark, folder)
        self.registry = registry
        self.tariff = tariff
        self.payments = AssetMonthTable(spark, f"{folder}/payments", money_only=True)
        self.totals = Table(spark, f"{folder}/tier_revenue")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.payments.merge(ledger.clean(batch), self.registry, batch_id)
        sign = col("sign")
        payment = col("current_payment")
        value = col("equipment_value")
        fee = self.tariff.fee_of(value)
        changes = self.payments.movements(batch_id).filter(
            label_year(col("month_label")).isNotNull()
        )
        increments = changes.select(
            "month_label",
            self.tariff.label_of(value).alias("tier"),
            sign.alias("asset_months"),
            (sign * payment).alias("current_total"),
            (sign * fee).alias("simulated_total"),
            (sign * (fee < payment).cast("int")).alias("cheaper"),
            (sign * (fee > payment).cast("int")).alias("dearer"),
        )
        add_to_totals(self.totals, increments, ["month_label", "tier"], batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class DailyPostings(StreamJob):
    """Maintains ``daily_postings``: deduplicated charge count, amount and late charge count per UTC day and fund."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = Table(spark, f"{folder}/daily_postings")

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Duplicates can arrive arbitrarily late, so every charge stays in state, as a digest rather than its full text.
        text_cols = [
            col(name) for name in stream.columns if name not in ("row_seq", "posted_at")
        ]
        digest = unhex(
            sha2(
                to_json(
                    struct(*text_cols, unix_micros("posted_at").alias("posted_at"))
                ),
                256,
            )
        )
        day = date_add(
            lit(date(1970, 1, 1)),
            floor(unix_seconds("posted_at") / _SECONDS_PER_DAY).cast("int"),
        )
        fund = col("fund")
        is_late = (last_day(month_start(col("month_label"))) < day).eqNullSafe(True)
        postings = ledger.clean(
            stream.dropna(subset="posted_at").withColumn("digest", digest)
        ).select(
            "digest",
            "row_seq",
            day.alias("posting_day"),
            when(fund.isin(*ledger.REPORTED_FUNDS), fund)
            .otherwise("OTHER")
            .alias("fund_group"),
            lit(1).alias("charges"),
            col("transaction_amount").alias("amount"),
            is_late.cast("int").alias("late_charges"),
        )
        return deduplicate_stream(postings, "digest", spread_by="row_seq").drop(
            "digest", "row_seq"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            # The totals already include this replayed batch, but it must be consumed to update the deduplication state.
            batch.count()
        add_to_totals(self.totals, batch, ["posting_day", "fund_group"], batch_id)

    def read(self) -> DataFrame:
        return self.totals.read()


class OutlierAlerts(StreamJob):
    """Appends to ``alerts`` each charge posted at or after ``since`` that is an outlier for its fund and entry type.

    The outlier fences are computed once, from the cleaned charges in ``history`` posted before ``since``, and stored in
    ``fences``. A restarted job reuses the stored fences.
    """

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, since: datetime
    ):
        super().__init__(spark, folder)
        self.since = since
        self.alerts = Table(spark, f"{folder}/alerts")
        self.fences = Table(spark, f"{folder}/fences")
        if self.fences.last_batch() is None:
            self.fences.replace(
                outliers.charge_fences(history.filter(~ledger.posted_since(since)))
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return outliers.numeric_charges(
            ledger.clean(stream.filter(ledger.posted_since(self.since)))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with_fences = join_lookup(
            batch,
            self.fences.read().drop("rows"),
            outliers.CHARGE_GROUP,
            spread_by=["row_seq"],
        )
        self.alerts.append(
            with_fences.filter(outliers.is_outside_fences(col("transaction_amount"))),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class RollingFences(StreamJob):
    """Maintains ``amount_sketches``, so outlier fences for any months can be computed without rescanning charges.

    Each batch is aggregated to one sketch per month, fund and entry type, then merged into the stored sketches.
    """

    def __init__(self, spark: SparkSession, folder: str, window_months: int = 12):
        super().__init__(spark, folder)
        self.window_months = window_months
        self.sketches = KeyedTable(spark, f"{folder}/amount_sketches", "month_start")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.sketches.has_batch(batch_id):
            return
        sketches = stage(amount_sketches.summarise(ledger.clean(batch)))
        months = sketches.select("month_start")
        if self.sketches.last_batch() is not None:
            sketches = amount_sketches.merge_sketches(
                sketches.unionByName(self.sketches.read_keys(months))
            )
        self.sketches.replace_keys(months, sketches, batch_id)

    def read(self) -> DataFrame:
        return amount_sketches.rolling_fences(self.sketches.read(), self.window_months)

    def fences_of(self, months: Sequence[date]) -> DataFrame:
        """Return the outlier fences per fund and entry type over the months containing the given dates."""
        month_filter = col("month_start").isin([day.replace(day=1) for day in months])
        return amount_sketches.fences(self.sketches.read().filter(month_filter))
