"""Vehicle history reports.

Windows partitioned by plate run on one row per calendar month, so partition size is bounded by the number of months
regardless of how many charges a plate has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from haulshare.functions.months import month_index
from haulshare.operators.calendar import in_calendar_months
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff


def tier_spells(priced: DataFrame) -> DataFrame:
    """Return one row per run of consecutive months that a plate spends in the same tier (gaps and islands)."""
    month_window = Window.partitionBy("license_plate", "tier").orderBy("month_start")
    spell_window = Window.partitionBy("license_plate").orderBy("first_month")
    return (
        in_calendar_months(priced)
        .withColumn(
            "spell", month_index(col("month_start")) - row_number().over(month_window)
        )
        .groupBy("license_plate", "tier", "spell")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("months"),
            F.sum("current_payment").alias("current_total"),
            F.sum("simulated_payment").alias("simulated_total"),
        )
        .select(
            "license_plate",
            "first_month",
            "last_month",
            "tier",
            lag("tier").over(spell_window).alias("previous_tier"),
            "months",
            "current_total",
            "simulated_total",
        )
    )


def latest_value_fees(filled: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Price each calendar month by the plate's forward-filled stated value instead of the imputed one.

    ``filled`` holds imputed asset-month summaries, whose ``stated_value`` is the monthly maximum before imputation.
    """
    stated = when(col("stated_value") > 0, struct("stated_value", "month_start"))
    plate_window = Window.partitionBy("license_plate").orderBy("month_start")
    latest_fee = tariff.fee_of(col("latest.stated_value"))
    return (
        in_calendar_months(filled)
        .withColumn("latest", last(stated, ignorenulls=True).over(plate_window))
        .select(
            "license_plate",
            "month_start",
            "equipment_value",
            col("latest.stated_value").alias("latest_value"),
            col("latest.month_start").alias("stated_month"),
            latest_fee.alias("latest_fee"),
            (latest_fee - tariff.fee_of(col("equipment_value"))).alias("fee_change"),
        )
    )


def turnover(ledger: DataFrame) -> DataFrame:
    """Count active, new, returning and churned plates for every month in the ledger's date range."""
    month = col("month_start")
    previous_month = lag(month).over(Window.partitionBy("license_plate").orderBy(month))
    count_cols = ("active", "joined", "returned")
    monthly_counts = (
        in_calendar_months(ledger)
        .select("license_plate", month)
        .distinct()
        .withColumn("gap", month_index(month) - month_index(previous_month))
        .groupBy(col("month_start").alias("charged_month"))
        .agg(
            count("*").alias("active"),
            count_if(isnull("gap")).alias("joined"),
            count_if(col("gap") > 1).alias("returned"),
        )
    )
    charged_month = col("charged_month")
    gap_end = coalesce(
        add_months(lead(charged_month).over(Window.orderBy(charged_month)), -1),
        charged_month,
    )
    retained = col("active") - col("joined") - col("returned")
    return (
        monthly_counts.withColumn(
            "idle_months", month_index(gap_end) - month_index(charged_month)
        )
        .withColumn("offset", explode(sequence(lit(0), "idle_months")))
        .select(
            add_months(charged_month, "offset").alias("month_start"),
            *(
                when(col("offset") == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
        .withColumn(
            "dropped", lag("active", default=0).over(Window.orderBy(month)) - retained
        )
    )
