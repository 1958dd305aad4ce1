"""Data quality checks for the ledger: profiling, duplicate detection, and reconciliation of amounts and values."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    when,
)

from haulshare.functions import cells
from haulshare.functions.figures import coalesce_zero, percent
from haulshare.functions.months import label_year
from haulshare.operators import ledger as charges
from haulshare.operators.asset_months import KEY
from haulshare.operators.frames import local_table, unpivot_columns
from haulshare.operators.grouping import combine_in_partitions
from haulshare.operators.tariffs import DEFAULT_TARIFF
from haulshare.session import estimate_task_count

OUTCOMES = ("no_month", "no_year", "other_fund", "reported")


def cell_profile(
    raw: DataFrame, columns: Sequence[str] = charges.CHARGE_COLUMNS
) -> DataFrame:
    """Profile each string column: null, missing-marker, numeric and text counts, distinct count and maximum length.

    Cells are grouped by value first, so each distinct string is classified only once.
    """
    cell, count = col("cell"), col("count")
    text = cells.missing_to_null(cell)
    is_number = col("is_number")
    metrics = {
        "null_cells": F.sum(when(cell.isNull(), count)),
        "marked_cells": F.sum(when(cell.isNotNull() & text.isNull(), count)),
        "number_cells": F.sum(when(is_number, count)),
        "text_cells": F.sum(when(text.isNotNull() & ~is_number, count)),
        "distinct_texts": F.count(text),
        "longest": F.max(length(text)),
    }
    all_columns = local_table(
        raw.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return (
        raw.unpivot([], list(columns), "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
        .withColumn("is_number", cells.money(cell).isNotNull())
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*(coalesce_zero(metric).alias(name) for name, metric in metrics.items()))
    )


def recover_money_text(raw: DataFrame) -> DataFrame:
    """Return non-missing amount and value cells that fail numeric parsing, reparsed in Brazilian currency format."""
    unparsed = {
        name: when(cells.money(col(name)).isNull(), cells.missing_to_null(col(name)))
        for name in ("transaction_amount", "equipment_value")
    }
    return (
        raw.select(
            "row_seq",
            unpivot_columns(unparsed.items()).alias("column_name", "raw_text"),
        )
        .dropna(subset="raw_text")
        .withColumn("recovered", cells.local_money(col("raw_text")))
    )


def group_duplicates(raw: DataFrame) -> DataFrame:
    """Deduplicate raw charges, ignoring ``row_seq``, and add ``first_row_seq``, ``last_row_seq`` and ``copies``."""
    key_cols = raw.drop("row_seq").columns
    seq = col("row_seq")
    agg_funcs = {"first_row_seq": F.min, "last_row_seq": F.max, "copies": F.sum}

    def combine(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    partials = raw.withColumns(
        {"first_row_seq": seq, "last_row_seq": seq, "copies": lit(1)}
    ).drop("row_seq")
    return combine_in_partitions(partials, key_cols, combine, estimate_task_count(raw))


def repeated_charges(raw: DataFrame) -> DataFrame:
    """Return one row per group of charges identical in all raw columns but ``row_seq``, with the overbilled amount."""
    excess = col("transaction_amount") * (col("copies") - 1)
    return charges.clean(group_duplicates(raw).filter("copies > 1")).select(
        "first_row_seq",
        "last_row_seq",
        "copies",
        "month_label",
        "license_plate",
        excess.alias("excess_amount"),
    )


def reconcile(ledger: DataFrame) -> DataFrame:
    """Return charge totals per outcome: included in the fund reports, or filtered out at a given stage."""
    label = col("month_label")
    outcome = (
        when(label.isNull(), "no_month")
        .when(label_year(label).isNull(), "no_year")
        .when(col("fund").isin(*charges.REPORTED_FUNDS), "reported")
        .otherwise("other_fund")
    )
    asset_months = ledger.groupBy(*KEY).agg(
        min_by("fund", when(isnotnull("fund"), col("row_seq"))).alias("fund"),
        F.count("*").alias("charges"),
        count_if(~col("amount_read")).alias("unread_amounts"),
        F.sum("transaction_amount").alias("amount"),
    )
    all_outcomes = local_table(
        ledger.sparkSession, [(name,) for name in OUTCOMES], "outcome string"
    )
    return (
        asset_months.withColumn("outcome", outcome)
        .unionByName(all_outcomes, allowMissingColumns=True)
        .groupBy("outcome")
        .agg(
            coalesce_zero(F.sum("charges")).alias("charges"),
            count_distinct("license_plate").alias("plates"),
            coalesce_zero(F.sum("unread_amounts")).alias("unread_amounts"),
            coalesce_zero(F.sum("amount")).alias("amount"),
        )
    )


def value_source_coverage(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise each month's charges by equipment value source: the charge itself, backfill, registry or none."""
    value = col("equipment_value")
    plate_value = F.max("highest").over(Window.partitionBy("license_plate"))
    groups = ledger.groupBy(*KEY, (value > 0).alias("has_own_value")).agg(
        F.count("*").alias("charges"),
        F.sum("transaction_amount").alias("amount"),
        F.max(value).alias("highest"),
    )
    source = charges.value_source(col("has_own_value"), col("plate_value"))
    return (
        charges.with_registry(groups.withColumn("plate_value", plate_value), registry)
        .dropna(subset="month_label")
        .groupBy("month_label", source.alias("value_source"))
        .agg(
            F.sum("charges").alias("charges"),
            F.count("*").alias("plates"),
            F.sum("amount").alias("amount"),
        )
        .withColumn(
            "share_pct",
            percent(
                col("charges"), F.sum("charges").over(Window.partitionBy("month_label"))
            ),
        )
    )


def fund_attribution_gap(ledger: DataFrame) -> DataFrame:
    """Per month and fund, what was booked to it against what is reported under it as its asset-months' first fund."""
    fund, amount = col("fund"), col("amount")
    first_fund = min_by(fund, when(fund.isNotNull(), col("first_seq"))).over(
        Window.partitionBy(*KEY)
    )
    bookings = (
        ledger.dropna(subset="month_label")
        .groupBy(*KEY, "fund")
        .agg(
            F.sum("transaction_amount").alias("amount"),
            F.count("*").alias("charges"),
            F.min("row_seq").alias("first_seq"),
        )
        .withColumn("reported_fund", first_fund)
    )
    is_booked = col("booked")
    is_reattributed = is_booked & ~fund.eqNullSafe(col("reported_fund"))
    booked_amount = coalesce_zero(F.sum(when(is_booked, amount)))
    reported_amount = coalesce_zero(F.sum(when(~is_booked, amount)))
    return (
        bookings.withColumn("booked", explode(lit([True, False])))
        .withColumn("moved", when(is_reattributed, col("charges")))
        .groupBy(
            "month_label",
            when(is_booked, fund).otherwise(col("reported_fund")).alias("fund"),
        )
        .agg(
            booked_amount.alias("booked_amount"),
            reported_amount.alias("reported_amount"),
            (reported_amount - booked_amount).alias("gap"),
            coalesce_zero(F.sum("moved")).alias("charges_moved_out"),
        )
    )


def match_registry(
    ledger: DataFrame,
    registry: DataFrame,
    tier_boundary: Decimal = DEFAULT_TARIFF.tiers[0].end,
) -> DataFrame:
    """Full-join ledger and registry values by plate, flagging those on opposite sides of ``tier_boundary``."""
    value = col("equipment_value")
    ledger_value = col("ledger_value")
    registry_value = col("registry_value")
    ledger_plates = ledger.groupBy("license_plate").agg(
        F.count("*").alias("charges"),
        F.sum("transaction_amount").alias("amount"),
        F.max(when(value > 0, value)).alias("ledger_value"),
    )
    registry_plates = registry.select(
        "license_plate", value.alias("registry_value"), lit(True).alias("registered")
    )
    unmatched_status = when(isnull("registered"), "ledger_only").when(
        isnull("charges"), "registry_only"
    )
    return ledger_plates.join(registry_plates, "license_plate", "full").select(
        "license_plate",
        unmatched_status.otherwise("both").alias("presence"),
        coalesce_zero("charges").alias("charges"),
        coalesce_zero("amount").alias("amount"),
        ledger_value,
        registry_value,
        (registry_value - ledger_value).alias("value_gap"),
        ((ledger_value > tier_boundary) != (registry_value > tier_boundary)).alias(
            "tier_differs"
        ),
    )
