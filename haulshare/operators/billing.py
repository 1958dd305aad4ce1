"""Monthly billing for the FAP fund, which allocates manually entered costs across tractors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from haulshare.functions.cells import finite_or_zero
from haulshare.functions.figures import coalesce_zero
from haulshare.functions.vehicles import TRACTOR

BILLED_FUND = "FAP"
FIGURES = ("tractor_count", "shared_cost", "participation")


def cost_per_tractor(cost: Column, tractor_count: Column) -> Column:
    """Return the cost per tractor, or 0 if there are no tractors."""
    return when(tractor_count > 0, cost / tractor_count).otherwise(0.0)


def align_cost_inputs(months: DataFrame, cost_inputs: DataFrame) -> DataFrame:
    """Full outer join months with their cost inputs, marking each month as ``kept``, ``added`` or ``dropped``."""
    joined = months.withColumn("charged", lit(True)).join(
        cost_inputs.withColumn("entered", lit(True)), "month_label", "full"
    )
    action = (
        when(isnull("entered"), "added")
        .when(isnull("charged"), "dropped")
        .otherwise("kept")
    )
    return _with_zeros(joined).select(
        "month_label", action.alias("sync_action"), *FIGURES
    )


def monthly_bill(months: DataFrame, cost_inputs: DataFrame) -> DataFrame:
    """Add the cost inputs and the per-tractor ``bill_amount`` to ``months``, which has one row per month."""
    monthly_costs = _with_zeros(months.join(cost_inputs, "month_label", "left"))
    return monthly_costs.withColumn(
        "bill_amount", cost_per_tractor(_entered_total(), col("tractor_count"))
    )


def bill_versus_ledger(asset_months: DataFrame, cost_inputs: DataFrame) -> DataFrame:
    """Reconcile each month's cost inputs against the ledger's tractor count and payments for the billed fund."""
    is_billed = col("fund") == BILLED_FUND
    ledger_tractors = col("ledger_tractors")
    monthly_totals = asset_months.groupBy("month_label").agg(
        count_if(is_billed & (col("equipment_type") == TRACTOR)).alias(
            "ledger_tractors"
        ),
        coalesce_zero(F.sum(when(is_billed, col("current_payment")))).alias(
            "ledger_total"
        ),
    )
    return monthly_bill(monthly_totals, cost_inputs).select(
        "month_label",
        "tractor_count",
        ledger_tractors,
        (ledger_tractors - col("tractor_count")).alias("tractor_gap"),
        _entered_total().alias("entered_total"),
        "ledger_total",
        "bill_amount",
        cost_per_tractor(_entered_total(), ledger_tractors).alias("recomputed_bill"),
    )


def _entered_total() -> Column:
    return col("shared_cost") + col("participation")


def _with_zeros(df: DataFrame) -> DataFrame:
    amounts = {
        name: finite_or_zero(col(name)) for name in ("shared_cost", "participation")
    }
    return df.withColumns({"tractor_count": coalesce_zero("tractor_count"), **amounts})
