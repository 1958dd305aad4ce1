"""Allocate each fund's monthly cost across its vehicles by equipment value.

A *pool* is the total current payment of all asset-months in a fund and month; its *payers* are those with a positive
value. One pool can cover much of the fleet, so no step processes a whole pool in a single task.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    when,
)

from haulshare.functions.figures import ratio
from haulshare.operators.filters import in_reported_funds
from haulshare.operators.joins import join_lookup
from haulshare.operators.ordering import with_running_totals
from haulshare.session import checkpoint

POOL_KEYS = ("fund", "month_label")
_PAYER_COLUMNS = ("month_label", "license_plate", "fund", "equipment_value")


def proportional_shares(priced: DataFrame) -> DataFrame:
    """Compute each payer's ``allocated_cents`` by the largest-remainder method, so shares sum exactly to the pool."""
    members = _pool_members(priced)
    value = col("equipment_value")
    pools = members.groupBy(*POOL_KEYS).agg(
        F.round(F.sum("current_payment") * 100)
        .cast("decimal(19, 0)")
        .alias("pool_cents"),
        F.sum(when(value > 0, value)).alias("pool_value"),
        count_if(value > 0).alias("payers"),
    )
    weighted = col("pool_cents") * value
    shares = _join_pools(members, pools.filter("pool_cents > 0")).select(
        *_PAYER_COLUMNS,
        "pool_cents",
        call_function("div", weighted, col("pool_value")).alias("cents"),
        (weighted % col("pool_value")).alias("remainder"),
        lit(1).alias("payers"),
    )
    ranked = with_running_totals(
        shares, ["payers", "cents"], [desc("remainder"), "license_plate"], POOL_KEYS
    )
    gets_extra_cent = col("payers_before") < col("pool_cents") - col("cents_total")
    return ranked.select(
        *_PAYER_COLUMNS,
        (col("cents") + gets_extra_cent.cast("int")).alias("allocated_cents"),
    )


def capped_shares(
    priced: DataFrame, cap_multiplier: Decimal = Decimal("1.5")
) -> DataFrame:
    """Compute each payer's share, capped at ``cap_multiplier`` (at least 1) times the pool's mean.

    Repeatedly redistributing the excess leaves the highest-value payers at the cap and the rest at a common rate per
    unit of value. Each candidate number of capped payers implies a rate, and a wrong candidate can only underestimate
    it. The true rate is therefore the maximum over all candidates, so no iteration is needed.
    """
    members = _pool_members(priced)
    value = col("equipment_value")
    by_value = members.groupBy(*POOL_KEYS, greatest(value, lit(0)).alias("level")).agg(
        count_if(value > 0).alias("payers"),
        F.sum(greatest(value, lit(0))).alias("worth"),
        F.sum("current_payment").alias("paid"),
    )
    pool_total = col("paid_total").cast("double")
    cap = ratio(pool_total * cap_multiplier, col("payers_total"))
    candidate_rate = ratio(
        pool_total - cap * col("payers_before"),
        col("worth_total") - col("worth_before"),
    )
    pools = (
        with_running_totals(
            by_value, ["payers", "worth", "paid"], [desc("level")], POOL_KEYS
        )
        .filter("level > 0 AND paid_total > 0")
        .groupBy(*POOL_KEYS)
        .agg(
            F.max(cap).alias("cap"),
            F.max(candidate_rate).alias("rate"),
            F.sum("payers").alias("payers"),
        )
    )
    allocated = least("cap", col("rate") * value)
    return _join_pools(members, pools).select(
        *_PAYER_COLUMNS, "cap", allocated.alias("allocated")
    )


def _pool_members(priced: DataFrame) -> DataFrame:
    return checkpoint(
        in_reported_funds(priced).select(*_PAYER_COLUMNS, "current_payment")
    )


def _join_pools(members: DataFrame, pools: DataFrame) -> DataFrame:
    payers = members.filter("equipment_value > 0")
    return join_lookup(
        payers, pools, POOL_KEYS, spread_by=["license_plate"], row_count="payers"
    )
