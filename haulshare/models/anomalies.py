"""Rank all charges by anomaly score, conditioned on vehicle, entry type and season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, exp, lit, log, sqrt, when

from haulshare.functions.figures import coalesce_zero, ratio
from haulshare.functions.months import sort_month
from haulshare.functions.vehicles import normalize_label
from haulshare.operators.joins import join_lookup
from haulshare.operators.ordering import with_row_number
from haulshare.session import checkpoint

_PEER_GROUP_KEYS = ("entry_key", "fund_key", "equipment_type", "is_valued")
_AMOUNT_CATEGORIES = ("positive", "negative", "zero", "unreadable")

# Per-group prior: this many pseudo-observations, with no seasonal or value effect and this stddev of log amounts.
_PRIOR_CHARGES = 10
_PRIOR_SPREAD = 0.5


def score_charges(enriched: DataFrame) -> DataFrame:
    """Return one row per charge with its ``expected_amount``, ``anomaly_score``, main ``reason`` and ``review_rank``.

    A peer group shares an entry type, fund and equipment type. Within it, the log absolute amount is modelled as normal
    with a mean that is linear in the log vehicle value, plus a month-of-year offset. The score is the charge's
    surprisal in nats: half its squared z-score, plus the negative log frequency of its amount category (positive,
    negative, zero or unreadable) in the peer group. An amount that is off by a factor of ten typically scores above 20.
    """
    charges = checkpoint(_extract_features(enriched))
    fitted = join_lookup(
        charges,
        _fit_peer_parameters(charges),
        [*_PEER_GROUP_KEYS, "season"],
        spread_by=["row_seq"],
        row_count="season_rows",
    )

    expected_log = col("intercept") + col("slope") * col("log_value")
    z_score = coalesce_zero((col("log_size") - expected_log) / col("spread"))
    magnitude_score = z_score * z_score / 2
    category_score = -log(col("form_shares")[col("form")])
    expected_sign = when(col("form_shares")[1] > col("form_shares")[0], -1).otherwise(1)
    reason = (
        when(
            category_score > magnitude_score, lit(list(_AMOUNT_CATEGORIES))[col("form")]
        )
        .when(z_score > 0, "large")
        .otherwise("small")
    )
    scored = fitted.select(
        "row_seq",
        "month_label",
        "license_plate",
        "entry_type",
        "transaction_amount",
        F.round(expected_sign * exp(expected_log), 2).alias("expected_amount"),
        F.round(magnitude_score + category_score, 6).alias("anomaly_score"),
        reason.alias("reason"),
    )
    return with_row_number(scored, "review_rank", [desc("anomaly_score"), "row_seq"])


def _extract_features(enriched: DataFrame) -> DataFrame:
    amount = col("transaction_amount")
    value = col("equipment_value")
    return enriched.select(
        "row_seq",
        "month_label",
        "license_plate",
        "entry_type",
        "equipment_type",
        amount,
        normalize_label(col("entry_type")).alias("entry_key"),
        normalize_label(col("fund")).alias("fund_key"),
        (value > 0).alias("is_valued"),
        sort_month(col("month_label")).alias("season"),
        when(amount > 0, 0)
        .when(amount < 0, 1)
        .when(col("amount_read"), 2)
        .otherwise(3)
        .alias("form"),
        log(F.abs(amount)).alias("log_size"),
        coalesce_zero(log(value)).alias("log_value"),
    )


def _fit_peer_parameters(charges: DataFrame) -> DataFrame:
    """Fit the model parameters per peer group and month of year from sufficient statistics computed in one pass."""
    y = col("log_size")
    x = when(y.isNotNull(), col("log_value"))
    terms = {
        "rows": lit(1),
        "n": y.isNotNull().cast("int"),
        "x": x,
        "y": y,
        "xx": x * x,
        "xy": x * y,
        "yy": y * y,
    }
    terms |= {
        name: (col("form") == index).cast("int")
        for index, name in enumerate(_AMOUNT_CATEGORIES)
    }
    season_sums = charges.groupBy(*_PEER_GROUP_KEYS, "season").agg(
        *(
            coalesce_zero(F.sum(term)).alias(f"season_{name}")
            for name, term in terms.items()
        )
    )
    sums = season_sums.withColumns(
        {
            name: F.sum(f"season_{name}").over(Window.partitionBy(*_PEER_GROUP_KEYS))
            for name in terms
        }
    )

    n, x, y, xx, xy, yy = map(col, ("n", "x", "y", "xx", "xy", "yy"))
    centered_xy = xy - x * ratio(y, n)
    slope = centered_xy / (xx - x * ratio(x, n) + _PRIOR_CHARGES * _PRIOR_SPREAD**2)
    base_intercept = ratio(y - slope * x, n)
    residual_sum_squares = yy - y * ratio(y, n) - slope * centered_xy
    season_residual = (
        col("season_y") - slope * col("season_x") - base_intercept * col("season_n")
    )
    return sums.select(
        *_PEER_GROUP_KEYS,
        "season",
        "season_rows",
        slope.alias("slope"),
        (base_intercept + season_residual / (col("season_n") + _PRIOR_CHARGES)).alias(
            "intercept"
        ),
        sqrt(
            (residual_sum_squares + _PRIOR_CHARGES * _PRIOR_SPREAD**2)
            / (n + _PRIOR_CHARGES)
        ).alias("spread"),
        array(*(col(name) / col("rows") for name in _AMOUNT_CATEGORIES)).alias(
            "form_shares"
        ),
    )
