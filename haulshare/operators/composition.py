"""Fleet composition reports: tiers, models, ages and the highest-cost entry types.

``by`` lists extra grouping columns. The report is computed per group, and these columns come first in the output.
``weight`` names a column holding the number of equivalent rows or plates that each one represents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    concat_ws,
    inline,
    lag,
    lit,
    min_by,
    nvl2,
    row_number,
    struct,
    when,
)

from haulshare.functions.figures import (
    count_label,
    label_sort_key,
    percent,
    percent_label,
    ratio,
    rounded_percent,
)
from haulshare.functions.months import ALL_MONTHS
from haulshare.functions.vehicles import AGE_BUCKETS, UNKNOWN_AGE, age_bucket
from haulshare.operators import filters
from haulshare.operators.tariffs import DEFAULT_TARIFF, UNVALUED, Tariff, tier_sort_key

# The precision is low enough that multiplying by a fee loses no decimal places.
_WEIGHT_TYPE = "decimal(18, 0)"


def tier_distribution(
    priced: DataFrame,
    order: Tariff | Column = DEFAULT_TARIFF,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Aggregate asset-months and simulated revenue per tier, with each tier's share of all rows and of valued rows."""
    count = col("asset_months")
    group_window = Window.partitionBy(*by)
    valued_count = when(col("tier") != UNVALUED, count)
    fees = (
        col("simulated_payment") * col(weight).cast(_WEIGHT_TYPE)
        if weight
        else col("simulated_payment")
    )
    revenue = F.sum(fees).cast(
        priced.agg(F.sum("simulated_payment")).schema[0].dataType
    )
    return (
        priced.groupBy(*by, "tier", tier_sort_key(order).alias("place"))
        .agg(
            _weighted_count(weight).alias("asset_months"),
            revenue.alias("simulated_revenue"),
        )
        .withColumns(
            {
                "share_pct": percent(count, F.sum(count).over(group_window)),
                "valued_share_pct": percent(
                    valued_count, F.sum(valued_count).over(group_window)
                ),
                "tier_position": row_number().over(group_window.orderBy("place")),
            }
        )
        .drop("place")
    )


def tier_counts(
    priced: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count ``asset_months`` per fund, month and tier. The result includes every month label in ``priced``."""
    return priced.groupBy(*by, "fund", "month_label", "label_year", "tier").agg(
        _weighted_count(weight).alias("asset_months")
    )


def tier_mix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Filter ``tier_counts`` to the reported funds and add each tier's share of the fund's monthly total."""
    count = col("asset_months")
    month_total = F.sum(count).over(Window.partitionBy(*by, "fund", "month_label"))
    reported = filters.in_reported_funds(counts).drop("label_year")
    return reported.withColumn("share_pct", rounded_percent(count, month_total))


def with_chart_labels(mix: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add bar chart labels and each month's position in ``calendar`` to a tier mix."""
    return mix.join(calendar, "month_label").select(
        *mix.columns,
        count_label(col("asset_months")).alias("count_label"),
        percent_label(col("share_pct")).alias("share_label"),
        "month_position",
    )


def top_models(
    priced: DataFrame, top_n: int = 10, by_month: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top brand and model pairs by distinct plate count for each fund, tier and period.

    The periods are the ``ALL_MONTHS`` rollup and, with ``by_month``, each individual month. A month whose label
    collides with ``ALL_MONTHS`` gets no separate slice.
    """
    model = col("brand_model")
    previous_model = col("earlier_model")
    model_window = Window.partitionBy("license_plate", *by, "fund", "tier").orderBy(
        model
    )
    has_month_slice = lit(by_month) & (col("month_label") != ALL_MONTHS)

    def build_entry(period: Column, brand_model: Column, condition: Column) -> Column:
        return when(
            condition, struct(period.alias("period"), brand_model.alias("brand_model"))
        )

    # A plate has one row per month, so the rollup deduplicates by counting only its first row per model. Each plate
    # also counts once under a null model, whose row therefore holds the slice total and always ranks first.
    entries = array(
        build_entry(col("month_label"), model, has_month_slice),
        build_entry(col("month_label"), lit(None), has_month_slice),
        build_entry(lit(ALL_MONTHS), model, ~previous_model.eqNullSafe(model)),
        build_entry(lit(ALL_MONTHS), lit(None), previous_model.isNull()),
    )
    plate_models = (
        filters.in_reported_funds(priced)
        .withColumn("earlier_model", lag(model).over(model_window))
        .select(*by, "fund", "tier", inline(entries))
        .dropna(subset="period")
    )
    return rank_models(plate_models, top_n, by)


def rank_models(
    df: DataFrame, top_n: int = 10, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute ``top_models`` from a row per slice, plate and model, plus a null-model row per slice and plate."""
    slice_key = [*by, "fund", "tier", "period"]
    plates = col("plates")
    slice_window = Window.partitionBy(*slice_key)
    return (
        df.groupBy(*slice_key, "brand_model")
        .agg(_weighted_count(weight).alias("plates"))
        .withColumn(
            "place",
            row_number().over(
                slice_window.orderBy(plates.desc(), asc_nulls_first("brand_model"))
            ),
        )
        .filter(col("place") <= top_n + 1)
        .select(
            *slice_key,
            "brand_model",
            (col("place") - 1).alias("model_rank"),
            plates,
            F.max(plates).over(slice_window).alias("slice_plates"),
        )
        .filter("model_rank > 0")
        .withColumn("share_pct", rounded_percent(plates, col("slice_plates")))
        .withColumn(
            "bar_label",
            concat_ws(" | ", percent_label(col("share_pct")), count_label(plates)),
        )
    )


def asset_profiles(priced: DataFrame) -> DataFrame:
    """Return one row per plate with its age, total paid, and the attributes of its lexicographically first month."""
    age = F.max("fleet_age")
    return priced.groupBy("license_plate").agg(
        age.alias("fleet_age"),
        age_bucket(age).alias("age_bucket"),
        F.sum("current_payment").alias("total_paid"),
        *(
            min_by(name, "month_label").alias(name)
            for name in ("entry_type", "equipment_brand", "equipment_model")
        ),
    )


def fleet_age(
    priced: DataFrame,
    keep: Column | None = None,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count plates per age bucket and compute the fleet's mean age over the rows matching the ``keep`` predicate.

    The default filters apply if ``keep`` is None. The result is empty if no matching plate has a known age.
    """
    keep = filters.build_predicate() if keep is None else keep
    matches_filter = col("kept")
    group_window = Window.partitionBy(*by)
    age_window = group_window.orderBy(
        label_sort_key(col("age_bucket"), [*AGE_BUCKETS, UNKNOWN_AGE])
    )
    plates = (
        priced.withColumn("kept", keep)
        .groupBy("license_plate", *by)
        .agg(
            bool_or(matches_filter).alias("kept"),
            F.max(when(matches_filter, col("fleet_age"))).alias("age"),
            F.max("fleet_age").alias("base_age"),
            (F.max(weight) if weight else lit(1)).alias("alike"),
        )
    )
    buckets = plates.groupBy(
        *by, when(matches_filter, age_bucket(col("age"))).alias("age_bucket")
    ).agg(
        F.sum("alike").alias("plates"),
        F.sum(col("age") * col("alike")).alias("age_total"),
        F.sum(nvl2("age", "alike", lit(0))).alias("aged_plates"),
        F.sum(nvl2("base_age", "alike", lit(0))).alias("base_aged_plates"),
    )
    fleet_totals = {
        name: F.sum(name).over(group_window)
        for name in ("age_total", "aged_plates", "base_aged_plates")
    }
    return (
        buckets.withColumns(fleet_totals)
        .filter("age_bucket IS NOT NULL AND aged_plates > 0")
        .select(
            *by,
            "age_bucket",
            row_number().over(age_window).alias("bucket_position"),
            "plates",
            ratio(col("age_total"), col("aged_plates")).alias("mean_age"),
            "aged_plates",
            "base_aged_plates",
        )
    )


def payments_by_age(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Current payments per age bucket and entry type, over the asset-months of known age."""
    known_age_df = priced.dropna(subset="fleet_age")
    return known_age_df.groupBy(*by, "age_bucket", "entry_type").agg(
        F.sum("current_payment").alias("payment_total")
    )


def top_entry_types(
    priced: DataFrame,
    top_n: int = 3,
    share_within: str = "entry_type",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top entry types by total payment in each age bucket.

    ``share_pct`` is each row's share of its entry type's total, or of its bucket's total with
    ``share_within="age_bucket"``. These totals cover only the returned rows.
    """
    total = col("payment_total")
    rank_window = Window.partitionBy(*by, "age_bucket").orderBy(
        total.desc(), "entry_type"
    )
    return (
        payments_by_age(priced, by)
        .select(
            *by,
            "age_bucket",
            "entry_type",
            row_number().over(rank_window).alias("entry_rank"),
            total,
        )
        .filter(col("entry_rank") <= top_n)
        .withColumn(
            "share_pct",
            rounded_percent(
                total, F.sum(total).over(Window.partitionBy(*by, share_within))
            ),
        )
    )


def _weighted_count(weight: str | None) -> Column:
    return F.sum(weight) if weight else F.count("*")
