"""Outlier detection using Tukey's fences, set a multiple of the interquartile range beyond the exact quartiles."""

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, isnull, lit, min_by, percentile
from pyspark.sql.types import DecimalType, StringType

from haulshare.functions import cells
from haulshare.functions.months import ALL_MONTHS
from haulshare.functions.vehicles import brand_model
from haulshare.operators import quantiles
from haulshare.operators.frames import unpivot_columns
from haulshare.operators.joins import join_lookup
from haulshare.operators.tariffs import DEFAULT_TARIFF, Tariff, tier_sort_key

IQR_MULTIPLIER = Decimal("1.5")
MIN_GROUP_ROWS = 4
QUARTILES = {"q1": Decimal("0.25"), "q3": Decimal("0.75")}
CHARGE_GROUP = ("fund", "entry_type")

# Leaves room in Spark's 38-digit precision for the scale that interpolation adds, so fences are rounded only once.
_MEASURE_TYPE = DecimalType(24, 6)


def fence_columns(iqr_multiplier: Decimal = IQR_MULTIPLIER) -> dict[str, Column]:
    """Build the lower and upper fences from the ``q1`` and ``q3`` columns, rounded to six decimal places."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return {
        "lower_fence": F.round(q1 - margin, 6),
        "upper_fence": F.round(q3 + margin, 6),
    }


def is_outside_fences(value: Column) -> Column:
    """Return whether the value lies strictly outside the row's fences."""
    return ~value.between(col("lower_fence"), col("upper_fence"))


def fences(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
) -> DataFrame:
    """Return one row per group, with its count of numeric ``rows`` and its fences. Null keys form their own group."""
    quartiles = quantiles.exact_quantiles(
        quantiles.histogram(df, _cast_measure(df, value), group_cols),
        QUARTILES,
        group_cols,
    )
    return quartiles.withColumns(fence_columns(iqr_multiplier)).drop(*QUARTILES)


def find_outliers(
    df: DataFrame,
    value: str,
    group_cols: Sequence[str] = (),
    iqr_multiplier: Decimal = IQR_MULTIPLIER,
    min_group_rows: int | Column = MIN_GROUP_ROWS,
) -> DataFrame:
    """Return the rows whose ``value`` lies strictly outside their group's fences, with the fence columns added.

    Non-numeric values are excluded, as are groups with fewer than ``min_group_rows`` numeric values. Grouping columns
    missing from ``df`` are ignored; if none remain, the whole table is one group with no minimum size. ``df`` is read
    twice, so checkpoint it first if it is expensive to compute.
    """
    group_cols = [name for name in group_cols if name in df.columns]
    bounds = fences(df, value, group_cols, iqr_multiplier).withColumnRenamed(
        "rows", "_rows"
    )
    if group_cols:
        bounds = bounds.filter(col("_rows") >= min_group_rows)
        with_bounds = join_lookup(
            df, bounds, group_cols, spread_by=df.columns, row_count="_rows"
        )
    else:
        bounds_row = bounds.first()
        with_bounds = df.withColumns(
            {
                field.name: lit(bounds_row[field.name]).cast(field.dataType)
                for field in bounds.schema
            }
        )
    return with_bounds.filter(is_outside_fences(_cast_measure(df, value))).drop("_rows")


def numeric_charges(ledger: DataFrame) -> DataFrame:
    """Select the alert columns of charges with a numeric amount. Other charges are excluded, not treated as 0."""
    return ledger.filter("amount_read").select(
        "row_seq", "license_plate", *CHARGE_GROUP, "transaction_amount"
    )


def charge_fences(ledger: DataFrame) -> DataFrame:
    """Return the amount fences per fund and entry type, for groups with at least ``MIN_GROUP_ROWS`` numeric amounts."""
    return fences(numeric_charges(ledger), "transaction_amount", CHARGE_GROUP).filter(
        col("rows") >= MIN_GROUP_ROWS
    )


def charge_outliers(ledger: DataFrame) -> DataFrame:
    """Return the charges whose amount is an outlier for their fund and entry type."""
    return find_outliers(numeric_charges(ledger), "transaction_amount", CHARGE_GROUP)


def value_outliers(ledger: DataFrame) -> DataFrame:
    """Return equipment value outliers per model and year, flagging those that would fill a plate's missing values."""
    value = col("equipment_value")
    model_name = brand_model(col("equipment_brand"), col("equipment_model")).alias(
        "brand_model"
    )
    positive_values = ledger.filter(value > 0).select(
        "row_seq", "license_plate", model_name, "model_year", value
    )
    max_by_plate = positive_values.groupBy("license_plate").agg(
        F.max(value).alias("plate_value"), count("*").alias("plate_rows")
    )
    outliers = find_outliers(
        positive_values, "equipment_value", ["brand_model", "model_year"]
    )
    return join_lookup(
        outliers,
        max_by_plate,
        ["license_plate"],
        spread_by=["row_seq"],
        row_count="plate_rows",
    ).select(*outliers.columns, (value == col("plate_value")).alias("is_plate_maximum"))


def report_outliers(
    tiers: DataFrame,
    composition: DataFrame,
    models: DataFrame,
    ages: DataFrame,
    order: Tariff | Column = DEFAULT_TARIFF,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the outliers of all report series in one table, computed per combination of the ``by`` columns.

    The inputs are the tier distribution, the funds' tier composition, the top models and the fleet ages. Monthly
    series are tested per fund and tier; models are limited to each fund's first tier over all months.
    """

    def to_series(
        df: DataFrame, title: Column, item_col: str, measure: str, monthly: bool = False
    ) -> DataFrame:
        return df.select(
            *by,
            title.alias("series"),
            (col("month_label") if monthly else lit(ALL_MONTHS)).alias("period"),
            col(item_col).alias("item"),
            col(measure).cast("double").alias("measure"),
            (col(item_col) if monthly else lit(None).cast("string")).alias("line"),
        )

    def prefix_with_fund(title: Column) -> Column:
        return concat_ws(" — ", "fund", title)

    first_tier = min_by("tier", tier_sort_key(order)).over(
        Window.partitionBy(*by, "fund")
    )
    first_tier_models = (
        models.filter(col("period") == ALL_MONTHS)
        .withColumn("first", first_tier)
        .filter("tier = first")
    )
    titles = {
        "asset_months": "Quantidade por Faixa e Mês",
        "share_pct": "Composição por Faixa",
    }
    unpivoted = unpivot_columns(
        (title, col(measure).cast("double")) for measure, title in titles.items()
    )
    monthly = composition.select("*", unpivoted.alias("title", "point"))
    all_series = [
        to_series(tiers, lit("Distribuição por Faixa (Pie)"), "tier", "asset_months"),
        to_series(
            monthly, prefix_with_fund(col("title")), "tier", "point", monthly=True
        ),
        to_series(
            first_tier_models,
            prefix_with_fund(lit("Top 10 Marcas/Equipamentos")),
            "brand_model",
            "share_pct",
        ),
        to_series(
            ages,
            lit("Distribuição da Frota por Faixa de Idade"),
            "age_bucket",
            "plates",
        ),
    ]
    # A chart line has at most one point per month label, so it is small enough to compute quartiles in a window.
    line_window = Window.partitionBy(*by, "series", "line")
    quartiles = {
        name: percentile("measure", float(probability)).over(line_window)
        for name, probability in QUARTILES.items()
    }
    points = reduce(DataFrame.unionByName, all_series).withColumns(
        quartiles | {"points": count("*").over(line_window)}
    )
    eligible_points = points.filter(
        isnull("line") | (col("points") >= MIN_GROUP_ROWS)
    ).withColumns(fence_columns())
    return eligible_points.filter(is_outside_fences(col("measure"))).drop(
        "line", "points", *QUARTILES
    )


def _cast_measure(df: DataFrame, value: str) -> Column:
    if value not in df.columns:
        return lit(None).cast(_MEASURE_TYPE)
    is_string = isinstance(df.schema[value].dataType, StringType)
    return (cells.money(col(value)) if is_string else col(value)).try_cast(
        _MEASURE_TYPE
    )
