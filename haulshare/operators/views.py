"""Evaluation of saved views under every proposed tariff."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    explode_outer,
    forall,
    from_json,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from haulshare.functions.figures import coalesce_zero
from haulshare.functions.months import ALL_MONTHS
from haulshare.operators import filters, pattern_search, revenue, scenarios
from haulshare.operators.bands import merge_cells
from haulshare.operators.frames import local_table
from haulshare.operators.tariffs import Tariff
from haulshare.operators.view_index import ViewIndex
from haulshare.session import stage, estimate_task_count

SCENARIO_VIEW_KEY = ["scenario", "view_name"]
WEIGHT = "weight"


class ScenarioViews:
    """All combinations of the given tariffs and the saved views in a rule table.

    Tier rules are evaluated against each tariff's own labels. If a rule selects a label that no asset-month has under
    that tariff, its selection resets to all labels. Other rules are independent of the tariff, so they are applied
    first, and rows are pre-aggregated into value bands before being expanded per tariff.

    ``pairs`` has one row per ``scenario`` and ``view_name``, with ``is_rejected``, ``tiers_reset`` and the selected
    ``tiers``.
    """

    def __init__(self, priced: DataFrame, tariffs: Sequence[Tariff], rules: DataFrame):
        self.prices = scenarios.PriceList(tariffs)
        self.index = ViewIndex(rules, ignoring=["tier"])
        self._matched = self.index.with_view_ids(priced)
        self._tasks = estimate_task_count(priced)
        self._cells = stage(
            self.prices.cells(self._matched, "license_plate", "view_ids")
        )
        band_prices = stage(
            self.prices.with_prices(self._cells.select("band").distinct())
        )

        all_scenarios = local_table(
            priced.sparkSession,
            [(tariff.name,) for tariff in tariffs],
            "scenario string",
        )
        by_scenario = all_scenarios.unionByName(
            band_prices, allowMissingColumns=True
        ).groupBy("scenario")
        scenario_names = from_json(
            lit(json.dumps([tariff.name for tariff in tariffs])), "array<string>"
        )
        pairs = self.index.views.withColumn("scenario", explode(scenario_names))
        labelled_pairs = pairs.join(
            by_scenario.agg(collect_set("to_tier").alias("labels")), "scenario"
        )
        self.pairs = stage(
            labelled_pairs.select(
                *SCENARIO_VIEW_KEY, "view_id", "is_rejected", *_tier_selection()
            )
        )
        selected_tiers = self.pairs.select(
            *SCENARIO_VIEW_KEY, "view_id", explode("tiers").alias("to_tier")
        )
        self._admitted = stage(
            selected_tiers.join(band_prices, ["scenario", "to_tier"])
        )

    def rows(self) -> DataFrame:
        """The asset-months that each pair keeps, with its tier, fee and difference, and the tier's ``tier_rank``."""
        view_rows = self.prices.with_band(self._matched).withColumn(
            "view_id", explode("view_ids")
        )
        fee = col("fee")
        repriced = {
            "tier": col("to_tier"),
            "simulated_payment": fee,
            "difference": fee - col("current_payment"),
        }
        matched = view_rows.join(self._admitted, ["view_id", "band"]).withColumns(
            repriced
        )
        return matched.select(
            *SCENARIO_VIEW_KEY, *self._matched.drop("view_ids").columns, "tier_rank"
        )

    def sums(self, *columns: str) -> DataFrame:
        """Aggregate each pair's ``rows`` by band and ``columns`` into a row count (``WEIGHT``) and payments.

        The aggregates are materialised eagerly so that several reports can share one scan.
        """
        return self._under_tariffs(
            stage(
                _aggregate_by_view_and_band(
                    self.prices.with_band(self._matched), *columns
                )
            )
        )

    def plate_ages(self) -> DataFrame:
        """Return ``fleet_age`` by band for each pair's plates, with equivalent plates counted in ``WEIGHT``."""
        age = F.max("fleet_age").alias("fleet_age")
        cells = _explode_view_ids(
            self.prices.with_band(self._matched)
            .groupBy("license_plate", "view_ids", "band")
            .agg(age)
        )
        ages = sort_array(collect_set(struct("band", "fleet_age"))).alias("ages")
        by_plate = cells.groupBy("license_plate", "view_id").agg(ages)
        groups = by_plate.groupBy("view_id", "ages").agg(count("*").alias(WEIGHT))
        keyed_groups = groups.select(
            "view_id", col("ages").alias("license_plate"), WEIGHT
        )
        return self._under_tariffs(
            self._spread(keyed_groups, "license_plate").select(
                "*", inline("license_plate")
            )
        )

    def model_tallies(self) -> DataFrame:
        """Build each pair's input to ``composition.rank_models``, with equivalent plates counted in ``WEIGHT``."""
        reported = filters.in_reported_funds(self.prices.with_band(self._matched))
        model_rollup = explode(array("brand_model", lit(None)))
        key = ["fund", "brand_model"]

        # Each plate has one row per month, so the monthly row count equals the distinct plate count.
        months = reported.filter(col("month_label") != ALL_MONTHS).withColumnRenamed(
            "month_label", "period"
        )
        cells = (
            months.withColumn("brand_model", model_rollup)
            .groupBy("view_ids", "band", *key, "period")
            .count()
        )
        by_view = _explode_view_ids(self._spread(cells, *key, "period")).groupBy(
            "view_id", "band", *key, "period"
        )
        monthly = self._under_tariffs(by_view.agg(F.sum("count").alias(WEIGHT)))
        monthly = monthly.groupBy(*SCENARIO_VIEW_KEY, "tier", *key, "period").agg(
            F.sum(WEIGHT).alias(WEIGHT)
        )

        plate_bands = reported.select(
            "license_plate", "view_ids", "band", *key
        ).distinct()
        plate_bands = _explode_view_ids(
            plate_bands.withColumn("brand_model", model_rollup)
        ).distinct()
        bands = sort_array(collect_list("band")).alias("bands")
        by_plate = plate_bands.groupBy("license_plate", "view_id", *key).agg(bands)
        groups = self._spread(
            by_plate.groupBy("view_id", *key, "bands").agg(count("*").alias(WEIGHT)),
            *key,
            "bands"
        )
        matched = self._under_tariffs(groups.withColumn("band", explode("bands")))
        overall = (
            matched.select(*SCENARIO_VIEW_KEY, "tier", *key, "bands", WEIGHT)
            .distinct()
            .drop("bands")
        )
        return monthly.unionByName(overall.withColumn("period", lit(ALL_MONTHS)))

    def headlines(self) -> DataFrame:
        """Each pair's ``status``, ``tiers_reset`` and headline figures, without another pass over the asset-months."""
        view_cells = self._cells.withColumn("view_id", explode("view_ids"))
        sum_exprs = scenarios.cell_sums()
        totals = (
            merge_cells(view_cells, "view_id")
            .join(self._admitted, ["view_id", "band"])
            .groupBy(*SCENARIO_VIEW_KEY)
            .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
        )
        status = (
            when(col("is_rejected"), "rejected")
            .when(isnull("plates"), "empty")
            .otherwise("ok")
        )
        metrics = *revenue.headline_columns(), coalesce_zero("out_of_range").alias(
            "out_of_range"
        )
        return (
            self.pairs.join(totals, SCENARIO_VIEW_KEY, "left")
            .join(
                _count_distinct_plates(view_cells, self._admitted),
                SCENARIO_VIEW_KEY,
                "left",
            )
            .withColumn(
                "base_plates",
                lit(self._cells.select("license_plate").distinct().count()).cast(
                    "long"
                ),
            )
            .select(*SCENARIO_VIEW_KEY, status.alias("status"), "tiers_reset", *metrics)
        )

    def _under_tariffs(self, view_rows: DataFrame) -> DataFrame:
        """Join rows to their matching scenario-view pairs on ``view_id`` and ``band``, adding the tier and fee."""
        prices = self._admitted.withColumnsRenamed(
            {"to_tier": "tier", "fee": "simulated_payment"}
        )
        return view_rows.join(prices, ["view_id", "band"])

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition small aggregates before they fan out per pair, as Spark would otherwise use too few tasks."""
        return df if self._tasks is None else df.repartition(self._tasks, *keys)


def _explode_view_ids(df: DataFrame) -> DataFrame:
    # With a plain explode, Spark infers a filter on the IDs and so computes them twice for every asset-month.
    return (
        df.withColumn("view_id", explode_outer("view_ids"))
        .drop("view_ids")
        .dropna(subset="view_id")
    )


def _aggregate_by_view_and_band(banded: DataFrame, *columns: str) -> DataFrame:
    payment_sum = F.sum("current_payment").alias("current_payment")
    cells = banded.groupBy("view_ids", "band", *columns).agg(
        count("*").alias(WEIGHT), payment_sum
    )
    return (
        _explode_view_ids(cells)
        .groupBy("view_id", "band", *columns)
        .agg(F.sum(WEIGHT).alias(WEIGHT), payment_sum)
    )


def _tier_selection() -> tuple[Column, Column]:
    """Build the ``tiers_reset`` and ``tiers`` columns from a view's ``rules`` and a tariff's ``labels`` in use."""
    rules = F.filter(
        "rules", lambda rule: (rule["field"] == "tier") & ~col("is_rejected")
    )

    def is_reset(rule: Column) -> Column:
        return (array_size(array_except(rule["selected"], "labels")) > 0).eqNullSafe(
            True
        )

    def allows_label(rule: Column, label: Column) -> Column:
        is_selected = array_contains(rule["selected"], label)
        is_match = coalesce(
            is_selected, pattern_search.contains(label, rule["pattern"])
        )
        return (is_reset(rule) | is_match) != rule["excludes"]

    tiers = F.filter(
        "labels", lambda label: forall(rules, lambda rule: allows_label(rule, label))
    )
    return exists(rules, is_reset).alias("tiers_reset"), tiers.alias("tiers")


def _count_distinct_plates(
    view_cells: DataFrame, selected_bands: DataFrame
) -> DataFrame:
    """Count each pair's distinct plates in any selected band, pre-aggregating plates with the same set of bands."""
    by_plate = view_cells.groupBy("license_plate", "view_id").agg(
        sort_array(collect_set("band")).alias("bands")
    )
    groups = (
        by_plate.groupBy("view_id", "bands")
        .count()
        .withColumn("band", explode("bands"))
    )
    matched = (
        groups.join(selected_bands, ["view_id", "band"])
        .select(*SCENARIO_VIEW_KEY, "bands", "count")
        .distinct()
    )
    return matched.groupBy(*SCENARIO_VIEW_KEY).agg(F.sum("count").alias("plates"))
