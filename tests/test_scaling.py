"""Test the operators that distribute work across tasks and the physical plans built from them."""

import random
import re
from decimal import Decimal
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

from haulshare.operators import quantiles
from haulshare.operators.components import connected_components
from haulshare.operators.frames import local_table
from haulshare.operators.joins import join_lookup
from haulshare.operators.ordering import with_part_number, with_running_totals
from haulshare.operators.view_index import ViewIndex
from haulshare.plans import pricing, reports, vehicles
from haulshare.schemas import SCHEMAS
from haulshare.session import get_shared_folder
from haulshare.sources.drop_folder import DecodedFiles, read_files, select_files
from haulshare.sources.fleet import Fleet
from tests.support import (
    SAMPLE_TIMESTAMP,
    assert_same_rows,
    session_settings,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("row_count", ["count", None])
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, row_count
):
    df = spark.range(8000).withColumn("key", when(col("id") >= 6000, col("id")))
    with session_settings(spark, NO_COALESCE_CONF):
        joined = join_lookup(
            df,
            df.groupBy("key").count(),
            ["key"],
            spread_by=["id"],
            row_count=row_count,
        )

        assert_same_rows(
            joined,
            [(row, None, 6000) if row < 6000 else (row, row, 1) for row in range(8000)],
        )
        assert max_partition_rows(joined) < 4000


def test_lookup_with_overestimated_size_is_measured_and_broadcast(spark, capsys):
    df = spark.range(5_000_000).withColumn("key", col("id") % 3)
    joined = join_lookup(df, df.groupBy("key").count(), ["key"], spread_by=["id"])

    plan = get_physical_plan(joined, capsys)
    assert "BroadcastHashJoin" in plan
    assert ") Exchange" not in plan


def test_running_totals_split_large_group_across_partitions(spark, as_if_large):
    rows = [
        (None if position % 10 else "small", position, position % 7)
        for position in range(4000)
    ]
    totals = {
        group: sum(weight for key, _, weight in rows if key == group)
        for group in (None, "small")
    }
    expected = []
    running_totals = dict.fromkeys(totals, 0)
    for group, position, weight in reversed(rows):
        expected.append((group, position, weight, running_totals[group], totals[group]))
        running_totals[group] += weight

    with session_settings(spark, NO_COALESCE_CONF):
        df = local_table(spark, rows, "group string, place int, weight int")
        actual = with_running_totals(
            df, ["weight"], [desc("place")], ["group"]
        ).checkpoint()

    assert_same_rows(actual, expected)
    assert max_partition_rows(actual) < 2500


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = random.Random(1)
    sizes = {None: 501, "pair": 2, "single": 1, "seven": 7}
    values = {
        group: [float(rng.randint(-40, 40)) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [(group, value) for group in values for value in [*values[group], None]]
    probabilities = {
        "lowest": Decimal(0),
        "tenth": Decimal("0.1"),
        "q3": Decimal("0.75"),
        "highest": Decimal(1),
    }

    counts = quantiles.histogram(
        local_table(spark, rows, "group string, x double"), "x", ["group"]
    )

    assert_same_rows(
        quantiles.exact_quantiles(counts, probabilities, ["group"]),
        [
            (group, sizes[group], *np.quantile(values[group], [0, 0.1, 0.75, 1]))
            for group in values
        ],
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (7, 7),
    ]

    roots = connected_components(local_table(spark, edges, "one int, other int"))

    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1300), 2000]
    ]
    assert_same_rows(roots, expected)


@pytest.mark.parametrize(
    ("query", "own_shuffles"),
    [
        (reports.detail_table, 0),
        (reports.saved_view_rows, 0),
        (pricing.reprice_all_scenarios, 0),
        (pricing.latest_value_repricing, 0),
        (vehicles.asset_profiles, 0),
        (vehicles.plate_tier_history, 0),
        (reports.headline_summary, 1),
        (reports.impact_subtotals, 1),
        (pricing.tier_migration, 1),
        (pricing.most_affected_plates, 1),
        (reports.top_models_by_slice, 2),
    ],
)
def test_reports_scan_ledger_once_and_reuse_partitioning(
    spark, sample_dir, capsys, query, own_shuffles
):
    plan = get_physical_plan(query(spark, sample_dir), capsys)

    assert plan.count("charge_ledger.parquet") == 1
    # The roll-up needs two shuffles and the registry needs one.
    assert plan.count(") Exchange") == 3 + own_shuffles
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_headline_summary_prunes_ledger_scan_to_four_columns(spark, sample_dir, capsys):
    columns = "month_label:string,license_plate:string,transaction_amount:string,equipment_value:string"
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        reports.headline_summary(spark, sample_dir), capsys
    )


def test_view_supports_thousands_of_rules(spark):
    rules = [
        (number, "many", "MONTH", "not in", [str(number)], None)
        for number in range(1500)
    ]
    rules += [(-number, "idle", "MONTH", "in", None, None) for number in range(1, 9000)]
    views = ViewIndex(local_table(spark, rules, SCHEMAS["filter_rules"]))
    months = local_table(spark, [("7",), ("1500",)], "month_label string")
    assert_same_rows(
        views.view_rows(months), [("7", "idle"), ("1500", "idle"), ("1500", "many")]
    )


def test_file_contents_are_not_shuffled_when_paths_are_unique(spark, tmp_path, capsys):
    files = [
        (f"{number}/Rateios_Consolidado.csv", SAMPLE_TIMESTAMP, b"PLACA")
        for number in range(5)
    ]
    selected = select_files(
        read_files(spark, write_tables(tmp_path, source_files=files))
    )
    assert "Exchange" not in get_physical_plan(selected, capsys)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


@pytest.mark.parametrize("source", ["tables", "files"])
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, source):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        if source == "tables":
            Fleet(spark, sample_dir).priced().explain("codegen")
        else:
            DecodedFiles(read_files(spark, sample_dir)).asset_months().explain(
                "codegen"
            )

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_subtotals_do_not_group_by_both_plate_and_grouping_set(
    spark, empty_dir, capsys
):
    groupings = re.findall(
        r"Keys \[.*",
        get_physical_plan(reports.impact_subtotals(spark, empty_dir), capsys),
    )
    assert any("total_mask" in keys for keys in groupings)
    assert not any(
        "total_mask" in keys and "license_plate" in keys for keys in groupings
    )


@pytest.mark.parametrize("part_rows", [1, 70, 5_000])
def test_part_numbers_follow_key_order_with_sparse_keys(spark, as_if_large, part_rows):
    keys = [*random.Random(0).sample(range(-30_000, 30_000), 400), 2**62, -(2**62)]
    parts = with_part_number(
        local_table(spark, list(zip(keys)), "key bigint"), "part", "key", part_rows
    )
    assert sorted(parts.collect()) == [
        (key, position // part_rows) for position, key in enumerate(sorted(keys))
    ]
