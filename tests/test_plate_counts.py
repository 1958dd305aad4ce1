"""Test distinct plate counts from stored bitmaps against Python sets."""

import random
from itertools import combinations_with_replacement

from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from haulshare.cli import main
from haulshare.jobs.asset_month_table import build_asset_months
from haulshare.jobs.plate_counts import PlateCounts
from haulshare.operators import plate_bitmaps
from haulshare.session import stage
from haulshare.sources.tables import Table
from tests.support import assert_same_rows, run_reference_sql


def count_months_and_plates(months):
    return len(months), len({month["license_plate"] for month in months})


def test_filtered_counts_are_exact_using_only_stored_bitmaps(spark, odd_dir, tmp_path):
    build_asset_months(spark, odd_dir, f"{tmp_path}/kept")
    assert (
        main(
            [
                "index-plates",
                "--input",
                f"{tmp_path}/kept",
                "--output",
                f"{tmp_path}/index",
                "--by-model",
            ]
        )
        == 0
    )
    (tmp_path / "kept").rename(tmp_path / "gone")
    months = run_reference_sql(odd_dir, "reported_months").to_pylist()
    rng = random.Random(1)
    options = [
        [*dict.fromkeys(month[name] for month in months), "nowhere"]
        for name in plate_bitmaps.DIMENSIONS
    ]

    for fraction in (0, 0.3, 0.5, 0.7, 0.9, 1):
        filters = [
            rng.sample(values, round(fraction * len(values))) for values in options
        ]
        matched = [
            m
            for m in months
            if all(
                m[n] in c
                for n, c in zip(plate_bitmaps.DIMENSIONS, filters, strict=True)
            )
        ]
        assert PlateCounts(spark, f"{tmp_path}/index").count(*filters).collect() == [
            count_months_and_plates(matched)
        ]

    by_model_args = [
        "--funds",
        "FAP",
        "--by",
        "brand_model",
        "--output",
        f"{tmp_path}/models",
    ]
    assert main(["count-plates", "--input", f"{tmp_path}/index", *by_model_args]) == 0
    fap_months = [month for month in months if month["fund"] == "FAP"]
    models = {month["brand_model"] for month in fap_months}
    expected = [
        (
            model,
            *count_months_and_plates(
                [month for month in fap_months if month["brand_model"] == model]
            ),
        )
        for model in models
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/models").read(), expected)


def test_span_counts_sum_across_bitmap_buckets_and_are_zero_for_empty_filter(spark):
    steps = {
        "Janeiro/2025": 2,
        "Fevereiro/2025": 3,
        "Março/2025": 50_000,
        "Abril/2025": 5,
    }
    plates = {month: set(range(0, 120_000, step)) for month, step in steps.items()}
    month_labels = array_compact(
        array(*(when(col("id") % step == 0, month) for month, step in steps.items()))
    )
    df = spark.range(120_000).select(
        expr("string(id) AS license_plate"), explode(month_labels).alias("month_label")
    )
    summaries = stage(plate_bitmaps.summarise(df, ["month_label"], lanes=2))
    filters = {"all": [*steps], "two": ["Janeiro/2025", "Abril/2025"], "none": []}

    conditions = {
        name: col("month_label").isin(months) for name, months in filters.items()
    }
    spans = plate_bitmaps.count_spans(summaries, {"choice": conditions})

    expected = []
    for first, last in combinations_with_replacement(range(4), 2):
        for name, months in filters.items():
            sets = [
                plates[month] for month in [*steps][first : last + 1] if month in months
            ]
            expected.append(
                (
                    [*steps][first],
                    [*steps][last],
                    name,
                    sum(map(len, sets)),
                    len(set().union(*sets)),
                )
            )
    assert_same_rows(spans, expected)
    assert summaries.select("lane", "block").distinct().count() == 4
