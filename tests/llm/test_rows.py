"""Tests for surrogate keys on rows with null or duplicate ids."""

from collections import Counter

from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from haulshare.llm.mixing import MixtureLevel, sample_mixture
from haulshare.llm.rows import KeyedRows
from tests.support import collect_sorted_rows, session_settings


def force_shuffle_partitions(spark, num_partitions):
    """Set the shuffle partition count and disable AQE coalescing so small shuffles behave like large ones."""
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return session_settings(spark, settings)


def test_keys_are_ranked_by_id_and_duplicates_do_not_skew_partitions(spark):
    doc_id = when(col("id") % 10 == 0, col("id")).alias("doc_id")
    docs = spark.range(0, 4000, 1, 16).select(
        doc_id, lit("same").alias("text"), expr("map(1, 2) AS extra")
    )
    with force_shuffle_partitions(spark, 8):
        rows = (
            KeyedRows(docs, "doc_id", "text")
            .select(col("doc_id"), spark_partition_id())
            .collect()
        )
    keys, ids, partition_ids = zip(*sorted(rows))

    assert max(Counter(partition_ids).values()) < 1000
    assert keys == tuple(range(4000))
    assert ids == (*range(0, 4000, 10), *[None] * 3600)


def test_mixture_with_duplicate_string_ids_is_deterministic_across_partition_counts(
    spark,
):
    def collect_mixture(num_partitions):
        columns = (
            "concat('page ', id div 2) AS doc_id",
            "'one two' AS text",
            "'web' AS source",
            "id AS crawl",
        )
        with force_shuffle_partitions(spark, num_partitions):
            return collect_sorted_rows(
                sample_mixture(
                    spark.range(0, 200, 1, num_partitions).selectExpr(*columns),
                    [MixtureLevel("source")],
                    total_tokens=150,
                )
            )

    assert collect_mixture(2) == collect_mixture(5)
