"""Compare each document with its revision and with the next document, using only fingerprints.

The next document is usually unrelated, so it gives a baseline for chance similarity. Only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lead,
    least,
    length,
    lit,
    sequence,
    sha2,
    split,
    transform,
    try_element_at,
    when,
)

from haulshare.llm.rows import KeyedRows, column, in_sample, text_or_empty
from haulshare.llm.syncmers import (
    ANY_SCRIPT,
    KMER_TOKENS,
    fingerprint,
    likeness,
    format_fingerprint,
    shared_passages,
)
from haulshare.session import get_shuffle_partitions

_SLICES_PER_TASK = 16


def with_next_document(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``anchors``, plus ``next_text`` and ``next_anchors`` from the next lower id.

    The lowest id wraps around to the highest, so a single row is paired with itself. Null text is treated as empty,
    rows with duplicate or null ids are ordered deterministically, and other columns are dropped.

    Ids are range-partitioned into slices at sampled boundaries, a few per task. Each slice's boundary document is
    replicated to the slice above (``guest = 1``), so texts are shuffled once and no window spans more than one slice.
    """
    docs = KeyedRows(docs, id_col, text_col).select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    key = col("key")
    row_count, max_key = docs.agg(count("*"), F.max("key")).first()
    sampled_rows = (
        docs.filter(in_sample(key, _SLICES_PER_TASK * n_partitions, row_count))
        .select("key")
        .collect()
    )
    boundary_keys = sorted({max_key or 0, *(row.key for row in sampled_rows)})
    upper_bounds = split(lit(",".join(map(str, boundary_keys))), ",").cast(
        "array<bigint>"
    )

    def binary_search_step(low: Column, step: Column) -> Column:
        return when(get(upper_bounds, low + step - 1) < key, low + step).otherwise(low)

    steps = [1 << power for power in reversed(range(len(boundary_keys).bit_length()))]
    docs = docs.withColumn("home", aggregate(lit(steps), lit(0), binary_search_step))
    docs = docs.withColumn(
        "guest",
        explode(sequence(lit(0), (upper_bounds[col("home")] == key).cast("int"))),
    )
    docs = docs.withColumn("slice", (col("home") + col("guest")) % len(boundary_keys))

    # Compute anchors after sorting to keep them out of the shuffle and the sort.
    sort_cols = ["guest", key.desc()]
    sorted_df = docs.repartition(n_partitions, "slice").sortWithinPartitions(
        "slice", *sort_cols
    )
    window = Window.partitionBy("slice").orderBy(*sort_cols)
    lead_cols = {
        "next_text": lead("text").over(window),
        "next_anchors": lead("anchors").over(window),
    }
    paired_df = sorted_df.withColumn(
        "anchors", _compute_anchors(col("text"))
    ).withColumns(lead_cols)
    return paired_df.filter("guest = 0").select("doc_id", "text", "anchors", *lead_cols)


def compare_with_edit(paired_df: DataFrame) -> DataFrame:
    """Return fingerprints and similarity scores for ``with_next_document`` rows that have an ``edited`` column.

    ``near_edited`` and ``near_next`` are Jaccard similarities of the listed anchors, regardless of text length or
    script. ``longest_shared_tokens`` is the length of the longest passage whose anchors match in the text and its edit.
    """
    anchors = col("anchors")
    edited_anchors = col("edited_anchors")
    margin = KMER_TOKENS - 1

    def get_unpadded_length(passage: Column) -> Column:
        end = least(
            passage["start"] + passage["length"],
            try_element_at(anchors["positions"], lit(-1)) + 1,
        )
        return end - greatest(passage["start"], lit(margin))

    max_shared_length = array_max(
        transform(shared_passages(anchors, edited_anchors), get_unpadded_length)
    )
    return paired_df.withColumn(
        "edited_anchors", _compute_anchors(col("edited"))
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_chars"),
        sha2(text_or_empty("edited"), 256).alias("edited_sha256"),
        format_fingerprint(anchors).alias("fingerprint"),
        format_fingerprint(edited_anchors).alias("edited_fingerprint"),
        likeness(anchors, edited_anchors).alias("near_edited"),
        likeness(anchors, col("next_anchors")).alias("near_next"),
        coalesce(max_shared_length, lit(0)).alias("longest_shared_tokens"),
    )


def _compute_anchors(text: Column) -> Column:
    return fingerprint(text, token=ANY_SCRIPT, margins=True)
