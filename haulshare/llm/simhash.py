"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from haulshare.llm.batches import apply_text_udf
from haulshare.llm.rows import KeyedRows, column, settle
from haulshare.llm.vantage_tree import spanning_links
from haulshare.operators.components import connected_components
from haulshare.operators.joins import join_lookup
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1_000_000
SAMPLE_SIZE = 2_000_000
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text_col: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a bigint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Repeated shingles count once per occurrence. Text with
    fewer than ``shingle_words`` words forms a single shingle. Null text and text with no words have fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), pa.int64(), text_col
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        fingerprint_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    *,
    shard_size: int = SHARD_SIZE,
    sample_size: int = SAMPLE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return only each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The result is exact; ``shard_size``
    and ``sample_size`` only control partitioning (see ``vantage_tree.spanning_links``). Fingerprints are deduplicated
    before the search.

    Null, empty and blank texts all have fingerprint 0 and share a group. Long texts are not truncated. Rows with
    duplicate ids are separate documents. Null ids sort last, so ``component_id`` is null only if all its ids are null.
    """
    keyed = KeyedRows(docs, id_col, text_col)
    hashed_df = settle(
        keyed.select(
            column(id_col).alias("id"),
            simhash(text_col, shingle_words).alias("fingerprint"),
        )
    )
    grouped_df = _with_component_key(hashed_df, max_distance, shard_size, sample_size)
    if keyed.keys_are_ids:
        grouped_df = grouped_df.withColumn(
            "component_id", col("first_key").cast(hashed_df.schema["id"].dataType)
        )
    else:
        id_lookup_df = hashed_df.select(
            col("key").alias("first_key"), col("id").alias("component_id")
        )
        grouped_df = join_lookup(
            settle(grouped_df), id_lookup_df, ["first_key"], spread_by=["key"]
        )
    return grouped_df.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    *,
    shard_size: int = SHARD_SIZE,
    sample_size: int = SAMPLE_SIZE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to one row with the minimum id, even if that id repeats."""
    keyed = KeyedRows(docs, id_col, text_col)
    hashed_df = settle(
        keyed.select(simhash(text_col, shingle_words).alias("fingerprint"))
    )
    grouped_df = _with_component_key(hashed_df, max_distance, shard_size, sample_size)
    return keyed.without(settle(grouped_df.filter("key != first_key").select("key")))


def _with_component_key(
    hashed_df: DataFrame, max_distance: int, shard_size: int, sample_size: int
) -> DataFrame:
    """Add ``first_key``, the minimum key in the connected component, to rows with ``key`` and ``fingerprint``."""
    nodes_df = settle(
        hashed_df.groupBy("fingerprint").agg(
            F.min("key").alias("node"), count("*").alias("copies")
        )
    )
    components_df = connected_components(
        spanning_links(nodes_df, max_distance, shard_size, sample_size)
    )
    duplicates_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    lookup_df = settle(
        duplicates_df.select(
            "fingerprint", "copies", coalesce("root", "node").alias("first_key")
        )
    )
    grouped_df = join_lookup(
        hashed_df,
        lookup_df,
        ["fingerprint"],
        "left",
        spread_by=["key"],
        row_count="copies",
    )
    return grouped_df.withColumn("first_key", coalesce("first_key", "key")).drop(
        "copies"
    )
