"""Mine the highest-scoring collocations per language with best-first branch and bound.

Phrases form a prefix tree in which each child extends its parent by one word. A phrase occurs no more often than any of
its suffixes, so a split after a prefix that occurs ``l`` times scores at most ``1000 * n / l``. A node's prefix counts
therefore give an upper bound on its own score and those of its descendants, before any of them is counted.

The search runs in waves. Each wave takes a beam of the frontier nodes with the highest bounds and scans the corpus once
to count their suffixes and their one-word extensions at either end. This determines their scores, shows whether a longer
phrase subsumes them, and yields their children. Once a language's top-k ranking is full, nodes whose bound is below its
lowest score are pruned; ties are kept. The search ends when the frontier is empty. The beam width grows geometrically,
so few waves are needed.

A phrase is no more frequent than any of its subphrases, so it is skipped if an earlier wave found one to be infrequent.

A fixed-size hash filter (the sieve) tells tasks which phrases a wave needs and which may be frequent. Its only errors
are false positives, identical in every task, so all counts are complete. Counts are grouped by phrase text, so hash
collisions never affect the result.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    posexplode,
    row_number,
    size,
    split,
    struct,
    when,
)

from haulshare.llm.batches import (
    BATCH_BYTES,
    chunk_batches,
    limit_arrow_batch_size,
    sanitize_text,
)
from haulshare.llm.rows import column, settle
from haulshare.llm.words import Words, mix64, split_clauses
from haulshare.operators.joins import join_lookup
from haulshare.session import (
    default_settings,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

NO_LANGUAGE = "und"
SCORE_SCALE = 1000

_COUNTS_SCHEMA = "lang string, phrase string, count bigint"
_PHRASE_KEYS = ["lang", "phrase"]
_BEAM_GROWTH_FACTOR = 16
# Frontier nodes are bucketed by the logarithm of their first word's count, with this many buckets per doubling.
_STEPS_PER_DOUBLING = 64
# Sieve flags that request counts: for the phrase itself, or for its one-word extensions.
_ITSELF, _EXTENSIONS = 1, 2
# Sieve flags for node state: its frequent children are nodes too, or its descendants are unknown.
_EXPLORED, _UNEXPLORED = 4, 8
_MAY_BE_FREQUENT = _EXPLORED | _UNEXPLORED
_SLOT_BITS = 4
_SLOTS_PER_CELL = 64 // _SLOT_BITS


def mine_collocations(
    docs: DataFrame,
    top_k: int = 2000,
    *,
    min_count: int = 100,
    max_words: int = 5,
    replace_percent: int = 100,
    sieve_bytes: int = 8 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each language's ``top_k`` phrases of 2 to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased, and no phrase spans a line break or any of ``.,;:!?``. In a language with ``n`` words,
    splitting a phrase that occurs ``a`` times into parts that occur ``l`` and ``r`` times scores
    ``1000 * a * n / (l * r)``, rounded down. The lowest-scoring split is used, with ties going to the first. Returns
    ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``, ranked by descending score, then descending
    ``a``, then the phrase's bytes.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted, and other columns are
    ignored. Languages with no qualifying phrase produce no rows, nor does empty input. ``docs`` is read once per wave.

    Args:
        replace_percent: exclude a phrase if a longer phrase containing it has at least this percentage of its count.
        sieve_bytes: the size of the only broadcast. It does not affect the result, but a search with more than about
            one node per two bytes shuffles unnecessary counts.
    """
    if min(top_k, min_count, max_words - 1, sieve_bytes // 8) < 1:
        raise ValueError(
            "top and min_count must be at least 1, max_words at least 2, and sieve_bytes at least 8."
        )
    limit_arrow_batch_size(docs.sparkSession)
    lang = make_valid_utf8(coalesce(column(lang_col).cast("string"), lit(NO_LANGUAGE)))
    texts = docs.select(lang.alias("lang"), sanitize_text(text_col).alias("text"))

    word_counts = _frequent(texts.mapInArrow(_count_words, _COUNTS_SCHEMA), min_count)
    totals = word_counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    word_counts = word_counts.filter("phrase != ''")
    roots = join_lookup(word_counts, totals, ["lang"], spread_by=["phrase"])
    frontier = settle(
        roots.select(*_PHRASE_KEYS, "n", array("count").alias("prefix_counts"))
    )
    ranking = _score_unsubsumed_phrases(
        frontier.limit(0), word_counts.limit(0), replace_percent
    )
    beam_width = _BEAM_GROWTH_FACTOR * top_k
    closed_nodes = _marked(frontier.limit(0), _EXPLORED)

    while (beam_filter := _next_beam_filter(frontier, beam_width)) is not None:
        wave = frontier.filter(beam_filter)
        pending_nodes = frontier.filter(~beam_filter)
        other_nodes = closed_nodes.union(_marked(pending_nodes, _UNEXPLORED))
        counts = _count_wave(
            texts, wave, other_nodes, max_words, min_count, sieve_bytes // 8
        )
        ranking = _top_k_per_language(
            ranking.union(
                _score_unsubsumed_phrases(
                    wave, counts.union(word_counts), replace_percent
                )
            ),
            top_k,
        )
        frontier, pruned_nodes = _prune_frontier(
            pending_nodes.union(_expand_nodes(wave, counts)), ranking, top_k
        )
        closed_nodes = closed_nodes.union(_marked(wave, _EXPLORED)).union(
            _marked(pruned_nodes, _UNEXPLORED)
        )
        beam_width *= _BEAM_GROWTH_FACTOR
    return ranking.select(
        "lang",
        _rank_within_language().cast("bigint").alias("rank"),
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    )


def score(a: Column, n: Column, left_count: Column, right_count: Column) -> Column:
    """Compute ``1000 * a * n / (left_count * right_count)``, rounded down. The products are exact to 38 digits."""
    decimal_type = "decimal(38, 0)"
    return call_function(
        "div",
        a.cast(decimal_type) * n * SCORE_SCALE,
        left_count.cast(decimal_type) * right_count,
    )


def _next_beam_filter(frontier: DataFrame, beam_width: int) -> Column | None:
    """Return a filter for at least ``beam_width`` nodes with their language's highest bounds, or None if none remain."""
    bucket = floor(log2(array_max("prefix_counts")) * _STEPS_PER_DOUBLING)
    last_bucket = None
    for last_bucket, node_count in sorted(frontier.groupBy(bucket).count().collect()):
        if (beam_width := beam_width - node_count) <= 0:
            break
    return None if last_bucket is None else bucket <= last_bucket


def _prune_frontier(
    frontier: DataFrame, ranking: DataFrame, top_k: int
) -> tuple[DataFrame, DataFrame]:
    """Return (retained, pruned) nodes, pruning those whose bound is below all scores in their language's full ranking."""
    cutoff_scores = ranking.groupBy("lang").agg(
        when(count("*") == top_k, F.min("score")).alias("last_score")
    )
    upper_bound = score(lit(1), col("n"), array_max("prefix_counts"), lit(1))
    joined_df = join_lookup(
        frontier, cutoff_scores, ["lang"], "left", spread_by=["phrase"]
    )
    flagged_df = settle(
        joined_df.select(
            *frontier.columns,
            (upper_bound >= coalesce("last_score", lit(0))).alias("stays"),
        )
    )
    return flagged_df.filter("stays").drop("stays"), flagged_df.filter(
        "NOT stays"
    ).drop("stays")


def _expand_nodes(wave: DataFrame, counts: DataFrame) -> DataFrame:
    extensions = counts.withColumn("parent", _slice_phrase(_phrase_length() - 1))
    children = extensions.join(
        wave.withColumnRenamed("phrase", "parent"), ["lang", "parent"]
    )
    return children.select(
        *_PHRASE_KEYS,
        "n",
        array_append("prefix_counts", col("count")).alias("prefix_counts"),
    )


def _enumerate_splits(wave: DataFrame) -> DataFrame:
    """Return one row per split of each node, with the prefix count in ``l`` and the suffix in ``rest``."""
    prefixes = posexplode(F.slice("prefix_counts", 1, _phrase_length() - 1)).alias(
        "cut", "l"
    )
    splits = wave.select(
        *_PHRASE_KEYS, "n", element_at("prefix_counts", -1).alias("a"), prefixes
    )
    return splits.withColumn("rest", _slice_phrase(col("cut") + 1 - _phrase_length()))


def _score_unsubsumed_phrases(
    wave: DataFrame, counts: DataFrame, replace_percent: int
) -> DataFrame:
    """Return the wave's phrases that no longer phrase subsumes, each with its lowest-scoring split.

    Checking one-word extensions is sufficient: if a longer phrase is frequent enough, so is the extension it contains.
    """
    splits = _enumerate_splits(wave).join(
        counts.toDF("lang", "rest", "r"), ["lang", "rest"]
    )
    split_stats = struct(score(*map(col, "anlr")).alias("score"), "cut", *"alrn")
    subphrases = explode(
        array(_slice_phrase(_phrase_length() - 1), _slice_phrase(1 - _phrase_length()))
    )
    extension_counts = counts.filter(_phrase_length() > 2).select(
        "lang", subphrases.alias("phrase"), col("count").alias("longer")
    )
    return (
        splits.select(*_PHRASE_KEYS, split_stats.alias("figures"))
        .unionByName(extension_counts, allowMissingColumns=True)
        .groupBy(*_PHRASE_KEYS)
        .agg(
            F.min("figures").alias("figures"),
            coalesce(F.max("longer"), lit(0)).alias("longer"),
        )
        .filter(col("longer") * 100 < col("figures.a") * replace_percent)
        .select(*_PHRASE_KEYS, "figures.*")
    )


def _top_k_per_language(candidates: DataFrame, top_k: int) -> DataFrame:
    """Keep the ``top_k`` rows per language. The window group limit lets each task apply the limit before the shuffle."""
    with default_settings(
        candidates.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": str(top_k)},
    ):
        return settle(
            candidates.withColumn("rank", _rank_within_language())
            .filter(col("rank") <= top_k)
            .drop("rank")
        )


def _rank_within_language() -> Column:
    return row_number().over(
        Window.partitionBy("lang").orderBy(desc("score"), desc("a"), "phrase")
    )


def _phrase_length() -> Column:
    return size(split("phrase", " "))


def _slice_phrase(word_count: Column) -> Column:
    """Return the first ``word_count`` words of the phrase. A negative count takes words from the end."""
    return call_function("substring_index", col("phrase"), lit(" "), word_count)


def _frequent(partial_counts: DataFrame, min_count: int) -> DataFrame:
    totals = partial_counts.groupBy(*_PHRASE_KEYS).agg(F.sum("count").alias("count"))
    return settle(totals.filter(col("count") >= min_count))


def _marked(phrases: DataFrame, flags: int, name: str = "phrase") -> DataFrame:
    return phrases.select("lang", col(name).alias("text"), lit(flags).alias("marks"))


def _count_wave(
    texts: DataFrame,
    wave: DataFrame,
    other_nodes: DataFrame,
    max_words: int,
    min_count: int,
    cells: int,
) -> DataFrame:
    """Count the frequent extensions and suffixes of the wave's nodes. The result may include other phrases."""
    requests = _marked(wave, _EXTENSIONS | _UNEXPLORED).union(
        _marked(_enumerate_splits(wave), _ITSELF, "rest")
    )
    entries = requests.union(other_nodes).coalesce(
        get_shuffle_partitions(texts.sparkSession)
    )
    slots = entries.mapInArrow(
        partial(_compute_sieve_bits, cells), "cell int, bits bigint"
    )
    cell_bits = slots.groupBy("cell").agg(bit_or("bits").alias("bits")).toArrow()
    sieve = np.zeros(cells, np.int64)
    sieve[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()

    sieve_broadcast = texts.sparkSession.sparkContext.broadcast(sieve.view(np.uint64))
    counts = _frequent(
        texts.mapInArrow(
            partial(_count_phrases, sieve_broadcast, max_words), _COUNTS_SCHEMA
        ),
        min_count,
    )
    sieve_broadcast.destroy()
    return counts


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in chunk_batches(batches, BATCH_BYTES):
        for lang in pc.unique(batch["lang"]):
            yield lang.as_py(), batch.filter(pc.equal(batch["lang"], lang))


def _hash_words(words: Words, lang: str) -> np.ndarray:
    return words.hashes(seed=zlib.crc32(lang.encode()) >> 1)


def _extend_hashes(phrase_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(phrase_hashes) + word_hashes


def _locate_sieve_slots(
    hashes: np.ndarray, cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sieve cell index and the bit offset within that cell for each hash."""
    return ((hashes >> 32) * cells >> 32).view(np.int64), (
        hashes & (_SLOTS_PER_CELL - 1)
    ) * _SLOT_BITS


def _compute_sieve_bits(
    cells: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sieve cell and the bits to set for each flagged phrase."""
    for lang, batch in _split_by_language(batches):
        words, _ = split_clauses(batch["text"])
        word_hashes = _hash_words(words, lang)
        starts = words.first[:-1]
        lengths = words.counts()
        hashes = word_hashes[starts]
        for offset in range(1, lengths.max()):
            has_next_word = lengths > offset
            hashes[has_next_word] = _extend_hashes(
                hashes[has_next_word], word_hashes[starts[has_next_word] + offset]
            )
        cell, shift = _locate_sieve_slots(hashes, cells)
        bits = batch["marks"].to_numpy().astype(np.uint64) << shift
        yield pa.record_batch(
            {"cell": cell.astype(np.int32), "bits": bits.view(np.int64)}
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch, plus the batch's total word count keyed by the empty phrase."""
    for lang, batch in _split_by_language(batches):
        tokens = split_clauses(batch["text"])[0].strings()
        yield _build_count_batch(lang, tokens)
        yield pa.record_batch({"lang": [lang], "phrase": [""], "count": [len(tokens)]})


def _count_phrases(
    sieve: Broadcast, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-batch counts of the phrases requested in the sieve whose subphrases may all be frequent."""

    def lookup_flags(hashes: np.ndarray) -> np.ndarray:
        cell, shift = _locate_sieve_slots(hashes, len(sieve.value))
        return (sieve.value.take(cell) >> shift).astype(np.uint8)

    for lang, batch in _split_by_language(batches):
        words, is_clause_start = split_clauses(batch["text"])
        tokens, word_hashes, continues_clause = (
            words.strings(),
            _hash_words(words, lang),
            np.append(~is_clause_start, False),
        )
        # Flags of the n-gram starting at each word, for the most recently processed length.
        flags = np.append(lookup_flags(word_hashes), np.uint8(0))
        starts = np.flatnonzero(flags & _MAY_BE_FREQUENT > 0)
        hashes = word_hashes[starts]
        for offset in range(1, max_words):
            extendable = np.flatnonzero(
                continues_clause[starts + offset]
                & (flags[starts + 1] & _MAY_BE_FREQUENT > 0)
            )
            starts = starts[extendable]
            hashes = _extend_hashes(hashes[extendable], word_hashes[starts + offset])
            phrase_flags = lookup_flags(hashes) | flags[starts] & _UNEXPLORED
            candidates = np.flatnonzero(phrase_flags & _MAY_BE_FREQUENT > 0)
            starts, hashes, phrase_flags = (
                starts[candidates],
                hashes[candidates],
                phrase_flags[candidates],
            )
            # Single words are not collocation candidates, so their left extensions are not needed.
            subphrase_flags = (
                flags[starts] | flags[starts + 1] if offset > 1 else flags[starts]
            )
            requested_starts = starts[
                (phrase_flags & _ITSELF > 0) | (subphrase_flags & _EXTENSIONS > 0)
            ]
            yield _build_count_batch(
                lang,
                pc.binary_join_element_wise(
                    *(tokens.take(requested_starts + n) for n in range(offset + 1)), " "
                ),
            )
            flags = np.zeros_like(flags)
            flags[starts] = phrase_flags


def _build_count_batch(lang: str, phrases: pa.Array) -> pa.RecordBatch:
    distinct, counts = pc.value_counts(phrases).flatten()
    return pa.record_batch(
        {"lang": pa.repeat(lang, len(distinct)), "phrase": distinct, "count": counts}
    )
