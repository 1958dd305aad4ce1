"""Normalise spelling variants of brand and model names.

Case, accents, spacing and punctuation are ignored. Names are then matched word by word, with model words compared only
within their brand: a rare word is replaced by a much more frequent one if it is an abbreviation or a one-edit typo of
it. Words with digits are never changed, since "VQ 365" and "VQ 379" are different trucks. A suffix such as "(vistoria)"
is dropped as a note if the name is more common without it, unless it starts with a number, as in "FH - 540". A missing
brand is inferred from the model if that model occurs under exactly one brand.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    left,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    overlay,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from haulshare.functions.cells import trimmed
from haulshare.functions.vehicles import UNKNOWN_LABEL, brand_model
from haulshare.operators.joins import join_lookup
from haulshare.operators.ledger import DEFAULT_TEXT
from haulshare.session import stage

# Minimum ratio of charge counts for the rarer word to be treated as a variant of the more frequent one.
DOMINANCE_RATIO = 5
MIN_ABBREVIATION_LENGTH = 3
MIN_MISSPELLING_LENGTH = 5

# A suffix starts at a spaced dash, an opening bracket, a semicolon or a line break.
_TRAILING_NOTE_PATTERN = r"(?sU)(?<=\S)(?:\s++[-–—]\s|\s*+[(\[;]|\h*+\v).*"
_ACCENTED = [
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
]
_WORD_KEYS = ["scope", "word"]
_UNKNOWN_KEYS = ("", UNKNOWN_LABEL.lower(), DEFAULT_TEXT.lower())


def match_names(ledger: DataFrame) -> DataFrame:
    """Return one row per brand and model spelling in the ledger, with its charge count and canonical name.

    The canonical name is the matching spelling with the most charges.
    """
    charge_counts = ledger.groupBy("equipment_brand", "equipment_model").agg(
        count("*").alias("charges")
    )
    spellings = stage(
        charge_counts.withColumn("spelling_id", monotonically_increasing_id())
    )
    brands = _with_match_key(
        spellings.withColumn("scope", lit("")), "brand", as_one_word=True
    )
    keyed = _with_match_key(brands.withColumn("scope", col("brand_key")), "model")

    matched = stage(_fill_missing_brands(keyed))
    models = _most_frequent_spelling(matched, "model", ["brand_key", "model_key"])
    matched = join_lookup(
        matched,
        _most_frequent_spelling(keyed, "brand", ["brand_key"]),
        ["brand_key"],
        spread_by=["spelling_id"],
    )
    matched = join_lookup(
        matched, models, ["brand_key", "model_key"], spread_by=["spelling_id"]
    )
    return matched.select(
        "equipment_brand",
        "equipment_model",
        "charges",
        "matched_brand",
        "matched_model",
        brand_model(col("matched_brand"), col("matched_model")).alias("matched_name"),
    )


def with_matched_names(priced: DataFrame, matches: DataFrame) -> DataFrame:
    """Replace the ``brand_model`` of priced asset-months by its matched name."""
    join_keys = ["equipment_brand", "equipment_model"]
    joined = join_lookup(
        priced,
        matches,
        join_keys,
        spread_by=["license_plate", "month_label"],
        row_count="charges",
    )
    return joined.withColumn("brand_model", col("matched_name")).select(*priced.columns)


def _words(name: Column) -> Column:
    unaccented_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED
    )
    normalised = regexp_replace(
        translate(lower(name), "".join(_ACCENTED), unaccented_letters), r"\p{M}", ""
    )
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _with_match_key(
    spellings: DataFrame, field: str, as_one_word: bool = False
) -> DataFrame:
    """Add ``<field>``, the brand or model without its trailing note, and ``<field>_key``, its joined corrected words.

    Spellings are compared only within the same ``scope``.
    """
    name = trimmed(col(f"equipment_{field}"))
    head = regexp_replace(name, _TRAILING_NOTE_PATTERN, "")
    tail = _words(regexp_extract(name, _TRAILING_NOTE_PATTERN, 0))
    words = array(array_join(_words(head), "")) if as_one_word else _words(head)
    keyed = stage(
        spellings.join(
            _with_corrected_head_key(spellings, words), "spelling_id"
        ).withColumn("tail", tail)
    )

    unsuffixed_counts = (
        keyed.filter(size("tail") == 0)
        .groupBy("scope", "head_key")
        .agg(F.sum("charges").alias("alone"))
    )
    joined = join_lookup(
        keyed,
        unsuffixed_counts,
        ["scope", "head_key"],
        "left",
        spread_by=["spelling_id"],
    )
    is_note = (col("alone") > col("charges")) & ~get("tail", 0).rlike(r"\p{N}")
    tail_key = when(is_note, "").otherwise(array_join("tail", ""))
    output_cols = {
        field: when(is_note, head).otherwise(name),
        f"{field}_key": concat("head_key", tail_key),
    }
    return stage(
        joined.withColumns(output_cols).drop("scope", "head_key", "tail", "alone")
    )


def _with_corrected_head_key(spellings: DataFrame, word_array: Column) -> DataFrame:
    """Build each spelling's ``head_key`` by correcting and concatenating the words in ``word_array``."""
    words = spellings.select(
        "spelling_id",
        "scope",
        "charges",
        posexplode_outer(word_array).alias("position", "word"),
    )
    vocabulary = (
        words.filter(col("word").rlike(r"\A\p{L}+\z"))
        .groupBy(*_WORD_KEYS)
        .agg(F.sum("charges").alias("charges"))
    )
    corrected = join_lookup(
        words,
        _find_corrections(stage(vocabulary)),
        _WORD_KEYS,
        "left",
        spread_by=["spelling_id"],
    )
    ordered_words = sort_array(
        collect_list(struct("position", coalesce("correct", "word").alias("word")))
    )["word"]
    return corrected.groupBy("spelling_id").agg(
        array_join(ordered_words, "").alias("head_key")
    )


def _fill_missing_brands(keyed: DataFrame) -> DataFrame:
    """Infer a missing ``brand_key`` from the model, if that model occurs under exactly one brand."""
    brand = col("brand_key")
    is_unknown = brand.isin(*_UNKNOWN_KEYS)
    known = keyed.filter(~is_unknown & ~col("model_key").isin(*_UNKNOWN_KEYS))
    brand_by_model = known.groupBy("model_key").agg(
        when(F.min(brand) == F.max(brand), F.min(brand)).alias("owner")
    )
    joined = join_lookup(
        keyed, brand_by_model, ["model_key"], "left", spread_by=["spelling_id"]
    )
    return joined.withColumn(
        "brand_key", coalesce(when(is_unknown, col("owner")), brand)
    ).drop("owner")


def _find_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each misspelt or abbreviated word to its ``correct`` word.

    Uses symmetric delete matching: two words one edit apart become equal when at most one letter is deleted from each.
    These forms serve as join keys, each mapped to its most frequent word, which finds the best match for every word
    without pairwise comparison.
    """
    word, length = col("word"), F.length("word")
    positions = sequence(lit(1), length)
    # Hash the forms, since their total size would otherwise be quadratic in the word length.
    deletions = transform(
        positions, lambda pos: xxhash64(overlay(word, lit(""), pos, 1))
    )
    typo_hashes = array_append(
        when(length >= MIN_MISSPELLING_LENGTH, deletions).otherwise(array()),
        xxhash64(word),
    )

    def hash_prefix(prefix_length: Column) -> Column:
        return xxhash64(left(word, prefix_length), lit("."))

    def explode_forms(words: DataFrame, abbreviations: Column) -> DataFrame:
        return words.withColumn(
            "form", explode(array_union(typo_hashes, abbreviations))
        )

    prefix_hashes = transform(
        F.filter(positions, lambda pos: pos >= MIN_ABBREVIATION_LENGTH), hash_prefix
    )
    candidates = explode_forms(
        vocabulary.filter(col("charges") >= DOMINANCE_RATIO), prefix_hashes
    )
    best_candidates = candidates.groupBy("scope", "form").agg(
        F.max(struct("charges", "word")).alias("leader")
    )
    corrections = stage(
        join_lookup(
            explode_forms(vocabulary, array(hash_prefix(length))),
            best_candidates,
            ["scope", "form"],
            spread_by=["word"],
        )
        .filter(col("leader.charges") >= col("charges") * DOMINANCE_RATIO)
        .groupBy(*_WORD_KEYS)
        .agg(F.max("leader")["word"].alias("correct"))
    )
    return _resolve_correction_chains(corrections)


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each word to its final correction. Terminates because charge counts increase along every chain."""
    while True:
        next_hops = corrections.select(
            "scope", col("word").alias("correct"), col("correct").alias("further")
        )
        joined = join_lookup(
            corrections, next_hops, ["scope", "correct"], "left", spread_by=["word"]
        )
        if joined.dropna(subset="further").isEmpty():
            return corrections
        corrections = stage(
            joined.select(*_WORD_KEYS, coalesce("further", "correct").alias("correct"))
        )


def _most_frequent_spelling(
    keyed: DataFrame, field: str, keys: Sequence[str]
) -> DataFrame:
    totals = keyed.groupBy(*keys, field).agg(F.sum("charges").alias("charges"))
    return totals.groupBy(*keys).agg(
        min_by(field, struct(-col("charges"), field)).alias(f"matched_{field}")
    )
