"""Language identification using kernel ridge regression with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct character n-grams, up to a maximum length,
that two texts share, normalised to 1 for identical texts. The Nyström approximation compares each text with only a
small set of landmark texts, and a one-vs-rest ridge regression is fitted for each language.

Long texts are split into segments whose outputs are averaged, weighted by length. This uses the whole text, avoids
saturating the n-gram hash space, and keeps the influence of a foreign-language quotation proportional to its length.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    regexp_instr,
    row_number,
    substring,
    xxhash64,
)

from haulshare.llm.batches import (
    expand_group_indices,
    chunk_batches,
    apply_text_udf,
    sum_batches,
    sanitize_text,
)
from haulshare.llm.rows import column, in_sample, settle, with_struct_fields
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
SEGMENT_CHARS = 4096

_NGRAM_HASH_BITS = 15
_SEGMENT_BATCH_SIZE = 64
_EXAMPLES_PER_TASK = 1000
_MIN_PER_LANGUAGE = 2
# Landmarks and extra examples are excerpts of 2**n characters, with n in these ranges, so training covers short texts.
_LANDMARK_LENGTH_EXPONENTS = (5, 12)
_EXCERPT_LENGTH_EXPONENTS = (3, 6)
# Weights quantised to this step sum exactly in float32, so a text's score is independent of the rest of its batch.
_WEIGHT_STEP = 2.0**-13
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})


class LanguageModel(NamedTuple):
    """A fitted language classifier with one column of ``weights`` per language.

    ``weights`` is the landmark n-gram matrix times the coefficients, so scoring takes one matrix product, not two.
    """

    languages: list[str]
    longest_gram: int
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    *,
    max_examples: int = 8000,
    landmarks: int = 256,
    longest_gram: int = 4,
    ridge: float = 0.1,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a classifier on labelled rows whose text contains a letter. Duplicate rows count once.

    The model has no languages if no row qualifies. The result is independent of row order and partitioning.

    Args:
        max_examples: the maximum number of training texts, sampled by hash and split evenly across languages.
        landmarks: the number of landmarks, also split evenly. Both limits are raised as needed to allow at least two
            per language, so any number of languages is supported.
    """
    labelled = docs.select(
        sanitize_text(text_col).alias("text"),
        column(lang_col).cast("string").alias("lang"),
    ).dropna()
    labelled = labelled.filter(col("text").rlike(r"\p{L}"))
    counts = dict(labelled.groupBy("lang").agg(approx_count_distinct("text")).collect())
    example_quota, landmark_quota = (
        max(n // max(len(counts), 1), _MIN_PER_LANGUAGE)
        for n in (max_examples, landmarks)
    )
    examples = settle(_sample_per_language(labelled, counts, example_quota))
    landmark_examples = examples.filter(col("number") <= landmark_quota)
    landmark_rows = sorted(
        _extract_excerpts(landmark_examples, _LANDMARK_LENGTH_EXPONENTS).collect()
    )
    languages = sorted({row.lang for row in landmark_rows})
    if not languages:
        return LanguageModel(
            [], longest_gram, np.zeros((1 << _NGRAM_HASH_BITS, 0), np.float32)
        )

    landmark_texts = pa.array([row.text for row in landmark_rows])
    grams = np.vstack(
        [
            presence > 0
            for _, _, presence in _featurize_segments(landmark_texts, longest_gram)
        ]
    )
    training = examples.select("text", "lang").union(
        _extract_excerpts(examples, _EXCERPT_LENGTH_EXPONENTS)
    )
    products = sum_batches(
        training.repartition(
            min(sum(counts.values()), max_examples) // _EXAMPLES_PER_TASK + 1
        ),
        partial(_add_kernel_products, grams, languages, longest_gram),
        (len(grams), len(grams) + len(languages)),
    )
    lhs = products[:, : len(grams)] + ridge * _cosine_kernel(
        grams.astype(np.float32), grams.astype(np.float32)
    )
    coefficients = np.linalg.lstsq(lhs, products[:, len(grams) :], rcond=1e-7)[0]
    coefficients /= np.sqrt(grams.sum(axis=1, keepdims=True))
    weights = np.vstack(
        [gram_block @ coefficients for gram_block in np.array_split(grams.T, 16)]
    )
    return LanguageModel(
        languages,
        longest_gram,
        (np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP).astype(np.float32),
    )


def with_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the predicted language, and ``lang_score``, its regression output clipped to [0, 1].

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties are
    broken alphabetically. Each text is scored independently and in full, without a shuffle.
    """
    return with_struct_fields(
        docs, apply_text_udf(partial(_predict, model), _PREDICTION_TYPE, text_col)
    )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample and number up to ``quota`` distinct texts per language. Only about twice that many are shuffled."""
    sizes = map_from_arrays(
        lit([*counts]).cast("array<string>"),
        lit([*counts.values()]).cast("array<bigint>"),
    )
    sampled = labelled.filter(in_sample(col("text"), 2 * quota, sizes[col("lang")]))
    window = Window.partitionBy("lang").orderBy(xxhash64("text"))
    return (
        sampled.distinct()
        .withColumn("number", row_number().over(window))
        .filter(col("number") <= quota)
    )


def _extract_excerpts(
    examples: DataFrame, exponent_range: tuple[int, int]
) -> DataFrame:
    """Excerpt each example from its first letter, cycling through power-of-two lengths in descending order."""
    min_exp, max_exp = exponent_range
    length = F.pow(2, max_exp - (col("number") - 1) % (max_exp - min_exp + 1)).cast(
        "int"
    )
    return examples.select(
        substring("text", regexp_instr("text", lit(r"\p{L}")), length).alias("text"),
        "lang",
    )


def _add_kernel_products(
    grams: np.ndarray,
    languages: list[str],
    longest_gram: int,
    total: np.ndarray,
    examples: pa.RecordBatch,
) -> None:
    """Add K'K and K'Y to ``total``, where K is the segment-landmark kernel matrix and Y holds one-hot labels."""
    landmarks = grams.astype(np.float32)
    for chunk in chunk_batches([examples]):
        targets = np.eye(len(languages))[
            [languages.index(language) for language in chunk["lang"].to_pylist()]
        ]
        for rows, _, presence in _featurize_segments(chunk["text"], longest_gram):
            kernel = _cosine_kernel(presence, landmarks)
            total += kernel.T @ np.hstack([kernel, targets[rows]])


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    outputs = np.zeros((len(texts), len(model.languages)))
    char_counts = np.zeros(len(texts))
    augmented_weights = np.column_stack(
        [model.weights, np.ones(len(model.weights), np.float32)]
    )
    for rows, lengths, presence in _featurize_segments(texts, model.longest_gram):
        sums = presence @ augmented_weights
        np.add.at(
            outputs, rows, sums[:, :-1] * (lengths / np.sqrt(sums[:, -1]))[:, None]
        )
        np.add.at(char_counts, rows, lengths)

    # Append an "undetermined" column, which argmax selects only when no language can be predicted.
    outputs = np.column_stack(
        [
            outputs / np.maximum(char_counts, 1)[:, None],
            np.where(char_counts > 0, -np.inf, np.inf),
        ]
    )
    best = outputs.argmax(axis=1)
    scores = np.where(
        best < len(model.languages), outputs.max(axis=1).clip(0, 1), 0
    ).round(4)
    labels = pa.array([*model.languages, UNDETERMINED]).take(best)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], fields=list(_PREDICTION_TYPE)
    )


def _cosine_kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity between each n-gram presence vector and each landmark."""
    return (presence @ landmarks.T) / np.sqrt(
        np.outer(presence.sum(axis=1).astype(float), landmarks.sum(axis=1))
    )


def _featurize_segments(
    texts: pa.Array, longest_gram: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the source row indices, lengths and hashed n-gram presence matrix for each batch of segments."""
    code_points, offsets = _normalize_code_points(texts, padding=longest_gram)
    hashes = np.zeros(len(code_points), np.uint32)
    grams = np.empty((longest_gram, len(code_points)), np.uint16)
    for shift in range(longest_gram):
        hashes = (hashes ^ (hashes >> 15) ^ np.roll(code_points, -shift)) * 0x9E3779B1
        grams[shift] = hashes >> (32 - _NGRAM_HASH_BITS)

    lengths = np.diff(offsets) - longest_gram
    counts = np.where(lengths > 1, -(-lengths // SEGMENT_CHARS), 0)
    rows, segment_idx = expand_group_indices(counts)
    starts, ends = (
        offsets[rows] + lengths[rows] * (segment_idx + step) // counts[rows]
        for step in (0, 1)
    )
    for batch_start in range(0, len(rows), _SEGMENT_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
        presence = np.zeros((len(rows[batch]), 1 << _NGRAM_HASH_BITS), bool)
        for presence_row, start, end in zip(
            presence, starts[batch], ends[batch], strict=True
        ):
            presence_row[grams[:, start:end].astype(np.intp).ravel()] = True
        yield rows[batch], ends[batch] - starts[batch], presence.astype(np.float32)


def _normalize_code_points(
    texts: pa.Array, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and per-text offsets, collapsing each run of non-letters to one space.

    Each text gets a leading space and ``padding`` extra trailing spaces, so that no n-gram crosses into the next text.
    """
    padded = [f" {text.lower()} {' ' * padding}" for text in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, padded)])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(
        np.arange(code_points.max() + 1, dtype=np.uint32).view("U1")
    )[code_points]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[(offsets[:-1, None] - np.arange(padding + 1)).ravel()] = True
    positions = np.flatnonzero(keep_mask)
    return np.where(is_letter, code_points, ord(" "))[positions], np.searchsorted(
        positions, offsets
    )
