"""Score toxicity with a positive-unlabelled (PU) classifier trained on confirmed toxic texts and unlabelled texts.

No negative examples are needed. If a fraction ``prior`` of the corpus is toxic, the loss on clean texts equals the loss
on unlabelled texts minus ``prior`` times the loss on toxic ones. Overfitting drives this estimate below zero; whenever
that happens, training takes a gradient ascent step on it. See Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (NeurIPS 2017).

The classifier is linear in the counts of selected features (``cues``): words and prefixes that are markedly more common
in toxic texts. It scores a sliding window of a fixed number of words, and a text gets its maximum window score. Benign
text therefore cannot dilute an insult, and incidental matches far apart in a long text do not accumulate. Training
alternates between finding each example's highest-scoring window and fitting the weights to those windows.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_if,
    lit,
    xxhash64,
)

from haulshare.llm.batches import (
    to_list_array,
    expand_group_indices,
    chunk_batches,
    apply_text_udf,
    sanitize_text,
)
from haulshare.llm.rows import column, in_sample, settle
from haulshare.llm.words import hash_ranges, split_terms
from haulshare.operators.joins import join_lookup
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

MAX_TOXIC = 5_000
MAX_UNLABELLED = 15_000
WINDOW_TERMS = 300

_STEM_BYTES = (4, 5, 6, 7)
_TEXTS_PER_TASK = 2000
_COUNT_CHUNK_BYTES = 2 << 20
_PREFILTER_MASK = (1 << 20) - 1
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
_TRAINING_ROUNDS = 3
# Spuriously correlated features only lose their weight late in training, after the risk has converged.
_OPTIMISER_STEPS = 1500
_LEARNING_RATE = 0.1
_SPARSITY_PENALTY = 1e-6
# Cumulative sums of multiples of this step are exact, so a text's score does not depend on the rest of its batch.
_WEIGHT_STEP = 2.0**-16


class ToxicityModel(NamedTuple):
    """Sorted feature hashes, their weights, and the bias (the log-odds of a text with no matching features)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Run ``fit_toxicity_model`` on a corpus with a labelled random sample.

    Documents labelled 1 are the toxic examples, and all of ``docs`` is the unlabelled set. Other labels are used only
    to estimate the prior. Null labels and ids are ignored; a text with several labels is toxic if any of them is 1.
    """
    texts = docs.select(
        column(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    targets = labels.select(
        column(id_col).alias("id"),
        (column(label_col).cast("int") == 1).alias("is_toxic"),
    ).dropna()
    labelled = settle(_labels_by_text(texts.drop("text"), targets))
    toxic_count, labelled_count = labelled.agg(count_if("is_toxic"), count("*")).first()

    sampled = labelled.filter(
        col("is_toxic") & in_sample(col("text_hash"), 2 * max_toxic, toxic_count)
    )
    toxic = texts.join(
        broadcast(sampled.orderBy("text_hash").limit(max_toxic)),
        "text_hash",
        "left_semi",
    )
    return fit_toxicity_model(
        settle(toxic.select("text").distinct()),
        texts,
        toxic_count / max(labelled_count, 1),
        max_toxic=max_toxic,
        max_unlabelled=max_unlabelled,
    )


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    *,
    max_toxic: int = MAX_TOXIC,
    max_unlabelled: int = MAX_UNLABELLED,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on toxic texts and an unlabelled corpus whose toxic fraction is ``prior``. Texts are deduplicated.

    If either input is empty, or the prior is 0 or 1, the model predicts the prior for every text.

    Args:
        max_toxic, max_unlabelled: maximum number of training texts from each input, sampled by hash.
            Only the feature indices of one window per text are collected to the driver, never the text itself.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    sampled = _sample_distinct_texts(toxic, max_toxic, text_col, True).union(
        _sample_distinct_texts(unlabelled, max_unlabelled, text_col, False)
    )
    examples = settle(
        sampled.repartition((max_toxic + max_unlabelled) // _TEXTS_PER_TASK + 1)
    )
    toxic_count, unlabelled_count = examples.agg(
        count_if("is_toxic"), count_if(~col("is_toxic"))
    ).first()
    if not (toxic_count and unlabelled_count and 0 < prior < 1):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), _log_odds(prior))

    features = _select_features(examples, prior, toxic_count, unlabelled_count)
    model = ToxicityModel(features, np.ones(len(features)), 0.0)
    for _ in range(_TRAINING_ROUNDS):
        window_features = apply_text_udf(
            partial(_max_score_window_features, model), pa.list_(pa.int32()), "text"
        )
        table = examples.select(
            "is_toxic", "text_hash", window_features.alias("cues")
        ).toArrow()
        table = table.sort_by([("is_toxic", "ascending"), ("text_hash", "ascending")])
        model = _refit_model(
            model, table["cues"].combine_chunks(), table["is_toxic"].to_numpy(), prior
        )
    return model


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, where 0.5 or above means the text is more likely toxic than not.

    Each text is scored in full and independently, without a shuffle. Null and empty texts get the model's lowest score.
    """
    return docs.withColumn(
        "toxicity", apply_text_udf(partial(_score_texts, model), pa.float64(), text_col)
    )


def _labels_by_text(hashes: DataFrame, labels: DataFrame) -> DataFrame:
    """Flag each ``text_hash`` that has any toxic label. Labels are aggregated by id first to avoid join fan-out."""
    any_toxic = F.max("is_toxic").alias("is_toxic")
    labels_by_id = settle(labels.groupBy("id").agg(any_toxic))
    distinct = settle(hashes.dropna().distinct())
    return (
        join_lookup(distinct, labels_by_id, ["id"], spread_by=["text_hash"])
        .groupBy("text_hash")
        .agg(any_toxic)
    )


def _sample_distinct_texts(
    docs: DataFrame, sample_size: int, text_col: str, is_toxic: bool
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts. Only their hashes go through the single-partition limit."""
    texts = docs.select(sanitize_text(text_col).alias("text"))
    distinct_count = texts.agg(approx_count_distinct("text", 0.02)).first()[0]
    sampled = texts.filter(
        in_sample(col("text"), sample_size, distinct_count)
    ).distinct()
    sampled = settle(sampled.withColumn("text_hash", xxhash64("text")))
    selected_hashes = broadcast(
        sampled.select("text_hash").orderBy("text_hash").limit(sample_size)
    )
    return sampled.join(selected_hashes, "text_hash", "left_semi").withColumn(
        "is_toxic", lit(is_toxic)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of all terms and their prefixes. A position's upper 32 bits hold the row."""
    terms = split_terms(texts)
    (rows, term_indices), lengths = (
        expand_group_indices(terms.counts()),
        terms.ends - terms.starts,
    )
    positions = rows << 32 | term_indices
    features = [(positions, terms.hashes())]
    for size in _STEM_BYTES:
        idx = np.flatnonzero(lengths >= size)
        features.append(
            (
                positions[idx],
                hash_ranges(
                    terms.data, terms.starts[idx], np.full(len(idx), size), seed=1
                ),
            )
        )
    return tuple(map(np.concatenate, zip(*features, strict=True)))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in toxic and unlabelled texts, per chunk."""
    for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
        positions, hashes = _extract_features(chunk["text"])
        features, feature_ids = np.unique(hashes, return_inverse=True)
        pairs = np.sort(positions >> 32 << 32 | feature_ids)
        rows, feature_ids = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)
        is_toxic = chunk["is_toxic"].to_numpy(zero_copy_only=False)[rows]
        toxic, unlabelled = (
            np.bincount(feature_ids[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {
                "feature": features.view(np.int64),
                "toxic": toxic,
                "unlabelled": unlabelled,
            }
        )


def _select_features(
    examples: DataFrame, prior: float, toxic_count: int, unlabelled_count: int
) -> np.ndarray:
    """Return the sorted hashes of the features whose log-likelihood ratio meets the threshold.

    The ratio compares two hypotheses for a feature's split between the two samples: that it occurs only in toxic
    texts, and that it is independent of toxicity.
    """
    counts = examples.mapInArrow(
        _count_features, "feature bigint, toxic bigint, unlabelled bigint"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")
    )
    llr_per_toxic = math.log(
        (toxic_count + unlabelled_count) / (toxic_count + prior * unlabelled_count)
    )
    llr = llr_per_toxic * col("toxic") + (llr_per_toxic + math.log(prior)) * col(
        "unlabelled"
    )
    selected = (
        counts.filter(llr >= _MIN_LOG_LIKELIHOOD_RATIO).select("feature").toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _max_score_windows(
    model: ToxicityModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and feature indices for each text's highest-scoring window (the first on ties), ordered by row."""
    positions, hashes = _extract_features(texts)
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[model.cues & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & _PREFILTER_MASK])
    matches = candidates[np.isin(hashes[candidates], model.cues)]
    matches = matches[np.argsort(positions[matches], kind="stable")]
    positions = positions[matches]
    ids = np.searchsorted(model.cues, hashes[matches]).astype(np.int32)

    # Weights are non-negative, so only windows that start at a matched feature need to be scored.
    ends = np.searchsorted(positions, positions + WINDOW_TERMS)
    cumsum = np.cumsum(np.append(0, model.weights[ids]))
    score_order = np.lexsort([cumsum[:-1] - cumsum[ends], positions >> 32])
    starts = score_order[np.diff(positions >> 32, prepend=-1) > 0]
    windows, offsets = expand_group_indices(ends[starts] - starts)
    return positions[starts[windows]] >> 32, ids[starts[windows] + offsets]


def _max_score_window_features(model: ToxicityModel, texts: pa.Array) -> pa.ListArray:
    return to_list_array(*_max_score_windows(model, texts), len(texts))


def _refit_model(
    model: ToxicityModel, windows: pa.ListArray, is_toxic: np.ndarray, prior: float
) -> ToxicityModel:
    """Refit the model on the features in ``windows`` and prune features with zero weight."""
    rows, _ = expand_group_indices(pc.list_value_length(windows).to_numpy())
    weights, bias = _minimise_risk(
        rows,
        windows.flatten().to_numpy().astype(np.intp),
        len(model.cues),
        is_toxic,
        prior,
    )
    weights = np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
    return ToxicityModel(model.cues[weights > 0], weights[weights > 0], bias)


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    rows, feature_ids = _max_score_windows(model, texts)
    return pa.array(
        _sigmoid(np.bincount(rows, model.weights[feature_ids], len(texts)) + model.bias)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: float) -> float:
    with np.errstate(divide="ignore"):
        return float(np.log(probability) - np.log1p(-probability))


def _minimise_risk(
    rows: np.ndarray,
    feature_ids: np.ndarray,
    num_features: int,
    is_toxic: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with Adam on the non-negative sigmoid-loss risk. Text ``rows[i]`` has ``feature_ids[i]``."""
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    params = np.append(np.zeros(num_features), _log_odds(prior))
    momentum = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, _OPTIMISER_STEPS + 1):
        scores = _sigmoid(
            np.bincount(rows, params[feature_ids], len(is_toxic)) + params[-1]
        )
        clean_risk = clean_weights @ scores
        logit_grad = (
            (clean_weights - toxic_weights if clean_risk >= 0 else -clean_weights)
            * scores
            * (1 - scores)
        )
        grad = np.append(
            np.bincount(feature_ids, logit_grad[rows], num_features)
            + _SPARSITY_PENALTY,
            logit_grad.sum(),
        )
        momentum = 0.9 * momentum + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        params -= (
            _LEARNING_RATE
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params[:-1] = params[:-1].clip(0)
    return params[:-1], float(params[-1])
