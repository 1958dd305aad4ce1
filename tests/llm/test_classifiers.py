"""Tests for toxicity scoring and language identification, including accuracy on held-out texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, when

from haulshare.llm import language_id, queries, toxicity
from haulshare.llm.corpus import COLUMNS
from haulshare.llm.language_id import fit_language_model, with_language
from haulshare.llm.settings import MIN_LANGUAGE_SCORE
from haulshare.llm.toxicity import fit_from_labels, fit_toxicity_model, with_toxicity
from haulshare.operators.frames import local_table
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_words,
    write_corpus,
)
from tests.support import read_rows

# Three made-up languages and some made-up insults.
SYLLABLES = {
    "aa": "ka ri mo ten sul ba",
    "bb": "sch ung ei ber zu ö",
    "cc": "жа ми ко ту ве ры",
}
INSULTS = ["Grumblewort!", "snarfing", "snarfer", "“Blörk”"]


def read_sorted_rows(data_dir, table_name):
    return sorted(read_rows(data_dir, table_name), key=lambda row: row["doc_id"])


def assign_fold(row, num_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % num_folds


@pytest.fixture(scope="module")
def misleading_dir(corpus_dir, tmp_path_factory):
    """Write a copy of the corpus with corrupted held-out labels to detect label leakage."""
    docs = [
        row | {"lang": "xx"} if assign_fold(row, 3) == 1 else row
        for row in read_sorted_rows(corpus_dir, "documents")
    ]
    labels = [
        row | {"toxic": 1} if assign_fold(row, 5) == 0 else row
        for row in read_sorted_rows(corpus_dir, "labels")
    ]
    tables = {"documents": docs[::-1], "labels": labels}
    rows = {
        name: [[row[column] for column in COLUMNS[name]] for row in table]
        for name, table in tables.items()
    }
    return write_corpus(tmp_path_factory.mktemp("misleading"), **rows)


def test_toxicity_is_accurate_on_held_out_fold_without_length_bias(
    spark, data_root, monkeypatch
):
    data_dir, models = str(data_root / "sf0.1"), []
    monkeypatch.setattr(
        queries,
        "with_toxicity",
        lambda docs, model: models.append(model) or with_toxicity(docs, model),
    )
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    held_out = [
        label for label in read_rows(data_dir, "labels") if assign_fold(label, 5) == 0
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], scored[label["doc_id"]].predicted) for label in held_out],
        bool,
    ).T

    assert all(
        row.held_out == (assign_fold(row, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    assert y_pred[y_true].mean() >= 0.9
    assert y_true[y_pred].mean() > 0.95

    texts = {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
    clean_texts = [
        texts[label["doc_id"]]
        for label, is_toxic in zip(held_out, y_true | y_pred, strict=True)
        if not is_toxic
    ]
    long_texts = [
        " ".join(
            " ".join(random.Random(n).choices(clean_texts, k=300)).split()[:50_000]
        )
        for n in range(20)
    ]
    test_docs = make_documents(
        spark, [*long_texts, f"{long_texts[0]} You pathetic clown."]
    )
    *clean_flags, insult_flagged = (
        score >= 0.5
        for score in collect_by_id(with_toxicity(test_docs, models[0]), "toxicity")
    )
    assert sum(clean_flags) <= 1 and insult_flagged


def test_toxicity_score_is_max_over_sliding_windows(spark):
    weights = {"ka": 0.125, "ri": 0.25, "sul": 0.5}
    feature_weights = dict(
        zip(
            toxicity._extract_features(pa.array([*weights]))[1],
            weights.values(),
            strict=True,
        )
    )
    model = toxicity.ToxicityModel(
        np.array(sorted(feature_weights)),
        np.array([feature_weights[feature] for feature in sorted(feature_weights)]),
        -6.0,
    )
    texts = [
        generate_words(length, length) for length in (0, 1, 40, 299, 300, 301, 2000)
    ]
    window_size = toxicity.WINDOW_TERMS

    window_sums = [
        [
            sum(weights.get(word, 0) for word in text[start : start + window_size])
            for start in range(2000)
        ]
        for text in texts
    ]
    scores = collect_by_id(
        with_toxicity(make_documents(spark, list(map(" ".join, texts))), model),
        "toxicity",
    )
    assert scores == pytest.approx(
        [1 / (1 + np.exp(6 - max(doc_sums))) for doc_sums in window_sums]
    )


def test_toxicity_ignores_held_out_labels_languages_and_row_order(
    spark, corpus_dir, misleading_dir
):
    scores, mislabelled_scores = (
        collect_by_id(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in (corpus_dir, misleading_dir)
    )
    assert scores == mislabelled_scores
    assert 0 <= min(scores) < 0.5 < max(scores) <= 1


def test_learns_insults_from_positive_and_unlabelled_examples(spark):
    def make_text(seed, is_toxic):
        return " ".join(generate_words(seed, 40) + [INSULTS[seed // 5 % 4]] * is_toxic)

    toxic_docs = make_documents(
        spark, [make_text(seed, True) for seed in range(1000, 1100)] + [None]
    )
    unlabelled_docs = make_documents(
        spark,
        [make_text(seed, seed % 5 == 0) for seed in range(600)]
        + [make_text(1, False)] * 300,
    )
    model = fit_toxicity_model(
        toxic_docs, unlabelled_docs, prior=0.2, max_unlabelled=500
    )

    long_text = " ".join(generate_words("long", 100_000))
    test_texts = [
        "GRUMBLEWORT",
        "what snarfish blörk",
        f"{long_text} snarfer",
        long_text,
        make_text(5000, False),
        "",
        None,
    ]
    scores = collect_by_id(
        with_toxicity(make_documents(spark, test_texts), model), "toxicity"
    )
    assert [score >= 0.5 for score in scores] == [
        True,
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_duplicate_ids_in_both_tables_do_not_cause_join_explosion(spark, as_if_large):
    # A many-to-many join on id 0 would produce nearly 10**11 rows.
    base_df = spark.range(300_000).withColumn(
        "doc_id", when(col("id") < 100, col("id")).otherwise(0)
    )
    docs = base_df.select("doc_id", concat(lit("text "), "id").alias("text"))
    labels = base_df.select("doc_id", (col("doc_id") > 0).cast("int").alias("toxic"))
    model = fit_from_labels(docs, labels, max_unlabelled=0)

    assert toxicity._sigmoid(model.bias) == pytest.approx(99 / 300_000)


def test_non_negative_risk_correction_prevents_overfitting():
    # Each of the 50 toxic texts has a unique feature that is absent from all 200 unlabelled texts.
    is_toxic = np.arange(250) < 50
    indices = np.arange(50)
    weights, bias = toxicity._minimise_risk(indices, indices, 50, is_toxic, prior=0.3)
    negative_risk = (
        toxicity._sigmoid(bias) - 0.3 * toxicity._sigmoid(weights + bias).mean()
    )
    assert negative_risk > -0.05


def test_fitted_risk_is_no_worse_than_grid_search():
    # Feature 0 marks toxic texts, including a quarter of the unlabelled ones; feature 1 occurs in every third text.
    indices, prior = np.arange(300), 0.25
    is_toxic = indices < 60
    has_feature = np.column_stack([is_toxic | (indices % 4 == 0), indices % 3 == 0])

    def compute_risk(weights, bias):
        scores = 1 / (1 + np.exp(-(has_feature @ weights + bias)))
        toxic_mean = scores[is_toxic].mean()
        unlabelled_mean = scores[~is_toxic].mean()
        return prior * (1 - toxic_mean) + max(0, unlabelled_mean - prior * toxic_mean)

    min_grid_risk = min(
        compute_risk([w0, w1], bias)
        for w0 in range(15)
        for w1 in range(15)
        for bias in range(-14, 1)
    )
    weights, bias = toxicity._minimise_risk(
        *np.nonzero(has_feature), 2, is_toxic, prior
    )
    assert (
        compute_risk(weights, bias) <= min_grid_risk and weights[0] > -bias > weights[1]
    )


def test_language_id_is_accurate_on_held_out_fold_without_label_leakage(
    spark, corpus_dir, misleading_dir
):
    predictions = collect_by_id(
        queries.language_predictions(spark, misleading_dir),
        "held_out",
        "lang_pred",
        "score",
    )
    is_correct = []
    for row, (held_out, language, score) in zip(
        read_sorted_rows(corpus_dir, "documents"), predictions, strict=True
    ):
        assert (
            held_out == (assign_fold(row, 3) == 1)
            and 0 <= score <= 1
            and language != "xx"
        )
        assert (language == "und") == (not any(map(str.isalpha, row["text"] or "")))
        is_correct += [language == row["lang"]] * (held_out and row["lang"] is not None)
    assert np.mean(is_correct) > 0.98


def test_language_id_uses_full_text_and_scores_unknown_scripts_low(spark):
    def make_text(language, length, seed=-1):
        return " ".join(generate_words(seed, length, SYLLABLES[language]))

    rows = [
        (make_text(language, 80, seed), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    rows += [(None, "aa"), ("123", "dd"), ("no language", None), *[rows[0]] * 100]
    model = fit_language_model(
        local_table(spark, rows, "text string, lang string"),
        max_examples=160,
        landmarks=40,
    )
    test_texts = [
        f"{make_text('aa', 2000)} {make_text('bb', 50_000)}",
        make_text("cc", 3).upper(),
        "καλημέρα σε όλους σας",
        "4 %",
        None,
    ]
    languages, scores = zip(
        *collect_by_id(
            with_language(make_documents(spark, test_texts), model),
            "lang_pred",
            "lang_score",
        )
    )

    assert model.languages == ["aa", "bb", "cc"]
    assert languages[:2] + languages[3:] == ("bb", "cc", "und", "und")
    assert [score >= MIN_LANGUAGE_SCORE for score in scores] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_kernel_counts_distinct_shared_ngrams_of_every_length():
    def extract_ngrams(text):
        return {
            f" {text}    "[start : start + size]
            for start in range(len(text) + 2)
            for size in (1, 2, 3)
        }

    texts = {"Banana, banana!": "banana banana", "7 Ananás  na": "ananás na", "z": "z"}
    [(_, _, presence)] = language_id._featurize_segments(
        pa.array(list(texts)), longest_gram=3
    )
    expected = [
        [len(extract_ngrams(left) & extract_ngrams(right)) for right in texts.values()]
        for left in texts.values()
    ]
    assert (presence @ presence.T).tolist() == expected


def test_language_model_matches_kernel_ridge_regression_on_landmarks(spark):
    def compute_kernel(left_texts, right_texts):
        left, right = (
            next(language_id._featurize_segments(pa.array(batch), 4))[2].astype(float)
            for batch in (left_texts, right_texts)
        )
        return left @ right.T / np.sqrt(np.outer(left.sum(axis=1), right.sum(axis=1)))

    # These texts are short enough to equal their excerpts, so each appears once as a landmark and twice as an example.
    rows = [
        ("karimo", "aa"),
        ("tensul", "aa"),
        ("schung", "bb"),
        ("eiberzu", "bb"),
        ("ökari", "bb"),
    ]
    train_texts = [text for text, _ in rows]
    test_texts = ["kari ten", "zuschung", "rimober"]
    gram = compute_kernel(train_texts, train_texts)
    targets = np.eye(2)[[0, 0, 1, 1, 1]]
    expected_scores = compute_kernel(test_texts, train_texts) @ np.linalg.solve(
        2 * gram @ gram + 0.1 * gram, 2 * gram @ targets
    )

    # Empty and duplicate rows must not displace the other rows from the sample.
    filler_df = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, '', 'schung') AS text", "'bb' AS lang"
    )
    model = fit_language_model(
        local_table(spark, rows, "text string, lang string").union(filler_df)
    )
    languages, scores = zip(
        *collect_by_id(
            with_language(make_documents(spark, test_texts), model),
            "lang_pred",
            "lang_score",
        )
    )
    assert languages == tuple(
        model.languages[index] for index in expected_scores.argmax(axis=1)
    )
    assert scores == pytest.approx(expected_scores.max(axis=1), abs=1e-3)


def test_language_id_distinguishes_300_languages(spark):
    def make_text(language, seed):
        return " ".join(
            generate_words(
                seed,
                30,
                " ".join(chr(0x4E00 + 5 * language + offset) for offset in range(5)),
            )
        )

    rows = [
        (make_text(language, seed), f"l{language}")
        for language in range(300)
        for seed in range(2)
    ]
    model = fit_language_model(local_table(spark, rows, "text string, lang string"))
    test_docs = make_documents(
        spark, [make_text(language, "unseen") for language in range(300)]
    )
    assert collect_by_id(with_language(test_docs, model), "lang_pred") == [
        f"l{language}" for language in range(300)
    ]
