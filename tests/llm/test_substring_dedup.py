"""Tests for repeated passage removal against a brute-force n-gram count."""

import hashlib
import random
import re
from collections import Counter

import pytest

from haulshare.llm import queries
from haulshare.llm.rows import settle
from haulshare.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_words,
    words_of,
)


def reference_kept_words(texts, window_size):
    words_by_doc = [words_of(text) for text in texts]
    ngrams_by_doc = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    kept_words = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc, strict=True):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window_size)
        }
        kept_words.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return kept_words


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (
            len(words_of(text)),
            len(words_of(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for text, kept_words in zip(
            corpus_texts, reference_kept_words(corpus_texts, 35), strict=True
        )
    ]
    result = queries.repeated_passages(spark, corpus_dir)
    # Only the spans are shuffled; the texts are already bucketed.
    assert get_physical_plan(result).count("Exchange") == 1
    assert collect_by_id(result, "n_words", "n_removed", "kept_sha256") == expected


@pytest.mark.parametrize(("window", "first_window"), [(11, 3), (1, 9)])
def test_small_vocabulary_matches_brute_force_across_blocks_and_buckets(
    spark, window, first_window
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "A", "long-long-word"], k=rng.randrange(90)))
        for _ in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, "z " * 5000]
    cleaned = remove_repeated_passages(
        make_documents(spark, texts),
        window,
        first_window=first_window,
        bucket_bytes=2000,
    )
    assert list(
        map(words_of, collect_by_id(cleaned, "kept_text"))
    ) == reference_kept_words(texts, window)


def test_removes_passages_at_minimum_length_and_preserves_remaining_whitespace(spark):
    full_passage = " ".join(generate_words(1, 35))
    short_passage = " ".join(generate_words(2, 34))
    texts = [
        f" A\n\n{full_passage}\tB  C ",
        f"{full_passage.replace(' ', '\n')} D {short_passage}",
        f"E {short_passage} F",
        None,
    ]
    assert collect_by_id(
        remove_repeated_passages(make_documents(spark, texts)),
        "kept_text",
        "removed_spans",
    ) == [
        (" A\n\nB  C ", [{"start": 1, "end": 36}]),
        (f"D {short_passage}", [{"start": 0, "end": 35}]),
        (texts[2], []),
        (None, []),
    ]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark, as_if_large):
    docs = make_documents(
        spark,
        ["a b c", "a b c", "d e f", "g h i", "x g h i"],
        ids=[1, 1, 1, None, None],
    )
    cleaned = remove_repeated_passages(docs, window=3)
    assert sorted(row.kept_text for row in cleaned.collect()) == [
        "",
        "",
        "",
        "d e f",
        "x ",
    ]


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    plans = []

    def spy_settle(df):
        plans.append(get_physical_plan(df))
        return settle(df)

    monkeypatch.setattr("haulshare.llm.substring_dedup.settle", spy_settle)
    for num_docs in (20, 40):
        remove_repeated_passages(
            make_documents(spark, ["word " * 20] * num_docs), window=3, bucket_bytes=100
        )
    partition_counts = [
        re.findall(r"hashpartitioning\(bucket#\d+, (\d+)\)", plan) for plan in plans
    ]
    assert partition_counts == [["10", "10"], ["20", "20"]]
