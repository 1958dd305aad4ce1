"""Tests for each document's similarity to its revision and to the next document, recomputed from fingerprints."""

import re

from pyspark.sql.functions import expr

from haulshare.llm.revisions import compare_with_edit, with_next_document
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    make_documents,
    get_physical_plan,
)


def jaccard(left, right):
    left = set(left.split())
    right = set(right.split())
    return len(left & right) / len(left | right) if left | right else 1


def compare_with_shortened(docs):
    edited = expr("left(text, int(length(text) * 0.7))")
    return compare_with_edit(with_next_document(docs).withColumn("edited", edited))


def test_similarity_matches_jaccard_of_returned_fingerprints(spark, corpus_texts):
    # Synthetic cases: the same words with different whitespace, a short text, and CJK text without spaces.
    synthetic_texts = [
        "alpha beta gamma delta",
        "alpha\tbeta\tgamma\tdelta",
        "wandering keepers",
    ]
    synthetic_texts.append("".join(map(chr, range(0x4E00, 0x4E00 + 600))))
    texts = [*synthetic_texts, *EDGE_CASE_TEXTS, *corpus_texts[:300]]
    result = compare_with_shortened(
        make_documents(spark, texts, range(0, -3 * len(texts), -3))
    )
    rows = sorted(result.collect(), reverse=True)

    assert not re.search("Python|Arrow", get_physical_plan(result))
    for row, next_row in zip(rows, rows[1:] + rows[:1], strict=True):
        assert row.near_edited == jaccard(row.fingerprint, row.edited_fingerprint)
        assert row.near_next == jaccard(row.fingerprint, next_row.fingerprint)
    assert [(0 < row.near_edited < 0.75, row.near_next) for row in rows[:4]] == [
        (True, 1),
        *[(True, 0)] * 3,
    ]
    assert 417 <= rows[3].longest_shared_tokens <= 420


def test_preserves_row_count_for_edge_case_and_empty_inputs(spark):
    docs = make_edge_case_documents(spark)
    assert [
        len(compare_with_shortened(df).collect()) for df in (docs, docs.limit(0))
    ] == [18, 0]
