"""Test every operator on empty input, and on input with nulls, duplicate rows and colliding column names."""

import pytest
from pyspark.sql.functions import col, lit

from haulshare.llm.collocations import mine_collocations
from haulshare.llm.decontamination import with_benchmark_leaks
from haulshare.llm.language_id import fit_language_model, with_language
from haulshare.llm.mixing import MixtureLevel, sample_mixture
from haulshare.llm.personal_data import with_personal_data
from haulshare.llm.secret_scan import with_secrets
from haulshare.llm.settings import TOKENIZERS
from haulshare.llm.simhash import drop_near_duplicates, near_duplicate_groups
from haulshare.llm.substring_dedup import remove_repeated_passages
from haulshare.llm.suffix_dedup import remove_repeated_bytes
from haulshare.llm.syncmers import with_fingerprint
from haulshare.llm.token_alignment import align_tokens, count_pairs, with_link_support
from haulshare.llm.token_pairs import TokenizerPair
from haulshare.llm.toxicity import fit_from_labels, with_toxicity
from haulshare.llm.url_filter import classify_urls
from tests.llm.support import COLLIDING_COLUMN_NAMES, make_edge_case_documents


def toxicity(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("toxic"), "key")
    return with_toxicity(docs, fit_from_labels(docs, labels))


def urls(docs):
    rules = docs.select(
        lit("block").alias("verdict"),
        col("source").alias("host"),
        col("lang").alias("path"),
    )
    return classify_urls(docs, rules, url_col="text")


def alignment(docs):
    aligned = align_tokens(docs, TokenizerPair.read(*TOKENIZERS)).checkpoint()
    return with_link_support(aligned, count_pairs(aligned))


# Each entry is (operator, columns it adds or replaces, expected row count for the edge-case documents).
OPERATORS = {
    "passages": (
        remove_repeated_passages,
        {"kept_text", "n_words", "n_removed", "removed_spans"},
        18,
    ),
    "toxicity": (toxicity, {"toxicity"}, 18),
    "language": (
        lambda docs: with_language(docs, fit_language_model(docs)),
        {"lang_pred", "lang_score"},
        18,
    ),
    "urls": (urls, {"host", "path", "rule", "verdict"}, 18),
    "personal_data": (with_personal_data, {"personal_data", "redacted_text"}, 18),
    "secrets": (with_secrets, {"secrets", "redacted_text"}, 18),
    "leaks": (
        lambda docs: with_benchmark_leaks(
            docs, docs.withColumnRenamed("doc_id", "item_id")
        ),
        {"leaks"},
        18,
    ),
    "fingerprint": (with_fingerprint, {"anchors"}, 18),
    "near_duplicates": (drop_near_duplicates, set(), 7),
    "mixing": (
        lambda docs: sample_mixture(docs, [MixtureLevel("lang")]),
        {"epoch", "n_tokens", "tokens_used", "leaf_budget"},
        12,
    ),
    "alignment": (
        alignment,
        {"n_a", "n_b", "n_groups", "n_links", "groups", "links", "n_best", "count_sum"},
        18,
    ),
    "bytes": (
        remove_repeated_bytes,
        {"n_bytes", "n_removed", "removed_spans", "kept_bytes"},
        18,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_cases_and_preserves_other_columns(spark, name):
    operator, added_cols, expected_count = OPERATORS[name]
    docs = make_edge_case_documents(spark)
    result = operator(docs).toArrow()

    assert result.num_rows == expected_count
    assert sorted(result.column_names) == sorted({*docs.columns, *added_cols})
    for col_name in COLLIDING_COLUMN_NAMES:
        assert (result[col_name].to_pylist() == ["mine"] * expected_count) == (
            col_name not in added_cols
        )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, added_cols, _ = OPERATORS[name]
    result = operator(make_edge_case_documents(spark).limit(0))
    assert added_cols <= set(result.columns)
    assert result.collect() == []


def test_collocations_count_duplicate_rows_and_handle_empty_input(spark):
    docs = make_edge_case_documents(spark)
    result = mine_collocations(docs, min_count=2, max_words=2).filter(
        "lang = 'en' AND phrase LIKE '😀%'"
    )
    assert result.select("phrase", "a").collect() == [
        ("😀 naïve\u00a0straße\u2028İ", 2)
    ]
    assert mine_collocations(docs.limit(0)).collect() == []


def test_near_duplicate_groups_preserves_row_count(spark):
    docs = make_edge_case_documents(spark)
    assert near_duplicate_groups(docs).count() == 18
    assert near_duplicate_groups(docs.limit(0)).collect() == []
