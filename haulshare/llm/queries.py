"""Predefined corpus queries. Each takes a session and a corpus folder, and runs one operator over a whole table."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
)

from haulshare.llm import settings
from haulshare.llm.collocations import mine_collocations
from haulshare.llm.corpus import read_corpus_table
from haulshare.llm.decontamination import with_benchmark_leaks
from haulshare.llm.language_id import fit_language_model, with_language
from haulshare.llm.mixing import sample_mixture
from haulshare.llm.personal_data import with_personal_data
from haulshare.llm.rows import WORD_PATTERN, settle, text_or_empty
from haulshare.llm.secret_scan import with_secrets
from haulshare.llm.simhash import near_duplicate_groups
from haulshare.llm.substring_dedup import remove_repeated_passages
from haulshare.llm.suffix_dedup import remove_repeated_bytes
from haulshare.llm.token_alignment import align_tokens, count_pairs, with_link_support
from haulshare.llm.token_pairs import TokenizerPair
from haulshare.llm.toxicity import fit_from_labels, with_toxicity
from haulshare.llm.url_filter import classify_urls


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in duplicated 35-word passages and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), window=35
    )
    remaining_words = array_join(
        regexp_extract_all(text_or_empty("kept_text"), lit(WORD_PATTERN), 0), " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. The texts and labels in one of five folds are held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_holdout = _in_fold(0, folds=5)
    model = fit_from_labels(
        docs.filter(~is_holdout),
        read_corpus_table(spark, folder, "labels").filter(~is_holdout),
    )
    score = col("toxicity")
    output_cols = (
        is_holdout.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )
    return with_toxicity(docs, model).select("doc_id", *output_cols)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. One of three folds is held out from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_holdout = _in_fold(1, folds=3)
    predicted_df = with_language(docs, fit_language_model(docs.filter(~is_holdout)))
    return predicted_df.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _in_fold(fold_index: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify pages by the longest matching rule. Unmatched pages are blocked only if the host has a blocked word."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in settings.URL_RULES))
    rules_df = spark.range(1).select(inline(rule_array)).toDF("verdict", "host", "path")
    classified_df = classify_urls(
        read_corpus_table(spark, folder, "pages"), rules_df, settings.BLOCKED_HOST_WORDS
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest for the four main kinds, plus the spans of all kinds."""
    kinds = ("email", "ip", "card", "phone")
    scanned_df = with_personal_data(read_corpus_table(spark, folder, "documents"))
    main_findings = F.filter(
        "personal_data", lambda finding: finding["kind"].isin(*kinds)
    )
    return _build_span_report(scanned_df, col("personal_data"), main_findings, kinds)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest for the three main kinds in plaintext, plus all spans."""
    kinds = ("assign", "access", "hex")
    scanned_df = with_secrets(read_corpus_table(spark, folder, "documents"))
    unencoded = F.filter(
        "secrets",
        lambda secret: secret["kind"].isin(*kinds) & (size(secret["encodings"]) == 0),
    )
    return _build_span_report(scanned_df, col("secrets"), unencoded, kinds)


def _build_span_report(
    scanned_df: DataFrame, findings: Column, counted: Column, kinds: Sequence[str]
) -> DataFrame:
    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(counted, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(counted), 256).alias("base_sha256")
    return scanned_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(findings).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item ids and maximum overlap with an item."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_benchmark_leaks(docs, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        col("leaks.item_id").alias("leaked_items"),
        coalesce(array_max("leaks.overlap"), lit(0.0)).alias("overlap"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of the target mixture: one row per sampled document and epoch, without the text."""
    return mix_to_targets(read_corpus_table(spark, folder, "documents")).drop(
        "text", "n_chars"
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words, ranked by lift."""
    return mine_collocations(
        read_corpus_table(spark, folder, "documents"), 2000, min_count=100, max_words=5
    )


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two tokenizers' output for each document and report corpus-wide support for its alignment links."""
    aligned_df = align_tokens(
        read_corpus_table(spark, folder, "documents"),
        TokenizerPair.read(*settings.TOKENIZERS),
    )
    base_cols = "doc_id", "n_a", "n_b", "n_groups", "n_links"
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    staged_df = settle(aligned_df.select(*base_cols, digest, "links"))
    return with_link_support(staged_df, count_pairs(staged_df)).select(
        *base_cols, "n_best", "count_sum", "groups_sha256"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text"),
        window=200,
    )
    n_spans = size("removed_spans").cast("bigint")
    digest = sha2("kept_bytes", 256)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def mix_to_targets(docs: DataFrame, domain_col: str = "domain") -> DataFrame:
    """Map each source to a domain in ``domain_col``, then sample the target mixture by domain, language and source."""
    domain = reduce(
        lambda acc, entry: when(col("source").isin(*entry[1]), entry[0]).otherwise(acc),
        settings.DOMAIN_SOURCES.items(),
        lit(settings.DEFAULT_DOMAIN),
    )
    levels = replace(settings.MIXTURE[0], column=domain_col), *settings.MIXTURE[1:]
    return sample_mixture(
        docs.withColumn(domain_col, domain), levels, max_epochs=settings.MAX_EPOCHS
    )
