"""Build a training mixture from raw documents: language ID, near-deduplication, decontamination, PII masking, mixing.

Every stage takes a session, the previous stage's output, and the corpus folder. All but the last preserve the input
schema. Null ids, languages and sources are supported, as are empty inputs and extra columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from haulshare.llm import settings
from haulshare.llm.corpus import read_corpus_table
from haulshare.llm.decontamination import drop_contaminated
from haulshare.llm.language_id import fit_language_model, with_language
from haulshare.llm.masking import with_private_data
from haulshare.llm.mixing import truncate_to_used_tokens
from haulshare.llm.queries import mix_to_targets
from haulshare.llm.rows import unique_column_name, settle
from haulshare.llm.simhash import drop_near_duplicates
from haulshare.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping documents with no letters or a low language score.

    The model is fitted on the labelled documents. If there are none, every document with a letter is kept unchanged.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    identified = with_language(_pack_rows(docs), model).filter(
        col("lang_score") >= settings.MIN_LANGUAGE_SCORE
    )
    return _unpack_rows(identified, lang="lang_pred")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash within a Hamming distance of 3, keeping the smallest id in each cluster.

    Null, empty and blank texts all hash to zero, so only one of them is kept.
    """
    return drop_near_duplicates(docs, max_distance=3, shingle_words=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the folder's ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. Nulls are preserved."""
    masked = with_private_data(_pack_rows(docs)).withColumn(
        "length", length("redacted_text").cast("bigint")
    )
    return _unpack_rows(masked, text="redacted_text", n_chars="length")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the target mixture with one row per document and epoch, excluding texts without words.

    The last text in each leaf is truncated to meet the leaf's token budget exactly. Adds ``epoch``, ``n_tokens``,
    ``tokens_used`` and ``leaf_budget``, overwriting any existing columns with those names.
    """
    domain_col = unique_column_name(docs, "domain")
    mixture = (
        mix_to_targets(docs, domain_col)
        .drop(domain_col)
        .withColumn("text", truncate_to_used_tokens())
    )
    return mixture.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and pack the full row into a struct, so operator outputs cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


def _unpack_rows(packed_df: DataFrame, **replacements: str) -> DataFrame:
    """Unpack the ``document`` struct, replacing the given columns with the named result columns."""
    originals = {
        name: col("document")[name]
        for name in packed_df.schema["document"].dataType.names
    }
    columns = originals | {
        name: col(result_col)
        for name, result_col in replacements.items()
        if name in originals
    }
    return packed_df.select(*(value.alias(name) for name, value in columns.items()))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder's documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="where to write the mixture; it must not exist yet"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
