"""Read tables from a corpus directory, where each is stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from haulshare import filesystem
from haulshare.errors import explaining_absence

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string"},
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a table and cast it to its schema in ``COLUMNS``, dropping any other columns."""
    path = f"{corpus_dir}/{table_name}.parquet"
    with explaining_absence(f"The table {table_name}", path):
        df = spark.read.parquet(filesystem.literal(path))
    return df.select(
        *(
            df[column].cast(data_type)
            for column, data_type in COLUMNS[table_name].items()
        )
    )
