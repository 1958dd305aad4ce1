"""Run the corpus queries that have a SQL equivalent through the CLI and compare the results with DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from haulshare.llm import sql
from haulshare.llm.__main__ import main
from haulshare.llm.corpus import COLUMNS
from tests.support import assert_same_rows

STATEMENTS = {
    "repeated_passages": sql.REPEATED_PASSAGES,
    "url_verdicts": sql.URL_VERDICTS,
    "top_collocations": sql.TOP_COLLOCATIONS,
    "repeated_bytes": sql.REPEATED_BYTES,
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus_dir, tmp_path, name):
    main([name, corpus_dir, str(tmp_path / "out")])
    with duckdb.connect() as connection:
        for table in COLUMNS:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(STATEMENTS[name]).to_arrow_table()

    actual = pq.read_table(tmp_path / "out")
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
