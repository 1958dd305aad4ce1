"""Synthetic texts and small tables for the corpus tests."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from haulshare.llm.corpus import COLUMNS
from haulshare.operators.frames import local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "😀 naïve\u00a0Straße\u2028İ",
    "x" * 100_000,
    "1234 !!",
]
# Names that operators use for output or intermediate columns, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key _key _KEY_ _keys id _result _spans spans _cut _scanned _leaks _leaf leaf _plan _count _epoch _salt _salts "
    "_rows fingerprint node tokens number document length n_words toxicity lang_pred host redacted_text leaks anchors "
    "epoch start windows anchor copies count origin _marks _removal _support links n_links a_id phrase domain a.b"
).split()

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def generate_words(
    seed: object, num_words: int, syllables: str = "ka ri mo ten sul ba do vin lo pe"
) -> list[str]:
    """Generate synthetic words, where short words repeat often and long words rarely."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(num_words)
    ]


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions. By default, ids are sequential from 0."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return local_table(spark, rows, "doc_id bigint, text string").repartition(3)


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples, or as scalars for a single column, ordered by the first column of ``df``."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row[df.columns[0]])
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row[name] for name in columns)
        for row in rows
    ]


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create nine rows, each duplicated, with nulls in every documents column, plus all ``COLLIDING_COLUMN_NAMES``."""
    rows = [
        (i % 5 or None, text, ["en", "de", None][i % 3], ["src1", None][i % 2], None)
        for i, text in enumerate(
            [" ".join(generate_words("awkward", 80)), *EDGE_CASE_TEXTS]
        )
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in COLUMNS["documents"].items()
    )
    return local_table(spark, rows * 2, schema).withColumns(
        dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("mine"))
    )
