"""Helpers for building small inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulshare.operators.frames import local_table
from haulshare.plans import sql
from haulshare.schemas import SCHEMAS

SAMPLE_TIMESTAMP = datetime(2024, 5, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(name: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build the named input table from sequences or mappings. Columns omitted from a mapping are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in map(str.split, SCHEMAS[name].split(", "))
        }
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str | Path, name: str) -> list[dict]:
    """Read an input table's rows without using Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_ledger_rows(charges: Iterable[Mapping]) -> list[dict]:
    """Build ledger rows numbered in input order, with defaults for the month and license plate."""
    defaults = {"month_label": "Janeiro/2025", "license_plate": "AAA1111"}
    return [
        {"row_seq": seq, **defaults, **charge}
        for seq, charge in enumerate(charges, start=1)
    ]


def source_files(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    """Build a ``source_files`` DataFrame from a mapping of file paths to contents."""
    rows = [
        (path, SAMPLE_TIMESTAMP, content, len(content))
        for path, content in files.items()
    ]
    return local_table(spark, rows, SCHEMAS["source_files"] + ", size_bytes bigint")


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an .xlsx file in memory. Each sheet is either rows of cells or the inner XML of its ``sheetData``."""

    def render_cell(value: object) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    members = {
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
    }
    sheets_xml = ""
    rels_xml = f'<Relationship Id="strings" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    for index, (name, rows) in enumerate(sheets.items()):
        body = (
            rows
            if isinstance(rows, str)
            else "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
        )
        members[f"xl/sheets/{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += f'<sheet name={quoteattr(name)} r:id="s{index}"/>'
        rels_xml += f'<Relationship Id="s{index}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="sheets/{index}.xml"/>'
    members["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    members["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for member, text in members.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def run_reference_sql(folder: str, query_name: str) -> pa.Table:
    """Run the library's reference SQL for the named query in DuckDB."""
    return run_sql(folder, sql.build_statement(query_name))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorting by non-float values first so rounding error does not drive the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
        return non_floats, [cell for cell in row if isinstance(cell, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual: object, expected: object) -> None:
    """Assert that two results contain the same rows in any order, comparing floats within a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_cells_equal, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _cells_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
