"""CSV parsing with built-in Spark functions.

A quote opens a quoted field only at the start of a field; anywhere else it is a literal character, as in ``aro 22"``.
Quoted fields may contain commas, doubled quotes and line breaks. Spark's CSV reader would process such a file in a
single task, and it neither reports record positions nor parses each file with its own header.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    encode,
    exists,
    get,
    is_valid_utf8,
    isnull,
    last,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    startswith,
    substr,
    transform,
    try_element_at,
    when,
)

# These patterns behave the same in Java and Python, and never backtrack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,\r\n]*+'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\r\n]*+'
RECORD_PATTERN = rf"{_FIELD}(?:,{_FIELD})*+"
UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,\r\n])"{_QUOTED_TEXT}"|(?<=[^,\r\n])")*+"'
)
_ANY_RECORD = rf"(?=[^\r\n]){_ANY_FIELD}(?:,{_ANY_FIELD})*+"
# A multiline quoted field with text after its closing quote indicates an unclosed quote that consumed later records.
_RUNAWAY_QUOTE_PATTERN = (
    rf'\A(?:{_ANY_FIELD},)*?"(?:[^"\n]++|"")*+\n{_QUOTED_TEXT}"[^,\r]'
)

INVALID_UTF8_ERROR = "is not valid utf-8"
TOO_MANY_FIELDS_ERROR = "is longer than the header"
UNCLOSED_QUOTE_ERROR = "ends inside quotes"


def cells(record: Column) -> Column:
    """Split a CSV record into an array of field values."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?(.*)', group)
            for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(
        concat(lit(","), record), lit(rf',((?:"{_QUOTED_TEXT}"?+)?+[^,]*+)'), 1
    )
    return when(record.contains('"'), transform(fields, unquote)).otherwise(
        split(record, ",")
    )


def with_records(blocks: DataFrame) -> DataFrame:
    """Replace ``content``, a block of whole records, with a ``records`` array; populate ``headers`` and ``problem``.

    Non-null values in both columns are preserved. ``block_start`` is 0 for a file's first block, whose header row is
    excluded from ``records``.
    """
    records, headers, outputs = _block_columns()
    return (
        blocks.withColumn("records", records)
        .withColumn("headers", headers)
        .withColumns(outputs)
        .drop("content")
    )


def extract_raw_records() -> Column:
    """Extract the raw records from a block's ``content``, including the header, for validation by ``record_error``.

    Invalid UTF-8 bytes and carriage returns that are not part of a line ending are preserved.
    """
    pattern = lit(rf"{_ANY_RECORD}(?:\r(?=[^\r\n]))?")
    text = _strip_bom()
    # Latin-1 maps each byte to one character.
    latin1_records = regexp_extract_all(
        decode(text.cast("binary"), "ISO-8859-1"), pattern, 0
    )
    raw_records = transform(
        latin1_records, lambda record: encode(record, "ISO-8859-1").cast("string")
    )
    return when(is_valid_utf8(text), regexp_extract_all(text, pattern, 0)).otherwise(
        raw_records
    )


def record_error(record: Column) -> Column:
    """Validate a record from ``extract_raw_records`` against the row's ``headers``, returning the error or null."""
    return (
        when(~is_valid_utf8(record), INVALID_UTF8_ERROR)
        .when(
            record.contains("\n") & record.rlike(_RUNAWAY_QUOTE_PATTERN),
            "leaves a quote open",
        )
        .when(record.endswith("\r"), "has an unquoted carriage return")
        .when(_has_too_many_fields(record), TOO_MANY_FIELDS_ERROR)
    )


def _strip_bom() -> Column:
    content = col("content")
    bom = "\N{BYTE ORDER MARK}".encode()
    has_bom = (col("block_start") == 0) & startswith(content, lit(bom))
    return (
        when(has_bom, substr(content, lit(len(bom) + 1)))
        .otherwise(content)
        .cast("string")
    )


def _has_too_many_fields(record: Column) -> Column:
    num_commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return when(
        num_commas >= array_size("headers"), size(cells(record)) > size("headers")
    )


@cache
def _block_columns() -> tuple[Column, Column, dict[str, Column]]:
    records = col("records")
    is_first_block = col("block_start") == 0
    extracted_records = regexp_extract_all(_strip_bom(), lit(_ANY_RECORD), 0)
    error = (
        when(
            ~is_valid_utf8(col("content").cast("string")),
            f"the file {INVALID_UTF8_ERROR}",
        )
        .when(
            try_element_at(records, lit(-1)).rlike(UNCLOSED_QUOTE_PATTERN),
            f"the file {UNCLOSED_QUOTE_ERROR}",
        )
        .when(is_first_block & isnull("headers"), "the file is empty")
        .when(
            exists(records, _has_too_many_fields), f"a record {TOO_MANY_FIELDS_ERROR}"
        )
    )
    outputs = {
        "records": when(is_first_block, F.slice(records, 2, size(records))).otherwise(
            records
        ),
        "problem": coalesce("problem", error),
    }
    return (
        extracted_records,
        coalesce("headers", when(is_first_block, cells(get(records, 0)))),
        outputs,
    )


def with_quote_states(chunks: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``starts_if_outside`` and ``starts_if_inside``: whether a part of a text starts inside quotes, if the first
    part starts outside them and if it starts inside.

    ``ends_if_outside`` and ``ends_if_inside`` say the same of each part's end, given its own start. So a part keeps the
    state, flips it or sets it, and the state follows from the last part that set it and the flips since.
    """
    ends_if_outside = col("ends_if_outside")
    ends_if_inside = col("ends_if_inside")
    parity = col("_flipped")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = last(
        when(ends_if_outside == ends_if_inside, ends_if_outside != parity),
        ignorenulls=True,
    ).over(preceding)
    initial_states = {"starts_if_outside": False, "starts_if_inside": True}
    return (
        chunks.withColumn(
            "_flipped",
            count_if(ends_if_outside & ~ends_if_inside).over(preceding) % 2 == 1,
        )
        .withColumns(
            {
                name: coalesce(last_reset, lit(state)) != parity
                for name, state in initial_states.items()
            }
        )
        .drop("_flipped")
    )
