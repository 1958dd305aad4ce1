"""Parsers for spreadsheet cells, which always arrive as strings.

Monetary values are always decimals, so sums and the sign of a difference never depend on how rows are partitioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    translate,
    upper,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 6)
NUMBER_LIMIT = 1e12

# Strings that spreadsheets and DataFrame libraries use for missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_WHITE_SPACE = " \t\n\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_PLAIN_NUMBER = r"\A-?[0-9]+(?:\.[0-9]*)?\z"
_ANY_NUMBER = (
    r"(?U)\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
# Matches a number without the exponent digits that cannot affect the result: casting "1e-99999999" directly to a
# decimal would stall a task for minutes.
_SIGNIFICANT_PART = r"[+-]?(?:[0.]++(?![1-9])|[0-9.]++(?:[eE][+-]?0*[0-9]{1,4})?)"


def missing_to_null(cell: Column) -> Column:
    """Replace empty strings and exact matches of ``NULL_MARKERS`` with null."""
    return when(~cell.isin(*NULL_MARKERS), cell)


def trimmed(cell: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(make_valid_utf8(cell), lit(_WHITE_SPACE))


def code(cell: Column) -> Column:
    """Trim and uppercase an identifier such as a plate or chassis number. Missing values become null."""
    return upper(trimmed(missing_to_null(cell)))


def _number_literal(cell: Column) -> Column:
    """Return a string that is safe to cast, or null. A failed cast throws inside Spark, far slower than these checks."""
    plain = when(cell.rlike(_PLAIN_NUMBER), cell)
    return plain.when(
        cell.rlike(_ANY_NUMBER), regexp_extract(cell, _SIGNIFICANT_PART, 0)
    )


def number(cell: Column) -> Column:
    """Parse the cell as a double, or return null if invalid.

    Accepts an optional sign, ASCII digits with at most one decimal point, and an optional exponent. The magnitude must
    be below 10^12.
    """
    value = _number_literal(cell).try_cast("double")
    # Adding zero or null, instead of branching on the value, lets Spark parse the cell once.
    return value + when(F.abs(value) < NUMBER_LIMIT, 0.0)


def money(cell: Column) -> Column:
    """Parse the cell as a six-place decimal, rounding half away from zero, or return null if invalid."""
    return _number_literal(cell).try_cast(MONEY)


def local_money(cell: Column) -> Column:
    """Parse an amount in Brazilian format, such as ``R$ 1.234,56``, or return null if invalid.

    Dots are thousands separators only when a comma is present, so ``300.000`` is three hundred.
    """
    stripped = regexp_replace(cell, r"R\$| ", "")
    return money(
        when(stripped.contains(","), translate(stripped, ",.", ".")).otherwise(stripped)
    )


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite doubles with 0."""
    return when(F.abs(value) < float("inf"), value).otherwise(0.0)
