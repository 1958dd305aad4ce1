"""Parse and format Portuguese month labels such as ``Março/2025``.

Ledger months are free text, parsed at three levels of strictness: every label has a sort key, a label that ends in a
year has a ``label_year``, and only a well-formed label maps to a calendar month.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    element_at,
    find_in_set,
    lit,
    make_date,
    nullif,
    regexp_extract,
    substring_index,
    when,
)

from haulshare.functions.cells import trimmed

# The months of the year in Portuguese.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
ALL_MONTHS = "Acumulado"
MALFORMED_YEAR = 9999

_NAME_AND_NUMBER = r"(?U)\A([^/]*)/\s*([+-]?[0-9]{1,9})\s*\z"
_CALENDAR_MONTH = rf"\A(?:{'|'.join(MONTH_NAMES)})/[1-9][0-9]{{3}}\z"


def _month_number(name: Column) -> Column:
    return find_in_set(name, lit(",".join(MONTH_NAMES)))


def sort_year(label: Column) -> Column:
    """Extract the integer after the label's only slash; labels without one get ``MALFORMED_YEAR`` to sort last."""
    digits = nullif(regexp_extract(label, _NAME_AND_NUMBER, 2), lit(""))
    return coalesce(digits.cast("int"), lit(MALFORMED_YEAR))


def sort_month(label: Column) -> Column:
    """Return the month number (1-12) of the name before the slash, or 0 for an unknown name or malformed label."""
    return _month_number(trimmed(regexp_extract(label, _NAME_AND_NUMBER, 1)))


def month_sort_key(label: Column) -> Column:
    """Return a numeric key that sorts labels by year, then month. Different labels can share a key."""
    return sort_year(label).cast("long") * 100 + sort_month(label)


def label_year(label: Column) -> Column:
    """Extract the year from a trailing ``/YYYY`` as a string, or return null if there is none."""
    return nullif(regexp_extract(label, r"/([0-9]{4})\z", 1), lit(""))


def month_start(label: Column) -> Column:
    """Return the first day of the month, or null unless the label is exactly ``<month name>/YYYY``."""
    year = substring_index(label, "/", -1).cast("int")
    month = _month_number(substring_index(label, "/", 1))
    return when(label.rlike(_CALENDAR_MONTH), make_date(year, month, lit(1)))


def month_label(date: Column) -> Column:
    """Format a date as a month label, or return null if its year does not have four digits."""
    name = element_at(lit(list(MONTH_NAMES)), F.month(date))
    return when(F.year(date).between(1000, 9999), concat_ws("/", name, F.year(date)))


def month_index(date: Column) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1
