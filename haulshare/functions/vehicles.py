"""Column expressions for license plates, equipment classes, model names and vehicle ages."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    overlay,
    substring,
    translate,
    upper,
    when,
)

from haulshare.functions.cells import trimmed

NO_PLATE = "NAN"
UNKNOWN_LABEL = "Desconhecido"

# Equipment classes: tractor unit, trailer, and unknown (missing in the source).
TRACTOR = "CAVALO"
TRAILER = "CARRETA"
UNKNOWN_TYPE = "DESCONHECIDO"

MAX_AGE = 80

# Age buckets in ascending order, mapped to their inclusive upper bounds.
AGE_BUCKETS = {
    "0 a 2 anos": 2,
    "3 a 5 anos": 5,
    "6 a 8 anos": 8,
    "9 a 12 anos": 12,
    "13+ anos": float("inf"),
}
UNKNOWN_AGE = "Não informado"


def equipment_class(type_code: Column) -> Column:
    """Normalize tractor and trailer spellings to their canonical classes; other types are unchanged.

    ``type_code`` must already be trimmed and uppercased.
    """
    return (
        when(type_code.isNull() | type_code.isin("", "NAN", "NONE"), UNKNOWN_TYPE)
        .when(type_code.contains("CAV"), TRACTOR)
        .when(type_code.contains("CARRETA") | type_code.contains("SEMI"), TRAILER)
        .otherwise(type_code)
    )


def brand_model(brand: Column, model: Column) -> Column:
    """Concatenate brand and model into the display name used in rankings."""
    return concat(trimmed(brand), lit(" — "), trimmed(model))


def normalize_label(label: Column) -> Column:
    """Trim and uppercase a cleaned label. The ``UNKNOWN_LABEL`` placeholder becomes null."""
    return when(label != UNKNOWN_LABEL, upper(trimmed(label)))


def base_year(model_year: Column, manufacture_year: Column) -> Column:
    """Return the year used to compute a vehicle's age: the model year if positive, else the manufacture year."""
    return when(model_year > 0, model_year).otherwise(manufacture_year)


def age(year: Column, as_of_year: Column | int) -> Column:
    """Return the years from ``year`` to ``as_of_year``, or null if negative or above the plausible ``MAX_AGE``."""
    years = as_of_year - year
    return when(years.between(0, MAX_AGE), years)


def age_bucket(years: Column) -> Column:
    """Map an age to its bucket label."""
    bucket = when(years.isNull(), UNKNOWN_AGE)
    for label, upper_bound in AGE_BUCKETS.items():
        bucket = bucket.when(years <= upper_bound, label)
    return bucket


def canonical_plate(plate: Column) -> Column:
    """Normalize a legacy or Mercosur plate to Mercosur format without separators, or return null if invalid."""
    stripped = translate(plate, "- ", "")
    fifth_as_letter = translate(substring(stripped, 5, 1), "0123456789", "ABCDEFGHIJ")
    return when(
        stripped.rlike(r"\A[A-Z]{3}[0-9][A-Z0-9][0-9]{2}\z"),
        overlay(stripped, fifth_as_letter, 5, 1),
    )
