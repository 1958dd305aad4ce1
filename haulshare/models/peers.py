"""Leave-one-out statistics for the vehicle models.

The models are built from sums over plates that share a feature value. One aggregation computes the group totals, and
subtracting a plate's own contribution gives the model trained on all other plates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulshare.functions.figures import coalesce_zero
from haulshare.operators.frames import unpivot_columns
from haulshare.operators.joins import join_lookup

WHOLE_FLEET = "fleet"

# Use exact decimals so that subtracting a term from a sum leaves no rounding error.
_TERM_TYPE = "decimal(24, 12)"


def with_peer_sums(
    vehicles: DataFrame, features: Mapping[str, Column], terms: Mapping[str, Column]
) -> DataFrame:
    """Return one row per vehicle and feature (``trait``), summing each term over other vehicles with the same value.

    Adds the ``WHOLE_FLEET`` feature, which all vehicles share. Null or unseen feature values get sums of 0.
    ``vehicles`` must have one row per ``license_plate`` and is read twice.
    """
    join_keys = ["trait", "trait_value"]
    unpivoted = vehicles.select(
        "*",
        unpivot_columns([(WHOLE_FLEET, lit("")), *features.items()]).alias(*join_keys),
    )
    decimal_terms = {
        name: coalesce_zero(term).cast(_TERM_TYPE) for name, term in terms.items()
    }
    non_null = unpivoted.dropna(subset="trait_value")
    sums = non_null.groupBy(*join_keys).agg(
        *(F.sum(term).alias(name) for name, term in decimal_terms.items())
    )
    joined = join_lookup(
        unpivoted, sums, join_keys, "left", spread_by=["license_plate"]
    )
    return joined.withColumns(
        {
            name: coalesce_zero(col(name) - term).cast("double")
            for name, term in decimal_terms.items()
        }
    )
