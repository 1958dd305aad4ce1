"""Month dimension for the ledger, in chronological order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulshare.functions import months
from haulshare.operators.ordering import with_row_number


def month_labels(df: DataFrame) -> DataFrame:
    """The distinct month labels of a cleaned ledger or of asset-months, malformed ones included."""
    return df.select("month_label").distinct().dropna()


def month_calendar(df: DataFrame) -> DataFrame:
    """Return one row per month label with its parsed fields and ``month_position``. Malformed labels sort last."""
    label = col("month_label")
    keys = {
        "sort_year": months.sort_year(label),
        "sort_month": months.sort_month(label),
    }
    numbered = with_row_number(
        month_labels(df).withColumns(keys),
        "month_position",
        [*keys, label],
        data_type="int",
    )
    return numbered.withColumns(
        {
            "label_year": months.label_year(label),
            "month_start": months.month_start(label),
        }
    )


def in_calendar_months(df: DataFrame) -> DataFrame:
    """Filter to rows whose label is a valid calendar month, and add its first day as ``month_start``."""
    return df.withColumn("month_start", months.month_start(col("month_label"))).dropna(
        subset="month_start"
    )
