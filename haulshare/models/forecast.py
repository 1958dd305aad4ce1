"""Forecast each fund's monthly charges with a linear trend and annual seasonality.

Spark aggregates the ledger to one total per fund and calendar month; each fund's short series is then fitted in a task.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_date

from haulshare.functions.months import month_index
from haulshare.operators.calendar import in_calendar_months
from haulshare.operators.filters import in_reported_funds
from haulshare.session import register_module_by_value

register_module_by_value(__name__)

_FORECAST_SCHEMA = (
    "fund string, month int, phase string, actual_total double, forecast_total double"
)
_HALF_LIFE_MONTHS = 24
# Ridge penalties for the intercept, trend and two seasonal terms. They flatten short series but barely affect long ones.
_PENALTIES = (0.0, 10.0, 1.0, 1.0)
# Downweight residuals above this multiple of the median absolute residual, so an outlier month does not skew the fit.
_HUBER_THRESHOLD = 2.0
_IRLS_ITERATIONS = 10


def forecast_funds(ledger: DataFrame, horizon: int = 6) -> DataFrame:
    """Backtest the ledger's last ``horizon`` months and forecast the next ``horizon`` months for each fund."""

    def forecast_fund(history: pd.DataFrame) -> pd.DataFrame:
        totals = history.set_index("month")["total"].sort_index()
        last = history["last_month"].iloc[0]
        holdout = np.arange(last - horizon, last) + 1
        future = np.arange(last, last + horizon) + 1
        return pd.DataFrame(
            {
                "fund": history["fund"].iloc[0],
                "month": [*holdout, *future],
                "phase": ["backtest"] * horizon + ["future"] * horizon,
                "actual_total": [
                    *totals.reindex(holdout, fill_value=0.0),
                    *[None] * horizon,
                ],
                "forecast_total": [
                    *_fit_and_predict(totals[totals.index < holdout[0]], holdout),
                    *_fit_and_predict(totals, future),
                ],
            }
        )

    by_label = (
        in_reported_funds(ledger)
        .groupBy("fund", "month_label")
        .agg(F.sum("transaction_amount").alias("total"))
    )
    month = col("month")
    return (
        in_calendar_months(by_label)
        .select(
            "fund",
            month_index(col("month_start")).alias("month"),
            col("total").cast("double"),
        )
        .withColumn("last_month", F.max(month).over(Window.partitionBy()))
        .groupBy("fund")
        .applyInPandas(forecast_fund, _FORECAST_SCHEMA)
        .withColumn(
            "month", make_date(floor(month / 12).cast("int"), month % 12 + 1, lit(1))
        )
        .withColumnRenamed("month", "month_start")
    )


def _fit_and_predict(totals: pd.Series, months: np.ndarray) -> np.ndarray:
    """Fit a recency-weighted robust regression to ``totals`` and return predictions for ``months``."""
    if totals.empty:
        return np.zeros(len(months))
    train_months = totals.index.to_numpy()
    amounts = totals.to_numpy()

    def design_matrix(month_indices: np.ndarray) -> np.ndarray:
        angle = 2 * np.pi * (month_indices % 12) / 12
        return np.column_stack(
            [
                np.ones(len(month_indices)),
                month_indices - train_months[-1],
                np.sin(angle),
                np.cos(angle),
            ]
        )

    recency_weights = 0.5 ** ((train_months[-1] - train_months) / _HALF_LIFE_MONTHS)
    weights = recency_weights
    for _ in range(_IRLS_ITERATIONS):
        weighted = design_matrix(train_months).T * weights
        coefficients = np.linalg.solve(
            weighted @ design_matrix(train_months) + np.diag(_PENALTIES),
            weighted @ amounts,
        )
        abs_residuals = np.abs(amounts - design_matrix(train_months) @ coefficients)
        threshold = max(
            _HUBER_THRESHOLD * np.median(abs_residuals), np.finfo(float).eps
        )
        weights = recency_weights * threshold / np.maximum(abs_residuals, threshold)
    return design_matrix(months) @ coefficients
