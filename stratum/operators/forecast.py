"""Per-group time-series forecasts with grouped pandas functions.

The series are first aggregated by Spark to one row per group and month, so
every group handed to pandas is bounded by the calendar (one row per month),
not by the number of order lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ..session import ship_by_value

ship_by_value(__name__)


SEASON = 12


def fit_forecast(months: pd.Series, values: pd.Series, horizon: int, last=None) -> tuple[list, list, str]:
    """Forecast ``horizon`` months after ``last``, or after the last month of a monthly series.

    Least squares on a linear trend plus month-of-year effects.  A short series
    leaves several solutions; the one with the smallest effects around the mean
    is taken, so a single month forecasts itself.  Missing months count as zero.
    """
    idx = pd.PeriodIndex(pd.to_datetime(months), freq="M")
    series = pd.Series(values.to_numpy(dtype=float), index=idx).groupby(level=0).sum()
    full = pd.period_range(series.index.min(), series.index.max() if last is None else pd.Period(last, freq="M"), freq="M")
    future = pd.period_range(full[-1] + 1, periods=horizon, freq="M")
    y = series.reindex(full, fill_value=0.0).to_numpy()

    def design(periods: pd.PeriodIndex) -> np.ndarray:
        steps = np.array([(p - full[0]).n for p in periods], dtype=float)
        return np.column_stack([np.ones(len(periods)), steps, *(periods.month == m for m in range(2, SEASON + 1))])

    effects, *_ = np.linalg.lstsq(design(full), y - y.mean(), rcond=None)
    predicted = y.mean() + design(future) @ effects
    return [p.to_timestamp().date() for p in future], [float(v) for v in predicted], "trend_seasonal"


def forecast_by_group(history: DataFrame, group: str, month: str, value: str, horizon: int, last=None) -> DataFrame:
    """(group, month, forecast, method, history_months) for ``horizon`` months per group after ``last``, a
    date in the last month of all histories, or after each group's own last month."""
    def per_group(pdf: pd.DataFrame) -> pd.DataFrame:
        months, preds, method = fit_forecast(pdf[month], pdf[value], horizon, last)
        return pd.DataFrame({group: pdf[group].iloc[0], "month": months, "forecast_sales": preds, "method": method,
                             "history_months": (pd.Period(months[0], freq="M") - pd.Period(pdf[month].min(), freq="M")).n})

    schema = f"{group} string, month date, forecast_sales double, method string, history_months int"
    return history.select(group, month, value).groupBy(group).applyInPandas(per_group, schema)


__all__ = ["fit_forecast", "forecast_by_group"]
