"""Additive forecasting of daily series: trend, weekly season and holiday effects.

Model (in the spirit of Taylor and Letham, 2018):
    y(t) = a + b t + sum_j d_j max(0, t - c_j) + weekly Fourier terms + holiday effects
with ``c_j`` evenly spaced candidate changepoints over the first 80% of the
history and a ridge penalty on the changepoint slopes ``d_j`` sized from the
residual noise (a Gaussian stand-in for the sparse prior on rate changes).

Spark does the data-sized work (reducing raw events to one value per
series and day); each series is then fitted in its own group by
``applyInPandas``.  A group holds one row per calendar day of one series,
so its size is bounded by the time span, not by the data volume, and any
number of series fit in parallel.  Points far off a first fit (outages,
tracking gaps) count less in the second, the less the farther off they are.  Intervals use the residual
spread and widen with the distance past the end of the history.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEEKLY_ORDER = 3
CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_PRIOR = 0.05
OUTLIER_Z = 4.0
_Z = {0.8: 1.2815515655446004, 0.9: 1.6448536269514722, 0.95: 1.959963984540054}


def design_matrix(ds: pd.Series, origin: date, span: int, holiday_days: dict[str, set]) -> np.ndarray:
    """Intercept, trend, changepoint hinges, weekly Fourier pairs and one indicator per holiday name."""
    days = (pd.to_datetime(ds) - pd.Timestamp(origin)).dt.days.to_numpy(float)
    t = days / max(span, 1)
    dow = (pd.to_datetime(ds) - pd.Timestamp(date(1970, 1, 5))).dt.days.to_numpy(float)
    cols = [np.ones_like(t), t]
    cols += [np.maximum(0.0, t - CHANGEPOINT_RANGE * (j + 1) / (CHANGEPOINTS + 1)) for j in range(CHANGEPOINTS)]
    for k in range(1, WEEKLY_ORDER + 1):
        cols += [np.sin(2 * math.pi * k * dow / 7.0), np.cos(2 * math.pi * k * dow / 7.0)]
    as_date = pd.to_datetime(ds).dt.date
    cols += [as_date.isin(days_).to_numpy(float) for _, days_ in sorted(holiday_days.items())]
    return np.column_stack(cols)


def _ridge(x: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: float) -> np.ndarray:
    hinge = np.full(x.shape[1], 1e-4)
    hinge[2:2 + CHANGEPOINTS] = penalty
    xw = x * w[:, None]
    return np.linalg.solve(xw.T @ x + np.diag(hinge + 1e-9), xw.T @ y)


def fit_one(frame: pd.DataFrame, origin: date, span: int, holiday_days: dict[str, set], interval: float,
            last: date) -> pd.DataFrame:
    """Fit one series (rows with y, plus future rows with y NULL) and return predictions with bounds."""
    frame = frame.sort_values("ds").reset_index(drop=True)
    x = design_matrix(frame["ds"], origin, span, holiday_days)
    known = frame["y"].notna().to_numpy()
    y = frame["y"].to_numpy(float)
    if not known.any():
        frame["yhat"] = np.nan
        frame["yhat_lower"] = np.nan
        frame["yhat_upper"] = np.nan
        return frame
    w = known.astype(float)
    scale = max(1.0, float(np.nanmax(np.abs(y[known]))))
    yk = np.where(known, y, 0.0)
    coef = _ridge(x, yk, w, 10.0)
    resid = yk - x @ coef
    mad = float(np.median(np.abs(resid[known]))) * 1.4826
    w = known * np.minimum(1.0, OUTLIER_Z * max(mad, 1e-9) / np.maximum(np.abs(resid), 1e-12)) ** 2
    penalty = max(10.0, (max(mad, 1e-9) / (CHANGEPOINT_PRIOR * scale)) ** 2)
    coef = _ridge(x, yk, w, penalty)
    yhat = x @ coef
    sigma = math.sqrt(float(w @ (yk - yhat) ** 2) / max(float(w.sum()) - 1.0, 1.0))
    ahead = np.maximum(0, (pd.to_datetime(frame["ds"]) - pd.Timestamp(last)).dt.days.to_numpy(float))
    half = _Z.get(interval, _Z[0.8]) * sigma * np.sqrt(1.0 + ahead / 30.0)
    frame["yhat"] = yhat
    frame["yhat_lower"] = yhat - half
    frame["yhat_upper"] = yhat + half
    return frame


def fit_forecast(series: DataFrame, holidays: DataFrame, horizon: int, by: Sequence[str] = (),
                 interval: float = 0.8) -> DataFrame:
    """Fit every series of (by..., ds, y) and predict its history plus ``horizon`` future days.

    Returns (by..., ds, y, yhat, yhat_lower, yhat_upper); y is NULL on future dates.
    """
    keys = list(by)
    by = keys or ["_series"]
    if not keys:
        series = series.withColumn("_series", F.lit(0))
    bounds = series.agg(F.min("ds").alias("lo"), F.max("ds").alias("hi")).first()
    origin, last = bounds["lo"], bounds["hi"]
    span = (last - origin).days
    holiday_days: dict[str, set] = {}
    for r in holidays.select("holiday", "ds").collect():
        holiday_days.setdefault(r["holiday"], set()).add(r["ds"])

    future_days = F.explode(F.sequence(F.lit(last + timedelta(days=1)), F.lit(last + timedelta(days=horizon))))
    future = series.select(*by).distinct().select(*by, future_days.alias("ds")).withColumn(
        "y", F.lit(None).cast("double"))
    frame = series.select(*by, "ds", F.col("y").cast("double")).unionByName(future)
    key_schema = ", ".join(f"{k} {t}" for k, t in frame.dtypes if k in by)
    schema = f"{key_schema}, ds DATE, y DOUBLE, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_one(pdf, origin, span, holiday_days, interval, last)
        return out[[*by, "ds", "y", "yhat", "yhat_lower", "yhat_upper"]]

    fitted = frame.groupBy(*by).applyInPandas(fit, schema)
    return fitted.select(*keys, "ds", "y", "yhat", "yhat_lower", "yhat_upper")
