"""The additive forecast recovers a planted series and honours its row laws."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.operators.timeseries import fit_forecast


def test_planted_trend_week_and_holiday(spark):
    rng = np.random.default_rng(4)
    start = date(2024, 1, 1)
    rows, hol = [], []
    for d in range(400):
        day = start + timedelta(days=d)
        y = 100 + 0.2 * d + 15 * (day.weekday() >= 5) + rng.normal(0, 2)
        if d % 91 == 50:  # a made-up promotion day with a strong effect
            y += 60
            hol.append((day, "promo"))
        if d in (200, 201, 202):  # a made-up collection outage
            y = 0
        rows.append((day, float(y)))
    series = spark.createDataFrame(rows, "ds DATE, y DOUBLE")
    holidays = spark.createDataFrame(hol + [(start + timedelta(days=450), "promo")], "ds DATE, holiday STRING")
    out = fit_forecast(series, holidays, 60).toPandas().sort_values("ds")
    future = out[out["y"].isna()]
    past = out[out["y"].notna()]
    assert len(future) == 60 and len(out) == 460
    truth = np.array([100 + 0.2 * (400 + i) + 15 * ((start + timedelta(days=400 + i)).weekday() >= 5)
                      for i in range(60)])
    truth[50] += 60  # the promotion inside the horizon
    assert np.abs(future["yhat"].to_numpy() - truth).mean() < 4.0
    assert ((out["yhat_lower"] <= out["yhat"]) & (out["yhat"] <= out["yhat_upper"])).all()
    width = out["yhat_upper"] - out["yhat_lower"]
    assert width[out["y"].isna()].mean() > width[out["y"].notna()].mean()
