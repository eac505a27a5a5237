"""Install forecasting jobs: the daily device series, a 90-day forecast and its holdout check."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.frames import date_bounds
from tidemark.operators.timeseries import fit_forecast
from tidemark.plans.business import daily_devices_frame
from tidemark.plans.common import load, publish


def device_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ds, y): distinct installing devices per UTC date, zero-filled between the first and last date."""
    daily = daily_devices_frame(load(spark, data_dir, "installs", distinct=True))
    return daily.where(F.col("source") == "all").select("ds", F.col("devices").alias("y"))


def install_forecast(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Forecast of daily installing devices for ``horizon`` days after the data, exported to a table."""
    series = device_series(spark, data_dir)
    fc = fit_forecast(series, load(spark, data_dir, "holidays"), horizon)
    out = fc.select("ds", F.col("y").cast("long").alias("y"), "yhat", "yhat_lower", "yhat_upper")
    return publish(spark, out, "install_forecast")


def install_forecast_by_source(spark: SparkSession, data_dir: str, horizon: int = 90) -> DataFrame:
    """Forecast of daily installing devices of each acquisition source, none below 0, exported to a table.

    Every source has every date from the first installation of any to
    ``horizon`` days after the last, and a model of its own.
    """
    installs = load(spark, data_dir, "installs").select("source", "device_id", utc_date("installation_date").alias("ds")).where(F.col("ds").isNotNull())
    devices = installs.groupBy("source", "ds").agg(F.count_distinct("device_id").alias("y")).persist()
    first, last = date_bounds(devices, "ds")
    if first is None:
        return publish(spark, devices.select("source", "ds", "y", *[F.lit(0.0).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")]), "install_forecast_by_source")
    quiet = devices.select("source").distinct().select("source", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("ds"), F.lit(0).cast("long").alias("y"))
    series = devices.unionByName(quiet).groupBy("source", "ds").agg(F.sum("y").alias("y"))
    fc = fit_forecast(series, load(spark, data_dir, "holidays"), horizon, ["source"])
    return publish(spark, fc.select("source", "ds", F.col("y").cast("long").alias("y"), *[
        F.greatest(F.lit(0.0), F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")]), "install_forecast_by_source")


def install_forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 30) -> DataFrame:
    """Fit without the last ``holdout`` days, forecast them, and report MAE and MAPE."""
    series = device_series(spark, data_dir)
    last = series.agg(F.max("ds")).first()[0]
    cut = last - timedelta(days=holdout - 1)
    train = series.where(F.col("ds") < F.lit(cut))
    fc = fit_forecast(train, load(spark, data_dir, "holidays"), holdout)
    held = series.where(F.col("ds") >= F.lit(cut)).join(fc.select("ds", "yhat"), "ds", "inner")
    err = F.col("y") - F.col("yhat")
    return held.agg(F.lit(holdout).alias("holdout_days"), F.min("ds").alias("first_holdout"),
                    F.avg(F.abs(err)).alias("mae"),
                    F.avg(F.when(F.col("y") > 0, F.abs(100.0 * err / F.col("y")))).alias("mape"))
