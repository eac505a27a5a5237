"""Which active users will fall silent, learnt from earlier windows of the same logs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date

FEATURES = ["active_days", "last_fortnight", "last_week", "silent_days"]


def window_features(days: DataFrame, cuts: list[int], history: int = 28, horizon: int = 14) -> DataFrame:
    """One row per user and cut with activity in the ``history`` days before it, from ``days (user_id, day)``.

    All but ``churned`` (no activity in the ``horizon`` days from the cut on)
    looks only at days before the cut.
    """
    at = F.explode(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: (F.col("day") >= c - history) & (F.col("day") < c + horizon))).alias("cut")
    before = F.col("cut") - F.col("day")
    return (days.select("user_id", "day", at).groupBy("user_id", "cut").agg(
        F.count_if(before > 0).alias("active_days"), F.count_if((before > 0) & (before <= 14)).alias("last_fortnight"),
        F.count_if((before > 0) & (before <= 7)).alias("last_week"), F.min(F.when(before > 0, before)).alias("silent_days"),
        (F.count_if(before <= 0) == 0).alias("churned")).where("active_days > 0"))


def churn_scores(feed: DataFrame, messages: DataFrame, history: int = 28, horizon: int = 14, windows: int = 3) -> DataFrame:
    """(user_id, active_days, probability, churned) for users active in the ``history`` days before the last ``horizon`` days.

    The model learns from the same question asked ``horizon`` days earlier,
    and again before that, so the outcome of the last days reaches no
    probability.  Windows need a whole history; a log too short for one uses
    what there is before, and one without any earlier outcome gives 0.5.
    """
    days = feed.select("user_id", utc_date("time").alias("d")).union(messages.select("user_id", utc_date("time"))).distinct().select(
        "user_id", F.unix_date("d").alias("day")).persist()
    first, last = days.agg(F.min("day"), F.max("day")).first()
    schema = "user_id BIGINT, active_days BIGINT, probability DOUBLE, churned BOOLEAN"
    if last is None:
        return feed.sparkSession.createDataFrame([], schema)
    now = last - horizon + 1
    earlier = [now - i * horizon for i in range(1, windows + 1) if now - i * horizon > first]
    whole = [c for c in earlier if c - history >= first] or earlier[:1]
    table = window_features(days, [now, *whole], history, horizon)
    scored = table.where(F.col("cut") == now)
    # Counts of equal rows, in a fixed order, so that the fit does not depend on how the log is stored.
    counts = (table.where(F.col("cut") < now).groupBy(*FEATURES, "churned").agg(F.count(F.lit(1)).cast("double").alias("n"))
              .withColumn("label", F.col("churned").cast("double")).coalesce(1).sortWithinPartitions(*FEATURES, "churned"))
    probability = F.lit(0.5)
    if not counts.isEmpty():
        model = LogisticRegression(weightCol="n", regParam=1e-4, tol=1e-9, maxIter=200).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(counts))
        score = F.lit(float(model.intercept))
        for name, weight in zip(FEATURES, model.coefficients):
            score = score + float(weight) * F.col(name)
        probability = F.round(1 / (1 + F.exp(-score)), 9)
    return scored.select("user_id", "active_days", probability.alias("probability"), "churned")
