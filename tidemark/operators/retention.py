"""Cohort retention from registrations and logins (epoch seconds, UTC).

A cohort is a calendar bucket of the registration time (day, Monday-week or
month); a period is whole elapsed time since the user's own registration,
``floor((auth_ts - reg_ts) / period_length)``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import SECONDS_PER_DAY, epoch_seconds_date, floor_periods, month_start, week_start


@dataclass(frozen=True)
class CohortSpec:
    """How cohorts and periods are cut: daily (1 day, n=30), weekly (7, 15) or monthly (31, 12)."""

    kind: str
    period_days: int
    horizon: int

    @staticmethod
    def of(kind: str, horizon: int | None = None) -> "CohortSpec":
        days, default_n = {"daily": (1, 30), "weekly": (7, 15), "monthly": (31, 12)}[kind]
        return CohortSpec(kind, days, default_n if horizon is None else horizon)

    def cohort_of(self, reg_date):
        if self.kind == "daily":
            return reg_date
        if self.kind == "weekly":
            return week_start(reg_date)
        return month_start(reg_date)

    def start_of(self, latest_reg_ts: int) -> int:
        """Default start: latest registration minus ``horizon`` periods, floored to the cohort boundary."""
        moment = datetime.fromtimestamp(latest_reg_ts, tz=timezone.utc) - timedelta(days=self.horizon * self.period_days)
        day = moment.date()
        if self.kind == "weekly":
            day = day - timedelta(days=day.weekday())
        elif self.kind == "monthly":
            day = day.replace(day=1)
        return int(datetime(day.year, day.month, day.day, tzinfo=timezone.utc).timestamp())


def first_registrations(registrations: DataFrame) -> DataFrame:
    """One row per uid with its earliest registration time."""
    return registrations.groupBy("uid").agg(F.min("reg_ts").alias("reg_ts"))


def latest_registration(regs: DataFrame) -> int | None:
    return regs.agg(F.max("reg_ts")).first()[0]


def cohort_activity(registrations: DataFrame, logins: DataFrame, spec: CohortSpec, start: int | None = None,
                    cap_at_horizon: bool = False) -> DataFrame:
    """One row per distinct (uid, auth_ts) of a registered user: cohort and period.

    Registrations and logins before ``start`` are ignored (default: see
    ``CohortSpec.start_of``).  Periods below 0 are dropped; periods above the
    horizon are dropped, or counted as the horizon when ``cap_at_horizon``.
    """
    regs = first_registrations(registrations)
    if start is None:
        latest = latest_registration(regs)
        start = spec.start_of(latest) if latest is not None else 0
    regs = regs.where(F.col("reg_ts") >= start)
    logs = logins.where(F.col("auth_ts") >= start).select("uid", "auth_ts").distinct()
    joined = logs.join(regs, "uid", "inner")
    period = floor_periods(F.col("auth_ts"), F.col("reg_ts"), spec.period_days)
    joined = joined.withColumn("period", period).where(F.col("period") >= 0)
    if cap_at_horizon:
        joined = joined.withColumn("period", F.least(F.col("period"), F.lit(spec.horizon)))
    else:
        joined = joined.where(F.col("period") <= spec.horizon)
    cohort = spec.cohort_of(epoch_seconds_date(F.col("reg_ts")))
    return joined.select("uid", "auth_ts", cohort.alias("cohort"), "period", "reg_ts")


def classic_retention(activity: DataFrame) -> DataFrame:
    """Distinct users active in exactly each period, and their share of the cohort's period-0 users."""
    users = activity.groupBy("cohort", "period").agg(F.count_distinct("uid").alias("users"))
    base = users.where(F.col("period") == 0).select("cohort", F.col("users").alias("_base"))
    out = users.join(base, "cohort", "left")
    return out.select("cohort", "period", "users", F.try_divide(F.col("users"), F.col("_base")).alias("share"))


def rolling_retention(activity_capped: DataFrame, horizon: int) -> DataFrame:
    """Users whose last period is at or after each period, and their share of period-0 users.

    Users are counted once by their last period; a per-cohort spine of
    periods 0..horizon then takes the reverse running sum.
    """
    last = activity_capped.groupBy("uid", "cohort").agg(F.max("period").alias("last"))
    by_last = last.groupBy("cohort", "last").agg(F.count(F.lit(1)).alias("_n"))
    spine = by_last.select("cohort").distinct().select(
        "cohort", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("period"))
    counts = spine.join(by_last.withColumnRenamed("last", "period"), ["cohort", "period"], "left").fillna(0, ["_n"])
    later = Window.partitionBy("cohort").orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, 0)
    rolled = counts.withColumn("users", F.sum("_n").over(later)).where(F.col("users") > 0)
    base = (activity_capped.where(F.col("period") == 0).groupBy("cohort")
            .agg(F.count_distinct("uid").alias("_base")))
    out = rolled.join(base, "cohort", "left")
    return out.select("cohort", "period", "users", F.try_divide(F.col("users"), F.col("_base")).alias("share"))


def retention_matrix(long: DataFrame, cohorts: DataFrame, horizon: int) -> DataFrame:
    """Wide table: one row per cohort, ``cohort_size`` (period-0 users) and a share column per period."""
    sizes = long.where(F.col("period") == 0).select("cohort", F.col("users").alias("cohort_size"))
    wide = (long.where(F.col("period") >= 1).groupBy("cohort")
                .pivot("period", list(range(1, horizon + 1))).agg(F.first("share")))
    out = cohorts.join(sizes, "cohort", "left").join(wide, "cohort", "left").fillna(0, ["cohort_size"])
    return out.select("cohort", F.col("cohort_size").cast("long"),
                      *[F.col(str(p)).cast("double").alias(f"p{p}") for p in range(1, horizon + 1)])


def persistent_users(registrations: DataFrame, logins: DataFrame, period_days: int = 31, min_period: int = 12) -> DataFrame:
    """Users with logins at or after ``min_period``: how many, and the first and last such period."""
    regs = first_registrations(registrations)
    logs = logins.select("uid", "auth_ts").distinct().join(regs, "uid", "inner")
    logs = logs.withColumn("period", floor_periods(F.col("auth_ts"), F.col("reg_ts"), period_days)).where(
        F.col("period") >= min_period)
    return logs.groupBy("uid").agg(
        month_start(epoch_seconds_date(F.min("reg_ts"))).alias("cohort"),
        F.count(F.lit(1)).alias("logins"), F.min("period").alias("first_period"), F.max("period").alias("last_period"))
