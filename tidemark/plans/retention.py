"""Retention jobs over ``registrations`` and ``logins``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY, epoch_seconds_date, utc_date, week_start

from tidemark.operators import retention as R
from tidemark.plans.common import load, publish

COHORT_ACTIVITY_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
s AS (SELECT (max(reg_ts) - 30 * 86400) - ((max(reg_ts) - 30 * 86400) % 86400) AS start FROM r),
l AS (SELECT DISTINCT uid, auth_ts FROM logins, s WHERE auth_ts >= start),
j AS (SELECT l.uid, l.auth_ts, r.reg_ts, CAST(floor((l.auth_ts - r.reg_ts) / 86400) AS INTEGER) AS period
      FROM l JOIN r ON l.uid = r.uid, s WHERE r.reg_ts >= s.start)
SELECT uid, auth_ts, CAST(to_timestamp(reg_ts) AT TIME ZONE 'UTC' AS DATE) AS cohort, period
FROM j WHERE period BETWEEN 0 AND 30
"""


def _inputs(spark, data_dir):
    return load(spark, data_dir, "registrations"), load(spark, data_dir, "logins")


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login in its user's daily registration cohort and elapsed-day period (last 30 days)."""
    regs, logins = _inputs(spark, data_dir)
    return R.cohort_activity(regs, logins, R.CohortSpec.of("daily")).drop("reg_ts")


CLASSIC_RETENTION_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
m AS (SELECT CAST(to_timestamp(max(reg_ts) - 15 * 7 * 86400) AT TIME ZONE 'UTC' AS DATE) AS d FROM r),
s AS (SELECT epoch(CAST(date_trunc('week', d) AS TIMESTAMP))::BIGINT AS start FROM m),
l AS (SELECT DISTINCT uid, auth_ts FROM logins, s WHERE auth_ts >= start),
j AS (SELECT l.uid, CAST(date_trunc('week', CAST(to_timestamp(r.reg_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort,
             CAST(floor((l.auth_ts - r.reg_ts) / (7 * 86400)) AS INTEGER) AS period
      FROM l JOIN r ON l.uid = r.uid, s WHERE r.reg_ts >= s.start),
c AS (SELECT cohort, period, count(DISTINCT uid) AS users FROM j WHERE period BETWEEN 0 AND 15 GROUP BY 1, 2)
SELECT c.cohort, c.period, c.users, c.users / b.users AS share
FROM c LEFT JOIN c b ON b.cohort = c.cohort AND b.period = 0
"""


def classic_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts: users active in exactly each 7-day period, and their share of period-0 users."""
    regs, logins = _inputs(spark, data_dir)
    activity = R.cohort_activity(regs, logins, R.CohortSpec.of("weekly"))
    return R.classic_retention(activity)


ROLLING_RETENTION_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
s AS (SELECT (max(reg_ts) - 30 * 86400) - ((max(reg_ts) - 30 * 86400) % 86400) AS start FROM r),
l AS (SELECT DISTINCT uid, auth_ts FROM logins, s WHERE auth_ts >= start),
j AS (SELECT l.uid, CAST(to_timestamp(r.reg_ts) AT TIME ZONE 'UTC' AS DATE) AS cohort,
             least(CAST(floor((l.auth_ts - r.reg_ts) / 86400) AS INTEGER), 30) AS period
      FROM l JOIN r ON l.uid = r.uid, s WHERE r.reg_ts >= s.start),
k AS (SELECT * FROM j WHERE period >= 0),
last AS (SELECT uid, cohort, max(period) AS last FROM k GROUP BY 1, 2),
p AS (SELECT cohort, unnest(range(0, 31)) AS period FROM (SELECT DISTINCT cohort FROM last)),
u AS (SELECT p.cohort, p.period::INTEGER AS period, count(l.uid) AS users FROM p
      JOIN last l ON l.cohort = p.cohort AND l.last >= p.period GROUP BY 1, 2),
b AS (SELECT cohort, count(DISTINCT uid) AS base FROM k WHERE period = 0 GROUP BY 1)
SELECT u.cohort, u.period, u.users, u.users / b.base AS share FROM u LEFT JOIN b USING (cohort) WHERE users > 0
"""


def rolling_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cohorts: users whose last login is in each period or later (capped at 30)."""
    regs, logins = _inputs(spark, data_dir)
    spec = R.CohortSpec.of("daily")
    activity = R.cohort_activity(regs, logins, spec, cap_at_horizon=True)
    return R.rolling_retention(activity, spec.horizon)


RETENTION_REPORT_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
m AS (SELECT CAST(to_timestamp(max(reg_ts) - 12 * 31 * 86400) AT TIME ZONE 'UTC' AS DATE) AS d,
             CAST(date_trunc('month', CAST(to_timestamp(max(reg_ts)) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS newest FROM r),
s AS (SELECT epoch(CAST(date_trunc('month', d) AS TIMESTAMP))::BIGINT AS start, newest FROM m),
l AS (SELECT DISTINCT uid, auth_ts FROM logins, s WHERE auth_ts >= start),
j AS (SELECT l.uid, CAST(date_trunc('month', CAST(to_timestamp(r.reg_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort,
             CAST(floor((l.auth_ts - r.reg_ts) / (31 * 86400)) AS INTEGER) AS period
      FROM l JOIN r ON l.uid = r.uid, s WHERE r.reg_ts >= s.start),
c AS (SELECT cohort, period, count(DISTINCT uid) AS users FROM j WHERE period BETWEEN 0 AND 12 GROUP BY 1, 2)
SELECT c.cohort, c.period, c.users, c.users / b.users AS share
FROM c LEFT JOIN c b ON b.cohort = c.cohort AND b.period = 0, s
WHERE c.period > 0 AND c.cohort <> s.newest
"""


def _monthly(spark, data_dir):
    """Monthly retention pieces: the long table, the cohort list and the newest cohort (left out of reports)."""
    regs, logins = _inputs(spark, data_dir)
    spec = R.CohortSpec.of("monthly")
    first = R.first_registrations(regs)
    latest = R.latest_registration(first)
    start = spec.start_of(latest)
    long = R.classic_retention(R.cohort_activity(regs, logins, spec, start=start))
    newest = datetime.fromtimestamp(latest, tz=timezone.utc).date().replace(day=1)
    cohorts = (first.where(F.col("reg_ts") >= start)
               .select(spec.cohort_of(epoch_seconds_date("reg_ts")).alias("cohort")).distinct())
    return long, cohorts, F.lit(newest), spec


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention (31-day periods 1..12), long form; also writes the matrix."""
    long, cohorts, newest, spec = _monthly(spark, data_dir)
    long = long.where(F.col("cohort") != newest)
    report = long.where(F.col("period") > 0)
    published = publish(spark, report, "retention_long")
    publish(spark, R.retention_matrix(long, cohorts.where(F.col("cohort") != newest), spec.horizon),
            "retention_matrix")
    return published


RETENTION_MATRIX_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
m AS (SELECT CAST(to_timestamp(max(reg_ts) - 12 * 31 * 86400) AT TIME ZONE 'UTC' AS DATE) AS d,
             CAST(date_trunc('month', CAST(to_timestamp(max(reg_ts)) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS newest FROM r),
s AS (SELECT epoch(CAST(date_trunc('month', d) AS TIMESTAMP))::BIGINT AS start, newest FROM m),
rr AS (SELECT r.uid, r.reg_ts, CAST(date_trunc('month', CAST(to_timestamp(r.reg_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort
       FROM r, s WHERE r.reg_ts >= s.start),
l AS (SELECT DISTINCT uid, auth_ts FROM logins, s WHERE auth_ts >= start),
j AS (SELECT l.uid, rr.cohort, CAST(floor((l.auth_ts - rr.reg_ts) / (31 * 86400)) AS INTEGER) AS period
      FROM l JOIN rr ON l.uid = rr.uid),
c AS (SELECT cohort, period, count(DISTINCT uid) AS users FROM j WHERE period BETWEEN 0 AND 12 GROUP BY 1, 2),
co AS (SELECT DISTINCT cohort FROM rr, s WHERE cohort <> s.newest),
z AS (SELECT co.cohort, coalesce(b.users, 0) AS cohort_size, b.users AS base FROM co LEFT JOIN c b ON b.cohort = co.cohort AND b.period = 0)
SELECT z.cohort, z.cohort_size,
""" + ",\n".join(
    f"  (SELECT c.users FROM c WHERE c.cohort = z.cohort AND c.period = {p}) / z.base AS p{p}" for p in range(1, 13)
) + "\nFROM z"


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide monthly retention: a row per cohort (except the newest) with shares of periods 1..12."""
    long, cohorts, newest, spec = _monthly(spark, data_dir)
    return R.retention_matrix(long, cohorts.where(F.col("cohort") != newest), spec.horizon)


PERSISTENT_USERS_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
l AS (SELECT DISTINCT uid, auth_ts FROM logins),
j AS (SELECT l.uid, r.reg_ts, l.auth_ts, CAST(floor((l.auth_ts - r.reg_ts) / (31 * 86400)) AS INTEGER) AS period
      FROM l JOIN r USING (uid))
SELECT uid, CAST(date_trunc('month', CAST(to_timestamp(min(reg_ts)) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort,
       count(*) AS logins, min(period) AS first_period, max(period) AS last_period
FROM j WHERE period >= 12 GROUP BY uid
"""


def persistent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users still logging in from the twelfth 31-day period after registration on."""
    regs, logins = _inputs(spark, data_dir)
    return R.persistent_users(regs, logins)


RETENTION_BY_SOURCE_SQL = """
WITH r AS (SELECT uid, min(reg_ts) AS reg_ts FROM registrations GROUP BY 1),
m AS (SELECT CAST(to_timestamp(max(reg_ts) - 15 * 7 * 86400) AT TIME ZONE 'UTC' AS DATE) AS d FROM r),
s AS (SELECT epoch(CAST(date_trunc('week', d) AS TIMESTAMP))::BIGINT AS start FROM m),
j AS (SELECT l.uid, a.source, CAST(floor((l.auth_ts - r.reg_ts) / (7 * 86400)) AS INTEGER) AS period,
             CAST(date_trunc('week', CAST(to_timestamp(r.reg_ts) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS cohort
      FROM logins l JOIN r ON l.uid = r.uid LEFT JOIN account_sources a ON a.uid = l.uid, s
      WHERE r.reg_ts >= s.start AND l.auth_ts >= s.start),
c AS (SELECT cohort, source, period, count(DISTINCT uid) AS users FROM j WHERE period BETWEEN 0 AND 15 GROUP BY 1, 2, 3)
SELECT c.cohort, c.source, c.period, c.users, c.users / b.users AS share
FROM c LEFT JOIN c b ON b.cohort = c.cohort AND b.source IS NOT DISTINCT FROM c.source AND b.period = 0
"""


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohort retention split by the source that brought each account; accounts without one are a group."""
    regs, logins = _inputs(spark, data_dir)
    activity = R.cohort_activity(regs, logins, R.CohortSpec.of("weekly"))
    sources = load(spark, data_dir, "account_sources").select("uid", "source")
    users = activity.join(sources, "uid", "left").groupBy("cohort", "source", "period").agg(F.count_distinct("uid").alias("users"))
    base = F.max(F.when(F.col("period") == 0, F.col("users"))).over(Window.partitionBy("cohort", "source"))
    return users.select("cohort", "source", "period", "users", F.try_divide("users", base).alias("share"))


MESSENGER_RETENTION_SQL = """
WITH s AS (SELECT user_id, min(time) AS start FROM message_actions GROUP BY 1),
j AS (SELECT m.user_id, CAST(date_trunc('week', timezone('UTC', s.start)) AS DATE) AS cohort,
             CAST(floor((epoch_us(m.time) - epoch_us(s.start)) / (7 * 86400 * 1000000.0)) AS INTEGER) AS period
      FROM message_actions m JOIN s USING (user_id)),
c AS (SELECT cohort, period, count(DISTINCT user_id) AS users FROM j GROUP BY 1, 2)
SELECT c.cohort, c.period, c.users, c.users / b.users AS share FROM c JOIN c b ON b.cohort = c.cohort AND b.period = 0
"""


def messenger_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classic retention of messenger senders by the week of the first message they sent."""
    sent = load(spark, data_dir, "message_actions").select("user_id", F.unix_micros("time").alias("at"), utc_date("time").alias("day"))
    starts = sent.groupBy("user_id").agg(F.min("at").alias("start"), week_start(F.min("day")).alias("cohort"))
    period = F.floor((F.col("at") - F.col("start")) / (7 * MICROS_PER_DAY)).cast("int")
    return R.classic_retention(sent.join(starts, "user_id").select(F.col("user_id").alias("uid"), "cohort", period.alias("period")))
