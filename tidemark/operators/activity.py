"""What users do over both logs: sessions, rolling audiences and the first steps of new users.

All functions take ``actions (user_id, time, ...)``: feed rows and sent
messages.  Rows without a user or a time are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import MICROS_PER_DAY, MICROS_PER_SECOND, bucket_start, utc_date, week_start
from tidemark.operators.frames import date_bounds, fill_calendar, safe_div

#: Steps of the activation funnel, in order.
STEPS = ("joined", "viewed", "liked", "wrote", "returned")


def all_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs as (user_id, time, source, action); a sent message has the action ``write``."""
    rows = feed.select("user_id", "time", "source", "action").unionAll(messages.select("user_id", "time", "source", F.lit("write")))
    return rows.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())


def sessions(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(user_id, started_at, ended_at, actions): runs of a user's actions with at most ``gap_minutes`` between two.

    Actions within one stretch of the clock of that length always belong
    together, so they are summed up first: the window over a user then sees
    48 rows a day at most, however busy the user is.
    """
    stretches = actions.groupBy("user_id", bucket_start("time", gap_minutes).alias("stretch")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    opens = F.coalesce(pause > gap_minutes * 60 * MICROS_PER_SECOND, F.lit(True)).cast("int")
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("actions")).drop("session")


def rolling_users(actions: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Distinct users of the last so many dates, for every date and each of ``windows``; NULL before a window is full.

    A user enters a window's count on an active date and leaves it when the
    window has passed without another one.  Only these changes are added up,
    so no user-date is repeated for each date that it counts on.
    """
    days = actions.select("user_id", utc_date("time").alias("event_date")).distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    changes = days.withColumn("following", following).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), day.alias("event_date"), F.lit(change).alias("change"))
        for name, n in windows.items()
        for day, change in ((F.col("event_date"), 1), (F.least("following", F.date_add("event_date", n)), -1))])).alias("c")).select("c.*")
    per_date = changes.groupBy("event_date").agg(
        F.count_if(F.col("change") == 1).alias("active"),
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("change"))), F.lit(0)).alias(name) for name in windows]).persist()
    first, last = date_bounds(per_date.where("active > 0"), "event_date")
    so_far = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = lambda n: F.date_sub("event_date", n - 1) >= F.lit(first).cast("date")
    return fill_calendar(per_date, "event_date", [], list(windows), first, last).select(
        "event_date", *[F.sum(name).over(so_far).alias(name) for name in windows]).select(
        "event_date", *[F.when(full(n), F.col(name)).alias(name) for name, n in windows.items()])


def activation_steps(actions: DataFrame) -> DataFrame:
    """How many new users of each joining week and source get through ``STEPS`` in their first two weeks.

    Actions are summed up per user and date.  That is enough to tell exactly
    whether a user came back in the second week: a date's first or last
    action lies in that week if any does, as the week is longer than a date.
    """
    at = F.unix_micros("time")
    latest = actions.agg(F.max(at)).first()[0]
    first_of = lambda action: F.min(F.when(F.col("action") == action, at))
    daily = actions.groupBy("user_id", utc_date("time").alias("event_date")).agg(
        F.min(F.struct(at.alias("at"), F.col("source").isNull().alias("unknown"), "source")).alias("first"), F.max(at).alias("last"),
        first_of("view").alias("view"), first_of("like").alias("like"), first_of("write").alias("write"))
    daily = daily.withColumn("start", F.min("first").over(Window.partitionBy("user_id")))
    week, two_weeks = (F.col("start.at") + days * MICROS_PER_DAY for days in (7, 14))
    soon = lambda action: F.coalesce(F.min(action) < F.first(week), F.lit(False))
    users = daily.groupBy("user_id").agg(
        F.first("start").alias("start"), F.lit(True).alias("joined"), soon("view").alias("viewed"), soon("like").alias("liked"),
        soon("write").alias("wrote"), F.bool_or((F.col("last") >= week) & (F.col("first.at") < two_weeks)).alias("returned"))
    users = users.where(two_weeks <= F.lit(latest).cast("long"))
    passed, counts = F.lit(True), []
    for name in STEPS:
        passed = passed & F.col(name)
        counts.append(F.count_if(passed).alias(name))
    cohorts = users.groupBy(week_start(utc_date(F.timestamp_micros("start.at"))).alias("cohort"), F.col("start.source").alias("source")).agg(*counts)
    steps = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("name"), F.col(name).alias("users"), safe_div(F.col(name), F.col("joined")).alias("share_of_joined"),
                 (safe_div(F.col(name), F.col(STEPS[i - 1])) if i else F.lit(None).cast("double")).alias("share_of_previous"))
        for i, name in enumerate(STEPS)])).alias("s")
    return cohorts.select("cohort", "source", steps).select("cohort", "source", "s.*")
