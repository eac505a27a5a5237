"""UTC calendar helpers give the same answers whatever the session time zone is."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from tidemark.functions.timecols import bucket_start, epoch_seconds_date, hour_minute, utc_date


def test_utc_helpers_ignore_session_time_zone(spark):
    moments = [datetime(2026, 10, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
               datetime(2026, 11, 1, 0, 7, tzinfo=timezone.utc),
               datetime(1969, 12, 31, 23, 50, tzinfo=timezone.utc)]  # before the epoch: floors, not truncates
    df = spark.createDataFrame([(m, int(m.timestamp())) for m in moments], "ts TIMESTAMP, secs BIGINT")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            rows = df.select(utc_date("ts").alias("d"), epoch_seconds_date("secs").alias("e"),
                             F.unix_micros(bucket_start("ts", 15)).alias("b"), hour_minute("ts").alias("hm")).collect()
            results.append([tuple(r) for r in rows])
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
    d, e, b, hm = zip(*results[0])
    assert d == (date(2026, 10, 31), date(2026, 11, 1), date(1969, 12, 31)) == e
    assert hm == ("23:59", "00:07", "23:50")
    assert b[1] == int(datetime(2026, 11, 1, 0, 0, tzinfo=timezone.utc).timestamp()) * 1_000_000
