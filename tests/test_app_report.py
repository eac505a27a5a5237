"""The whole-app daily report against pandas brute force on the same logs."""

from datetime import date, timedelta

import pandas as pd
import pytest

from tidemark.plans import product as P


def test_app_report_metrics(spark, sf001):
    as_of = date(2026, 11, 1)
    got = {(r.event_date, r.metric): r for r in P.app_daily_report(spark, sf001, as_of).collect()}
    f = pd.read_parquet(f"{sf001}/feed_actions.parquet").drop_duplicates()
    m = pd.read_parquet(f"{sf001}/message_actions.parquet").drop_duplicates()
    for df in (f, m):
        df["d"] = df["time"].dt.tz_convert("UTC").dt.date
    first = as_of - timedelta(days=8)
    days = [first + timedelta(days=i) for i in range(8)]
    assert {d for d, _ in got} == set(days)
    look = as_of - timedelta(days=90)
    rows = pd.concat([f[["user_id", "time", "source", "d"]], m[["user_id", "time", "source", "d"]]])
    rows = rows[(rows.d >= look) & (rows.d < as_of)].sort_values(["user_id", "time", "source"])
    firsts = rows.drop_duplicates("user_id")
    for d in days:
        fd, md = f[f.d == d], m[m.d == d]
        assert got[(d, "feed_dau")].value == fd.user_id.nunique()
        assert got[(d, "senders")].value == md.user_id.nunique()
        assert got[(d, "messages")].value == len(md)
        assert got[(d, "total_events")].value == len(fd) + len(md)
        ios = pd.concat([fd[fd.os == "iOS"].user_id, md[md.os == "iOS"].user_id]).nunique()
        assert got[(d, "app_dau_ios")].value == ios
        assert got[(d, "app_dau")].value == pd.concat([fd.user_id, md.user_id]).nunique()
        assert got[(d, "new_users")].value == int((firsts.d == d).sum())
        assert got[(d, "new_users_ads")].value == int(((firsts.d == d) & (firsts.source == "ads")).sum())
        prev = d - timedelta(days=1)
        pf = f[f.d == prev].user_id.nunique()
        expected = None if pf == 0 else (fd.user_id.nunique() - pf) / pf
        assert got[(d, "feed_dau")].day_change == pytest.approx(expected)
