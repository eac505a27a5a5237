"""Audience jobs against SQL, and results for rare segments, missing days and unreadable records."""

from datetime import date, datetime, timezone

import pytest

from conftest import check_against_sql
from tidemark.functions.studentized import qtukey
from tidemark.operators import stats
from tidemark.plans import experiments, product, retention
from tidemark.sources.sinks import recorded


@pytest.mark.parametrize("job, sql", [
    (product.growth_accounting, product.GROWTH_ACCOUNTING_SQL),
    (retention.messenger_retention, retention.MESSENGER_RETENTION_SQL),
    (retention.retention_by_source, retention.RETENTION_BY_SOURCE_SQL),
])
def test_audience_jobs_match_sql(spark, sf001, job, sql):
    assert check_against_sql(spark, job, sql, sf001)


def test_single_users_and_single_groups_give_null_statistics(spark):
    one = spark.createDataFrame([("x", 0, 1.5)], "segment string, arm int, v double")
    assert stats.mann_whitney(one, "v", "arm", 0, 1, ["segment"]).first()["z"] is None
    for rows in ([("a", 1.0), ("a", 2.0)], [("a", 1.0), ("b", 2.0)]):
        out = stats.anova_oneway(spark.createDataFrame(rows, "g string, v double"), "v", "g").first()
        assert out["f"] is None and out["p_value"] is None


def test_range_quantile_is_smooth_in_the_degrees_of_freedom():
    assert abs(qtukey(0.95, 3, 49_999.0) - qtukey(0.95, 3, 50_001.0)) < 1e-6
    assert abs(qtukey(0.95, 3, 10.0) - 3.877) < 2e-3


def test_feed_report_has_a_row_for_each_day(spark):
    at = [datetime(2026, 10, d, 12, tzinfo=timezone.utc) for d in (26, 30)]
    feed = spark.createDataFrame([(1, 5, "view", t) for t in at], "user_id long, post_id long, action string, time timestamp")
    rows = {r["event_date"]: r for r in product.feed_report_frame(feed, date(2026, 11, 1)).collect()}
    assert len(rows) == 8 and rows[date(2026, 10, 27)]["dau"] == 0 and rows[date(2026, 10, 27)]["ctr"] is None


def test_unreadable_record_is_an_error(spark, tmp_path):
    assert recorded(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        recorded(spark, str(tmp_path / "bad"), "a int").count()


def test_reload_of_dates_equals_a_full_load(spark, sf001):
    full = {tuple(r) for r in product.daily_slices_etl(spark, sf001).collect()}
    again = {tuple(r) for r in product.daily_slices_reload(spark, sf001).collect()}
    assert again == {r for r in full if r[0] in product.RELOADED_DATES} and again


def test_segment_bootstrap_brackets_the_observed_difference(spark, sf001):
    rows = experiments.bootstrap_ctr_by_segment(spark, sf001).collect()
    assert {r["dimension"] for r in rows} == {"os", "gender"}
    assert all(r["ci_low"] < r["observed_diff"] < r["ci_high"] for r in rows)
