"""Feed and messenger jobs against plain-SQL statements of what they compute."""

import pytest

from tests.conftest import check_against_sql
from tidemark.plans import product as P

CASES = [
    (P.user_activity, P.USER_ACTIVITY_SQL),
    (P.message_activity, P.MESSAGE_ACTIVITY_SQL),
    (P.feed_kpis, P.FEED_KPIS_SQL),
    (P.messenger_kpis, P.MESSENGER_KPIS_SQL),
    (P.kpi_period_change, P.KPI_PERIOD_CHANGE_SQL),
    (P.active_users_by_platform, P.ACTIVE_USERS_BY_PLATFORM_SQL),
    (P.new_users_by_source, P.NEW_USERS_BY_SOURCE_SQL),
    (P.top_posts_daily, P.TOP_POSTS_DAILY_SQL),
    (P.interval_metrics, P.INTERVAL_METRICS_SQL),
    (P.daily_slices_etl, P.DAILY_SLICES_SQL),
    (P.feed_daily_report, P.FEED_DAILY_REPORT_SQL),
    (P.alert_scan, P.ALERT_SCAN_SQL),
    (P.sigma_anomalies, P.SIGMA_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, query, sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(spark, query, sql, odd_dir)
