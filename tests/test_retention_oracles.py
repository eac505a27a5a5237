"""Retention jobs against plain-SQL statements, plus the small hand-worked case."""

from datetime import date, datetime, timezone

import pytest

from tests.conftest import check_against_sql
from tidemark.operators import retention as R
from tidemark.plans import retention as RP

CASES = [
    (RP.cohort_activity, RP.COHORT_ACTIVITY_SQL),
    (RP.classic_retention, RP.CLASSIC_RETENTION_SQL),
    (RP.rolling_retention, RP.ROLLING_RETENTION_SQL),
    (RP.retention_report, RP.RETENTION_REPORT_SQL),
    (RP.retention_matrix, RP.RETENTION_MATRIX_SQL),
    (RP.persistent_users, RP.PERSISTENT_USERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, query, sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(spark, query, sql, odd_dir)


def _ts(day, hour):
    return int(datetime(2020, 1, day, hour, tzinfo=timezone.utc).timestamp())


def test_hand_worked_daily_case(spark):
    regs = spark.createDataFrame([(_ts(1, 10), 1), (_ts(1, 12), 2), (_ts(1, 23), 3)], "reg_ts BIGINT, uid BIGINT")
    logins = spark.createDataFrame(
        [(_ts(1, 10), 1), (_ts(2, 9), 1), (_ts(2, 11), 1), (_ts(1, 12), 2), (_ts(3, 12), 2), (_ts(6, 12), 2),
         (_ts(1, 9), 1)],  # the last login precedes registration and must be ignored
        "auth_ts BIGINT, uid BIGINT")
    spec = R.CohortSpec.of("daily", 2)
    start = _ts(1, 0)
    activity = R.cohort_activity(regs, logins, spec, start=start)
    periods = sorted((r.uid, r.period) for r in activity.collect())
    assert periods == [(1, 0), (1, 0), (1, 1), (2, 0), (2, 2)]
    classic = {r.period: (r.users, r.share) for r in R.classic_retention(activity).collect()}
    assert classic == {0: (2, 1.0), 1: (1, 0.5), 2: (1, 0.5)}
    capped = R.cohort_activity(regs, logins, spec, start=start, cap_at_horizon=True)
    rolling = {r.period: r.users for r in R.rolling_retention(capped, 2).collect()}
    assert rolling == {0: 2, 1: 2, 2: 1}
    assert all(r.cohort == date(2020, 1, 1) for r in activity.collect())
