"""Side-data jobs against plain-SQL statements of what they compute."""

import pytest

from tests.conftest import check_against_sql
from tidemark.plans import business as B
from tidemark.plans import product as P

CASES = [
    (B.revenue_segments, B.REVENUE_SEGMENTS_SQL),
    (B.monetization_metrics, B.MONETIZATION_METRICS_SQL),
    (B.revenue_tail_comparison, B.REVENUE_TAIL_COMPARISON_SQL),
    (B.coupon_redemption_report, B.COUPON_REDEMPTION_REPORT_SQL),
    (B.ad_campaign_report, B.AD_CAMPAIGN_REPORT_SQL),
    (B.listing_price_report, B.LISTING_PRICE_REPORT_SQL),
    (B.listing_verification_counts, B.LISTING_VERIFICATION_COUNTS_SQL),
    (B.neighbourhood_experience_matrix, B.NEIGHBOURHOOD_EXPERIENCE_MATRIX_SQL),
    (B.listing_price_by_year, B.LISTING_PRICE_BY_YEAR_SQL),
    (B.daily_unique_devices, B.DAILY_UNIQUE_DEVICES_SQL),
    (B.install_anomalies, B.INSTALL_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, query, sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(spark, query, sql, odd_dir)
