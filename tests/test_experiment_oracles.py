"""Experiment and categorical jobs against plain-SQL statements of what they compute."""

import pytest

from tests.conftest import check_against_sql, duck_query
from tidemark.plans import experiments as E
from tidemark.plans import statistics as T

CASES = [
    (E.unit_metrics, E.UNIT_METRICS_SQL),
    (E.group_ctr, E.GROUP_CTR_SQL),
    (E.smoothed_ctr, E.SMOOTHED_CTR_SQL),
    (E.linearize_units, E.LINEARIZE_UNITS_SQL),
    (E.prob_superiority, E.PROB_SUPERIORITY_SQL),
    (E.variant_summary, E.VARIANT_SUMMARY_SQL),
    (T.crosstab_margins, T.CROSSTAB_MARGINS_SQL),
    (T.odds_by_level, T.ODDS_BY_LEVEL_SQL),
    (T.mosaic_shares, T.MOSAIC_SHARES_SQL),
    (T.chi2_residuals, T.CHI2_RESIDUALS_SQL),
    (T.max_residual_cell, T.MAX_RESIDUAL_CELL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    check_against_sql(spark, query, sql, sf001)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    check_against_sql(spark, query, sql, odd_dir)


def test_anova_sums_of_squares_match_sql(spark, sf001):
    got = T.anova_oneway(spark, sf001).first()
    (k, n, ssb, ssw), = duck_query(sf001, T.ANOVA_ONEWAY_SQL)[0]
    assert (got["k"], got["n"]) == (k, n)
    assert got["ss_between"] == pytest.approx(ssb, rel=1e-9)
    assert got["ss_within"] == pytest.approx(ssw, rel=1e-9)


def test_bucket_laws(spark, sf001):
    buckets = E.bucket_ctr(spark, sf001).collect()
    groups = {r.exp_group: r for r in E.group_ctr(spark, sf001).collect()}
    per_group = {}
    for r in buckets:
        agg = per_group.setdefault(r.exp_group, [0, 0])
        agg[0] += r.likes
        agg[1] += r.views
        assert 0 <= r.bucket < 50
    units = E.units(spark, sf001).groupBy("exp_group").sum("likes", "views").collect()
    for row in units:
        assert per_group[row.exp_group] == [row["sum(likes)"], row["sum(views)"]]
    assert set(per_group) == set(groups)
