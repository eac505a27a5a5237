"""Contingency tables and the tests on them, in long form (row level, column level, n)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.functions.special import log_choose


def with_overall_stratum(df: DataFrame, stratum: str, overall: str = "all") -> DataFrame:
    """Each row once under its own stratum and once under ``overall`` (column ``stratum``, text)."""
    return df.withColumn("stratum", F.explode(F.array(F.lit(overall), F.col(stratum).cast("string"))))


def cell_counts(df: DataFrame, row: str, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Observed counts per (by..., row_level, col_level) for the levels present in each ``by`` group,
    empty cells included as zeros.

    The grid is the product of each group's row levels and column levels;
    both level lists are categorical (small), and the product is built per
    group by joining the two level tables on the group key.
    """
    by = list(by)
    counts = df.groupBy(*by, F.col(row).cast("string").alias("row_level"),
                        F.col(col).cast("string").alias("col_level")).agg(F.count(F.lit(1)).alias("observed"))
    if by:
        rows = counts.select(*by, "row_level").distinct()
        cols = counts.select(*by, "col_level").distinct()
        grid = rows.join(cols, by, "inner")
    else:
        grid = counts.sparkSession.range(1).select(
            F.explode(_level_array(counts, "row_level")).alias("row_level"),
        ).select("row_level", F.explode(_level_array(counts, "col_level")).alias("col_level"))
    return grid.join(counts, by + ["row_level", "col_level"], "left").fillna(0, ["observed"])


def levels(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values of a categorical column (a model-sized list)."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def _level_array(df: DataFrame, col: str):
    return F.array(*[F.lit(v) for v in levels(df, col)])


def expected_counts(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add row/column totals, N and expected = row total * column total / N."""
    by = list(by)
    rt = Window.partitionBy(*by, "row_level")
    ct = Window.partitionBy(*by, "col_level")
    nt = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    out = (cells.withColumn("row_total", F.sum("observed").over(rt))
                .withColumn("col_total", F.sum("observed").over(ct))
                .withColumn("n", F.sum("observed").over(nt)))
    return out.withColumn("expected", F.col("row_total") * F.col("col_total") / F.col("n"))


def chi2_independence(df: DataFrame, row: str, col: str, by: Sequence[str] = (), correction: bool = True) -> DataFrame:
    """Pearson chi-square test of independence per ``by`` group; Yates correction when df = 1."""
    by = list(by)
    cells = expected_counts(cell_counts(df, row, col, by), by)
    g = cells.groupBy(*by).agg(
        F.first("n").alias("n"), F.count_distinct("row_level").alias("_r"), F.count_distinct("col_level").alias("_c"),
        F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("_plain"),
        F.sum(F.greatest(F.lit(0.0), F.abs(F.col("observed") - F.col("expected")) - 0.5) ** 2
              / F.col("expected")).alias("_yates"),
        F.min("expected").alias("min_expected"))
    g = g.withColumn("df", ((F.col("_r") - 1) * (F.col("_c") - 1)).cast("long"))
    chi2 = F.when((F.col("df") == 1) & F.lit(correction), F.col("_yates")).otherwise(F.col("_plain"))
    g = g.withColumn("chi2", chi2).withColumn("p_value", dist.chi2_sf(F.col("chi2"), F.col("df")))
    return g.where(F.col("df") >= 1).select(*by, "n", "chi2", "df", "p_value", "min_expected")


def chi2_goodness_of_fit(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Goodness of fit of observed counts to expected shares.

    ``counts`` has (by..., level, observed, weight); expected = N * weight / sum(weight).
    """
    by = list(by)
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    e = counts.withColumn("expected", F.sum("observed").over(w) * F.col("weight") / F.sum("weight").over(w))
    g = e.groupBy(*by).agg(F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected")).alias("chi2"),
                           (F.count(F.lit(1)) - 1).alias("df"))
    return g.withColumn("p_value", dist.chi2_sf(F.col("chi2"), F.col("df")))


def residual_band(r):
    return (F.when(r < -4, "<-4").when(r < -2, "-4..-2").when(r < 0, "-2..0").when(r < 2, "0..2")
             .when(r < 4, "2..4").otherwise(">=4"))


def pearson_residuals(df: DataFrame, row: str, col: str) -> DataFrame:
    """Every cell of the level grid: observed, expected, (O - E) / sqrt(E) and its band."""
    cells = expected_counts(cell_counts(df, row, col))
    r = (F.col("observed") - F.col("expected")) / F.sqrt(F.col("expected"))
    return cells.select(F.col("row_level").alias(row), F.col("col_level").alias(col), "observed", "expected",
                        r.alias("residual")).withColumn("band", residual_band(F.col("residual")))


def fisher_exact(two_by_two: DataFrame, by: Sequence[str] = (), chunk: int = 65_536) -> DataFrame:
    """Fisher's exact test of 2x2 tables given as columns a, b, c, d (first row a, b; second c, d).

    The two-sided p sums the hypergeometric probabilities of every table with
    the same margins that is no likelier than the observed one (relative
    tolerance 1e-7).  Each table's support is cut into runs of ``chunk``
    tables, which are dealt over all tasks and exploded there; probabilities
    are compared and summed in log space.
    """
    by = list(by)
    if not by:
        two_by_two, by = two_by_two.withColumn("_all", F.lit(0)), ["_all"]
    t = two_by_two.withColumn("_r1", F.col("a") + F.col("b")).withColumn("_c1", F.col("a") + F.col("c")).withColumn(
        "_n", F.col("a") + F.col("b") + F.col("c") + F.col("d"))
    lo = F.greatest(F.lit(0), F.col("_c1") - (F.col("_n") - F.col("_r1")))
    hi = F.least(F.col("_r1"), F.col("_c1"))
    runs = t.select(*by, "a", "_r1", "_c1", "_n", hi.alias("_hi"), F.explode(F.sequence(lo, hi, F.lit(chunk).cast("long"))).alias("_lo"))
    support = (runs.repartition(*by, "_lo")
               .select(*by, "a", "_r1", "_c1", "_n", F.explode(F.sequence("_lo", F.least("_hi", F.col("_lo") + (chunk - 1)))).alias("x")))

    def log_p(x):
        return (log_choose(F.col("_r1"), x) + log_choose(F.col("_n") - F.col("_r1"), F.col("_c1") - x)
                - log_choose(F.col("_n"), F.col("_c1")))

    support = support.withColumn("_lp", log_p(F.col("x"))).withColumn("_lp_obs", log_p(F.col("a")))
    keep = F.col("_lp") <= F.col("_lp_obs") + F.log1p(F.lit(1e-7))
    p = support.groupBy(*by).agg(F.sum(F.when(keep, F.exp(F.col("_lp"))).otherwise(0.0)).alias("p_value"))
    odds = F.when(F.col("b") * F.col("c") == 0, F.lit(None).cast("double")).otherwise(
        (F.col("a") * F.col("d")).cast("double") / (F.col("b") * F.col("c")).cast("double"))
    out = two_by_two.withColumn("odds_ratio", odds)
    return out.join(p, by, "left").withColumn("p_value", F.least(F.lit(1.0), F.col("p_value")))


def odds_by_level(df: DataFrame, outcome: str, level: str) -> DataFrame:
    """Odds, log-odds and odds ratio against the first level (by code point) of the outcome = 1."""
    g = df.groupBy(level).agg(F.count_if(F.col(outcome) == 1).alias("purchases"),
                              F.count_if(F.col(outcome) != 1).alias("non_purchases"))
    odds = F.when((F.col("purchases") == 0) | (F.col("non_purchases") == 0), F.lit(None).cast("double")).otherwise(
        F.col("purchases") / F.col("non_purchases"))
    g = g.withColumn("odds", odds)
    first = g.where(F.col(level).isNotNull()).orderBy(level).select("odds").first()
    base = None if first is None else first["odds"]
    return g.select(level, "purchases", "non_purchases", "odds", F.ln("odds").alias("log_odds"),
                    F.try_divide(F.col("odds"), F.lit(base).cast("double")).alias("odds_ratio"))


def crosstab_with_margins(df: DataFrame, row: str, col: str, stratum: str, overall: str = "all") -> DataFrame:
    """Counts per (stratum, row_level, col_level) over the full level grid, plus 'total' margins.

    Levels are those seen anywhere in the table, so every stratum has the
    same grid; zero cells are kept.
    """
    tagged = with_overall_stratum(df, stratum, overall)
    counts = tagged.groupBy("stratum", F.col(row).cast("string").alias("row_level"),
                            F.col(col).cast("string").alias("col_level")).agg(F.count(F.lit(1)).alias("n"))
    strata = counts.select("stratum").distinct()
    grid = strata.select("stratum", F.explode(_level_array(counts, "row_level")).alias("row_level")).select(
        "stratum", "row_level", F.explode(_level_array(counts, "col_level")).alias("col_level"))
    cells = grid.join(counts, ["stratum", "row_level", "col_level"], "left").fillna(0, ["n"])
    sets = cells.groupingSets([["stratum", "row_level", "col_level"], ["stratum", "row_level"], ["stratum", "col_level"],
                               ["stratum"]], "stratum", "row_level", "col_level").agg(
        F.sum("n").cast("long").alias("n"), F.grouping("row_level").alias("_gr"), F.grouping("col_level").alias("_gc"))
    return sets.select("stratum",
                       F.when(F.col("_gr") == 1, F.lit("total")).otherwise(F.col("row_level")).alias("row_level"),
                       F.when(F.col("_gc") == 1, F.lit("total")).otherwise(F.col("col_level")).alias("col_level"), "n")
