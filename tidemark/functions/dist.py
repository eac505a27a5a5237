"""Tail probabilities and quantiles of the common sampling distributions.

Spark SQL has no ``erf`` or incomplete beta/gamma, but the Commons Math
library bundled with Spark does; ``reflect`` calls its static special
functions once per result row.  Test operators reduce data to a few moments
first, so these run on tiny frames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_GAMMA = "org.apache.commons.math3.special.Gamma"
_BETA = "org.apache.commons.math3.special.Beta"


def _d(x) -> Column:
    return (x if isinstance(x, Column) else F.lit(x)).cast("double")


def _call(cls: str, method: str, *args) -> Column:
    cols = [_d(a) for a in args]
    result = F.reflect(F.lit(cls), F.lit(method), *cols).cast("double")
    any_null = None
    for c in cols:
        cond = c.isNull() | F.isnan(c)
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(any_null, F.lit(None).cast("double")).otherwise(result)


def erfc(x) -> Column:
    return _call(_ERF, "erfc", x)


def log_gamma(x) -> Column:
    return _call(_GAMMA, "logGamma", x)


def norm_cdf(z) -> Column:
    return 0.5 * erfc(-_d(z) / math.sqrt(2.0))


def norm_sf(z) -> Column:
    """Upper tail P(Z > z) of the standard normal."""
    return 0.5 * erfc(_d(z) / math.sqrt(2.0))


def norm_two_sided(z) -> Column:
    """Two-sided p-value P(|Z| >= |z|)."""
    return erfc(F.abs(_d(z)) / math.sqrt(2.0))


def norm_ppf(p) -> Column:
    """Standard normal quantile, accurate in both tails."""
    p = _d(p)
    low = -math.sqrt(2.0) * _call(_ERF, "erfcInv", 2.0 * p)
    high = math.sqrt(2.0) * _call(_ERF, "erfcInv", 2.0 * (1.0 - p))
    return F.when(p <= 0.5, low).otherwise(high)


def chi2_sf(x, df) -> Column:
    """Upper tail of the chi-square distribution."""
    x, df = _d(x), _d(df)
    return F.when(x <= 0, F.lit(1.0)).otherwise(_call(_GAMMA, "regularizedGammaQ", df / 2.0, x / 2.0))


def regularized_beta(x, a, b) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def t_two_sided(t, df) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    return regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))


def t_sf(t, df) -> Column:
    """Upper tail P(T > t) of Student's t."""
    t, df = _d(t), _d(df)
    half = 0.5 * regularized_beta(df / (df + t * t), df / 2.0, F.lit(0.5))
    return F.when(t >= 0, half).otherwise(1.0 - half)


def t_cdf(t, df) -> Column:
    return 1.0 - t_sf(t, df)


def t_pdf(t, df) -> Column:
    t, df = _d(t), _d(df)
    log_norm = log_gamma((df + 1.0) / 2.0) - log_gamma(df / 2.0) - 0.5 * F.log(df * math.pi)
    return F.exp(log_norm - (df + 1.0) / 2.0 * F.log1p(t * t / df))


def with_t_quantile(frame: DataFrame, name: str, p, dof, newton_steps: int = 6) -> DataFrame:
    """Add column ``name``: the Student t quantile at probability ``p`` with ``dof`` degrees of freedom.

    One and two degrees of freedom have closed forms.  Otherwise a
    Cornish-Fisher start is refined by Newton steps on the exact CDF; each
    step is its own projection so the expression stays small.
    """
    p = _d(p)
    dof = F.when(_d(dof) > 0, _d(dof))
    z = norm_ppf(p)
    g1 = (z ** 3 + z) / 4.0
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96.0
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384.0
    start = z + g1 / dof + g2 / (dof * dof) + g3 / (dof * dof * dof)
    frame = frame.withColumn(name, start)
    x = F.col(name)
    for _ in range(newton_steps):
        frame = frame.withColumn(name, x - (t_cdf(x, dof) - p) / t_pdf(x, dof))
    exact_one = F.tan(math.pi * (p - 0.5))
    exact_two = (2.0 * p - 1.0) / F.sqrt(2.0 * p * (1.0 - p))
    return frame.withColumn(name, F.when(dof.isNull() | (dof <= 0), F.lit(None).cast("double"))
                            .when(dof == 1, exact_one).when(dof == 2, exact_two).otherwise(x))


def f_sf(f, d1, d2) -> Column:
    """Upper tail of the F distribution."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when(f <= 0, F.lit(1.0)).otherwise(regularized_beta(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0))
