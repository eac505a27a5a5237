"""The studentized range distribution (Tukey's HSD), by numerical integration.

P(Q <= q; k, df) = integral over s of f_S(s) * W(q s; k), where S is
sqrt(chi2_df / df) and W(w; k) = k * integral phi(z) (Phi(z) - Phi(z - w))^(k-1) dz
is the range distribution of k standard normals.  Both integrals use
composite Simpson rules on NumPy grids; the functions are exposed as
pandas UDFs so they run on the (few) result rows inside Spark tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_erf = np.frompyfunc(math.erf, 1, 1)


def _phi_cdf(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + _erf(x / math.sqrt(2.0)).astype(float))


def _simpson_weights(n: int, h: float) -> np.ndarray:
    w = np.ones(n)
    w[1:-1:2] = 4.0
    w[2:-1:2] = 2.0
    return w * h / 3.0


_Z = np.linspace(-8.5, 8.5, 341)
_ZW = _simpson_weights(len(_Z), _Z[1] - _Z[0])
_PHI_Z = np.exp(-0.5 * _Z ** 2) / math.sqrt(2.0 * math.pi)
_CDF_Z = _phi_cdf(_Z)


def _range_cdf(w: np.ndarray, k: int) -> np.ndarray:
    """W(w; k) for an array of w."""
    diff = _CDF_Z[None, :] - _phi_cdf(_Z[None, :] - w[:, None])
    diff = np.clip(diff, 0.0, 1.0)
    return k * (diff ** (k - 1) * _PHI_Z[None, :]) @ _ZW


def ptukey(q: float, k: int, df: float) -> float:
    """Lower-tail probability P(Q <= q) of the studentized range."""
    if q is None or not np.isfinite(q) or k < 2 or df is None or df <= 0:
        return float("nan")
    if q <= 0:
        return 0.0
    sd = 1.0 / math.sqrt(2.0 * df)
    lo, hi = max(1e-9, 1.0 - 12.0 * sd), 1.0 + 14.0 * sd
    s = np.linspace(lo, hi, 241)
    # The density of S up to a factor, which scaling the weights to a sum of 1 makes good at any df.
    log_f = (df - 1.0) * np.log1p(s - 1.0) - df * (s - 1.0) * (s + 1.0) / 2.0
    weights = _simpson_weights(len(s), s[1] - s[0]) * np.exp(log_f - log_f.max())
    weights /= weights.sum()
    return float(min(1.0, max(0.0, np.dot(weights, _range_cdf(q * s, k)))))


def qtukey(p: float, k: int, df: float, tol: float = 1e-9) -> float:
    """Quantile of the studentized range: bracket, then Illinois-style regula falsi on ``ptukey``."""
    lo, hi = 0.0, 4.0
    f_lo, f_hi = -p, ptukey(hi, k, df) - p
    while f_hi < 0:
        lo, f_lo = hi, f_hi
        hi *= 2.0
        if hi > 1e4:
            return float("nan")
        f_hi = ptukey(hi, k, df) - p
    side = 0
    for _ in range(100):
        x = hi - f_hi * (hi - lo) / (f_hi - f_lo)
        fx = ptukey(x, k, df) - p
        if abs(fx) < tol or hi - lo < tol:
            return x
        if fx > 0:
            hi, f_hi = x, fx
            if side == 1:
                f_lo /= 2.0
            side = 1
        else:
            lo, f_lo = x, fx
            if side == -1:
                f_hi /= 2.0
            side = -1
    return x


@F.pandas_udf(DoubleType())
def tukey_sf(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Upper tail P(Q > q) of the studentized range, per row."""
    return pd.Series([1.0 - ptukey(a, int(b), c) for a, b, c in zip(q, k, df)], dtype=float)


@F.pandas_udf(DoubleType())
def tukey_quantile(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of the studentized range at probability p, per row (cached per distinct argument)."""
    cache: dict = {}
    out = []
    for a, b, c in zip(p, k, df):
        key = (a, int(b), c)
        if key not in cache:
            cache[key] = qtukey(a, int(b), c)
        out.append(cache[key])
    return pd.Series(out, dtype=float)
