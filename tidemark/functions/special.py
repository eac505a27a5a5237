"""Special functions as plain column arithmetic (fully code-generated, no JVM calls per row)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1 (Stirling series after shifting the argument by 6)."""
    x = x.cast("double")
    z = x + 6.0
    series = ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2.0 * math.pi) + 1.0 / (12.0 * z)
              - 1.0 / (360.0 * z ** 3) + 1.0 / (1260.0 * z ** 5) - 1.0 / (1680.0 * z ** 7))
    shift = F.log(x) + F.log(x + 1) + F.log(x + 2) + F.log(x + 3) + F.log(x + 4) + F.log(x + 5)
    return series - shift


def log_choose(n: Column, k: Column) -> Column:
    """ln C(n, k) for 0 <= k <= n."""
    return log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1)
