"""Seeded randomness that does not depend on partitioning.

``rand(seed)`` depends on how rows are split into partitions, so a rerun on a
resized cluster would draw differently.  Here every uniform is a hash of
(seed, stream, keys...), which is the same wherever the row lands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *keys) -> Column:
    """A uniform draw in [0, 1) determined by ``seed`` and the key columns.

    The seed and keys are joined into one delimited string and hashed, so
    every component passes through all mixing rounds of the hash.  Chaining
    the components as successive hash seeds instead leaves the orders that
    different replicates induce on the same units measurably correlated,
    which biases resampling tests.
    """
    cols = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    text = F.concat_ws(":", F.lit(str(int(seed))), *[c.cast("string") for c in cols])
    return F.pmod(F.xxhash64(text), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def key_prefix(seed: int, *keys) -> Column:
    """The text of (seed, keys...) that ``uniform_after`` extends; build it once per unit, before expanding."""
    cols = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    return F.concat_ws(":", F.lit(str(int(seed))), *[c.cast("string") for c in cols])


def uniform_after(prefix: Column, *keys) -> Column:
    """A uniform draw in [0, 1) from a ``key_prefix`` column extended by more keys (same hashing as ``uniform``)."""
    cols = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    text = F.concat_ws(":", prefix, *[c.cast("string") for c in cols])
    return F.pmod(F.xxhash64(text), F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def poisson_one(u: Column, max_k: int = 20) -> Column:
    """Invert the Poisson(1) CDF at ``u``: a bootstrap weight with mean and variance 1."""
    cdf = 0.0
    term = math.exp(-1.0)
    expr = None
    for k in range(max_k):
        cdf += term
        cond = u < F.lit(cdf)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
        term /= (k + 1)
    return expr.otherwise(F.lit(max_k))
