"""Experiment analysis over per-user units: ratio metrics, resampling and A/A checks.

Resampling never collects units: replicates are rows keyed by
``replicate``, every draw is seeded by what it draws from and the replicate
statistics are aggregated straight after they are generated.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import dist
from tidemark.operators.frames import safe_div
from tidemark.operators.metrics import is_like, is_view
from tidemark.operators.ranks import order_statistics, row_index, value_ranks
from tidemark.operators.stats import p_value, welch_columns

#: Rows that one task draws from at a time.
BLOCK_ROWS = 10_000


def _null():
    return F.lit(None).cast("double")


def feed_units(feed: DataFrame, attributes: Sequence[str] = ("exp_group",)) -> DataFrame:
    """One row per user: likes, views, and the most frequent non-NULL value of each attribute.

    Ties go to the smallest value.  Counters and attribute modes are two
    aggregations keyed by user, joined on the same partitioning.
    """
    counters = feed.groupBy("user_id").agg(F.count_if(is_like()).alias("likes"), F.count_if(is_view()).alias("views"))
    stacked = feed.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("dim"), F.col(a).cast("string").alias("txt"),
                 (F.col(a).cast("long") if a != "os" else F.lit(None).cast("long")).alias("num"))
        for a in attributes])).alias("a")).select("user_id", "a.*").where(F.col("txt").isNotNull())
    counts = stacked.groupBy("user_id", "dim", "num", "txt").agg(F.count(F.lit(1)).alias("n"))
    best = [F.min(F.when(F.col("dim") == a, F.struct((-F.col("n")).alias("neg"), "num", "txt"))).alias(a)
            for a in attributes]
    modes = counts.groupBy("user_id").agg(*best)
    modes = modes.select("user_id", *[
        (F.col(f"{a}.txt") if a == "os" else F.col(f"{a}.num").cast("int")).alias(a) for a in attributes])
    return counters.join(modes, "user_id", "left")


def unit_metrics(feed: DataFrame) -> DataFrame:
    """Likes, views and CTR per (exp_group, user_id) as recorded on the rows."""
    g = feed.groupBy("exp_group", "user_id").agg(F.count_if(is_like()).alias("likes"),
                                                 F.count_if(is_view()).alias("views"))
    return g.withColumn("ctr", safe_div(F.col("likes"), F.col("views")))


def group_ratio(units: DataFrame, group: str = "exp_group", num: str = "likes", den: str = "views") -> DataFrame:
    """Global ratio per group: sum of numerators over sum of denominators."""
    return units.groupBy(group).agg(
        F.sum(num).alias(f"_{num}"), F.sum(den).alias(f"_{den}")).select(
        group, safe_div(F.col(f"_{num}"), F.col(f"_{den}")).alias("g"))


def smoothed_ratio(units: DataFrame, alpha: float = 5.0, group: str = "exp_group") -> DataFrame:
    """Per-unit CTR pulled toward the unit's own group CTR: (likes + alpha*g) / (views + alpha)."""
    g = group_ratio(units, group)
    out = units.join(g, group, "left")
    return out.withColumn("ctr", safe_div(F.col("likes"), F.col("views"))).withColumn(
        "smoothed_ctr", (F.col("likes") + alpha * F.col("g")) / (F.col("views") + alpha)).drop("g")


def control_ratio(units: DataFrame, control, group: str = "exp_group") -> float | None:
    """Global CTR of the control group, as a scalar."""
    row = units.where(F.col(group) == F.lit(control)).agg(F.sum("likes").alias("l"), F.sum("views").alias("v")).first()
    return None if not row["v"] else float(row["l"]) / float(row["v"])


def linearize(units: DataFrame, g: float | None) -> DataFrame:
    """likes - g * views, with g the control group's global CTR."""
    return units.withColumn("linearized", F.col("likes") - F.lit(g).cast("double") * F.col("views"))


def earlier_adjusted(units: DataFrame, metrics: Sequence[str], control, test, group: str = "exp_group") -> DataFrame:
    """Welch tests of test minus control for each metric, as it is and less what an earlier value foretells.

    ``units`` holds each metric and, as ``<metric>_before``, its value from
    before the experiment.  ``theta`` is the slope of one on the other over
    all units.  Everything follows from one pass of moments; a variance left
    by the adjustment is that of ``y - theta * x``.
    """
    long = units.select(group, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("y"), F.col(f"{m}_before").cast("double").alias("x"))
        for m in metrics])).alias("m")).select(group, "m.*")
    arms = {"1": F.col(group) == F.lit(test), "2": F.col(group) == F.lit(control), "": F.col(group).isin(control, test)}
    sums = []
    for arm, inside in arms.items():
        x, y = F.when(inside, F.col("x")), F.when(inside, F.col("y"))
        sums += [F.count_if(inside).alias(f"n{arm}"), F.avg(x).alias(f"mx{arm}"), F.avg(y).alias(f"my{arm}"), F.var_samp(x).alias(f"vx{arm}"),
                 F.var_samp(y).alias(f"vy{arm}"), F.covar_samp(x, y).alias(f"c{arm}")]
    slope = F.when(F.col("mx").isNotNull(), F.when(F.col("vx") > 0, F.col("c") / F.col("vx")).otherwise(0.0))
    moments = long.groupBy("metric").agg(*sums).withColumn("theta", slope)
    left = lambda arm: F.greatest(F.lit(0.0), F.col(f"vy{arm}") - 2 * F.col("theta") * F.col(f"c{arm}") + F.col("theta")**2 * F.col(f"vx{arm}"))
    # A NULL variance (one unit) must stay NULL, which greatest() would hide.
    spread = lambda arm: F.when(F.col(f"vy{arm}").isNotNull(), left(arm))

    def tested(df: DataFrame, mean, var, diff: str, p: str) -> DataFrame:
        df = df.withColumns({f"{name}{arm}": of(arm) for arm in "12" for name, of in (("mean", mean), ("var", var))})
        return df.select("*", *welch_columns()).withColumns({diff: F.col("mean1") - F.col("mean2"), p: p_value()}).drop("t", "df")

    out = tested(moments, lambda a: F.col(f"my{a}"), lambda a: F.col(f"vy{a}"), "diff", "p_value")
    out = tested(out, lambda a: F.col(f"my{a}") - F.col("theta") * F.col(f"mx{a}"), spread, "adjusted_diff", "adjusted_p")
    return out.select("metric", F.col("n2").alias("n_control"), F.col("n1").alias("n_test"), "theta", "diff", "p_value", "adjusted_diff", "adjusted_p",
                      safe_div(spread(""), F.col("vy")).alias("variance_ratio"))


def bucket_of(user: str = "user_id", buckets: int = 50):
    """A fixed hash bucket of the user id alone, 0 .. buckets-1."""
    return F.pmod(F.xxhash64(F.col(user).cast("long")), F.lit(buckets)).cast("int")


def bucket_ratios(units: DataFrame, buckets: int = 50, group: str = "exp_group") -> DataFrame:
    """Users, likes, views and CTR (ratio of sums) per (group, hash bucket)."""
    g = units.withColumn("bucket", bucket_of("user_id", buckets)).groupBy(group, "bucket").agg(
        F.count(F.lit(1)).alias("users"), F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    return g.withColumn("ctr", safe_div(F.col("likes"), F.col("views")))


def poisson_bootstrap(units: DataFrame, control, test, replicates: int = 2000, seed: int = 42,
                      group: str = "exp_group") -> DataFrame:
    """Replicate CTRs of control and test with Poisson(1) weights per user and replicate.

    Returns one row per replicate: ctr_control, ctr_test, diff (test minus control).
    """
    return _replicate_ctrs(poisson_sums(units.where(F.col(group).isin(control, test)), [group], replicates, seed),
                           control, test, group, [])


def _replicate_ctrs(sums: DataFrame, control, test, group: str, by: list[str]) -> DataFrame:
    ctr = lambda arm: F.try_divide(F.sum(F.when(F.col(group) == F.lit(arm), F.col("likes"))),
                                   F.sum(F.when(F.col(group) == F.lit(arm), F.col("views"))))
    return (sums.groupBy(*by, "replicate").agg(ctr(control).alias("ctr_control"), ctr(test).alias("ctr_test"))
            .withColumn("diff", F.col("ctr_test") - F.col("ctr_control")))


def poisson_sums(units: DataFrame, by: list[str], replicates: int, seed: int) -> DataFrame:
    """Likes and views per ``by`` and replicate, when every user counts a Poisson(1) number of times.

    Users with equal counters are drawn together: n of them count a
    Poisson(n) number of times.  Tasks pass on sums only.
    """
    cells = units.groupBy(*by, "likes", "views").agg(F.count(F.lit(1)).alias("n"))
    keys = ", ".join(f"{name} {kind}" for name, kind in cells.dtypes if name in by)

    def draw(batches):
        for cells_ in batches:
            for key, rows in cells_.groupby(by, dropna=False):
                sums = np.zeros((2, replicates))
                for likes, views, n in zip(rows["likes"], rows["views"], rows["n"]):
                    rng = np.random.default_rng([seed, zlib.crc32(repr([str(k) for k in key]).encode()), int(likes), int(views)])
                    sums += np.outer((likes, views), rng.poisson(n, replicates))
                yield pd.DataFrame({**dict(zip(by, key)), "replicate": np.arange(replicates), "likes": sums[0], "views": sums[1]})

    return (cells.mapInPandas(draw, f"{keys}, replicate int, likes double, views double")
            .groupBy(*by, "replicate").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views")))


def poisson_bootstrap_by_segment(units: DataFrame, dimensions: Sequence[str], control, test, replicates: int = 2000,
                                 seed: int = 42, group: str = "exp_group") -> DataFrame:
    """CTR difference of two groups with a bootstrap interval, for every value of each dimension that both have views in."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    long = (units.where(F.col(group).isin(control, test)).select(group, "likes", "views", F.explode(pairs).alias("s"))
            .select(group, "likes", "views", "s.*").where("value is not null"))
    by = ["dimension", "value"]
    total = lambda c, arm: F.sum(F.when(F.col(group) == F.lit(arm), F.col(c)))
    seen = long.groupBy(*by).agg(
        F.count_if(F.col(group) == F.lit(control)).alias("users_control"), F.count_if(F.col(group) == F.lit(test)).alias("users_test"),
        F.try_divide(total("likes", control), total("views", control)).alias("ctr_control"),
        F.try_divide(total("likes", test), total("views", test)).alias("ctr_test"))
    seen = seen.where("ctr_control is not null and ctr_test is not null").withColumn("observed_diff", F.col("ctr_test") - F.col("ctr_control"))
    drawn = _replicate_ctrs(poisson_sums(long, [*by, group], replicates, seed), control, test, group, by).groupBy(*by).agg(
        F.percentile("diff", 0.025).alias("ci_low"), F.percentile("diff", 0.975).alias("ci_high"),
        F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))
    return seen.join(drawn, by)


def _drawn_from_first(rng: np.random.Generator, first: int, second: int, draws: np.ndarray) -> np.ndarray:
    """How many of ``draws`` rows, drawn without replacement, come from the first ``first`` of ``first + second`` rows.

    NumPy's hypergeometric draw ends at 1e9 rows.  Beyond, few draws follow
    the binomial law and many the normal one, both to within 0.1% of their
    deviation; to draw more than half of the rows is to leave out the others.
    """
    total = first + second
    if total < 1_000_000_000:
        return rng.hypergeometric(first, second, draws)
    fewer, share = np.minimum(draws, total - draws), first / total
    deviation = np.sqrt(fewer * share * (1 - share) * (total - fewer) / (total - 1))
    drawn = np.where(fewer < 1_000_000, rng.binomial(fewer, share), np.rint(rng.normal(fewer * share, deviation)).astype(np.int64))
    drawn = np.clip(drawn, np.maximum(fewer - second, 0), np.minimum(fewer, first))
    return np.where(draws == fewer, drawn, first - drawn)


def _share_of_block(block: int, n: int, k: int, replicates: int, seeds: list[int], replace: bool,
                    block_rows: int = BLOCK_ROWS) -> np.ndarray:
    """How many of the k rows that each replicate draws from n rows lie in one block of ``block_rows`` rows.

    The draws are halved down a tree over the blocks.  All blocks take the
    same seeds at the same node, so their shares add up to k.
    """
    low, high, share = 0, -(-n // block_rows), np.full(replicates, k)
    while high - low > 1:
        mid = (low + high) // 2
        left, total = (mid - low) * block_rows, min(high * block_rows, n) - low * block_rows
        rng = np.random.default_rng([*seeds, low, high])
        first = rng.binomial(share, left / total) if replace else _drawn_from_first(rng, left, total - left, share)
        share, low, high = (first, low, mid) if block < mid else (share - first, mid, high)
    return share


def sampled_sums(units: DataFrame, sizes: DataFrame, columns: Sequence[str], replicates: int, seed: int, strata: Sequence[str],
                 id_col: str, replace: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count and sums of ``columns`` over k random rows of each stratum, for every replicate.

    ``units`` has (strata..., id_col, columns...), ``sizes`` has (strata..., n,
    k): the rows of a stratum and how many to draw, with or without
    replacement.  Rows are numbered and cut into blocks; each block draws its
    share of every replicate and passes on sums only, so no draw is ever
    shuffled.  NULL values count as drawn and add nothing to the sums.
    """
    strata, columns = list(strata), list(columns)
    keys = ", ".join(f"{name} {kind}" for name, kind in units.select(*strata).dtypes)
    rows = row_index(units.select(*strata, id_col, *[F.col(c).cast("double").alias(c) for c in columns]), [id_col], strata)
    rows = rows.join(sizes.select(*strata, F.col("n").alias("_n"), F.col("k").alias("_k")), strata).withColumn(
        "_block", F.floor(F.col("idx") / block_rows))

    def draw(key, block):
        *stratum, number = key
        values = np.nan_to_num(block.sort_values("idx")[columns].to_numpy(float))
        seeds = [seed, zlib.crc32(repr([str(k) for k in stratum]).encode())]
        share = _share_of_block(number, int(block["_n"].iat[0]), int(block["_k"].iat[0]), replicates, seeds, replace, block_rows)
        rng, drawn = np.random.default_rng([*seeds, number]), np.flatnonzero(share)
        sums = np.zeros((len(columns), len(drawn)))
        for i, size in enumerate(share[drawn]):
            picked = rng.integers(len(values), size=size) if replace else rng.choice(len(values), size, False, shuffle=False)
            sums[:, i] = values[picked].sum(axis=0)
        return pd.DataFrame({"replicate": drawn, **dict(zip(strata, stratum)), "n": share[drawn], **dict(zip(columns, sums))})

    return (rows.groupBy(*strata, "_block").applyInPandas(draw, f"replicate long, {keys}, n long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("replicate", *strata).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]))


def sampled_moments(units: DataFrame, sizes: DataFrame, replicates: int, seed: int, strata: Sequence[str], id_col: str,
                    replace: bool = False, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Count, sum ``s1`` and sum of squares ``s2`` of ``value`` over random rows of each stratum; see ``sampled_sums``."""
    value = F.col("value").cast("double")
    return sampled_sums(units.select(*strata, id_col, value.alias("s1"), (value * value).alias("s2")), sizes, ["s1", "s2"],
                        replicates, seed, strata, id_col, replace, block_rows)


def bootstrap_mean_diff(df: DataFrame, value: str, arm: str, first, second, replicates: int = 1000,
                        seed: int = 42) -> DataFrame:
    """Classic bootstrap of mean(second) - mean(first): one row per replicate with ``diff``.

    Each replicate draws max(n_first, n_second) rows with replacement from
    each arm.  ``diff`` is NULL if an arm has no values.
    """
    rows = df.where(F.col(arm).isin(first, second) & F.col(value).isNotNull()).select(
        F.col(arm).alias("arm"), F.col(value).alias("value"), "_id")
    sizes = rows.groupBy("arm").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("k", F.lit(sizes.agg(F.max("n")).first()[0]))
    mean = lambda a: F.sum(F.when(F.col("arm") == F.lit(a), F.col("s1") / F.col("n")))
    return (sampled_moments(rows, sizes, replicates, seed, ["arm"], "_id", replace=True)
            .groupBy("replicate").agg((mean(second) - mean(first)).alias("diff")))


def _quantile_levels(rng: np.random.Generator, n: int, q: float, replicates: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Where the two values that a quantile of n random draws lies between stand in the population, and how far along it lies.

    The k-th smallest of n uniform levels follows a beta law, and the next
    one is the smallest of those left, so no replicate needs its n draws.
    """
    k, along = int((n - 1) * q) + 1, (n - 1) * q % 1
    low = rng.beta(k, n - k + 1, replicates)
    return low, low + (1 - low) * rng.beta(1, n - k, replicates) if k < n else low, along


def quantile_effects(units: DataFrame, value: str, group: str, control, test, probs: Sequence[float], replicates: int = 2000,
                     seed: int = 42) -> DataFrame:
    """Quantiles of two groups, their difference (test minus control) and its 95% bootstrap interval.

    A replicate draws as many rows as a group has, with replacement.  Its
    quantiles are looked up at random levels in one ranking of the group.
    A group without values gives NULLs.
    """
    sizes = {r[0]: r["n"] for r in units.where(F.col(value).isNotNull() & F.col(group).isin(control, test))
             .groupBy(group).agg(F.count(F.lit(1)).alias("n")).collect()}
    wanted, along = {}, {}
    for arm, n in sizes.items():
        rng, at = np.random.default_rng([seed, zlib.crc32(repr(arm).encode())]), []
        for q in probs:
            low, high, along[arm, q] = _quantile_levels(rng, n, q, replicates)
            first = int((n - 1) * q)
            at += [[first, min(first + 1, n - 1)], *(np.minimum((x * n).astype(np.int64), n - 1) for x in (low, high))]
        wanted[arm] = np.concatenate(at)
    found = order_statistics(units, value, wanted, group) if wanted else {}
    rows = []
    for i, q in enumerate(probs):
        seen, drawn = {}, {}
        for arm, values in found.items():
            (a, b), low, high = np.split(values[i * (2 + 2 * replicates):(i + 1) * (2 + 2 * replicates)], [2, 2 + replicates])
            seen[arm], drawn[arm] = float(a + along[arm, q] * (b - a)), low + along[arm, q] * (high - low)
        both = control in seen and test in seen
        interval = np.quantile(drawn[test] - drawn[control], [0.025, 0.975]).tolist() if both else [None, None]
        rows.append((float(q), seen.get(control), seen.get(test), seen[test] - seen[control] if both else None, *interval))
    return units.sparkSession.createDataFrame(rows, "q DOUBLE, value_control DOUBLE, value_test DOUBLE, diff DOUBLE, ci_low DOUBLE, ci_high DOUBLE")


def differences_at(x: np.ndarray, y: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The values at the given 0-based positions among all differences of an x and a y, in ascending order.

    Pairs are counted, not formed: those up to a difference d are, for each y,
    the x up to y + d.  Bisection narrows d to the range that holds all
    positions, and only the differences in there are listed.
    """
    (x, wx), (y, wy) = (np.unique(v, return_counts=True) for v in (x, y))
    upto = np.r_[0, np.cumsum(wx)]
    pairs = lambda d: int(wy @ upto[x.searchsorted(y + d, "right")])

    def bound(position: int, above: bool) -> float:
        low, high = x[0] - y[-1] - 1.0, x[-1] - y[0] + 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if pairs(middle) > position else (middle, high)
        return high if above else low

    low, high = bound(int(ranks.min()), False), bound(int(ranks.max()), True)
    first, last = x.searchsorted(y + low, "right"), x.searchsorted(y + high, "right")
    of_y = np.repeat(np.arange(len(y)), last - first)
    of_x = np.arange(len(of_y)) - np.repeat(np.cumsum(last - first) - last, last - first)
    found = x[of_x] - y[of_y]
    order = np.argsort(found, kind="stable")
    counted = pairs(low) + np.cumsum((wx[of_x] * wy[of_y])[order])
    return found[order][np.minimum(counted.searchsorted(ranks, "right"), len(found) - 1)]


#: An arm of at most this many values enters a bootstrap of differences whole.
WHOLE_ARM = 10_000


def bootstrap_median_of_differences(df: DataFrame, value: str, arm: str, first, second, replicates: int = 1000,
                                    seed: int = 42) -> np.ndarray:
    """Bootstrap of the median paired difference, first minus second: one value per replicate (none if an arm is empty).

    A replicate pairs n = max(n1, n2) random values of each arm.  Such pairs
    are random members of all pairs, so the median is looked up at a random
    level among all differences.  A larger arm stands in by 20 sqrt(n) evenly
    spaced order statistics, whose distance is a tenth of the deviation
    between replicates at most.
    """
    rows = df.where(F.col(arm).isin(first, second) & F.col(value).isNotNull())
    sizes = {r[0]: r["n"] for r in rows.groupBy(arm).agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return np.zeros(0)
    points = {a: n if n <= WHOLE_ARM else max(WHOLE_ARM, int(20 * n**0.5)) for a, n in sizes.items()}
    values = order_statistics(rows, value, {a: ((np.arange(k) + 0.5) * sizes[a] / k).astype(np.int64) for a, k in points.items()}, arm)
    pairs = points[first] * points[second]
    low, high, along = _quantile_levels(np.random.default_rng(seed), max(sizes.values()), 0.5, replicates)
    a, b = np.split(differences_at(values[first], values[second], np.minimum((np.r_[low, high] * pairs).astype(np.int64), pairs - 1)), 2)
    return a + along * (b - a)


def _exceedances(values: DataFrame, lifts: Sequence[int]) -> tuple[DataFrame, DataFrame]:
    """What the Mann-Whitney U of a random lifted half needs, from one ranking of original and lifted values.

    ``values`` has (metric, value, n), the units with each value.  Returns
    (metric, lift, value, n, wins, losses): how many other units such a unit
    exceeds once lifted, and how many lifted ones exceed it (ties count half);
    and (metric, lift, tie_sum), the tie term to expect.
    """
    up = value_ranks(values, "value", ["metric"]).withColumnRenamed("avg_rank", "own").withColumn(
        "lift", F.explode(F.array(*[F.lit(l) for l in lifts]))).withColumn("lifted", F.col("value") * (1 + F.col("lift") / 100))
    zero = F.lit(0).cast("long")
    points = (up.select("metric", "lift", F.col("value").alias("v"), F.col("n").alias("plain"), zero.alias("up"))
              .union(up.select("metric", "lift", "lifted", zero, "n"))
              .groupBy("metric", "lift", "v").agg(F.sum("plain").alias("plain"), F.sum("up").alias("up"), (F.sum("plain") + F.sum("up")).alias("n")))
    ranked = value_ranks(points, "v", ["metric", "lift"])
    # A value that lifting leaves as it is has all its units in the pooled sample; of others, each is there with even odds.
    n, all_there = F.col("n").cast("double"), (F.col("lift") == 0) | (F.col("v") == 0)
    t = F.col("plain").cast("double")
    ties = ranked.groupBy("metric", "lift").agg(F.sum(F.when(all_there, t * t * t - t).otherwise(
        n * (n - 1) * (n - 2) / 8 + n * (n - 1) * 3 / 4)).alias("tie_sum"))
    rank_of = lambda v, name: ranked.select("metric", "lift", F.col("v").alias(v), F.col("avg_rank").alias(name))
    itself = F.when(F.col("lifted") > F.col("value"), 1.0).when(F.col("lifted") == F.col("value"), 0.5).otherwise(0.0)
    units = F.sum("n").over(Window.partitionBy("metric", "lift"))
    joined = up.join(rank_of("value", "r"), ["metric", "lift", "value"]).join(rank_of("lifted", "r_up"), ["metric", "lift", "lifted"])
    return joined.select("metric", "lift", "value", "n", (F.col("r_up") - F.col("own") - itself).alias("wins"),
                         (units - (F.col("r") - F.col("own")) - itself).alias("losses")), ties


def detection_rates(units: DataFrame, lifts: Sequence[int] = (0, 5, 10, 20), replicates: int = 1000, alpha: float = 0.05,
                    seed: int = 42) -> DataFrame:
    """How often Welch and Mann-Whitney tests tell a random half of the units, lifted by some per cent, from the other half.

    ``units`` has (metric, id, value); returns (metric, test, lift_pct, users,
    detected).  A split passes on a few sums over its lifted half: of the
    values, their squares, and each unit's part in U.  With s the share of
    lifted units, that part is (1 - s) times the units it exceeds when
    lifted, less s times the lifted ones that exceed it.  U is then exact
    without a lift; with one it lacks a term of relative order 1 / sqrt(n).
    """
    units = units.where("value is not null").withColumn("value", F.col("value").cast("double"))
    values = units.groupBy("metric", "value").agg(F.count(F.lit(1)).alias("n"))
    scores, ties = _exceedances(values, lifts)
    sizes = values.groupBy("metric").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("value")).alias("total"),
                                         F.sum(F.col("n") * F.col("value") * F.col("value")).alias("squares"))
    sizes = sizes.withColumn("k", F.floor(F.col("n") / 2)).persist()
    share = F.col("k") / F.col("size")
    scores = (scores.join(sizes.select("metric", "k", F.col("n").alias("size")), "metric")
              .withColumn("part", (1 - share) * F.col("wins") - share * F.col("losses")).persist())
    expected = scores.groupBy("metric", "lift").agg(
        F.first(share).alias("share"), F.sum(F.col("n") * F.col("wins")).alias("pairs"), F.sum(F.col("n") * F.col("part")).alias("parts"))
    parts = [f"u{l}" for l in lifts]
    wide = scores.groupBy("metric", "value").agg(*[F.max(F.when(F.col("lift") == l, F.col("part"))).alias(c) for l, c in zip(lifts, parts)])
    rows = units.join(wide, ["metric", "value"]).withColumn("square", F.col("value") * F.col("value"))
    drawn = sampled_sums(rows, sizes, ["value", "square", *parts], replicates, seed, ["metric"], "id")

    n, m = F.col("size").cast("double"), F.col("n").cast("double")
    each = F.explode(F.array(*[F.struct(F.lit(l).alias("lift"), F.col(c).alias("u")) for l, c in zip(lifts, parts)]))
    split = (drawn.select("metric", "replicate", "n", "value", "square", each.alias("s")).select("metric", "replicate", "n", "value", "square", "s.*")
             .join(sizes.select("metric", F.col("n").alias("size"), "total", "squares"), "metric")
             .join(expected, ["metric", "lift"]).join(ties, ["metric", "lift"]))
    factor, rest, others = 1 + F.col("lift") / 100, F.col("total") - F.col("value"), n - m
    variance = lambda sum_, squares, count: F.when(count > 1, (squares - sum_ * sum_ / count) / (count - 1))
    tested = split.select(
        "metric", "lift", "size", "n", others.alias("n2"), "u", "share", "pairs", "parts", "tie_sum", m.alias("n1"),
        (factor * F.col("value") / m).alias("mean1"), F.try_divide(rest, others).alias("mean2"),
        (factor * factor * variance(F.col("value"), F.col("square"), m)).alias("var1"),
        variance(rest, F.col("squares") - F.col("square"), others).alias("var2"))
    s = F.col("share")
    u = s * (1 - s) * F.col("pairs") * n / (n - 1) + F.col("u") - s * F.col("parts")
    sigma = F.sqrt(F.col("n1") * F.col("n2") / 12 * (n + 1 - F.col("tie_sum") / (n * (n - 1))))
    z = F.when(sigma > 0, (F.abs(u - F.col("n1") * F.col("n2") / 2) - 0.5) / sigma)
    tested = tested.select("metric", "lift", "size", *welch_columns(), F.least(F.lit(1.0), 2 * dist.norm_sf(z)).alias("mann_whitney"))
    tested = tested.withColumn("welch", p_value()).unpivot(["metric", "lift", "size"], ["welch", "mann_whitney"], "test", "p")
    found = F.avg(F.coalesce((F.col("p") <= alpha).cast("double"), F.lit(0.0)))
    return tested.groupBy("metric", "test", F.col("lift").alias("lift_pct")).agg(F.first("size").alias("users"), found.alias("detected"))
