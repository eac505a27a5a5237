"""Model, profile and validation jobs computed anew with NumPy from the same tables."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tidemark.plans import experiments, forecast, profiling, statistics


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def indicators(frame: pd.DataFrame, factors: list[str]) -> dict[str, np.ndarray]:
    return {f"{f}={v}": (frame[f].astype(str) == v).to_numpy(float) for f in factors for v in sorted(frame[f].astype(str).unique())[1:]}


def rss(columns: list[np.ndarray], y: np.ndarray) -> tuple[float, int]:
    x = np.column_stack([np.ones(len(y)), *columns])
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    return float(((y - x @ coef)**2).sum()), int(rank)


def upper_tail(density, at: float, end: float) -> float:
    x = np.linspace(at, end, 400_001)
    return float(np.trapezoid(density(x), x))


def t_density(dof: int):
    norm = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(dof * math.pi)
    return lambda x: norm * (1 + x * x / dof)**(-(dof + 1) / 2)


def test_two_way_anova(spark, sf001):
    cars = table(sf001, "cars")
    y = cars["price"].to_numpy(float)
    body, drive = (list(indicators(cars, [f]).values()) for f in ("carbody", "drivewheel"))
    both, full = [*body, *drive], [*body, *drive, *(b * d for b in body for d in drive)]
    (r_body, k_body), (r_drive, k_drive), (r_both, k_both), (r_full, k_full) = (rss(c, y) for c in (body, drive, both, full))
    want = {"carbody": (r_drive - r_both, k_both - k_drive), "drivewheel": (r_body - r_both, k_both - k_body),
            "carbody:drivewheel": (r_both - r_full, k_full - k_both), "residual": (r_full, len(y) - k_full)}
    got = {r["source"]: r for r in statistics.anova_twoway(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for source, (square, df) in want.items():
        assert got[source]["sum_sq"] == pytest.approx(square, rel=1e-6) and got[source]["df"] == df
        if source != "residual":
            assert got[source]["f"] == pytest.approx(square / df / (r_full / (len(y) - k_full)), rel=1e-6)


def test_table_profile(spark, odd_dir):
    feed = table(odd_dir, "feed_actions")
    got = profiling.table_profile(spark, odd_dir).toPandas().sort_values("position")
    assert got["column_name"].tolist() == feed.columns.tolist() and (got["rows"] == len(feed)).all()
    assert got["nulls"].tolist() == feed.isna().sum().tolist() and got["distinct_values"].tolist() == feed.nunique().tolist()


def test_cell_mean_intervals(spark, odd_dir):
    cells = table(odd_dir, "cars").groupby(["carbody", "drivewheel"])["price"]
    got = profiling.cell_mean_intervals(spark, odd_dir).toPandas().set_index(["carbody", "drivewheel"])
    assert got["n"].to_dict() == cells.count().to_dict()
    for key, row in got.iterrows():
        prices = cells.get_group(key)
        assert row["mean"] == pytest.approx(prices.mean())
        if row["n"] < 2:
            assert math.isnan(row["sd"]) and math.isnan(row["ci_low"])
        else:
            half = (row["ci_high"] - row["ci_low"]) / 2
            assert row["sd"] == pytest.approx(prices.std()) and (row["ci_high"] + row["ci_low"]) / 2 == pytest.approx(row["mean"])
            # Within half the interval's width lie 47.5% of the t distribution.
            assert upper_tail(t_density(int(row["n"]) - 1), 0, half / row["sd"] * math.sqrt(row["n"])) == pytest.approx(0.475, abs=1e-6)


def test_qq_plot_points(spark, sf001):
    cars, got = table(sf001, "cars"), profiling.qq_plot_points(spark, sf001).toPandas()
    for fuel, part in cars.groupby("fueltype"):
        rows, n = got[got["fueltype"] == fuel].sort_values("rank"), len(part)
        place = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        place[-1] = 0.5**(1 / n)
        place[0] = 1 - place[-1]
        normal, prices = np.array([NormalDist().inv_cdf(p) for p in place]), part.sort_values(["price", "car_id"])
        assert rows["car_id"].tolist() == prices["car_id"].tolist() and np.allclose(rows["theoretical"], normal, atol=1e-9)
        slope, intercept = np.polyfit(normal, prices["price"], 1)
        assert np.allclose(rows[["slope", "intercept", "r"]], [slope, intercept, np.corrcoef(normal, prices["price"])[0, 1]])


def test_false_positive_rates_of_versions(spark, sf001):
    rng, users = np.random.default_rng(8), table(sf001, "aa_split")
    got = {r["version"]: r for r in experiments.aa_fpr_by_version(spark, sf001).collect()}
    assert got.keys() == set(users["version"])
    for version, part in users.groupby("version"):
        bought, drawn, row = [], [], got[version]
        for variant in (0, 1):
            values = part.loc[part["experiment_variant"] == variant, "purchase"]
            k = int(min(1000, 0.9 * len(values)))
            assert (row[f"n_{variant}"], row[f"sample_{variant}"]) == (len(values), k) and row[f"rate_{variant}"] == pytest.approx(values.mean())
            bought.append(rng.hypergeometric(values.sum(), len(values) - values.sum(), k, 20_000))
            drawn.append(k)
        pooled = (bought[0] + bought[1]) / sum(drawn)
        with np.errstate(all="ignore"):
            z = (bought[1] / drawn[1] - bought[0] / drawn[0]) / np.sqrt(pooled * (1 - pooled) * (1 / drawn[0] + 1 / drawn[1]))
        share = (np.abs(np.nan_to_num(z)) >= 1.959964).mean()
        assert abs(row["fpr"] - share) < 0.03 + 3 * math.sqrt(share * (1 - share) / 500) and row["passed"] == (row["fpr"] <= 0.05)


def test_forecast_backtest_misses_by_little_more_than_chance(spark, sf001):
    installs = table(sf001, "installs").assign(ds=lambda t: t["installation_date"].dt.tz_localize(None).dt.floor("D"))
    daily = installs.groupby("ds")["device_id"].nunique()
    held = daily.reindex(pd.date_range(daily.index.max() - pd.Timedelta(days=29), daily.index.max()), fill_value=0)
    row = forecast.install_forecast_backtest(spark, sf001).first()
    assert (row["holdout_days"], row["first_holdout"]) == (30, held.index[0].date())
    assert row["mae"] <= math.sqrt(held.mean()) + held.mean() / 10
