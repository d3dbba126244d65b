"""Weekly smoking over the whole study by product group, with a random level for each subject."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def weekly_smoking(daily: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Main-study subjects' mean cigarettes per day of each study week, with their product group.

    A subject listed in two groups is observed in each.
    """
    week = F.regexp_extract("week", r"^week([0-9]{2})$", 1).try_cast("int")
    smoked = F.col("studycigs") + F.col("nonstudycigs")
    rows = daily.where((F.col("pi_prop") == "proper") & F.col("project").isNotNull()).withColumn("w", week)
    weeks = rows.where(F.col("w").between(1, cfg.diary_weeks)).groupBy("screen_id", "project", "w").agg(F.avg(smoked).alias("y"))
    groups = arms.select("screen_id", F.col("overall_group").alias("grp")).dropna().distinct()
    return weeks.where("y is not null").join(groups, "screen_id")


class _Sums:
    """What the likelihood needs of the units that have equally many observations, per product group."""

    def __init__(self, rows: pd.DataFrame, group: str):
        own = rows[rows["grp"] == group]
        self.n, self.units = own["n"].to_numpy(float), own["units"].to_numpy(float)
        for c in ("w", "ww", "y", "yy", "wy", "w_w", "w_y", "y_y"):
            setattr(self, c, own[c].to_numpy(float))

    def fit(self, ratio: float) -> tuple[np.ndarray, np.ndarray, float]:
        """Level and slope, their unscaled covariance and the residual sum, given unit over residual variance."""
        c = ratio / (1 + self.n * ratio)
        level, cross = (self.units * self.n * (1 - c * self.n)).sum(), (self.w * (1 - c * self.n)).sum()
        inverse = np.linalg.inv([[level, cross], [cross, (self.ww - c * self.w_w).sum()]])
        right = np.array([(self.y * (1 - c * self.n)).sum(), (self.wy - c * self.w_y).sum()])
        beta = inverse @ right
        return beta, inverse, (self.yy - c * self.y_y).sum() - right @ beta

    def unit_residuals(self, beta: np.ndarray) -> np.ndarray:
        """Squares of the units' summed residuals, added up."""
        a, b = beta
        return self.y_y - 2 * a * self.n * self.y - 2 * b * self.w_y + self.units * (a * self.n) ** 2 + 2 * a * b * self.n * self.w + b * b * self.w_w


def fit_random_levels(rows: pd.DataFrame, groups: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Maximum-likelihood estimates and errors per term; None if there is no unique finite maximum.

    ``rows`` are sums per group and number of observations (see :func:`smoking_trajectories`). Each
    group has its own line, so for a given ratio of the variances the fit is closed; the ratio is the
    root of the profile likelihood's slope.
    """
    first, *others = groups
    names = ["intercept", "week", *others, *[f"week:{g}" for g in others]]
    nothing = {name: (None, None) for name in [*names, "unit", "residual"]}
    parts = [_Sums(rows, g) for g in groups]
    total = float((rows["n"] * rows["units"]).sum())
    spread = lambda p: (p.ww.sum() - p.w.sum() ** 2 / max((p.n * p.units).sum(), 1)) if len(p.n) else 0.0
    if (rows["n"] < 2).all() or any(spread(p) < 1e-9 for p in parts):
        return nothing

    def slope(ratio: float) -> float:
        """Derivative of the log-likelihood, by the variance ratio."""
        fits = [p.fit(ratio) for p in parts]
        rest = sum(f[2] for f in fits)
        gain = sum((p.unit_residuals(f[0]) / (1 + p.n * ratio) ** 2).sum() for p, f in zip(parts, fits))
        return total / 2 * gain / max(rest, 1e-300) - sum((p.units * p.n / (1 + p.n * ratio)).sum() for p in parts) / 2

    def likelihood(ratio: float) -> float:
        rest = sum(p.fit(ratio)[2] for p in parts)
        return -total / 2 * math.log(max(rest, 1e-300)) - sum((p.units * np.log1p(p.n * ratio)).sum() for p in parts) / 2

    if sum(p.fit(0.0)[2] for p in parts) <= 1e-12 * max(float(rows["yy"].sum()), 1e-300):
        return nothing  # a perfect fit: the likelihood has no bound
    grid = [0.0, *np.logspace(-8, 8, 129)]
    slopes = [slope(r) for r in grid]
    if slopes[-1] > 0:
        return nothing
    peaks = [0.0] if slopes[0] <= 0 else []
    for lo, hi, up, down in zip(grid, grid[1:], slopes, slopes[1:]):
        if up > 0 >= down:
            for _ in range(200):
                middle = (lo + hi) / 2
                lo, hi = (middle, hi) if slope(middle) > 0 else (lo, middle)
            peaks.append((lo + hi) / 2)
    ratio = max(peaks, key=likelihood)
    fits = [p.fit(ratio) for p in parts]
    residual = sum(f[2] for f in fits) / total
    if residual <= 0:
        return nothing
    (a, b), cov, _ = fits[0]
    out = {"intercept": (a, math.sqrt(residual * cov[0, 0])), "week": (b, math.sqrt(residual * cov[1, 1]))}
    for name, (beta, own, _) in zip(others, fits[1:]):
        out[name] = (beta[0] - a, math.sqrt(residual * (own[0, 0] + cov[0, 0])))
        out[f"week:{name}"] = (beta[1] - b, math.sqrt(residual * (own[1, 1] + cov[1, 1])))
    return {**{name: out[name] for name in names}, "unit": (ratio * residual, None), "residual": (residual, None)}


def smoking_trajectories(observations: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Linear mixed model per project: smoking by week and product group, with a random level per unit.

    ``observations`` (``project``, ``grp``, ``screen_id``, ``w``, ``y``) are summed per unit, then over
    the units of a group with equally many weeks. These sums are all that the likelihood depends on,
    so however many subjects there are, a project's fit reads a few dozen rows.
    """
    groups = list(dict.fromkeys(g for _, g in cfg.arm_groups))
    w, y = F.col("w").cast("double"), F.col("y")
    units = observations.groupBy("project", "grp", "screen_id").agg(
        F.count("*").alias("n"), F.sum(w).alias("w"), F.sum(w * w).alias("ww"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"), F.sum(w * y).alias("wy")
    )
    sums = units.groupBy("project", "grp", "n").agg(
        F.count("*").alias("units"), *[F.sum(c).alias(c) for c in ("w", "ww", "y", "yy", "wy")],
        F.sum(F.col("w") * F.col("w")).alias("w_w"), F.sum(F.col("w") * F.col("y")).alias("w_y"), F.sum(F.col("y") * F.col("y")).alias("y_y"),
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        terms = fit_random_levels(rows, groups)
        n = int((rows["n"] * rows["units"]).sum())
        return pd.DataFrame([(rows["project"].iloc[0], term, b, e, n) for term, (b, e) in terms.items()], columns=["project", "term", "estimate", "std_error", "n"])

    return sums.groupBy("project").applyInPandas(fit, "project string, term string, estimate double, std_error double, n bigint")
