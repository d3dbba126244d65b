"""Time from randomization to dropout: retention curves per arm and a test between arms."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.distributions import chi_square_tail

#: Subjects in contact this many days after randomization have reached the final week.
STUDY_DAYS = 106


def dropout_times(subjects: DataFrame, study_days: int = STUDY_DAYS) -> DataFrame:
    """Randomized main-study subjects with one arm: ``project``, ``trt_grp``, ``day``, ``dropped``.

    ``subjects`` is the subject-level dataset. Who reached the final week, or was randomized too
    recently to have reached it, has not dropped out: their time is censored.
    """
    known = subjects.where(
        (F.col("pi_prop") == "proper") & F.col("project").isNotNull() & F.col("baseline2_date").isNotNull() & ~F.contains("trt_grp", F.lit(","))
    ).select("screen_id", "project", "trt_grp", "baseline2_date", "last_contact").distinct()
    cut = known.agg(F.max("last_contact")).scalar()
    day = F.datediff("last_contact", "baseline2_date")
    censored = (day >= study_days) | (F.date_add("baseline2_date", study_days) > cut)
    return known.select("screen_id", "project", "trt_grp", F.least(day, F.lit(study_days)).alias("day"), (~censored).alias("dropped"))


def log_rank(at_risk: np.ndarray, dropouts: np.ndarray) -> tuple[float | None, float | None]:
    """Chi-square and p-value of the log-rank test, from counts [day, arm].

    Both are None if there is one arm, or if the arms' covariance matrix is singular.
    """
    arms = at_risk.shape[1]
    with_dropouts = dropouts.sum(axis=1) > 0
    risk, lost = at_risk[with_dropouts].astype(float), dropouts[with_dropouts].astype(float)
    n, d = risk.sum(axis=1), lost.sum(axis=1)
    share = risk / n[:, None]
    surplus = (lost - d[:, None] * share).sum(axis=0)
    weight = d * (n - d) / np.maximum(n - 1, 1)
    covariance = np.diag(weight @ share) - (share * weight[:, None]).T @ share
    inner = covariance[:-1, :-1]
    if arms < 2 or np.linalg.matrix_rank(inner) < arms - 1:
        return None, None
    statistic = float(surplus[:-1] @ np.linalg.solve(inner, surplus[:-1]))
    return statistic, chi_square_tail(statistic, arms - 1)


def dropout_survival(times: DataFrame) -> DataFrame:
    """Retention per project, arm and day of a dropout (and day 0), with the project's log-rank test.

    ``at_risk`` counts subjects still in the study when the day begins; ``retained`` is the
    Kaplan-Meier estimate after it. Subjects are counted per day first, so a project's group holds a
    few rows per arm and study day however many subjects there are.
    """
    counts = times.groupBy("project", "trt_grp", "day").agg(F.count("*").alias("n"), F.count_if("dropped").alias("dropouts"))

    def curves(rows: pd.DataFrame) -> pd.DataFrame:
        days = np.union1d([0], rows["day"])
        grid = lambda c: rows.pivot_table(index="day", columns="trt_grp", values=c, aggfunc="sum").reindex(days).fillna(0)
        n, lost = grid("n"), grid("dropouts").astype("int64")
        at_risk = n[::-1].cumsum()[::-1].astype("int64")
        statistic, p_value = log_rank(at_risk.to_numpy(), lost.to_numpy())
        retained = (1 - lost / at_risk.clip(lower=1)).cumprod()
        out = pd.concat({"at_risk": at_risk.stack(), "dropouts": lost.stack(), "retained": retained.stack()}, axis=1).reset_index()
        out = out[(out["dropouts"] > 0) | (out["day"] == 0)]
        out = out.assign(project=rows["project"].iloc[0], chi_square=statistic, p_value=p_value)
        return out[["project", "trt_grp", "day", "at_risk", "dropouts", "retained", "chi_square", "p_value"]]

    schema = "project string, trt_grp string, day int, at_risk bigint, dropouts bigint, retained double, chi_square double, p_value double"
    return counts.groupBy("project").applyInPandas(curves, schema)
