"""Primary outcome: cigarettes per day in the final week by product group, adjusted for baseline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def outcome_observations(daily: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Main-study subjects with both measures and a product group: ``project``, ``grp``, ``x``, ``y``.

    ``x`` is the mean of cigarettes per day in the baseline week, ``y`` that of study and non-study
    cigarettes in the final week, over the days that answered both. A subject listed in two groups
    is observed in each.
    """
    smoked = F.col("studycigs") + F.col("nonstudycigs")
    subjects = daily.where((F.col("pi_prop") == "proper") & F.col("project").isNotNull()).groupBy("screen_id", "project").agg(
        F.avg(F.when(F.col("week") == "week0", F.col("cigs"))).alias("x"),
        F.avg(F.when(F.col("week") == f"week{cfg.diary_weeks:02d}", smoked)).alias("y"),
    )
    groups = arms.select("screen_id", F.col("overall_group").alias("grp")).dropna().distinct()
    return subjects.dropna().join(groups, "screen_id")


def outcome_model(observations: DataFrame, cfg: StudyConfig = DEFAULT, by: tuple[str, ...] = ("project",)) -> DataFrame:
    """Least-squares fit of ``y`` on ``x`` and the product group, per project (or the columns ``by``).

    The first configured group is the reference. With one covariate and group indicators the fit
    has a closed form: the slope is the pooled within-group one, and each group's level is its mean
    of ``y`` less the slope times its mean of ``x``. So one aggregation per group is all that the
    observations go through. Estimates are null where the coefficients are not unique (a group
    without subjects, or no spread of ``x`` within any group), and errors where no degree of
    freedom is left.
    """
    names = list(dict.fromkeys(group for _, group in cfg.arm_groups))
    stats = observations.groupBy(*by, "grp").agg(
        F.count("*").alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"), F.regr_sxy("y", "x").alias("sxy"), F.regr_syy("y", "x").alias("syy"),
    )
    one = F.struct("n", "mx", "my")
    fit = stats.groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("n", "sxx", "sxy", "syy")],
        *[F.max(F.when(F.col("grp") == g, one)).alias(f"g{i}") for i, g in enumerate(names)],
    )
    unique = reduce(lambda a, b: a & b, [F.col(f"g{i}").isNotNull() for i in range(len(names))]) & (F.col("sxx") > 0)
    fit = fit.withColumn("slope", F.when(unique, F.col("sxy") / F.col("sxx")))
    freedom = F.col("n") - len(names) - 1
    rest = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    fit = fit.withColumn("variance", F.when(freedom > 0, rest / freedom))

    def level(i: int):
        return F.col(f"g{i}.my") - F.col("slope") * F.col(f"g{i}.mx")

    def term(name: str, estimate, spread):
        error = F.when(F.col("slope").isNotNull(), F.sqrt(F.col("variance") * spread))
        return F.struct(F.lit(name).alias("term"), estimate.alias("estimate"), error.alias("std_error"))

    terms = [
        term("intercept", level(0), 1 / F.col("g0.n") + F.pow("g0.mx", F.lit(2)) / F.nullif("sxx", F.lit(0.0))),
        term("baseline", F.col("slope"), 1 / F.nullif("sxx", F.lit(0.0))),
    ]
    for i, name in enumerate(names[1:], 1):
        apart = F.pow(F.col(f"g{i}.mx") - F.col("g0.mx"), F.lit(2)) / F.nullif("sxx", F.lit(0.0))
        terms.append(term(name, level(i) - level(0), 1 / F.col(f"g{i}.n") + 1 / F.col("g0.n") + apart))
    return fit.select(*by, F.inline(F.array(*terms)), "n")
