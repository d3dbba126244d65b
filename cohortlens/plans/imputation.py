"""Primary outcome with missed diary days filled in several times (multiple imputation).

Subjects who stop answering the diary would drop out of the outcome model, and with them those for whom
the study went badly. Instead, every missed day of the final week is drawn from what is known about the
subject: smoking before the study, the product group and the days that were answered. Each of the
completed data sets is analysed like real data, and their disagreement widens the pooled errors.

Draws are functions of the subject, the day and the imputation, so runs agree however rows are dealt out.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans.outcome import outcome_model
from cohortlens.sources.tables import materialize

IMPUTATIONS = 20


def final_week_days(daily: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Main-study subjects with baseline smoking ``x`` and a group: their ``answered`` final days.

    ``answered`` holds one entry per day of the final week, null where the subject did not answer both
    cigarette questions; ``before`` is the mean of the earlier answered study days.
    """
    last = 7 * cfg.diary_weeks
    smoked, day = F.col("studycigs") + F.col("nonstudycigs"), F.col("day")
    base = F.when(F.col("week") == "week0", F.col("cigs"))
    days = daily.where((F.col("pi_prop") == "proper") & F.col("project").isNotNull()).groupBy("screen_id", "project", F.col("daynumberEX").alias("day")).agg(
        F.avg(smoked).alias("smoked"), F.sum(base).alias("cigs"), F.count(base).alias("n")
    )
    final = F.map_from_entries(F.collect_list(F.when(day.between(last - 6, last) & F.col("smoked").isNotNull(), F.struct("day", "smoked"))))
    subjects = days.groupBy("screen_id", "project").agg(
        F.try_divide(F.sum("cigs"), F.sum("n")).alias("x"), F.avg(F.when(day <= last - 7, F.col("smoked"))).alias("before"), final.alias("final")
    )
    answered = F.transform(F.sequence(F.lit(last - 6), F.lit(last)), lambda d: F.try_element_at("final", d))
    groups = arms.select("screen_id", F.col("overall_group").alias("grp")).dropna().distinct()
    return subjects.where("x is not null").join(groups, "screen_id").select("project", "screen_id", "grp", "x", "before", answered.alias("answered"))


def _features(cfg: StudyConfig) -> list[Column]:
    """Constant, baseline smoking, product groups, and how the earlier study days differ from baseline."""
    names = list(dict.fromkeys(group for _, group in cfg.arm_groups))[1:]
    return [F.lit(1.0), F.col("x"), F.coalesce(F.col("before") - F.col("x"), F.lit(0.0)), *[(F.col("grp") == g).cast("double") for g in names]]


def _draws(project: str, sums: dict, width: int, imputations: int) -> list[tuple]:
    """Plausible values of the model for each imputation: coefficients, subject and day variance.

    Without any answered final day, smoking is taken to stay at its last known level.
    """
    if not sums["units"]:
        beta = [0.0, 1.0, 1.0] + [0.0] * (width - 3)
        return [(project, m, beta, 0.0, 0.0) for m in range(1, imputations + 1)]
    rng = np.random.default_rng([zlib.crc32(project.encode()), 20])
    xx, xy = np.array(sums["xx"]).reshape(width, width), np.array(sums["xy"])
    inverse = np.linalg.pinv(xx, hermitian=True)
    beta = inverse @ xy
    freedom = max(sums["units"] - np.linalg.matrix_rank(xx, hermitian=True), 1)
    variance = max(sums["yy"] - beta @ xy, 0.0) / freedom
    within = sums["within"] / max(sums["more_days"], 1)
    root = np.linalg.cholesky(inverse + 1e-12 * np.eye(width) * max(np.trace(inverse), 1e-12))
    out = []
    for m in range(1, imputations + 1):
        drawn = variance * freedom / rng.chisquare(freedom)
        of_days = within * sums["more_days"] / rng.chisquare(sums["more_days"]) if sums["more_days"] else 0.0
        of_subjects = max(drawn - of_days * sums["per_day"] / sums["units"], 0.0)
        coefficients = beta + math.sqrt(drawn) * root @ rng.standard_normal(width)
        out.append((project, m, coefficients.tolist(), float(of_subjects), float(of_days)))
    return out


def _normal(*keys: Column | str) -> Column:
    """A standard normal number that depends on the keys alone."""
    uniform = lambda salt: (F.shiftrightunsigned(F.xxhash64(F.lit(salt), *keys), 11) + 0.5) / float(1 << 53)
    return F.sqrt(-2 * F.log(uniform("radius"))) * F.cos(2 * math.pi * uniform("angle"))


def completed_outcomes(days: DataFrame, imputations: int = IMPUTATIONS, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every subject's mean of the final week in each imputation: ``project``, ``imputation``, ``grp``, ``x``, ``y``.

    A subject's final days share a deviation from what the model expects. It is drawn given the days
    that were answered, so a few answers already say much about the missed ones. Only sums over
    subjects reach the driver.
    """
    features = F.array(*_features(cfg))
    known = F.filter("answered", lambda v: v.isNotNull())
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, v: a + v)
    df = days.withColumns({"features": features, "k": F.size(known), "mean": F.try_divide(total(known), F.size(known))})
    df = df.withColumn("within", total(F.transform(known, lambda v: (v - F.col("mean")) * (v - F.col("mean")))))
    width = 2 + len(dict.fromkeys(group for _, group in cfg.arm_groups))
    seen, f = F.col("k") > 0, [F.col("features")[i] for i in range(width)]
    sums = df.groupBy("project").agg(
        F.count_if(seen).alias("units"), F.array(*[F.sum(F.when(seen, a * b)) for a in f for b in f]).alias("xx"),
        F.array(*[F.sum(F.when(seen, a * F.col("mean"))) for a in f]).alias("xy"), F.sum(F.when(seen, F.col("mean") * F.col("mean"))).alias("yy"),
        F.sum("within").alias("within"), F.sum(F.greatest(F.col("k") - 1, F.lit(0))).alias("more_days"), F.sum(F.when(seen, 1 / F.greatest(F.col("k"), F.lit(1)))).alias("per_day"),
    ).collect()
    draws = [d for r in sorted(sums, key=lambda r: r["project"]) for d in _draws(r["project"], r.asDict(), width, imputations)]
    draws = df.sparkSession.createDataFrame(draws, "project string, imputation int, beta array<double>, of_subjects double, of_days double")

    each = df.join(F.broadcast(draws), "project")
    expected = total(F.zip_with("features", "beta", lambda a, b: a * b))
    days_mean = F.col("of_days") / F.greatest(F.col("k"), F.lit(1))
    shared = F.when(seen, F.coalesce(F.try_divide(F.col("of_subjects"), F.col("of_subjects") + days_mean), F.lit(0.0))).otherwise(0.0)
    draw = lambda what: _normal(F.lit(what), "screen_id", "grp", "imputation")
    own = F.when(seen, shared * (F.col("mean") - F.col("expected"))).otherwise(0.0) + F.sqrt(F.col("of_subjects") * (1 - shared)) * draw("subject")
    level = each.withColumn("expected", expected).withColumn("level", F.col("expected") + own)
    noise = F.array(*[draw(f"day {i}") for i in range(7)])
    filled = F.zip_with("answered", noise, lambda v, e: F.coalesce(v, F.greatest(F.col("level") + F.sqrt("of_days") * e, F.lit(0.0))))
    return level.select("project", "imputation", "grp", "x", (total(filled) / 7).alias("y"))


def imputed_outcome_model(days: DataFrame, imputations: int = IMPUTATIONS, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The outcome model of every imputation, and pooled over them as imputation 0.

    The pooled error adds the spread between the imputations to the mean error within them.
    """
    fits = materialize(outcome_model(completed_outcomes(days, imputations, cfg), cfg, by=("project", "imputation")))
    fits = fits.select("project", "term", "imputation", "estimate", "std_error", "n")
    between = (1 + 1 / imputations) * F.var_samp("estimate")
    pooled = fits.groupBy("project", "term").agg(
        F.lit(0).alias("imputation"), F.avg("estimate").alias("estimate"),
        F.sqrt(F.avg(F.col("std_error") * F.col("std_error")) + between).alias("std_error"), F.max("n").alias("n"),
    )
    return fits.unionByName(pooled)
