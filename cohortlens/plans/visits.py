"""Visit-measure reports: CO, depression and anxiety statistics, symptom counts, arm summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators import complete_grid, summary_stats
from cohortlens.plans.assignments import attach_arms


def with_arm(vm: DataFrame, arms: DataFrame) -> DataFrame:
    """Visit measures of main-study subjects with the randomization arm attached."""
    return attach_arms(vm.where(F.col("pi_prop") == "proper"), arms.select("screen_id", "trt_grp"))


def _measure_summaries(vm: DataFrame, arms: DataFrame, variables: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    df = with_arm(vm, arms).where(F.col("trt_grp").isNotNull() & F.col("week_bin").isNotNull())
    long = summary_stats(df, ["project", "week_bin", "trt_grp"], list(variables), approx_accuracy)
    out = complete_grid(long, ["project", "week_bin", "name"], ["trt_grp"], "value", 0.0)
    return out.select("project", "week_bin", "name", "trt_grp", "value")


def measure_summary(vm: DataFrame, arms: DataFrame, variable: str = "co", approx_accuracy: int | None = None) -> DataFrame:
    """Mean, median and IQR of ``variable`` per project, bin and arm over main-study visits.

    Rows without an arm or bin are left out. Every present (project, bin) gets a value for every
    present arm: the statistic, null when the cell has visits but no value, 0 when it has none.
    """
    return _measure_summaries(vm, arms, [variable], approx_accuracy)


def safety_measure_report(vm: DataFrame, arms: DataFrame, variables=("co", "bdi_total", "oasis_total")) -> DataFrame:
    """The measure summary of several variables with a ``variable`` column, from one pass over the visits."""
    variable = F.regexp_replace("name", "_(mean|median|IQR)$", "")
    return _measure_summaries(vm, arms, variables).select(variable.alias("variable"), "*")


def measure_subject_counts(vm: DataFrame, arms: DataFrame) -> DataFrame:
    """Distinct main-study subjects with binned visits per bin and arm (null arm kept, 0 if none)."""
    df = with_arm(vm, arms).select("week_bin", "trt_grp", "screen_id").distinct()
    n = df.groupBy("week_bin", "trt_grp").agg(F.count(F.lit(1)).alias("n"))
    return complete_grid(n, ["week_bin"], ["trt_grp"], "n", 0)


def severe_symptoms(vm: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Main-study subjects with a symptom rated severe at any weekly visit, by project, symptom, arm."""
    df = with_arm(vm, arms).where(F.col("session").contains("week"))
    entries = [F.struct(F.lit(s).alias("name"), F.col(s).alias("label")) for s in cfg.symptoms]
    long = df.select("project", "trt_grp", "screen_id", F.inline(F.array(*entries)))
    severe = long.where(F.col("label") == cfg.severe_label)
    return (
        severe.select("project", "name", "trt_grp", "screen_id").distinct()
        .groupBy("project", "name", "trt_grp").agg(F.count(F.lit(1)).alias("n"))
    )


def arm_means(vm: DataFrame, arms: DataFrame, project: str, variables=("co", "bdi_total")) -> DataFrame:
    """Per bin and arm (nulls kept), the mean of each variable for one project's main-study visits."""
    df = with_arm(vm, arms).where(F.col("project") == project)
    return df.groupBy("project", "week_bin", "trt_grp").agg(
        *[F.avg(v).alias(f"{v}_mean") for v in variables]
    )


def summary_by_arm(summary: DataFrame) -> DataFrame:
    """Reshape a per-project bin-by-arm summary to rows of (bin, statistic, arm, value).

    The project column is dropped and every other column except ``week_bin`` and ``trt_grp`` is
    unpivoted. A summary covering several projects would put several values in one cell; that is
    reported as an error when the result is computed.
    """
    value_cols = [c for c in summary.columns if c not in ("project", "week_bin", "trt_grp")]
    long = summary.unpivot(
        ["project", "week_bin", "trt_grp"], [F.col(c).cast("double").alias(c) for c in value_cols],
        "name", "value",
    )
    cells = long.groupBy("week_bin", "name", "trt_grp").agg(
        F.count(F.lit(1)).alias("__rows"), F.first("value").alias("value"),
        F.min("project").alias("__first"), F.max("project").alias("__last"),
    )
    # Over all cells: a summary of several projects is wrong even where they share no cell.
    everything = Window.partitionBy()
    several = (F.min("__first").over(everything) != F.max("__last").over(everything)) | (F.col("__rows") > 1)
    cells = cells.withColumn("__several", several)
    guard = F.when(F.col("__several"), F.raise_error(F.lit("summary covers several projects")))
    return cells.select("week_bin", "name", "trt_grp", F.coalesce(guard.cast("double"), F.col("value")).alias("value"))
