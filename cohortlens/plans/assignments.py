"""The randomization list: arms, menthol status and overall product group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def overall_group(letter: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Overall product group of a randomization letter; exact match, anything else null."""
    expr = None
    for code, group in cfg.arm_groups:
        cond = letter == F.lit(code)
        expr = F.when(cond, F.lit(group)) if expr is None else expr.when(cond, F.lit(group))
    return expr


def assignments_scan(assignments: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Randomization rows renamed to ``screen_id``, ``menthol_status``, ``trt_grp`` plus the group.

    Values are kept as given: no trimming or case change, repeated rows stay.
    """
    letter = F.col("randomization_letter")
    return assignments.select(
        F.col("participant_id").alias("screen_id"),
        F.col("menthol_status"),
        letter.alias("trt_grp"),
        overall_group(letter, cfg).alias("overall_group"),
    )


def attach_arms(df: DataFrame, arms: DataFrame, id_col: str = "screen_id") -> DataFrame:
    """Left-join the randomization columns on the exact subject id.

    Each matching randomization row gives one output row; unmatched subjects get nulls and a null
    id matches nothing. The randomization list grows with the number of subjects, so the join
    strategy is left to the planner, which broadcasts it only while its measured size is small.
    """
    a = arms.withColumnRenamed("screen_id", "__arm_id")
    out = df.join(a, df[id_col] == a["__arm_id"], "left")
    return out.drop("__arm_id")
