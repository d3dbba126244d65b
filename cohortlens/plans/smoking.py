"""Smoking over the study: smoke-free spells with the relapse after each, from the daily diary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smoke_free_spells(daily: DataFrame) -> DataFrame:
    """Runs of consecutive smoke-free days of each main-study subject, and the next smoking day.

    A day with any cigarettes in one of its rows is a smoking day, else one with a row of two zero
    answers is smoke-free; any other day, and one without a call, is unknown and ends a spell. Rows are
    combined per day first, so the windows see each study day of a subject once.
    """
    study, other = F.col("studycigs"), F.col("nonstudycigs")
    own = daily.where((F.col("pi_prop") == "proper") & F.col("daynumberEX").isNotNull())
    days = own.groupBy("screen_id", "baseline2_date", F.col("daynumberEX").alias("day")).agg(
        F.bool_or(F.coalesce(study > 0, F.lit(False)) | F.coalesce(other > 0, F.lit(False))).alias("smoked"),
        F.bool_or(F.coalesce((study == 0) & (other == 0), F.lit(False))).alias("clean"),
    )
    ordered = Window.partitionBy("screen_id").orderBy("day")
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    days = days.withColumn("relapse_day", F.min(F.when(F.col("smoked"), F.col("day"))).over(later))
    free = days.where(F.col("clean") & ~F.col("smoked"))
    # Within a run of days, the day less its rank stays the same.
    free = free.withColumn("run", F.col("day") - F.row_number().over(ordered))
    spells = free.groupBy("screen_id", "baseline2_date", "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.min("relapse_day").alias("relapse_day")
    )
    return spells.select("screen_id", "start_day", "end_day", "relapse_day", F.date_add("baseline2_date", F.col("relapse_day")).alias("relapse_date"))
