"""Lapses of the phone diary: several days in a row without a call, so that staff can phone the subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig

#: Missed days in a row that make a lapse.
LAPSE_DAYS = 3


def diary_lapses(call_dates: DataFrame, enrl: DataFrame, cfg: StudyConfig = DEFAULT, least: int = LAPSE_DAYS) -> DataFrame:
    """Lapses of randomized subjects: ``screen_id``, ``last_call``, ``next_call``, ``missed_days``.

    ``call_dates`` (``screen_id``, ``date``) holds the dates of all calls, those of unknown callers too:
    the latest one tells how far the diary has come. A lapse that no call has ended runs until then, or
    to the last diary day of the subject.
    """
    now = call_dates.agg(F.max("date")).scalar()
    last_day = F.date_add("baseline2_date", 7 * cfg.diary_weeks)
    ends = enrl.where("baseline2_date is not null").select("screen_id", last_day.alias("last_day")).distinct()
    dates = call_dates.dropna().distinct().join(ends, "screen_id").where("date <= last_day")
    after = F.lead("date").over(Window.partitionBy("screen_id").orderBy("date"))
    dates = dates.select("screen_id", F.col("date").alias("last_call"), after.alias("next_call"), F.least("last_day", now).alias("until"))
    missed = F.coalesce(F.datediff("next_call", "last_call") - 1, F.datediff("until", "last_call"))
    return dates.withColumn("missed_days", missed).where(F.col("missed_days") >= least).drop("until")


def lapse_updates(before: DataFrame, after: DataFrame) -> DataFrame:
    """What staff must do when alerts change: ``action`` is new, changed or withdrawn, with the current lapse."""
    old = before.select("screen_id", "last_call", F.struct("next_call", "missed_days").alias("old"))
    new = after.select("screen_id", "last_call", F.struct("next_call", "missed_days").alias("new"))
    action = F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "withdrawn").when(F.col("old") != F.col("new"), "changed")
    met = old.join(new, ["screen_id", "last_call"], "full").withColumn("action", action).where("action is not null")
    return met.select("screen_id", "last_call", "action", "new.next_call", "new.missed_days")
