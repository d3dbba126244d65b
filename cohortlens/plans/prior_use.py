"""Product use before each adverse event: the last complete diary week before its onset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import parse_record_date
from cohortlens.plans.adverse_events import ae_code_resolve

USE_MEASURES = ("cigs", "studycigs", "nonstudycigs", "nstudypods", "nnonstudypods")
REPORT_KEYS = ("screen_id", "redcap_event_name", "redcap_repeat_instrument", "redcap_repeat_instance")


def answered_weeks(daily: DataFrame, measures: tuple[str, ...] = USE_MEASURES) -> DataFrame:
    """Per subject, ``weeks``: its study weeks with a call, each with its last date and mean use.

    Week 0 ends on the randomization date, week N seven days times N later. A subject has at most one
    entry per study week, so the array stays small however many calls there are.
    """
    number = F.regexp_extract("week", r"^week([0-9]+)$", 1).try_cast("int")
    weeks = daily.where("week is not null").groupBy("screen_id", "baseline2_date", "week").agg(
        F.count("call_datetime").alias("calls"), *[F.avg(m).alias(m) for m in measures]
    )
    weeks = weeks.where("calls > 0").withColumn("last_day", F.date_add("baseline2_date", 7 * number)).where("last_day is not null")
    return weeks.groupBy("screen_id").agg(F.array_sort(F.collect_list(F.struct("last_day", "week", *measures))).alias("weeks"))


def ae_prior_use(events: DataFrame, dates: DataFrame, daily: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every adverse-event report with its onset and the use in the latest week that ended before it.

    Each report meets its subject's weeks in one equality join and picks its week from them, so no
    join compares dates.
    """
    onsets = dates.select(*[F.col(k).alias(f"_{k}") for k in REPORT_KEYS], parse_record_date(F.col("ae_onset_date"), cfg).alias("onset_date"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in REPORT_KEYS]
    reports = ae_code_resolve(events, cfg).join(onsets, same, "left")
    reports = reports.join(answered_weeks(daily), "screen_id", "left")
    ended = F.filter("weeks", lambda week: week["last_day"] < F.col("onset_date"))
    last = F.element_at(F.when(F.size(ended) > 0, ended), -1)
    return reports.withColumn("_last", last).select(
        *REPORT_KEYS, "ae_meddra", "onset_date", F.col("_last.week").alias("week"), *[F.col(f"_last.{m}").alias(m) for m in USE_MEASURES]
    )
