"""Subjects followed over the study: recruitment funnel, retention and the subject-level dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import normalize_subject_id, parse_call_date, parse_record_date
from cohortlens.sources.tables import materialize

FUNNEL_STAGES = ("prescreened", "eligible", "screened", "passed", "randomized", "completed")


def _steps(*conditions: Column) -> Column:
    """How many of the conditions hold before the first one that does not."""
    held = F.lit(0)
    for c in reversed(conditions):
        held = F.when(c, held + 1).otherwise(0)
    return held


def recruitment_funnel(kept: DataFrame, enrl: DataFrame) -> DataFrame:
    """Distinct prescreened people per site and month that reach each stage of recruitment.

    A stage needs all earlier ones; of several prescreens or enrollment rows of a person the one
    that gets furthest counts. Only eligible prescreens that name a subject meet the enrollment
    table, so the many that do not are never joined.
    """
    reached = enrl.groupBy(F.col("screen_id").alias("screen_subjectid")).agg(F.max(_steps(
        F.lit(True), F.col("scrn_ineligible_reasons").isNull(),
        F.col("baseline2_date").isNotNull(), F.col("week16_date").isNotNull(),
    )).alias("steps"))
    person = ["site", F.trunc("date", "month").alias("month"), "redcap_id"]
    eligible = F.col("elig_project_none") == 0
    all_rows = kept.select(*person, F.when(eligible, 2).otherwise(1).alias("stage"))
    screened = kept.where(eligible).join(reached, "screen_subjectid").select(*person, (F.col("steps") + 2).alias("stage"))
    furthest = all_rows.unionByName(screened).groupBy("site", "month", "redcap_id").agg(F.max("stage").alias("stage"))
    return furthest.groupBy("site", "month").agg(
        *[F.count_if(F.col("stage") >= n).alias(name) for n, name in enumerate(FUNNEL_STAGES, 1)]
    )


def _weekly_visits(records: DataFrame) -> DataFrame:
    """Distinct (screen_id, week) of the weekly visit events."""
    week = F.regexp_extract("redcap_event_name", r"^week_([1-9][0-9]?)_arm_1$", 1).try_cast("int")
    return records.select("screen_id", week.alias("week")).where(F.col("week").isNotNull()).distinct()


def retention(records: DataFrame, enrl: DataFrame, arms: DataFrame, calls: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Randomized main-study subjects seen in each study week, per project and arm.

    ``visited`` counts subjects with a record of that week's visit, ``called`` those with a diary
    call dated in it (week 1 starts the day after randomization), and ``mean_diary_days`` averages
    their distinct call dates over all randomized subjects. Every week appears for every group.
    """
    subjects = enrl.where((F.col("pi_prop") == "proper") & F.col("baseline2_date").isNotNull()).select(
        "screen_id", "project", "baseline2_date"
    ).distinct()
    letters = arms.select("screen_id", "trt_grp").distinct()
    subjects = materialize(subjects.join(letters, "screen_id", "left"))  # read three times below

    dates = calls.select(
        normalize_subject_id(F.col("subjectid"), cfg).alias("screen_id"), parse_call_date(F.col("calldate"), cfg).alias("date")
    ).distinct()
    day = F.datediff("date", "baseline2_date")
    group = ["project", "trt_grp", "week"]
    diary = (
        subjects.join(dates, "screen_id").where(day.between(1, 7 * cfg.diary_weeks))
        .groupBy("screen_id", "project", "trt_grp", F.ceil(day / 7).cast("int").alias("week")).agg(F.count("*").alias("days"))
        .groupBy(*group).agg(F.lit(0).alias("visited"), F.count("*").alias("called"), F.sum("days").alias("days"))
    )
    visits = subjects.join(_weekly_visits(records), "screen_id").where(F.col("week").between(1, cfg.diary_weeks))
    visits = visits.groupBy(*group).agg(F.count("*").alias("visited"), F.lit(0).alias("called"), F.lit(0).alias("days"))
    # Every group brings its number of subjects to every week, so weeks without activity stay.
    size = subjects.groupBy("project", "trt_grp").agg(F.count("*").alias("randomized"))
    weeks = size.select(
        "project", "trt_grp", F.explode(F.sequence(F.lit(1), F.lit(cfg.diary_weeks))).alias("week"), "randomized",
        F.lit(0).alias("visited"), F.lit(0).alias("called"), F.lit(0).alias("days"),
    )
    seen = visits.unionByName(diary).withColumn("randomized", F.lit(0))
    return weeks.unionByName(seen).groupBy(*group).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("randomized", "visited", "called")],
        (F.sum("days") / F.sum("randomized")).alias("mean_diary_days"),
    )


def subject_level_dataset(
    records: DataFrame, enrl: DataFrame, arms: DataFrame, calls: DataFrame, events: DataFrame, codebook: DataFrame,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """Each enrollment row with the subject's arms, visits, diary days, adverse events and last contact.

    Every source is reduced to one row per subject before it is joined. ``trt_grp`` lists all arms
    of a subject, ``worst_severity`` is the label of its highest listed severity code, and
    ``last_contact`` the latest valid date of its visits and calls.
    """
    letters = arms.groupBy("screen_id").agg(F.array_join(F.array_sort(F.collect_set("trt_grp")), ",").alias("trt_grp"))
    letters = letters.withColumn("trt_grp", F.nullif("trt_grp", F.lit("")))
    visit_date = F.greatest(*[parse_record_date(F.col(c), cfg) for c in cfg.visit_date_columns])
    last_visits = records.groupBy("screen_id").agg(F.max(visit_date).alias("last_visit"))
    visits = _weekly_visits(records).where(F.col("week").between(1, cfg.diary_weeks)).groupBy("screen_id").agg(
        F.count("*").alias("n_visits"))
    # One row per subject and day first, so that a line with very many calls is combined early.
    days = calls.groupBy(normalize_subject_id(F.col("subjectid"), cfg).alias("screen_id"), "daynumber").agg(
        F.max(parse_call_date(F.col("calldate"), cfg)).alias("last"))
    diary = days.groupBy("screen_id").agg(F.count_if(F.col("daynumber") > 0).alias("n_diary_days"), F.max("last").alias("last_call"))
    severities = codebook.where(F.col("field") == "ae_sev").select(F.col("code").try_cast("int").alias("ae_sev"), "label")
    reports = events.join(severities.dropDuplicates(["ae_sev"]), "ae_sev", "left").groupBy("screen_id").agg(
        F.count("*").alias("n_adverse_events"),
        F.max_by("label", F.when(F.col("label").isNotNull(), F.col("ae_sev"))).alias("worst_severity"),
    )
    df = enrl.distinct()
    for part in (letters, visits, last_visits, diary, reports):
        df = df.join(part, "screen_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_visits", "n_diary_days", "n_adverse_events")]
    return df.select(
        "screen_id", "project", "site", "pi_prop", "sl_status", "scrn_ineligible_reasons", "screen_date",
        "baseline2_date", "week16_date", "trt_grp", *counts, "worst_severity",
        F.greatest("last_visit", "last_call").alias("last_contact"),
    )
