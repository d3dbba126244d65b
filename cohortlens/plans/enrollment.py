"""Enrollment: one row per screened subject, and the screening reports built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import checkbox_labels, parse_record_date
from cohortlens.plans.records import with_subject_attributes
from cohortlens.sources.tables import export_order


def _first_filled(value: str, order: Column) -> Column:
    """First non-null ``value`` of a group in ``order`` (a struct), as an aggregate."""
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def _first_on_event(records: DataFrame, event: str, value: str, alias: str) -> DataFrame:
    """Per subject, the first non-null ``value`` among its rows of ``event``.

    Rows are taken in repeat-instance order (null instance last), then in export order. The
    lookup is a per-subject aggregate combined on the map side, so a subject with many rows never
    has to be gathered in one task.
    """
    order = F.struct(
        F.coalesce(F.col("redcap_repeat_instance"), F.lit(2**31 - 1)),
        export_order(records),
    )
    return (
        records.where(F.col("redcap_event_name") == event)
        .groupBy(F.col("screen_id").alias(f"__sid_{alias}"))
        .agg(_first_filled(value, order).alias(alias))
    )


def enrollment(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per distinct screening row with status, reasons and key visit dates.

    The randomization date is the ``ps2_date`` of the subject's randomization-visit row and the
    week-16 date the ``pevn_date_session_all`` of its final-visit row (the first filled one if a
    visit was exported more than once). Repeated identical screening rows count once; subjects
    without a screening row are absent. Only the screening rows are deduplicated and shuffled
    whole; the two dates travel as one small per-subject aggregate each.
    """
    screening = records.where(F.col("redcap_event_name") == cfg.screening_event).distinct()
    ps2 = _first_on_event(records, cfg.randomization_event, "ps2_date", "__ps2")
    wk16 = _first_on_event(records, cfg.final_visit_event, "pevn_date_session_all", "__wk16")
    joined = (
        screening.join(ps2, screening["screen_id"] == ps2["__sid___ps2"], "left")
        .join(wk16, screening["screen_id"] == wk16["__sid___wk16"], "left")
    )
    out = joined.select(
        screening["screen_id"],
        "sl_status",
        checkbox_labels(cfg.ineligibility_boxes).alias("scrn_ineligible_reasons"),
        "screen_date",
        parse_record_date(F.col("__ps2"), cfg).alias("baseline2_date"),
        F.col("__wk16").alias("week16_date"),
    )
    return with_subject_attributes(out, cfg)


def screening_eligibility(enrl: DataFrame) -> DataFrame:
    """Main-study screenings counted by project, site and eligibility (reasons null = eligible).

    Long form: one row per present (project, site, eligible) with its count.
    """
    df = enrl.where(F.col("pi_prop") == "proper")
    eligible = F.when(F.col("scrn_ineligible_reasons").isNull(), "eligible").otherwise("ineligible")
    return df.groupBy("project", "site", eligible.alias("eligible")).agg(F.count(F.lit(1)).alias("n"))


def screening_eligibility_wide(enrl: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The eligibility counts with one column per ``<site>_<eligible>``; null where none."""
    long = screening_eligibility(enrl).withColumn(
        "col", F.concat_ws("_", F.col("site"), F.col("eligible"))
    )
    cols = [f"{s}_{e}" for s in cfg.site_names for e in ("eligible", "ineligible")]
    wide = long.groupBy("project").pivot("col", cols).agg(F.first("n"))
    return wide.select("project", *[F.col(c).cast("bigint").alias(c) for c in cols])


def screening_exclusions(enrl: DataFrame) -> DataFrame:
    """Ineligibility reasons of main-study screenings counted by project, reason and site.

    Reasons are split on every comma and each piece is counted as given, so a label containing a
    comma counts as several reasons. Rows with a null project, site or reason are dropped.
    """
    df = enrl.where(F.col("pi_prop") == "proper")
    pieces = df.select(
        "project", "site", F.explode(F.split(F.col("scrn_ineligible_reasons"), ",")).alias("reason")
    ).dropna(subset=["project", "site", "reason"])
    return pieces.groupBy("project", "reason", "site").agg(F.count(F.lit(1)).alias("n"))


def screening_exclusions_wide(enrl: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The exclusion counts with one column per site; null where a site has none."""
    long = screening_exclusions(enrl)
    sites = list(cfg.site_names)
    wide = long.groupBy("project", "reason").pivot("site", sites).agg(F.first("n"))
    return wide.select("project", "reason", *[F.col(s).cast("bigint").alias(s) for s in sites])


def screening_counts(enrl: DataFrame) -> DataFrame:
    """All screenings by eligibility, and their exclusion reasons, per project and site.

    Columns ``part`` (``eligibility`` or ``reason``), ``project``, ``site``, ``name``, ``n``. A
    screening without a reason is eligible. Reasons are split on every comma; those without a
    project or site are left out, while eligibility keeps them.
    """
    reasons = F.col("scrn_ineligible_reasons")
    eligible = F.when(reasons.isNull(), "eligible").otherwise("ineligible")
    whole = enrl.select(F.lit("eligibility").alias("part"), "project", "site", eligible.alias("name"))
    pieces = enrl.select(F.lit("reason").alias("part"), "project", "site", F.explode(F.split(reasons, ",")).alias("name")).dropna()
    return whole.unionByName(pieces).groupBy("part", "project", "site", "name").agg(F.count("*").alias("n"))
