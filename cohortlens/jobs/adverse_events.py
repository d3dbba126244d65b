"""Jobs over adverse-event reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.common import arms, codebook
from cohortlens.plans import adverse_events as ae
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ae.ae_records(read_table(spark, data_dir, "adverse_events"), codebook(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ae.ae_clean(_records(spark, data_dir), read_table(spark, data_dir, "terminology"))


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ae.ae_analysis_set(_clean(spark, data_dir), arms(spark, data_dir))


def decoded_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adverse-event reports of the adverse-event visit with labels decoded."""
    return _records(spark, data_dir).select(
        "screen_id", "redcap_event_name", "redcap_repeat_instrument", "redcap_repeat_instance",
        "ae_common", "ae_meddra1", "ae_meddra2", "ae_descrip", "ae_sev",
    )


def resolved_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective code and description text of every report."""
    return ae.ae_code_resolve(read_table(spark, data_dir, "adverse_events")).select(
        "screen_id", "redcap_repeat_instance", "ae_meddra", "ae_descrip"
    )


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with code, term and reporting description."""
    return _clean(spark, data_dir)


def analysis_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Described events of main-study subjects with their arm."""
    return _analysis(spark, data_dir)


def analysis_set_all_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Described events of all subjects, pilots included, with their arm."""
    return ae.ae_analysis_set(_clean(spark, data_dir), arms(spark, data_dir), filter_proper=False)


def review_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis set cut for manual review."""
    return ae.ae_review_set(_analysis(spark, data_dir))


def subjects_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per severity level."""
    return ae.ae_subject_counts(_analysis(spark, data_dir))


def subjects_by_arm_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per arm (null arm kept) and severity level."""
    return ae.ae_subject_counts_by_arm(_analysis(spark, data_dir))


def subjects_by_term_arm_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subjects per description, arm and severity."""
    return ae.ae_term_counts(_analysis(spark, data_dir)).select("description", "trt_grp", "ae_sev", "n")


def incidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole adverse-event job: write the cleaned events, then count subjects per term and severity."""
    clean = _clean(spark, data_dir)
    path = fresh_path(spark, "ae_clean")
    clean.write.parquet(path)
    analysis = ae.ae_analysis_set(spark.read.parquet(path), arms(spark, data_dir))
    return ae.ae_incidence(analysis).select("description", "ae_sev", "n")


def coding_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested terminology codes for described events without a known code."""
    return ae.ae_coding_suggestions(read_table(spark, data_dir, "adverse_events"), read_table(spark, data_dir, "terminology"))
