"""Jobs over the case-report records: scans, subject attributes, codes and visit forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.jobs.common import arms, codebook, records
from cohortlens.plans import records as rp
from cohortlens.sources.ingest import ingest_records, validate_records
from cohortlens.sources.tables import table_path


def screening_race_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening rows limited to the id, bookkeeping columns and the race checkboxes."""
    return rp.records_scan(records(spark, data_dir), ["screen_id", "screen_race"], [DEFAULT.screening_event])


def ingested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated records written by event; returns the accepted rows' id, event and session."""
    out = ingest_records(spark, table_path(data_dir, "visit_records"), DEFAULT)
    return out.rows.select("screen_id", "redcap_event_name", "session")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct record rows the ingestion sets aside (no subject id, or an unknown event), with the reason."""
    _, rejected = validate_records(records(spark, data_dir), DEFAULT)
    return rejected.select("screen_id", "redcap_event_name", "redcap_repeat_instance", "reason")


def subject_project_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project and site of every subject id in the records."""
    return rp.subject_project_site(records(spark, data_dir))


def subject_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pilot or main-study cohort of every subject id in the records."""
    return rp.subject_cohort(records(spark, data_dir))


def race_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening rows with their race boxes collapsed into one label list."""
    return rp.race_collapse(records(spark, data_dir)).select("screen_id", "redcap_event_name", "screen_race")


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows with coded fields replaced by their labels."""
    df = rp.decode_labels(records(spark, data_dir), codebook(spark, data_dir))
    return df.select(
        "screen_id", "redcap_event_name", "screen_sex", "podd_cough", "podd_dyspnea", "pevn_cough",
        "pevn_dyspnea",
    )


def visit_week_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session and reporting bin of every record row."""
    return rp.visit_week_bins(records(spark, data_dir)).select(
        "screen_id", "redcap_event_name", "session", "week_bin"
    )


def randomization_date_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomization-visit dates filled across each subject's events, both directions."""
    return rp.subject_fill(records(spark, data_dir), ["ps2_date"]).select(
        "screen_id", "redcap_event_name", "ps2_date_updown", "ps2_date_downup"
    ).withColumnsRenamed({"ps2_date_updown": "ps2_updown", "ps2_date_downup": "ps2_downup"})


def session_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record rows with their session and its position in visit order."""
    return rp.level_order(records(spark, data_dir))


def co_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single carbon-monoxide reading of each record row."""
    return rp.co_reading(records(spark, data_dir)).select("screen_id", "redcap_event_name", "co")


def visit_forms_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit scores by form with affix-free column names."""
    return rp.visit_form_split(records(spark, data_dir))


def visit_forms_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three visit forms restacked into one table."""
    return rp.visit_form_union(records(spark, data_dir))


def visit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per binned visit with CO, symptoms and scores."""
    return rp.visit_measures(records(spark, data_dir), codebook(spark, data_dir))


def session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated visit rows of main-study subjects per session and project."""
    return rp.session_distribution(records(spark, data_dir))


def violation_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening violation notes with the subject's arm."""
    return rp.protocol_violations(records(spark, data_dir), arms(spark, data_dir)).select(
        "screen_id", "nonmed_note", "menthol_status", "trt_grp", "overall_group"
    )


def distinct_subject_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null raw diary subject ids with their canonical form."""
    from cohortlens.functions import normalize_subject_id
    from cohortlens.jobs.common import calls

    ids = calls(spark, data_dir).select("subjectid").where(F.col("subjectid").isNotNull()).distinct()
    return ids.select("subjectid", normalize_subject_id(F.col("subjectid")).alias("screen_id"))
