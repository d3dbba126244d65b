"""Jobs that follow subjects over the study and check what the exports say about them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs import diary
from cohortlens.jobs.common import arms, calls, codebook, enrolled, records
from cohortlens.plans import data_checks, follow_up, outcome
from cohortlens.plans.recruitment import prescreens
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path


def recruitment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reaching each stage from prescreen to the final visit, per site and month."""
    return follow_up.recruitment_funnel(prescreens(read_table(spark, data_dir, "prescreens")), enrolled(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomized subjects seen in each study week, per project and arm."""
    return follow_up.retention(records(spark, data_dir), enrolled(spark, data_dir), arms(spark, data_dir), calls(spark, data_dir))


def subject_level_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subject-level analysis dataset and write it; returns the written table."""
    path = fresh_path(spark, "subject_level_dataset")
    follow_up.subject_level_dataset(
        records(spark, data_dir), enrolled(spark, data_dir), arms(spark, data_dir), calls(spark, data_dir),
        read_table(spark, data_dir, "adverse_events"), codebook(spark, data_dir),
    ).write.parquet(path)
    return spark.read.parquet(path)


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary outcome compared between product groups, adjusted for baseline smoking."""
    return outcome.outcome_model(outcome.outcome_observations(diary.daily(spark, data_dir), arms(spark, data_dir)))


def codebook_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each coded answer of the records and adverse events occurs."""
    tables = {"visit_records": records(spark, data_dir), "adverse_events": read_table(spark, data_dir, "adverse_events")}
    return data_checks.codebook_frequencies(tables, codebook(spark, data_dir))


def data_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings within and between the exports for the sites to resolve."""
    return data_checks.data_discrepancies(
        records(spark, data_dir), calls(spark, data_dir), read_table(spark, data_dir, "adverse_events"),
        read_table(spark, data_dir, "assignments"), codebook(spark, data_dir),
    )
