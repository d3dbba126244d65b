"""Jobs over site prescreens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import recruitment as rc
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path


def kept_prescreens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked prescreens without test records or early dates, with exclusion flags."""
    return rc.prescreens(read_table(spark, data_dir, "prescreens")).select(*rc.PRESCREEN_COLUMNS)


def prescreen_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept prescreens by eligibility and site."""
    return rc.prescreen_eligibility(rc.prescreens(read_table(spark, data_dir, "prescreens")))


def prescreen_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept prescreens meeting each exclusion criterion, per site."""
    return rc.prescreen_exclusions(rc.prescreens(read_table(spark, data_dir, "prescreens")))


def recruitment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole recruitment job: clean the prescreens of all sites and write the eligibility table."""
    table = rc.prescreen_eligibility(rc.prescreens(read_table(spark, data_dir, "prescreens")))
    path = fresh_path(spark, "recruitment_report")
    table.write.parquet(path)
    return spark.read.parquet(path)
