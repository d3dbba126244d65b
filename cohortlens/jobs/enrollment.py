"""Jobs over enrollment, randomization, demographics and accrual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT
from cohortlens.jobs.common import arms, codebook, enrolled, records
from cohortlens.plans import accrual as ap
from cohortlens.plans import demographics as dm
from cohortlens.plans import enrollment as ep
from cohortlens.plans.assignments import assignments_scan, attach_arms
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path


def enrollment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enrollment table and write it; returns the written table."""
    df = enrolled(spark, data_dir)
    path = fresh_path(spark, "enrollment")
    df.write.parquet(path)
    return spark.read.parquet(path)


def randomization_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The randomization list renamed, with each arm's overall group."""
    return assignments_scan(read_table(spark, data_dir, "assignments"))


def enrolled_with_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enrolled subject with its arm and menthol status."""
    e = enrolled(spark, data_dir).select("screen_id")
    return attach_arms(e, arms(spark, data_dir))


def screening_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible and ineligible main-study screenings per project and site."""
    return ep.screening_eligibility_wide(enrolled(spark, data_dir))


def screening_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screening ineligibility reasons per project, reason and site."""
    return ep.screening_exclusions_wide(enrolled(spark, data_dir))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographics of every screening record."""
    return dm.demographics(records(spark, data_dir), arms(spark, data_dir), codebook(spark, data_dir))


def _population(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.demographic_population(demographics(spark, data_dir), enrolled(spark, data_dir))


def _screened(spark: SparkSession, data_dir: str) -> DataFrame:
    return demographics(spark, data_dir).where("pi_prop = 'proper'")


def demographics_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-study screenings by sex and site."""
    return dm.demographic_counts(_screened(spark, data_dir), "screen_sex")


def demographics_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-study screenings by ethnicity and site."""
    return dm.demographic_counts(_screened(spark, data_dir), "latino")


def demographics_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-study screenings by race and site."""
    return dm.demographic_counts(_screened(spark, data_dir), "race")


def demographics_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of main-study screenings per site."""
    return dm.demographic_age(_screened(spark, data_dir))


def demographic_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three demographic report tables in long form."""
    return dm.demographic_tables(_population(spark, data_dir))


def _randomized(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.randomized_population(demographics(spark, data_dir), enrolled(spark, data_dir))


def randomized_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, ethnicity, race and mean age of randomized subjects, one column per site."""
    return dm.demographic_table_wide(_randomized(spark, data_dir), "table2", DEFAULT.site_names, None, "no_site")


def randomized_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex, ethnicity, race and mean age of randomized subjects, one column per arm."""
    letters = ["A3", "C3", "T3", "Q3", "D3", "G3", "S3", "B3", "E3", "R3"]
    return dm.demographic_table_wide(_randomized(spark, data_dir), "table3", letters, "other_arm", "no_arm")


def screening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligibility and exclusion reasons of all screenings, pilots included; written to a new table."""
    path = fresh_path(spark, "screening_report")
    ep.screening_counts(enrollment_table(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def accrual_project1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative randomizations of Project 1 by date."""
    return ap.accrual_actual(enrolled(spark, data_dir), "Project 1").select("date", "randomized")


def accrual_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly target accrual line of each project."""
    return ap.accrual_target(read_table(spark, data_dir, "accrual_goals"))


def accrual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and target accrual series of every project."""
    return ap.accrual_series(enrolled(spark, data_dir), read_table(spark, data_dir, "accrual_goals"))
