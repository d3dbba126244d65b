"""Jobs over visit measures: safety statistics, symptom counts and arm summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.jobs.common import arms, codebook, records
from cohortlens.plans import records as rp
from cohortlens.plans import visits as vp
from cohortlens.sources.tables import fresh_path


def _vm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.visit_measures(records(spark, data_dir), codebook(spark, data_dir))


def co_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO statistics per project, bin and arm."""
    return vp.measure_summary(_vm(spark, data_dir), arms(spark, data_dir), "co")


def co_summary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """CO statistics with sketch-based quantiles, for very large visit tables."""
    return vp.measure_summary(_vm(spark, data_dir), arms(spark, data_dir), "co", approx_accuracy=10_000)


def visit_subject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct main-study subjects with binned visits per bin and arm."""
    return vp.measure_subject_counts(_vm(spark, data_dir), arms(spark, data_dir))


def severe_symptom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with a severe symptom at a weekly visit per project, symptom and arm."""
    return vp.severe_symptoms(_vm(spark, data_dir), arms(spark, data_dir))


def project1_arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project 1's CO and BDI means reshaped to (bin, statistic, arm) rows."""
    return vp.summary_by_arm(vp.arm_means(_vm(spark, data_dir), arms(spark, data_dir), "Project 1"))


def safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole visit job: write the visit measures, then the CO/BDI/OASIS report table."""
    vm = _vm(spark, data_dir)
    vm_path = fresh_path(spark, "visit_measures")
    vm.write.parquet(vm_path)
    report = vp.safety_measure_report(spark.read.parquet(vm_path), arms(spark, data_dir))
    path = fresh_path(spark, "safety_measure_report")
    report.write.parquet(path)
    return spark.read.parquet(path)
