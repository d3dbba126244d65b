"""Shared readers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.config import DEFAULT
from cohortlens.plans.assignments import assignments_scan
from cohortlens.plans.enrollment import enrollment
from cohortlens.sources import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_records")


def calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diary_calls")


def arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignments_scan(read_table(spark, data_dir, "assignments"), DEFAULT)


def codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "codebook")


def enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrollment(records(spark, data_dir), DEFAULT)
