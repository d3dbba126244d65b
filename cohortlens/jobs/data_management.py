"""Jobs that keep the study's tables in order: linkage, audits of exports and forms, and releases."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans import export_changes, forms, linkage, release
from cohortlens.sources import read_table
from cohortlens.sources.tables import fresh_path

#: Session setting that names the secret of released subject keys.
SECRET_KEY = "cohortlens.release.secret"


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def prescreen_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the screened subject of each prescreen, and how well the known links were found."""
    screened = read_table(spark, data_dir, "screening_contacts")
    links = _written(linkage.link_prescreens(read_table(spark, data_dir, "prescreen_contacts"), screened), "prescreen_links")
    _written(linkage.link_quality(links, read_table(spark, data_dir, "prescreens"), screened), "prescreen_link_quality")
    return links


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail between the records export and the later one; returns the written table."""
    changes = export_changes.export_changes(read_table(spark, data_dir, "visit_records"), read_table(spark, data_dir, "visit_records_later"))
    return _written(changes, "record_changes")


def form_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion of every case-report form per site and event."""
    return forms.form_completion(read_table(spark, data_dir, "form_status"), read_table(spark, data_dir, "visit_records"))


def deidentified_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the released records and diary calls; returns the records.

    The session setting ``cohortlens.release.secret`` makes the keys repeatable. Without it they come
    from a new secret that is kept nowhere, so this release cannot be linked to any other.
    """
    secret = spark.conf.get(SECRET_KEY, None) or secrets.token_hex(32)
    records = read_table(spark, data_dir, "visit_records")
    _written(release.released_calls(read_table(spark, data_dir, "diary_calls"), records, secret), "released_calls")
    return _written(release.released_records(records, secret), "released_records")
