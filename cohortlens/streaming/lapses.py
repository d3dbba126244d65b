"""Alerts about diary lapses from the stream of calls.

The stream appends the date of each call to the table ``dates``, and Spark remembers which files it has taken
in. Alerts are a function of the set of a subject's dates, so repeated calls change nothing and no state is
kept of them. A late call may therefore shorten, split or remove a lapse, and every run reports what changed
since the run before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import normalize_subject_id, parse_call_date
from cohortlens.plans.enrollment import enrollment
from cohortlens.plans.lapses import diary_lapses, lapse_updates
from cohortlens.sources.schemas import DIARY_CALLS, VISIT_RECORDS
from cohortlens.sources.tables import fresh_path
from cohortlens.streaming.diary import run_to_end


def update_alerts(
    spark: SparkSession, landing: str, root: str, records_path: str, previous: DataFrame | None = None, cfg: StudyConfig = DEFAULT
) -> tuple[DataFrame, DataFrame]:
    """Take in new call files; returns all current alerts and what changed against ``previous`` ones.

    ``root`` holds the dates and the stream's progress; a run with the same root goes on where the last
    one stopped. The alerts are written to a new folder each time.
    """
    calls = spark.readStream.schema(DIARY_CALLS).parquet(landing)
    dates = calls.select(normalize_subject_id(F.col("subjectid"), cfg).alias("screen_id"), parse_call_date(F.col("calldate"), cfg).alias("date"))
    path = os.path.join(root, "dates")
    run_to_end(dates.where("date is not null").writeStream.format("parquet").option("path", path).option("checkpointLocation", os.path.join(root, "_progress")))

    enrl = enrollment(spark.read.schema(VISIT_RECORDS).parquet(records_path), cfg)
    written = fresh_path(spark, "diary_lapse_alerts")
    diary_lapses(spark.read.schema("screen_id string, date date").parquet(path), enrl, cfg).write.parquet(written)
    alerts = spark.read.parquet(written)
    return alerts, lapse_updates(alerts.limit(0) if previous is None else previous, alerts)
