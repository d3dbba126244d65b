"""Jobs over the phone diary: cleaning steps, the daily and weekly diary, and diary reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.jobs.common import arms, calls, enrolled
from cohortlens.plans import diary as dp
from cohortlens.sources.ingest import clean_calls, ingest_calls, subject_bucket
from cohortlens.sources.tables import fresh_path, table_path


CIGARETTES = ("studycigs", "nonstudycigs")
PODS = ("nstudypods", "nnonstudypods")


def _best(spark: SparkSession, data_dir: str) -> DataFrame:
    return dp.best_calls(dp.prepared_calls(dp.diary_scan(calls(spark, data_dir))))


def _best_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject, day and time of the best calls: all that the anchors and study weeks need."""
    return _best(spark, data_dir).select("screen_id", "daynumber", "call_datetime")


def scanned_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw calls with lower-case names and normalized subject ids."""
    return dp.diary_scan(calls(spark, data_dir))


def ingested_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls cleaned, bad rows set aside, written bucketed by subject and read back."""
    return ingest_calls(spark, table_path(data_dir, "diary_calls"), DEFAULT).rows.select(
        "screen_id", "daynumber", "calldate", "calltime", "callerid", "call_datetime",
        *DEFAULT.diary_measures,
    )


def quarantined_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls the ingestion sets aside (no subject id or no diary day), with the reason."""
    _, rejected = clean_calls(calls(spark, data_dir), DEFAULT)
    return rejected.select("screen_id", "daynumber", "calldate", "calltime", "callerid", "reason")


def best_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fullest, then latest, call of each subject and day."""
    return _best(spark, data_dir).select("screen_id", "daynumber", "call_datetime", "n_vals", "callerid")


def gap_filled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best calls densified with empty rows for missed days."""
    return dp.gap_filled(_best(spark, data_dir)).select("screen_id", "daynumber", "filled", "n_vals")


def anchored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled subjects' diary days with the randomization-call day."""
    df = dp.anchored(dp.gap_filled(_best_days(spark, data_dir)), enrolled(spark, data_dir))
    return df.select("screen_id", "daynumber", "baseline2_date", "daynumbl2_verified")


def study_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study day and week label of every anchored diary day."""
    df = dp.anchored(dp.gap_filled(_best_days(spark, data_dir)), enrolled(spark, data_dir))
    return dp.with_study_week(df).select("screen_id", "daynumber", "daynumberEX", "week")


def daily(spark: SparkSession, data_dir: str, measures: Collection[str] | None = None) -> DataFrame:
    """The clean daily diary, computed without writing; ``measures`` limits it to those that are read.

    A caller that names its measures does not get the call details either.
    """
    whole = measures is None
    return dp.daily_diary(calls(spark, data_dir), enrolled(spark, data_dir), measures=measures, call_details=whole)


def _write_buckets(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` in a folder per ``subject_bucket``; returns the written table without that column."""
    path = fresh_path(spark, name)
    df.write.partitionBy("subject_bucket").parquet(path)
    return spark.read.parquet(path).select(*[c for c in df.columns if c != "subject_bucket"])


def _write_by_subject(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    df = df.withColumn("subject_bucket", subject_bucket(F.col("screen_id"), DEFAULT.subject_buckets))
    return _write_buckets(spark, df.hint("rebalance", F.col("subject_bucket")), name)


def daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily diary and write it bucketed by subject; returns the written table.

    The rows are written as the diary's own shuffle by subject deals them. Spark deals by ``hash``, and so
    do the folders here; as the parts are a multiple of the folders, each part fills one folder only.
    """
    folders = DEFAULT.subject_buckets
    parts = folders * -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // folders)
    df = dp.daily_diary(calls(spark, data_dir), enrolled(spark, data_dir), partitions=parts)
    return _write_buckets(spark, df.withColumn("subject_bucket", F.pmod(F.hash("screen_id"), F.lit(folders))), "diary_daily")


def weekly(spark: SparkSession, data_dir: str, measures: Collection[str] | None = None) -> DataFrame:
    """The weekly diary, computed without writing; ``measures`` limits it to those that are read."""
    read = DEFAULT.diary_measures if measures is None else measures
    return dp.weekly_diary(daily(spark, data_dir, read), arms(spark, data_dir))


def weekly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly diary and write it; returns the written table."""
    return _write_by_subject(spark, weekly(spark, data_dir), "diary_weekly")


def primary_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week 16 rows of the weekly diary (keys and cigarette means)."""
    return dp.primary_outcome(weekly(spark, data_dir, CIGARETTES)).select(
        "screen_id", "week", "letter_code", "studycigs_mean", "nonstudycigs_mean", "studycigs_n",
        "nonstudycigs_n",
    )


def weekly_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly diary rows with their reporting bin."""
    return dp.with_week_bin(weekly(spark, data_dir, ())).select("screen_id", "week", "week_bin")


def pod_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of weekly e-cigarette pod use per project, bin and arm."""
    return dp.use_summary(weekly(spark, data_dir, PODS), PODS)


def subjects_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct main-study diary subjects per arm."""
    return dp.subjects_by_arm(weekly(spark, data_dir, ()))


def subjects_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct main-study diary subjects per bin and arm."""
    return dp.subjects_by_bin(weekly(spark, data_dir, ()))


def subjects_by_bin_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct main-study diary subjects per bin and arm."""
    return dp.subjects_by_bin_approx(weekly(spark, data_dir, ()))


def pod_days_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of weekly pod-use day counts per project, bin and arm."""
    return dp.ecig_days_summary(weekly(spark, data_dir, PODS))


def pod_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects with no, six-plus or heavy pod use per project, bin and arm."""
    return dp.ecig_threshold_counts(weekly(spark, data_dir, PODS))


def cigarette_use_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole diary job: write the daily and weekly diary, then the cigarette-use report table."""
    d = daily_table(spark, data_dir)
    w = _write_by_subject(spark, dp.weekly_diary(d, arms(spark, data_dir)), "diary_weekly")
    report = dp.product_use_report(w)
    path = fresh_path(spark, "product_use_report")
    report.write.parquet(path)
    return spark.read.parquet(path)
