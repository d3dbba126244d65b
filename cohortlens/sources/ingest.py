"""Ingestion: validate exports, set aside bad rows, write typed tables, merge newer exports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import normalize_subject_id, parse_call_datetime, session_of
from cohortlens.plans.diary import numeric_measures
from cohortlens.sources.schemas import DIARY_CALLS, VISIT_RECORDS
from cohortlens.sources.tables import export_order, fresh_path


class Ingested(NamedTuple):
    """Accepted rows and the rows set aside, each as written and read back."""

    rows: DataFrame
    quarantine: DataFrame
    rows_path: str
    quarantine_path: str


def subject_bucket(screen_id: Column, buckets: int) -> Column:
    """Stable hash bucket of a subject id, used to lay subject-keyed tables out on disk."""
    return F.pmod(F.xxhash64(screen_id), F.lit(buckets)).cast("int")


def validate_records(records: DataFrame, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Split distinct record rows into valid rows (with ``session``) and rejects with a reason."""
    rows = records.distinct()
    reason = (
        F.when(F.col("screen_id").isNull(), F.lit("null id"))
        .when(~F.coalesce(F.col("redcap_event_name").isin(list(cfg.events)), F.lit(False)), F.lit("unknown event"))
    )
    tagged = rows.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "session", session_of(F.col("redcap_event_name"), cfg)
    )
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def ingest_records(spark: SparkSession, path: str, cfg: StudyConfig = DEFAULT) -> Ingested:
    """Read a records export with its declared schema, validate it and write it by event."""
    raw = spark.read.schema(VISIT_RECORDS).parquet(path)
    valid, rejected = validate_records(raw, cfg)
    rows_path = fresh_path(spark, "records")
    q_path = fresh_path(spark, "records_quarantine")
    valid.hint("rebalance", F.col("redcap_event_name")).write.partitionBy("redcap_event_name").parquet(rows_path)
    rejected.write.parquet(q_path)
    return Ingested(
        spark.read.parquet(rows_path), spark.read.parquet(q_path), rows_path, q_path,
    )


def clean_calls(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Distinct diary calls with normalized ids, parsed times and numeric measures, plus rejects.

    Calls without a subject id or a day number cannot be placed in the diary and are set aside.
    """
    rows = raw.distinct()
    df = rows.select(
        normalize_subject_id(F.col("subjectid"), cfg).alias("screen_id"),
        "daynumber", "calldate", "calltime", "callerid",
        parse_call_datetime(F.col("calldate"), F.col("calltime"), cfg).alias("call_datetime"),
        *[v.alias(k) for k, v in numeric_measures(rows, cfg).items()],
    )
    reason = (
        F.when(F.col("screen_id").isNull(), F.lit("null id"))
        .when(F.col("daynumber").isNull(), F.lit("null day"))
    )
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


#: Tasks that a subject bucket may be dealt over, so that a subject with very many calls is no single task.
BUCKET_SHARES = 16


def dealt_by_subject(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw calls shuffled by subject bucket, equal rows together.

    Both removing repeated rows and writing by bucket can then go on without another shuffle.
    """
    dealt = raw.withColumns({
        "__bucket": subject_bucket(normalize_subject_id(F.col("subjectid"), cfg), cfg.subject_buckets),
        "__share": F.pmod(F.xxhash64(*raw.columns), F.lit(BUCKET_SHARES)),
    })
    return dealt.repartition("__bucket", "__share")


def ingest_calls(spark: SparkSession, path: str, cfg: StudyConfig = DEFAULT) -> Ingested:
    """Read diary calls with the declared schema, clean them and write them bucketed by subject."""
    raw = spark.read.schema(DIARY_CALLS).parquet(path)
    good, _ = clean_calls(dealt_by_subject(raw, cfg), cfg)
    _, bad = clean_calls(raw, cfg)
    rows_path = fresh_path(spark, "diary_calls")
    q_path = fresh_path(spark, "diary_calls_quarantine")
    bucket = subject_bucket(F.col("screen_id"), cfg.subject_buckets)
    (
        good.withColumn("subject_bucket", bucket)
        .sortWithinPartitions("subject_bucket", "screen_id", "daynumber")
        .write.partitionBy("subject_bucket").parquet(rows_path)
    )
    bad.write.parquet(q_path)
    rows = spark.read.parquet(rows_path).drop("subject_bucket")
    return Ingested(rows, spark.read.parquet(q_path), rows_path, q_path)


RECORD_IDENTITY = ["screen_id", "redcap_event_name", "redcap_repeat_instance"]
ORDER = "__order"


def merge_records(current: DataFrame, batch: DataFrame, order: str = ORDER, identity=RECORD_IDENTITY) -> DataFrame:
    """The current records with a newer export merged in by identity; the newest export wins.

    For every identity in the batch the batch row replaces the current rows (the last by the
    batch's ``order`` column if the batch repeats an identity); other identities are unchanged.
    A null repeat instance equals a null instance. Batch rows without a subject id are rejected.
    Merging the same batch again gives the same table.

    The last batch row per identity is chosen with ``max_by``, which is combined on the map
    side, so a heavily repeated identity does not gather in one task. The replaced identities are
    removed with a null-safe anti join that shuffles both sides: they grow with the batch, and a small
    compressed file can hold far more of them than fit into the memory of one process.
    """
    cols = current.columns
    b = batch.where(F.col("screen_id").isNotNull())
    latest = b.groupBy(*[F.col(k).alias(f"__id_{i}") for i, k in enumerate(identity)]).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__row")
    )
    ids = latest.select(*[f"__id_{i}" for i in range(len(identity))])
    cond = None
    for i, k in enumerate(identity):
        c = current[k].eqNullSafe(ids[f"__id_{i}"])
        cond = c if cond is None else cond & c
    kept = current.join(ids.hint("merge"), cond, "left_anti")
    return kept.unionByName(latest.select("__row.*"))


def rejected_batch_rows(batch: DataFrame) -> DataFrame:
    """Batch rows the merge rejects: those without a subject id."""
    return batch.where(F.col("screen_id").isNull())


def upsert_records(spark: SparkSession, table_path: str, batch: DataFrame, order: str = ORDER) -> str:
    """Write the merge of ``batch`` into the table at ``table_path`` as a new table version.

    Returns the path of the new version. The previous version is left in place, so a failed run
    never damages the current table and a re-run starts from the same state.
    """
    if not batch.where(F.col(order).isNull()).isEmpty():
        raise ValueError("a batch needs an export order; read it with read_batch")
    current = spark.read.parquet(table_path)
    merged = merge_records(current, batch.select(*current.columns, order), order)
    out = fresh_path(spark, "records_versions")
    merged.write.parquet(out)
    return out


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read a records export with its declared schema and an ``__order`` column of export order."""
    df = spark.read.schema(VISIT_RECORDS).parquet(path)
    return df.withColumn(ORDER, export_order(df))
