"""Records and diary calls for outside researchers, without anything that names a person or a date.

Subject ids become keys that only the holder of a secret can compute; the same secret gives the same
keys again, so later releases can be linked to earlier ones. Dates become days since the subject's
first recorded date, which keeps all differences between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import normalize_subject_id, parse_call_date, parse_record_date
from cohortlens.plans.diary import numeric_measures

#: Released record columns besides the days; all are codes, scores or readings.
RECORD_VALUES = (
    "screen_sex", "screen_age", "co_baseline", "co_weekly", "ps2_bdi_total", "ps2_oasis_total", "podd_bdi_total", "podd_oasis_total",
    "pevn_bdi_total_all", "pevn_oasis_total_all",
)
RECORD_DAYS = {"screen_day": "screen_date", "ps2_day": "ps2_date", "podd_day": "podd_date_session", "pevn_day": "pevn_date_session_all"}
#: Older people are few enough to be recognised by their age.
MOST_AGE = 90


def subject_key(screen_id: Column | str, secret: str) -> Column:
    """A keyed hash of the id (hashed twice with the secret, so that no part of a key can be extended)."""
    if not secret:
        raise ValueError("a release needs a secret")
    keyed = lambda text: F.sha2(F.concat(F.lit(secret), F.lit("|"), text), 256)
    return keyed(keyed(F.col(screen_id) if isinstance(screen_id, str) else screen_id))


def first_dates(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per subject, its earliest valid record date."""
    earliest = F.least(*[parse_record_date(F.col(c), cfg) for c in RECORD_DAYS.values()])
    return records.groupBy(F.col("screen_id").alias("_subject")).agg(F.min(earliest).alias("_first"))


def released_records(records: DataFrame, secret: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per distinct record row: key, event, days since the first date, and the values."""
    rows = records.distinct().join(first_dates(records, cfg), F.col("screen_id") == F.col("_subject"), "left")
    days = [F.datediff(parse_record_date(F.col(date), cfg), "_first").alias(day) for day, date in RECORD_DAYS.items()]
    age = F.when(F.col("screen_age") > MOST_AGE - 1, float(MOST_AGE)).otherwise(F.col("screen_age"))
    values = [age.alias(c) if c == "screen_age" else F.col(c) for c in RECORD_VALUES]
    return rows.select(subject_key("screen_id", secret).alias("subject_key"), "redcap_event_name", *days, *values)


def released_calls(calls: DataFrame, records: DataFrame, secret: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per diary call: key, days since the subject's first record date, diary day and measures.

    Measures that arrive as text are released as numbers, so no text leaves the study.
    """
    rows = calls.withColumn("_id", normalize_subject_id(F.col("subjectid"), cfg)).join(first_dates(records, cfg), F.col("_id") == F.col("_subject"), "left")
    day = F.datediff(parse_call_date(F.col("calldate"), cfg), "_first")
    return rows.select(subject_key("_id", secret).alias("subject_key"), day.alias("call_day"), "daynumber", *[v.alias(m) for m, v in numeric_measures(calls, cfg).items()])
