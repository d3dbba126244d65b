"""Site prescreens: cleaning, exclusion flags and recruitment tallies."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import parse_record_date

# Derived exclusion flags: name, input column, test. The flag is 1 when the test holds, 0 when it
# fails and null when the input is null.
FLAGS = (
    ("age", "age", lambda c: (c > 70) | (c < 21)),
    ("daily_smoke", "daily_smoke", lambda c: c == 0),
    ("less_than_5cpd", "num_cigs", lambda c: c < 5),
    ("smoking_less_than_1year", "five_per_day", lambda c: c == 0),
    ("other_tobacco_use", "other_tobacco", lambda c: c > 9),
    ("unstable_opioid_txt", "length_dose", lambda c: c < 30),
    ("daily_ecig_user", "ecig", lambda c: c > 5),
)


def _flag(test: Column) -> Column:
    return F.when(test, F.lit(1)).when(~test, F.lit(0))


def prescreens(df: DataFrame, site: str | None = None, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Prescreens without test records or early dates, with the seven exclusion flags.

    A test record has a null id or an id containing one of the configured markers (case-sensitive).
    Records must have an ISO recruit date on or after the configured start. ``site`` labels a
    single site's export; stacked exports keep their own ``site`` column.
    """
    if site is not None:
        df = df.withColumn("site", F.lit(site))
    markers = "|".join(re.escape(m) for m in cfg.prescreen_test_markers)
    date = parse_record_date(F.col("recruit_date"), cfg)
    df = df.withColumn("date", date).where(
        F.col("redcap_id").isNotNull()
        & ~F.col("redcap_id").rlike(markers)
        & (F.col("date") >= F.lit(cfg.prescreen_min_date).cast("date"))
    )
    return df.withColumns({name: _flag(test(F.col(src))) for name, src, test in FLAGS})


PRESCREEN_COLUMNS = ["redcap_id", "site", "date", "elig_project_none"] + [n for n, _, _ in FLAGS]


def eligibility(ps: DataFrame) -> Column:
    """``eligible`` for code 0, ``ineligible`` for 1 or null, null for any other code."""
    e = F.col("elig_project_none")
    return F.when(e == 0, "eligible").when((e == 1) | e.isNull(), "ineligible")


def prescreen_eligibility(ps: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Kept prescreens counted by eligibility, one column per site (null where none)."""
    sites = list(cfg.site_names)
    wide = ps.groupBy(eligibility(ps).alias("eligible")).pivot("site", sites).agg(F.count(F.lit(1)))
    return wide.select("eligible", *[F.nullif(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in sites])


def prescreen_exclusions(ps: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per site and criterion, the number of kept prescreens meeting it (nulls skipped, 0 if none)."""
    names = [n for n, _, _ in FLAGS] + list(cfg.prescreen_answer_counts)
    sums = ps.groupBy("site").agg(
        *[F.coalesce(F.sum(F.col(n).cast("bigint")), F.lit(0).cast("bigint")).alias(n) for n in names]
    )
    entries = [F.struct(F.lit(n).alias("name"), F.col(n).alias("value")) for n in names]
    return sums.select("site", F.inline(F.array(*entries)))
