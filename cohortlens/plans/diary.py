"""Phone diary: from raw calls to the daily and weekly diary and the diary reports.

Chain: normalize ids and parse call times, keep the best call of each subject-day, densify the
days, anchor each subject to its randomization call, label study weeks, then roll up to weeks.
Missed days and randomization days are found on sets of day numbers per subject, so a subject with
very many calls, such as a staff test line, costs no more than its distinct days.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import (
    diary_week_bin, normalize_subject_id, parse_call_datetime, study_week,
    to_number,
)
from cohortlens.operators import densify_days, keep_group_max, summary_stats
from cohortlens.plans.assignments import attach_arms
from cohortlens.plans.records import with_subject_attributes
from cohortlens.sources.tables import written_copy

RAW_COLUMNS = ["subjectid", "calldate", "calltime", "callerid", "daynumber"]


def diary_scan(raw: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Raw calls with lower-case column names and normalized subject ids.

    An empty text cell means no answer and becomes null, as in the tab-separated export; any
    other text, ``NA`` included, is kept as given.
    """
    df = raw.toDF(*[c.lower() for c in raw.columns])
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts})
    return df.withColumn("subjectid", normalize_subject_id(F.col("subjectid"), cfg))


def numeric_measures(df: DataFrame, cfg: StudyConfig = DEFAULT) -> dict[str, Column]:
    """The measures in ``df`` as doubles; text that is not a number becomes null."""
    out = {}
    for m in [m for m in cfg.diary_measures if m in df.columns]:
        out[m] = to_number(F.col(m)) if m in cfg.diary_text_measures else F.col(m).cast("double")
    return out


def prepared_calls(scanned: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Calls with ``screen_id``, parsed ``call_datetime`` and ``n_vals``; null ids dropped.

    ``n_vals`` counts the non-null raw cells of the call, the caller id and the parsed time
    included, before any numeric conversion, so junk text counts as an answer.
    """
    df = scanned.withColumnRenamed("subjectid", "screen_id").withColumn(
        "call_datetime", parse_call_datetime(F.col("calldate"), F.col("calltime"), cfg)
    ).where(F.col("screen_id").isNotNull())
    n_vals = sum((F.col(c).isNotNull().cast("int") for c in df.columns), F.lit(0))
    return df.withColumn("n_vals", n_vals.cast("int"))


# The call rank packs (answers, no time, minute of the call) into one long, most significant
# first: answers take the bits from 35 up, the no-time flag bit 34 and the minute (since the start of
# year 0, below 2^34 for all dates) the rest. Comparing ranks compares the three in that order.
_UNTIMED_BIT = 34
_ANSWER_BIT = 35
_DAYS_OF_YEAR_0 = 366


def call_rank(n_vals: Column, call_datetime: Column) -> Column:
    """Order of calls within a subject-day: fullest first, an untimed call above timed ones, then latest."""
    day = F.datediff(call_datetime.cast("date"), F.lit("0001-01-01").cast("date")).cast("long") + _DAYS_OF_YEAR_0
    minute = F.coalesce(day * 1440 + F.hour(call_datetime) * 60 + F.minute(call_datetime), F.lit(0))
    untimed = call_datetime.isNull().cast("long")
    return F.shiftleft(n_vals.cast("long"), _ANSWER_BIT) + F.shiftleft(untimed, _UNTIMED_BIT) + minute.cast("long")


def best_calls(prepared: DataFrame) -> DataFrame:
    """Per subject and diary day, the fullest call, then the latest; exact ties all stay.

    If any of the fullest calls has no parsed time, the latest time is unknown and the day is
    dropped. A null day number forms its own group. The winning rank is a map-side-combined
    maximum joined back to the calls, so a subject with a very large share of the calls (a staff
    test line) is spread over many tasks instead of being gathered into one.
    """
    return keep_group_max(
        prepared,
        ["screen_id", "daynumber"],
        {"rank": call_rank(F.col("n_vals"), F.col("call_datetime"))},
        drop_group=lambda best: F.getbit(best["rank"], F.lit(_UNTIMED_BIT)) == 1,
    )


def gap_filled(best: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Positive-day best calls plus an empty row for each missed day that some subject kept.

    Each subject gains rows up to its own last day only, and only for days present in the data
    (a day nobody kept is never added). ``filled`` marks the added rows. ``days`` gives the kept
    days of all subjects when ``best`` covers only some of them.

    The kept calls are read several times (for the day sets, the anchors and the rows), so they
    are written once: the calls are reduced a single time, and each reader takes only its columns.
    """
    kept = written_copy(best.where(F.col("daynumber") > 0))
    return densify_days(kept, "screen_id", "daynumber", "filled", days)


def anchored(
    filled: DataFrame, enrl: DataFrame, cfg: StudyConfig = DEFAULT, partitions: int | None = None
) -> DataFrame:
    """Enrolled subjects' diary rows with the day number of their randomization call.

    Callers missing from enrollment vanish; an enrolled subject without calls keeps one row with a
    null day. A day is an anchor when its call date is the randomization date. Each row takes its
    own anchor day, else the nearest earlier one, else the nearest later one.

    Diary rows and enrollment rows are stacked and meet in one shuffle by subject, where the subject's
    randomization dates and then its anchor days are gathered. ``partitions`` sets how many parts that
    shuffle makes, for a caller that writes them as they are.
    """
    visits = enrl.select("screen_id", F.struct("baseline2_date").alias("__visit"))
    rows = filled.where(F.col("screen_id").isNotNull()).unionByName(visits, allowMissingColumns=True)
    if partitions is not None:
        rows = rows.repartition(partitions, "screen_id")
    own, is_call = Window.partitionBy("screen_id"), F.col("__visit").isNull()
    rows = rows.withColumns({"__visits": F.collect_list("__visit").over(own), "__called": F.max(is_call).over(own)})
    on_visit = F.array_contains(F.col("__visits.baseline2_date"), F.col("call_datetime").cast("date"))
    rows = rows.withColumn("__anchors", F.collect_set(F.when(on_visit, F.col("daynumber"))).over(own))
    earlier = F.filter("__anchors", lambda day: day <= F.col("daynumber"))
    several = F.when(F.size("__anchors") > 1, F.array_max(earlier))
    verified = F.coalesce(several, F.array_min("__anchors")).cast("int")
    enrolled = F.when(is_call, F.col("__visits")).when(~F.col("__called"), F.array("__visit"))
    return rows.select(*filled.columns, F.when(is_call, verified).alias("daynumbl2_verified"), F.inline(enrolled))


def with_study_week(df: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """``daynumberEX`` (day minus anchor, null below 1) and the ``week`` label."""
    ex = (F.col("daynumber") - F.col("daynumbl2_verified")).cast("int")
    return df.withColumns({
        "week": study_week(F.col("daynumber"), ex, cfg),
        "daynumberEX": F.when(ex >= 1, ex),
    })


DAILY_COLUMNS = (
    ["screen_id", "daynumber", "daynumberEX", "week", "baseline2_date", "calldate", "calltime"]
    + list(DEFAULT.diary_measures)
    + ["call_datetime", "n_vals", "daynumbl2_verified", "project", "site", "pi_prop"]
)


CALL_DETAILS = ["calldate", "calltime", "n_vals"]


def daily_diary(
    raw_calls: DataFrame, enrl: DataFrame, cfg: StudyConfig = DEFAULT, measures: Collection[str] | None = None,
    partitions: int | None = None, call_details: bool = True,
) -> DataFrame:
    """Clean daily diary: one row per enrolled subject and study day (see the module docstring).

    ``measures`` names the measures that the caller reads, all by default; the rows are the same, and the
    other measures are neither shuffled nor written. All answers still decide which call of a day is best.
    Without ``call_details`` the same holds for the raw date and time of a call and its number of answers.
    ``partitions`` is that of :func:`anchored`.
    """
    best = best_calls(prepared_calls(diary_scan(raw_calls, cfg), cfg))
    unread = [] if measures is None else [m for m in cfg.diary_measures if m not in measures]
    if not call_details:
        unread += CALL_DETAILS
    return daily_from_best(best.drop(*unread), enrl, cfg, partitions=partitions)


def daily_from_best(
    best: DataFrame, enrl: DataFrame, cfg: StudyConfig = DEFAULT, days: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The daily diary from best calls: densify, anchor, label weeks, convert measures."""
    filled = gap_filled(best.drop("callerid"), days)
    df = with_study_week(anchored(filled, enrl, cfg, partitions), cfg)
    df = df.withColumns(numeric_measures(df, cfg))
    df = with_subject_attributes(df, cfg)
    return df.select(*[c for c in DAILY_COLUMNS if c in df.columns])


WEEK_KEYS = ["screen_id", "week", "project", "site", "pi_prop", "letter_code", "menthol_status"]


def weekly_diary(daily: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per subject and study week: strict mean and answered-day count of each measure.

    The mean is null when any day of the week left the measure unanswered; a partial last week
    still gets means. ``any_zero`` is ``yes`` when some day reports zero study and zero
    non-study cigarettes. Days are summed up to weeks before the arm is attached; a subject that the
    randomization list repeats counts its days as often. Measures that ``daily`` lacks are left out, and
    so is ``any_zero`` without both of these.
    """
    measures = [m for m in cfg.diary_measures if m in daily.columns]
    smoking = {"studycigs", "nonstudycigs"} <= {*measures}
    no_cigarettes = (F.col("studycigs") == 0) & (F.col("nonstudycigs") == 0)
    weeks = daily.where(F.col("week").isNotNull()).groupBy("screen_id", "week", "project", "site", "pi_prop").agg(
        F.count(F.lit(1)).alias("__days"), *([F.bool_or(no_cigarettes).alias("__zero")] if smoking else []),
        *[F.sum(m).alias(f"__{m}") for m in measures], *[F.count(m).alias(f"{m}_n") for m in measures],
    )
    a = arms.groupBy("screen_id", F.col("trt_grp").alias("letter_code"), "menthol_status").agg(F.count(F.lit(1)).alias("__listed"))
    values = [F.when(F.col("__zero"), F.lit("yes")).alias("any_zero")] if smoking else []
    for m in measures:
        n = F.col(f"{m}_n")
        values.append(F.when(n == F.col("__days"), F.col(f"__{m}") / n).alias(f"{m}_mean"))
        values.append((n * F.coalesce("__listed", F.lit(1))).alias(f"{m}_n"))
    return attach_arms(weeks, a).select(*WEEK_KEYS, *values)


def primary_outcome(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The final-week rows of the weekly diary."""
    return weekly.where(F.col("week") == F.lit(f"week{cfg.diary_weeks:02d}"))


def with_week_bin(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Weekly rows with their four-week reporting bin."""
    return weekly.withColumn("week_bin", diary_week_bin(F.col("week"), cfg))


def _proper_binned(weekly: DataFrame, cfg: StudyConfig) -> DataFrame:
    return with_week_bin(weekly, cfg).where(F.col("pi_prop") == "proper")


def _values_long(df: DataFrame, keys: list[str], values: dict[str, Column]) -> DataFrame:
    entries = [F.struct(F.lit(k).alias("m"), v.cast("double").alias("v")) for k, v in values.items()]
    return df.select(*keys, F.inline(F.array(*entries)))


def _stats_by_measure(long: DataFrame, keys: list[str]) -> DataFrame:
    s = summary_stats(long.withColumnRenamed("v", "x"), keys + ["m"], ["x"])
    name = F.concat(F.col("m"), F.regexp_replace(F.col("name"), "^x", ""))
    return s.select(*keys, name.alias("name"), "value")


def use_summary(weekly: DataFrame, measures=("nstudypods", "nnonstudypods"), cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean, median and IQR of main-study subjects' weekly means per project, bin and arm.

    Null weekly means and null arms are left out. At baseline the cigarettes-per-day answer is
    reported as the non-study cigarette count and the study-cigarette count is left out.
    """
    df = _proper_binned(weekly, cfg).withColumnRenamed("letter_code", "trt_grp")
    values = {}
    for m in measures:
        v = F.col(f"{m}_mean")
        if m == "nonstudycigs":
            v = F.when(F.col("week_bin") == "baseline", F.col("cigs_mean")).otherwise(v)
        if m == "studycigs":
            v = F.when(F.col("week_bin") != "baseline", v)
        values[m] = v
    long = _values_long(df, ["project", "week_bin", "trt_grp"], values)
    long = long.where(F.col("v").isNotNull() & F.col("trt_grp").isNotNull())
    out = _stats_by_measure(long, ["project", "week_bin", "trt_grp"])
    return out.select("project", "week_bin", "name", "trt_grp", "value")


def subjects_by_arm(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct main-study subjects in the weekly diary per arm, null arm kept."""
    df = weekly.where(F.col("pi_prop") == "proper")
    return (
        df.select(F.col("letter_code").alias("trt_grp"), "screen_id").distinct()
        .groupBy("trt_grp").agg(F.count(F.lit(1)).alias("n"))
    )


def subjects_by_bin(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct main-study subjects per reporting bin and arm, null bin and arm kept."""
    df = _proper_binned(weekly, cfg)
    return (
        df.select("week_bin", F.col("letter_code").alias("trt_grp"), "screen_id").distinct()
        .groupBy("week_bin", "trt_grp").agg(F.count(F.lit(1)).alias("n"))
    )


def subjects_by_bin_approx(weekly: DataFrame, rsd: float = 0.01, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Like :func:`subjects_by_bin`, estimated with a HyperLogLog sketch in one aggregation."""
    df = _proper_binned(weekly, cfg)
    return df.groupBy("week_bin", F.col("letter_code").alias("trt_grp")).agg(
        F.approx_count_distinct("screen_id", rsd).cast("double").alias("n")
    )


def _pod_rows(weekly: DataFrame, cfg: StudyConfig) -> DataFrame:
    df = _proper_binned(weekly, cfg).withColumnRenamed("letter_code", "trt_grp")
    return df.where(F.col("week_bin").isNotNull() & (F.col("week_bin") != "baseline"))


def ecig_days_summary(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean, median and IQR of weekly pod-use day counts per project, bin and arm (null arm kept)."""
    df = _pod_rows(weekly, cfg)
    long = _values_long(
        df, ["project", "week_bin", "trt_grp"],
        {"nstudypods_n": F.col("nstudypods_n"), "nnonstudypods_n": F.col("nnonstudypods_n")},
    )
    out = _stats_by_measure(long, ["project", "week_bin", "trt_grp"])
    return out.select("project", "week_bin", "name", "trt_grp", "value")


def ecig_threshold_counts(weekly: DataFrame, cfg: StudyConfig = DEFAULT, tolerance: float = 1e-9) -> DataFrame:
    """Subjects with no pod days, six or more pod days, or heavy pod use, per project, bin and arm.

    Each subject is judged on its earliest week in the bin. ``six_plus_pods`` compares the
    group's total of both weekly pod means (over all its rows, nulls as 0) with 6, so either all
    of a group's subjects count or none does. Groups without a ``zero_days`` subject are left
    out and zero counts appear as null, as in the safety-board tables.

    Two aggregations: per subject and bin (its earliest week's flags, its pod total), then per
    group, with conditional counts; both are combined on the map side.
    """
    df = _pod_rows(weekly, cfg)
    g = ["project", "week_bin", "trt_grp"]
    sn, nn = F.col("nstudypods_n"), F.col("nnonstudypods_n")
    flags = F.struct(
        ((sn == 0) | (nn == 0)).alias("zero_days"),
        ((sn >= 6) | (nn >= 6)).alias("six_plus_days"),
    )
    per_subject = df.groupBy(*g, "screen_id").agg(
        F.min_by(flags, F.col("week")).alias("f"),
        F.sum(F.coalesce(F.col("nstudypods_mean"), F.lit(0.0)) + F.coalesce(F.col("nnonstudypods_mean"), F.lit(0.0))).alias("pods"),
    )
    per_group = per_subject.groupBy(*g).agg(
        F.count_if(F.coalesce(F.col("f.zero_days"), F.lit(False))).alias("zero_days"),
        F.count_if(F.coalesce(F.col("f.six_plus_days"), F.lit(False))).alias("six_plus_days"),
        F.count(F.lit(1)).alias("subjects"),
        F.sum("pods").alias("pods"),
    ).where(F.col("zero_days") > 0)
    six_pods = F.when(F.col("pods") >= 6 - tolerance, F.col("subjects")).otherwise(F.lit(0))
    out = per_group.select(
        *g,
        F.inline(F.array(
            F.struct(F.lit("zero_days").alias("name"), F.col("zero_days").alias("n")),
            F.struct(F.lit("six_plus_days").alias("name"), F.col("six_plus_days").alias("n")),
            F.struct(F.lit("six_plus_pods").alias("name"), six_pods.cast("bigint").alias("n")),
        )),
    )
    return out.select("project", "week_bin", "name", "trt_grp", F.nullif(F.col("n"), F.lit(0)).alias("n"))


def product_use_report(weekly: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The safety board's cigarette-use table: stats of weekly study and non-study cigarettes."""
    return use_summary(weekly, ("studycigs", "nonstudycigs"), cfg)
