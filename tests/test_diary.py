"""Diary pipeline steps on small hand-built calls, with the traps of the export."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.plans import diary as dp
from cohortlens.sources.schemas import DIARY_CALLS

MEASURES = list(DEFAULT.diary_measures)


def _calls(spark, rows):
    """rows: (subjectid, calldate, calltime, callerid, daynumber, {measure: value})."""
    full = []
    for sid, d, t, caller, day, vals in rows:
        full.append((sid, d, t, caller, day) + tuple(vals.get(m) for m in MEASURES))
    return spark.createDataFrame(full, DIARY_CALLS)


def test_best_call_fullest_then_latest_with_ties(spark):
    calls = _calls(spark, [
        ("xa01", "3/1/2021", "9:00", "c", 1, {"cigs": 1, "sad": 1}),
        ("X-A01", "3/1/2021", "10:00", "c", 1, {"cigs": 2}),           # fewer answers
        ("xa01", "3/2/2021", "9:00", "c", 2, {"cigs": 1}),
        ("xa01", "3/2/2021", "9:00", "c", 2, {"cigs": 1}),             # exact copy: both stay
        ("xa01", "3/3/2021", "9:00", "c", 3, {"cigs": 1}),
        ("xa01", "3/3/2021", None, "c", 3, {"cigs": 5, "sad": 1, "sleep": 2, "anxiety": 0}),  # untimed fullest: day dropped
        ("xa01", "3/4/2021", "9:00", "c", 4, {"cigs": 1}),
        ("xa01", "3/4/2021", "8:00 PM", "c", 4, {"cigs": 7}),          # later wins
        (None, "3/4/2021", "9:00", "c", 4, {"cigs": 1}),                # no id: dropped
    ])
    best = dp.best_calls(dp.prepared_calls(dp.diary_scan(calls)))
    got = sorted((r.screen_id, r.daynumber, r.call_datetime, r.cigs) for r in best.collect())
    assert got == [
        ("X-A01", 1, dt.datetime(2021, 3, 1, 9, 0), 1),
        ("X-A01", 2, dt.datetime(2021, 3, 2, 9, 0), 1),
        ("X-A01", 2, dt.datetime(2021, 3, 2, 9, 0), 1),
        ("X-A01", 4, dt.datetime(2021, 3, 4, 20, 0), 7),
    ]


def test_daily_diary_gap_fill_anchor_and_weeks(spark):
    # Subject A is randomized on 3/10/2021, its diary day 10; B calls on days 1, 2, 11, 12.
    rows = []
    for day in [1, 3, 10, 11, 12]:
        rows.append(("xa01", f"3/{day}/2021", "9:00", "c", day, {"cigs": day}))
    for day in [1, 2, 11, 12]:
        rows.append(("xb02", f"4/{day}/2021", "9:00", "c", day, {"cigs": 1}))
    rows.append(("xc03", "4/1/2021", "9:00", "c", 1, {"cigs": 1}))   # caller who is not enrolled
    calls = _calls(spark, rows)
    enrl = spark.createDataFrame(
        [("X-A01", dt.date(2021, 3, 10)), ("X-B02", None), ("X-A09", dt.date(2021, 1, 1))],
        "screen_id string, baseline2_date date",
    )
    daily = dp.daily_diary(calls, enrl)
    got = sorted(
        ((r.screen_id, r.daynumber, r.daynumberEX, r.week, r.daynumbl2_verified, r.cigs) for r in daily.collect()),
        key=lambda t: (t[0], -1 if t[1] is None else t[1]),
    )
    assert got == [
        ("X-A01", 1, None, None, 10, 1.0),
        ("X-A01", 2, None, "week0", 10, None),      # gap row: day 2 was kept by B
        ("X-A01", 3, None, "week0", 10, 3.0),
        ("X-A01", 10, None, None, 10, 10.0),       # the anchor day itself: EX 0, day 10 is past 8
        ("X-A01", 11, 1, "week01", 10, 11.0),
        ("X-A01", 12, 2, "week01", 10, 12.0),
        ("X-A09", None, None, None, None, None),     # enrolled, never called
        ("X-B02", 1, None, None, None, 1.0),
        ("X-B02", 2, None, None, None, 1.0),
        ("X-B02", 3, None, None, None, None),
        ("X-B02", 10, None, None, None, None),
        ("X-B02", 11, None, None, None, 1.0),
        ("X-B02", 12, None, None, None, 1.0),
    ]


def _weekly_input(spark, rows):
    cols = ["screen_id", "week", "project", "site", "pi_prop"] + MEASURES
    data = [(sid, wk, "Project 1", "uvm", "proper") + tuple(vals.get(m) for m in MEASURES) for sid, wk, vals in rows]
    schema = ", ".join([f"{c} string" for c in cols[:5]] + [f"{m} double" for m in MEASURES])
    return spark.createDataFrame(data, schema)


def test_weekly_strict_mean_counts_and_any_zero(spark):
    daily = _weekly_input(spark, [
        ("X-A01", "week01", {"cigs": 2.0, "studycigs": 0.0, "nonstudycigs": 0.0}),
        ("X-A01", "week01", {"cigs": 4.0, "studycigs": 1.0}),
        ("X-A01", "week02", {"cigs": 4.0}),
        ("X-A01", None, {"cigs": 9.0}),
    ])
    arms = spark.createDataFrame([("X-A01", "Menthol", "A3"), ("X-A01", "Menthol", "A3")],
                                 "screen_id string, menthol_status string, trt_grp string")
    w = dp.weekly_diary(daily, arms)
    got = {(r.week, r.letter_code): r for r in w.collect()}
    assert set(got) == {("week01", "A3"), ("week02", "A3")}
    r1 = got[("week01", "A3")]
    assert (r1.cigs_mean, r1.cigs_n) == (3.0, 4)            # the arm list repeats the subject
    assert (r1.studycigs_mean, r1.studycigs_n) == (0.5, 4)
    assert (r1.nonstudycigs_mean, r1.nonstudycigs_n) == (None, 2)   # one day unanswered
    assert r1.any_zero == "yes"
    assert got[("week02", "A3")].any_zero is None


def test_weeks_need_no_cigarette_answers(spark):
    daily = _weekly_input(spark, [("X-A01", "week01", {"npods": 2.0}), ("X-A01", "week01", {"npods": 4.0}), ("X-A01", None, {})])
    arms = spark.createDataFrame([("X-A01", "Menthol", "A3")], "screen_id string, menthol_status string, trt_grp string")
    keys = daily.columns[:5]
    weekly = dp.weekly_diary(daily.select(*keys, "npods"), arms)
    assert weekly.columns == [*dp.WEEK_KEYS, "npods_mean", "npods_n"]
    assert [(r.week, r.letter_code, r.npods_mean, r.npods_n) for r in weekly.collect()] == [("week01", "A3", 3.0, 2)]
    assert dp.subjects_by_arm(dp.weekly_diary(daily.select(*keys), arms)).collect() == [("A3", 1)]


def test_threshold_counts_first_week_and_group_total(spark):
    weekly = spark.createDataFrame(
        [
            ("X-A01", "week01", "Project 1", "proper", "A3", 0, 3, 1.0, 2.0),
            ("X-A01", "week02", "Project 1", "proper", "A3", 7, 7, 1.0, 0.5),
            ("X-A02", "week03", "Project 1", "proper", "A3", 6, 2, None, 1.5),
            ("X-A03", "week01", "Project 1", "proper", "B3", 1, 1, 0.1, 0.1),
            ("X-A04", "week01", "Project 1", "proper", None, 0, 0, 0.0, 0.0),
        ],
        "screen_id string, week string, project string, pi_prop string, letter_code string, "
        "nstudypods_n bigint, nnonstudypods_n bigint, nstudypods_mean double, nnonstudypods_mean double",
    )
    got = {(r.trt_grp, r.name): r.n for r in dp.ecig_threshold_counts(weekly).collect()}
    # A3: X-A01 judged on week01 (zero days), X-A02 has six days; pods total 6.0 reaches 6.
    assert got[("A3", "zero_days")] == 1
    assert got[("A3", "six_plus_days")] == 1
    assert got[("A3", "six_plus_pods")] == 2
    # B3 has no zero-day subject, so the group is absent; the null arm is its own group.
    assert ("B3", "zero_days") not in got
    assert got[(None, "zero_days")] == 1 and got[(None, "six_plus_days")] is None


def test_gap_fill_reads_its_copy_from_files(spark):
    calls = _calls(spark, [("xa01", "3/1/2021", "9:00", "c", 1, {"cigs": 1})])
    filled = dp.gap_filled(dp.best_calls(dp.prepared_calls(dp.diary_scan(calls))))
    assert filled.count() == 1 and filled.inputFiles()


def test_unread_measures_change_no_rows(spark):
    # On day 2 the fuller call wins by answers that are not read.
    calls = _calls(spark, [
        ("xa01", "3/1/2021", "9:00", "c", 1, {"cigs": 1}),
        ("xa01", "3/2/2021", "9:00", "c", 2, {"cigs": 2, "sad": 1, "sleep": 1}),
        ("xa01", "3/2/2021", "10:00", "c", 2, {"cigs": 3}),
        ("xa01", "3/4/2021", "9:00", "c", 4, {"cigs": 4}),
    ])
    enrl = spark.createDataFrame([("X-A01", dt.date(2021, 3, 1))], "screen_id string, baseline2_date date")
    whole, part = dp.daily_diary(calls, enrl), dp.daily_diary(calls, enrl, measures=["cigs"])
    assert set(whole.columns) - set(part.columns) == set(MEASURES) - {"cigs"}
    rows = lambda df: sorted(df.select(*part.columns).collect(), key=lambda r: r.daynumber)
    assert rows(part) == rows(whole) and [r.cigs for r in rows(part)] == [1, 2, 4]


def test_unread_call_details_are_neither_copied_nor_missed(spark):
    calls = _calls(spark, [
        ("xa01", "3/1/2021", "9:00", "c", 1, {"cigs": 1}),
        ("xa01", "3/3/2021", "9:00", "c", 3, {"cigs": 2, "sad": 1}),
        ("xa01", "3/3/2021", "10:00", "c", 3, {"cigs": 3}),
    ])
    enrl = spark.createDataFrame([("X-A01", dt.date(2021, 3, 1))], "screen_id string, baseline2_date date")
    whole, part = dp.daily_diary(calls, enrl), dp.daily_diary(calls, enrl, measures=["cigs"], call_details=False)
    copied = spark.read.parquet(*part.inputFiles()).columns
    assert set(copied) == {"screen_id", "daynumber", "call_datetime", "cigs"}
    rows = lambda df: sorted(df.select(*part.columns).collect(), key=lambda r: r.daynumber)
    assert rows(part) == rows(whole) and [r.cigs for r in rows(part)] == [1, 2]


def test_each_row_takes_the_nearest_earlier_anchor(spark):
    calls = _calls(spark, [("xa01", f"3/{date}/2021", "9:00", "c", day, {}) for day, date in [(1, 1), (3, 5), (4, 6), (6, 5), (8, 8)]])
    enrl = spark.createDataFrame([("X-A01", dt.date(2021, 3, 5))], "screen_id string, baseline2_date date")
    got = {r.daynumber: r.daynumbl2_verified for r in dp.daily_diary(calls, enrl).collect()}
    assert got == {1: 3, 3: 3, 4: 3, 6: 6, 8: 6}


def test_subjects_meet_their_calls_in_one_shuffle(spark):
    # X-A01 was screened twice, X-A02 never called and X-A03 is not enrolled.
    calls = spark.createDataFrame(
        [("X-A01", 1, dt.datetime(2021, 3, 1, 9)), ("X-A01", 2, dt.datetime(2021, 3, 2, 9)), ("X-A03", 1, dt.datetime(2021, 3, 1, 9))],
        "screen_id string, daynumber int, call_datetime timestamp_ntz",
    )
    visit = dt.date(2021, 3, 2)
    enrl = spark.createDataFrame([("X-A01", visit), ("X-A01", visit), ("X-A02", visit)], "screen_id string, baseline2_date date")
    df = dp.anchored(calls, enrl)
    plan = df._jdf.queryExecution().executedPlan().toString()
    got = sorted(((r.screen_id, r.daynumber, r.baseline2_date, r.daynumbl2_verified) for r in df.collect()), key=str)
    assert got == [("X-A01", 1, visit, 2)] * 2 + [("X-A01", 2, visit, 2)] * 2 + [("X-A02", None, visit, None)]
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_weeks_are_summed_up_before_the_arm_is_attached(spark):
    daily = _weekly_input(spark, [("X-A01", "week01", {"cigs": 2.0}), ("X-A01", "week01", {"cigs": 4.0})])
    arms = spark.createDataFrame([("X-A01", "Menthol", "A3"), ("X-A01", "Menthol", "B3"), ("X-A01", "Menthol", "B3")],
                                 "screen_id string, menthol_status string, trt_grp string")
    weekly = dp.weekly_diary(daily, arms)
    assert {r.letter_code: (r.cigs_mean, r.cigs_n) for r in weekly.collect()} == {"A3": (3.0, 2), "B3": (3.0, 4)}
    plan = weekly._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("sum(cigs")
