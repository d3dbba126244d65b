"""Counts and choices on small made-up rows, with the expected values written out by hand."""

import pytest
from pyspark.sql import functions as F

from cohortlens.functions import parse_call_datetime
from cohortlens.operators.fill import fill_within
from cohortlens.plans.diary import best_calls
from cohortlens.plans.enrollment import screening_counts
from cohortlens.plans.records import decode_labels
from cohortlens.plans.visits import summary_by_arm


def test_best_call_of_any_year(spark):
    rows = [(day, n, t) for day, year in enumerate((1, 1969, 2021, 2921, 9999)) for n, t in ((3, f"{year:04d}-12-31 23:59:00"), (3, f"{year:04d}-12-31 08:00:00"), (2, "9999-12-31 23:59:00"))]
    rows += [(9, 3, None), (9, 3, "2021-01-01 08:00:00")]
    calls = spark.createDataFrame([("X-A1", *r) for r in rows], "screen_id string, daynumber int, n_vals int, t string")
    got = best_calls(calls.withColumn("call_datetime", F.col("t").cast("timestamp_ntz"))).collect()
    assert sorted((r["daynumber"], r["n_vals"], r["t"][11:16]) for r in got) == [(d, 3, "23:59") for d in range(5)]


def test_calls_of_year_zero_keep_their_day(spark):
    calls = spark.createDataFrame([("X-A1", d, "01/01/0000", t) for d, t in ((1, "0:00"), (1, "8:30"), (2, "0:00"))], "screen_id string, daynumber int, date string, time string")
    calls = calls.select("screen_id", "daynumber", F.lit(3).alias("n_vals"), "time", parse_call_datetime(F.col("date"), F.col("time")).alias("call_datetime"))
    assert sorted((r.daynumber, r.time) for r in best_calls(calls).drop("call_datetime").collect()) == [(1, "8:30"), (2, "0:00")]


def test_fields_added_to_the_codebook_are_decoded(spark):
    book = spark.createDataFrame([("mood", "1", "Good"), ("mood", "2", "Bad"), ("gone", "1", "x")], "field string, code string, label string")
    rows = spark.createDataFrame([(1, 1.0, 1), (2, 7.0, 2), (3, None, None)], "id int, mood double, other int")
    assert sorted(tuple(r) for r in decode_labels(rows, book).collect()) == [(1, "Good", 1), (2, None, 2), (3, None, None)]


def test_screening_counts_of_all_cohorts(spark):
    rows = [("P1", "uvm", None), ("P1", "uvm", "age,medical"), (None, "uvm", "age"), ("P1", "uvm", "age")]
    got = screening_counts(spark.createDataFrame(rows, "project string, site string, scrn_ineligible_reasons string")).collect()
    assert {tuple(r) for r in got} == {
        ("eligibility", "P1", "uvm", "eligible", 1), ("eligibility", "P1", "uvm", "ineligible", 2), ("eligibility", None, "uvm", "ineligible", 1),
        ("reason", "P1", "uvm", "age", 2), ("reason", "P1", "uvm", "medical", 1),
    }


def test_fill_takes_the_next_then_the_previous_value(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 4, "y"), ("a", 5, None), ("b", 1, None)], "g string, o int, v string")
    up = {(r["g"], r["o"]): r["v"] for r in fill_within(df, ["g"], ["o"], ["v"]).collect()}
    assert up == {("a", 1): "x", ("a", 2): "x", ("a", 3): "y", ("a", 4): "y", ("a", 5): "y", ("b", 1): None}


def test_summary_of_several_projects_is_an_error(spark):
    rows = [("P1", "bin1", "A3", 1.0), ("P2", "bin2", "A3", 2.0)]  # no cell in common
    summary = spark.createDataFrame(rows, "project string, week_bin string, trt_grp string, mean double")
    assert summary_by_arm(summary.where("project = 'P1'")).count() == 1
    with pytest.raises(Exception, match="several projects"):
        summary_by_arm(summary).collect()
