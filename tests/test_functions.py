"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.config import DEFAULT
from cohortlens.functions import (
    checkbox_labels, cohort_of, normalize_subject_id, parse_call_datetime, parse_record_date,
    project_of, site_of, study_week, to_number, value_of_single_filled,
)


def test_normalize_subject_id_examples_and_idempotence(spark):
    raw = ["xa001", "x-b-901", "X-A0001234567", "xa0001234567", " zc12", "y--c-9", None, "abc"]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    once = df.select("s", normalize_subject_id(F.col("s")).alias("n"))
    twice = once.select("s", "n", normalize_subject_id(F.col("n")).alias("nn"))
    got = {r["s"]: (r["n"], r["nn"]) for r in twice.collect()}
    assert got["xa001"][0] == "X-A001"
    assert got["x-b-901"][0] == "X-B901"
    assert got["X-A0001234567"][0] == "X-A0001234567"
    assert got["xa0001234567"][0] == "X-A0001234567"
    assert got[" zc12"][0] == " Z-C12"
    assert got["abc"][0] == "-A-B-C"
    assert got[None] == (None, None)
    for n, nn in got.values():
        assert n == nn


def test_subject_attributes(spark):
    ids = ["X-A0001", "Y-B9001", "Z-C0001", "W-D0001", "X-", "x-a0001", None, "X-A"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    c = F.col("id")
    rows = {r["id"]: r for r in df.select("id", project_of(c).alias("p"), site_of(c).alias("s"),
                                           cohort_of(c).alias("k")).collect()}
    assert (rows["X-A0001"]["p"], rows["X-A0001"]["s"], rows["X-A0001"]["k"]) == ("Project 1", "uvm", "proper")
    assert (rows["Y-B9001"]["p"], rows["Y-B9001"]["s"], rows["Y-B9001"]["k"]) == ("Project 2", "brown", "pilot")
    assert (rows["Z-C0001"]["p"], rows["Z-C0001"]["s"]) == ("Project 3", "jhu")
    assert (rows["W-D0001"]["p"], rows["W-D0001"]["s"]) == (None, None)
    assert rows["x-a0001"]["p"] is None and rows["x-a0001"]["s"] is None
    assert rows["X-"]["s"] is None and rows["X-"]["k"] == "proper"
    assert rows["X-A"]["k"] == "proper"
    assert rows[None]["k"] is None


def test_parse_call_datetime_formats(spark):
    cases = [
        ("3/5/2021", "9:07", dt.datetime(2021, 3, 5, 9, 7)),
        ("03/05/21", "21:30", dt.datetime(2021, 3, 5, 21, 30)),
        ("12/31/2022", "1:05 PM", dt.datetime(2022, 12, 31, 13, 5)),
        ("12/31/2022", "12:15 AM", dt.datetime(2022, 12, 31, 0, 15)),
        ("2/30/2021", "9:00", None),
        ("3/5/2021", None, None),
        ("3/5/2021", "25:00", None),
        ("2021-03-05", "9:00", None),
    ]
    df = spark.createDataFrame([(d, t) for d, t, _ in cases], "d string, t string")
    got = [r[0] for r in df.select(parse_call_datetime(F.col("d"), F.col("t"))).collect()]
    assert got == [e for _, _, e in cases]


def test_parse_record_date(spark):
    df = spark.createDataFrame([("2021-03-15",), (" 2021-03-15",), ("2021-3-5 ",), ("03/15/2021",),
                                ("2021/03/15",), ("unknown",), ("2021-02-30",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_record_date(F.col("d"))).collect()]
    assert got == [dt.date(2021, 3, 15), dt.date(2021, 3, 15), dt.date(2021, 3, 5), None, None, None,
                   None, None]


def test_study_week_boundaries(spark):
    rows = [(2, -3), (8, 0), (9, 0), (1, 0), (10, 1), (16, 7), (17, 8), (200, 112), (201, 113),
            (5, None), (None, 3)]
    df = spark.createDataFrame(rows, "day int, ex int")
    got = [r[0] for r in df.select(study_week(F.col("day"), F.col("ex"))).collect()]
    assert got == ["week0", "week0", None, None, "week01", "week01", "week02", "week16", None, None,
                   "week01"]


def test_checkbox_labels(spark):
    boxes = DEFAULT.ineligibility_boxes
    rows = [(1, 0, 1), (0, 0, 0), (None, None, None), (2, 1, None), (0, None, 1)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c, _ in boxes))
    got = [r[0] for r in df.select(checkbox_labels(boxes)).collect()]
    assert got == ["age,other study", None, None, "2,medical", "other study"]


def test_to_number_rejects_junk(spark):
    vals = ["3", " 3", "2.0", "*", "NA", "3d", "", None, "-1.5e1", "NaN"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(to_number(F.col("v"))).collect()]
    assert got == [3.0, 3.0, 2.0, None, None, None, None, None, -15.0, None]


def test_single_filled_value(spark):
    df = spark.createDataFrame([(1.0, None), (None, 2.0), (1.0, 2.0), (None, None)], "a double, b double")
    got = [r[0] for r in df.select(value_of_single_filled(["a", "b"])).collect()]
    assert got == [1.0, 2.0, None, None]


def test_subject_ids_need_no_pattern_matching(spark):
    from cohortlens.functions import normalize_subject_id

    ids = spark.createDataFrame([("xa001",), ("x-b-901",), ("-X-C-12-",), ("zab1",), ("",), (None,)], "id string")
    got = ids.select(normalize_subject_id(ids["id"]).alias("id"))
    assert [r.id for r in got.collect()] == ["X-A001", "X-B901", "X-C12", "Z-A-B1", "", None]
    assert "regexp" not in got._jdf.queryExecution().optimizedPlan().toString()
