"""Operators against brute-force versions on small hand-built rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import complete_grid, densify_days, fill_within, keep_group_max, summary_stats


def test_keep_group_max_keeps_ties_and_drops_flagged_groups(spark):
    rows = [
        ("a", 1, 5, 10), ("a", 1, 5, 10), ("a", 1, 5, 9), ("a", 1, 4, 99),
        ("a", 2, 3, None), ("a", 2, 3, 8),
        ("b", None, 1, 1), ("b", None, 2, 0),
        (None, 1, 1, 1),
    ]
    df = spark.createDataFrame(rows, "s string, d int, n int, t int")
    out = keep_group_max(
        df, ["s", "d"],
        {"n": F.col("n"), "untimed": F.col("t").isNull().cast("int"), "t": F.col("t")},
        drop_group=lambda b: b["untimed"] == 1,
    )
    got = sorted(out.collect(), key=lambda r: (str(r.s), str(r.d), r.n, r.t))
    assert [tuple(r) for r in got] == [
        (None, 1, 1, 1), ("a", 1, 5, 10), ("a", 1, 5, 10), ("b", None, 2, 0),
    ]


def _brute_densify(rows):
    days = sorted({d for _, d in rows})
    by = {}
    for s, d in rows:
        by.setdefault(s, set()).add(d)
    out = [(s, d, False) for s, d in rows]
    for s, ds in by.items():
        for d in days:
            if d <= max(ds) and d not in ds:
                out.append((s, d, True))
    return sorted(out)


def test_densify_days_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for s in ["p", "q", "r", "hot"]:
        n = 60 if s == "hot" else rnd.randint(1, 8)
        for _ in range(n):
            rows.append((s, rnd.choice([1, 2, 3, 5, 8, 13, 21, 22, 40])))
    df = spark.createDataFrame(rows, "s string, d int")
    got = sorted(tuple(r) for r in densify_days(df, "s", "d", "filled").collect())
    assert got == _brute_densify(rows)


def test_densify_days_with_outside_day_set(spark):
    df = spark.createDataFrame([("a", 1), ("a", 4)], "s string, d int")
    days = spark.createDataFrame([(1,), (2,), (4,), (9,)], "d int")
    got = sorted(tuple(r) for r in densify_days(df, "s", "d", "filled", days).collect())
    assert got == [("a", 1, False), ("a", 2, True), ("a", 4, False)]


def test_complete_grid_fills_absent_and_keeps_null(spark):
    df = spark.createDataFrame(
        [("x", "A3", 1.0), ("x", "B3", None), ("y", "A3", 2.0), ("z", None, 3.0)], "k string, arm string, v double"
    )
    got = sorted(complete_grid(df, ["k"], ["arm"], "v", 0.0).collect(), key=lambda r: (r.k, str(r.arm)))
    assert [tuple(r) for r in got] == [
        ("x", "A3", 1.0), ("x", "B3", None), ("x", None, 0.0),
        ("y", "A3", 2.0), ("y", "B3", 0.0), ("y", None, 0.0),
        ("z", "A3", 0.0), ("z", "B3", 0.0), ("z", None, 3.0),
    ]


def test_summary_stats_linear_quantiles(spark):
    rnd = random.Random(3)
    groups = {"g1": [rnd.random() * 10 for _ in range(37)], "g2": [1.0, 2.0], "g3": [5.0]}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [("g1", None), ("g4", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.g, r.name): r.value for r in summary_stats(df, ["g"], ["x"]).collect()}
    for g, vs in groups.items():
        q1, q2, q3 = np.percentile(vs, [25, 50, 75])
        assert abs(got[(g, "x_mean")] - np.mean(vs)) < 1e-9
        assert abs(got[(g, "x_median")] - q2) < 1e-9
        assert abs(got[(g, "x_IQR")] - (q3 - q1)) < 1e-9
    assert got[("g4", "x_mean")] is None and got[("g4", "x_median")] is None


def test_fill_within_both_directions(spark):
    rows = [("s", 1, None), ("s", 2, "a"), ("s", 3, None), ("s", 4, "b"), ("s", 5, None), ("t", 1, None)]
    df = spark.createDataFrame(rows, "s string, o int, v string")
    out = fill_within(df, ["s"], [F.col("o")], ["v"], "updown", "_ud")
    out = fill_within(out, ["s"], [F.col("o")], ["v"], "downup", "_du")
    got = {(r.s, r.o): (r.v_ud, r.v_du) for r in out.collect()}
    assert got[("s", 1)] == ("a", "a")
    assert got[("s", 3)] == ("b", "a")
    assert got[("s", 5)] == ("b", "b")
    assert got[("t", 1)] == (None, None)


def test_keep_group_max_reads_its_rows_once_and_cuts_groups_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 as g", "id % 7 as v")
    plan = keep_group_max(df, ["g"], {"v": F.col("v")})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1 and "Join" not in plan
    assert plan.index("Final") < plan.index("Exchange") < plan.index("Partial")
