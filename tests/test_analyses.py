"""Statistical analyses against plain Python on small made-up trials."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from cohortlens.plans.arm_differences import ae_arm_differences, chi_squared, permuted
from cohortlens.plans.imputation import imputed_outcome_model
from cohortlens.plans.lapses import diary_lapses, lapse_updates
from cohortlens.plans.prior_use import ae_prior_use
from cohortlens.plans.smoking import smoke_free_spells
from cohortlens.plans.survival import dropout_survival, dropout_times
from cohortlens.plans.trajectory import smoking_trajectories

GROUPS = ["Cigarettes Only", "E-cig Tobacco", "E-cig Preferred"]
DAY0 = dt.date(2022, 1, 1)


def test_retention_curves_equal_a_plain_loop(spark):
    rng = random.Random(1)
    rows = []
    for i in range(90):
        start = DAY0 + dt.timedelta(days=rng.choice([0, 0, 0, 150]))
        rows.append((f"s{i}", "P1" if i < 80 else "P2", "proper", start, "ABC"[i % 3] if i < 80 else "A", start + dt.timedelta(days=rng.choice([0, 3, 3, 40, 99, 105, 106, 112]))))
    rows.append(("late", "P1", "proper", DAY0, "A", DAY0 + dt.timedelta(days=200)))
    odd = [("p", "P1", "pilot", DAY0, "A", DAY0), ("two", "P1", "proper", DAY0, "A,B", DAY0), ("none", "P1", "proper", DAY0, None, DAY0), ("not", "P1", "proper", None, "A", DAY0)]
    df = spark.createDataFrame(rows * 2 + odd, "screen_id string, project string, pi_prop string, baseline2_date date, trt_grp string, last_contact date")
    got = {(r.project, r.trt_grp, r.day): r for r in dropout_survival(dropout_times(df)).collect()}

    cut = max(r[5] for r in rows)
    times = [(p, g, (end - start).days, (end - start).days < 106 and start + dt.timedelta(days=106) <= cut) for _, p, _, start, g, end in rows]
    want = {}
    for p, g in {(t[0], t[1]) for t in times}:
        own, kept = [t for t in times if t[:2] == (p, g)], 1.0
        for day in sorted({0} | {t[2] for t in own if t[3]}):
            risk, lost = sum(t[2] >= day for t in own), sum(t[2] == day and t[3] for t in own)
            kept *= 1 - lost / risk
            want[p, g, day] = (risk, lost, kept)
    assert {k: (r.at_risk, r.dropouts, pytest.approx(r.retained)) for k, r in got.items()} == want
    # Log-rank by its definition, day by day.
    p1 = [t for t in times if t[0] == "P1"]
    surplus, cov = np.zeros(3), np.zeros((3, 3))
    for day in {t[2] for t in p1 if t[3]}:
        risk = np.array([sum(t[1] == g and t[2] >= day for t in p1) for g in "ABC"], dtype=float)
        lost = np.array([sum(t[1] == g and t[2] == day and t[3] for t in p1) for g in "ABC"], dtype=float)
        n, d, s = risk.sum(), lost.sum(), risk / risk.sum()
        surplus += lost - d * s
        cov += d * (n - d) / max(n - 1, 1) * (np.diag(s) - np.outer(s, s))
    chi = surplus[:2] @ np.linalg.inv(cov[:2, :2]) @ surplus[:2]
    assert all(r.chi_square == pytest.approx(chi) and r.p_value == pytest.approx(math.exp(-chi / 2)) for r in got.values() if r.project == "P1")
    assert all(r.chi_square is None and r.p_value is None for r in got.values() if r.project == "P2")


def daily_rows(spark, rows):
    return spark.createDataFrame(rows, "screen_id string, pi_prop string, baseline2_date date, daynumberEX int, studycigs double, nonstudycigs double")


def test_spells_equal_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(s, "proper", DAY0, rng.randrange(1, 30), rng.choice([0.0, 0.0, 0.0, 2.0, None]), rng.choice([0.0, 0.0, 0.0, None])) for s in "abcd" for _ in range(60)]
    rows += [("a", "proper", DAY0, None, 0.0, 0.0), ("z", "pilot", DAY0, 1, 0.0, 0.0)] + rows[:20]
    want = set()
    for s in "abcd":
        days = {}
        for _, _, _, d, x, y in (r for r in rows if r[0] == s and r[3]):
            smoked, clean = (x or 0) > 0 or (y or 0) > 0, x == 0 and y == 0
            days[d] = "smoked" if smoked or days.get(d) == "smoked" else "clean" if clean or days.get(d) == "clean" else None
        for d in range(1, 31):
            if days.get(d) == "clean" and days.get(d - 1) != "clean":
                end = next(e for e in range(d, 99) if days.get(e + 1) != "clean")
                relapse = next((e for e in range(end, 99) if days.get(e) == "smoked"), None)
                want.add((s, d, end, relapse, relapse and DAY0 + dt.timedelta(days=relapse)))
    assert {tuple(r) for r in smoke_free_spells(daily_rows(spark, rows)).collect()} == want


def test_lapses_equal_a_plain_loop(spark):
    rng = random.Random(6)
    start = {"a": 0, "b": 30, "c": 0, "never": 0}
    calls = {s: {rng.randrange(-5, 125) for _ in range(n)} for s, n in (("a", 40), ("b", 12), ("c", 1), ("stranger", 9))}
    now = max(max(days) for days in calls.values()) + 2
    calls["late line"] = {now}
    enrl = spark.createDataFrame([(s, DAY0 + dt.timedelta(days=d)) for s, d in start.items()] * 2 + [("a", None)], "screen_id string, baseline2_date date")
    frame = lambda part: spark.createDataFrame([(s, DAY0 + dt.timedelta(days=d)) for s, days in part.items() for d in days] * 2 + [(None, DAY0), ("a", None)], "screen_id string, date date")

    def plain(part):
        want = set()
        for s in start:
            last, own = start[s] + 112, sorted(d for d in part.get(s, ()) if d <= start[s] + 112)
            for d, after in zip(own, [*own[1:], None]):
                missed = (after - 1 if after is not None else min(last, max(max(v) for v in part.values()))) - d
                if missed >= 3:
                    want.add((s, DAY0 + dt.timedelta(days=d), after is not None and DAY0 + dt.timedelta(days=after) or None, missed))
        return want

    early = {s: {d for d in days if d % 3} or {1} for s, days in calls.items()}
    before, after = diary_lapses(frame(early), enrl), diary_lapses(frame(calls), enrl)
    assert {tuple(r) for r in before.collect()} == plain(early) and {tuple(r) for r in after.collect()} == plain(calls)
    held = {r[:2]: r for r in plain(early)}
    for r in lapse_updates(before, after).collect():
        if r.action == "withdrawn":
            del held[r.screen_id, r.last_call]
        else:
            assert (r.action == "new") == ((r.screen_id, r.last_call) not in held)
            held[r.screen_id, r.last_call] = (r.screen_id, r.last_call, r.next_call, r.missed_days)
    assert set(held.values()) == plain(calls)


def test_prior_use_equals_a_plain_search(spark):
    rng = random.Random(5)
    daily = []
    for s in ("a", "b"):
        for _ in range(80 if s == "b" else 2000):  # one subject with very many calls
            week = rng.choice([0, 2, 3, 7])
            daily.append((s, DAY0, f"week{week:02d}" if week else "week0", None if week == 3 and s == "a" else dt.datetime(2022, 1, 1), *[rng.choice([None, 1.0, 4.0]) for _ in range(5)]))
    uses = ["cigs", "studycigs", "nonstudycigs", "nstudypods", "nnonstudypods"]
    frame = spark.createDataFrame(daily, "screen_id string, baseline2_date date, week string, call_datetime timestamp_ntz, " + ", ".join(f"{u} double" for u in uses))
    onsets = {1: "2022-01-01", 2: " 2022-1-2", 3: "2022-01-16", 4: "2022-02-20", 5: "unknown", 6: None, 7: "2022-01-15"}
    keys = "screen_id string, redcap_event_name string, redcap_repeat_instrument string, redcap_repeat_instance int, "
    events = spark.createDataFrame([(s, "e", "i", n, 0, 7, "x") for s in ("a", "b", "c") for n in range(1, 9)], keys + "ae_meddra1 bigint, ae_meddra2 bigint, ae_descrip string")
    dates = spark.createDataFrame([(s, "e", "i", n, o) for s in ("a", "b", "c") for n, o in onsets.items()], keys + "ae_onset_date string")
    got = ae_prior_use(events, dates, frame).collect()
    assert len(got) == 24
    for r in got:
        text = (onsets.get(r.redcap_repeat_instance) or "").strip()
        onset = dt.date(*map(int, text.split("-"))) if text[:1] == "2" else None
        weeks = {int(d[2][4:]) for d in daily if d[0] == r.screen_id and d[3]}
        ended = [w for w in weeks if onset and DAY0 + dt.timedelta(days=7 * w) < onset]
        assert (r.onset_date, r.ae_meddra, r.week) == (onset, 7, (f"week{max(ended):02d}" if max(ended) else "week0") if ended else None)
        for i, use in enumerate(uses):
            own = [d[4 + i] for d in daily if ended and d[0] == r.screen_id and int(d[2][4:]) == max(ended) and d[4 + i] is not None]
            assert r[use] == (pytest.approx(np.mean(own)) if own else None)


def test_trajectories_maximise_the_likelihood(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        own, weeks = rng.normal(0, 3), sorted(rng.choice(np.arange(1, 17), rng.integers(1, 9), replace=False))
        rows += [("P1", GROUPS[i % 3], f"s{i}", int(w), float(10 + i % 3 + own - 0.2 * w * (i % 3) + rng.normal())) for w in weeks]
    rows += [("one week each", GROUPS[i % 3], f"s{i}", i % 5 + 1, float(rng.normal())) for i in range(30)]
    rows += [("perfect", GROUPS[i % 3], f"s{i}", w, float(i + w)) for i in range(9) for w in (1, 2, 3)]
    rows += [("no group", GROUPS[0], f"s{i}", w, float(rng.normal())) for i in range(9) for w in (1, 2, 3)]
    got = {}
    for r in smoking_trajectories(spark.createDataFrame(rows, "project string, grp string, screen_id string, w int, y double")).collect():
        got.setdefault(r.project, {})[r.term] = (r.estimate, r.std_error, r.n)
    assert all(set(got[p].values()) == {(None, None, n)} for p, n in (("one week each", 30), ("perfect", 27), ("no group", 27)))

    fit, own = got["P1"], [r for r in rows if r[0] == "P1"]
    terms = ["intercept", "week", *GROUPS[1:], *[f"week:{g}" for g in GROUPS[1:]]]
    x = np.array([[1, w, g == GROUPS[1], g == GROUPS[2], w * (g == GROUPS[1]), w * (g == GROUPS[2])] for _, g, _, w, _ in own], dtype=float)
    y, unit = np.array([r[4] for r in own]), np.array([r[2] for r in own])
    same = (unit[:, None] == unit).astype(float)

    def likelihood(between, within, beta):
        v = within * np.eye(len(y)) + between * same
        rest = y - x @ beta
        return -(np.linalg.slogdet(v)[1] + rest @ np.linalg.solve(v, rest)) / 2

    beta, between, within = np.array([fit[t][0] for t in terms]), fit["unit"][0], fit["residual"][0]
    best = likelihood(between, within, beta)
    for change in (0.999, 1.001):
        assert likelihood(between * change, within, beta) < best > likelihood(between, within * change, beta)
    v = within * np.eye(len(y)) + between * same
    cov = np.linalg.inv(x.T @ np.linalg.solve(v, x))
    assert np.allclose(beta, cov @ x.T @ np.linalg.solve(v, y)) and np.allclose([fit[t][1] for t in terms], np.sqrt(np.diag(cov)))


def outcome_days(spark, rows):
    return spark.createDataFrame(rows, "project string, screen_id string, grp string, x double, before double, answered array<double>")


def test_imputed_errors_are_honest(spark):
    """Over many simulated trials with dropouts, the interval holds the true effect as often as it says."""
    rng = np.random.default_rng(11)
    rows, truth = [], 2.0
    for trial in range(150):
        for i in range(60):
            x, own = rng.uniform(8, 20), rng.normal(0, 2)
            days = 5 + 0.8 * x + truth * (i % 3 == 1) + own + rng.normal(0, 1.5, 7)
            gone = rng.random() < 0.3  # drops out before the final week
            kept = [None if gone or rng.random() < 0.2 else float(max(d, 0)) for d in days]
            rows.append((f"t{trial}", f"s{i}", GROUPS[i % 3], float(x), None, kept))
    got = imputed_outcome_model(outcome_days(spark, rows)).where("imputation = 0 and term = 'E-cig Tobacco'").collect()
    estimates, errors = np.array([r.estimate for r in got]), np.array([r.std_error for r in got])
    assert len(got) == 150 and abs(estimates.mean() - truth) < 4 * estimates.std() / math.sqrt(150)
    assert 0.88 < (np.abs(estimates - truth) < 2.0 * errors).mean() <= 1.0


def test_imputations_repeat_and_keep_answers(spark):
    rng = np.random.default_rng(3)
    full = [("full", f"s{i}", GROUPS[i % 3], float(rng.uniform(5, 9)), 4.0, rng.uniform(0, 9, 7).tolist()) for i in range(12)]
    gaps = [("gaps", s, g, x, b, [None if k < 4 else v for k, v in enumerate(a)]) for _, s, g, x, b, a in full]
    never = [("never", s, g, x, None, [None] * 7) for _, s, g, x, _, _ in full]
    rows = full + gaps + never
    once, again = ({(r.project, r.term, r.imputation): r for r in imputed_outcome_model(outcome_days(spark, part).repartition(n)).collect()} for part, n in ((rows, 1), (rows[::-1], 3)))
    assert len(once) == 3 * 4 * 21 and {r.n for r in once.values()} == {12}
    assert all(again[k].estimate == pytest.approx(r.estimate, rel=1e-6) for k, r in once.items() if r.estimate is not None)
    spread = lambda p: max(np.std([r.estimate for (q, t, m), r in once.items() if q == p and t == term and m]) for term in ("baseline", "intercept"))
    assert spread("full") < 1e-9 < spread("gaps")


def test_arm_differences_equal_full_enumeration(spark):
    letters = {"A3": 0, "D3": 1, "B3": 2}
    people = [(f"X-A00{i}", letter) for i, letter in enumerate(["A3", "A3", "A3", "D3", "D3", "B3"])] + [(f"Y-A00{i}", letter) for i, letter in enumerate(["A3", "D3", "D3"])]
    arms = spark.createDataFrame([(s, GROUPS[letters[a]]) for s, a in people] + [("X-A900", GROUPS[0]), ("X-A077", None)] + [(people[0][0], GROUPS[0])], "screen_id string, overall_group string")
    having = {"Rash": [0, 1, 6], "Cough": [3, 4, 7, 8], "Everyone": range(9), "Once": [5]}
    events = [(people[i][0], term) for term, who in having.items() for i in who] * 2 + [("X-A900", "Pilot only"), (people[0][0], None)]
    got = {r.ctcae_term: r for r in ae_arm_differences(spark.createDataFrame(events, "screen_id string, ctcae_term string"), arms, 4000).collect()}
    assert set(got) == set(having)

    group = [letters[a] for _, a in people]
    sizes, terms = np.bincount(group, minlength=3), list(having)
    every = [a + b for a in set(itertools.permutations(group[:6])) for b in set(itertools.permutations(group[6:]))]
    table = lambda g: np.array([[sum(g[i] == k for i in having[t]) for k in range(3)] for t in terms])
    observed = chi_squared(table(group), sizes)
    found = np.array([chi_squared(table(g), sizes) for g in every])
    for i, t in enumerate(terms):
        assert (got[t].cigarettes_only, got[t].ecig_tobacco, got[t].ecig_preferred) == tuple(table(group)[i])
        assert got[t].statistic == pytest.approx(observed[i])
        assert got[t].p_value == pytest.approx((found[:, i] >= observed[i] - 1e-9).mean(), abs=0.03)
        assert got[t].p_adjusted == pytest.approx((found.max(axis=1) >= observed[i] - 1e-9).mean(), abs=0.03)
        assert got[t].p_adjusted >= got[t].p_value


def test_permutations_are_uniform():
    for size in (1, 3, 1000):
        out = permuted(np.arange(size), size, np.arange(6000))
        assert (np.sort(out, axis=0) == np.arange(size)[:, None]).all()
    orders, counts = np.unique(permuted(np.arange(3), 3, np.arange(6000)).T, axis=0, return_counts=True)
    assert len(orders) == 6 and counts.min() > 850
