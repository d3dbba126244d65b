"""Study tables on small made-up exports, with every expected value worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from cohortlens.plans import adverse_events as ae, enrollment as en, records as rc, recruitment, visits
from cohortlens.sources.schemas import VISIT_RECORDS

ARMS = [("X-A1", "menthol", "A3", "Cigarettes Only"), ("X-A2", None, "D3", "E-cig Tobacco"), ("X-A91", None, "A3", "Cigarettes Only")]


def records_of(spark, *rows):
    """Record rows from dictionaries; every column that one leaves out is null."""
    names = [f.name for f in VISIT_RECORDS.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], VISIT_RECORDS)


def event(screen_id, name, **values):
    return {"screen_id": screen_id, "redcap_event_name": f"{name}_arm_1", **values}


def arms_of(spark):
    return spark.createDataFrame(ARMS, "screen_id string, menthol_status string, trt_grp string, overall_group string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_enrollment_takes_dates_from_later_visits(spark):
    boxes = lambda *on: {f"sl_ineligible___{i}": int(i in on) for i in (1, 2, 3)}
    df = records_of(
        spark,
        event("X-A1", "screening", sl_status=1, screen_date="2021-01-05", **boxes()),
        event("X-A1", "screening", sl_status=1, screen_date="2021-01-05", **boxes()),  # sent twice
        event("X-A1", "baseline_2", ps2_date="2021-02-01"),
        event("X-A1", "week_16", pevn_date_session_all="2021-06-01"),
        event("Y-B92", "screening", screen_date="2021-03-01", **boxes(1, 3)),
        event("Y-B92", "baseline_2", ps2_date="soon"),
        event("Q-D3", "baseline_2", ps2_date="2021-02-01"),  # never screened
        event(None, "screening", **boxes(2)),
        event(None, "baseline_2", ps2_date="2021-02-01"),  # a null id is no subject
    )
    got = en.enrollment(df).select("screen_id", "scrn_ineligible_reasons", "baseline2_date", "week16_date", "project", "site", "pi_prop")
    assert rows_of(got) == sorted([
        ("X-A1", None, date(2021, 2, 1), "2021-06-01", "Project 1", "uvm", "proper"),
        ("Y-B92", "age,other study", None, None, "Project 2", "brown", "pilot"),
        (None, "medical", None, None, None, None, None),
    ], key=str)


def test_screenings_by_eligibility_and_reason(spark):
    rows = [("P1", "uvm", None, "proper"), ("P1", "uvm", "age,medical", "proper"), ("P1", "jhu", "age", "proper"), ("P1", None, "age", "proper"), ("P1", "uvm", "age", "pilot")]
    enrl = spark.createDataFrame(rows, "project string, site string, scrn_ineligible_reasons string, pi_prop string")
    assert rows_of(en.screening_eligibility(enrl)) == sorted([
        ("P1", "uvm", "eligible", 1), ("P1", "uvm", "ineligible", 1), ("P1", "jhu", "ineligible", 1), ("P1", None, "ineligible", 1),
    ], key=str)
    assert rows_of(en.screening_exclusions(enrl)) == [("P1", "age", "jhu", 1), ("P1", "age", "uvm", 1), ("P1", "medical", "uvm", 1)]


def test_events_get_their_term_and_description(spark):
    events = spark.createDataFrame([
        ("X-A1", 7, 99, "head hurts", "Mild"),         # the first code counts
        ("X-A2", 0, 8, "felt sick", "Severe"),          # 0: the second one does
        ("X-A2", 0, 10012378, "score went up", "Mild"),  # a score change has a fixed text and no term
        ("X-A2", 7, None, "higher CPD and headache", "Mild"),
        ("X-A3", None, 8, "no first code", "Mild"),
        ("X-A91", 55, None, "unknown code", None),
    ], "screen_id string, ae_meddra1 long, ae_meddra2 long, ae_descrip string, ae_sev string")
    terms = spark.createDataFrame([(7, "Headache"), (8, "Nausea")], "meddra_code long, ctcae_term string")
    clean = ae.ae_clean(events, terms)
    assert rows_of(clean) == sorted([
        ("X-A1", "Headache", "head hurts", "Headache", 7, "Mild"),
        ("X-A2", "Nausea", "felt sick", "Nausea", 8, "Severe"),
        ("X-A2", "BDI Category Increase", "BDI Category Increase", None, 10012378, "Mild"),
        ("X-A2", "higher CPD and headache", "higher CPD and headache", "Headache", 7, "Mild"),
        ("X-A3", None, None, None, None, "Mild"),
        ("X-A91", None, "unknown code", None, 55, None),
    ], key=str)
    assert rows_of(ae.ae_analysis_set(clean, arms_of(spark)).select("screen_id", "description", "trt_grp")) == [
        ("X-A1", "Headache", "A3"), ("X-A2", "BDI Category Increase", "D3"), ("X-A2", "Nausea", "D3"), ("X-A2", "higher CPD and headache", "D3"),
    ]
    assert ae.ae_analysis_set(clean, arms_of(spark), filter_proper=False).count() == 5


def test_subjects_with_events_count_once_for_each_level(spark):
    rows = [("a", "Headache", "A3", "Mild")] * 2 + [("a", "Headache", "A3", "Severe"), ("b", "Nausea", "D3", "Mild"), ("c", None, "D3", "Mild"), ("d", "Nausea", None, "Mild"), ("e", "Nausea", "D3", None)]
    events = spark.createDataFrame(rows, "screen_id string, description string, trt_grp string, ae_sev string")
    assert rows_of(ae.ae_subject_counts(events)) == [("Mild", 4), ("Severe", 1)]
    assert rows_of(ae.ae_subject_counts_by_arm(events)) == [("A3", "Mild", 1), ("A3", "Severe", 1), ("D3", "Mild", 2), (None, "Mild", 1)]
    assert rows_of(ae.ae_term_counts(events).select("description", "trt_grp", "ae_sev", "n")) == [
        ("Headache", "A3", "Mild", 1), ("Headache", "A3", "Severe", 1), ("Headache", "D3", "Mild", 0),
        ("Nausea", "A3", "Mild", 0), ("Nausea", "A3", "Severe", 0), ("Nausea", "D3", "Mild", 1),
    ]


def test_visits_read_the_form_of_their_week(spark):
    book = spark.createDataFrame([(f"{p}_cough", str(c), v) for p in ("podd", "pevn") for c, v in ((1, "None"), (4, "Severe"))], "field string, code string, label string")
    df = records_of(
        spark,
        event("X-A1", "baseline_2", co_baseline=9.0, ps2_bdi_total=3.0),
        event("X-A1", "week_1", co_weekly=5.0, podd_cough=4, podd_bdi_total=6.0, pevn_cough=1),
        event("X-A1", "week_8", co_weekly=2.0, co_baseline=1.0, pevn_cough=1),  # two readings: neither is sure
        event("X-A1", "screening", co_baseline=1.0),
    )
    assert rows_of(rc.visit_measures(df, book).select("session", "week_bin", "co", "cough", "bdi_total")) == [
        ("baseline_2", "baseline", 9.0, None, 3.0), ("week_1", "weeks_1-4", 5.0, "Severe", 6.0), ("week_8", "weeks_5-8", None, "None", None),
    ]


def test_visit_statistics_and_severe_symptoms_by_arm(spark):
    rows = [("X-A1", "week_1", "weeks_1-4", co, "Severe") for co in (1.0, 2.0, 4.0, 9.0, None)]
    rows += [("X-A2", "week_5", "weeks_5-8", None, "Mild"), ("X-A91", "week_1", "weeks_1-4", 50.0, "Severe"), ("X-A7", "week_1", "weeks_1-4", 3.0, "Severe"), ("X-A2", "baseline_2", "baseline", 7.0, "Severe")]
    vm = spark.createDataFrame(rows, "screen_id string, session string, week_bin string, co double, cough string")
    vm = vm.withColumns({"dyspnea": F.lit(None).cast("string"), "project": F.lit("P1"), "pi_prop": F.when(F.col("screen_id") == "X-A91", "pilot").otherwise("proper")})
    got = {r["week_bin"]: {} for r in vm.collect()}
    for r in visits.measure_summary(vm, arms_of(spark)).collect():
        got[r["week_bin"]][r["name"], r["trt_grp"]] = r["value"]
    # Quartiles of 1, 2, 4, 9 lie between the values: 1.75 and 5.25.
    assert got == {
        "weeks_1-4": {("co_mean", "A3"): 4.0, ("co_median", "A3"): 3.0, ("co_IQR", "A3"): 3.5, ("co_mean", "D3"): 0.0, ("co_median", "D3"): 0.0, ("co_IQR", "D3"): 0.0},
        "weeks_5-8": {("co_mean", "A3"): 0.0, ("co_median", "A3"): 0.0, ("co_IQR", "A3"): 0.0, ("co_mean", "D3"): None, ("co_median", "D3"): None, ("co_IQR", "D3"): None},
        "baseline": {("co_mean", "A3"): 0.0, ("co_median", "A3"): 0.0, ("co_IQR", "A3"): 0.0, ("co_mean", "D3"): 7.0, ("co_median", "D3"): 7.0, ("co_IQR", "D3"): 0.0},
    }
    # Baseline visits are not weekly ones; a subject without an arm stays.
    assert rows_of(visits.severe_symptoms(vm, arms_of(spark))) == [("P1", "cough", "A3", 1), ("P1", "cough", None, 1)]


def test_dated_visits_by_session(spark):
    df = records_of(
        spark,
        event("X-A1", "screening", screen_date="2021-01-05"), event("X-A2", "screening", screen_date="2021-01-06"), event("X-A91", "screening", screen_date="2021-01-06"),
        event("X-A1", "week_1", podd_date_session="2021-02-05"), event("Y-A1", "week_2", pevn_date_session_all="2021-02-30"), event("Y-A1", "week_3"),
        event("Y-A1", "unplanned", screen_date="2021-01-05"),
    )
    assert rows_of(rc.session_distribution(df)) == sorted([("screening", "Project 1", 2), ("week_1", "Project 1", 1), (None, "Project 2", 1)], key=str)


def test_prescreens_are_flagged_and_counted(spark):
    answers = "nic_rep", "quit_med", "quit_plans", "rolls_own", "pregnant", "other_research", "opiate_pain_meds"
    columns = ["redcap_id", "site", "recruit_date", "elig_project_none", "age", "daily_smoke", "num_cigs", "five_per_day", "other_tobacco", "length_dose", "ecig", *answers]
    rows = [
        ("1", "uvm", "2020-10-01", 0, 21, 1, 5, 1, 9, 30, 5), ("2", "uvm", "2021-01-01", 1, 71, 0, 4, 0, 10, 29, 6), ("3", "jhu", "2021-01-01", None, 20, None, None, None, None, None, None),
        ("4", "jhu", "2020-09-30", 0, 30, 1, 5, 1, 9, 30, 5), ("5-copy", "jhu", "2021-01-01", 0, 30, 1, 5, 1, 9, 30, 5), (None, "jhu", "2021-01-01", 0, 30, 1, 5, 1, 9, 30, 5), ("6", "jhu", None, 0, 30, 1, 5, 1, 9, 30, 5),
    ]
    df = spark.createDataFrame([(*r, 1, *[None] * 6) for r in rows], ", ".join(f"{c} {'string' if i < 3 else 'int'}" for i, c in enumerate(columns)))
    kept = recruitment.prescreens(df)
    flags = [name for name, *_ in recruitment.FLAGS]
    assert rows_of(kept.select("redcap_id", *flags)) == [("1", *[0] * 7), ("2", *[1] * 7), ("3", 1, *[None] * 6)]
    assert rows_of(recruitment.prescreen_eligibility(kept).select("eligible", "uvm", "brown", "jhu")) == [("eligible", 1, None, None), ("ineligible", 1, None, 1)]
    counts = {(r["site"], r["name"]): r["value"] for r in recruitment.prescreen_exclusions(kept).collect()}
    assert counts == {(s, n): int(s == "uvm" or n == "age") for s in ("uvm", "jhu") for n in flags} | {(s, n): (2 if s == "uvm" else 1) * (n == "nic_rep") for s in ("uvm", "jhu") for n in answers}
