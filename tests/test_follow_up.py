"""Follow-up reports and data checks against their SQL and small made-up rows."""

import numpy as np
import pytest

from compare import compare, duck
from cohortlens.jobs import adverse_events as ae
from cohortlens.jobs import follow_up as fj
from cohortlens.jobs import follow_up_sql as sql
from cohortlens.plans.adverse_events import ae_coding_suggestions
from cohortlens.plans.data_checks import codebook_frequencies
from cohortlens.plans.outcome import outcome_model


@pytest.mark.parametrize("job, statement", [
    (fj.recruitment_funnel, sql.RECRUITMENT_FUNNEL), (fj.retention_report, sql.RETENTION),
    (fj.subject_level_dataset, sql.SUBJECT_LEVEL_DATASET), (fj.codebook_frequencies, sql.CODEBOOK_FREQUENCIES),
    (fj.data_discrepancies, sql.DATA_DISCREPANCIES), (ae.coding_suggestions, sql.AE_CODING_SUGGESTIONS),
], ids=lambda v: getattr(v, "__name__", "sql"))
def test_job_matches_sql(spark, small_dir, job, statement):
    problems = compare(job(spark, small_dir), duck(small_dir), statement)
    assert not problems, problems


def test_outcome_model_is_the_least_squares_fit(spark):
    groups = ["Cigarettes Only", "E-cig Tobacco", "E-cig Preferred"]
    rng = np.random.default_rng(3)
    rows = [("P1", groups[i % 3], float(x), float(2 + 0.5 * x + i % 3 + e)) for i, (x, e) in enumerate(rng.normal(10, 4, (40, 2)))]
    exact = [("P2", groups[i % 3], float(i), float(i * i)) for i in range(4)]
    no_spread = [("P3", groups[i % 3], float(i % 3), 1.0) for i in range(9)]
    one_group = [("P4", groups[0], float(i), 1.0) for i in range(9)]
    obs = spark.createDataFrame(rows + exact + no_spread + one_group, "project string, grp string, x double, y double")
    got = {(r.project, r.term): (r.estimate, r.std_error, r.n) for r in outcome_model(obs).collect()}
    assert len(got) == 16
    design = np.array([[1, x, g == groups[1], g == groups[2]] for _, g, x, _ in rows], dtype=float)
    y = np.array([r[3] for r in rows])
    beta, (rss,), _, _ = np.linalg.lstsq(design, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / (len(rows) - 4))
    for term, b, e in zip(["intercept", "baseline", *groups[1:]], beta, errors):
        assert got["P1", term] == (pytest.approx(b), pytest.approx(e), 40)
        assert got["P2", term][0] is not None and got["P2", term][1:] == (None, 4)
        assert got["P3", term] == got["P4", term] == (None, None, 9)


def test_codes_of_fields_added_to_the_codebook(spark):
    book = spark.createDataFrame([("a", "1", "One"), ("a", "2", "Two"), ("d", "3", "Three"), ("gone", "1", "x")], "field string, code string, label string")
    rows = spark.createDataFrame([(1, 1, 3.0), (1, 1, 3.0), (2, 1, 3.5), (3, 9, None), (4, None, None)], "id int, a int, d double")
    got = {tuple(r) for r in codebook_frequencies({"t": rows}, book).collect()}
    assert got == {("t", "a", "1", "One", 2), ("t", "a", "2", "Two", 0), ("t", "a", "9", None, 1), ("t", "d", "3", "Three", 1), ("t", "d", "3.5", None, 1)}
    assert codebook_frequencies({"t": rows.select("id")}, book).count() == 0


def test_coding_suggestion_ties_and_scripts(spark):
    terms = spark.createDataFrame([(5, "Skin pain"), (4, "Pain, skin"), (3, "Rash"), (9, "Été fièvre")], "meddra_code bigint, ctcae_term string")
    texts = ["PAIN skin-pain!", "rash; skin pain", "fièvre ÉTÉ", "", "nothing", None]
    events = spark.createDataFrame(
        [("X", "e", "i", n, None, None, t) for n, t in enumerate(texts)] + [("X", "e", "i", 9, 3, None, "rash"), ("X", "e", "i", 10, 0, 77, "rash")],
        "screen_id string, redcap_event_name string, redcap_repeat_instrument string, redcap_repeat_instance int, ae_meddra1 bigint, ae_meddra2 bigint, ae_descrip string",
    )
    got = {r.redcap_repeat_instance: (r.suggested_code, r.score) for r in ae_coding_suggestions(events, terms).collect()}
    assert got == {0: (4, 1.0), 1: (4, 1.0), 2: (9, 1.0), 3: (None, 0.0), 4: (None, 0.0), 10: (3, 1.0)}
