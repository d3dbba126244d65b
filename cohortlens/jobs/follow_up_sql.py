"""DuckDB statements that give the results of the follow-up jobs and data checks the plain way."""

from __future__ import annotations

from cohortlens.jobs.oracle_sql import ARMS_CTE, CALL_DATE, ENROLLMENT_CTE, PRESCREENS_CTE, iso_date, norm_id

RECRUITMENT_FUNNEL = f"""WITH {ENROLLMENT_CTE}, {PRESCREENS_CTE},
j AS (SELECT ps.site, CAST(date_trunc('month', ps.date) AS DATE) AS month, ps.redcap_id, ps.elig_project_none = 0 AS ok,
    e.screen_id IS NOT NULL AS seen, e.scrn_ineligible_reasons IS NULL AS pass, e.baseline2_date IS NOT NULL AS rand, e.week16_date IS NOT NULL AS done
  FROM ps LEFT JOIN enrl e ON ps.screen_subjectid = e.screen_id WHERE ps.date >= DATE '2020-10-01')
SELECT site, month, count(DISTINCT redcap_id) AS prescreened,
  count(DISTINCT redcap_id) FILTER (WHERE ok) AS eligible,
  count(DISTINCT redcap_id) FILTER (WHERE ok AND seen) AS screened,
  count(DISTINCT redcap_id) FILTER (WHERE ok AND seen AND pass) AS passed,
  count(DISTINCT redcap_id) FILTER (WHERE ok AND seen AND pass AND rand) AS randomized,
  count(DISTINCT redcap_id) FILTER (WHERE ok AND seen AND pass AND rand AND done) AS completed
FROM j GROUP BY ALL"""

RETENTION = f"""WITH {ENROLLMENT_CTE}, {ARMS_CTE},
p AS (SELECT DISTINCT e.screen_id, e.project, a.trt_grp, e.baseline2_date FROM enrl e LEFT JOIN arms a USING (screen_id)
  WHERE e.pi_prop = 'proper' AND e.baseline2_date IS NOT NULL),
c AS (SELECT DISTINCT {norm_id('subjectid')} AS screen_id, {CALL_DATE} AS date FROM diary_calls),
s AS (SELECT p.*, w.week,
    EXISTS (SELECT 1 FROM visit_records v WHERE v.screen_id = p.screen_id AND v.redcap_event_name = 'week_' || w.week || '_arm_1') AS visited,
    (SELECT count(*) FROM c WHERE c.screen_id = p.screen_id AND c.date - p.baseline2_date BETWEEN 7 * w.week - 6 AND 7 * w.week) AS days
  FROM p CROSS JOIN (SELECT CAST(unnest(range(1, 17)) AS INTEGER) AS week) w)
SELECT project, trt_grp, week, count(*) AS randomized, count(*) FILTER (WHERE visited) AS visited,
  count(*) FILTER (WHERE days > 0) AS called, avg(days) AS mean_diary_days
FROM s GROUP BY ALL"""

_VISIT_DATES = ("screen_date", "ps2_date", "podd_date_session", "pevn_date_session_all")
SUBJECT_LEVEL_DATASET = f"""WITH {ENROLLMENT_CTE},
c AS (SELECT {norm_id('subjectid')} AS screen_id, daynumber, {CALL_DATE} AS date FROM diary_calls),
d AS (SELECT screen_id, date FROM c UNION ALL {' UNION ALL '.join(f'SELECT screen_id, {iso_date(n)} FROM visit_records' for n in _VISIT_DATES)}),
arm AS (SELECT participant_id AS screen_id, string_agg(DISTINCT randomization_letter, ',' ORDER BY randomization_letter) AS trt_grp FROM assignments GROUP BY ALL),
v AS (SELECT screen_id, count(DISTINCT redcap_event_name) AS n FROM visit_records WHERE redcap_event_name LIKE 'week%' GROUP BY ALL),
cd AS (SELECT screen_id, count(DISTINCT daynumber) AS n FROM c WHERE daynumber > 0 GROUP BY ALL),
ae AS (SELECT screen_id, count(*) AS n, max(CASE WHEN b.label IS NOT NULL THEN ae_sev END) AS sev
  FROM adverse_events LEFT JOIN codebook b ON b.field = 'ae_sev' AND b.code = CAST(ae_sev AS VARCHAR) GROUP BY ALL),
ld AS (SELECT screen_id, max(date) AS last_contact FROM d GROUP BY ALL)
SELECT DISTINCT e.screen_id, project, site, pi_prop, sl_status, scrn_ineligible_reasons, screen_date, baseline2_date, week16_date,
  trt_grp, coalesce(v.n, 0) AS n_visits, coalesce(cd.n, 0) AS n_diary_days, coalesce(ae.n, 0) AS n_adverse_events,
  b.label AS worst_severity, last_contact
FROM enrl e LEFT JOIN arm USING (screen_id) LEFT JOIN v USING (screen_id) LEFT JOIN cd USING (screen_id) LEFT JOIN ae USING (screen_id)
LEFT JOIN ld USING (screen_id) LEFT JOIN codebook b ON b.field = 'ae_sev' AND b.code = CAST(ae.sev AS VARCHAR)"""

_RECORD_CODES = ("screen_sex", "podd_cough", "podd_dyspnea", "pevn_cough", "pevn_dyspnea")
_CODED = [("visit_records", f) for f in _RECORD_CODES] + [("adverse_events", f) for f in ("ae_sev", "ae_common")]
CODEBOOK_FREQUENCIES = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f}' AS field, CAST({f} AS VARCHAR) AS code FROM (SELECT DISTINCT * FROM {t}) WHERE {f} IS NOT NULL"
    for t, f in _CODED
) + """), names AS (SELECT DISTINCT CASE WHEN field LIKE 'ae%' THEN 'adverse_events' ELSE 'visit_records' END AS table_name, field, code, label FROM codebook)
SELECT coalesce(c.table_name, n.table_name) AS table_name, coalesce(c.field, n.field) AS field, coalesce(c.code, n.code) AS code, label, count(c.code) AS n
FROM cells c FULL JOIN names n ON c.table_name = n.table_name AND c.field = n.field AND c.code = n.code GROUP BY ALL"""

DATA_DISCREPANCIES = "WITH found AS (" + " UNION ALL ".join(
    [f"""SELECT 'bad_date' AS issue, screen_id, redcap_event_name, '{n}' AS field, {n} AS value FROM visit_records
  WHERE {n} IS NOT NULL AND NOT (regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({n}, '%Y-%m-%d') IS NOT NULL)"""
     for n in _VISIT_DATES]
    + [f"""SELECT 'unknown_code', screen_id, redcap_event_name, '{f}', CAST({f} AS VARCHAR) FROM {t}
  WHERE {f} IS NOT NULL AND CAST({f} AS VARCHAR) NOT IN (SELECT code FROM codebook WHERE field = '{f}')""" for t, f in _CODED]
    + ["SELECT 'two_co_readings', screen_id, redcap_event_name, 'co', NULL FROM visit_records WHERE co_baseline IS NOT NULL AND co_weekly IS NOT NULL",
       "SELECT 'no_assignment', screen_id, NULL, NULL, NULL FROM visit_records WHERE ps2_date IS NOT NULL AND screen_id NOT IN (SELECT participant_id FROM assignments)"]
    + [f"""SELECT 'not_screened', {i}, NULL, '{t}', NULL FROM {t}
  WHERE {i} NOT IN (SELECT screen_id FROM visit_records WHERE redcap_event_name = 'screening_arm_1')"""
       for t, i in (("diary_calls", norm_id("subjectid")), ("adverse_events", "screen_id"), ("assignments", "participant_id"))]
) + ") SELECT DISTINCT * FROM found WHERE screen_id IS NOT NULL"

_WORDS = "list_distinct(list_transform(regexp_extract_all({}, '[\\p{{L}}\\p{{Nd}}]+'), lambda w: lower(w)))"
AE_CODING_SUGGESTIONS = f"""WITH e AS (SELECT *, row_number() OVER () AS r, {_WORDS.format('ae_descrip')} AS words FROM adverse_events
  WHERE ae_descrip IS NOT NULL AND coalesce(CASE WHEN ae_meddra1 = 0 THEN ae_meddra2 ELSE ae_meddra1 END, -1) NOT IN (SELECT meddra_code FROM terminology)),
t AS (SELECT meddra_code, ctcae_term, {_WORDS.format('ctcae_term')} AS words FROM terminology),
s AS (SELECT e.*, meddra_code, ctcae_term, len(list_intersect(e.words, t.words)) / len(t.words) AS score, len(t.words) AS n FROM e CROSS JOIN t)
SELECT screen_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance, ae_descrip,
  CASE WHEN score > 0 THEN meddra_code END AS suggested_code, CASE WHEN score > 0 THEN ctcae_term END AS suggested_term, score
FROM s QUALIFY row_number() OVER (PARTITION BY r ORDER BY score DESC, n DESC, meddra_code) = 1"""
