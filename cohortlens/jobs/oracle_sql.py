"""DuckDB SQL stating what each job returns, written independently of the Spark plans.

Every constant is one query over the study tables registered as views under their names
(``visit_records``, ``diary_calls``, ...). The tests run each statement in DuckDB and compare the
result with the Spark job's. Where the Spark plan uses a skew-safe or shuffle-saving form (best
call by aggregate and join-back, gap fill by rank ranges, grid completion without a cross join),
the SQL states the same result the plain way: windows, range joins and cross joins of key sets.
"""

from __future__ import annotations

from cohortlens.config import DEFAULT

_C = DEFAULT
EVENTS = "[" + ", ".join(f"'{e}'" for e in _C.events) + "]"
SESSIONS = "[" + ", ".join(f"'{s}'" for s in _C.sessions) + "]"
MEASURES = list(_C.diary_measures)


def _case(expr: str, pairs) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs)
    return f"CASE {expr} {whens} END"


def project(c: str = "screen_id") -> str:
    return _case(f"substring({c}, 1, 1)", _C.projects)


def site(c: str = "screen_id") -> str:
    return _case(f"substring({c}, 3, 1)", _C.sites)


def cohort(c: str = "screen_id") -> str:
    return f"CASE WHEN {c} IS NULL THEN NULL WHEN substring({c}, 4, 1) = '9' THEN 'pilot' ELSE 'proper' END"


def attrs(c: str = "screen_id") -> str:
    return f"{project(c)} AS project, {site(c)} AS site, {cohort(c)} AS pi_prop"


def iso_date(c: str) -> str:
    return f"CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)"


def norm_id(c: str) -> str:
    return f"regexp_replace(replace(upper({c}), '-', ''), '([ABC])', '-\\1', 'g')"


def number(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) END"
    )


def labels(field: str, c: str) -> str:
    return (
        f"(SELECT min(label) FROM codebook cb WHERE cb.field = '{field}' "
        f"AND try_cast(cb.code AS BIGINT) = CAST({c} AS BIGINT))"
    )


def checkbox(boxes) -> str:
    parts = ", ".join(f"CASE WHEN {c} = 1 THEN '{lab}' WHEN {c} <> 0 THEN CAST({c} AS VARCHAR) END" for c, lab in boxes)
    return f"NULLIF(concat_ws(',', {parts}), '')"


def session(c: str = "redcap_event_name") -> str:
    return f"replace({c}, '_arm_1', '')"


def visit_bin(s: str) -> str:
    return _case(s, _C.week_bins())


def diary_bin(w: str) -> str:
    return _case(w, _C.diary_week_bins())


def overall_group(c: str) -> str:
    return _case(c, _C.arm_groups)


CALL_TS = (
    "CAST(CASE WHEN regexp_full_match(calldate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(calldate, '%m/%d/%Y') "
    "WHEN regexp_full_match(calldate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') "
    "THEN try_strptime(calldate, '%m/%d/%y') END AS DATE) + "
    "(CASE WHEN regexp_full_match(calltime, '[0-9]{1,2}:[0-9]{2}') THEN try_strptime(calltime, '%H:%M') "
    "WHEN regexp_full_match(calltime, '[0-9]{1,2}:[0-9]{2} [AaPp][Mm]') THEN try_strptime(calltime, '%I:%M %p') "
    "END - TIMESTAMP '1900-01-01')"
)
CALL_DATE = (
    "CAST(CASE WHEN regexp_full_match(calldate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(calldate, '%m/%d/%Y') "
    "WHEN regexp_full_match(calldate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') "
    "THEN try_strptime(calldate, '%m/%d/%y') END AS DATE)"
)

# ---------------------------------------------------------------- enrollment and subjects

ENROLLMENT_CTE = f"""
r_distinct AS (SELECT DISTINCT * FROM visit_records),
r_ordered AS (
  SELECT *, list_position({EVENTS}, redcap_event_name) AS ev,
         coalesce(redcap_repeat_instance, 2147483647) AS inst
  FROM r_distinct
  WHERE redcap_event_name IN ('{_C.screening_event}', '{_C.randomization_event}', '{_C.final_visit_event}')
),
r_filled AS (
  SELECT *,
    coalesce(ps2_date,
      first_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      last_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS ps2_f,
    coalesce(pevn_date_session_all,
      first_value(pevn_date_session_all IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      last_value(pevn_date_session_all IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS wk16_f
  FROM r_ordered
),
enrl AS (
  SELECT screen_id, sl_status, {checkbox(_C.ineligibility_boxes)} AS scrn_ineligible_reasons,
         screen_date, {iso_date('ps2_f')} AS baseline2_date, wk16_f AS week16_date, {attrs()}
  FROM r_filled WHERE redcap_event_name = '{_C.screening_event}'
)"""

ENROLLMENT = f"WITH {ENROLLMENT_CTE} SELECT * FROM enrl"

SCREENING_ELIGIBILITY = f"""WITH {ENROLLMENT_CTE},
t AS (SELECT project, site, CASE WHEN scrn_ineligible_reasons IS NULL THEN 'eligible' ELSE 'ineligible' END AS e
      FROM enrl WHERE pi_prop = 'proper')
SELECT project,
""" + ",\n".join(
    f"  CAST(NULLIF(count(*) FILTER (WHERE site = '{s}' AND e = '{e}'), 0) AS BIGINT) AS {s}_{e}"
    for s in _C.site_names for e in ("eligible", "ineligible")
) + "\nFROM t GROUP BY project"

SCREENING_EXCLUSIONS = f"""WITH {ENROLLMENT_CTE},
t AS (SELECT project, site, unnest(string_split(scrn_ineligible_reasons, ',')) AS reason
      FROM enrl WHERE pi_prop = 'proper' AND scrn_ineligible_reasons IS NOT NULL)
SELECT project, reason,
""" + ",\n".join(
    f"  CAST(NULLIF(count(*) FILTER (WHERE site = '{s}'), 0) AS BIGINT) AS {s}" for s in _C.site_names
) + "\nFROM t WHERE project IS NOT NULL AND site IS NOT NULL AND reason IS NOT NULL GROUP BY project, reason"

SUBJECT_PROJECT_SITE = f"""SELECT screen_id, {project()} AS project, {site()} AS site
FROM (SELECT DISTINCT screen_id FROM visit_records WHERE screen_id IS NOT NULL)"""

SUBJECT_COHORT = f"""SELECT screen_id, {cohort()} AS pi_prop
FROM (SELECT DISTINCT screen_id FROM visit_records WHERE screen_id IS NOT NULL)"""

CHECKBOX_COLLAPSE = f"""SELECT screen_id, redcap_event_name, {checkbox(_C.race_boxes)} AS screen_race
FROM visit_records WHERE redcap_event_name = '{_C.screening_event}'"""

DECODE_LABELS = "SELECT screen_id, redcap_event_name, " + ", ".join(
    f"{labels(f, f)} AS {f}" for f in ("screen_sex", "podd_cough", "podd_dyspnea", "pevn_cough", "pevn_dyspnea")
) + " FROM visit_records"

VISIT_WEEK_BIN = f"""SELECT screen_id, redcap_event_name, {session()} AS session, {visit_bin(session())} AS week_bin
FROM visit_records"""

SUBJECT_FILL = f"""WITH o AS (
  SELECT *, coalesce(list_position({EVENTS}, redcap_event_name), 1000) AS ev,
         coalesce(redcap_repeat_instance, 2147483647) AS inst FROM visit_records)
SELECT screen_id, redcap_event_name,
  coalesce(ps2_date,
    first_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    last_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS ps2_updown,
  coalesce(ps2_date,
    last_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(ps2_date IGNORE NULLS) OVER (PARTITION BY screen_id ORDER BY ev, inst ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS ps2_downup
FROM o"""

LEVEL_ORDER = f"""SELECT screen_id, {session()} AS session,
  CAST(list_position({SESSIONS}, {session()}) AS INTEGER) AS session_order FROM visit_records"""

VISIT_CO_READING = """SELECT screen_id, redcap_event_name,
  CASE WHEN co_baseline IS NOT NULL AND co_weekly IS NULL THEN co_baseline
       WHEN co_weekly IS NOT NULL AND co_baseline IS NULL THEN co_weekly END AS co
FROM visit_records"""

_ODD = "(" + ", ".join(f"'week_{w}'" for w in range(1, 17, 2)) + ")"
_EVEN = "(" + ", ".join(f"'week_{w}'" for w in range(2, 17, 2)) + ")"

VISIT_FORM_SPLIT = f"""
SELECT screen_id, {session()} AS session, 'odd' AS form, podd_date_session AS date_session,
       podd_bdi_total AS bdi_total, podd_oasis_total AS oasis_total, podd_cough AS cough, podd_dyspnea AS dyspnea
FROM visit_records WHERE {session()} IN {_ODD}
UNION ALL
SELECT screen_id, {session()}, 'even', pevn_date_session_all, pevn_bdi_total_all, pevn_oasis_total_all,
       pevn_cough, pevn_dyspnea
FROM visit_records WHERE {session()} IN {_EVEN}
UNION ALL
SELECT screen_id, {session()}, 'baseline', NULL, ps2_bdi_total, ps2_oasis_total, NULL, NULL
FROM visit_records WHERE {session()} = 'baseline_2'"""

VISIT_FORM_UNION = f"SELECT screen_id, session, bdi_total, oasis_total, cough, dyspnea FROM ({VISIT_FORM_SPLIT})"

VISIT_MEASURES_CTE = f"""
vr AS (SELECT DISTINCT * FROM visit_records),
vm0 AS (SELECT *, {session()} AS session FROM vr),
vm AS (
  SELECT screen_id, session, {visit_bin('session')} AS week_bin,
    CASE WHEN co_baseline IS NOT NULL AND co_weekly IS NULL THEN co_baseline
         WHEN co_weekly IS NOT NULL AND co_baseline IS NULL THEN co_weekly END AS co,
    CASE WHEN session IN {_ODD} THEN {labels('podd_cough', 'podd_cough')}
         WHEN session IN {_EVEN} THEN {labels('pevn_cough', 'pevn_cough')} END AS cough,
    CASE WHEN session IN {_ODD} THEN {labels('podd_dyspnea', 'podd_dyspnea')}
         WHEN session IN {_EVEN} THEN {labels('pevn_dyspnea', 'pevn_dyspnea')} END AS dyspnea,
    CASE WHEN session = 'baseline_2' THEN ps2_bdi_total WHEN session IN {_ODD} THEN podd_bdi_total
         WHEN session IN {_EVEN} THEN pevn_bdi_total_all END AS bdi_total,
    CASE WHEN session = 'baseline_2' THEN ps2_oasis_total WHEN session IN {_ODD} THEN podd_oasis_total
         WHEN session IN {_EVEN} THEN pevn_oasis_total_all END AS oasis_total,
    {attrs()}
  FROM vm0 WHERE {visit_bin('session')} IS NOT NULL
)"""

VISIT_MEASURES = f"WITH {VISIT_MEASURES_CTE} SELECT * FROM vm"

SESSION_DISTRIBUTION = f"""WITH t AS (
  SELECT {project()} AS project,
    CASE WHEN list_contains({SESSIONS}, {session()}) THEN {session()} END AS session,
    {iso_date('coalesce(' + ', '.join(_C.visit_date_columns) + ')')} AS d
  FROM visit_records WHERE {cohort()} = 'proper')
SELECT session, project, count(*) AS n FROM t WHERE d IS NOT NULL GROUP BY session, project"""

ARMS_CTE = f"""arms AS (SELECT participant_id AS screen_id, menthol_status, randomization_letter AS trt_grp,
  {overall_group('randomization_letter')} AS overall_group FROM assignments)"""

PROTOCOL_VIOLATIONS = f"""WITH {ARMS_CTE}
SELECT v.screen_id, v.nonmed_note, a.menthol_status, a.trt_grp, a.overall_group
FROM visit_records v LEFT JOIN arms a ON a.screen_id = v.screen_id
WHERE v.redcap_event_name = '{_C.screening_event}'"""

ASSIGNMENTS_SCAN = f"WITH {ARMS_CTE} SELECT * FROM arms"

ATTACH_ASSIGNMENTS = f"""WITH {ENROLLMENT_CTE}, {ARMS_CTE}
SELECT e.screen_id, a.menthol_status, a.trt_grp, a.overall_group
FROM enrl e LEFT JOIN arms a ON a.screen_id = e.screen_id"""

RECORDS_SCAN = f"""SELECT screen_id, redcap_event_name, redcap_repeat_instance, redcap_data_access_group,
  screen_race___1, screen_race___2, screen_race___3, screen_race___4, screen_race___5, screen_race___6
FROM visit_records WHERE redcap_event_name = '{_C.screening_event}'"""

RECORDS_QUARANTINE = f"""SELECT screen_id, redcap_event_name, redcap_repeat_instance,
  CASE WHEN screen_id IS NULL THEN 'null id' ELSE 'unknown event' END AS reason
FROM (SELECT DISTINCT * FROM visit_records)
WHERE screen_id IS NULL OR NOT coalesce(list_contains({EVENTS}, redcap_event_name), false)"""

RECORDS_INGEST = f"""SELECT screen_id, redcap_event_name, {session()} AS session
FROM (SELECT DISTINCT * FROM visit_records)
WHERE screen_id IS NOT NULL AND list_contains({EVENTS}, redcap_event_name)"""

# ---------------------------------------------------------------- demographics

DEMOGRAPHICS_CTE = f"""{ARMS_CTE},
scr AS (SELECT DISTINCT * FROM visit_records WHERE redcap_event_name = '{_C.screening_event}'),
dem AS (
  SELECT s.screen_id, {labels('screen_sex', 's.screen_sex')} AS screen_sex, s.screen_age,
    CASE WHEN s.screen_latino___0 IS NULL THEN NULL WHEN s.screen_latino___0 = 1 THEN 'no' ELSE 'yes' END AS latino,
    CASE WHEN ({' + '.join(f'coalesce(CAST(s.{c} = 1 AS INT), 0)' for c, _ in _C.race_boxes)}) > 1 THEN '{_C.several_races_label}'
      {' '.join(f"WHEN s.{c} = 1 THEN '{lab}'" for c, lab in _C.race_boxes)} END AS race,
    a.menthol_status, a.trt_grp, a.overall_group, {attrs('s.screen_id')}
  FROM scr s LEFT JOIN arms a ON a.screen_id = s.screen_id
)"""

DEMOGRAPHICS = f"WITH {DEMOGRAPHICS_CTE} SELECT * FROM dem"

POPULATION_CTE = f"""{ENROLLMENT_CTE}, {DEMOGRAPHICS_CTE},
pop AS (SELECT d.*, e.baseline2_date IS NOT NULL AS randomized
        FROM dem d LEFT JOIN (SELECT screen_id, baseline2_date FROM enrl) e ON e.screen_id = d.screen_id
        WHERE d.pi_prop = 'proper')"""

DEMOGRAPHICS_SEX = f"WITH {DEMOGRAPHICS_CTE} SELECT screen_sex, site, count(*) AS n FROM dem WHERE pi_prop = 'proper' GROUP BY ALL"
DEMOGRAPHICS_ETHNICITY = f"WITH {DEMOGRAPHICS_CTE} SELECT latino, site, count(*) AS n FROM dem WHERE pi_prop = 'proper' GROUP BY ALL"
DEMOGRAPHICS_RACE = f"WITH {DEMOGRAPHICS_CTE} SELECT race, site, count(*) AS n FROM dem WHERE pi_prop = 'proper' GROUP BY ALL"
DEMOGRAPHICS_AGE = f"WITH {DEMOGRAPHICS_CTE} SELECT site, avg(screen_age) AS mean_age FROM dem WHERE pi_prop = 'proper' GROUP BY ALL"


def _dem_table(name: str, where: str, stratum: str) -> str:
    parts = []
    for var, col in (("sex", "screen_sex"), ("latino", "latino"), ("race", "race")):
        parts.append(
            f"SELECT '{name}' AS report, {stratum} AS stratum, '{var}' AS variable, {col} AS level, "
            f"count(*) AS n, CAST(NULL AS DOUBLE) AS value FROM pop {where} GROUP BY {stratum}, {col}"
        )
    parts.append(
        f"SELECT '{name}', {stratum}, 'age', NULL, NULL, avg(screen_age) FROM pop {where} GROUP BY {stratum}"
    )
    return "\nUNION ALL\n".join(parts)


DEMOGRAPHICS_TABLES = f"WITH {POPULATION_CTE}\n" + "\nUNION ALL\n".join([
    _dem_table("table1", "", "site"),
    _dem_table("table2", "WHERE randomized", "site"),
    _dem_table("table3", "WHERE randomized", "trt_grp"),
])

# ---------------------------------------------------------------- accrual

ACCRUAL_ACTUAL = f"""WITH {ENROLLMENT_CTE}
SELECT baseline2_date AS date, row_number() OVER (ORDER BY baseline2_date) AS randomized
FROM enrl WHERE project = 'Project 1' AND baseline2_date IS NOT NULL"""

ACCRUAL_TARGET = """WITH m AS (
  SELECT project, goal, min_date, end_date,
         unnest(range(0, 12 * (year(end_date) - year(min_date)) + month(end_date) - month(min_date) + 1)) AS k
  FROM accrual_goals),
d AS (SELECT project, goal,
        CAST(date_trunc('month', min_date) + to_months(CAST(k AS INTEGER)) + to_days(CAST(day(min_date) - 1 AS INTEGER)) AS DATE) AS date,
        end_date FROM m),
k AS (SELECT project, goal, date, row_number() OVER (PARTITION BY project ORDER BY date) - 1 AS i,
        count(*) OVER (PARTITION BY project) AS n FROM d WHERE date <= end_date)
SELECT project, date, CASE WHEN n = 1 THEN 0.0 ELSE goal * i / (n - 1) END AS target FROM k"""

ACCRUAL_SERIES = f"""WITH {ENROLLMENT_CTE},
t AS ({ACCRUAL_TARGET.replace('WITH m AS', 'WITH m2 AS').replace('FROM m)', 'FROM m2)')})
SELECT 'actual' AS series, project, baseline2_date AS date,
       CAST(row_number() OVER (PARTITION BY project ORDER BY baseline2_date) AS DOUBLE) AS value
FROM enrl WHERE baseline2_date IS NOT NULL
UNION ALL
SELECT 'target', project, date, target FROM t"""

# ---------------------------------------------------------------- diary

_RAW_COLS = ["screen_id", "calldate", "calltime", "callerid", "daynumber"] + MEASURES
_NVALS = " + ".join(f"CAST({c} IS NOT NULL AS INTEGER)" for c in _RAW_COLS + ["call_datetime"])

DIARY_SCAN = "SELECT " + ", ".join(
    [f"{norm_id('subjectid')} AS subjectid", "calldate", "calltime", "callerid", "daynumber"] + MEASURES
) + " FROM diary_calls"

SUBJECT_ID_NORMALIZE = f"""SELECT subjectid, {norm_id('subjectid')} AS screen_id
FROM (SELECT DISTINCT subjectid FROM diary_calls WHERE subjectid IS NOT NULL)"""

BEST_CALL_CTE = f"""
c0 AS (SELECT {norm_id('subjectid')} AS screen_id, calldate, calltime, callerid, daynumber,
         {', '.join(MEASURES)}, {CALL_TS} AS call_datetime FROM diary_calls),
c1 AS (SELECT *, CAST({_NVALS} AS INTEGER) AS n_vals FROM c0 WHERE screen_id IS NOT NULL),
c2 AS (SELECT * FROM (SELECT *, max(n_vals) OVER (PARTITION BY screen_id, daynumber) AS mx FROM c1) WHERE n_vals = mx),
c3 AS (SELECT *, bool_or(call_datetime IS NULL) OVER (PARTITION BY screen_id, daynumber) AS untimed,
         max(call_datetime) OVER (PARTITION BY screen_id, daynumber) AS latest FROM c2),
best AS (SELECT * EXCLUDE (mx, untimed, latest) FROM c3 WHERE NOT untimed AND call_datetime = latest)"""

DIARY_BEST_CALL = f"WITH {BEST_CALL_CTE} SELECT screen_id, daynumber, call_datetime, n_vals, callerid FROM best"

GAP_FILL_CTE = f"""{BEST_CALL_CTE},
kept AS (SELECT * FROM best WHERE daynumber > 0),
days AS (SELECT DISTINCT daynumber AS d FROM kept),
last_day AS (SELECT screen_id, max(daynumber) AS mx FROM kept GROUP BY screen_id),
grid AS (SELECT l.screen_id, days.d FROM last_day l JOIN days ON days.d <= l.mx),
filled AS (SELECT g.screen_id, g.d AS daynumber, k.screen_id IS NULL AS filled, k.* EXCLUDE (screen_id, daynumber)
           FROM grid g LEFT JOIN kept k ON k.screen_id = g.screen_id AND k.daynumber = g.d)"""

DIARY_GAP_FILL = f"WITH {GAP_FILL_CTE} SELECT screen_id, daynumber, filled, n_vals FROM filled"

ANCHOR_CTE = f"""{GAP_FILL_CTE}, {ENROLLMENT_CTE},
an0 AS (SELECT e.screen_id, e.baseline2_date, f.* EXCLUDE (screen_id)
        FROM enrl e LEFT JOIN filled f ON f.screen_id = e.screen_id),
an1 AS (SELECT *, CASE WHEN {CALL_DATE} = baseline2_date THEN daynumber END AS anc FROM an0),
anchored AS (SELECT * EXCLUDE (anc),
  CAST(coalesce(max(anc) OVER (PARTITION BY screen_id ORDER BY daynumber RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                min(anc) OVER (PARTITION BY screen_id)) AS INTEGER) AS daynumbl2_verified FROM an1),
wk0 AS (SELECT *, daynumber - daynumbl2_verified AS ex FROM anchored),
weeks AS (SELECT * EXCLUDE (ex),
  CASE WHEN ex BETWEEN 1 AND 112 THEN 'week' || lpad(CAST(CAST(ceil(ex / 7.0) AS INTEGER) AS VARCHAR), 2, '0')
       WHEN ex <= 0 AND daynumber BETWEEN 2 AND 8 THEN 'week0' END AS week,
  CAST(CASE WHEN ex >= 1 THEN ex END AS INTEGER) AS daynumberEX FROM wk0)"""

DIARY_ANCHOR = f"WITH {ANCHOR_CTE} SELECT screen_id, daynumber, baseline2_date, daynumbl2_verified FROM anchored"
DIARY_STUDY_WEEK = f"WITH {ANCHOR_CTE} SELECT screen_id, daynumber, daynumberEX, week FROM weeks"

_MEASURE_DOUBLES = ", ".join(
    f"{number(m)} AS {m}" if m in _C.diary_text_measures else f"CAST({m} AS DOUBLE) AS {m}" for m in MEASURES
)

DAILY_CTE = f"""{ANCHOR_CTE},
daily AS (SELECT screen_id, daynumber, daynumberEX, week, baseline2_date, calldate, calltime, {_MEASURE_DOUBLES},
  call_datetime, n_vals, daynumbl2_verified, {attrs()} FROM weeks)"""

DIARY_DAILY = f"WITH {DAILY_CTE} SELECT * FROM daily"

_WEEKLY_AGGS = ",\n  ".join(
    f"CASE WHEN count({m}) = count(*) THEN avg({m}) END AS {m}_mean, count({m}) AS {m}_n" for m in MEASURES
)

WEEKLY_CTE = f"""{DAILY_CTE},
wj AS (SELECT d.*, a.randomization_letter AS letter_code, a.menthol_status
       FROM daily d LEFT JOIN assignments a ON a.participant_id = d.screen_id WHERE d.week IS NOT NULL),
weekly AS (SELECT screen_id, week, project, site, pi_prop, letter_code, menthol_status,
  CASE WHEN bool_or(studycigs = 0 AND nonstudycigs = 0) THEN 'yes' END AS any_zero,
  {_WEEKLY_AGGS}
  FROM wj GROUP BY screen_id, week, project, site, pi_prop, letter_code, menthol_status),
wb AS (SELECT *, {diary_bin('week')} AS week_bin FROM weekly)"""

DIARY_WEEKLY = f"WITH {WEEKLY_CTE} SELECT * EXCLUDE (week_bin) FROM wb"

# A stream of all the calls ends in the same daily and weekly diary as the batch job.
STREAMED_DAILY_DIARY = f"""WITH {DAILY_CTE}
SELECT screen_id, daynumber, week, call_datetime, n_vals, {", ".join(MEASURES)} FROM daily"""

STREAMED_WEEKLY_DIARY = f"""WITH {WEEKLY_CTE}
SELECT screen_id, week, letter_code, {", ".join(f"{m}_mean, {m}_n" for m in MEASURES)} FROM weekly"""

DIARY_PRIMARY_OUTCOME = f"""WITH {WEEKLY_CTE}
SELECT screen_id, week, letter_code, studycigs_mean, nonstudycigs_mean, studycigs_n, nonstudycigs_n
FROM weekly WHERE week = 'week16'"""

DIARY_WEEK_BIN = f"WITH {WEEKLY_CTE} SELECT screen_id, week, week_bin FROM wb"


def _stats(src: str, keys: str, value_name_pairs) -> str:
    """Mean, median and IQR of each (value expression, name) over ``src`` grouped by ``keys``."""
    parts = []
    for expr, name in value_name_pairs:
        parts.append(
            f"SELECT {keys}, '{name}' AS m, CAST({expr} AS DOUBLE) AS v FROM {src}"
        )
    long = "\nUNION ALL\n".join(parts)
    return f"""(SELECT {keys}, m || '_mean' AS name, avg(v) AS value FROM ({long}) GROUP BY {keys}, m
UNION ALL SELECT {keys}, m || '_median', quantile_cont(v, 0.5) FROM ({long}) GROUP BY {keys}, m
UNION ALL SELECT {keys}, m || '_IQR', quantile_cont(v, 0.75) - quantile_cont(v, 0.25) FROM ({long}) GROUP BY {keys}, m)"""


def _use_summary(pairs) -> str:
    src = "(SELECT * FROM use_rows)"
    body = _stats(src, "project, week_bin, trt_grp", pairs)
    return f"""WITH {WEEKLY_CTE},
use_rows AS (SELECT *, letter_code AS trt_grp FROM wb WHERE pi_prop = 'proper')
SELECT project, week_bin, name, trt_grp, value FROM (
  SELECT * FROM {body}
) WHERE value IS NOT NULL AND trt_grp IS NOT NULL"""


DIARY_USE_SUMMARY = f"""WITH {WEEKLY_CTE},
u AS (SELECT project, week_bin, letter_code AS trt_grp, 'nstudypods' AS m, nstudypods_mean AS v FROM wb WHERE pi_prop = 'proper'
      UNION ALL
      SELECT project, week_bin, letter_code, 'nnonstudypods', nnonstudypods_mean FROM wb WHERE pi_prop = 'proper'),
f AS (SELECT * FROM u WHERE v IS NOT NULL AND trt_grp IS NOT NULL)
SELECT project, week_bin, m || '_mean' AS name, trt_grp, avg(v) AS value FROM f GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_median', trt_grp, quantile_cont(v, 0.5) FROM f GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_IQR', trt_grp, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) FROM f GROUP BY ALL"""

PRODUCT_USE_REPORT = f"""WITH {WEEKLY_CTE},
u AS (SELECT project, week_bin, letter_code AS trt_grp, 'studycigs' AS m, studycigs_mean AS v FROM wb
        WHERE pi_prop = 'proper' AND week_bin <> 'baseline'
      UNION ALL
      SELECT project, week_bin, letter_code, 'nonstudycigs',
             CASE WHEN week_bin = 'baseline' THEN cigs_mean ELSE nonstudycigs_mean END FROM wb WHERE pi_prop = 'proper'),
f AS (SELECT * FROM u WHERE v IS NOT NULL AND trt_grp IS NOT NULL)
SELECT project, week_bin, m || '_mean' AS name, trt_grp, avg(v) AS value FROM f GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_median', trt_grp, quantile_cont(v, 0.5) FROM f GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_IQR', trt_grp, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) FROM f GROUP BY ALL"""

DIARY_SUBJECTS_BY_ARM = f"""WITH {WEEKLY_CTE}
SELECT letter_code AS trt_grp, count(DISTINCT screen_id) AS n FROM weekly WHERE pi_prop = 'proper' GROUP BY letter_code"""

DIARY_SUBJECTS_BY_BIN = f"""WITH {WEEKLY_CTE}
SELECT week_bin, letter_code AS trt_grp, count(DISTINCT screen_id) AS n FROM wb WHERE pi_prop = 'proper'
GROUP BY week_bin, letter_code"""

ECIG_DAYS_SUMMARY = f"""WITH {WEEKLY_CTE},
u AS (SELECT project, week_bin, letter_code AS trt_grp, 'nstudypods_n' AS m, CAST(nstudypods_n AS DOUBLE) AS v FROM wb
        WHERE pi_prop = 'proper' AND week_bin <> 'baseline'
      UNION ALL
      SELECT project, week_bin, letter_code, 'nnonstudypods_n', nnonstudypods_n FROM wb
        WHERE pi_prop = 'proper' AND week_bin <> 'baseline')
SELECT project, week_bin, m || '_mean' AS name, trt_grp, avg(v) AS value FROM u GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_median', trt_grp, quantile_cont(v, 0.5) FROM u GROUP BY ALL
UNION ALL SELECT project, week_bin, m || '_IQR', trt_grp, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) FROM u GROUP BY ALL"""

ECIG_THRESHOLD_COUNTS = f"""WITH {WEEKLY_CTE},
r AS (SELECT *, letter_code AS trt_grp,
        sum(coalesce(nstudypods_mean, 0) + coalesce(nnonstudypods_mean, 0))
          OVER (PARTITION BY project, letter_code, week_bin) AS tot
      FROM wb WHERE pi_prop = 'proper' AND week_bin <> 'baseline'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, trt_grp, week_bin, screen_id ORDER BY week) AS rn FROM r)
      WHERE rn = 1),
g AS (SELECT project, week_bin, trt_grp,
        count(*) FILTER (WHERE nstudypods_n = 0 OR nnonstudypods_n = 0) AS zero_days,
        count(*) FILTER (WHERE nstudypods_n >= 6 OR nnonstudypods_n >= 6) AS six_plus_days,
        count(*) FILTER (WHERE tot >= 6 - 1e-9) AS six_plus_pods
      FROM f GROUP BY project, week_bin, trt_grp HAVING count(*) FILTER (WHERE nstudypods_n = 0 OR nnonstudypods_n = 0) > 0)
SELECT project, week_bin, 'zero_days' AS name, trt_grp, NULLIF(zero_days, 0) AS n FROM g
UNION ALL SELECT project, week_bin, 'six_plus_days', trt_grp, NULLIF(six_plus_days, 0) FROM g
UNION ALL SELECT project, week_bin, 'six_plus_pods', trt_grp, NULLIF(six_plus_pods, 0) FROM g"""

DIARY_QUARANTINE = f"""WITH r AS (SELECT DISTINCT * FROM diary_calls)
SELECT screen_id, daynumber, calldate, calltime, callerid,
       CASE WHEN screen_id IS NULL THEN 'null id' ELSE 'null day' END AS reason
FROM (SELECT {norm_id('subjectid')} AS screen_id, daynumber, calldate, calltime, callerid FROM r)
WHERE screen_id IS NULL OR daynumber IS NULL"""

DIARY_INGEST = f"""WITH r AS (SELECT DISTINCT * FROM diary_calls)
SELECT * FROM (
  SELECT {norm_id('subjectid')} AS screen_id, daynumber, calldate, calltime, callerid, {CALL_TS} AS call_datetime,
         {_MEASURE_DOUBLES} FROM r)
WHERE screen_id IS NOT NULL AND daynumber IS NOT NULL"""

# ---------------------------------------------------------------- visit reports

VM_ARMS_CTE = f"""{VISIT_MEASURES_CTE},
va AS (SELECT v.*, a.randomization_letter AS trt_grp FROM vm v
       LEFT JOIN assignments a ON a.participant_id = v.screen_id WHERE v.pi_prop = 'proper')"""


def _measure_summary(var: str, with_variable: bool = False) -> str:
    prefix = f"'{var}' AS variable, " if with_variable else ""
    return f"""WITH {VM_ARMS_CTE},
f AS (SELECT * FROM va WHERE trt_grp IS NOT NULL AND week_bin IS NOT NULL),
s AS (SELECT project, week_bin, trt_grp, avg({var}) AS mean, quantile_cont({var}, 0.5) AS med,
        quantile_cont({var}, 0.75) - quantile_cont({var}, 0.25) AS iqr FROM f GROUP BY ALL),
l AS (SELECT project, week_bin, trt_grp, '{var}_mean' AS name, mean AS value FROM s
      UNION ALL SELECT project, week_bin, trt_grp, '{var}_median', med FROM s
      UNION ALL SELECT project, week_bin, trt_grp, '{var}_IQR', iqr FROM s),
rk AS (SELECT DISTINCT project, week_bin, name FROM l),
ak AS (SELECT DISTINCT trt_grp FROM l)
SELECT {prefix}rk.project, rk.week_bin, rk.name, ak.trt_grp,
  CASE WHEN l.name IS NULL THEN 0.0 ELSE l.value END AS value
FROM rk CROSS JOIN ak LEFT JOIN l
  ON l.project IS NOT DISTINCT FROM rk.project AND l.week_bin = rk.week_bin AND l.name = rk.name AND l.trt_grp = ak.trt_grp"""


MEASURE_SUMMARY = _measure_summary("co")

SAFETY_MEASURE_REPORT = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_measure_summary(v, True)})" for v in ("co", "bdi_total", "oasis_total")
)

MEASURE_SUBJECT_COUNTS = f"""WITH {VM_ARMS_CTE},
n AS (SELECT week_bin, trt_grp, count(DISTINCT screen_id) AS n FROM va GROUP BY ALL),
bk AS (SELECT DISTINCT week_bin FROM n), ak AS (SELECT DISTINCT trt_grp FROM n)
SELECT bk.week_bin, ak.trt_grp, coalesce(n.n, 0) AS n
FROM bk CROSS JOIN ak LEFT JOIN n ON n.week_bin IS NOT DISTINCT FROM bk.week_bin AND n.trt_grp IS NOT DISTINCT FROM ak.trt_grp"""

SEVERE_SYMPTOMS = f"""WITH {VM_ARMS_CTE},
w AS (SELECT * FROM va WHERE session LIKE '%week%'),
l AS (SELECT project, 'cough' AS name, trt_grp, screen_id FROM w WHERE cough = 'Severe'
      UNION ALL SELECT project, 'dyspnea', trt_grp, screen_id FROM w WHERE dyspnea = 'Severe')
SELECT project, name, trt_grp, count(DISTINCT screen_id) AS n FROM l GROUP BY ALL"""

SUMMARY_BY_ARM = f"""WITH {VM_ARMS_CTE},
s AS (SELECT week_bin, trt_grp, avg(co) AS co_mean, avg(bdi_total) AS bdi_total_mean
      FROM va WHERE project = 'Project 1' GROUP BY week_bin, trt_grp)
SELECT week_bin, 'co_mean' AS name, trt_grp, co_mean AS value FROM s
UNION ALL SELECT week_bin, 'bdi_total_mean', trt_grp, bdi_total_mean FROM s"""

# ---------------------------------------------------------------- adverse events

AE_RECORDS_CTE = f"""aer AS (
  SELECT screen_id, redcap_event_name, redcap_repeat_instrument, redcap_repeat_instance,
    {labels('ae_common', 'ae_common')} AS ae_common, ae_meddra1, ae_meddra2, ae_descrip,
    {labels('ae_sev', 'ae_sev')} AS ae_sev
  FROM adverse_events WHERE redcap_event_name = '{_C.adverse_event_event}')"""

AE_RECORDS = f"WITH {AE_RECORDS_CTE} SELECT * FROM aer"

_CODE = "CASE WHEN ae_meddra1 = 0 THEN ae_meddra2 ELSE ae_meddra1 END"
_TEXT = (
    f"CASE WHEN ({_CODE}) IS NULL THEN NULL "
    + " ".join(f"WHEN ({_CODE}) = {c} THEN '{lab}'" for c, lab in _C.score_change_codes)
    + " ELSE ae_descrip END"
)

AE_CODE_RESOLVE = f"SELECT screen_id, redcap_repeat_instance, {_CODE} AS ae_meddra, {_TEXT} AS ae_descrip FROM adverse_events"

AE_CLEAN_CTE = f"""{AE_RECORDS_CTE},
res AS (SELECT screen_id, {_CODE} AS ae_meddra, {_TEXT} AS ae_descrip, ae_sev FROM aer),
aec AS (SELECT r.screen_id,
    CASE WHEN r.ae_descrip IS NULL THEN NULL
         WHEN regexp_matches(lower(r.ae_descrip), 'bdi|oasis|cpd') THEN r.ae_descrip
         ELSE t.ctcae_term END AS description,
    r.ae_descrip, t.ctcae_term, r.ae_meddra, r.ae_sev
  FROM res r LEFT JOIN terminology t ON t.meddra_code = r.ae_meddra)"""

AE_CLEAN = f"WITH {AE_CLEAN_CTE} SELECT * FROM aec"

AE_ANALYSIS_CTE = f"""{AE_CLEAN_CTE}, {ARMS_CTE},
aea AS (SELECT c.*, a.menthol_status, a.trt_grp, a.overall_group
        FROM aec c LEFT JOIN arms a ON a.screen_id = c.screen_id
        WHERE substring(c.screen_id, 4, 1) <> '9' AND c.ae_descrip IS NOT NULL)"""

AE_ANALYSIS_SET = f"WITH {AE_ANALYSIS_CTE} SELECT * FROM aea"

AE_ANALYSIS_SET_ALL_COHORTS = f"""WITH {AE_CLEAN_CTE}, {ARMS_CTE}
SELECT c.*, a.menthol_status, a.trt_grp, a.overall_group
FROM aec c LEFT JOIN arms a ON a.screen_id = c.screen_id WHERE c.ae_descrip IS NOT NULL"""
AE_REVIEW_SET = f"WITH {AE_ANALYSIS_CTE} SELECT screen_id, description, ae_descrip, ae_meddra FROM aea"

AE_SUBJECT_COUNTS = f"""WITH {AE_ANALYSIS_CTE}
SELECT ae_sev, count(DISTINCT screen_id) AS n FROM aea WHERE ae_sev IS NOT NULL GROUP BY ae_sev"""

AE_SUBJECT_COUNTS_BY_ARM = f"""WITH {AE_ANALYSIS_CTE}
SELECT trt_grp, ae_sev, count(DISTINCT screen_id) AS n FROM aea WHERE ae_sev IS NOT NULL GROUP BY trt_grp, ae_sev"""

AE_TERM_COUNTS = f"""WITH {AE_ANALYSIS_CTE},
f AS (SELECT * FROM aea WHERE description IS NOT NULL AND trt_grp IS NOT NULL AND ae_sev IS NOT NULL),
n AS (SELECT description, trt_grp, ae_sev, count(DISTINCT screen_id) AS n FROM f GROUP BY ALL),
dk AS (SELECT DISTINCT description FROM f), pk AS (SELECT DISTINCT trt_grp, ae_sev FROM f)
SELECT dk.description, pk.trt_grp, pk.ae_sev, coalesce(n.n, 0) AS n
FROM dk CROSS JOIN pk LEFT JOIN n ON n.description = dk.description AND n.trt_grp = pk.trt_grp AND n.ae_sev = pk.ae_sev"""

AE_INCIDENCE_REPORT = f"""WITH {AE_ANALYSIS_CTE},
f AS (SELECT * FROM aea WHERE description IS NOT NULL AND ae_sev IS NOT NULL),
n AS (SELECT description, ae_sev, count(DISTINCT screen_id) AS n FROM f GROUP BY ALL),
dk AS (SELECT DISTINCT description FROM f), lk AS (SELECT DISTINCT ae_sev FROM f)
SELECT dk.description, lk.ae_sev, coalesce(n.n, 0) AS n
FROM dk CROSS JOIN lk LEFT JOIN n ON n.description = dk.description AND n.ae_sev = lk.ae_sev"""

# ---------------------------------------------------------------- prescreens

PRESCREENS_CTE = f"""ps AS (
  SELECT *, {iso_date('recruit_date')} AS date FROM prescreens
  WHERE redcap_id IS NOT NULL AND NOT regexp_matches(redcap_id, '-|_|copy|incomplete|empty')),
psk AS (SELECT redcap_id, site, date, elig_project_none,
    CASE WHEN age > 70 OR age < 21 THEN 1 WHEN NOT (age > 70 OR age < 21) THEN 0 END AS age,
    CASE WHEN daily_smoke = 0 THEN 1 WHEN daily_smoke <> 0 THEN 0 END AS daily_smoke,
    CASE WHEN num_cigs < 5 THEN 1 WHEN num_cigs >= 5 THEN 0 END AS less_than_5cpd,
    CASE WHEN five_per_day = 0 THEN 1 WHEN five_per_day <> 0 THEN 0 END AS smoking_less_than_1year,
    CASE WHEN other_tobacco > 9 THEN 1 WHEN other_tobacco <= 9 THEN 0 END AS other_tobacco_use,
    CASE WHEN length_dose < 30 THEN 1 WHEN length_dose >= 30 THEN 0 END AS unstable_opioid_txt,
    CASE WHEN ecig > 5 THEN 1 WHEN ecig <= 5 THEN 0 END AS daily_ecig_user,
    {', '.join(_C.prescreen_answer_counts)}
  FROM ps WHERE date >= DATE '{_C.prescreen_min_date}')"""

PRESCREENS = f"""WITH {PRESCREENS_CTE}
SELECT redcap_id, site, date, elig_project_none, age, daily_smoke, less_than_5cpd, smoking_less_than_1year,
  other_tobacco_use, unstable_opioid_txt, daily_ecig_user FROM psk"""

PRESCREEN_ELIGIBILITY = f"""WITH {PRESCREENS_CTE},
t AS (SELECT site, CASE WHEN elig_project_none = 0 THEN 'eligible'
                        WHEN elig_project_none = 1 OR elig_project_none IS NULL THEN 'ineligible' END AS eligible FROM psk)
SELECT eligible, """ + ", ".join(
    f"CAST(NULLIF(count(*) FILTER (WHERE site = '{s}'), 0) AS BIGINT) AS {s}" for s in _C.site_names
) + " FROM t GROUP BY eligible"

_EXCLUSION_NAMES = [
    "age", "daily_smoke", "less_than_5cpd", "smoking_less_than_1year", "other_tobacco_use",
    "unstable_opioid_txt", "daily_ecig_user",
] + list(_C.prescreen_answer_counts)

PRESCREEN_EXCLUSIONS = f"WITH {PRESCREENS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT site, '{n}' AS name, CAST(coalesce(sum({n}), 0) AS BIGINT) AS value FROM psk GROUP BY site"
    for n in _EXCLUSION_NAMES
)

# ---------------------------------------------------------------- registry

ORACLES = {
    "enrollment": ENROLLMENT,
    "screening_eligibility": SCREENING_ELIGIBILITY,
    "screening_exclusions": SCREENING_EXCLUSIONS,
    "subject_project_site": SUBJECT_PROJECT_SITE,
    "subject_cohort": SUBJECT_COHORT,
    "subject_id_normalize": SUBJECT_ID_NORMALIZE,
    "checkbox_collapse": CHECKBOX_COLLAPSE,
    "decode_labels": DECODE_LABELS,
    "visit_week_bin": VISIT_WEEK_BIN,
    "subject_fill": SUBJECT_FILL,
    "level_order": LEVEL_ORDER,
    "visit_co_reading": VISIT_CO_READING,
    "visit_form_split": VISIT_FORM_SPLIT,
    "visit_form_union": VISIT_FORM_UNION,
    "visit_measures": VISIT_MEASURES,
    "session_distribution": SESSION_DISTRIBUTION,
    "protocol_violations": PROTOCOL_VIOLATIONS,
    "assignments_scan": ASSIGNMENTS_SCAN,
    "assignments_ingest": ASSIGNMENTS_SCAN,
    "attach_assignments": ATTACH_ASSIGNMENTS,
    "records_scan": RECORDS_SCAN,
    "records_ingest": RECORDS_INGEST,
    "records_quarantine": RECORDS_QUARANTINE,
    "demographics": DEMOGRAPHICS,
    "demographics_sex": DEMOGRAPHICS_SEX,
    "demographics_ethnicity": DEMOGRAPHICS_ETHNICITY,
    "demographics_race": DEMOGRAPHICS_RACE,
    "demographics_age": DEMOGRAPHICS_AGE,
    "demographics_tables": DEMOGRAPHICS_TABLES,
    "accrual_actual": ACCRUAL_ACTUAL,
    "accrual_target": ACCRUAL_TARGET,
    "accrual_series": ACCRUAL_SERIES,
    "diary_scan": DIARY_SCAN,
    "diary_ingest": DIARY_INGEST,
    "diary_quarantine": DIARY_QUARANTINE,
    "diary_best_call": DIARY_BEST_CALL,
    "diary_gap_fill": DIARY_GAP_FILL,
    "diary_anchor": DIARY_ANCHOR,
    "diary_study_week": DIARY_STUDY_WEEK,
    "diary_daily": DIARY_DAILY,
    "diary_weekly": DIARY_WEEKLY,
    "diary_primary_outcome": DIARY_PRIMARY_OUTCOME,
    "diary_week_bin": DIARY_WEEK_BIN,
    "diary_use_summary": DIARY_USE_SUMMARY,
    "product_use_report": PRODUCT_USE_REPORT,
    "diary_subjects_by_arm": DIARY_SUBJECTS_BY_ARM,
    "diary_subjects_by_bin": DIARY_SUBJECTS_BY_BIN,
    "ecig_days_summary": ECIG_DAYS_SUMMARY,
    "ecig_threshold_counts": ECIG_THRESHOLD_COUNTS,
    "measure_summary": MEASURE_SUMMARY,
    "safety_measure_report": SAFETY_MEASURE_REPORT,
    "measure_subject_counts": MEASURE_SUBJECT_COUNTS,
    "severe_symptoms": SEVERE_SYMPTOMS,
    "summary_by_arm": SUMMARY_BY_ARM,
    "ae_records": AE_RECORDS,
    "ae_code_resolve": AE_CODE_RESOLVE,
    "ae_clean": AE_CLEAN,
    "ae_analysis_set": AE_ANALYSIS_SET,
    "ae_analysis_set_all": AE_ANALYSIS_SET_ALL_COHORTS,
    "ae_review_set": AE_REVIEW_SET,
    "ae_subject_counts": AE_SUBJECT_COUNTS,
    "ae_subject_counts_by_arm": AE_SUBJECT_COUNTS_BY_ARM,
    "ae_term_counts": AE_TERM_COUNTS,
    "ae_incidence_report": AE_INCIDENCE_REPORT,
    "prescreens": PRESCREENS,
    "prescreen_eligibility": PRESCREEN_ELIGIBILITY,
    "prescreen_exclusions": PRESCREEN_EXCLUSIONS,
    "recruitment_report": PRESCREEN_ELIGIBILITY,
}


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    return dict(ORACLES)
