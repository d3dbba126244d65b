"""Declared schemas of the exports. Readers never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

from cohortlens.config import DEFAULT


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(),
}


def _fields(spec: str) -> list[T.StructField]:
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, _TYPES[typ], True))
    return out


VISIT_RECORDS = T.StructType(_fields(
    "screen_id string, redcap_event_name string, redcap_repeat_instance int, "
    "redcap_data_access_group string, sl_status int, screen_date string, "
    "sl_ineligible___1 int, sl_ineligible___2 int, sl_ineligible___3 int, screen_sex int, "
    "screen_age double, screen_latino___0 int, screen_race___1 int, screen_race___2 int, "
    "screen_race___3 int, screen_race___4 int, screen_race___5 int, screen_race___6 int, "
    "nonmed_note string, ps2_date string, ps2_bdi_total double, ps2_oasis_total double, "
    "co_baseline double, podd_date_session string, podd_bdi_total double, "
    "podd_oasis_total double, podd_cough int, podd_dyspnea int, pevn_date_session_all string, "
    "pevn_bdi_total_all double, pevn_oasis_total_all double, pevn_cough int, pevn_dyspnea int, "
    "co_weekly double"
))

_measure_types = ", ".join(
    f"{m} {'string' if m in DEFAULT.diary_text_measures else 'int'}" for m in DEFAULT.diary_measures
)
DIARY_CALLS = T.StructType(_fields(
    "subjectid string, calldate string, calltime string, callerid string, daynumber int, "
    + _measure_types
))

ADVERSE_EVENTS = T.StructType(_fields(
    "screen_id string, redcap_event_name string, redcap_repeat_instrument string, "
    "redcap_repeat_instance int, ae_common int, ae_meddra1 bigint, ae_meddra2 bigint, "
    "ae_descrip string, ae_sev int"
))

PRESCREENS = T.StructType(_fields(
    "redcap_id string, site string, recruit_date string, screen_subjectid string, "
    "elig_project_none int, age double, num_cigs double, other_tobacco double, "
    "length_dose double, ecig double, daily_smoke int, five_per_day int, nic_rep int, "
    "quit_med int, quit_plans int, rolls_own int, pregnant int, other_research int, "
    "opiate_pain_meds int"
))

ASSIGNMENTS = T.StructType(_fields(
    "participant_id string, menthol_status string, randomization_letter string"
))

TERMINOLOGY = T.StructType(_fields(
    "meddra_code bigint, ctcae_term string, meddra_soc string, grade_1 string, grade_2 string, "
    "grade_3 string, grade_4 string, grade_5 string, definition string, "
    "navigational_note string, change_note string"
))

CODEBOOK = T.StructType(_fields("field string, code string, label string"))

ACCRUAL_GOALS = T.StructType(_fields(
    "project string, goal double, min_date date, end_date date"
))

FORM_STATUS = T.StructType(_fields(
    "screen_id string, redcap_event_name string, redcap_repeat_instance int, form_name string, form_status int"
))

ADVERSE_EVENT_DATES = T.StructType(_fields(
    "screen_id string, redcap_event_name string, redcap_repeat_instrument string, "
    "redcap_repeat_instance int, ae_onset_date string, ae_end_date string"
))

_contact = "first_name string, last_name string, birth_date string, phone string, zip string"
PRESCREEN_CONTACTS = T.StructType(_fields(f"redcap_id string, site string, {_contact}"))
SCREENING_CONTACTS = T.StructType(_fields(f"screen_id string, {_contact}"))

SCHEMAS = {
    "visit_records": VISIT_RECORDS,
    "diary_calls": DIARY_CALLS,
    "adverse_events": ADVERSE_EVENTS,
    "prescreens": PRESCREENS,
    "assignments": ASSIGNMENTS,
    "terminology": TERMINOLOGY,
    "codebook": CODEBOOK,
    "accrual_goals": ACCRUAL_GOALS,
    "visit_records_later": VISIT_RECORDS,
    "form_status": FORM_STATUS,
    "adverse_event_dates": ADVERSE_EVENT_DATES,
    "prescreen_contacts": PRESCREEN_CONTACTS,
    "screening_contacts": SCREENING_CONTACTS,
}
