"""Column expressions shared by the pipelines. All are built-in Spark expressions."""

from cohortlens.functions.coding import checkbox_labels, code_label, single_or_several, value_of_single_filled
from cohortlens.functions.dates import parse_call_datetime, parse_call_date, parse_record_date
from cohortlens.functions.ids import cohort_of, normalize_subject_id, project_of, site_of
from cohortlens.functions.levels import diary_week_bin, ordinal_of, session_of, study_week, visit_week_bin
from cohortlens.functions.numbers import to_number

__all__ = [
    "checkbox_labels", "code_label", "single_or_several", "value_of_single_filled",
    "parse_call_datetime", "parse_call_date", "parse_record_date",
    "cohort_of", "normalize_subject_id", "project_of", "site_of",
    "diary_week_bin", "ordinal_of", "session_of", "study_week", "visit_week_bin",
    "to_number",
]
