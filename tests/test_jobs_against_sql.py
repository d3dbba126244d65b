"""Every job compared with its DuckDB statement over the same tables (order-insensitive)."""

import pytest

from compare import compare, duck
from cohortlens.jobs import adverse_events as ae
from cohortlens.jobs import diary as dj
from cohortlens.jobs import enrollment as ej
from cohortlens.jobs import records as rj
from cohortlens.jobs import recruitment as pj
from cohortlens.jobs import visits as vj
from cohortlens.jobs.oracle_sql import oracle_queries

JOBS = {
    "records_scan": rj.screening_race_scan,
    "records_ingest": rj.ingested_records,
    "records_quarantine": rj.quarantined_records,
    "subject_project_site": rj.subject_project_site,
    "subject_cohort": rj.subject_cohort,
    "subject_id_normalize": rj.distinct_subject_ids,
    "checkbox_collapse": rj.race_lists,
    "decode_labels": rj.decoded_records,
    "visit_week_bin": rj.visit_week_bins,
    "subject_fill": rj.randomization_date_fill,
    "level_order": rj.session_levels,
    "visit_co_reading": rj.co_readings,
    "visit_form_split": rj.visit_forms_split,
    "visit_form_union": rj.visit_forms_stacked,
    "visit_measures": rj.visit_measures,
    "session_distribution": rj.session_counts,
    "protocol_violations": rj.violation_notes,
    "diary_scan": dj.scanned_calls,
    "diary_ingest": dj.ingested_calls,
    "diary_quarantine": dj.quarantined_calls,
    "diary_best_call": dj.best_calls,
    "diary_gap_fill": dj.gap_filled_days,
    "diary_anchor": dj.anchored_days,
    "diary_study_week": dj.study_weeks,
    "diary_daily": dj.daily_table,
    "diary_weekly": dj.weekly_table,
    "diary_primary_outcome": dj.primary_outcome,
    "diary_week_bin": dj.weekly_bins,
    "diary_use_summary": dj.pod_use_summary,
    "diary_subjects_by_arm": dj.subjects_by_arm,
    "diary_subjects_by_bin": dj.subjects_by_bin,
    "ecig_days_summary": dj.pod_days_summary,
    "ecig_threshold_counts": dj.pod_threshold_counts,
    "product_use_report": dj.cigarette_use_report,
    "enrollment": ej.enrollment_table,
    "assignments_scan": ej.randomization_list,
    "attach_assignments": ej.enrolled_with_arms,
    "screening_eligibility": ej.screening_eligibility,
    "screening_exclusions": ej.screening_exclusions,
    "demographics": ej.demographics,
    "demographics_sex": ej.demographics_by_sex,
    "demographics_ethnicity": ej.demographics_by_ethnicity,
    "demographics_race": ej.demographics_by_race,
    "demographics_age": ej.demographics_mean_age,
    "demographics_tables": ej.demographic_tables,
    "accrual_actual": ej.accrual_project1,
    "accrual_target": ej.accrual_targets,
    "accrual_series": ej.accrual_series,
    "measure_summary": vj.co_summary,
    "measure_subject_counts": vj.visit_subject_counts,
    "severe_symptoms": vj.severe_symptom_counts,
    "summary_by_arm": vj.project1_arm_summary,
    "safety_measure_report": vj.safety_report,
    "ae_records": ae.decoded_reports,
    "ae_code_resolve": ae.resolved_codes,
    "ae_clean": ae.cleaned_events,
    "ae_analysis_set": ae.analysis_set,
    "ae_analysis_set_all": ae.analysis_set_all_cohorts,
    "ae_review_set": ae.review_set,
    "ae_subject_counts": ae.subjects_by_severity,
    "ae_subject_counts_by_arm": ae.subjects_by_arm_severity,
    "ae_term_counts": ae.subjects_by_term_arm_severity,
    "ae_incidence_report": ae.incidence_report,
    "prescreens": pj.kept_prescreens,
    "prescreen_eligibility": pj.prescreen_eligibility,
    "prescreen_exclusions": pj.prescreen_exclusions,
    "recruitment_report": pj.recruitment_report,
}

SQL = oracle_queries()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, small_dir, con, name):
    problems = compare(JOBS[name](spark, small_dir), con, SQL[name])
    assert not problems, problems
