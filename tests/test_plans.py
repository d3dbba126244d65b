"""Plan checks: no Python in the hot path, no cross products, filters and columns reach the scan."""

import pytest

from cohortlens.jobs import adverse_events as ae
from cohortlens.jobs import diary as dj
from cohortlens.jobs import enrollment as ej
from cohortlens.jobs import records as rj
from cohortlens.jobs import visits as vj

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    dj.daily, dj.weekly, dj.pod_threshold_counts, dj.pod_use_summary, ej.demographic_tables,
    ej.accrual_series, vj.co_summary, ae.subjects_by_term_arm_severity, rj.visit_measures,
])
def test_no_python_or_cross_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in plan, (job.__name__, op)


def test_records_scan_prunes_columns_and_pushes_the_event_filter(spark, small_dir):
    df = rj.screening_race_scan(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(redcap_event_name), EqualTo(redcap_event_name,screening_arm_1)]" in plan
    assert "nonmed_note" not in plan and "ps2_date" not in plan


def test_diary_windows_are_partitioned(spark, small_dir):
    plan = _plan(dj.daily(spark, small_dir))
    for line in plan.splitlines():
        if "Window [" in line and "row_number()" not in line:
            assert "screen_id" in line, line
