"""A micro-batch that runs again after a failure gives the same diary, and late calls replace earlier ones."""

import datetime as dt
import os
import uuid
from cohortlens.jobs import diary as dj
from cohortlens.sources.schemas import DIARY_CALLS
from cohortlens.streaming import update_alerts


def test_alerts_need_no_state_of_repeated_calls(spark, small_dir):
    root = os.path.join(spark.conf.get("cohortlens.output.dir"), f"lapses-{uuid.uuid4().hex}")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    subject = dj.enrolled(spark, small_dir).where("baseline2_date is not null").orderBy("screen_id").first()
    dates = [subject.baseline2_date + dt.timedelta(days=d) for d in (0, 9, 0, 4)]
    calls = [(subject.screen_id, f"{d.month}/{d.day}/{d.year}") + (None,) * (len(DIARY_CALLS) - 2) for d in dates]
    found = []
    for new in (calls[:3], calls[2:]):
        spark.createDataFrame(new, DIARY_CALLS).write.mode("append").parquet(landing)
        alerts, _ = update_alerts(spark, landing, state, os.path.join(small_dir, "visit_records.parquet"))
        found.append(sorted((r.last_call, r.next_call, r.missed_days) for r in alerts.collect()))
    assert found == [[(dates[0], dates[1], 8)], [(dates[0], dates[3], 3), (dates[3], dates[1], 4)]]
    assert not os.path.exists(os.path.join(state, "_progress", "state"))
