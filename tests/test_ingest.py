"""Ingestion, quarantine and the merge of a newer records export."""

from pyspark.sql import functions as F

from cohortlens.sources.ingest import merge_records, rejected_batch_rows, validate_records

SCHEMA = "screen_id string, redcap_event_name string, redcap_repeat_instance int, note string"


def test_merge_newest_export_wins_and_is_idempotent(spark):
    current = spark.createDataFrame(
        [
            ("X-A1", "screening_arm_1", None, "old"),
            ("X-A1", "week_1_arm_1", None, "old"),
            ("X-A1", "week_1_arm_1", 2, "old"),
            ("X-A2", "screening_arm_1", None, "keep"),
        ],
        SCHEMA,
    )
    batch = spark.createDataFrame(
        [
            ("X-A1", "week_1_arm_1", None, "first", 1),
            ("X-A1", "week_1_arm_1", None, "second", 2),    # same identity, later in the export
            ("X-A3", "screening_arm_1", None, "new", 3),
            (None, "screening_arm_1", None, "no id", 4),     # rejected
        ],
        SCHEMA + ", __order int",
    )
    once = merge_records(current, batch)
    expected = [
        ("X-A1", "screening_arm_1", None, "old"),
        ("X-A1", "week_1_arm_1", None, "second"),
        ("X-A1", "week_1_arm_1", 2, "old"),
        ("X-A2", "screening_arm_1", None, "keep"),
        ("X-A3", "screening_arm_1", None, "new"),
    ]
    key = lambda t: tuple(str(x) for x in t)
    assert sorted(map(tuple, once.collect()), key=key) == sorted(expected, key=key)
    twice = merge_records(once, batch)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(expected, key=key)
    assert rejected_batch_rows(batch).count() == 1


def test_validate_records_sets_aside_bad_rows_once(spark):
    rows = [
        ("X-A1", "screening_arm_1", None, "a"),
        ("X-A1", "screening_arm_1", None, "a"),          # exact repeat: one row
        ("X-A1", "week_17_arm_1", None, "b"),            # unknown event
        (None, "week_1_arm_1", None, "c"),               # no id
        ("X-A1", None, None, "d"),
    ]
    valid, rejected = validate_records(spark.createDataFrame(rows, SCHEMA))
    assert [(r.screen_id, r.session) for r in valid.collect()] == [("X-A1", "screening")]
    reasons = sorted((r.note, r.reason) for r in rejected.collect())
    assert reasons == [("b", "unknown event"), ("c", "null id"), ("d", "unknown event")]
    assert valid.count() + rejected.count() == spark.createDataFrame(rows, SCHEMA).distinct().count()
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_diary_text_export_round_trip(spark, tmp_path):
    from cohortlens.sources.exports import read_diary_calls_text
    from cohortlens.sources.schemas import DIARY_CALLS

    measures = [f.name for f in DIARY_CALLS.fields[5:]]
    header = ["SubjectID", "CallDate", "CallTime", "CallerID", "DayNumber"] + measures
    lines = [
        ["xa01", "3/1/2021", "9:00", "c1", "1"] + ["1"] * 20,
        ["X-A01", "3/2/21", "", "", "2"] + ["", "NA", " 3"] + ["x"] + ["0"] * 16,
    ]
    path = tmp_path / "calls.tsv"
    path.write_text("\n".join("\t".join(r) for r in [header] + lines) + "\n")
    got = read_diary_calls_text(spark, str(path)).collect()
    assert [f.name for f in DIARY_CALLS.fields] == list(got[0].asDict())
    first, second = got
    assert (first.subjectid, first.daynumber, first.cigs, first.studycigs) == ("xa01", 1, 1, "1")
    assert (second.calltime, second.callerid, second.cigs) == (None, None, None)
    assert (second.studycigs, second.nonstudycigs, second.smokeless) == ("NA", " 3", None)


def test_merge_shuffles_the_replaced_identities(spark):
    current = spark.createDataFrame([("X-A1", "week_1_arm_1", 1, "old")], SCHEMA)
    batch = spark.createDataFrame([("X-A1", "week_1_arm_1", 1, "new", 1)], SCHEMA + ", __order int")
    merged = merge_records(current, batch)
    assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
    assert [r.note for r in merged.collect()] == ["new"]


def test_calls_are_shuffled_once_to_drop_repeats_and_write_by_subject(spark, tmp_path):
    from cohortlens.sources.ingest import clean_calls, dealt_by_subject, ingest_calls
    from cohortlens.sources.schemas import DIARY_CALLS

    call = lambda sid, day, n: (sid, "3/1/2021", "9:00", f"c{n}", day, *["1" if f.dataType.typeName() == "string" else 1 for f in DIARY_CALLS.fields[5:]])
    rows = [call("xa01", 1, n % 40) for n in range(80)] + [call("X-A01", 1, 0), call(None, 1, 0), call("xb02", None, 0), call("xb02", 2, 0)]
    path = str(tmp_path / "calls")
    spark.createDataFrame(rows, DIARY_CALLS).write.parquet(path)
    good, _ = clean_calls(dealt_by_subject(spark.read.parquet(path)))
    assert good._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    got = ingest_calls(spark, path)
    assert sorted(r.screen_id for r in got.rows.collect()) == ["X-A01"] * 41 + ["X-B02"]
    assert sorted(r.reason for r in got.quarantine.collect()) == ["null day", "null id"]
