"""Text exports read back with their types, names and exact text."""

import tempfile

from cohortlens.sources.exports import CSV_FORMAT, column_audit, read_site_prescreens, read_text_export
from cohortlens.sources.schemas import SCHEMAS


def _write(df, files=1):
    path = tempfile.mkdtemp(prefix="export-") + "/out"
    df.repartition(files).write.options(**CSV_FORMAT, quoteAll=True).csv(path)
    return path


def test_text_survives_the_round_trip(spark):
    texts = [" padded ", 'says "hi"', "a,b", "line\nbreak", "carriage\r\nreturn\r", "naïve 日本 🚬", "NA", "\\", '\\"', '"', "#x", "\t", None, "", "x" * 20000, "a,b"]
    schema = SCHEMAS["adverse_events"]
    rows = [("X-A1", "e", "i", n, None, 10012378, n, t, 1) for n, t in enumerate(texts)]
    df = spark.createDataFrame(rows, schema)
    for files in (1, 3):
        back = read_text_export(spark, _write(df, files), schema)
        assert back.schema == schema
        assert sorted(tuple(r) for r in back.fillna({"ae_descrip": "", "ae_common": -1}).collect()) == sorted(
            tuple(r) for r in df.fillna({"ae_descrip": "", "ae_common": -1}).collect())
        assert back.where("ae_descrip is null").count() == 2


def test_site_exports_are_renamed_and_stacked(spark):
    a = spark.createDataFrame([("1", "30.5", "junk"), ("1", "30.5", "0")], "record_id string, ps_age string, ps_inelig_all string")
    b = spark.createDataFrame([("x", "7")], "unused string, record_id string")
    got = read_site_prescreens(spark, {"uvm": _write(a), "o'hara": _write(b)})
    assert got.schema == SCHEMAS["prescreens"]
    assert sorted(got.select("site", "redcap_id", "age", "elig_project_none").fillna(-1).collect()) == [
        ("o'hara", "7", -1, -1), ("uvm", "1", 30.5, -1), ("uvm", "1", 30.5, 0)]
    assert read_site_prescreens(spark, {}).count() == 0


def test_column_audit(spark):
    df = spark.createDataFrame([("é🚬", 0.0, None), ("é🚬", -0.0, None), (None, 1.0, None)], "t string, d double, e string")
    assert {tuple(r) for r in column_audit(df, "x").collect()} == {
        ("x", "t", 3, 2, 1, 4), ("x", "d", 3, 3, 2, None), ("x", "e", 3, 0, 0, 0)}
    assert {tuple(r) for r in column_audit(df.where("false"), "x").collect()} == {
        ("x", "t", 0, 0, 0, 0), ("x", "d", 0, 0, 0, None), ("x", "e", 0, 0, 0, 0)}
