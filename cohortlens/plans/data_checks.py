"""Checks of the exports: how often each coded answer occurs, and findings for the sites to resolve."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import normalize_subject_id
from cohortlens.plans.records import codebook_fields


def _code_text(df: DataFrame, name: str) -> Column:
    """The cell as a codebook writes it: whole numbers without a decimal point, text as it is."""
    value = F.col(name)
    if df.schema[name].dataType.typeName() in ("double", "float"):
        whole = (value == F.floor(value)) & (F.abs(value) < 1e18)
        return F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))
    return value.cast("string")


def coded_cells(df: DataFrame, codebook: DataFrame, keys=()) -> DataFrame:
    """The non-null cells of every codebook field that ``df`` has: ``keys``, ``field`` and ``code``.

    Only coded columns are scanned, and a field added to the codebook is covered at once.
    """
    names = codebook_fields(df, codebook)
    cells = F.array(*[F.struct(F.lit(n).alias("field"), _code_text(df, n).alias("code")) for n in names])
    if not names:
        cells = cells.cast("array<struct<field:string,code:string>>")
    return df.select(*keys, F.inline(cells)).where(F.col("code").isNotNull())


def codebook_frequencies(tables: dict[str, DataFrame], codebook: DataFrame) -> DataFrame:
    """How often each code occurs in each table, with its label.

    Codes that the codebook lists but nobody used count 0; values that it does not list have no
    label. Exactly repeated rows of a table count once.
    """
    labels = codebook.groupBy("field", "code").agg(F.min("label").alias("label"))
    out = []
    for name, df in tables.items():
        listed = labels.where(F.col("field").isin(df.columns))
        found = coded_cells(df.distinct(), codebook).groupBy("field", "code").agg(F.count("*").alias("n"))
        out.append(found.join(listed, ["field", "code"], "full").select(
            F.lit(name).alias("table_name"), "field", "code", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
        ))
    return reduce(DataFrame.unionByName, out)


def _finding(issue: str, field: Column, value: Column) -> Column:
    return F.struct(F.lit(issue).alias("issue"), field.cast("string").alias("field"), value.cast("string").alias("value"))


def _cell_findings(records: DataFrame, cfg: StudyConfig) -> DataFrame:
    """Dates that are not written year-month-day and visits with more than one CO reading."""
    found = []
    for name in cfg.visit_date_columns:
        text = F.col(name)
        real = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
        found.append(F.when(text.isNotNull() & ~real, _finding("bad_date", F.lit(name), text)))
    several = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cfg.co_columns])
    found.append(F.when(several, _finding("two_co_readings", F.lit("co"), F.lit(None))))
    return records.select("screen_id", "redcap_event_name", F.inline(F.array_compact(F.array(*found))))


def data_discrepancies(
    records: DataFrame, calls: DataFrame, events: DataFrame, assignments: DataFrame, codebook: DataFrame,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """Distinct findings within and between the exports.

    ``bad_date``, ``unknown_code`` and ``two_co_readings`` name the event, field and value;
    ``no_assignment`` (a randomization visit without an entry in the randomization list) and
    ``not_screened`` (an id of another export without a screening record; ``field`` names that
    export) concern the subject as a whole. Ids are compared exactly, and null ids are skipped.
    """
    keys = ["screen_id", "redcap_event_name"]
    codes = codebook.select("field", "code").distinct()
    unknown = [
        coded_cells(df, codebook, keys).distinct().join(codes, ["field", "code"], "left_anti")
        .select(*keys, F.lit("unknown_code").alias("issue"), "field", F.col("code").alias("value"))
        for df in (records, events)
    ]
    assigned = assignments.select(F.col("participant_id").alias("screen_id"))
    randomized = records.where(F.col("ps2_date").isNotNull()).select("screen_id").distinct()
    screened = records.where(F.col("redcap_event_name") == cfg.screening_event).select("screen_id")
    callers = calls.select(normalize_subject_id(F.col("subjectid"), cfg).alias("screen_id"))
    others = {"diary_calls": callers, "adverse_events": events.select("screen_id"), "assignments": assigned}
    subjects = [randomized.join(assigned, "screen_id", "left_anti").select("screen_id", F.inline(F.array(_finding("no_assignment", F.lit(None), F.lit(None)))))]
    for name, ids in others.items():
        missing = ids.distinct().join(screened, "screen_id", "left_anti")
        subjects.append(missing.select("screen_id", F.inline(F.array(_finding("not_screened", F.lit(name), F.lit(None))))))
    whole = reduce(DataFrame.unionByName, subjects).withColumn("redcap_event_name", F.lit(None).cast("string"))
    found = reduce(DataFrame.unionByName, [_cell_findings(records, cfg), *unknown, whole])
    return found.where(F.col("screen_id").isNotNull()).select("issue", *keys, "field", "value").distinct()
