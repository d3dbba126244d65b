"""Case-report records: scans, subject attributes, codes, sessions and visit forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import (
    checkbox_labels, code_label, cohort_of, ordinal_of, project_of, session_of, site_of,
    value_of_single_filled, visit_week_bin,
)
from cohortlens.operators import fill_within
from cohortlens.sources.tables import export_order


def records_scan(records: DataFrame, fields=None, events=None) -> DataFrame:
    """Records limited to ``fields`` and ``events``; an empty or missing list means all.

    A field name selects the column of that name or, for a checkbox field, its ``<field>___k``
    columns. ``screen_id`` and the ``redcap_`` bookkeeping columns always come along. The event
    filter and the column list reach the Parquet scan, so only the needed data is read.
    """
    df = records
    if events:
        df = df.where(F.col("redcap_event_name").isin(list(events)))
    if fields:
        wanted = set(fields)
        keep = []
        for c in df.columns:
            base = c.split("___")[0] if "___" in c else c
            if c == "screen_id" or c.startswith("redcap_") or c in wanted or base in wanted:
                keep.append(c)
        df = df.select(*keep)
    return df


def with_subject_attributes(df: DataFrame, cfg: StudyConfig = DEFAULT, id_col: str = "screen_id") -> DataFrame:
    """Add (or replace) ``project``, ``site`` and ``pi_prop`` derived from the subject id."""
    sid = F.col(id_col)
    return df.withColumns({
        "project": project_of(sid, cfg), "site": site_of(sid, cfg), "pi_prop": cohort_of(sid, cfg),
    })


def subject_project_site(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Project and site of every distinct non-null subject id."""
    ids = records.select("screen_id").where(F.col("screen_id").isNotNull()).distinct()
    return ids.select(
        "screen_id", project_of(F.col("screen_id"), cfg).alias("project"),
        site_of(F.col("screen_id"), cfg).alias("site"),
    )


def subject_cohort(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Pilot or main-study cohort of every distinct non-null subject id."""
    ids = records.select("screen_id").where(F.col("screen_id").isNotNull()).distinct()
    return ids.select("screen_id", cohort_of(F.col("screen_id"), cfg).alias("pi_prop"))


def race_collapse(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Screening rows with the race boxes collapsed into one comma-joined label list."""
    boxes = [c for c, _ in cfg.race_boxes]
    df = records.where(F.col("redcap_event_name") == cfg.screening_event)
    return df.withColumn("screen_race", checkbox_labels(cfg.race_boxes)).drop(*boxes)


def codebook_labels(codebook: DataFrame) -> Column:
    """The codebook as one map value ``field|code -> label``, evaluated once per query.

    The codebook is a fixed lookup of a few dozen rows. Codes are normalized to their integer
    text; a repeated (field, code) keeps one label.
    """
    keyed = codebook.select(
        F.concat(F.col("field"), F.lit("|"), F.col("code").try_cast("bigint").cast("string")).alias("k"),
        F.col("label"),
    ).where(F.col("k").isNotNull())
    dedup = keyed.groupBy("k").agg(F.min("label").alias("label"))
    return dedup.agg(
        F.map_from_entries(F.collect_list(F.struct("k", "label"))).alias("m")
    ).scalar()


def codebook_fields(df: DataFrame, codebook: DataFrame) -> list[str]:
    """The columns of ``df`` that the codebook lists; at most one name per column is read from it."""
    listed = codebook.where(F.col("field").isin(df.columns)).select("field").distinct().collect()
    return sorted(r.field for r in listed)


def decode_labels(df: DataFrame, codebook: DataFrame, cfg: StudyConfig = DEFAULT, fields=None) -> DataFrame:
    """Replace coded columns of ``df`` by their codebook labels (unknown or null → null).

    ``fields`` limits them; by default every column that the codebook lists is decoded.
    """
    fields = codebook_fields(df, codebook) if fields is None else [f for f in fields if f in df.columns]
    if not fields:
        return df
    labels = codebook_labels(codebook)
    return df.withColumns({f: code_label(F.col(f), f, labels) for f in fields})


def visit_week_bins(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Session (event without arm suffix) and four-week reporting bin of every record row."""
    session = session_of(F.col("redcap_event_name"), cfg)
    return records.withColumns({"session": session, "week_bin": visit_week_bin(session, cfg)})


def event_order(cfg: StudyConfig = DEFAULT) -> list[Column]:
    """Visit order: configured event position (unknown events last), then repeat instance."""
    return [
        F.asc_nulls_last(ordinal_of(F.col("redcap_event_name"), cfg.events)),
        F.asc_nulls_last("redcap_repeat_instance"),
    ]


def subject_fill(records: DataFrame, cols=("ps2_date",), cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each column filled within its subject both ways: ``<c>_updown`` and ``<c>_downup``.

    Rows are taken in visit order; rows that tie on event and repeat instance keep their export
    order.
    """
    df = records.withColumn("__pos", export_order(records))
    order = event_order(cfg) + [F.asc_nulls_last("__pos")]
    out = fill_within(df, ["screen_id"], order, list(cols), "updown", "_updown")
    out = fill_within(out, ["screen_id"], order, list(cols), "downup", "_downup")
    return out.drop("__pos")


def level_order(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Session with its 1-based position among the configured sessions; unlisted sessions null."""
    session = session_of(F.col("redcap_event_name"), cfg)
    return records.select(
        "screen_id", session.alias("session"),
        ordinal_of(session, cfg.sessions).alias("session_order"),
    )


def co_reading(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The one filled carbon-monoxide column of each row; null if none or several are filled."""
    return records.withColumn("co", value_of_single_filled(cfg.co_columns))


def _odd_weeks(cfg: StudyConfig) -> list[str]:
    return [f"week_{w}" for w in range(1, cfg.diary_weeks + 1, 2)]


def _even_weeks(cfg: StudyConfig) -> list[str]:
    return [f"week_{w}" for w in range(2, cfg.diary_weeks + 1, 2)]


def _form_column(records: DataFrame, prefix: str, name: str, suffix: str = "") -> Column:
    for cand in (f"{prefix}{name}{suffix}", f"{prefix}{name}"):
        if cand in records.columns:
            return F.col(cand)
    return F.lit(None)


def visit_forms(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Odd-week, even-week and randomization forms as one table with affix-free names.

    Each record row belongs to at most one form by its session, so this is a single projection
    that picks each column from the row's own form: one output row per input row, never a join.
    """
    session = session_of(F.col("redcap_event_name"), cfg)
    odd = session.isin(_odd_weeks(cfg))
    even = session.isin(_even_weeks(cfg))
    base = session == F.lit(cfg.randomization_event[: -len(cfg.arm_suffix)])
    form = F.when(odd, F.lit("odd")).when(even, F.lit("even")).when(base, F.lit("baseline"))

    def pick(name: str, typ: str, baseline: bool = True) -> Column:
        e = (
            F.when(odd, _form_column(records, cfg.odd_prefix, name))
            .when(even, _form_column(records, cfg.even_prefix, name, cfg.even_suffix))
        )
        if baseline:
            e = e.when(base, _form_column(records, cfg.baseline_prefix, name))
        return e.cast(typ)

    cols = {
        "screen_id": F.col("screen_id"),
        "session": session,
        "form": form,
        "date_session": pick("date_session", "string", baseline=False),
        "bdi_total": pick("bdi_total", "double"),
        "oasis_total": pick("oasis_total", "double"),
    }
    for s in cfg.symptoms:
        cols[s] = pick(s, "int", baseline=False)
    return records.select(*[v.alias(k) for k, v in cols.items()]).where(F.col("form").isNotNull())


def visit_form_split(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The form table with its ``form`` label (odd, even, baseline)."""
    return visit_forms(records, cfg)


def visit_form_union(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The three forms restacked into one visit table, one row per form row."""
    return visit_forms(records, cfg).drop("form", "date_session")


def visit_measures(records: DataFrame, codebook: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per distinct binned visit: CO, decoded symptoms, depression and anxiety scores.

    Written as one projection over the record rows: the bin, the CO reading and the form columns
    all come from the same row, so no split-and-rejoin of the forms is needed.
    """
    df = records.distinct()
    session = session_of(F.col("redcap_event_name"), cfg)
    week_bin = visit_week_bin(session, cfg)
    odd = session.isin(_odd_weeks(cfg))
    even = session.isin(_even_weeks(cfg))
    base = session == F.lit(cfg.randomization_event[: -len(cfg.arm_suffix)])
    labels = codebook_labels(codebook)

    def score(name: str) -> Column:
        return (
            F.when(base, _form_column(df, cfg.baseline_prefix, name))
            .when(odd, _form_column(df, cfg.odd_prefix, name))
            .when(even, _form_column(df, cfg.even_prefix, name, cfg.even_suffix))
        ).cast("double")

    def symptom(name: str) -> Column:
        return (
            F.when(odd, code_label(F.col(f"{cfg.odd_prefix}{name}"), f"{cfg.odd_prefix}{name}", labels))
            .when(even, code_label(F.col(f"{cfg.even_prefix}{name}"), f"{cfg.even_prefix}{name}", labels))
        )

    out = df.select(
        "screen_id",
        session.alias("session"),
        week_bin.alias("week_bin"),
        value_of_single_filled(cfg.co_columns).cast("double").alias("co"),
        *[symptom(s).alias(s) for s in cfg.symptoms],
        score("bdi_total").alias("bdi_total"),
        score("oasis_total").alias("oasis_total"),
    ).where(F.col("week_bin").isNotNull())
    return with_subject_attributes(out, cfg)


def session_distribution(records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Dated rows of main-study subjects counted by session and project.

    The row's date is the first filled of the configured date columns, parsed as an ISO date;
    undated and unparsable rows are dropped. Unlisted sessions are counted under a null session.
    """
    from cohortlens.functions import parse_record_date

    sid = F.col("screen_id")
    df = records.where(cohort_of(sid, cfg) == "proper")
    date = parse_record_date(F.coalesce(*[F.col(c) for c in cfg.visit_date_columns]), cfg)
    session = session_of(F.col("redcap_event_name"), cfg)
    session = F.when(session.isin(list(cfg.sessions)), session)
    return (
        df.where(date.isNotNull())
        .groupBy(session.alias("session"), project_of(sid, cfg).alias("project"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def protocol_violations(records: DataFrame, arms: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Screening rows with their violation fields and the subject's arm; no test is applied."""
    from cohortlens.plans.assignments import attach_arms

    df = records.where(F.col("redcap_event_name") == cfg.screening_event).select(
        "screen_id", *cfg.violation_fields
    )
    return attach_arms(df, arms)
