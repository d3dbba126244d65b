"""Completion of the case-report forms per site and event."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import project_of, site_of

RECORD_KEYS = ("screen_id", "redcap_event_name", "redcap_repeat_instance")


def filled_forms(records: DataFrame) -> DataFrame:
    """Per record, ``filled``: every form prefix under which some row of it has a value.

    A field belongs to all forms whose name, with an underscore, it begins with; the subject id to none.
    """
    fields: dict[str, list[str]] = {}
    for column in records.columns:
        parts = column.split("_")
        for n in range(1, len(parts) if column != "screen_id" else 0):
            fields.setdefault("_".join(parts[:n]), []).append(column)
    has_value = {form: reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in own]) for form, own in fields.items()}
    forms = list(fields)
    flags = records.groupBy(*RECORD_KEYS).agg(*[F.bool_or(has_value[f]).alias(f"f{i}") for i, f in enumerate(forms)])
    return flags.select(*RECORD_KEYS, F.array_compact(F.array(*[F.when(F.col(f"f{i}"), f) for i, f in enumerate(forms)])).alias("filled"))


def form_completion(form_status: DataFrame, records: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Forms counted by project, site, event and form name, by what their status says.

    ``left_empty`` counts forms that were opened although no field of theirs holds a value, which the
    status alone does not tell.
    """
    filled = filled_forms(records).withColumnsRenamed({k: f"_{k}" for k in RECORD_KEYS})
    met = form_status.join(filled, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in RECORD_KEYS], "left")
    status, has_value = F.col("form_status"), F.coalesce(F.array_contains("filled", F.col("form_name")), F.lit(False))
    return met.groupBy(
        project_of(F.col("screen_id"), cfg).alias("project"), site_of(F.col("screen_id"), cfg).alias("site"), "redcap_event_name", "form_name"
    ).agg(
        F.count("*").alias("n_forms"), F.count_if(status.isNull()).alias("never_opened"), F.count_if(status == 0).alias("incomplete"),
        F.count_if(status == 1).alias("unverified"), F.count_if(status == 2).alias("complete"),
        F.count_if(status.isNotNull() & ~has_value).alias("left_empty"),
    )
