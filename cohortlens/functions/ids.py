"""Subject-id expressions: project, site and cohort are encoded in fixed character positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def _lookup(key: Column, pairs) -> Column:
    expr = None
    for code, value in pairs:
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def project_of(screen_id: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Project name from character 1 of the id; null for any other letter or a short id."""
    return _lookup(F.substring(screen_id, 1, 1), cfg.projects)


def site_of(screen_id: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Site name from character 3 of the id; null for any other letter or a short id."""
    return _lookup(F.substring(screen_id, 3, 1), cfg.sites)


def cohort_of(screen_id: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """``pilot`` when character 4 is the pilot digit, else ``proper``; a null id stays null.

    The character is compared as text, so letters in that position never raise.
    """
    return (
        F.when(screen_id.isNull(), F.lit(None).cast("string"))
        .when(F.substring(screen_id, 4, 1) == F.lit(cfg.pilot_digit), F.lit("pilot"))
        .otherwise(F.lit("proper"))
    )


def normalize_subject_id(raw: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Canonical diary subject id: upper-case, hyphens removed, a hyphen before each site letter.

    ``xa001`` becomes ``X-A001`` and ``x-b-901`` becomes ``X-B901``. The result is a fixed point:
    normalizing it again changes nothing. Other characters, white space included, are kept.
    """
    out = F.replace(F.upper(raw), F.lit("-"), F.lit(""))
    for code, _ in cfg.sites:
        out = F.replace(out, F.lit(code), F.lit(f"-{code}"))
    return out
