"""Ordered levels: sessions, study weeks and reporting bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig


def session_of(event: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Session name: the event name with every arm suffix removed."""
    return F.replace(event, F.lit(cfg.arm_suffix), F.lit(""))


def ordinal_of(value: Column, levels) -> Column:
    """1-based position of ``value`` in ``levels``; null for an unlisted value or null."""
    pos = F.array_position(F.array(*[F.lit(x) for x in levels]), value)
    return F.nullif(pos, F.lit(0)).cast("int")


def _map_values(value: Column, pairs) -> Column:
    """The value paired with ``value``, else null. A map names ``value`` once, so a costly one is computed once."""
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in pairs for x in pair]), value)


def visit_week_bin(session: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Four-week reporting bin of a visit session; null for unbinned sessions."""
    return _map_values(session, cfg.week_bins())


def diary_week_bin(week: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Four-week reporting bin of a diary week label; null for any other week."""
    return _map_values(week, cfg.diary_week_bins())


def study_week(daynumber: Column, day_ex: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Study week label from the day relative to the randomization call.

    Days 1 to 112 after the anchor are ``week01`` to ``week16``. Earlier or same-day rows on diary
    days 2 to 8 form the baseline ``week0``. Everything else, later days included, has no week.
    """
    last = 7 * cfg.diary_weeks
    lo, hi = cfg.baseline_days
    # A lookup, as formatting text for each of many rows is slow.
    labels = F.array(*[F.lit(f"week{week:02d}") for week in range(1, cfg.diary_weeks + 1)])
    return (
        F.when(day_ex.between(1, last), F.get(labels, F.floor((day_ex - 1) / F.lit(7)).cast("int")))
        .when((day_ex <= 0) & daynumber.between(lo, hi), F.lit("week0"))
    )
