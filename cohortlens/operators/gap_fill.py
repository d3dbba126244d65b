"""Densify per-subject day series with the days that some subject was seen on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def densify_days(
    df: DataFrame, subject: str, day: str, flag: str = "filled", days: DataFrame | None = None
) -> DataFrame:
    """Add, for each subject, a row for every observed day up to its last day that it lacks.

    The observed days are the distinct ``day`` values over all subjects; days nobody was seen on
    are never added. Added rows carry the subject and day, ``flag`` true, and nulls elsewhere;
    original rows keep their values with ``flag`` false. Null days must be removed beforehand.
    ``days`` (one column named like ``day``) supplies the observed days when ``df`` holds only some
    of the subjects, as when a stream refreshes part of the diary.

    The rows themselves are neither shuffled nor sorted: each subject's set of days is aggregated,
    combined on the map side, and the missing days are exploded from it. Both sets hold distinct
    day numbers, so however many rows a subject has on one day, it costs one element.
    """
    source = df if days is None else days
    observed = source.agg(F.array_sort(F.collect_set(day))).scalar()
    own = df.groupBy(subject).agg(F.collect_set(day).alias("__own"), F.max(day).alias("__last"))
    missed = F.explode(F.array_except(observed, F.col("__own")))
    gaps = own.select(subject, "__last", missed.alias(day)).where(F.col(day) <= F.col("__last"))
    added = gaps.select(
        *[F.col(c) if c in (subject, day) else F.lit(None).cast(df.schema[c].dataType).alias(c) for c in df.columns],
        F.lit(True).alias(flag),
    )
    return df.withColumn(flag, F.lit(False)).unionByName(added)
