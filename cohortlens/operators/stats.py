"""Grouped mean, median and interquartile range in long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summary_stats(df: DataFrame, group_cols: list[str], value_cols: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """Per group and value column: ``<c>_mean``, ``<c>_median`` and ``<c>_IQR`` of non-null values.

    Output columns are the group columns, ``name`` and ``value``. Quantiles interpolate linearly
    between order statistics. Exact quantiles keep each group's distinct values with their counts,
    merged across tasks; pass ``approx_accuracy`` to use a bounded-memory sketch instead. A group
    whose values are all null gets null statistics.
    """
    aggs = []
    for c in value_cols:
        v = F.col(c).cast("double")
        if approx_accuracy is None:
            q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        else:
            q = F.percentile_approx(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), approx_accuracy)
        aggs += [F.avg(v).alias(f"{c}__mean"), q.alias(f"{c}__q")]
    s = df.groupBy(*group_cols).agg(*aggs)
    stacked = []
    for c in value_cols:
        q = F.col(f"{c}__q")
        stacked += [
            F.struct(F.lit(f"{c}_mean").alias("name"), F.col(f"{c}__mean").alias("value")),
            F.struct(F.lit(f"{c}_median").alias("name"), q[1].alias("value")),
            F.struct(F.lit(f"{c}_IQR").alias("name"), (q[2] - q[0]).alias("value")),
        ]
    return s.select(*group_cols, F.inline(F.array(*stacked)))
