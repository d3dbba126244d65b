"""Keep the rows of each group that reach the group maximum, ties included."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_group_max(
    df: DataFrame,
    keys: list[str],
    order: dict[str, Column],
    drop_group: Callable[[dict[str, Column]], Column] | None = None,
) -> DataFrame:
    """Rows whose ``order`` values equal the group's lexicographic maximum; all exact ties stay.

    ``keys`` group the rows, a null key forming its own group. ``order`` maps names to the
    expressions compared, most significant first. ``drop_group`` receives the winning values as
    columns and returns true for groups to drop entirely.

    The rows are ranked within their group, and Spark drops those that a better one beats before it
    shuffles them too. So a group holding a large share of the rows arrives as the best rows of each
    task, and ``df`` is computed once.
    """
    ranked = df.withColumns({f"__o_{n}": e for n, e in order.items()})
    best_first = Window.partitionBy(*keys).orderBy(*[F.desc(f"__o_{n}") for n in order])
    best = ranked.withColumn("__rank", F.rank().over(best_first)).where(F.col("__rank") == 1)
    if drop_group is not None:
        best = best.where(~drop_group({n: F.col(f"__o_{n}") for n in order}))
    return best.select(*df.columns)
