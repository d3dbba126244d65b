"""Fill nulls within a group from neighbouring rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PLACE = "__place"


def _filled(col: str, part, direction: str) -> Column:
    # Both ways the frame only grows, so each row costs the same however large its group is.
    seen = (Window.unboundedPreceding, 0)
    down = F.last(F.col(col), ignorenulls=True).over(Window.partitionBy(*part).orderBy(_PLACE).rowsBetween(*seen))
    up = F.last(F.col(col), ignorenulls=True).over(Window.partitionBy(*part).orderBy(F.desc(_PLACE)).rowsBetween(*seen))
    if direction == "updown":
        return F.coalesce(up, down)
    if direction == "downup":
        return F.coalesce(down, up)
    if direction == "down":
        return down
    if direction == "up":
        return up
    raise ValueError(f"unknown fill direction {direction!r}")


def fill_within(df: DataFrame, part, order, cols, direction: str = "updown", suffix: str = "") -> DataFrame:
    """Fill nulls of ``cols`` within each ``part`` group in ``order``.

    ``updown`` takes the next non-null value, else the previous one; ``downup`` the previous, else
    the next. With a ``suffix`` the filled values go to new columns and the originals stay.
    """
    placed = df.withColumn(_PLACE, F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
    return placed.withColumns({f"{c}{suffix}": _filled(c, part, direction) for c in cols}).drop(_PLACE)
