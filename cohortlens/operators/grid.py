"""Complete a long result over the present row keys and column keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_grid(df: DataFrame, row_keys: list[str], col_keys: list[str], value: str, fill) -> DataFrame:
    """One row per present row-key tuple and present column-key tuple.

    ``df`` holds at most one row per (row keys, column keys). Cells absent from ``df`` take
    ``fill``; a present null stays null. This is the long form of a pivot whose absent cells are
    filled, and needs no cross join: each row-key group gathers its own cells (at most one per
    column key), and the set of column keys, which is small by design (arms, severity levels), is
    carried to every task as one scalar value and exploded.
    """
    ck = F.struct(*[F.col(c) for c in col_keys])
    present = df.agg(F.array_sort(F.collect_set(ck)).alias("k")).scalar()
    cells = df.groupBy(*row_keys).agg(
        F.map_from_entries(F.collect_list(F.struct(ck, F.struct(F.col(value).alias("v"))))).alias("__cells")
    )
    out = cells.select(*row_keys, "__cells", F.explode(present).alias("__ck"))
    got = F.try_element_at(F.col("__cells"), F.col("__ck"))
    val = F.when(got.isNull(), F.lit(fill)).otherwise(got["v"])
    return out.select(
        *row_keys,
        *[F.col("__ck")[c].alias(c) for c in col_keys],
        val.cast(df.schema[value].dataType).alias(value),
    )
