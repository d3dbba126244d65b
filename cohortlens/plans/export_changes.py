"""Audit trail between two exports of a table: records added or removed, and every changed cell."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.tables import materialize

RECORD_KEYS = ("screen_id", "redcap_event_name", "redcap_repeat_instance")


def _fingerprint(columns: list[str]) -> Column:
    """128 bits that tell different rows apart; nulls are marked, as the hash function skips them."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("h1"), F.xxhash64(*reversed(columns), nulls).alias("h2"))


def export_changes(older: DataFrame, newer: DataFrame, keys: tuple[str, ...] = RECORD_KEYS) -> DataFrame:
    """Changes that turn ``older`` into ``newer``, as rows of keys, ``change``, ``column_name`` and values.

    ``change`` is ``added``, ``removed`` or ``changed``. Added and removed records have a row without a
    column name, then one per filled cell; changed ones a row per differing cell. Values are text.
    Repeated rows of an export count once. A record of which an export has several different rows is
    ``ambiguous``: it gets a single row, or none if both exports have the same rows.

    Rows are compared by fingerprint first. Only those of records that differ are brought together
    with their cells, so the effort beyond reading follows the changes and not the exports.
    """
    cells = [c for c in older.columns if c not in keys]
    both = older.withColumn("_new", F.lit(0)).unionByName(newer.withColumn("_new", F.lit(1)), allowMissingColumns=True)
    rows = both.groupBy(*keys, _fingerprint(cells).alias("_row")).agg(F.min("_new").alias("_first"), F.max("_new").alias("_last"))
    old, new = F.col("_first") == 0, F.col("_last") == 1
    records = rows.groupBy(*keys).agg(F.count_if(old).alias("_olds"), F.count_if(new).alias("_news"), F.count_if(old & new).alias("_same"))
    records = records.where((F.col("_olds") > F.col("_same")) | (F.col("_news") > F.col("_same")))
    change = F.when((F.col("_olds") > 1) | (F.col("_news") > 1), "ambiguous").when(F.col("_olds") == 0, "added").when(F.col("_news") == 0, "removed")
    records = materialize(records.select(*[F.col(k).alias(f"_{k}") for k in keys], change.otherwise("changed").alias("change")))

    nothing = F.lit(None).cast("string")
    same_record = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    affected = both.join(records.where("change != 'ambiguous'"), same_record).select(*keys, "change", "_new", F.struct(*cells).alias("_cells"))
    whole = affected.groupBy(*keys, "change").agg(
        F.any_value(F.when(F.col("_new") == 0, F.col("_cells")), ignoreNulls=True).alias("_old"),
        F.any_value(F.when(F.col("_new") == 1, F.col("_cells")), ignoreNulls=True).alias("_now"),
    )
    entry = lambda name, before, after: F.struct(name.alias("column_name"), before.alias("old_value"), after.alias("new_value"))
    pairs = F.array(*[entry(F.lit(c), F.col(f"_old.{c}").cast("string"), F.col(f"_now.{c}").cast("string")) for c in cells])
    differing = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    record = F.when(F.col("change") != "changed", F.array(entry(nothing, nothing, nothing))).otherwise(F.array().cast("array<struct<column_name:string,old_value:string,new_value:string>>"))
    known = whole.select(*keys, "change", F.inline(F.concat(record, differing)))
    unclear = records.where("change = 'ambiguous'").select(
        *[F.col(f"_{k}").alias(k) for k in keys], "change", nothing.alias("column_name"), nothing.alias("old_value"), nothing.alias("new_value")
    )
    return known.unionByName(unclear)
