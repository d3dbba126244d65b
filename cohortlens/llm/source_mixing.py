"""Mixing sources to target weights without sorting.

Every document draws a fixed hash. A source's share is reached by taking all of its documents a
whole number of times and, for the rest of its budget, those whose hash lies below a threshold. The
threshold comes from histograms: tokens are summed by source and hash bucket, the bucket in which
the budget runs out is found, and only that bucket is split further. Budgets nest: a smaller one
takes a subset of what a larger one takes. Built-in expressions only; no document is ever sorted.

Defined results: a null source is a source of its own, null texts have size 0 and are never taken.
Documents whose id and text are both equal draw the same hash and are taken alike. The table of
sources is ordered in one task, so sources are meant to be named collections, not single hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.sources.tables import materialize

#: Words are runs without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Hashes have this many bits; each histogram splits a bucket by LEVEL_BITS of them.
HASH_BITS, LEVEL_BITS, LEVELS = 60, 12, 3
MAX_COPIES = 3
#: Plans of more sources than this (a few megabytes) are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(id_col: str, text_col: str) -> Column:
    """The hash that decides about a document, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: how much of the mix each source should be.

    Sources in code point order, null last, take the weights in turn. Together the targets equal all
    sizes. No target exceeds ``max_copies`` times its source; what that leaves over goes to the
    other sources by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sized = sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    sized = sized.withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    # Sources reach their limit in the order of limit over weight. If those before a source are at
    # theirs, the others share the rest at this level; the highest level is the one that holds.
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max("level").over(everything)
    return sized.withColumn("level", rest / others).withColumn("target", F.least("most", level * F.col("weight"))).select(
        "source", "source_size", "target"
    )


def mixing_plan(sized: DataFrame, weights: Sequence[float], max_copies: int = MAX_COPIES) -> DataFrame:
    """How often to take the documents of each source, from rows of ``source``, ``size``, ``draw``.

    One row per source: ``source_size``, ``target``, ``copies`` (of every document) and ``limit``
    (documents with ``draw`` below it are taken once more).
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, max_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = plan.withColumn("copies", whole.cast("long"))
    plan = materialize(plan.withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("bucket", F.lit(0).cast("long")))
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        known = plan.select(F.col("source").alias("s"), F.col("bucket").alias("inside"), "budget")
        at = F.shiftright("draw", shift)
        rows = sized.join(known, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("draw", shift + LEVEL_BITS) == F.col("inside")))
        cells = rows.groupBy("s", "budget", at.alias("cell")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("s").orderBy("cell"))
        cells = cells.withColumn("below", upto - F.col("size"))
        ends = cells.where("below <= budget").groupBy("s").agg(F.max_by(F.struct("cell", "below", "size"), "cell").alias("end"))
        joined = plan.join(ends, F.col("source").eqNullSafe(F.col("s")), "left")
        bucket, left = F.coalesce("end.cell", F.shiftleft("bucket", LEVEL_BITS)), F.col("budget") - F.coalesce("end.below", F.lit(0))
        if level == LEVELS:  # the last bucket is taken whole if that comes nearer to the budget
            bucket = bucket + F.when(2 * left >= F.col("end.size"), 1).otherwise(0)
        plan = materialize(joined.select("source", "source_size", "target", "copies", left.alias("budget"), bucket.alias("bucket")))
    return plan.select("source", "source_size", "target", "copies", F.shiftleft("bucket", HASH_BITS - LEVELS * LEVEL_BITS).alias("limit"))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with ``source`` and ``draw``, each with its source's plan and ``n_copies`` to take."""
    plan = plan.withColumnRenamed("source", "_source")
    # Sent to every task, the plan spares the rows a shuffle by source, whose largest may be huge.
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    found = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    return found.withColumn("n_copies", F.col("copies") + F.when(F.col("draw") < F.col("limit"), 1).otherwise(0)).drop("_source", "copies", "limit")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The narrow rows that a mix is planned on: id, ``source``, ``size`` in words, ``draw``."""
    return docs.select(id_col, F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), draw(id_col, text_col).alias("draw"))


def mix_documents(
    docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """``docs`` mixed to the weights: rows are left out or repeated, their columns stay."""
    plan = mixing_plan(materialize(sized_documents(docs, id_col, text_col, source_col)), weights)
    rows = docs.select(F.struct("*").alias("_row"), F.col(source_col).alias("source"), draw(id_col, text_col).alias("draw"), F.col(text_col).isNotNull().alias("_full"))
    taken = with_copies(rows, plan).where("_full and n_copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_copies")))).select("_row.*")
