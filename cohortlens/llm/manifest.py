"""Merkle manifest of a table: one digest for the whole of it, and a proof for every row.

The rows of each group (say, a language) are the leaves of a hash tree in the order of their key. While
a tree has several nodes, every ``fanout`` consecutive ones are hashed into a node of the next level.
The groups' last nodes are hashed in the same way into the root. A row is proved by its siblings on the
way to the root: :func:`folded_root` recomputes the root from a row's own digest and those siblings.

Every level is a self-join on computed places: each node is sent to the places of its siblings (place
XOR 1 with two nodes to a parent, the other slots of its run otherwise) and joined to the nodes there.
The nodes in slot 0 then know their whole run and emit its parent. Places come from ranges of the
sorted rows, so neither a large group nor the order of all rows ever meets in one task.

Digests are SHA-256; they are hashed as lower-case hexadecimal text and stored as bytes.

Defined results: a null group is a group of its own, before all others. Null keys come first. Rows with
equal keys are ordered by their digest, and each is a leaf. An empty table gives an empty result.
Columns of the input stay, except that those named like a result (``siblings``, ``subroot``, ``root``)
are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortlens.sources.tables import materialize

FANOUT = 8
_HEX = 64
_PATH = "array<struct<slot:int,others:binary>>"
_ROW_BITS = 33  # of the ids that Spark deals out, the lower bits count the rows of a partition


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, as lower-case hexadecimal text."""
    return F.sha2(text, 256)


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row: ``-`` for a null, else the value's length in bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _hex(data: Column | str) -> Column:
    return F.lower(F.hex(data))


def _above(place: str, fanout: int) -> Column:
    return F.floor(F.col(place) / fanout)


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their position within the group from 0, and ``size``, the group's rows.

    ``group`` must have no nulls. Rows are sorted in ranges; the ranges of a group are put in order by
    their numbers of rows alone.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = materialize(ranged.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", _ROW_BITS)
    spans = ranged.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    of_group = Window.partitionBy("_group")
    before = F.sum("_rows").over(of_group.orderBy("_part")) - F.col("_rows")
    spans = spans.select("_group", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(of_group).alias("size"))
    found = ranged.join(spans, (F.col(group) == F.col("_group")) & (part == F.col("_part")))
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_group", "_part", "_at", "_shift")


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes (``tree``, ``place``, ``size``, ``digest``) with ``others``, their siblings from left to right."""
    first = F.col("place") - F.col("place") % fanout
    last = F.least(first + fanout, F.col("size")) - 1
    shifted = F.filter(F.sequence(first, last), lambda place: place != F.col("place"))
    sent = nodes.select(F.col("tree").alias("_tree"), F.explode(shifted).alias("_to"), F.struct("place", "digest").alias("_node"))
    met = nodes.join(sent, (F.col("tree") == F.col("_tree")) & (F.col("place") == F.col("_to")), "left")
    nodes = met.groupBy("tree", "place", "size", "digest").agg(F.array_sort(F.collect_list("_node")).alias("_nodes"))
    others = F.aggregate("_nodes", F.lit(b""), lambda all_, node: F.concat(all_, node["digest"]))
    return nodes.select("tree", "place", "size", "digest", others.alias("others"))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """The next level, from the nodes in slot 0 of every run."""
    whole = digest(F.concat(_hex("digest"), _hex("others")))
    return nodes.where(F.col("place") % fanout == 0).select(
        "tree", _above("place", fanout).alias("place"), F.ceil(F.col("size") / fanout).alias("size"), F.unhex(whole).alias("digest")
    )


def _grow(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes with siblings of each level, from the leaves up, and the last node of each tree.

    The last nodes (``tree``, ``height``, ``digest``) say on which level their tree ends.
    """
    levels, level = [], leaves.select("tree", "place", "size", "digest")
    ends = lambda: level.where("size = 1").select("tree", F.lit(len(levels)).alias("height"), "digest")
    tops = ends()
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(materialize(_with_siblings(level.where("size > 1"), fanout)))
        level = _parents(levels[-1], fanout)
        tops = tops.unionByName(ends())
        most = -(-most // fanout)
    return levels, tops


def _prove(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with ``siblings`` up to the root, given the ``path`` from each tree's last node on.

    Paths grow from the top down, so that a long one is only joined to the few nodes that share it.
    ``tops`` has ``tree``, ``height``, ``path`` and columns that the leaves take over.
    """
    step = F.array(F.struct((F.col("place") % fanout).cast("int").alias("slot"), F.col("others").alias("others")))
    taken = [c for c in tops.columns if c not in ("tree", "height", "path")]

    def ends(height: int) -> DataFrame:
        return tops.where(F.col("height") == height).select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_parent"), "path", *taken)

    paths = ends(len(levels))
    under = lambda: (F.col("tree") == F.col("_tree")) & (_above("place", fanout) == F.col("_parent"))
    for height in range(len(levels) - 1, 0, -1):
        here = levels[height].join(paths, under())
        paths = here.select("_tree", F.col("place").alias("_parent"), F.concat(step, "path").alias("path"), *taken).unionByName(ends(height))
    if not levels:
        return leaves.join(paths, under()).drop("_tree", "_parent").withColumnRenamed("path", "siblings")
    own = levels[0].select(F.col("tree").alias("_own"), F.col("place").alias("_place"), "others")
    met = leaves.join(own, (F.col("tree") == F.col("_own")) & (F.col("place") == F.col("_place")), "left")
    # A leaf that is a whole tree has no siblings of its own.
    met = met.join(paths.unionByName(ends(0)), under())
    siblings = F.when(F.col("others").isNull(), F.col("path")).otherwise(F.concat(step, "path"))
    return met.withColumn("siblings", siblings).drop("_own", "_place", "others", "_tree", "_parent", "path")


def merkle_manifest(rows: DataFrame, digest_col: str, group: str, key: str, fanout: int = FANOUT) -> DataFrame:
    """``rows`` with their proofs.

    ``digest_col`` holds each row's digest as hexadecimal text (see :func:`row_digest`). Added columns:
    ``siblings``, from the row up to the root an array of ``slot`` (the node's place in its run) and
    ``others`` (the digests of the run's other nodes); ``subroot``, the group's digest; ``root``.
    """
    rows = rows.drop("siblings", "subroot", "root")
    # A struct is never null, even if the group in it is.
    leaves = rows.select(F.struct("*").alias("_row"), F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("_key"), F.unhex(digest_col).alias("digest"))
    leaves = materialize(placed(materialize(leaves), "tree", "_key", "digest"))
    levels, subroots = _grow(leaves, fanout)
    # The groups' last nodes are the leaves of one more tree, in the order of their groups.
    subroots = subroots.withColumnsRenamed({"tree": "group", "height": "ends_at"}).withColumn("tree", F.struct(F.lit(0).alias("all")))
    subroots = materialize(placed(subroots, "tree", "group"))
    upper, top = _grow(subroots, fanout)
    top = materialize(top.withColumn("path", F.array().cast(_PATH)))
    root = top.first()
    tops = _prove(subroots, upper, top.drop("digest"), fanout)
    tops = materialize(tops.select(F.col("group").alias("tree"), F.col("ends_at").alias("height"), F.col("digest").alias("_subroot"), F.col("siblings").alias("path")))
    proved = _prove(leaves, levels, tops, fanout)
    return proved.select(
        "_row.*", "siblings", _hex("_subroot").alias("subroot"), F.lit(bytes(root["digest"]).hex() if root else None).cast("string").alias("root")
    )


def proof_text(siblings: Column | str) -> Column:
    """All siblings of a proof as hexadecimal text, from the row up and from left to right."""
    return _hex(F.aggregate(siblings, F.lit(b""), lambda all_, step: F.concat(all_, step["others"])))


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that a row's digest and its proof lead to; equal to the manifest's if the row is unchanged."""

    def parent(node: Column, step: Column) -> Column:
        others, left = _hex(step["others"]), step["slot"] * _HEX
        return digest(F.concat(F.substr(others, F.lit(1), left), node, F.substr(others, left + 1)))

    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, parent)
