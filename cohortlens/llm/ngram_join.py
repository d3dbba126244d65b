"""Similarity join of texts on the Jaccard similarity of their five-word windows.

Candidates come from MinHash bands: the number of bands and rows follows from the wanted recall,
only band hashes are shuffled, and texts that share a band meet. Pairs are then verified on their
full sets of windows.

Nothing is ever written per pair. Equal texts are one node with a count. The texts of a band bucket
are compared inside a task, which returns one row per text: the number of its links and a link to
the least text of its group. A bucket beyond ``PART_TEXTS`` or ``PART_BYTES`` is dealt out in parts,
each pair of parts to a task of its own, so a group that holds a large share of all texts is
compared by many tasks and no pair is skipped.

Counting links takes all pairs of a group. Who only needs the classes (:func:`text_classes`) is spared
most of them: the parts of a large bucket are compared each by itself and with the bucket's least text.
That connects nearly all texts of a group, and only those left over are compared with the other parts.

Defined results: null texts count as empty. Equal texts are always linked, empty ones too; other
texts without a word have no link. Ids may be null or repeat; every row is a document of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cohortlens.llm import minhash
from cohortlens.llm.components import connected_components
from cohortlens.llm.text_blocks import WINDOW, text_blocks
from cohortlens.sources.tables import materialize

PART_TEXTS = 1024
PART_BYTES = 8 << 20


def text_key(text_col: str) -> Column:
    """16 bytes that equal texts share."""
    return F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def shared_windows(sets: list[np.ndarray]) -> np.ndarray:
    """For every pair of sets (sorted, distinct hashes), the number of common elements."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    order = np.argsort(column)
    column, owner = column[order], owner[order]
    width = max(64, (1 << 21) // n)
    out = np.zeros((n, n), dtype=np.float32)
    for start in range(0, int(common.sum()), width):
        lo, hi = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), dtype=np.float32)
        part[owner[lo:hi], column[lo:hi] - start] = 1
        out += part @ part.T
    np.fill_diagonal(out, [len(s) for s in sets])
    return out


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member of each member's component, for links ``a[i]``-``b[i]`` among ``n``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _similar_pairs(table: pa.Table, threshold: float, window: int) -> tuple[pa.Table, list[bytes], np.ndarray, np.ndarray]:
    """A task's distinct texts in the order of their keys, and the pairs among them that are similar."""
    table = table.combine_chunks().sort_by("key")
    keys = table["key"].to_pylist()
    once = [i for i, k in enumerate(keys) if not i or k != keys[i - 1]]  # repeated input rows
    table, keys = table.take(once), [keys[i] for i in once]
    sets = []
    for block in text_blocks(table["text"]):
        hashes, bounds = block.windows(window)
        sets += [np.unique(hashes[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
    shared, sizes = shared_windows(sets), np.array([len(s) for s in sets])
    return table, keys, *np.nonzero(np.triu(shared >= (threshold - 1e-9) * (sizes[:, None] + sizes[None, :] - shared), 1))


def _groups(members: DataFrame, threshold: float, window: int) -> DataFrame:
    """Per task (``bucket``, ``low``, ``high``) and text: the least text of its group there."""

    def compare(table: pa.Table) -> pa.Table:
        _, keys, a, b = _similar_pairs(table, threshold, window)
        least = _least_linked(len(keys), a, b)
        used = np.flatnonzero(least != np.arange(len(keys)))
        return pa.table({"key": pa.array([keys[i] for i in used], pa.binary()), "least": pa.array([keys[least[i]] for i in used], pa.binary())})

    return members.groupBy("bucket", "low", "high").applyInArrow(compare, "key binary, least binary")


def _verified_links(members: DataFrame, threshold: float, window: int) -> DataFrame:
    """Per task and text: the copies it is linked to, and the least text of its group there."""

    def compare(table: pa.Table) -> pa.Table:
        table, keys, a, b = _similar_pairs(table, threshold, window)
        low, high, part = (table[c].to_numpy() for c in ("low", "high", "part"))
        met = (part[a] == low[a]) & (part[b] == high[b]) | (part[a] == high[a]) & (part[b] == low[b])
        a, b = a[met], b[met]
        # Texts that share several bands meet several times; the first shared band counts.
        bands = np.array(table["bands"].to_pylist(), dtype=np.int64)
        before = np.zeros(len(a), dtype=bool)
        for k in range(table["band"][0].as_py()):
            before |= bands[a, k] == bands[b, k]
        a, b = a[~before], b[~before]
        copies = table["copies"].to_numpy()
        links = np.bincount(a, weights=copies[b], minlength=len(keys)) + np.bincount(b, weights=copies[a], minlength=len(keys))
        least = _least_linked(len(keys), a, b)
        used = np.flatnonzero(links)
        return pa.table({
            "key": pa.array([keys[i] for i in used], pa.binary()),
            "least": pa.array([keys[least[i]] for i in used], pa.binary()),
            "links": pa.array(links[used].astype(np.int64)),
        })

    return members.groupBy("bucket", "low", "high").applyInArrow(compare, "key binary, least binary, links long")


def _candidates(
    docs: DataFrame, id_col: str, text_col: str, threshold: float, window: int, recall: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All texts with their keys; distinct ones; and the buckets of those that share a band with another.

    ``part`` of ``parts`` deals the texts of a large bucket out at random.
    """
    bands, rows = minhash.choose_bands(threshold, recall)
    hashes = minhash.permutations(bands * rows)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def band_keys(texts: pa.Array) -> pa.Array:
        found = []
        for block in text_blocks(texts):
            keys = minhash.band_hashes(minhash.signatures(block, hashes, window), bands, rows).astype(np.int64)
            has_words = np.diff(block.word_bounds) > 0
            found += [k if full else None for k, full in zip(keys, has_words, strict=True)]
        return pa.array(found, pa.list_(pa.int64()))

    rows_ = docs.select(F.col(id_col).alias("id"), text_key(text_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    nodes = rows_.select("id", "key", F.octet_length("text").alias("size"), band_keys(F.col("text")).alias("bands"))
    nodes = materialize(nodes.groupBy("key").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")
    ))
    in_bands = nodes.select("key", "size", F.posexplode("bands").alias("band", "bucket"))
    buckets = in_bands.groupBy("bucket").agg(
        F.first("band").alias("band"), F.count("*").alias("n"), F.sum("size").alias("bytes"),
        F.min("key").alias("least"), F.bit_xor(F.xxhash64("key")).alias("members"),
    ).where("n > 1")
    # Texts that agree in many bands fill many buckets alike; the first such bucket is enough.
    buckets = buckets.groupBy("n", "bytes", "least", "members").agg(F.min_by("bucket", "band").alias("bucket"))
    parts = F.greatest(F.ceil(F.col("n") / PART_TEXTS), F.ceil(F.col("bytes") / PART_BYTES))
    members = in_bands.join(buckets.select("bucket", parts.alias("parts")), "bucket")
    members = members.withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts")))
    return rows_, nodes, members


def _with_texts(members: DataFrame, rows_: DataFrame) -> DataFrame:
    """``members`` (with ``key`` and ``first_id``) with their text, read from one document that has it."""
    texts = rows_.withColumnRenamed("key", "text_key")
    met = members.join(texts, (F.col("key") == F.col("text_key")) & F.col("first_id").eqNullSafe(F.col("id")))
    return met.drop("text_key", "id", "first_id")


def linked_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, window: int = WINDOW, recall: float = 0.999
) -> DataFrame:
    """One row per distinct text: ``key``, ``class_key``, ``class_id``, ``n_links``, ``first_id``.

    ``class_key`` is shared by texts that are connected by links, ``class_id`` is the least id among
    their documents, and ``n_links`` counts the other documents that each document with this text is
    linked to, copies included. Runs Spark jobs.
    """
    rows_, nodes, members = _candidates(docs, id_col, text_col, threshold, window, recall)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.select(
        "key", "bucket", "band", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    members = members.join(nodes.select("key", "first_id", "copies", "bands"), "key")
    links = materialize(_verified_links(_with_texts(members, rows_), threshold, window))

    classes = connected_components(links.where("key != least"), "key", "least").withColumnsRenamed({"node": "key", "label": "class_key"})
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    out = nodes.select("key", "first_id", "copies").join(classes, "key", "left").join(counts, "key", "left")
    out = materialize(out.select(
        "key", "first_id", F.coalesce("class_key", "key").alias("class_key"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    ))
    ids = out.groupBy("class_key").agg(F.min("first_id").alias("class_id"))
    return out.join(ids, "class_key")


def text_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, window: int = WINDOW, recall: float = 0.999
) -> DataFrame:
    """One row per distinct text: ``key``, ``first_id``, ``class_key`` and ``class_id``, as in :func:`linked_texts`.

    Pairs that are connected already are not compared, so a large group of copies is shuffled about
    once. Runs Spark jobs.
    """
    rows_, nodes, members = _candidates(docs, id_col, text_col, threshold, window, recall)
    members = members.join(nodes.select("key", "first_id"), "key")
    compared = lambda df: _groups(_with_texts(df.select("key", "first_id", "bucket", "low", "high"), rows_), threshold, window)
    parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)

    hubs = members.where("parts > 1").groupBy("bucket").agg(F.min_by(F.struct("key", "first_id"), "key").alias("hub"), F.max("parts").alias("parts"))
    hubs = hubs.select("hub.*", "bucket", F.explode(parts).alias("part"))
    alone = members.select("key", "first_id", "bucket", "part").unionByName(hubs)
    links = materialize(compared(alone.withColumn("low", F.col("part")).withColumn("high", F.col("part"))))
    classes = connected_components(links, "key", "least")

    # Large buckets: texts outside the most frequent class are compared with all of the bucket.
    large = members.where("parts > 1").join(classes.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    sizes = large.groupBy("bucket", "label").agg(F.struct(F.count("*").alias("n"), F.sum("size").alias("bytes"), "label").alias("own"))
    most = sizes.groupBy("bucket").agg(F.max("own").alias("most"), F.sum("own.n").alias("n"), F.sum("own.bytes").alias("bytes"))
    groups = F.greatest(F.ceil((F.col("n") - F.col("most.n")) / PART_TEXTS), F.ceil((F.col("bytes") - F.col("most.bytes")) / PART_BYTES))
    most = most.where("n > most.n").select("bucket", F.col("most.label").alias("most"), F.greatest(groups, F.lit(1)).alias("groups"))
    large = materialize(large.join(most, "bucket"))
    if large.limit(1).count():
        left = large.where("label != most").withColumn("high", F.pmod(F.xxhash64("key", F.lit(2)), F.col("groups")))
        left = left.withColumn("low", F.explode(parts))
        whole = large.withColumn("low", F.col("part")).withColumn("high", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)))
        names = ["key", "first_id", "bucket", "low", "high"]
        more = compared(left.select(*names).unionByName(whole.select(*names)))
        classes = connected_components(links.unionByName(materialize(more)), "key", "least")
    found = nodes.select("key", "first_id").join(classes.withColumnsRenamed({"node": "key", "label": "class_key"}), "key", "left")
    found = materialize(found.withColumn("class_key", F.coalesce("class_key", "key")))
    return found.join(found.groupBy("class_key").agg(F.min("first_id").alias("class_id")), "class_key")


def ngram_jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, window: int = WINDOW, recall: float = 0.999
) -> DataFrame:
    """Per row of ``docs``: its id, ``class_id`` and ``n_links`` as in :func:`linked_texts`."""
    texts = linked_texts(docs, id_col, text_col, threshold, window, recall).select("key", "class_id", "n_links")
    return docs.select(F.col(id_col), text_key(text_col).alias("key")).join(texts, "key").drop("key")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: the one with the least id (of equal ids, one text)."""
    texts = text_classes(docs, id_col, text_col, threshold)
    kept = texts.where(F.col("first_id").eqNullSafe(F.col("class_id"))).groupBy("class_key").agg(
        F.min("key").alias("_key"), F.min("first_id").alias("_id")
    )
    rows = docs.select(F.struct("*").alias("_row"), text_key(text_col).alias("_key"), F.col(id_col).alias("_own"))
    found = rows.join(kept.drop("class_key"), "_key").where(F.col("_own").eqNullSafe(F.col("_id")))
    first = Window.partitionBy("_key").orderBy("_own")
    return found.withColumn("_n", F.row_number().over(first)).where("_n = 1").select("_row.*")
