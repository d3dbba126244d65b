"""Vectors compressed to a few bytes: one codebook entry for each part of a vector.

Every component ``x`` becomes the integer ``floor(scale * x)``, and each vector is cut into equal
parts. A part's codebook starts with that part of the vectors of least id and is refined in rounds:
every vector picks its nearest entry, and each entry moves to the rounded-down mean of its vectors.

All of this is integer arithmetic, so the result depends neither on the machine nor on how rows are
dealt out. The distances still come from floating-point matrix products, which are much faster: the
integers are split into limbs so small that every product sum stays below 2**53 and is exact, and the
products are put together again in 64-bit integers.

Defined results: rows are left out if their vector is null, holds a null, infinite or NaN component, or
has another length than the vector of the least id. Null ids come last; of equal ids, the lesser vector
comes first. Scaled components beyond ``component_limit`` count as that limit, so no distance
overflows; a sum per label that does is null. An empty table gives an empty result. Clashing extra
columns are not touched: results hold the columns named in the functions only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.sources.tables import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Vectors compared at a time.
BLOCK_ROWS = 2048
#: Sums of more keys than this are joined by a shuffle, except those of keys with this many rows.
BROADCAST_KEYS = COMMON_ROWS = 100_000


def component_limit(dimensions: int) -> int:
    """The largest scaled component for which a squared distance always fits 64 bits."""
    return 1 << (61 - dimensions.bit_length()) // 2


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products ``a[..., i, :] @ b[..., :, j]`` by floating-point ones, exact modulo 2**64."""
    bits = (53 - a.shape[-1].bit_length()) // 2

    def limbs(x: np.ndarray) -> list[np.ndarray]:
        out = []
        while x.size and max(int(x.max()), -int(x.min())) >> bits:
            out.append((x & ((1 << bits) - 1)).astype(np.float64))
            x = x >> bits
        return [*out, x.astype(np.float64)]

    total = np.zeros((*a.shape[:-1], b.shape[-1]), dtype=np.int64)
    right = limbs(b)
    for i, left in enumerate(limbs(a)):
        for j, other in enumerate(right):
            total += (left @ other).astype(np.int64) << bits * (i + j)
    return total


def nearest_entries(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``vectors`` [part, row, component] the first nearest entry of ``books`` [part, entry, component].

    Returns the entries' indexes and squared distances, both [part, row].
    """
    distances = (books * books).sum(axis=2)[:, None, :] - 2 * exact_products(vectors, books.transpose(0, 2, 1))
    best = distances.argmin(axis=2)
    return best, np.take_along_axis(distances, best[:, :, None], axis=2)[:, :, 0] + (vectors * vectors).sum(axis=2)


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has a value in every component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return rows.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(vector_col, finite))


def _integers(column: pa.Array, dimensions: int, parts: int, scale: float) -> Iterator[np.ndarray]:
    """Blocks of an Arrow list column without nulls as integers [part, row, component]."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    limit = component_limit(dimensions)
    for lo in range(0, len(values), BLOCK_ROWS):
        scaled = np.clip(np.floor(values[lo : lo + BLOCK_ROWS].astype(np.float64) * scale), -limit, limit)
        yield scaled.astype(np.int64).reshape(len(scaled), parts, -1).transpose(1, 0, 2)


def train_codebooks(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
    rounds: int = ROUNDS, scale: float = SCALE,
) -> np.ndarray | None:
    """Codebooks [part, entry, component] fitted to all usable vectors; None if there are none.

    Only the first entries and, each round, a count and a sum per entry and component reach the driver.
    """
    usable = usable_vectors(rows, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    least = [r["vector"] for r in usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not least:
        return None
    size = len(least[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components do not fall into {parts} equal parts")
    vectors = usable.where(F.size("vector") == size).select("vector")
    first = pa.array([v for v in least if len(v) == size], pa.list_(pa.float64()))
    books = next(_integers(first, size, parts, scale))
    if len(first) < len(least):  # other lengths among the least ids: look further
        found = usable.where(F.size("vector") == size).orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
        books = next(_integers(pa.array([r["vector"] for r in found], pa.list_(pa.float64())), size, parts, scale))
    width = size // parts

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            """For each part and entry, the number of its vectors and their sum per component."""
            total = np.zeros((width + 1, parts * books.shape[1]), dtype=np.int64)
            for batch in batches:
                for block in _integers(batch.column(0), size, parts, scale):
                    best, _ = nearest_entries(block, books)
                    slot = (best + np.arange(parts)[:, None] * books.shape[1]).ravel()
                    total[0] += np.bincount(slot, minlength=total.shape[1])
                    for k in range(width):  # sums of a block stay far below 2**53
                        total[k + 1] += np.bincount(slot, weights=block[:, :, k].ravel(), minlength=total.shape[1]).astype(np.int64)
            used = np.flatnonzero(total.ravel())
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["slot", "total"])

        counted = vectors.mapInArrow(sums, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).collect()
        total = np.zeros((width + 1) * parts * books.shape[1], dtype=np.int64)
        total[[r["slot"] for r in counted]] = [r["total"] for r in counted]
        total = total.reshape(width + 1, parts, -1).transpose(1, 2, 0)
        n = total[:, :, :1]
        books = np.where(n > 0, total[:, :, 1:] // np.maximum(n, 1), books)
    return books


def vector_code(vector: Column | str, books: np.ndarray, scale: float = SCALE) -> Column:
    """``code`` (an entry per part, two hexadecimal digits each) and ``error`` (the squared distance)."""
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code has two digits per part, for 256 entries at most")
    digits = np.array([f"{i:02x}" for i in range(256)], dtype="S2")

    @F.arrow_udf(T.StructType([T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]))
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = [], []
        for block in _integers(column, parts * width, parts, scale):
            best, distance = nearest_entries(block, books)
            codes += np.ascontiguousarray(digits[best.T]).view(f"S{2 * parts}").ravel().astype(str).tolist()
            errors += distance.sum(axis=0).tolist()
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(errors, pa.int64())], names=["code", "error"])

    return encode.asNondeterministic()(vector)


def encode_vectors(
    rows: DataFrame, books: np.ndarray | None, vector_col: str = "embedding", keep: tuple[str, ...] = ("vec_id", "label"), scale: float = SCALE
) -> DataFrame:
    """``keep`` with ``code`` and ``error`` of every usable vector as long as the codebooks' ones."""
    if books is None:
        return rows.limit(0).select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    fits = usable_vectors(rows, vector_col).where(F.size(vector_col) == books.shape[0] * books.shape[2])
    return fits.select(*keep, vector_code(F.col(vector_col), books, scale).alias("_coded")).select(*keep, "_coded.code", "_coded.error")


def codebooks_digest(books: np.ndarray | None) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, [] if books is None else books.ravel().tolist())).encode()).hexdigest()


def with_key_sum(rows: DataFrame, key: str, value: str, name: str, most_keys: int = BROADCAST_KEYS, common: int = COMMON_ROWS) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of equal ``key``, nulls together.

    Sums go to every task while they are few. If there are many keys, that holds for the sums of
    common keys only, and the other rows are joined by a shuffle in which no key is large.
    """
    sums = materialize(rows.groupBy(F.col(key).alias("_key")).agg(F.try_sum(value).alias(name), F.count("*").alias("_n")))
    same = F.col(key).eqNullSafe(F.col("_key"))
    if sums.count() <= most_keys:
        return rows.join(F.broadcast(sums), same).drop("_key", "_n")
    joined = rows.join(F.broadcast(sums.where(F.col("_n") > common)), same, "left")
    rare = joined.where(F.col("_n").isNull()).select(*rows.columns).join(sums.where(F.col("_n") <= common), same)
    return joined.where(F.col("_n").isNotNull()).unionByName(rare).drop("_key", "_n")
