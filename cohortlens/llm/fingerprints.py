"""MinHash fingerprints of documents, their likeness, and a join of similar documents.

A fingerprint holds the least values of many universal hash functions over a text's five-word
windows, each cut to eight bits. The share of equal positions estimates the Jaccard similarity of
two texts from 128 bytes each. :func:`match_fingerprints` finds similar documents: bands of full
signatures are joined in Spark and the pairs verified on their whole sets of windows.

Defined results: null texts count as empty. Equal texts have equal fingerprints. Texts without a
word are alike among themselves and unlike all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm import minhash
from cohortlens.llm.text_blocks import WINDOW, text_blocks

N_HASHES = 128


def _bytes_of(column: pa.Array) -> np.ndarray:
    """Fingerprints of an Arrow binary column without nulls, one row each."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(len(column), -1)


def fingerprint(text: Column | str, window: int = WINDOW) -> Column:
    """The fingerprint of a text column, ``N_HASHES`` bytes."""
    hashes = minhash.permutations(N_HASHES)

    @F.arrow_udf(T.BinaryType())
    def low_bytes(texts: pa.Array) -> pa.Array:
        found = [np.zeros((0, N_HASHES), dtype=np.uint8)]
        found += [(minhash.signatures(b, hashes, window) * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8) for b in text_blocks(texts)]
        rows = np.concatenate(found)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * N_HASHES
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(rows.tobytes())])

    # Nondeterministic only in name: it keeps the optimizer from fingerprinting again for each use.
    return low_bytes.asNondeterministic()(text)


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    if not len(a):
        return pa.array([], pa.float64())
    agree = (_bytes_of(a) == _bytes_of(b)).mean(axis=1)
    return pa.array(np.maximum(agree - 1 / 256, 0) / (1 - 1 / 256))  # bytes agree by chance once in 256


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints."""
    return _likeness(a, b)


def match_fingerprints(
    wanted: DataFrame, corpus: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8, recall: float = 0.999
) -> DataFrame:
    """Pairs of a ``wanted`` and a ``corpus`` text with a Jaccard similarity of ``threshold`` or more.

    For a stated set of wanted documents against all others. Equal texts are compared once on each
    side and keep their least id: ``wanted_id``, ``corpus_id``, ``jaccard``.
    """
    bands, rows = minhash.choose_bands(threshold, recall)
    hashes = minhash.permutations(bands * rows, seed=21)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def band_keys(texts: pa.Array) -> pa.Array:
        found = [minhash.band_hashes(minhash.signatures(b, hashes), bands, rows).astype(np.int64) for b in text_blocks(texts)]
        return pa.array([row for part in found for row in part], pa.list_(pa.int64()))

    @F.arrow_udf(T.DoubleType())
    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        def sets(texts: pa.Array) -> list[np.ndarray]:
            out = []
            for block in text_blocks(texts):
                found, bounds = block.windows()
                out += [np.unique(found[lo:hi]) for lo, hi in zip(bounds[:-1], bounds[1:], strict=True)]
            return out

        shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in zip(sets(a), sets(b), strict=True)]
        return pa.array([n / (both - n) if both else 1.0 for n, both in shared], pa.float64())

    def side(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).groupBy("text").agg(F.min("id").alias(f"{name}_id"))
        texts = texts.select(f"{name}_id", F.col("text").alias(f"{name}_text"), F.md5("text").alias(f"{name}_key"))
        return texts, texts.select(f"{name}_key", F.explode(band_keys(F.col(f"{name}_text"))).alias("band"))

    (left, left_bands), (right, right_bands) = side(wanted, "wanted"), side(corpus, "corpus")
    pairs = left_bands.join(right_bands, "band").select("wanted_key", "corpus_key").distinct()
    pairs = pairs.join(left, "wanted_key").join(right, "corpus_key")
    found = pairs.select("wanted_id", "corpus_id", jaccard.asNondeterministic()("wanted_text", "corpus_text").alias("jaccard"))
    return found.where(F.col("jaccard") >= threshold - 1e-9)
