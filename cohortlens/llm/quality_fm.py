"""Quality classifier: a factorisation machine over words, structure and metadata.

Features are hashed words (each distinct word once), the structure statistics of the quality rules
as shares, and hashed metadata values. Besides a weight per feature, the model holds a short vector
per feature, and each pair of features adds the product of its vectors. The sum over all pairs comes
from the squares of sums minus the sums of squares, so a text is scored in time linear in its words.

The model is fitted on a bounded sample of labelled texts, chosen by a hash of their id; every text
is scored.

Defined results: a null text counts as empty and is scored on its structure alone. Rows are scored
one by one, so null ids and repeated rows need no special care. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.quality_rules import measure
from cohortlens.llm.text_blocks import TextBlock, segment_sums, text_blocks

BUCKETS = 1 << 15
FACTORS = 8
#: At most about this many labelled texts are fitted on.
SAMPLE_TEXTS = 12_000

STRUCTURE = 8  # features made by _structure()
FEATURES = BUCKETS + STRUCTURE


def _structure(block: TextBlock) -> np.ndarray:
    """Shares and sizes from 0 to about 1 that describe how each text is written."""
    m = {k: v.astype(np.float64) for k, v in measure(block).items()}
    words, lines = np.maximum(m["n_words"], 1), np.maximum(m["n_lines"], 1)
    capitals = block.count((block.data >= ord("A")) & (block.data <= ord("Z")))
    columns = (
        np.log1p(m["n_words"]) / 10,
        np.minimum(m["word_chars"] / words / 10, 2),
        np.minimum(m["n_symbols"] / words, 2),
        m["n_dup_lines"] / lines,
        m["n_repeat_words"] / words,
        m["n_shouts"] / words,
        capitals / np.maximum(m["word_chars"], 1),
        np.minimum(words / lines / 100, 2),
    )
    return np.stack(columns, axis=1)


def _features(texts: pa.Array, metadata: pa.Array | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in one list, and the bounds of each text."""
    numbers, values, counts, row = [], [], [], 0
    for block in text_blocks(texts):
        structure = _structure(block)
        hashes, owner = block.lower_ascii().word_hash, block.word_text
        if metadata is not None:
            found = [(i, hash_name(m)) for i in range(len(block)) for m in metadata[row + i].as_py() or () if m is not None]
            hashes = np.concatenate([hashes, np.array([h for _, h in found], dtype=np.uint64)])
            owner = np.concatenate([owner, np.array([i for i, _ in found], dtype=np.int64)])
        keys = np.unique(owner * BUCKETS + (hashes >> np.uint64(49)).astype(np.int64))
        owner, bucket = keys // BUCKETS, keys % BUCKETS
        n = np.bincount(owner, minlength=len(block))
        # The words of a text together weigh as much as one full structure feature.
        owner = np.concatenate([owner, np.repeat(np.arange(len(block)), STRUCTURE)])
        value = np.concatenate([1 / np.sqrt(n[keys // BUCKETS]), structure.ravel()])
        order = np.argsort(owner, kind="stable")
        numbers.append(np.concatenate([bucket, np.tile(np.arange(BUCKETS, FEATURES), len(block))])[order])
        values.append(value[order])
        counts.append(n + STRUCTURE)
        row += len(block)
    joined = [np.concatenate([np.zeros(0), *x]) for x in (numbers, values, counts)]
    return joined[0].astype(np.int64), joined[1], np.concatenate([[0], np.cumsum(joined[2])]).astype(np.int64)


def hash_name(value: str) -> int:
    """The hash of a metadata value such as ``"host=example.org"``."""
    data = np.frombuffer(b"\x00" + value.encode(), dtype=np.uint8)  # no word begins with this byte
    return int(TextBlock(data, np.array([0, len(data)])).span_hash(np.array([0]), np.array([len(data)]))[0])


@dataclass
class FactorisationMachine:
    """A bias, and for each feature a weight and a vector of factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each text, and the sums of its feature vectors."""
        linear = segment_sums(self.weights[numbers] * values, bounds)
        pairs, sums = np.zeros(len(linear)), np.zeros((len(linear), self.factors.shape[1]))
        for f in range(self.factors.shape[1]):
            part = self.factors[numbers, f] * values
            sums[:, f] = segment_sums(part, bounds)
            pairs += sums[:, f] ** 2 - segment_sums(part * part, bounds)
        return self.bias + linear + pairs / 2, sums


def fit(
    numbers: np.ndarray, values: np.ndarray, bounds: np.ndarray, labels: np.ndarray,
    epochs: int = 12, step: float = 0.05, shrink: float = 1e-4, batch: int = 64, least_steps: int = 600,
) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the log loss, in batches of a fixed order."""
    epochs = max(epochs, least_steps * batch // len(labels))
    draw = np.random.default_rng(8)
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    m = FactorisationMachine(float(np.log(rate / (1 - rate))), np.zeros(FEATURES), draw.normal(0, 0.05, (FEATURES, FACTORS)))
    seen_w, seen_f, seen_b = np.full(FEATURES, 1e-3), np.full((FEATURES, FACTORS), 1e-3), 1e-3
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            n = bounds[rows + 1] - bounds[rows]
            upto = np.cumsum(n)
            at = np.arange(upto[-1]) + np.repeat(bounds[rows] - upto + n, n)
            number, value = numbers[at], values[at]
            z, sums = m.logits(number, value, np.concatenate([[0], upto]))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[rows]) / len(rows)
            e = np.repeat(error, n) * value
            used, where = np.unique(number, return_inverse=True)
            g = np.bincount(where, e) + shrink * m.weights[used]
            slopes = e[:, None] * (np.repeat(sums, n, axis=0) - m.factors[number] * value[:, None])
            gf = np.stack([np.bincount(where, slopes[:, f]) for f in range(FACTORS)], axis=1) + shrink * m.factors[used]
            gb = error.sum()
            seen_w[used] += g * g
            seen_f[used] += gf * gf
            seen_b += gb * gb
            m.weights[used] -= step * g / np.sqrt(seen_w[used])
            m.factors[used] -= step * gf / np.sqrt(seen_f[used])
            m.bias -= step * gb / np.sqrt(seen_b)
    return m


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    metadata: Sequence[str] = (), sample: int = SAMPLE_TEXTS,
) -> FactorisationMachine | None:
    """Fit on texts that ``labels`` marks 1 or 0 in ``label_col``; None if there are none.

    Both labels are sampled alike, so scores are the labels' real odds. Runs Spark jobs.
    """
    labels = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col), F.col(label_col).cast("int").alias("_label"))
    total = labels.count()
    if not total:
        return None
    steps = 1 << 30
    chosen = labels.where(F.pmod(F.xxhash64(id_col, F.lit("quality sample")), F.lit(steps)) < min(steps, steps * sample // total))

    @F.arrow_udf(T.StructType([T.StructField("numbers", T.ArrayType(T.IntegerType())), T.StructField("values", T.ArrayType(T.FloatType()))]))
    def features(texts: pa.Array, names: pa.Array) -> pa.Array:
        numbers, values, bounds = _features(texts, names if metadata else None)
        at = pa.array(bounds.astype(np.int32))
        lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (numbers.astype(np.int32), values.astype(np.float32))]
        return pa.StructArray.from_arrays(lists, ["numbers", "values"])

    # The sample has a bounded number of rows, so the texts need not be shuffled to meet it.
    found = docs.join(F.broadcast(chosen), id_col).select(F.col(id_col).alias("id"), "_label", features(F.col(text_col), _names(metadata)).alias("f"))
    table = found.toArrow().combine_chunks().sort_by("id")
    if not len(table):
        return None
    f = table["f"].combine_chunks()
    numbers, values = f.field("numbers"), f.field("values")
    bounds = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy())])
    return fit(numbers.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(np.float64), bounds, table["_label"].to_numpy())


def _names(metadata: Sequence[str]) -> Column:
    """``name=value`` for each metadata column; null values are left out."""
    return F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in metadata]).cast("array<string>")


def score_quality(docs: DataFrame, model: FactorisationMachine | None, text_col: str = "text", metadata: Sequence[str] = ()) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that a text is marked good."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array, names: pa.Array) -> pa.Array:
        z, _ = model.logits(*_features(texts, names if metadata else None))
        return pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    # Nondeterministic only in name: it keeps the optimizer from scoring again for each use.
    return docs.withColumn("score", score.asNondeterministic()(F.col(text_col), _names(metadata)))
