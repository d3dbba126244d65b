"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed character n-grams. Document
frequencies cover every training text. The weights are then fitted on a bounded sample of them with
follow-the-regularised-leader steps under an elastic-net penalty, which leaves the weights of most
n-grams at exactly zero, and a temperature fitted on texts left out of those steps makes the
probabilities match how often the model is right.

Defined results: a null text, or one without a letter, is ``und`` with score 0. Rows are scored one
by one, so repeated rows and null ids need no special care. Training rows with a null language are
ignored. Without any training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text_blocks import BLOCK_BYTES, TextBlock, mix, text_blocks

UNDETERMINED = "und"
#: N-grams of one to three characters share this many hash buckets.
BUCKETS = 1 << 15
MAX_N = 3
#: Training texts per language that the weights are fitted on, chosen by a hash of the text.
SAMPLE_PER_LANGUAGE = 1500

_FOLDED = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x600)], dtype=np.uint64)
_FOLDED[[*range(0x09, 0x0E)]] = 0x20
_FOLDED[ord("0") : ord("9") + 1] = ord("0")


def _characters(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block, letters in lower case and digits alike, and the bounds of each text."""
    at = np.flatnonzero(block.is_char_start)
    lead = block.data[at].astype(np.uint64)
    wide = np.flatnonzero(lead >= 0xC0)
    tail = np.concatenate([block.data, np.zeros(3, dtype=np.uint8)]).astype(np.uint64)
    first, pos = lead[wide], at[wide]
    low = [tail[pos + k] & np.uint64(0x3F) for k in (1, 2, 3)]
    six = np.uint64(6)
    two = (first & np.uint64(0x1F)) << six | low[0]
    three = ((first & np.uint64(0x0F)) << six | low[0]) << six | low[1]
    four = (((first & np.uint64(0x07)) << six | low[0]) << six | low[1]) << six | low[2]
    lead[wide] = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
    known = lead < len(_FOLDED)
    lead[known] = _FOLDED[lead[known]]
    return lead, np.searchsorted(at, block.offsets)


def _grams(chars: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams that start at each character, one array for each length."""
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    grams, h = [], np.zeros(len(chars), dtype=np.uint64)
    for n in range(MAX_N):
        h = h[: len(chars) - n] * np.uint64(0x100000001B3) + chars[n:] + np.uint64(n + 1)
        grams.append((mix(h) >> shift).astype(np.int32))
    return grams


def _part_counts(data: np.ndarray, lo: int) -> np.ndarray:
    """How often each bucket occurs among the n-grams that start in a part of a long text."""
    part = data[lo : lo + BLOCK_BYTES + 4 * MAX_N]  # with the characters that its last n-grams end in
    begins = np.flatnonzero((part & 0xC0) != 0x80)
    if not len(begins):
        return np.zeros(BUCKETS, dtype=np.int64)
    own, part = np.count_nonzero(begins < BLOCK_BYTES), part[begins[0] :]
    chars, _ = _characters(TextBlock(part, np.array([0, len(part)])))
    return np.bincount(np.concatenate([g[:own] for g in _grams(chars)]), minlength=BUCKETS)


def ngram_counts(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text of a block, the n-gram buckets that occur in it and how often."""
    if len(block) == 1 and len(block.data) > BLOCK_BYTES:
        found = sum(_part_counts(block.data, lo) for lo in range(0, len(block.data), BLOCK_BYTES))
        used = np.flatnonzero(found)
        yield used, found[used]
        return
    chars, bounds = _characters(block)
    grams = _grams(chars)
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        found = np.bincount(np.concatenate([g[lo : max(hi - n, lo)] for n, g in enumerate(grams)]), minlength=BUCKETS)
        used = np.flatnonzero(found)
        yield used, found[used]


@dataclass
class LanguageModel:
    """Fitted weights: ``weights[bucket, language]``, with ``idf`` per bucket."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return tfidf(self.idf, used, counts)

    def probabilities(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        z = (self.vector(used, counts) @ self.weights[used] + self.bias) / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()


def tfidf(idf: np.ndarray, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """TF-IDF weights of one text's buckets, with Euclidean length 1."""
    x = np.log1p(counts) * idf[used]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


def document_frequencies(docs: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """How many texts hold each n-gram bucket, over all rows, and the number of rows."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                seen[BUCKETS] += len(block)
                for used, _ in ngram_counts(block):
                    seen[used] += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(seen[at])], names=["bucket", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(per_task, "bucket int, n long")
    out = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS + 1 rows
        out[row["bucket"]] = row["n"]
    return out[:BUCKETS], int(out[BUCKETS])


def _sample(docs: DataFrame, text_col: str, lang_col: str, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """N-gram counts of about ``per_language`` texts of each language, in a fixed order."""

    @F.arrow_udf(T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("used", "counts")]))
    def features(texts: pa.Array) -> pa.Array:
        found = [f for block in text_blocks(texts) for f in ngram_counts(block)]
        lists = [pa.array([f[k].astype(np.int32) for f in found], pa.list_(pa.int32())) for k in (0, 1)]
        return pa.StructArray.from_arrays(lists, ["used", "counts"])

    totals = {r["lang"]: r["n"] for r in docs.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not totals:
        return []
    steps = 1 << 30
    limit = F.create_map(*[x for lang, n in totals.items() for x in (F.lit(lang), F.lit(min(steps, steps * per_language // n)))])
    draw = F.xxhash64(F.col(text_col), F.lit("language sample"))
    chosen = docs.where(F.pmod(draw, F.lit(steps)) < limit[F.col(lang_col)])
    table = chosen.select(F.col(lang_col).alias("lang"), draw.alias("draw"), features(F.col(text_col)).alias("f")).toArrow()
    table = table.sort_by([("draw", "ascending"), ("lang", "ascending")])
    f = table["f"].combine_chunks()
    used, counts = f.field("used"), f.field("counts")
    return [(lang, used[i].values.to_numpy(), counts[i].values.to_numpy()) for i, lang in enumerate(table["lang"].to_pylist())]


def fit_weights(
    rows: list[tuple[int, np.ndarray, np.ndarray]],
    languages: int,
    epochs: int = 3,
    step: float = 1.0,
    l1: float = 0.2,
    l2: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader over (language, buckets, values) rows; weights and bias.

    ``l1`` zeroes weights whose evidence stays small, ``l2`` shrinks the others.
    """
    z, n = (np.zeros((BUCKETS + 1, languages)) for _ in range(2))  # the last row is the bias

    def weights(at: np.ndarray) -> np.ndarray:
        lead, root = z[at], np.sqrt(n[at])
        return np.where(np.abs(lead) > l1, -(lead - np.sign(lead) * l1) / ((1.0 + root) / step + l2), 0.0)

    for _ in range(epochs):
        for lang, used, x in rows:
            at, values = np.append(used, BUCKETS), np.append(x, 1.0)
            w = weights(at)
            p = values @ w
            p = np.exp(p - p.max())
            p /= p.sum()
            p[lang] -= 1.0
            g = values[:, None] * p
            before = n[at]
            n[at] = before + g * g
            z[at] += g - (np.sqrt(n[at]) - np.sqrt(before)) / step * w
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1].astype(np.float32), w[-1].astype(np.float32)


def fit_temperature(logits: np.ndarray, truth: np.ndarray) -> float:
    """The divisor of the logits under which the true languages are likeliest."""
    if not len(logits):
        return 1.0
    choices = np.exp(np.linspace(np.log(0.02), np.log(5.0), 120))

    def loss(t: float) -> float:
        z = logits / t
        top = z.max(axis=1, keepdims=True)
        return float((np.log(np.exp(z - top).sum(axis=1)) + top[:, 0] - z[np.arange(len(z)), truth]).mean())

    return float(min(choices, key=loss))


def train_language_model(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageModel | None:
    """Fit a model on rows with a text and a language; None if there are none. Runs Spark jobs."""
    docs = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    frequencies, total = document_frequencies(docs, text_col)
    rows = _sample(docs, text_col, lang_col, per_language)
    if not rows:
        return None
    idf = np.log((1 + total) / (1 + frequencies)).astype(np.float32) + np.float32(0.01)
    languages = sorted({lang for lang, _, _ in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    vectors = [(number[lang], used, tfidf(idf, used, counts)) for lang, used, counts in rows]
    fold = np.arange(len(vectors)) % 5 == 4  # left out of the steps, for the temperature
    weights, bias = fit_weights([v for v, out in zip(vectors, fold, strict=True) if not out], len(languages))
    left_out = [v for v, out in zip(vectors, fold, strict=True) if out]
    logits = np.array([x @ weights[used] + bias for _, used, x in left_out])
    return LanguageModel(languages, idf, weights, bias, fit_temperature(logits, np.array([v[0] for v in left_out])))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language."""
    result = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for block in text_blocks(texts):
            for used, counts in ngram_counts(block):
                if not len(used):  # no character
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                p = model.probabilities(used, counts)
                names.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return docs.withColumn("lang_pred", unknown["lang_pred"]).withColumn("score", unknown["score"])
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    # Nondeterministic only in name: it keeps the optimizer from predicting again for each use.
    out = docs.withColumn("_predicted", predict.asNondeterministic()(F.col(text_col)))
    out = out.withColumn("_predicted", F.when(has_letter, F.col("_predicted")).otherwise(unknown))
    return out.withColumn("lang_pred", F.col("_predicted.lang_pred")).withColumn("score", F.col("_predicted.score")).drop("_predicted")


def known_language_filter(docs: DataFrame, model: LanguageModel | None, min_score: float = 0.35, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language the model knows with at least ``min_score``."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("_text"))
    found = identify_language(rows, model, "_text")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("_row.*")
