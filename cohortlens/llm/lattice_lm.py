"""Log-likelihood of texts under a subword lattice.

A text is its words in lower case (A-Z), each with a space before it, and an end mark. The pieces of
an existing vocabulary spell every word in many ways. A unigram score per piece, and one for the end
mark, weights each spelling; the probability of a text is the sum over all its spellings, found by a
forward recursion in log space. Pieces never reach over a space, so the words are summed one by one.

The piece scores start from the vocabulary's own order and are then fitted to the corpus: each round
counts how often every piece is expected in the spellings of all training words and takes the shares
as new scores. Only the counts per piece, as many as the vocabulary has pieces, reach the driver.

Words are spelled side by side. A long one (text without spaces) is first cut wherever no piece of the
vocabulary reaches over, which changes nothing in the sum; what is still long is summed piece by piece.

For comparison, texts are also scored by plain word counts, looked up per word.
Words that make up at least ``FREQUENT`` of the training tokens, of which there can be at most
``1 / FREQUENT``, go to every task with their counts; those of the others are looked up by a join.

Defined results: a null text counts as empty and is the end mark alone. Rows are scored one by one,
so null ids and repeated rows need no special care. Without training texts no score is learned, and
the vocabulary's own order is used. Columns of the input named like a result are replaced.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text_blocks import _SPACE, TextBlock, segment_sums, text_blocks
from cohortlens.sources.tables import materialize

BLOCK_BYTES = 4 << 20
FREQUENT = 1e-6
ROUNDS = 4
#: Words of more bytes are cut before they are spelled side by side with others.
LONG_WORD = 96
#: What is still long is summed in windows of this many bytes.
WINDOW_BYTES = 1 << 18
#: Words are spelled in parts of this size, which fit the processor's cache.
PART_BYTES = 1 << 19


class PieceTable:
    """Pieces with a natural-log score each, found by the hash of their bytes."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        self.scores = scores.astype(np.float64)
        self.lengths = sorted({len(p) for p in pieces})
        block = TextBlock(np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum([0, *map(len, pieces)]))
        hashes = block.quick_span_hash(block.offsets[:-1], block.offsets[1:])
        # Two tables by different bits of the hash: what finds its slot taken goes to the second.
        self._hashes = np.append(hashes, np.uint64(0))
        bits = 20
        while True:
            self._shift = np.uint64(64 - bits), np.uint64(bits)
            self._slots = [np.full(1 << bits, len(pieces), dtype=np.int32) for _ in range(2)]
            left = np.arange(len(pieces))
            for which in range(2):
                slot = self._slot(hashes[left], which)
                self._slots[which][slot] = left
                left = left[self._slots[which][slot] != left]
            if not len(left):
                break
            if bits == 26:
                raise ValueError("the vocabulary repeats a piece")
            bits += 1

    def _slot(self, hashes: np.ndarray, which: int) -> np.ndarray:
        return ((hashes << self._shift[1]) if which else hashes) >> self._shift[0]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and which pieces they are."""
        piece = self._slots[0][self._slot(hashes, 0)]
        at = np.flatnonzero(piece < len(self.scores))  # an empty first slot means no piece
        piece, wanted = piece[at], hashes[at]
        other = np.flatnonzero(self._hashes[piece] != wanted)
        piece[other] = self._slots[1][self._slot(wanted[other], 1)]
        hit = self._hashes[piece] == wanted
        return at[hit], piece[hit]


def read_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level rank file that can occur in lower-case words, in their order.

    Every byte is among them, so every word has a spelling.
    """
    with open(path, "rb") as lines:
        tokens = [base64.b64decode(line.split()[0]) for line in lines]
    single = [bytes([b]) for b in range(256)]
    spaces = bytes(np.flatnonzero(_SPACE).tolist())
    fits = [t for t in tokens if len(t) > 1 and t == t.lower() and not any(c in spaces for c in t[1:]) and t[0] not in spaces.replace(b" ", b"")]
    return single + fits


def own_scores(n: int) -> np.ndarray:
    """Scores by the order of a vocabulary, most frequent first."""
    weight = 1.0 / (np.arange(n) + 100.0)
    return np.log(weight / weight.sum())


def _words_with_space(block: TextBlock, starts: np.ndarray, ends: np.ndarray) -> TextBlock:
    """A block whose texts are the given words, each after a space."""
    n = ends - starts + 1
    offsets = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(offsets[-1]) + np.repeat(starts - 1 - offsets[:-1], n)
    data = block.data[np.maximum(at, 0)]
    data[offsets[:-1]] = 0x20
    return TextBlock(data, offsets)


def _binary(words: TextBlock) -> pa.Array:
    buffers = [None, pa.py_buffer(words.offsets.astype(np.int32).tobytes()), pa.py_buffer(words.data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


class _Lattice:
    """The pieces that end at each position of many words, longest word first."""

    def __init__(self, words: TextBlock, table: PieceTable):
        sizes = np.diff(words.offsets)
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes, self.table, self.words = sizes[self.order], table, words
        self.starts = words.offsets[:-1][self.order]
        self.active = np.searchsorted(-self.sizes, -np.arange(1, (self.sizes[0] if len(sizes) else 0) + 1), side="right")

    def steps(self) -> Iterator[tuple[int, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """Per end position: how many words reach it, and (length, words, pieces) that end there."""
        for t, n in enumerate(self.active.tolist(), start=1):
            found = []
            for length in self.table.lengths:
                if length > t:
                    break
                at = self.starts[:n] + t
                found.append((length, *self.table.find(self.words.quick_span_hash(at - length, at))))
            yield n, found


def _forward(lattice: _Lattice) -> Iterator[tuple[np.ndarray, list]]:
    """For each end position, the log probability of the words' beginnings up to it."""
    recent, longest = [np.zeros(len(lattice.sizes))], lattice.table.lengths[-1]
    for n, found in lattice.steps():
        now = np.full(n, -np.inf)
        for length, at, piece in found:
            now[at] = np.logaddexp(now[at], recent[-length][at] + lattice.table.scores[piece])
        recent = [*recent[-longest:], now]
        yield now, found


def _pieces_in(block: TextBlock, table: PieceTable, lo: int, hi: int, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of all pieces that start in ``lo .. hi`` and end by their word's end, ``last``."""
    starts, ends, pieces = [], [], []
    for length in table.lengths:
        at = np.arange(lo, hi)[last - length >= np.arange(lo, hi)]
        found, piece = table.find(block.quick_span_hash(at, at + length))
        starts, ends, pieces = [*starts, at[found]], [*ends, at[found] + length], [*pieces, piece]
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(pieces)


def _cut_long_words(words: TextBlock, table: PieceTable) -> tuple[TextBlock, np.ndarray]:
    """The words, long ones cut where no piece reaches over; and the word that each part is of."""
    bounds = [words.offsets]
    for i in np.flatnonzero(np.diff(words.offsets) > LONG_WORD).tolist():
        begin, end = words.offsets[i], words.offsets[i + 1]
        inside = np.zeros(end - begin + 1, dtype=np.int32)
        for lo in range(begin, end, WINDOW_BYTES):
            hi = min(lo + WINDOW_BYTES, end)
            starts, ends, _ = _pieces_in(words, table, lo, hi, np.full(hi - lo, end))
            inside += np.bincount(starts + 1 - begin, minlength=len(inside))[: len(inside)].astype(np.int32)
            inside -= np.bincount(ends - begin, minlength=len(inside)).astype(np.int32)
        bounds.append(begin + np.flatnonzero(np.cumsum(inside[:-1]) == 0))
    offsets = np.unique(np.concatenate(bounds)) if len(bounds) > 1 else words.offsets
    return TextBlock(words.data, offsets), np.searchsorted(words.offsets, offsets[:-1], side="right") - 1


def _sum_paths(size: int, starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, first: list[float]) -> list[float]:
    """Log of the summed weights of all ways to each position; steps must be sorted by where they end."""
    total = first + [-math.inf] * (size + 1 - len(first))
    for a, b, score in zip(starts.tolist(), ends.tolist(), scores.tolist(), strict=True):
        new, old = total[a] + score, total[b]
        high, low = (new, old) if new > old else (old, new)
        total[b] = high + math.log1p(math.exp(low - high)) if low > -math.inf else high
    return total


def _long_score(words: TextBlock, i: int, table: PieceTable) -> float:
    """Log probability of one long part, window by window."""
    begin, end = int(words.offsets[i]), int(words.offsets[i + 1])
    reach, carried = table.lengths[-1], [0.0]  # totals of the positions from ``at`` on
    for at in range(begin, end, WINDOW_BYTES):
        hi = min(at + WINDOW_BYTES, end)
        starts, ends, pieces = _pieces_in(words, table, at, hi, np.full(hi - at, end))
        order = np.argsort(ends, kind="stable")
        size = min(hi + reach, end) - at
        total = _sum_paths(size, starts[order] - at, ends[order] - at, table.scores[pieces[order]], carried)
        carried = total[hi - at :]
    return carried[0]


def word_scores(words: TextBlock, table: PieceTable) -> np.ndarray:
    """Natural-log probability of each word of a block of words with a space before them."""
    parts = text_blocks(_binary(words), PART_BYTES)
    return np.concatenate([np.zeros(0), *(_part_scores(part, table) for part in parts)])


def _short(words: TextBlock) -> tuple[np.ndarray, TextBlock]:
    """Which parts of a block are short, and a block of them alone."""
    sizes = np.diff(words.offsets)
    short = np.flatnonzero(sizes <= LONG_WORD)
    if len(short) == len(words):
        return short, words
    return short, TextBlock(words.data[np.repeat(sizes <= LONG_WORD, sizes)], np.concatenate([[0], np.cumsum(sizes[short])]))


def _part_scores(words: TextBlock, table: PieceTable) -> np.ndarray:
    parts, word = _cut_long_words(words, table)
    short, block = _short(parts)
    lattice = _Lattice(block, table)
    total, scores = np.zeros(len(block)), np.zeros(len(parts))
    for now, _ in _forward(lattice):
        total[: len(now)] = now  # the last one written for a word is at its end
    scores[short[lattice.order]] = total
    for i in np.setdiff1d(np.arange(len(parts)), short).tolist():
        scores[i] = _long_score(parts, i, table)
    return np.bincount(word, scores, minlength=len(words))


def _long_expected(words: TextBlock, i: int, table: PieceTable) -> np.ndarray:
    """Expected pieces in one long part; beyond a window, each window is fitted by itself."""
    out = np.zeros(len(table.scores))
    begin, end = int(words.offsets[i]), int(words.offsets[i + 1])
    for at in range(begin, end, WINDOW_BYTES):
        size = min(WINDOW_BYTES, end - at)
        starts, ends, pieces = _pieces_in(words, table, at, at + size, np.full(size, at + size))
        starts, ends, scores = starts - at, ends - at, table.scores[pieces]
        order, back = np.argsort(ends, kind="stable"), np.argsort(-starts, kind="stable")
        before = np.array(_sum_paths(size, starts[order], ends[order], scores[order], [0.0]))
        behind = np.array(_sum_paths(size, size - ends[back], size - starts[back], scores[back], [0.0]))
        out += np.bincount(pieces, np.exp(before[starts] + scores + behind[size - ends] - before[size]), minlength=len(out))
    return out


def expected_pieces(words: TextBlock, counts: np.ndarray, table: PieceTable) -> np.ndarray:
    """How often each piece is expected in the spellings of words that occur ``counts`` times."""
    words, word = _cut_long_words(words, table)
    counts = counts[word]
    short, block = _short(words)
    out = np.zeros(len(table.scores))
    for i in np.setdiff1d(np.arange(len(words)), short).tolist():
        out += counts[i] * _long_expected(words, i, table)
    lattice = _Lattice(block, table)
    total, forward, steps = np.zeros(len(block)), [np.zeros(len(block))], []
    for now, found in _forward(lattice):
        total[: len(now)] = now
        forward.append(now)
        steps.append(found)
    weight = counts[short][lattice.order]
    backward = [np.full(len(f), -np.inf) for f in forward]
    for t in range(len(steps), 0, -1):
        ending = np.flatnonzero(lattice.sizes[: len(backward[t])] == t)
        backward[t][ending] = 0.0
        for length, at, piece in steps[t - 1]:
            through = table.scores[piece] + backward[t][at]
            out += np.bincount(piece, np.exp(forward[t - length][at] + through - total[at]) * weight[at], minlength=len(out))
            backward[t - length][at] = np.logaddexp(backward[t - length][at], through)
    return out


def _distinct_words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a block's distinct words, where each first occurs, and which of them each word is."""
    hashes, first, which = np.unique(block.word_hash, return_index=True, return_inverse=True)
    return hashes.astype(np.int64), first, which


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``hash``, ``word`` (with its space) and ``n`` for every distinct lower-case word."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0), BLOCK_BYTES):
                block = block.lower_ascii()
                hashes, first, which = _distinct_words(block)
                words = _words_with_space(block, block.word_starts[first], block.word_ends[first])
                n = np.bincount(which, minlength=len(hashes))
                yield pa.RecordBatch.from_arrays([pa.array(hashes), _binary(words), pa.array(n)], names=["hash", "word", "n"])

    parts = docs.select(text_col).mapInArrow(per_task, "hash long, word binary, n long")
    return parts.groupBy("hash", "word").agg(F.sum("n").alias("n"))


def fit_scores(words: DataFrame, pieces: list[bytes], ends: int, rounds: int = ROUNDS) -> tuple[PieceTable, float]:
    """Piece scores for a table of distinct words with their counts, and the end mark's. Runs a job per round."""
    table, end = PieceTable(pieces, own_scores(len(pieces))), float(own_scores(len(pieces))[0])
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], table: PieceTable = table) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(table.scores))
            for batch in batches:
                counts, row = batch.column(1).to_numpy().astype(np.float64), 0
                for block in text_blocks(batch.column(0), PART_BYTES):
                    found += expected_pieces(block, counts[row : row + len(block)], table)
                    row += len(block)
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["piece", "n"])

        parts = words.select("word", "n").mapInArrow(expect, "piece long, n double")
        counts = np.full(len(pieces), 1e-3)  # pieces that were never needed keep a small share
        for row in parts.groupBy("piece").agg(F.sum("n").alias("n")).collect():  # one row per piece
            counts[row["piece"]] += row["n"]
        all_ = counts.sum() + ends
        table, end = PieceTable(pieces, np.log(counts / all_)), float(np.log(ends / all_))
    return table, end


def score_texts(docs: DataFrame, train: DataFrame, vocabulary: str, text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``docs``, without their text, with scores learned from the texts of ``train``. Runs Spark jobs.

    Adds ``score``, the log10 probability of the text under the lattice, and for comparison the
    word-count model: ``n_tokens`` (words and end), ``n_known`` (those seen in training),
    ``train_tokens`` and ``base_score``, the log10 probability with one added to every count.
    ``vocabulary`` is the path of a byte-level rank file.
    """
    words = materialize(count_words(train, text_col))
    ends = train.count()
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    table, end_score = fit_scores(words, read_pieces(vocabulary), ends, rounds if distinct > 1 else 0)
    all_tokens = float(np.log10(total + distinct + 1))
    often = words.where(F.col("n") >= max(total * FREQUENT, 1)).toArrow().sort_by("hash").combine_chunks()
    often_hash, often_base = often["hash"].to_numpy(), np.log10(often["n"].to_numpy() + 1.0)
    often_score = np.concatenate([np.zeros(0), *(word_scores(block, table) for block in text_blocks(often["word"]))])

    fields = {
        "n_words": (T.LongType(), pa.int64()), "frequent": (T.LongType(), pa.int64()), "base": (T.DoubleType(), pa.float64()),
        "score": (T.DoubleType(), pa.float64()), "rare": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    }

    @F.arrow_udf(T.StructType([T.StructField(name, kind) for name, (kind, _) in fields.items()]))
    def score(texts: pa.Array) -> pa.Array:
        """Lattice scores, counts of the frequent words, and the hashes of the others."""
        out = []
        for block in text_blocks(texts, BLOCK_BYTES):
            block = block.lower_ascii()
            bounds = block.word_bounds
            hashes, first, which = _distinct_words(block)
            slot = np.searchsorted(often_hash, hashes)
            slot[slot == len(often_hash)] = 0
            known = often_hash[slot] == hashes if len(often_hash) else np.zeros(len(hashes), dtype=bool)
            scores, base = np.zeros(len(hashes)), np.zeros(len(hashes))
            scores[known], base[known] = often_score[slot[known]], often_base[slot[known]]
            others = _words_with_space(block, block.word_starts[first[~known]], block.word_ends[first[~known]])
            scores[~known] = word_scores(others, table)
            rare = ~known[which]
            rare_bounds = pa.array(np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32))
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(bounds)),
                pa.array(segment_sums(known[which], bounds)),
                pa.array(segment_sums(base[which], bounds)),
                pa.array((segment_sums(scores[which], bounds) + end_score) / np.log(10)),
                pa.ListArray.from_arrays(rare_bounds, pa.array(hashes[which[rare]])),
            ], list(fields)))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([(name, kind) for name, (_, kind) in fields.items()]))

    results = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    kept = [c for c in docs.columns if c != text_col and c not in results]
    own = docs.select(*kept, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    scored = materialize(own.select(*kept, score.asNondeterministic()("_text").alias("_s"), F.monotonically_increasing_id().alias("_n")))
    rare = scored.select("_n", F.explode("_s.rare").alias("hash")).join(words.select("hash", "n"), "hash")
    rare = rare.groupBy("_n").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_base"))
    n_tokens, end = F.col("_s.n_words") + 1, float(np.log10(ends + 1))
    return scored.join(rare, "_n", "left").select(
        *kept,
        n_tokens.alias("n_tokens"),
        (F.col("_s.frequent") + F.coalesce("_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_s.base") + F.coalesce("_base", F.lit(0.0)) + end - n_tokens * all_tokens).alias("base_score"),
        F.col("_s.score").alias("score"),
    )
