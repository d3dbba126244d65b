"""Packing of documents into fixed windows of token ids.

The documents of a partition form one stream of ids in their order. Dynamic programming chooses the
cuts: a cut at the end of a document is free, one at the end of a sentence costs a little, one
inside a sentence more, and a window costs the padding it needs. A window of ``n`` ids needs
``size - n``, or nothing if ``n`` is a power of two. The best window that ends at a cut is the least
entry of a sliding range of earlier cuts, which a monotone queue gives in constant time.

Streams are packed about a million characters at a time. The last window of each such part is not
written but begins the next part, so memory is bounded and only the end of a partition is padded.

Defined results: a null text counts as empty, and an empty document is its end id alone. Ids may be
null or repeat; every row is a document of its own, numbered within its partition.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.llm.text_blocks import text_blocks
from cohortlens.llm.tokens import StretchTokenizer, valid_utf8

#: Costs in padding tokens: of cuts at a sentence end and inside a sentence, and of a window that is
#: shorter than a full one although it needs no padding.
SENTENCE_CUT, INNER_CUT, SHORT_WINDOW = 1.0, 24.0, 1.0
#: Sentences longer than the first part of a window may be cut after every second part of one.
LONG_SENTENCE, INNER_STEP = 1 / 8, 1 / 32

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def choose_cuts(positions: np.ndarray, costs: np.ndarray, size: int) -> np.ndarray:
    """The cheapest cuts of a stream into windows of at most ``size``.

    ``positions`` are the possible cuts in ascending order, from the start of the stream to its end
    and at most ``size`` apart; ``costs`` are what cutting there costs. Returns the chosen ones.
    """
    short: dict[int, list[int]] = {}  # cut -> earlier cuts at a power of two before it
    length = 1
    while length < size:
        at = np.searchsorted(positions, positions - length)
        for j in np.flatnonzero(positions[at] == positions - length).tolist():
            short.setdefault(j, []).append(int(at[j]))
        length *= 2
    where, cost = positions.tolist(), costs.tolist()
    best, back = [0.0] * len(where), [0] * len(where)
    rank = [0.0] * len(where)  # cost up to a cut plus its position: what windows from it compare by
    queue: deque[int] = deque()
    for j in range(1, len(where)):
        i = j - 1
        rank[i] = value = best[i] + where[i]
        while queue and rank[queue[-1]] >= value:
            queue.pop()
        queue.append(i)
        end = where[j]
        while end - where[queue[0]] > size:
            queue.popleft()
        i = queue[0]
        least = rank[i] + size - end
        if j in short:
            for k in short[j]:
                if best[k] + SHORT_WINDOW < least:
                    i, least = k, best[k] + SHORT_WINDOW
        best[j], back[j] = least + cost[j], i
    chosen = [len(where) - 1]
    while chosen[-1]:
        chosen.append(back[chosen[-1]])
    return positions[chosen[::-1]]


def _possible_cuts(ends: np.ndarray, sentences: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and costs of all cuts, given where documents and sentences end in the stream."""
    natural = np.unique(np.concatenate([[0], ends, sentences]))
    step = max(int(size * INNER_STEP), 1)
    long = np.flatnonzero(np.diff(natural) > max(int(size * LONG_SENTENCE), 1))
    inner = [np.arange(natural[i] + step, natural[i + 1], step) for i in long]
    positions = np.unique(np.concatenate([natural, *inner]))
    costs = np.full(len(positions), INNER_CUT)
    costs[np.searchsorted(positions, sentences)] = SENTENCE_CUT
    costs[np.searchsorted(positions, ends)] = 0.0
    return positions, costs


def _split_last(cuts: np.ndarray, size: int) -> np.ndarray:
    """The last window of a stream in powers of two, where cutting costs less than its padding."""
    n = int(cuts[-1] - cuts[-2]) if len(cuts) > 1 else 0
    parts = [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]
    if len(parts) > 1 and (len(parts) - 1) * INNER_CUT < size - n:
        return np.concatenate([cuts[:-1], cuts[-2] + np.cumsum(parts)])
    return cuts


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents as pieces of windows of at most ``size`` ids.

    ``tokenizer`` is the path of a rank file that every machine can read. One row per piece:

    - the id column; ``start``, the document's ids before the piece; ``length``; ``doc_tokens``, the
      ids of the whole document with ``end_id`` at its end;
    - ``sequence_id``, the window; ``offset``, the window's ids before the piece;
    - ``ids``, the piece's ids as little-endian unsigned 32-bit integers.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, id_type)])
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("ids", T.BinaryType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StretchTokenizer(tokenizer)
        next_id = TaskContext.get().partitionId() << 40
        # What the next part begins with: ids, and for each document in them its id, how many of its
        # ids came before and how many it has; then the sentence ends.
        ids, names = np.zeros(0, dtype=np.uint32), None
        starts = before = totals = sentences = np.zeros(0, dtype=np.int64)

        def write(last: bool) -> pa.RecordBatch:
            nonlocal next_id, ids, names, starts, before, totals, sentences
            cuts = choose_cuts(*_possible_cuts(np.append(starts[1:], len(ids)), sentences, size), size)
            cuts = _split_last(cuts, size) if last else cuts[:-1]
            bounds = np.unique(np.concatenate([starts[starts < cuts[-1]], cuts]))
            lo, length = bounds[:-1], np.diff(bounds)
            doc = np.searchsorted(starts, lo, side="right") - 1
            window = np.searchsorted(cuts, lo, side="right") - 1
            data = pa.py_buffer(ids[: cuts[-1]].astype("<u4").tobytes())
            out = pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(doc)),
                    *map(pa.array, (lo - starts[doc] + before[doc], length, totals[doc], next_id + window, lo - cuts[window])),
                    pa.Array.from_buffers(pa.binary(), len(lo), [None, pa.py_buffer((bounds * 4).astype(np.int32).tobytes()), data]),
                ],
                names=schema.names,
            )
            next_id += len(cuts) - 1
            cut = cuts[-1]
            first = max(int(np.searchsorted(starts, cut, side="right")) - 1, 0)
            ids, names = ids[cut:], names[first:]
            starts, before, totals = starts[first:] - cut, before[first:], totals[first:]
            before = before + np.maximum(-starts, 0)
            starts, sentences = np.maximum(starts, 0), sentences[sentences > cut] - cut
            return out

        for batch in batches:
            row = 0
            for block in text_blocks(batch.column(1)):
                block = valid_utf8(block)
                new, own, positions, at = encoder.encode(block, end_id)
                before_it = np.maximum(at - 1, 0)
                sentence = _SENTENCE_END[block.data[before_it]] | (block.data[at] == 0x0A)
                sentence &= ~np.isin(positions, own)
                offset, block_names = len(ids), batch.column(0).slice(row, len(block))
                row += len(block)
                names = block_names if names is None else pa.concat_arrays([names, block_names])
                ids = np.concatenate([ids, new])
                starts = np.concatenate([starts, own[:-1] + offset])
                before = np.concatenate([before, np.zeros(len(block), dtype=np.int64)])
                totals = np.concatenate([totals, np.diff(own)])
                sentences = np.concatenate([sentences, positions[sentence] + offset])
                if len(ids) > size:
                    yield write(last=False)
        if len(ids):
            yield write(last=True)

    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias(text_col))
    return rows.mapInArrow(pack, schema)
