"""Words, lines and word windows of many texts at once, as numpy arrays over Arrow buffers.

The text operators read every character of the corpus, so the per-character work must not run as
Python code. A :class:`TextBlock` holds about a megabyte of UTF-8 texts as one byte array and finds
words, hashes and word windows for all of them with a fixed number of numpy calls. Blocks bound the
memory of a task; a text longer than a block gets a block of its own and is never cut.

Words are runs of characters other than ASCII white space (space and 0x09-0x0D). Hashes are 64-bit
and depend on the bytes alone, so they are equal across tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Words in a window (shingle) unless an operator says otherwise.
WINDOW = 5

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_powers = _power_table(_BASE, 1)
_inverses = _power_table(_BASE_INVERSE, 1)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse (modulo 2**64) for at least ``n`` positions."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 4096)
        _powers, _inverses = _power_table(_BASE, size), _power_table(_BASE_INVERSE, size)
    return _powers, _inverses


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values[bounds[i]:bounds[i + 1]]``; empty segments give 0. Works on rows too."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.result_type(values.dtype, np.int64) if values.dtype.kind in "bui" else values.dtype)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, bounds[full], axis=0, dtype=out.dtype)
    return out


class TextBlock:
    """Some consecutive texts: ``data[offsets[i]:offsets[i + 1]]`` are the bytes of text ``i``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower_ascii(self) -> TextBlock:
        """The block with A-Z in lower case; other characters stay as they are."""
        return TextBlock(_LOWER[self.data], self.offsets)

    # Words -----------------------------------------------------------------------------------

    @cached_property
    def _word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        full = self.offsets[1:] > self.offsets[:-1]
        first, last = self.offsets[:-1][full], self.offsets[1:][full] - 1
        starts[first] = inside[1:-1][first]  # texts touch each other without white space
        ends[last] = inside[1:-1][last]
        return np.flatnonzero(starts), np.flatnonzero(ends) + 1

    @property
    def is_space(self) -> np.ndarray:
        """Whether each byte is ASCII white space, which lies between words."""
        return _SPACE[self.data]

    @property
    def word_starts(self) -> np.ndarray:
        return self._word_spans[0]

    @property
    def word_ends(self) -> np.ndarray:
        return self._word_spans[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Text ``i`` holds the words ``word_bounds[i]:word_bounds[i + 1]``."""
        return np.searchsorted(self.word_starts, self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    @cached_property
    def prefix_hash(self) -> np.ndarray:
        """Polynomial prefix sums; ``span_hash`` takes differences of them."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        powers, _ = _tables(len(self.data) + 1)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[: len(self.data)], out=out[1:])
        return out

    def quick_span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Like ``span_hash``, but only the upper bits are well spread."""
        _, inverses = _tables(len(self.data) + 1)
        return (self.prefix_hash[ends] - self.prefix_hash[starts]) * inverses[starts] * np.uint64(0xD6E8FEB86659FD93)

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans; equal spans have equal hashes wherever they lie.

        ``starts`` ascend. A long text is hashed a part at a time, so that the prefix sums stay small.
        """
        if len(self.data) <= 2 * BLOCK_BYTES:
            return mix(self.quick_span_hash(starts, ends))
        out = np.empty(len(starts), dtype=np.uint64)
        short = ends - starts <= BLOCK_BYTES
        bounds = np.searchsorted(starts, range(0, len(self.data) + BLOCK_BYTES, BLOCK_BYTES))
        for i, j in zip(bounds[:-1], bounds[1:], strict=True):
            at = i + np.flatnonzero(short[i:j])
            if len(at):
                out[at] = self._near_hash(starts[at], ends[at])
        for i in np.flatnonzero(~short):  # the hash is a polynomial, so those of its parts add up
            cuts = np.append(np.arange(starts[i], ends[i], BLOCK_BYTES), ends[i])
            parts = [int(self._near_hash(cuts[k : k + 1], cuts[k + 1 : k + 2])[0]) for k in range(len(cuts) - 1)]
            out[i] = sum(h * pow(int(_BASE), k * BLOCK_BYTES, 1 << 64) for k, h in enumerate(parts)) % (1 << 64)
        return mix(out)

    def _near_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """``quick_span_hash`` of spans that lie near each other, with prefix sums for their part alone."""
        lo, hi = starts[0], ends.max()
        return TextBlock(self.data[lo:hi], np.array([0, hi - lo])).quick_span_hash(starts - lo, ends - lo)

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.word_starts, self.word_ends)

    # Windows of words ------------------------------------------------------------------------

    def windows(self, size: int = WINDOW, short_texts: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``size`` words, text by text, and the bounds of each text.

        With ``short_texts``, a text of fewer words than ``size`` (but at least one) is one window
        of all its words; otherwise it has none.
        """
        counts = np.diff(self.word_bounds)
        n = np.maximum(counts - size + 1, 0)
        if short_texts:
            n = np.where((n == 0) & (counts > 0), 1, n)
        bounds = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(bounds[-1]) + np.repeat(self.word_bounds[:-1] - bounds[:-1], n)
        words = np.concatenate([self.word_hash, np.zeros(size, dtype=np.uint64)])
        out = np.zeros(len(at), dtype=np.uint64)
        short = np.repeat(np.where(counts < size, counts, size), n)
        for k in range(size):
            part = words[at + k]
            if short_texts:
                part = np.where(short > k, part, np.uint64(0))
            out = out * _BASE + part
        return mix(out), bounds

    # Characters ------------------------------------------------------------------------------

    @cached_property
    def is_char_start(self) -> np.ndarray:
        """Whether each byte begins a code point."""
        return (self.data & 0xC0) != 0x80

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        if len(self) == 1:  # as long texts are; the sums would take eight bytes for each of theirs
            return np.array([np.count_nonzero(flags)])
        return segment_sums(flags, self.offsets)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of an Arrow string array in blocks; null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < n:
        end = max(int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1, start + 1)
        end = min(end, n)
        lo, hi = offsets[start], offsets[end]
        yield TextBlock(data[lo:hi], offsets[start : end + 1] - lo)
        start = end
