"""Exact token counts from a byte-pair tokenizer compiled into a finite-state machine.

Counting tokens needs no token ids. :class:`TokenCounter` turns a tokenizer file into two machines:

- one marks the bytes at which the tokenizer's split pattern begins a new stretch of text;
- one reads the bytes of a stretch and adds, with each transition, how many tokens the stretch has
  gained by that byte. A byte that completes a longer token takes back those that it replaces.

The second machine is deterministic. Its states say which vocabulary entries the last bytes may
still grow into, and what the encoding was before each of them. States and transitions are compiled
when a text first needs them, as most of the possible ones never occur.

Both run on about a megabyte of text at a time with numpy, all stretches side by side. A long stretch
(text without white space) is cut into chunks. For each chunk the machine's map from the states that
can enter it to the state it ends in and the tokens it adds is found, and the maps are composed by
pointer doubling, a parallel prefix scan. The last state of a window enters the next one, so memory
does not grow with the length of a text.

Defined results: a null or empty text has 0 tokens. The strings of special tokens in a text count as
those tokens, as they do in the tokenizer. Bytes that are not UTF-8 count as replacement characters.
"""

from __future__ import annotations

import json
import re
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW_BYTES = 1 << 20
CHUNK_BYTES = 64
#: Beyond this many states (about 0.5 kB each) the machine is compiled afresh for the next window.
MAX_STATES = 400_000

# A transition is the next state and the number of tokens gained, packed into one number.
_GAIN_BITS = 12
_NO_GAIN = 1 << (_GAIN_BITS - 1)

_LETTER, _NUMBER, _MARK, _SPACE, _BLANK, _UNKNOWN = range(6)
_NEVER = 1 << 60


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files of byte-level tokenizers.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters from
    U+0100 on, in their order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Transitions:
    """A hash table from positive keys to numbers, read for many keys at once."""

    def __init__(self, bits: int = 16):
        self._shift, self._last, self._size = np.uint64(64 - bits), (1 << bits) - 1, 0
        self._keys, self._cells = np.zeros(1 << bits, dtype=np.int64), np.zeros(1 << bits, dtype=np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, 0 where there is none."""
        slots = self._slots(keys)
        found = self._keys[slots]
        cells = np.where(found == keys, self._cells[slots], 0)
        on = np.flatnonzero((found != keys) & (found != 0))
        while len(on):
            slots = (slots if len(slots) == len(on) else slots[on]) + 1 & self._last
            found, wanted = self._keys[slots], keys[on]
            cells[on] = np.where(found == wanted, self._cells[slots], 0)
            more = (found != wanted) & (found != 0)
            on, slots = on[more], slots[more]
        return cells

    def add(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Add new, distinct keys."""
        self._size += len(keys)
        if 2 * self._size > self._last:
            full = self._keys != 0
            keys, cells = np.append(self._keys[full], keys), np.append(self._cells[full], cells)
            self.__init__(int(2 * len(keys)).bit_length() + 1)
            self._size = len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[slots] == 0)
            self._keys[slots[free]] = keys[free]  # of several keys for a slot the last one stays
            done = self._keys[slots] == keys
            self._cells[slots[done]] = cells[done]
            keys, cells, slots = keys[~done], cells[~done], slots[~done] + 1 & self._last


class TokenCounter:
    """Counts the tokens of texts as the byte-level BPE tokenizer in a JSON file gives them."""

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not plain or spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special = [t["content"] for t in spec["added_tokens"]]
        if any(t[k] for t in spec["added_tokens"] for k in ("lstrip", "rstrip", "single_word")) or any(len(s.encode()) > CHUNK_BYTES for s in special):
            raise ValueError(f"{path} has special tokens that take in their surroundings")
        longest_first = sorted((s.encode() for s in special), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first))) if special else None

        letters = byte_alphabet()
        read = lambda text: bytes(letters[c] for c in text)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = [(read(a), read(b)) for a, b in pairs]
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._parts = {a + b: (a, b) for a, b in reversed(merges)}  # the first merge that gives a token
        self._tokens = {bytes([b]) for b in range(256)} | set(self._parts)
        self._beginnings = {t[:n] for t in self._tokens for n in range(1, len(t))}
        self._spine = cache(self._spine)
        self._stable = cache(self._stable)

        self._split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._classes = np.full(0x110000, _UNKNOWN, dtype=np.uint8)
        self._restart()

    # The machine that counts ------------------------------------------------------------------

    def _restart(self, *keep: tuple) -> list[int]:
        """Forget all compiled states but the first one and those given; the latter's new numbers."""
        self._transitions = Transitions()
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._number(((b"", None, 0),))
        return [self._number(state) for state in keep]

    def _number(self, state: tuple) -> int:
        n = self._numbers.setdefault(state, len(self._states))
        if n == len(self._states):
            self._states.append(state)
        return n

    def _spine(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts at an edge of a token (0: first, 1: last), each with the rank of the merge that ends it."""
        parts, until = [], _NEVER
        while True:
            parts.append((token, until))
            if token not in self._parts:
                return parts
            pair = self._parts[token]
            until, token = self._ranks[pair], pair[side]

    def _touch(self, left: bytes, right: bytes, before: int = _NEVER) -> bool:
        """Whether two encoded neighbours stay apart: no merge of lower rank than ``before`` joins parts of them.

        Merges go by rank and, within one, from the left, so a part on the left is gone at the rank
        of its own merge while one on the right is still there.
        """
        for a, a_until in self._spine(left, 1):
            for b, b_until in self._spine(right, 0):
                rank = self._ranks.get((a, b))
                if rank is not None and rank < a_until and rank <= b_until and rank < before:
                    return False
        return True

    def _stable(self, token: bytes) -> bool:
        """Whether the bytes of a token are encoded as that token."""
        if token not in self._parts:
            return True
        a, b = self._parts[token]
        return self._stable(a) and self._stable(b) and self._touch(a, b, self._ranks[a, b])

    def _compile(self, state: int, byte: int) -> int:
        """Compile one transition.

        A state lists the places where a vocabulary entry may have begun: the bytes since, the last
        token before, and the number of tokens up to there relative to now. Of the entries that end
        at the new byte, only one can follow the token before it.
        """
        grown = [(since + bytes([byte]), before, count) for since, before, count in self._states[state]]
        token, gain = next(
            (since, count + 1) for since, before, count in grown
            if since in self._tokens and self._stable(since) and (before is None or self._touch(before, since))
        )
        open_places = [(since, before, count - gain) for since, before, count in grown if since in self._beginnings]
        return self._number((*open_places, (b"", token, 0))) << _GAIN_BITS | (gain + _NO_GAIN)

    def _run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read all chunks side by side; the states they end in and the tokens they add."""
        order = np.argsort(-lengths.astype(np.int16), kind="stable")
        at, state = starts[order], states[order].astype(np.int64)
        total = np.zeros(len(order), dtype=np.int64)
        running = len(order) - np.cumsum(np.bincount(lengths, minlength=1))
        for step in range(int(lengths.max(initial=0))):
            n = running[step]
            keys = (state[:n] << 8 | data[at[:n] + step]) + 1
            cells = self._transitions.get(keys)
            new = np.flatnonzero(cells == 0)
            if len(new):
                keys, which = np.unique(keys[new], return_inverse=True)
                compiled = np.array([self._compile(k - 1 >> 8, k - 1 & 255) for k in keys.tolist()])
                self._transitions.add(keys, compiled)
                cells[new] = compiled[which]
            state[:n] = cells >> _GAIN_BITS
            total[:n] += (cells & ((1 << _GAIN_BITS) - 1)) - _NO_GAIN
        ends, gains = np.empty_like(state), np.empty_like(total)
        ends[order], gains[order] = state, total
        return ends, gains

    def _count_chunks(self, data, starts, lengths, begins, entry: int) -> tuple[np.ndarray, int]:
        """Tokens that each chunk adds to its stretch's first chunk, and the last chunk's end state.

        ``begins`` marks chunks that begin a stretch; ``entry`` is the state before the first chunk.
        """
        first = np.zeros(len(starts), dtype=np.int64)
        if not begins[0]:
            first[0] = entry
        ends, gains = self._run(data, starts, lengths, first)
        inner = np.append(~begins[1:], False)  # chunks whose end state enters the next one
        if not inner.any():
            return gains, int(ends[-1])
        # One item for each state that can enter a chunk. New end states make items of the chunk after.
        chunk, after = np.arange(len(starts)), np.full(len(starts), -1)
        known = {(c, int(first[c])): c for c in np.flatnonzero(np.append(False, inner[:-1])).tolist()}
        frontier = np.flatnonzero(inner)
        while len(frontier):
            keys = list(zip((chunk[frontier] + 1).tolist(), ends[frontier].tolist(), strict=True))
            new = [k for k in dict.fromkeys(keys) if k not in known]
            known.update(zip(new, range(len(chunk), len(chunk) + len(new)), strict=True))
            after[frontier] = [known[k] for k in keys]
            if not new:
                break
            where, states = np.array(new).T
            more_ends, more_gains = self._run(data, starts[where], lengths[where], states)
            frontier = len(chunk) + np.flatnonzero(inner[where])
            chunk, after = np.append(chunk, where), np.append(after, np.full(len(new), -1))
            ends, gains = np.append(ends, more_ends), np.append(gains, more_gains)
        # Compose the maps: each item takes in what follows it, twice as far every time.
        last = np.where(after < 0, np.arange(len(after)), after)
        total = gains.copy()
        while (after >= 0).any():
            on = np.flatnonzero(after >= 0)
            total[on] += total[after[on]]
            last[on], after[on] = last[after[on]], after[after[on]]
        heads = np.flatnonzero(begins | (np.arange(len(starts)) == 0))
        out = np.zeros(len(starts), dtype=np.int64)
        out[heads] = total[heads]
        return out, int(ends[last[heads[-1]]])

    # The machine that splits ------------------------------------------------------------------

    def _learn_classes(self, points: np.ndarray) -> None:
        """Ask the tokenizer's own splitter what kind of character each code point is."""
        probe = "".join(f"\na{c}\n1{c}\n!{c}" for c in map(chr, points))
        begins = np.zeros(9 * len(points) + 1, dtype=bool)
        begins[[at for _, (at, _) in self._split.pre_tokenize_str(probe)]] = True
        joins = ~np.stack([begins[2:-1:9], begins[5:-1:9], begins[8:-1:9]])
        self._classes[points] = np.select(list(joins), [_LETTER, _NUMBER, _MARK], _SPACE)
        self._classes[0x20] = _BLANK

    def _stretch_starts(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """Marks the bytes that begin a stretch. ``borders`` marks bytes that begin a text of their own.

        White space before other characters stands alone but for its last character, which a blank
        gives to the word after it. An apostrophe that begins a stretch takes an English ending.
        """
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        kind = self._classes[points]
        if (kind == _UNKNOWN).any():
            self._learn_classes(np.unique(points[kind == _UNKNOWN]))
            kind = self._classes[points]
        at = np.flatnonzero((data & 0xC0) != 0x80)
        border = np.append(borders[at], True)
        before = np.concatenate([[_UNKNOWN], kind[:-1]])
        before[border[:-1]] = _UNKNOWN
        white = kind >= _SPACE
        ends_white = white & ~border[1:] & ~np.append(white[1:], True)
        starts = np.where(white, ~((before == _SPACE) | (before == _BLANK)) | ends_white, (before != kind) & (before != _BLANK))
        # Endings: 's 't 'm 'd, and 're 've 'll.
        quotes = np.flatnonzero(starts & (points == ord("'")))
        text = np.append(points, [0, 0, 0])
        one, two = text[quotes + 1], text[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = ((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))
        border = np.append(border, [True, True])
        short &= ~border[quotes + 1]
        long &= ~border[quotes + 1] & ~border[quotes + 2]
        starts = np.append(starts, [True] * 3)
        starts[quotes[short] + 1], starts[quotes[short] + 2] = False, True
        starts[quotes[long] + 1], starts[quotes[long] + 2], starts[quotes[long] + 3] = False, False, True
        out = np.zeros(len(data), dtype=bool)
        out[at] = starts[:-3]
        return out

    # Texts ------------------------------------------------------------------------------------

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Begin and end of each special token that lies within one text."""
        spans, at = [], 0
        while self._special and (found := self._special.search(data, at)):
            lo, hi = found.span()
            inside = np.searchsorted(offsets, lo, side="right") == np.searchsorted(offsets, hi - 1, side="right")
            spans += [(lo, hi)] if inside else []
            at = hi if inside else lo + 1
        return np.array(spans, dtype=np.int64).reshape(-1, 2)

    def count(self, data: np.ndarray, offsets: np.ndarray, window: int = WINDOW_BYTES) -> np.ndarray:
        """Tokens of each text ``data[offsets[i]:offsets[i + 1]]``, which must be UTF-8."""
        counts = np.zeros(len(offsets), dtype=np.int64)
        special = self._special_spans(data, offsets)
        np.add.at(counts, np.searchsorted(offsets, special[:, 0], side="right") - 1, 1)
        lo, state = 0, 0
        while lo < len(data):
            if len(self._states) > MAX_STATES:
                (state,) = self._restart(self._states[state])
            hi = min(lo + window, len(data))
            inside = special[(special[:, 0] < hi) & (special[:, 1] > hi)]
            hi = int(inside[0, 1]) if len(inside) else hi
            while hi < len(data) and data[hi] & 0xC0 == 0x80:
                hi += 1
            # A few characters around the window decide about its edges.
            left, right = max(lo - 24, 0), min(hi + 8, len(data))
            while data[left] & 0xC0 == 0x80:
                left += 1
            while right < len(data) and data[right] & 0xC0 == 0x80:
                right += 1
            borders = np.zeros(right - left + 1, dtype=bool)
            for edges in (offsets, special.ravel()):
                a, b = np.searchsorted(edges, [left, right])
                borders[edges[a:b] - left] = True
            begins = self._stretch_starts(data[left:right], borders[:-1])[lo - left : hi - left]
            near = special[(special[:, 0] >= lo) & (special[:, 0] < hi)] - lo
            for a, b in near.tolist():
                begins[a + 1 : b] = False
            stretches = np.flatnonzero(begins)
            if not len(stretches) or stretches[0]:
                stretches = np.append(0, stretches)
            sizes = np.diff(stretches, append=hi - lo)
            pieces = -(-sizes // CHUNK_BYTES)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            starts = np.repeat(stretches, pieces) + within * CHUNK_BYTES
            lengths = np.minimum(CHUNK_BYTES, np.repeat(sizes, pieces) - within * CHUNK_BYTES)
            added, state = self._count_chunks(data[lo:hi], starts, lengths, begins[starts], state)
            added[np.searchsorted(starts, near[:, 0])] = 0  # special tokens are counted already
            text = np.searchsorted(offsets, starts + lo, side="right") - 1
            base = int(text[0])
            sums = np.bincount(text - base, weights=added)
            counts[base : base + len(sums)] += sums.astype(np.int64)
            lo = hi
        return counts[:-1]


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The compiled tokenizer of a file, kept for all batches that a Python process handles."""
    return TokenCounter(path)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow string array; nulls are empty and other bytes than UTF-8 replaced."""
    texts = texts.cast(pa.large_string()) if texts.null_count == 0 else texts.cast(pa.large_string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.cast(pa.large_binary()).to_pylist()], pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def token_count(text: Column | str, tokenizer: str) -> Column:
    """Number of tokens of a text column; ``tokenizer`` is the path of a JSON file on every machine."""

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(token_counter(tokenizer).count(*_buffers(texts)) if len(texts) else [], pa.int64())

    return count(text)
