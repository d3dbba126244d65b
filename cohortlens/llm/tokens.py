"""Token ids of many texts at once, for byte-level BPE tokenizers.

A byte-level tokenizer splits a text before white space that follows other characters, so such
stretches are tokenized on their own without changing the ids. Most stretches are words seen before:
each distinct one is tokenized once and its ids are copied by numpy.
"""

from __future__ import annotations

import base64
import os
from itertools import repeat

import numpy as np

from cohortlens.llm.text_blocks import _SPACE, TextBlock

CACHE_ENTRIES = 250_000
#: How the vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def valid_utf8(block: TextBlock) -> TextBlock:
    """The block, with bytes that are not UTF-8 replaced."""
    try:
        block.data.tobytes().decode()
        return block
    except UnicodeDecodeError:
        texts = [block.data[lo:hi].tobytes().decode(errors="replace").encode() for lo, hi in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
        return TextBlock(np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0, *map(len, texts)]))


def stretch_starts(block: TextBlock) -> np.ndarray:
    """Where texts begin, and white space that follows another character."""
    space = _SPACE[block.data]
    starts = np.zeros(len(block.data) + 1, dtype=bool)
    starts[1:-1] = space[1:] & ~space[:-1]
    # White space outside ASCII joins the white space after it: no start right behind it.
    tails = np.flatnonzero(starts[:-1])
    tails = tails[block.data[tails - 1] >= 0x80]
    two, three = block.data[np.maximum(tails - 2, 0)], block.data[np.maximum(tails - 3, 0)]
    starts[tails[(two == 0xC2) | np.isin(three, (0xE1, 0xE2, 0xE3))]] = False
    starts[block.offsets] = True
    return np.flatnonzero(starts[:-1])


class StretchTokenizer:
    """Token ids of text blocks by a byte-level vocabulary given as a rank file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # No special tokens: their strings in a text are ordinary text.
        self._encoding = tiktoken.Encoding("stretches", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._clear()

    def _clear(self) -> None:
        self._known: dict[int, int] = {}
        self._ids, self._bounds = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def _tokenize(self, text: bytes) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text.decode()), dtype=np.uint32)

    def _add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Tokenize new stretches, most of them in one call; their entries in the cache.

        Joined to others, a stretch must begin with white space and end without it. Those at the
        start or end of a text may not, and are tokenized by themselves.
        """
        two, three = data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
        odd_end = (data[ends - 1] >= 0x80) & ((two == 0xC2) | np.isin(three, (0xE1, 0xE2, 0xE3)))
        joins = _SPACE[data[starts]] & ~_SPACE[data[ends - 1]] & ~odd_end
        lo, n = starts[joins], (ends - starts)[joins]
        upto = np.cumsum(n)
        text = data[np.arange(n.sum()) + np.repeat(lo - upto + n, n)]
        ids = self._tokenize(text.tobytes())
        bounds = np.searchsorted(np.cumsum(self._token_bytes[ids]), upto) + 1
        alone = [self._tokenize(data[a:b].tobytes()) for a, b in zip(starts[~joins], ends[~joins], strict=True)]
        more = np.cumsum([len(ids), *map(len, alone)])[1:]
        entries = np.empty(len(keys), dtype=np.int64)
        entries[np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])] = np.arange(len(keys)) + len(self._known)
        self._known.update(zip(keys.tolist(), entries.tolist(), strict=True))
        self._bounds = np.concatenate([self._bounds, self._bounds[-1] + bounds, self._bounds[-1] + more]).astype(np.int64)
        self._ids = np.concatenate([self._ids, ids, *alone])
        return entries

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, ...]:
        """All ids of a block of valid UTF-8, each text followed by ``end_id``.

        Returns the ids, the bounds of each text among them, and for each stretch its position among
        them and the byte it starts at.
        """
        starts = stretch_starts(block)
        ends = np.append(starts[1:], len(block.data))
        hashes, first, which = np.unique(block.span_hash(starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > CACHE_ENTRIES:
            self._clear()
        keys = hashes.tolist()
        entry = np.fromiter(map(self._known.get, keys, repeat(-1)), dtype=np.int64, count=len(keys))
        new = entry < 0
        if new.any():
            entry[new] = self._add(block.data, starts[first[new]], ends[first[new]], hashes[new])
        entry = entry[which]
        at = np.searchsorted(starts, block.offsets[1:])  # where each text ends among the stretches
        pool = np.append(self._ids, np.uint32(end_id))
        lo = np.insert(self._bounds[entry], at, len(pool) - 1)
        n = np.insert(self._bounds[entry + 1] - self._bounds[entry], at, 1)
        positions = np.concatenate([[0], np.cumsum(n)])
        ids = pool[np.arange(positions[-1]) + np.repeat(lo - positions[:-1], n)]
        end_ids = at + np.arange(len(at))
        texts = np.concatenate([[0], positions[end_ids] + 1])
        return ids, texts, np.delete(positions[:-1], end_ids), starts
