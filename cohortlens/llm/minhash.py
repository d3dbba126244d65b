"""MinHash signatures of texts over their word windows, many texts at a time."""

from __future__ import annotations

import math

import numpy as np

from cohortlens.llm.text_blocks import WINDOW, TextBlock, mix

#: Signature value of a text without words.
EMPTY = np.uint32(0xFFFFFFFF)


def permutations(n: int, seed: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers and offsets of ``n`` universal hash functions ``a * x + b`` modulo 2**32."""
    draws = mix(np.arange(seed << 20, (seed << 20) + 2 * n, dtype=np.uint64))
    halves = (draws >> np.uint64(32)).astype(np.uint32)
    return halves[:n] | np.uint32(1), halves[n:]


def signatures(block: TextBlock, hashes: tuple[np.ndarray, np.ndarray], window: int = WINDOW) -> np.ndarray:
    """One row per text: the least value of each hash function over the text's word windows.

    Two signatures agree at a position with a probability equal to the Jaccard similarity of the
    two sets of windows. A text of fewer words than a window has one window of all its words.
    """
    windows, bounds = block.windows(window)
    values = (windows >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(block), len(hashes[0])), EMPTY, dtype=np.uint32)
    if len(full):
        for k, (a, b) in enumerate(zip(*hashes, strict=True)):
            out[full, k] = np.minimum.reduceat(values * a + b, bounds[full])
    return out


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band, so that pairs at ``threshold`` share a band with probability ``recall``.

    Of the choices that need at most ``max_hashes`` hash functions, the one with the most rows: it
    brings the fewest dissimilar pairs together.
    """
    best = None
    for rows in range(1, max_hashes + 1):
        bands = 1 if threshold >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"no bands of {max_hashes} hash functions reach recall {recall} at {threshold}")
    return best


def band_hashes(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit hash of each band of each signature row; equal only within the same band number."""
    out = np.empty((len(signature), bands), dtype=np.uint64)
    for band in range(bands):
        h = np.full(len(signature), band + 1, dtype=np.uint64)
        for r in range(band * rows, band * rows + rows):
            h = mix(h * np.uint64(0x100000001B3) + signature[:, r])
        out[:, band] = h
    return out
