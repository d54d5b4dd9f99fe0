"""Words of a text as 64-bit numbers, computed for whole texts at once with numpy."""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BLOCK = 1 << 20


def _scramble(x: int) -> int:
    x = (x ^ (x >> 30)) * 0xBF58476D1CE4E5B9 & _MASK
    x = (x ^ (x >> 27)) * 0x94D049BB133111EB & _MASK
    return x ^ (x >> 31)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Splits UTF-8 text at separator bytes and hashes each word, with A-Z read as a-z.

    A word's hash is a polynomial over its bytes, taken from one running sum
    over the text, so the cost is a few array operations per text whatever
    its number of words. Long texts are read in blocks cut at a separator.
    """

    def __init__(self, separators: bytes):
        codes = [_scramble(i + 1) for i in range(256)]
        for upper in range(65, 91):
            codes[upper] = codes[upper + 32]
        self.codes = np.array(codes, np.uint64)
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.up = _powers(_BASE, n)
        self.down = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the words and the byte offsets where they start and end."""
        parts, at = [], 0
        while at < len(text) or not parts:
            piece = np.frombuffer(text, np.uint8, count=min(_BLOCK, len(text) - at), offset=at)
            if at + len(piece) < len(text):
                gaps = np.flatnonzero(~self.inside[piece])
                if len(gaps):
                    piece = piece[: gaps[-1] + 1]
                else:
                    piece = np.frombuffer(text, np.uint8, offset=at)
            h, start, end = self._block(piece)
            parts.append((h, start + at, end + at))
            at += max(1, len(piece))
        return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))

    def _block(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(data) > len(self.up):
            self._grow(2 * len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self.inside[data]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.up[: len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self.down[start]), start, end

    def spans(self, words: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        """Hashes of the word runs ``lo`` (included) to ``hi`` (excluded), in order."""
        if len(words) > len(self.up):
            self._grow(2 * len(words))
        total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=total[1:])
        return mix((total[hi] - total[lo]) * self.down[lo])


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of ``k`` words; a shorter text is one run, an empty one has none."""
    k = min(k, len(words))
    if not k:
        return words
    out = np.full(len(words) - k + 1, k, np.uint64)
    for j in range(k):
        out = (out + words[j : len(words) - k + 1 + j]) * np.uint64(0xD6E8FEB86659FD93)
    return mix(out)
