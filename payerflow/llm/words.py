"""Vectorised word hashing over batches of texts.

A word is a run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return); letters
A-Z are lower-cased.  Texts are handled as UTF-8 bytes in slices of about a
megabyte, with a few numpy passes over each slice instead of a Python step
per word, so memory stays bounded however long a batch is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of text slices; keeps its power tables between slices.

    ``spans`` holds the first and past-the-last byte of every word of the
    latest slice, in its texts joined by one byte.  With ``fold_case`` off,
    letters keep their case.
    """

    def __init__(self, separators: bytes = b" \t\n\x0b\x0c\r", fold_case: bool = True):
        self.space = np.zeros(256, bool)
        self.space[list(separators)] = True
        self.lower = np.arange(1, 257, dtype=np.uint64)
        if fold_case:
            self.lower[65:91] += np.uint64(32)
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        n = len(data)
        if n > len(self.up):
            size = n + SLICE_BYTES // 4
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        space = self.space[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            edges = np.concatenate([[0], edges])
        starts, ends = self.spans = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.lower[data] * self.up[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        bounds = np.cumsum([len(t) + 1 for t in texts])
        counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
        return hashes, counts


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES):
    """Split an Arrow column of texts into (first row, list of bytes) slices.

    Nulls become empty.  A slice ends once it holds ``slice_bytes``, about a
    megabyte, so one very long text is a slice of its own.
    """
    column = column.cast(pa.large_binary())
    first, held, size = 0, [], 0
    for row, value in enumerate(column):
        text = value.as_py() or b""
        held.append(text)
        size += len(text)
        if size >= slice_bytes:
            yield first, held
            first, held, size = row + 1, [], 0
    if held:
        yield first, held


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    n = len(hashes)
    rolled = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        rolled[: n - k] = (rolled[: n - k] + hashes[k:] + np.uint64(k + 1)) * np.uint64(0xC2B2AE3D27D4EB4F | 1)
        rolled[: n - k] ^= rolled[: n - k] >> np.uint64(29)
    rolled = mix(rolled)
    out, at = [], 0
    for count in counts.tolist():
        if count >= size:
            out.append(np.unique(rolled[at: at + count - size + 1]))
        elif count:
            value = np.uint64(count)
            whole = np.full(1, value)
            for word in hashes[at: at + count]:
                whole = mix(whole * np.uint64(31) + word)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
        at += count
    return out
