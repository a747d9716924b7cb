"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than space and 0x09-0x0D. Texts are hashed in
stretches of about 256 kB, so memory stays bounded however long a text is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

STRETCH = 1 << 18
# Longer words are hashed on their own: a polynomial modulo 2**64 has known
# collisions between very long strings of two symbols.
LONG_WORD = 256

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_FOLDED = _VALUES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(n, STRETCH + 1), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (plus the total)."""
    data, offsets = text_buffer(column)
    table = _FOLDED if fold_case else _VALUES
    row_starts = np.unique(offsets[:-1])
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + STRETCH, len(data))
        if end < len(data):
            end = _cut(data, row_starts, at, end)
        piece = data[at:end]
        word = ~_SPACE[piece]
        fresh = np.zeros(len(piece) + 1, dtype=bool)
        lo, hi = np.searchsorted(row_starts, (at, end))
        fresh[row_starts[lo:hi] - at] = True
        fresh[0] = fresh[-1] = True
        first = word.copy()
        first[1:] &= ~word[:-1] | fresh[1:-1]
        last = word.copy()
        last[:-1] &= ~word[1:] | fresh[1:-1]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(table[piece] * up[: len(piece)], out=total[1:])
        found = mix((total[stop] - total[begin]) * down[begin] + (stop - begin).astype(np.uint64))
        for i in np.flatnonzero(stop - begin > LONG_WORD):
            text = piece[begin[i] : stop[i]].tobytes()
            digest = hashlib.blake2b(text.lower() if fold_case else text, digest_size=8).digest()
            found[i] = int.from_bytes(digest, "little")
        hashes.append(found)
        starts.append(begin + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(data: np.ndarray, row_starts: np.ndarray, at: int, end: int) -> int:
    """A cut near ``end`` that splits no word."""
    row = row_starts[np.searchsorted(row_starts, end, side="right") - 1]
    spaces = np.flatnonzero(_SPACE[data[max(at, end - 4096) : end]])
    before = max(row, max(at, end - 4096) + spaces[-1] if len(spaces) else 0)
    if before > at:
        return int(before)
    following = np.searchsorted(row_starts, end, side="right")
    limit = row_starts[following] if following < len(row_starts) else len(data)
    while end < limit:
        spaces = np.flatnonzero(_SPACE[data[end : min(end + STRETCH, limit)]])
        if len(spaces):
            return int(end + spaces[0])
        end = min(end + STRETCH, limit)
    return int(limit)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words that start at each position.

    Built by doubling; positions near the end of the array have no full sequence.
    """
    out, done, span, part = None, 0, 1, words
    factor = np.uint64(0xD6E8FEB86659FD93)
    remaining = length
    while remaining:
        if remaining & 1:
            if out is None:
                out, done = part, span
            else:
                n = len(part) - done
                out = out[:n] * np.uint64(pow(int(factor), span, 1 << 64)) + part[done : done + n] if n > 0 else part[:0]
                done += span
        remaining >>= 1
        if remaining:
            n = max(len(part) - span, 0)
            part = part[:n] * np.uint64(pow(int(factor), span, 1 << 64)) + part[span : span + n]
            span *= 2
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values that start at each position with a full window."""
    if len(values) < width:
        return values[:0]
    span, part = 1, values
    while span * 2 <= width:
        part = np.minimum(part[:-span], part[span:])
        span *= 2
    rest = width - span
    return np.minimum(part[: len(part) - rest], part[rest:]) if rest else part
