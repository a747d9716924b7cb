"""Document fingerprints by winnowing.

A text is hashed at every character as a gram of ``GRAM`` characters. In each
window of ``WINDOW`` neighbouring grams the smallest hash is chosen, the rightmost
one on ties, and kept with its position. Two texts that share any passage of
``GUARANTEE`` characters therefore share a chosen hash, and the positions tell
where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StringType

from bazaar.llm.words import sliding_min

GRAM = 16
# Small enough that a text of a few words has several chosen grams, and stays alike when a part is edited.
WINDOW = 20
GUARANTEE = GRAM + WINDOW - 1


def winnow(text: str) -> np.ndarray:
    """Chosen grams in order: hash in the upper 32 bits, character position in the lower ones."""
    part = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
    if not len(part):
        return part
    span = 1
    while span < GRAM:  # a text shorter than a gram is hashed as far as it goes
        ahead = np.zeros_like(part)
        ahead[: max(len(part) - span, 0)] = part[span:]
        part = (part * np.uint64(pow(0x9E3779B97F4A7C15, span, 1 << 64))) + ahead
        span *= 2
    part = part[: max(len(part) - GRAM + 1, 1)]
    part = (part ^ (part >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(len(part), dtype=np.uint64)
    last = np.uint64(0xFFFFFFFF)
    ranked = (part & ~last) | (last - places)
    lowest = sliding_min(ranked, min(WINDOW, len(ranked)))
    chosen = lowest[np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))]
    return (chosen & ~last) | (last - (chosen & last))


def _written(chosen: np.ndarray) -> str:
    return chosen.astype(">u8").tobytes().hex()


def _hashes(fingerprint: str) -> np.ndarray:
    return np.unique(np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4")[::2])


@arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column: 16 hex digits per chosen gram, 8 for its hash and 8 for its position.

    Equal texts have equal fingerprints; null and empty texts have an empty one.
    """
    return pa.array([_written(winnow(t.as_py() or "")) for t in texts], pa.string())


@arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of distinct chosen hashes that two fingerprints have in common, from 0 to 1.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    found = []
    for a, b in zip(left, right, strict=True):
        a, b = a.as_py() or "", b.as_py() or ""
        if a == b:
            found.append(1.0)
            continue
        a, b = _hashes(a), _hashes(b)
        common = len(np.intersect1d(a, b, assume_unique=True))
        found.append(common / (len(a) + len(b) - common))
    return pa.array(found, pa.float64())
