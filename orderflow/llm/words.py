"""Words of UTF-8 texts as arrays: where they start and end, and their hashes."""

from __future__ import annotations

import numpy as np

from orderflow.llm.rolling import BASE, BYTE_UNITS, INVERSE, mixed, powers

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Bytes hashed at once; the cut falls on white space where there is any.
STEP = 1 << 22


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of bytes other than ASCII white space."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~SPACE[np.frombuffer(text, np.uint8)]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word."""
    out = []
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP, "right")))
        low, high = int(starts[first]), int(ends[last - 1])
        raw = np.frombuffer(text, np.uint8, high - low, low)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE_UNITS[raw] * powers(BASE, len(raw)), out=sums[1:])
        s, e = starts[first:last] - low, ends[first:last] - low
        out.append(mixed((sums[e] - sums[s]) * powers(INVERSE, len(raw) + 1)[s] + (e - s).astype(np.uint64)))
        first = last
    return np.concatenate(out) if out else np.zeros(0, np.uint64)
