"""Hashes of every window of a sequence, and the cut of a sequence into runs of windows around anchors.

A sequence is an array of 64-bit unit hashes: the words or the bytes of a text. With ``window`` and
``anchor`` given in units, each window's anchor is the inner stretch of ``anchor`` units whose hash is least.
Equal windows have the same anchor at the same place, so they always meet under that anchor's hash.
Neighbouring windows mostly share an anchor and form one run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
HIGH = np.uint64(0xFFFFFFFF00000000)
LOW = np.uint64(0xFFFFFFFF)
# Units handled at once; longer sequences are cut in overlapping parts.
PART = 1 << 20
BYTE_UNITS = np.random.default_rng(97).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, 4096), base, np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Spans:
    """Hashes of any stretch of a sequence in constant time."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers(BASE, len(units)), out=self.sums[1:])
        self.back = powers(INVERSE, len(units) + 1)

    def hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.back[start] + np.asarray(length, np.uint64))

    def hash_all(self, length: int) -> np.ndarray:
        """The hash of every stretch of ``length`` units; its high bits are as good as random."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.back[:n]


@dataclass
class Runs:
    """Runs of windows: first window, number of windows, and hashes of the anchor and of all the run covers."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima over blocks in both directions."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def cut_runs(units: np.ndarray, window: int, anchor: int) -> Runs:
    """All windows of the sequence, grouped in runs that share an anchor; none if it is shorter than a window."""
    parts = []
    for first in range(0, max(1, len(units) - window + 1), PART):
        part = units[first:first + PART + window - 1]
        if len(part) < window:
            break
        spans = Spans(part)
        inner = spans.hash_all(anchor)
        place = window_minima((inner & HIGH) | np.arange(len(inner), dtype=np.uint64), window - anchor + 1) & LOW
        start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        windows = np.diff(start, append=len(place))
        at = place[start].astype(np.int64)
        content = spans.hash(start, windows + window - 1) + mixed((at - start).astype(np.uint64))
        parts.append((start + first, windows, inner[at], content))
    if not parts:
        empty = np.zeros(0, np.int64)
        return Runs(empty, empty, empty.astype(np.uint64), empty.astype(np.uint64))
    return Runs(*(np.concatenate(column) for column in zip(*parts)))


def covered(n: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``n`` units lie in any of the stretches."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    return np.cumsum(edges[:-1]) > 0
