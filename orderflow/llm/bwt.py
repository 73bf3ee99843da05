"""Repeated windows in a set of strings, from shard Burrows-Wheeler transforms merged by interleaving.

A symbol is eight bytes, so a string is read as eight sequences, one per starting offset, and a window of
200 bytes is 25 symbols. Each shard sorts its own suffixes once. The merge never sorts suffixes again: it
keeps the order in which the shards' rows interleave. One pass over the transforms refines that interleave by
one symbol and marks where neighbouring rows begin to differ; rows that differ from both neighbours are done.
After as many passes as a window has symbols, the rows that are left share a whole window.
"""

from __future__ import annotations

import numpy as np

SYMBOL_BYTES = 8
SHARDS = 4


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    """Stable order of non-negative integers by 16-bit digits, which numpy sorts by counting."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    return order if symbols.dtype == np.uint16 else order[np.argsort((symbols[order] >> 16).astype(np.uint16), kind="stable")]


class Strings:
    """Strings laid end to end, with a symbol and an end mark for every suffix."""

    def __init__(self, strings: list[bytes]):
        lengths = np.array([len(s) for s in strings], np.int64)
        self.first = np.concatenate([[0], np.cumsum(lengths + 1)])
        total = int(self.first[-1])
        raw = np.frombuffer(b"\0".join(strings) + bytes(1 + SYMBOL_BYTES), np.uint8)
        words = np.zeros(total, np.uint64)
        for i in range(SYMBOL_BYTES):
            words = words << np.uint64(8) | raw[i:i + total]
        self.owner = np.repeat(np.arange(len(strings)), lengths + 1)
        self.left = self.first[self.owner + 1] - 1 - np.arange(total)
        whole = self.left >= SYMBOL_BYTES
        self.symbol = np.zeros(total, np.int64)
        self.symbol[whole] = np.unique(words[whole], return_inverse=True)[1] + 1


def sorted_suffixes(symbol: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The order of all suffixes of one shard, by doubling the compared length. Ends sort first and all differ."""
    ends = symbol == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbol + int(ends.sum()))
    step, places = SYMBOL_BYTES, np.arange(len(rank))
    while True:
        beyond = np.where(left >= step, rank[np.minimum(places + step, len(rank) - 1)] + 1, 0)
        key = rank * np.int64(len(rank) + int(symbol.max()) + 2) + beyond
        order = np.argsort(key)
        fresh = np.diff(key[order], prepend=-1) != 0
        if fresh.all():
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh) - 1
        step *= 2


def repeated_windows(strings: list[bytes], window: int) -> list[np.ndarray]:
    """Per string, the starts of windows that occur more than once in all strings.

    ``window`` is a multiple of eight. A window that occurs twice in one string counts as repeated.
    """
    if window % SYMBOL_BYTES:
        raise ValueError(f"window must be a multiple of {SYMBOL_BYTES}")
    text = Strings(strings)
    suffixes, before, back = [], [], []
    for part in np.array_split(np.arange(len(strings)), min(SHARDS, len(strings))):
        low, high = int(text.first[part[0]]), int(text.first[part[-1] + 1])
        symbol = text.symbol[low:high]
        order = sorted_suffixes(symbol, text.left[low:high])
        row = np.empty(len(order), np.int64)
        row[order] = np.arange(len(order))
        inside = order - SYMBOL_BYTES >= text.first[text.owner[order + low]] - low
        earlier = np.where(inside, order - SYMBOL_BYTES, 0)
        suffixes.append(order + low)
        before.append(np.where(inside, symbol[earlier], 0))
        back.append(row[earlier] + low)
    place, before, back = np.concatenate(suffixes), np.concatenate(before), np.concatenate(back)
    before = before.astype(np.uint16 if before.max() < 1 << 16 else np.uint32)
    # Before the first pass no symbol is compared: the shards follow each other and form one block.
    rows, block = np.arange(len(place)), np.zeros(len(place), np.int32)
    for _ in range(window // SYMBOL_BYTES):
        symbol = before[rows]
        inner = np.flatnonzero(symbol)
        if not len(inner):
            rows = rows[:0]
            break
        order = inner[_stable_order(symbol[inner])]
        symbol, old, rows = symbol[order], block[order], back[rows[order]]
        differs = np.ones(len(order) + 1, bool)
        differs[1:-1] = (symbol[1:] != symbol[:-1]) | (old[1:] != old[:-1])
        # A row alone in its block has met all it shares with others.
        shared = ~(differs[1:] & differs[:-1])
        rows, block = rows[shared], np.cumsum(differs[:-1], dtype=np.int32)[shared]
    found = np.sort(place[rows])
    cuts = np.searchsorted(found, text.first)
    return [found[a:b] - first for a, b, first in zip(cuts[:-1], cuts[1:], text.first)]
