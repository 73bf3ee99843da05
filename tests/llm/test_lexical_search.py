"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, length string, terms int"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    """Every document scored for every item."""
    counts = [(d, Counter(terms(t))) for d, t, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    out = Counter()
    for item_id, text in set(items):
        found = []
        for doc_id, c in counts:
            factor = 50 + (50 * sum(c.values()) * n_docs) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 20 * factor))
                        for w in set(terms(text)) if c[w])
            if score > 0:
                found.append((-score, -1 if doc_id is None else doc_id))
        out.update((item_id, rank, None if d < 0 else d, -s) for rank, (s, d) in enumerate(sorted(found)[:top], 1))
    return out


def made_up_documents(count, rng):
    """Invented texts over words of very different frequency, with copies, odd rows and a repeated id."""
    words = [f"w{i}" for i in range(120)] + ["É", "é", "x-y", "A1", "a1"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 80))), "s", 1) for i in range(count)]
    rows += [(1000 + i, rows[3][1], None, None) for i in range(count // 3)]
    return rows + [(5000, None, "", 0), (5001, "", "", 0), (5002, "!! --", "", 0), (None, rows[5][1], "", 0), (5, rows[5][1], "", 0), rows[5]]


@pytest.mark.parametrize("block_terms, tree, leaf", [(4096, 2048, 32), (30, 50, 3), (1, 7, 1)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block_terms, tree, leaf):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "TREE_DOCUMENTS", tree)
    monkeypatch.setattr(lexical_search, "LEAF_DOCUMENTS", leaf)
    rng = random.Random(4)
    docs = made_up_documents(300, rng)
    items = [("a", "W1 w40 w41 w99"), ("b", "w0"), ("c", docs[7][1]), ("c", "É a1, W100"), ("d", "nowhere"), ("e", None), ("f", "??"), (None, "w3 w3 w80"), ("b", "w0")]
    got = lexical_search.ranked_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id string, text string"), top=20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(tuple(r) for r in got.collect()) == ranked(docs, items, 20)


def test_nothing_to_search_or_to_ask(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", 0)], SCHEMA), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_documents(docs, items).count() == 1


def test_bounds_leave_subtrees_out(monkeypatch):
    rng = np.random.default_rng(1)
    size, width = 2_000, 60
    # Ten invented languages, each with six terms of its own.
    held = (rng.random((size, width)) < 0.7) & (np.arange(width) % 10 == np.arange(size)[:, None] % 10)
    owner, column = np.nonzero(held)
    tree = lexical_search.DocumentTree(np.arange(size), np.full(size, 100), owner, column, rng.integers(1, 4, len(owner)).astype(np.int32), width)
    item = lexical_search.Item(0, "i", np.array([5, 45, 55]), np.array([900, 1000, 1100]))
    scored, plain = [], lexical_search.scores
    monkeypatch.setattr(lexical_search, "scores", lambda counts, factors, weights: scored.append(len(counts)) or plain(counts, factors, weights))
    best = lexical_search.TopList(5)
    tree.search(item, best)
    whole = plain(tree.counts[:, item.columns], tree.factors, item.weights)
    assert best.scores.tolist() == sorted(whole.tolist(), reverse=True)[:5]
    assert scored[0] == len(tree.ranges) and sum(scored[1:]) < size / 5
