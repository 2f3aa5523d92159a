"""Ranked documents compared with a plain evaluation of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from featgrid.llm import ranked_search

DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain(docs, items, most):
    """Scores by the formula, with Python integers, one pair of texts at a time."""
    split = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n, total = len(split), sum(sum(own.values()) for _, own in split)
    found = []
    for item_id, text in set(items):
        scored = []
        for doc_id, own in split:
            m = 100 - 75 + 75 * sum(own.values()) * n // total
            score = 0
            for term in terms(text):
                df = sum(term in other for _, other in split) if own[term] else 0
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (1000000000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda row: (row[0], row[1], row[2] or 0))[:most], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block", [ranked_search.BLOCK_TERMS, 40])
def test_ranks_equal_a_plain_evaluation(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    draw = random.Random(5)
    words = [draw.choice(["a", "B", "é", "ß9", "日本", "x1"]) + draw.choice(["", "c", "D", "É"]) for _ in range(30)]

    def text(size):
        return "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(size))

    docs = [(2**60 + i, text(draw.choice([1, 5, 60]))) for i in range(60)]
    docs += [docs[3], docs[3], (None, docs[4][1]), (None, docs[4][1]), (1, None), (2, ""), (3, " .,"), (4, docs[5][1]), (5, text(3_000))]
    items = [(i, text(draw.choice([1, 8, 20]))) for i in range(15)]
    items += [items[0], (0, "a b"), (None, items[1][1]), (90, None), (91, ""), (92, "nowhere"), (93, items[2][1] + items[3][1])]
    frames = spark.createDataFrame([(*row, "x") for row in docs], DOCS).repartition(3), spark.createDataFrame([(*row, "x") for row in items], ITEMS)
    for most in (3, 10):
        found = ranked_search.search_documents(*frames, most=most)
        assert sorted(map(tuple, found.collect()), key=repr) == plain(docs, items, most)


def test_shared_sums():
    draw = random.Random(2)
    queries = [[draw.choice([draw.randrange(5), draw.randrange(40)]) for _ in range(draw.randint(1, 30))] for _ in range(50)]
    graph = ranked_search.SharedSums(queries, 40)
    values = np.random.default_rng(1).integers(0, 1000, (40, 7))
    assert (graph.add_up(values) == np.array([values[query].sum(axis=0) for query in queries])).all()
    assert sum(len(parts) for parts, _ in graph.levels) < sum(map(len, queries))


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b", "x")], DOCS)
    items = spark.createDataFrame([(1, "a", "x")], ITEMS)
    assert ranked_search.search_documents(none, items).count() == 0
    assert ranked_search.search_documents(some, items.where("false")).count() == 0
    assert ranked_search.search_documents(some, items).count() == 1
