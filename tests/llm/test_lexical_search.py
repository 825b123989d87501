"""Ranked documents against a plain scan, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from sparkmine.llm import lexical_search
from sparkmine.llm.lexical_search import Documents, TermTree, rank_documents

DOCS = "doc_id long, text string, score string, rank int"
ITEMS = "item_id long, text string, doc_id long"


def terms_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, items, k=10):
    found = [(doc_id, Counter(terms_of(text))) for doc_id, text, *_ in docs]
    number, length = sum(1 for _, terms in found if terms), sum(terms.total() for _, terms in found)
    df = Counter(term for _, terms in found for term in terms)
    wanted = {}
    for item_id, text, *_ in items:
        wanted.setdefault(item_id, set()).update(terms_of(text))
    rows = []
    for item_id, terms in wanted.items():
        scores = []
        for doc_id, own in found:
            if doc_id is None or not own:
                continue
            m = 10 + 90 * own.total() * number // length
            score = sum(
                math.floor(1000 * math.log((2 * number + 2) / (2 * df[term] + 1))) * (10 ** 9 * own[term] // (1000 * own[term] + 8 * m))
                for term in terms if term in own
            )
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=repr)


def made_up(rng):
    words = [f"w{at}" for at in range(300)] + ["É", "Straße", "漢字", "x_y", "A-B", "naïve"]
    weights = [1 / (at + 1) for at in range(len(words))]
    docs = [(at, " ".join(rng.choices(words, weights, k=rng.choice([3, 30, 200]))), "s", None) for at in range(400)]
    docs += [(at + 400, docs[at][1].upper(), None, 1) for at in range(0, 60, 2)]
    docs += [(500, None, None, 1), (501, "", None, 1), (502, "--- !", None, 1), (None, "w1 w2 w299", None, 1), docs[5], docs[5]]
    docs.append((503, " ".join(rng.choices(words, k=30000)), None, 1))
    items = [(at, " ".join(rng.choices(words, k=rng.randint(1, 40))), None) for at in range(40)]
    return docs, items + [(90, None, None), (91, "", 1), (92, "unseen words", 1), (3, "w250 W251", 1), (None, "w4 w5", 1)]


def test_ranking_matches_a_plain_scan(spark, monkeypatch):
    docs, items = made_up(random.Random(5))
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    assert sorted((tuple(row) for row in found.collect()), key=repr) == plain_ranking(docs, items)
    # Several blocks of items give the same.
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 1500)
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    assert sorted((tuple(row) for row in found.collect()), key=repr) == plain_ranking(docs, items)


def test_nothing_to_rank(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "w1", None)], ITEMS)
    assert rank_documents(docs, items).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "w1", None, 1)], DOCS), items.limit(0)).count() == 0


def test_low_bounds_are_not_searched():
    draw = np.random.default_rng(1)
    # Every document has frequent terms; one in twenty has one of the rare terms 80 to 89.
    paths = [np.unique(np.append(draw.integers(0, 40, 12), draw.integers(80, 90) if at % 20 == 0 else 5)) for at in range(2000)]
    terms = np.concatenate(paths)
    documents = Documents(np.arange(2000), np.array([len(path) for path in paths]), terms, np.ones_like(terms), np.full(2000, 100))
    wanted, weights = np.array([20, 30, 80, 81, 82, 83, 84, 85, 95]), np.array([50, 100] + [9000] * 7)
    tree, nothing = TermTree(documents, wanted, weights), np.zeros(0, dtype=np.int64)
    scores, ids = tree.search((nothing, nothing), 10)
    every = [(-sum(int(weights[wanted == term][0]) * (10 ** 9 // 1800) for term in path if term in wanted), at) for at, path in enumerate(paths)]
    assert list(zip((-scores).tolist(), ids.tolist())) == sorted(every)[:10]
    assert tree.scored < 200
