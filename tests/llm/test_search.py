"""Ranked search against a plain scoring of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from periodix.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def expected(docs, items, k):
    counted = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_terms = len(counted), sum(sum(c.values()) for c in counted.values())
    out = []
    for item, text in items:
        scores = []
        for doc, uses in counted.items():
            damping = 50 + 50 * sum(uses.values()) * n_docs // n_terms
            score = 0
            for term in set(terms(text)) & uses.keys():
                df = sum(term in c for c in counted.values())
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * uses[term] // (1000 * uses[term] + 20 * damping))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["été", "ÉTÉ", "日本", "the", "The", "7"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(0, None), (1, ""), (2, " .,-_ "), (3, "The"), (4, "w5 " * 5000)]
    docs += [(i, "-".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(5, 600)]
    docs += [(i, docs[50][1]) for i in range(600, 640)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(30)]
    return docs, items + [(30, None), (31, "?!"), (32, "unseen"), (33, docs[50][1])]


@pytest.mark.parametrize("portion, block", [(10**6, 10**6), (400, 900)])
def test_search_ranks_like_scoring_every_document(spark, made_up, monkeypatch, portion, block):
    monkeypatch.setattr(search, "PORTION", portion)
    monkeypatch.setattr(search, "BLOCK_CHARS", block)
    docs, items = made_up
    docs_table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, n string").repartition(3)
    items_table = spark.createDataFrame(items, "item_id bigint, text string")
    found = search.search(docs_table, items_table, k=7)
    assert sorted(tuple(r) for r in found.collect()) == expected(docs, items, 7)


def test_search_of_empty_tables_and_repeated_items(spark):
    docs = spark.createDataFrame([(None, "a b"), (2, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(5, "a"), (5, "b"), (5, "a")], "item_id bigint, text string")
    once = spark.createDataFrame([(5, "a b")], "item_id bigint, text string")
    assert search.search(docs, items).collect() == search.search(docs, once).collect()
    assert [r.doc for r in search.search(docs, items).orderBy("rank").collect()] == [None, 2]
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
