"""Ranked search equals scoring every pair of a text and an item in plain Python."""

import math
import random
import re
from collections import Counter

import numpy as np

from termdesk.llm import lexical_search
from termdesk.llm.lexical_search import make_tiles, score_documents, search
from tests.llm.rows import sentence, table


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def rank_by_all_pairs(docs, items, size=10):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents, total = len(counted), sum(n for *_, n in counted)
    holders = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in set(items):
        scored = []
        for doc, count, n in counted:
            m = 100 - 75 + 75 * n * documents // total
            score = 0
            for t in terms(text):
                if t in count:
                    w = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
                    score += w * (1000000000 * count[t] // (1000 * count[t] + 8 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:size], 1)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.collect())


def rows():
    rng = random.Random(4)
    docs = [(i, sentence(rng, rng.randrange(1, 200), 300)) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(25)]  # more ties than places in the ranking
    docs += [(300, None), (301, ""), (302, " .-! \n"), (303, "Été été ÉTÉ w1_W2-w3"), (None, docs[5][1]), (304, "w1 " * 30000)]
    items = [(i, sentence(rng, rng.randrange(1, 40), 400)) for i in range(70)]
    items += [(3, items[3][1]), (90, None), (91, ""), (92, "unheard"), (93, docs[3][1]), (94, "ÉTÉ W2 w2 w2"), (95, "w7 " * 5000)]
    return docs, items


def test_ranking_equals_all_pairs(spark):
    docs, items = rows()
    expected = rank_by_all_pairs(docs, items)
    wide = table(spark, [(*r, 1, "x") for r in docs], "doc_id bigint, text string, item_id int, rank string").repartition(7)
    queries = table(spark, items, "item_id bigint, text string")
    assert found(search(wide, queries)) == expected
    assert found(search(wide, queries, size=2, block_terms=900)) == [r for r in expected if r[1] <= 2]


def test_tiles_are_exact_however_small_their_bound():
    rng = np.random.default_rng(2)
    items = [rng.integers(0, 50, rng.integers(1, 90)) for _ in range(9)]
    weights = rng.integers(1, 5000, 50)
    held = [np.unique(rng.integers(0, 50, 30)) for _ in range(6)]
    impacts = [rng.integers(1, lexical_search.MAX_IMPACT, len(h)) for h in held]
    expected = [[sum(int(weights[t]) * dict(zip(h.tolist(), i.tolist())).get(t, 0) for t in item.tolist()) for item in items] for h, i in zip(held, impacts)]
    for largest in (700, 20_000, 10**9):
        tiles = make_tiles(items, weights, width=4, largest=largest)
        assert all(t.weights.sum(0).max() <= largest for t in tiles)
        row = np.repeat(np.arange(6), [len(h) for h in held])
        assert score_documents(np.concatenate(held), np.concatenate(impacts), row, 6, tiles, 9, 50).tolist() == expected


def test_empty_tables(spark):
    items = table(spark, [(1, "one two")], "item_id bigint, text string")
    assert search(table(spark, []), items).collect() == []
    assert search(table(spark, [(1, None)]), items).collect() == []
    assert search(table(spark, [(1, "one")]), items.limit(0)).collect() == []
