"""Items held by documents equal those found by comparing every item with every document."""

import random

from termdesk.llm.decontamination import contained_items, without_leaks
from tests.llm.rows import DOCS, sentence, table


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_finds_equal_comparing_everything(spark):
    rng = random.Random(6)
    items = [(i, sentence(rng, rng.choice([3, 8, 20, 60]))) for i in range(40)] + [(90, None), (91, ""), (92, "One"), (3, "w1 w2 w3 w4 w5 w6")]
    docs = [(0, None), (1, ""), (2, "one"), (3, "one two")]
    for i in range(4, 120):
        words = items[rng.randrange(40)][1].upper().split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, f"{sentence(rng, rng.choice([0, 200, 2000]))} {' '.join(words)} {sentence(rng, 50)}"))
    docs.append(docs[-1])
    want = set()
    for d, text in docs:
        for i, item in items:
            a, b = shingle_set(item), shingle_set(text)
            if a and len(a & b) >= 0.75 * len(a):
                want.add((d, i))
    found = contained_items(table(spark, docs), table(spark, items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert len(want) > 20


def test_clean_documents_stay_whole(spark):
    docs = table(spark, [(1, "a b c d e f g", 1), (2, "h i j k l m", 2), (3, None, 3)], f"{DOCS}, item_id int")
    items = table(spark, [(1, "b c d e f")], "item_id bigint, text string")
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.item_id for r in kept.collect()) == [2, 3]
    assert without_leaks(docs, items.limit(0)).count() == 3
    assert without_leaks(docs.limit(0), items).count() == 0
