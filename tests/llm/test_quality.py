"""Counts of the quality rules equal a direct count; both models tell made-up good texts from bad ones."""

import random
import re
import tracemalloc

import pyarrow as pa

from termdesk.llm import rules
from termdesk.llm.quality_score import quality_scores
from termdesk.llm.rules import keep_content, quality_rules
from tests.llm.rows import DOCS, sentence, table, write

LABELS = "doc_id bigint, quality int"


def good(rng):
    return "\n".join(sentence(rng, rng.randrange(8, 20), 5000).capitalize() + "." for _ in range(6))


def bad(rng):
    return "\n".join(f"BUY ### {rng.randrange(10**6)} $$$ | CLICK {rng.randrange(99)} | !!! ***" for _ in range(6))


def corpus(n=400):
    rng = random.Random(9)
    return [(i, good(rng) if i % 2 else bad(rng)) for i in range(n)], [(i, i % 2) for i in range(n)]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rules(spark, tmp_path):
    rows, labels = corpus()
    rng = random.Random(10)
    odd = [None, "", " \n \t", "é 😀 #*", "a b c d e f " * 30, *("\n".join(sentence(rng, 4, 3) for _ in range(9)) for _ in range(50))]
    rows += [(1000 + i, t) for i, t in enumerate(odd)] + [rows[1]]
    write(table(spark, rows), tmp_path, "documents")
    write(table(spark, labels, LABELS), tmp_path, "labels")
    text = dict(rows)
    found = quality_rules(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        n, chars, symbols, lines, repeated = counts(text[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated), text[r.doc_id]
        assert r.base_failed == (n < 10 or 100 * repeated > 20 * n)
        assert not (r.base_failed and r.kept)
        if r.doc_id < 1000:
            assert r.kept == bool(r.doc_id % 2)


def test_arrays_stay_small_when_many_texts_come_at_once():
    rng = random.Random(11)
    texts = pa.array([sentence(rng, 1000) for _ in range(400)] * 2)
    tracemalloc.start()
    try:
        assert sum(map(len, rules._line_features.func(iter([texts])))) == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


def test_lines_of_one_text_can_differ(spark, tmp_path):
    rows, labels = corpus()
    rng = random.Random(12)
    mixed = [f"{good(rng)}\n{good(rng)}\n{bad(rng)}" for _ in range(10)] + [f"{bad(rng)}\n{bad(rng)}\n{good(rng).split(chr(10))[0]}" for _ in range(10)]
    write(table(spark, rows + [(1000 + i, t) for i, t in enumerate(mixed)]), tmp_path, "documents")
    write(table(spark, labels, LABELS), tmp_path, "labels")
    found = [r for r in quality_rules(spark, str(tmp_path)).collect() if r.doc_id >= 1000]
    assert all(0 < r.content_share < 1 for r in found)
    assert all(r.kept == (r.doc_id < 1010) for r in found)


def test_kept_documents_have_all_columns(spark):
    rows, labels = corpus(100)
    docs = table(spark, [(i, t, i) for i, t in rows], f"{DOCS}, report int")
    kept = keep_content(docs, table(spark, labels, LABELS))
    assert kept.columns == docs.columns
    assert {r.report for r in kept.collect()} == set(range(1, 100, 2))
    assert keep_content(docs.limit(0), table(spark, labels, LABELS)).count() == 0


def test_scores_hold_on_unseen_documents(spark, tmp_path):
    rows, labels = corpus()
    write(table(spark, [*rows, (1000, None), (1001, ""), (1001, "")]), tmp_path, "documents")
    write(table(spark, labels, LABELS), tmp_path, "labels")
    found = quality_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 3
    assert all(0 <= r.score <= 1 for r in found)
    unseen = [r for r in found if r.held_out and r.doc_id < 1000]
    assert len(unseen) > 50
    assert sum(r.predicted == r.doc_id % 2 for r in unseen) >= 0.95 * len(unseen)
