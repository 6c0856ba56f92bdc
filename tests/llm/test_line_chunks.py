"""Repeated passages stay in one document; everything else stays as it was."""

import random

import pytest

from termdesk.llm.line_chunks import remove_repeated_chunks
from tests.llm.rows import DOCS, sentence, table


def test_shared_passages_go_and_own_lines_stay(spark):
    rng = random.Random(4)
    passage = [sentence(rng, 12) for _ in range(12)]
    long_line = sentence(rng, 60)
    own = [[sentence(rng, 9, 10**6) for _ in range(6)] for _ in range(4)]
    rows = [(i, "\n".join([*own[i][:3], *passage, *own[i][3:], long_line])) for i in range(4)]
    rows += [(10, None), (11, ""), (12, "one short line"), (13, "one short line"), (14, "\n\n \n")]
    cleaned = {r.doc_id: r.text for r in remove_repeated_chunks(table(spark, rows)).collect()}
    assert cleaned[0] == rows[0][1]
    for i in (1, 2, 3):
        left = cleaned[i].split("\n")
        assert [line for line in left if line in own[i]] == own[i]
        assert long_line not in left
        assert not any(line in passage for line in left)
    assert [cleaned[i] for i in range(10, 15)] == [t for _, t in rows[4:]]


@pytest.mark.parametrize("n_lines", [2, 3, 4, 5])
def test_short_lines_go_if_they_make_50_words_together(spark, n_lines):
    rng, rows, expected = random.Random(n_lines), [], {}
    for i in range(0, 80, 2):
        words = [50 // n_lines + (k < 50 % n_lines) for k in range(n_lines)]
        passage, near_miss = [sentence(rng, n, 10**6) for n in words], [sentence(rng, n, 10**6) for n in (25, 24)]
        own = [[sentence(rng, 9, 10**6) for _ in range(6)] for _ in range(2)]
        for k in range(2):
            rows.append((i + k, "\n".join([*own[k][: 2 + k], *passage, *own[k][2 + k : 5], *near_miss, *own[k][5:]])))
        expected[i], expected[i + 1] = rows[-2][1], "\n".join([*own[1][:5], *near_miss, *own[1][5:]])
    assert {r.doc_id: r.text for r in remove_repeated_chunks(table(spark, rows)).collect()} == expected


def test_overlapping_passages_keep_every_line_somewhere(spark):
    rng = random.Random(8)
    lines = [sentence(rng, 20, 10**6) for _ in range(8)]
    rows = [(1, "\n".join(lines[3:8])), (2, "\n".join(lines[1:6])), (3, "\n".join(lines[:4])), (4, "\n".join(lines[:2] * 4))]
    cleaned = {r.doc_id: r.text.split("\n") for r in remove_repeated_chunks(table(spark, rows)).collect()}
    assert cleaned == {1: lines[3:8], 2: lines[1:3], 3: lines[:1], 4: lines[:2] * 2}


def test_repeats_within_a_text_repeated_rows_and_clashing_columns(spark):
    line = sentence(random.Random(5), 55)
    docs = table(spark, [(1, f"{line}\n{line}", 7, "a"), (2, "x", 8, "b"), (2, "x", 8, "b"), (None, line, 9, "c")], f"{DOCS}, hash int, keeper string")
    cleaned = remove_repeated_chunks(docs)
    assert cleaned.columns == [*docs.columns, "chunks_removed"]
    assert sorted((r.text, r.hash, r.chunks_removed) for r in cleaned.collect()) == sorted([(line, 7, 1), ("x", 8, 0), ("x", 8, 0), (line, 9, 0)])


def test_empty_table(spark):
    assert remove_repeated_chunks(table(spark, [])).count() == 0
