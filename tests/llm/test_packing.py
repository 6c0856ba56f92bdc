"""Packing places every token once, without gaps, in no more sequences than plain best fit."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from termdesk.llm import packing
from termdesk.llm.packing import pack, pack_documents, plan_packing, vocabulary_path
from termdesk.llm.words import text_slices
from tests.llm.rows import sentence, table, write


def best_fit_decreasing(lengths, capacity=2048):
    """Sequences that plain best fit needs, longest pieces first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else capacity) - n)
    return len(gaps)


def test_pieces_rebuild_the_documents_and_fill_sequences_without_gaps(spark):
    rng = random.Random(3)
    odd = "It's I'LL don't 'sat ''s 12th 3.5% É's a_b foo--bar(baz). <|endoftext|>. İ K \x1c x\xa0y 's"
    texts = [None, "", "É  ü\n\t!", odd, *(sentence(rng, rng.choice([3, 40, 300, 3000])) for _ in range(60))]
    rows = [*enumerate(texts), (5, texts[5])]
    placed = pack(table(spark, rows), vocabulary_path()).collect()
    tokenizer, sequences, by_doc = Tokenizer.from_file(vocabulary_path()), {}, {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, set()).add((r.piece, r.start, r.length, tuple(r.ids)))
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        cut = [ids[a : a + 2048] for a in range(0, len(ids), 2048)]
        assert by_doc[doc_id] == {(k, 2048 * k, len(c), tuple(c)) for k, c in enumerate(cut)}
    for members in sequences.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= best_fit_decreasing([r.length for r in placed])


def test_folder_query_gives_the_checksum_of_each_pieces_ids(spark, tmp_path):
    docs = table(spark, [(1, "some words"), (2, None), (3, "a " * 5000)])
    write(docs, tmp_path, "documents")
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in pack_documents(spark, str(tmp_path)).collect()}
    assert sums == {(r.doc_id, r.piece): zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pack(docs, vocabulary_path()).collect()}


def test_words_give_the_tokenizers_own_ids_and_each_part_is_looked_up_once(monkeypatch):
    # Odd characters and spellings, made up for this test.
    texts = ["Été été, ÉTÉ. d'été", "", "  un  deux\t", "ÀÉ×ÿ÷ß İ1é2 <é|> x<|endoftext|>y <|ENDOFTEXT|>", "\x01 a\x7fb \x1c x\xa0y e\u0301", "été " * 5000]
    whole = Tokenizer.from_file(vocabulary_path())
    looked_up = []
    monkeypatch.setattr(packing, "_encoded", lambda own, parts, encoded=packing._encoded: looked_up.extend(parts) or encoded(own, parts))
    part = next(text_slices(pa.array(texts)))
    assert packing.text_ids(part, vocabulary_path()).to_pylist() == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert " ".join(looked_up).split().count("été") == 1


def test_exact_complements_waste_nothing():
    counts = np.zeros(101, np.int64)
    counts[[100, 60, 40, 50, 30, 20]] = [2, 3, 3, 4, 4, 2]  # 2 full, 3 of 60+40, 2 of 50+50, 2 of 30+30+20
    plan = plan_packing(counts)
    length = np.repeat(np.arange(101), counts)
    number = np.concatenate([np.arange(n) for n in counts])
    sequence, offset = plan.place(length, number)
    assert len(set(zip(sequence, offset))) == counts.sum()
    assert len(set(sequence)) == 9


@pytest.mark.parametrize("counts", [np.zeros(11, np.int64), np.eye(1, 11, 10, dtype=np.int64)[0]])
def test_none_or_one_piece(counts):
    sequence, _ = plan_packing(counts).place(np.repeat(np.arange(11), counts), np.arange(counts.sum()))
    assert len(sequence) == counts.sum()


def test_empty_table(spark):
    assert pack(table(spark, []), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
