"""License finds equal those of running every signature over whole texts in plain Python."""

import random
import re
from re import _parser

from termdesk.llm.license_rules import CUES, RULES
from termdesk.llm.license_scan import LONGEST_FIND, PHRASES, license_labels, scan
from tests.llm.rows import sentence, table, write


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def finds(text):
    plain = " " + " ".join(words(text)) + " "
    found = [(m.start(), m.end(), r) for r in RULES for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", plain)]
    left = [(s, e, r) for s, e, r in found if not any(o.priority < r.priority and a <= s and b >= e for a, b, o in found)]
    return sorted((plain[:s].count(" ") - 1, r.label, r.strength) for s, _, r in left)


def report(text):
    own = words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    at, base = [i for i, _ in places], {label for _, label in places}
    found = finds(text)
    labels = base | {label for _, label, _ in found}
    ends = (min(at), max(at)) if at else (None, None)
    return (len(own), len(at), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), max((s for *_, s in found), default=0.0))


NOTICES = (
    "Licensed under the GNU Lesser General Public License, version 3.", "All rights reserved.", "CC BY-NC-SA 4.0", "(c) Copyright 2016-2019", "cc by",
    "See the MIT License or the Apache License, Version 2.0!", "general public\nLICENSE", "Released into the public domain", "BSD 3-clause license",
    "tous droits réservés", "not all rights reserved here", "copyright", "zlib", "CC0 1.0 Universal", "General Public License v2",
)


def made_up_texts():
    rng = random.Random(9)
    texts = [None, "", " .\n", "É", "All rights reserved. " * 700, *NOTICES]
    for size in (5, 40, 40, 900, 2500, 6000):
        parts = [rng.choice(NOTICES) if rng.random() < 0.1 else sentence(rng, 4) for _ in range(size)]
        texts += [" ".join(parts), "\n".join(parts)]
    return [*texts, texts[-1], "x" * 30_000 + " cc by " + "y" * 30_000]


def test_finds_and_phrases_equal_whole_text_search(spark, tmp_path):
    texts = made_up_texts()
    docs = table(spark, [(i, t, "old") for i, t in enumerate(texts)], "doc_id bigint, text string, words string")
    write(docs, tmp_path, "documents")
    got = {r[0]: tuple(r)[1:] for r in license_labels(spark, str(tmp_path)).collect()}
    assert got == {i: report(t) for i, t in enumerate(texts)}
    scanned = scan(docs, "words").orderBy("doc_id").collect()
    assert [[(f.word, f.label, f.strength) for f in r.words] for r in scanned] == [finds(t) for t in texts]


def test_empty_table(spark, tmp_path):
    write(table(spark, []), tmp_path, "documents")
    assert license_labels(spark, str(tmp_path)).count() == 0


def test_no_signature_can_exceed_the_longest_find():
    assert len(RULES) >= 200
    assert max(_parser.parse(r.pattern).getwidth()[1] for r in RULES) < LONGEST_FIND


def example(parsed, rng):
    """A random text that a parsed regular expression matches."""
    out = ""
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            out += chr(value)
        elif name == "NOT_LITERAL":
            out += "x"
        elif name == "IN":
            option, picked = rng.choice(value)
            out += chr(picked if str(option) == "LITERAL" else rng.randint(*picked))
        elif name == "BRANCH":
            out += example(rng.choice(value[1]), rng)
        elif name == "SUBPATTERN":
            out += example(value[-1], rng)
        else:
            low, high, part = value
            out += "".join(example(part, rng) for _ in range(rng.randint(low, min(high, low + 2))))
    return out


def test_every_match_holds_its_keyword_and_a_cue():
    rng = random.Random(3)
    for rule in RULES:
        for _ in range(40):
            match = example(_parser.parse(rule.pattern), rng)
            assert re.fullmatch(rule.pattern, match)
            assert rule.keyword in match, (rule, match)
            assert any(c in f" {match} " for c in CUES), (rule, match)
