"""Personal data and secrets: plain kinds equal a direct search; all samples are made up."""

import random
import re

from termdesk.llm.personal_data import find_personal_data, personal_data_spans
from termdesk.llm.secret_scan import ALPHABET, fit_limits, fit_pair_scores, labelled_tokens, scan, secret_spans
from tests.llm.rows import DOCS, table, write

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRETS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += sum(map(int, str(int(d) * (1 + k % 2))))
    return total % 10 == 0


def holds(kind, m):
    digits = re.sub("[^0-9]", "", m[0])
    if kind == "ip":
        return all(int(p) <= 255 for p in m[0].split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "assign":
        return len(m[2]) >= 6
    return kind == "email" or len(m[0]) >= {"access": 20, "hex": 24}[kind]


def direct(text, patterns):
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m)]


def random_texts(pieces, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


def test_personal_data_equals_direct_search():
    pieces = ["@", ".", "-", " ", "+", "(", "1", "25", "255", "256", "007", "a", "é", "x.org", "😀", "me@x.org", "4111 1111 1111 1111", "+49 30 1234567", "10.0.0.1", "://", "\n"]
    for text in random_texts(pieces, 20_000, 7):
        assert [s for s in find_personal_data(text) if s[0] in PLAIN] == direct(text, PLAIN), text


def test_method_adds_logins_and_accounts():
    text = "See ftp://anna:pw@files.example/x and IBAN DE89 3704 0044 0532 0130 00."
    assert {s[0] for s in find_personal_data(text)} >= {"login", "account"}
    assert find_personal_data("on account of 3 things") == []


def test_personal_data_of_every_row(spark, tmp_path):
    write(table(spark, [(1, "a@b.cd"), (2, None), (2, None), (3, ""), (4, "x" * 300_000 + " a@b.cd")]), tmp_path, "documents")
    found = sorted((r.doc_id, r.n_email, r.spans) for r in personal_data_spans(spark, str(tmp_path)).collect())
    assert found == [(1, 1, "email:0:6"), (2, 0, ""), (2, 0, ""), (3, 0, ""), (4, 1, "email:300001:300007")]


def test_secrets_equal_direct_search(spark):
    pieces = ["password", "Secret", "API_KEY", "apikey", "token", "=", ": ", '"', "'", " ", "abc", "Zz9_", "é", "😀", "\n", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef"]
    docs = table(spark, list(enumerate([None, "", *random_texts(pieces, 1500, 8)])), DOCS)
    scores = fit_pair_scores(table(spark, [], "token string, random boolean"))
    order = list(SECRETS)
    for r in scan(docs, scores).collect():
        found = [tuple(s) for s in r.secrets]
        assert found == sorted(direct(r.text or "", SECRETS), key=lambda s: (s[1], order.index(s[0]))), r.text


def test_character_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(11)
    parts = "Http Request handler Session user_ Account order2 Report2024 Index_ Queue table Column Zone value Key Job List Map View".split()
    name = lambda: "".join(rng.choice(parts) for _ in range(5))
    key = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    samples = [(make(), random_ones) for make, random_ones in ((name, False), (key, True)) for _ in range(400)]
    scores = fit_pair_scores(table(spark, samples, "token string, random boolean"))
    docs = table(spark, [(i, f"see {key() if i % 2 else name() + '7'} here") for i in range(400)])
    right = sum(bool(r.secrets) == bool(r.doc_id % 2) for r in scan(docs, scores).collect())
    assert right >= 380


def test_short_tokens_are_judged_by_limits_from_held_out_samples(spark):
    rng = random.Random(12)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    parts = "Http Request handler Session user Account Report Index Queue table Column Zone value Job List Map View".split()
    name = lambda: "".join(rng.choice(parts) for _ in range(rng.randrange(2, 4)))
    key = lambda: "".join(rng.choice(letters) for _ in range(rng.randrange(10, 19)))  # made-up keys of letters only
    samples = lambda n: table(spark, [(make(), random_ones) for make, random_ones in ((name, False), (key, True)) for _ in range(n)], "token string, random boolean")
    scores = fit_pair_scores(samples(600))
    limits = fit_limits(samples(2000), scores)
    docs = table(spark, [(i, f"see {key() if i % 2 else name()} here") for i in range(600)])
    found = {r.doc_id: [s.kind for s in r.secrets] for r in scan(docs, scores, limits=limits).collect()}
    assert sum(bool(found[i]) for i in range(0, 600, 2)) <= 3
    assert sum(found[i] == ["random"] for i in range(1, 600, 2)) >= 270


def test_models_learn_from_the_tokens_of_every_document(spark):
    docs = table(spark, [(i if i % 2 else None, f"word{i:05} token=made_up{i:05}") for i in range(2500)])  # made-up tokens
    found = {(r.token, r.random) for r in labelled_tokens(docs).collect()}
    assert found == {(f"word{i:05}", False) for i in range(2500)} | {(f"made_up{i:05}", True) for i in range(2500)}


def test_very_long_tokens_and_texts_with_many_tokens(spark):
    rng = random.Random(13)
    key = lambda n: "".join(rng.choices("GHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0123456789", k=n))
    scores = [1.0] * len(ALPHABET) ** 2
    docs = table(spark, [(1, "é " + key(1_000_000)), (2, " ".join(key(24) for _ in range(20_000)))])
    found = {r.doc_id: r.secrets for r in scan(docs, scores).collect()}
    assert [tuple(s) for s in found[1]] == [("random", 2, 1_000_002)]
    assert [tuple(s) for s in found[2]] == [("random", 25 * i, 25 * i + 24) for i in range(20_000)]


def test_random_tokens_never_overlap_other_secrets(spark):
    key = "Zq8Lw2Xv9Rt4Kp7Mn3Bd"  # made up
    texts = [f"my_password: {key}", f"{key}0123456789abcdef0123456789abcdef", f"{key} token={key}", f"{key}+token = {key}"]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan(table(spark, list(enumerate(texts))), [1.0] * len(ALPHABET) ** 2).collect()}
    assert found == {0: [("assign", 3, 33)], 1: [("hex", 19, 52)], 2: [("random", 0, 20), ("assign", 21, 47)], 3: [("assign", 21, 49)]}


def test_secrets_of_empty_tables(spark, tmp_path):
    write(table(spark, []), tmp_path, "documents")
    assert secret_spans(spark, str(tmp_path)).count() == 0
