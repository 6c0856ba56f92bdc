"""Near-duplicate groups equal those of comparing all pairs of texts."""

import random
import re

from pyspark.sql import functions as F

from termdesk.llm import near_duplicates
from termdesk.llm.near_duplicates import group_near_duplicates, keep_one_of_each
from tests.llm.rows import DOCS, sentence, table


def shingle_set(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups_by_all_pairs(rows):
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_groups_equal_comparing_all_pairs(spark):
    rng, rows = random.Random(1), []
    for _ in range(25):
        words = sentence(rng, 120).split()
        for _ in range(rng.randrange(1, 6)):  # a chain of copies, each with a few more words changed
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randrange(3)):
                words[rng.randrange(120)] = f"new{rng.randrange(10**6)}"
    for text in (None, "", " \t\n", None, "one two", "ONE  two", "É one", "é one", "a b c d e", "long " * 5000):
        rows.append((len(rows), text))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(table(spark, rows)).collect()}
    assert found == groups_by_all_pairs(rows)


def test_large_bucket_is_compared_to_its_last_member(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "bucket_keys", lambda values: F.array(F.lit(1), F.lit(2)).cast("array<bigint>"))
    rng = random.Random(6)
    last = [r.id for r in spark.range(1, 300).orderBy(F.xxhash64("id").desc()).limit(2).collect()]
    texts = {i: sentence(rng, 60, 10**6) for i in range(300)}
    texts[last[1]] = texts[last[0]] + " end"
    found = {r.doc_id: r.component_id for r in group_near_duplicates(table(spark, list(texts.items()))).collect()}
    assert found == {i: min(last) if i in last else i for i in texts}


def one_bucket_of_chains(monkeypatch):
    """Chains of texts, each a little changed from the one before, that all share one bucket."""
    monkeypatch.setattr(near_duplicates, "bucket_keys", lambda values: F.array(F.lit(1)).cast("array<bigint>"))
    rng, texts = random.Random(8), []
    for _ in range(12):
        words = sentence(rng, 100, 10**6).split()
        for _ in range(10):
            texts.append(" ".join(words))
            words[rng.randrange(100)] = f"new{rng.randrange(10**6)}"
            words[rng.randrange(100)] = f"new{rng.randrange(10**6)}"
    rng.shuffle(texts)
    return list(enumerate(texts))


def compare_and_count_rounds(spark, rows, monkeypatch):
    rounds, confirmed = [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda *args: rounds.append(args) or confirmed(*args))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(table(spark, rows)).collect()}
    assert found == groups_by_all_pairs(rows)
    return len(rounds)


def test_bucket_of_moderate_size_is_compared_in_one_round(spark, monkeypatch):
    rows = one_bucket_of_chains(monkeypatch)
    assert compare_and_count_rounds(spark, rows, monkeypatch) == 2  # the nearest members, then all


def test_components_grow_over_several_rounds(spark, monkeypatch):
    rows = one_bucket_of_chains(monkeypatch)
    monkeypatch.setattr(near_duplicates, "WHOLE_BUCKET", 20)
    assert compare_and_count_rounds(spark, rows, monkeypatch) > 3


def test_pair_condition_is_short_enough_to_be_compiled(spark, monkeypatch, capsys):
    rows, seen, confirmed = one_bucket_of_chains(monkeypatch), [], near_duplicates._confirmed
    monkeypatch.setattr(near_duplicates, "_confirmed", lambda pairs, docs: seen.append(pairs) or confirmed(pairs, docs))
    group_near_duplicates(table(spark, rows))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}  # joined as large tables are
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        seen[-1].where("a <> b").explain("codegen")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert 0 < max(sizes) < 8000  # the JVM only interprets longer methods


def test_bucket_keys_are_never_broadcast(spark, tmp_path):
    signatures = [(i, bytes(120) if i < 3 else i.to_bytes(2, "little") * 60) for i in range(1, 60)]
    table(spark, signatures, "rep bigint, values binary").write.parquet(str(tmp_path / "classes"))
    members = near_duplicates.bucket_members(spark.read.parquet(str(tmp_path / "classes")))
    assert {(r.rep, r.least) for r in members.collect()} == {(1, 1), (2, 1)}
    assert "BroadcastHashJoin" not in members._jdf.queryExecution().executedPlan().toString()


def test_keeps_one_document_of_each_group_with_all_columns(spark):
    text = sentence(random.Random(2), 40)
    docs = table(spark, [(3, text, 1, "x"), (1, text, 2, "y"), (2, None, 3, "z")], f"{DOCS}, root int, kept string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r)[0] for r in kept.collect()) == [1, 2]


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).count() == 0
