"""Components and numbers of links equal those of a comparison of all pairs."""

import random
import re

import pytest

from quayside.llm import similarity_join as sj
from quayside.llm.components import components


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()


def brute(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    near = {i: {j for j, b in sets.items() if j != i and a and b and 100 * len(a & b) >= percent * len(a | b)} for i, a in sets.items()}
    out = {}
    for i in sorted(sets):
        if i in out:
            continue
        stack = [i]
        while stack:
            k = stack.pop()
            if k not in out:
                out[k] = i
                stack += near[k]
    return {i: (len(sets[i]), out[i], len(near[i])) for i in sets}


def family_rows():
    """Invented texts: families of edited copies, exact copies, and texts that share one long passage."""
    rng, rows = random.Random(4), []
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    passage = [word() for _ in range(60)]
    for size in (40, 6, 2, 2, 1, 1):
        base = [word() for _ in range(120)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rows += [" ".join([word() for _ in range(40)] + passage) for _ in range(12)]
    rows += [None, "", " \t", "one", "One", "two words", "TWO  words", "three word text", "x " * 400]
    return list(enumerate(rows, 100))


@pytest.mark.parametrize("words,percent,block", [(3, 90, 500_000), (5, 80, 500_000), (3, 90, 1500)])
def test_equals_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(sj, "BLOCK_TOKENS", block)
    rows = family_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bands string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in sj.near_duplicates(docs, words, percent).collect()}
    assert got == brute(rows, words, percent)


def test_groups_open_only_to_visitors_that_may_have_a_link(spark):
    """The matrix turns away a text that shares half its runs with a member, and none that has a link."""
    rng = random.Random(8)
    base = [f"w{k}" for k in range(300)]
    near, half = base[:295] + ["other"] * 5, base[:200] + [f"v{rng.random()}" for _ in range(100)]
    docs = spark.createDataFrame([(k, " ".join(t), "") for k, t in enumerate([base, near, half])], "doc_id long, text string, digest string")
    classes = sj.sketch(docs, 3, 6).withColumnRenamed("doc_id", "node").selectExpr("*", "1L as copies")
    visits = spark.createDataFrame([(0, 7, True), (1, 7, False), (2, 7, False)], "node long, visited long, member boolean")
    assert {r.node for r in sj.qualifying(visits, classes, 90).collect()} == {0, 1}


def test_repeated_and_missing_ids(spark):
    """Rows are documents of their own: some repeat an id under another text, some a whole row, some have no id."""
    rng = random.Random(6)
    texts = [t for _, t in family_rows()]
    texts += [texts[0]] * 3
    ids = [rng.choice([None, *range(30)]) for _ in texts]
    rows = [*zip(ids, texts), *[(ids[1], texts[1])] * 3]
    expected = brute(list(enumerate(t for _, t in rows)), 3, 90)
    least = {}
    for k, (n, component, _) in expected.items():
        if rows[k][0] is not None:
            least[component] = min(rows[k][0], least.get(component, 99))
    expected = sorted((repr(rows[k][0]), n, repr(least.get(component)), links) for k, (n, component, links) in expected.items())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sj.near_duplicates(docs, 3, 90).collect()
    assert sorted((repr(r.doc_id), r.n_shingles, repr(r.component_id), r.n_links) for r in got) == expected


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, None)], "doc_id long, text string")
    rows = sj.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows) == [(0, 1), (1, 1), (1, 1), (2, 2)]
    assert sj.near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5), (None, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_a_hot_key_is_split_between_tasks(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40KB"}
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id", "if(id % 8 < 7, 0, id) as visited")
        joined = rows.join(sj._written(rows.groupBy("visited").count()), "visited")
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
