"""Weights, scores and ranks equal those of a plain computation over all rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from quayside.llm import target_resampling as tr
from quayside.sources.tables import table_stage


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])]]


def plain_ranks(texts, target, percent, least):
    found = [features(t) for t in texts]
    s, t = Counter(b for _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    rows = []
    for k, (words, f) in enumerate(found):
        gains = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in f]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows.append([k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = sorted((r for r, (words, _) in zip(rows, found) if words >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(fit[: len(fit) * percent // 100], 1):
        row[4] = place
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.mark.parametrize("piece", [3, 10, 1 << 20])
def test_pieces_of_a_text_have_all_features(monkeypatch, piece):
    monkeypatch.setattr(tr, "PIECE_BYTES", piece)
    for text in (None, "", " , ", "One", "one two, three-four FIVE é6 " * 5, "x" * 50):
        found = list(tr.feature_buckets(text))
        assert (sum(n for n, _ in found), sorted(b for _, f in found for b in f)) == (features(text)[0], sorted(features(text)[1]))


def test_equals_plain_computation(spark):
    rng = random.Random(1)
    words = [rng.choice(["alpha", "Béta", "GAMMA-x", "d4", "one", "two"]) + str(rng.randint(0, 9)) for _ in range(4000)]
    texts = [None, "", "...", "word", "w" * 5000, *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(300)]]
    target = [None, *[" ".join(rng.choices(words[:50], k=30)) for _ in range(20)]]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    rows = tr.resample(docs.repartition(3), wanted).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain_ranks(texts, target, 25, 20)


def test_selection_among_ties(spark, scratch):
    rows = spark.range(500).select(F.struct((F.col("id") % 3).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id")).alias("b"),
                                            F.col("id").alias("c")).alias("key"))
    ordered = sorted((tuple(r.key) for r in rows.collect()), key=lambda key: [(v is not None, v) for v in key])
    for k in (0, 1, 77, 250, 500):
        assert tr.kth_key(rows, k, table_stage(f"{scratch}/{k}")) == (ordered[k - 1] if k else None)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 8 + [(None, "a b d")], "doc_id long, text string")
    drawn = tr.resample(docs, docs, percent=50, least_words=3).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3, 4] and len(drawn) == 9
    assert tr.resample(docs.limit(0), docs).count() == 0
    assert tr.resample(docs, docs.limit(0)).count() == 9
