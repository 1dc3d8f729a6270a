"""The pipeline over a small invented corpus: bad documents go, clean ones stay, one copy remains."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)
    words = {"en": ["the", "of", "and", "with", "house", "water", "green"], "de": ["der", "und", "nicht", "strasse", "zug", "schule"]}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", "", rng.choice("abcdefgh") * 2]) for _ in range(90))
    item = text("en")[:200]
    clean = [(k, text(lang), lang) for k, lang in enumerate(["en", "de"] * 10)]
    unnamed, reused = text("en"), text("de")
    rows = [*clean, *clean[:3], (50, clean[0][1], "en"), (51, clean[1][1] + " ende", "de"), (52, f"{text('en')} {item} {text('en')}", "en"),
            (53, "too short", "en"), (54, None, None), (55, "a b " * 200, "en"), (None, unnamed, "en"),
            (None, unnamed, "en"), (60, clean[2][1], "en"), (60, reused, "de"), (61, f"{text('en')} {item}", "en"), (61, text("de"), "de")]
    docs = spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    # Repeated rows leave one; an id whose other text is a copy or a leak keeps its clean text; a clean text needs no id.
    assert sorted((r.doc_id for r in out.collect()), key=str) == sorted([*(k for k, _, _ in clean), None, 60, 61], key=str)
