"""Each corpus operator on small invented tables, against plain Python, with odd rows among them."""

import os
import random
import re
from collections import Counter

import pytest

from quayside.llm import (
    decontamination,
    language_id,
    license_scan,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)

ODD = [None, "", " \n\t", "word", "x" * 70_000]


def frame(spark, texts):
    """The texts with a column whose name operators also use."""
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string").repartition(2)


def invented(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_context_limits(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*ODD, "some more words here", "word", "a b c d e f g"]
    sizes = [len(token_counts.rank_file_encoding(path).encode_ordinary(t or "")) for t in texts]
    histogram = token_counts.length_histogram(frame(spark, texts), path)
    rows = token_counts.context_limits(histogram).collect()
    assert {r.n_tokens: r.documents for r in rows} == Counter(sizes)
    for r in rows:
        reaching = [s for s in sizes if s >= r.n_tokens]
        assert (r.documents_reaching, r.tokens_reaching) == (len(reaching), sum(reaching))
        assert r.truncated_tokens == sum(min(s, r.n_tokens) for s in sizes)
    at = token_counts.totals_at(histogram, [3]).first()
    assert (at.documents_over, at.truncated_tokens) == (sum(s > 3 for s in sizes), sum(min(s, 3) for s in sizes))


def test_quality_counts(spark):
    rng = random.Random(1)
    phrase = invented(rng, "abcde", 9)
    texts = [*ODD, invented(rng, "abc", 60), f"{phrase} and {phrase}\nof the\nof the", "the #1 & the *2* " * 9, f"{phrase} {phrase} {phrase}"]
    got = {r.doc_id: r for r in quality_rules.quality_report(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\f\v")]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_stop_words_are_asked_for_in_their_languages_only(spark):
    polish = "Zielony pociąg wjechał powoli na stację, gdzie czekali dawni przyjaciele mojego ojca oraz ich psy, zmoknięte, głodne, lecz wesołe jak zawsze."
    shouted = " ".join(invented(random.Random(k), "abcdefg", 5) + " THE" for k in range(8))
    rows = [(0, polish, "pl"), (1, polish, "de"), (2, polish, None), (3, shouted, "en"), (4, None, "pl")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.quality_report(docs, language="lang").collect()}
    assert kept == {0: True, 1: False, 2: False, 3: True, 4: False}
    assert quality_rules.quality_report(docs.limit(0)).count() == 0


def test_languages(spark):
    rng = random.Random(2)
    alphabets = {"xa": "abcdefg", "xb": "efghijk", "xc": "klmnopq"}
    rows = [(k, invented(rng, letters, 30), lang) for k, (lang, letters) in enumerate(list(alphabets.items()) * 30)]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "12 34 !", "xb"), (902, "abc", None)], "doc_id long, text string, lang string")
    codes = language_id.fit(docs.filter("doc_id < 45 or doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.predict(docs, codes).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows)
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[900].ambiguous
    nothing = language_id.predict(docs, language_id.fit(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_a_text_has_the_same_language_in_any_company(spark):
    rng = random.Random(8)
    alphabets = {"xa": "abcdefg", "xb": "efghijk", "xc": "defghij"}
    docs = spark.createDataFrame([(k, invented(rng, letters, 20), lang) for k, (lang, letters) in enumerate(list(alphabets.items()) * 20)],
                                 "doc_id long, text string, lang string")
    codes = language_id.fit(docs)
    words = ["", "e", "fg", "é", None, "efg", *[invented(rng, "defghijk", rng.randint(1, 3)) for _ in range(40)]]
    together = [{r.doc_id: tuple(r) for r in language_id.predict(frame(spark, words).coalesce(1).orderBy(order), codes).collect()}
                for order in ("doc_id", "text")]
    alone = {r.doc_id: tuple(r) for r in language_id.predict(frame(spark, words).repartition(60, "doc_id"), codes).collect()}
    assert together[0] == together[1] == alone and len({r[1] for r in alone.values()}) > 2
    assert language_id.predict(docs.limit(0), codes).count() == 0


def plain_best_fit(sizes, capacity):
    """The groups' sizes in each shard, by looking at every open shard for every group."""
    shards = []
    for size in sorted(sizes, reverse=True):
        fitting = [s for s in shards if sum(s) + size <= capacity]
        if fitting:
            max(fitting, key=sum).append(size)
        else:
            shards.append([size])
    return sorted(sorted(s) for s in shards)


def test_best_fit_packs_tightly():
    runs = sharding.best_fit_decreasing({6: 1, 5: 2, 4: 1, 0: 3}, 10)
    assert {(size, shard) for size, _, _, shard in runs if size} == {(6, 0), (4, 0), (5, 1)}
    with pytest.raises(ValueError):
        sharding.best_fit_decreasing({11: 1}, 10)
    rng = random.Random(3)
    for most in (3, 20, 60, 100):
        sizes = [rng.randint(1, most) for _ in range(400)]
        shards = {}
        for size, first, last, shard in sharding.best_fit_decreasing(Counter(sizes), 100):
            shards.setdefault(shard, []).extend([size] * (last - first + 1))
        assert sorted(sorted(s) for s in shards.values()) == plain_best_fit(sizes, 100)


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = random.Random(4)
    texts = [None, "", *[invented(rng, "abc", rng.randint(1, 40)) for _ in range(300)], *["same text"] * 20]
    rows = sharding.shard_documents(frame(spark, texts), 4).collect()
    totals, slots, homes = Counter(), {}, {}
    for r in rows:
        totals[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values()) and max(totals.values()) < 1.02 * sum(totals.values()) / 4
    assert sharding.shard_documents(frame(spark, texts).limit(0), 4).count() == 0


def test_shards_of_a_given_capacity_equal_plain_best_fit(spark):
    rng = random.Random(8)
    texts = [None, "", *[invented(rng, "abc", rng.randint(1, 40)) for _ in range(200)], *["same text"] * 30]
    groups = Counter()
    for text in texts:
        groups[text or ""] += len(text or "") + 1
    shards = {}
    for r in sharding.shard_documents(frame(spark, texts), capacity=500).collect():
        held = shards.setdefault(r.shard, {})
        held[texts[r.doc_id] or ""] = held.get(texts[r.doc_id] or "", 0) + r.size
    assert sorted(sorted(s.values()) for s in shards.values()) == plain_best_fit(groups.values(), 500)
    with pytest.raises(ValueError):
        sharding.shard_documents(frame(spark, texts), 4, 500)


def test_license_notices(spark):
    rng = random.Random(5)
    filler = invented(rng, "abcdef", 50)
    texts = [*ODD]
    for k, notice in enumerate(license_scan.NOTICES.values()):
        texts.append(" ".join(filler.split()[: 7 * k]) + f"\n{notice.upper()}!\n" + filler)
    texts.append(f"{filler} licensed under the sun")
    got = {(r.doc_id, r.license) for r in license_scan.scan(frame(spark, texts)).collect()}
    assert got == {(k + len(ODD), name) for k, name in enumerate(license_scan.NOTICES)}


def test_common_license_headers(spark):
    gnu = ("This {} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {} as published by\n"
           " * the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    expected = {
        gnu.format("program", "General Public License", "3"): {"GPL-3.0-header"},
        gnu.format("program", "General Public License", "2"): {"GPL-2.0-header"},
        gnu.format("library", "Lesser General Public License", "2.1"): {"LGPL-2.1-header"},
        gnu.format("program", "Affero General Public License", "3"): {"AGPL-3.0-header"},
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": {"LGPL-3.0-text"},
        "(c) A. Writer. All rights reserved.": {"All-rights-reserved"},
        "under a Creative Commons Attribution-ShareAlike 4.0 International License": {"CC-BY-SA-4.0-name"},
        "all their rights are reserved": set(),
    }
    filler = invented(random.Random(9), "abcdef", 60)
    found = license_scan.scan(frame(spark, [f"{filler} {notice} {filler}" for notice in expected])).collect()
    assert [{r.license for r in found if r.doc_id == k} for k in range(len(expected))] == list(expected.values())


def test_quality_classifier_on_held_out_texts(spark):
    rng = random.Random(6)
    good = [invented(rng, "abcdefgh", 80) for _ in range(400)]
    bad = [" ".join(w.upper() + "!!" for w in invented(rng, "abcdefgh", 80).split()) for _ in range(400)]
    model = quality_classifier.fit([(t, 1) for t in good[:300]] + [(t, 0) for t in bad[:300]])
    texts = [*good[300:], *bad[300:], *ODD]
    got = {r.doc_id: r.score for r in quality_classifier.score(frame(spark, texts), model).collect()}
    assert sum((got[k] >= 0.5) == (k < 100) for k in range(200)) >= 195 and all(0 <= s <= 1 for s in got.values())
    unfit = quality_classifier.fit([("only good", 1)])
    assert quality_classifier.score(frame(spark, ODD), unfit).filter("score > 0.9").count() == len(ODD)


def test_scores_follow_the_share_of_good_labels(spark):
    rng = random.Random(9)
    text = lambda good: " ".join(invented(rng, "abcdefgh" if rng.random() < (0.6 if good else 0.4) else "klmnopqr", 1) for _ in range(40))
    rows = [(k, text(k % 10 < 8), int(k % 10 < 8)) for k in range(3000)] + [(5000, invented(rng, "abcdefgh", 9000), 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sampled = quality_classifier.sample(docs, docs.select("doc_id", "label"), per_label=300)
    assert Counter(label for _, label in sampled) == {0: 300, 1: 300}
    model = quality_classifier.fit(sampled, quality_classifier.good_share(docs))
    mean = quality_classifier.score(docs, model).agg({"score": "avg"}).first()[0]
    assert abs(mean - 0.8) < 0.06
    (passage, label), = quality_classifier.sample(docs, docs.filter("doc_id = 5000").select("doc_id", "label"))
    assert label == 1 and 0 < len(passage) <= 20_000 < len(rows[-1][1]) and passage in rows[-1][1]


def test_benchmark_leaks(spark):
    rng = random.Random(7)
    items = [f"{invented(rng, 'abcdefgh', rng.choice([12, 40, 200]))}. {invented(rng, 'abcdefgh', 4)}." for _ in range(30)]
    table = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    texts = [*ODD, *[f"{invented(rng, 'ijkl', 70 * k)} {items[k].upper()} {invented(rng, 'ijkl', 30)}" for k in range(6)],
             invented(rng, "abcdefgh", 500), items[7][:20]]
    found = decontamination.find_leaks(frame(spark, texts), decontamination.question_and_answer(table)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k + len(ODD), k) for k in range(6)]
    nothing = decontamination.find_leaks(frame(spark, texts), decontamination.question_and_answer(table.limit(0)))
    assert nothing.count() == 0


def test_benchmark_question_without_its_long_answer(spark):
    rng = random.Random(8)
    questions = [invented(rng, "abcdefgh", n) for n in (8, 20, 60, 100)]
    items = [(k, f"{q}? {invented(rng, 'abcdefgh', 150)}.") for k, q in enumerate(questions)]
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"{invented(rng, 'ijkl', 50 * k)} {q} {invented(rng, 'ijkl', 90)}" for k, q in enumerate(questions)]
    found = decontamination.find_leaks(frame(spark, texts), decontamination.question_and_answer(table)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(4)]
