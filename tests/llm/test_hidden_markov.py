"""Counts and base scores equal a plain computation; the recursion equals a sum over all paths."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import hidden_markov as hm
from quayside.llm.words import word_endings, word_hashes


def test_endings():
    texts = pa.array(["The end", "", " a  Bc\n", None, "é"])
    _, first = word_hashes(texts)
    pair = lambda s: s[-1] << 8 | s[-2]
    assert word_endings(texts, first).tolist() == [pair(w) for w in (b"he", b"nd", b" a", b"bc", "é".encode())]


def test_a_word_of_one_letter_is_the_same_everywhere(spark):
    texts = pa.array(["a b\na\tb", "xb", "a", "b\r\na"])
    keys, first = hm.word_keys(texts)
    a, b = keys[:2]
    assert keys.tolist() == [a, b, a, b, hm.END, keys[5], hm.END, a, hm.END, b, a, hm.END]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts.to_pylist())], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in hm.train_and_score(docs, F.col("doc_id") == 0).collect()}
    assert [got[k].n_known for k in range(4)] == [5, 1, 2, 3]
    assert got[3].base_score == pytest.approx(math.log10(2.1 / 5.4) * 2 + math.log10(1.1 / 5.4), abs=1e-9)


def test_forward_recursion_sums_all_paths():
    random = np.random.default_rng(1)
    model = hm.estimate(hm.Model(random.random(3), random.random((3, 3)), random.random((6, 3))))
    for sequence in ([2], [0, 5, 1, 1], [3, 3, 2, 0, 4]):
        total = sum(
            model.start[path[0]] * np.prod([model.moves[a, b] for a, b in zip(path, path[1:])])
            * np.prod([model.emits[s, k] for s, k in zip(sequence, path)])
            for path in itertools.product(range(3), repeat=len(sequence)))
        assert hm.log_likelihood([np.array(sequence), np.array([1])], model)[0] == pytest.approx(math.log10(total), abs=1e-4)


def test_passes_raise_the_likelihood():
    random = np.random.default_rng(2)
    sequences = [np.array([half * 5 + k for k in random.integers(0, 5, 40)]) for half in (0, 1) for _ in range(30)]
    model = hm.estimate(hm.Model(np.ones(2), np.ones((2, 2)) + np.eye(2), random.random((10, 2))))
    before = hm.log_likelihood(sequences, model).sum()
    for _ in range(20):
        model = hm.estimate(hm.expected_counts(sequences, model))
    assert hm.log_likelihood(sequences, model).sum() > before + 300  # one bit a word


@pytest.mark.parametrize("table", [1 << 19, 3])
def test_counts_and_base_score(spark, monkeypatch, table):
    monkeypatch.setattr(hm, "TABLE_WORDS", table)
    texts = ["The cat sat", "the dog sat sat", None, "", "a cat  unknownword", "the the the owl"] * 3 + ["new words here"]
    docs = spark.createDataFrame([(k, t, k % 6 != 4 and k < 18, "x") for k, t in enumerate(texts)], "doc_id long, text string, learn boolean, row string")
    got = {r.doc_id: r for r in hm.train_and_score(docs, docs.learn).collect()}
    split = lambda t: [*re.findall(r"\S+", (t or "").lower()), None]
    seen = Counter(w for k, t in enumerate(texts) if k % 6 != 4 and k < 18 for w in split(t))
    total = sum(seen.values())
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = split(text)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        row = got[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in seen for w in words), total)
        assert row.base_score == pytest.approx(base, abs=1e-9) and row.score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [r.n_known for r in hm.train_and_score(docs, F.lit(False)).collect()] == [0]
    assert hm.train_and_score(docs.limit(0), F.lit(True)).count() == 0


def test_long_texts_count_every_move_once():
    random = np.random.default_rng(3)
    model = hm.estimate(hm.Model(random.random(3), random.random((3, 3)) + np.eye(3), random.random((6, 3))))
    sequences = [random.integers(0, 6, n) for n in (1, 127, 128, 129, 700)]
    counts = hm.expected_counts(sequences, model)
    assert counts.start.sum() == pytest.approx(5, rel=1e-4)
    assert counts.moves.sum() == pytest.approx(sum(len(s) - 1 for s in sequences), rel=1e-4)
    assert counts.emits.sum(1) == pytest.approx(np.bincount(np.concatenate(sequences), minlength=6), rel=1e-4)


def test_shares_of_words_sum_to_one(spark):
    texts = [f"{a}{b} some other words {b}ing" for a in "abcdefgh" for b in ("ab", "cd", "ef")] * 2 + ["lone", "once ab"]
    counts = hm.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    words = hm.vocabulary(counts)
    classed = words.symbols < hm.CLASSES
    seen = np.bincount(words.symbols[classed], words.counts[classed], hm.CLASSES) / np.maximum(words.class_counts, 1)
    held = words.class_counts > 0
    total = (1 - words.unseen()) * seen + words.class_new * (words.unseen() / words.class_new)
    assert total[held] == pytest.approx(np.ones(held.sum()))


def test_real_words_beat_unseen_words_and_random_letters(spark):
    random = np.random.default_rng(4)
    vocabularies = [["".join(random.choice(list(letters), 5)) for _ in range(60)] for letters in ("abcdefgh", "mnopqrst")]
    text = lambda k: " ".join(random.choice(vocabularies[k % 2], 60))
    letters = lambda: " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(60))
    rows = [(k, text(k), k < 300) for k in range(400)] + [(k, letters(), False) for k in range(400, 450)]
    got = {r.doc_id: r for r in hm.train_and_score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), F.col("learn")).collect()}
    mean = lambda ids, column: np.mean([getattr(got[k], column) for k in ids])
    held_out, junk = range(300, 400), range(400, 450)
    assert mean(held_out, "score") > mean(held_out, "base_score") + 10  # each text keeps to one half of the words
    assert mean(junk, "score") < mean(held_out, "score") - 60
