"""Language identification by error-correcting output codes over hashed letter trigrams.

Each language gets a codeword of bits.  One binary classifier per bit, a difference of log trigram
frequencies, says how surely a text belongs to the languages whose codeword has that bit set.  The
language whose codeword has the least total loss wins; the runner-up shows how sure the choice is.
A prediction rests on its own text alone, whatever rows lie beside it; ties go to the language first by name.
Texts of any length count whole, and repeated rows count as often as they occur.

A text that is null or has no letter is ``und`` with score 0.  Rows without a language are not
learned from.  If nothing can be learned from, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.words import slices, text_bytes

BUCKETS = 1 << 13
#: Below this share of the loss-weighted vote a text counts as ambiguous.
SURE = 0.6

# ASCII letters in lower case and bytes above 127 are kept; all else separates words.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)


class LanguageCodes(NamedTuple):
    languages: list[str]
    codewords: np.ndarray  # languages x bits, of -1 and 1
    weights: np.ndarray  # buckets x bits


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the byte trigrams of all texts in a row, and where each text's begin.

    Each byte gives the trigram that ends in it; two spaces stand before every text.
    """
    raw, offsets = text_bytes(texts)
    letters = _LETTER[raw]
    last, last_but_one = (np.concatenate([_LETTER[:n], letters[:-n]])[: len(letters)] for n in (1, 2))
    starts = offsets[:-1][np.diff(offsets) > 0]
    last[starts] = last_but_one[starts] = 32
    last_but_one[starts[starts + 1 < len(letters)] + 1] = 32
    codes = letters + last * np.uint32(0x2F0B4C47) + last_but_one * np.uint32(0x5BD1E995)
    codes ^= codes >> np.uint32(15)
    codes *= np.uint32(0x85EBCA6B)
    return (codes >> np.uint32(19)).astype(np.int32), offsets


def count_trigrams(docs: DataFrame, text: str, language: str) -> DataFrame:
    """``lang, bucket, times`` over all rows that have a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sums = batch.column("lang").to_pylist(), {}
            at = 0
            for part in slices(batch):
                codes, offsets = trigrams(part.column("text"))
                for name, a, b in zip(names[at : at + len(part)], offsets, offsets[1:]):
                    if name not in sums:
                        sums[name] = np.zeros(BUCKETS, np.int64)
                    sums[name] += np.bincount(codes[a:b], minlength=BUCKETS)
                at += len(part)
            for name, times in sums.items():
                found = np.flatnonzero(times)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(times[found])],
                                                 names=["lang", "bucket", "times"])

    rows = docs.select(F.col(text).alias("text"), F.col(language).alias("lang")).filter("lang is not null and text is not null")
    return rows.mapInArrow(run, "lang string, bucket long, times long").groupBy("lang", "bucket").agg(F.sum("times").alias("times"))


def codewords(languages: int) -> np.ndarray:
    """Rows of -1 and 1 that lie far apart: of 200 random tables, the one whose closest rows differ most."""
    bits = max(7, 4 * int(np.ceil(np.log2(max(languages, 2)))))
    best, distance = np.ones((languages, bits), np.int8), -1
    for seed in range(200):
        table = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (languages, bits))
        for bit in np.flatnonzero(np.abs(table.sum(0, dtype=int)) == languages):
            table[bit % languages, bit] *= -1  # a bit must tell some languages apart
        products = table.astype(int) @ table.T
        np.fill_diagonal(products, -bits)
        if (closest := (bits - products.max()) // 2) > distance:
            best, distance = table, closest
    return best


def fit(docs: DataFrame, text: str = "text", language: str = "lang") -> LanguageCodes:
    """Learn from all rows of ``docs``.  What comes to the driver is one bounded vector per language."""
    counts: dict[str, np.ndarray] = {}
    for row in count_trigrams(docs, text, language).toLocalIterator():
        counts.setdefault(row["lang"], np.zeros(BUCKETS))[row["bucket"]] = row["times"]
    languages = sorted(counts)
    if not languages:
        return LanguageCodes([], np.zeros((0, 1), np.int8), np.zeros((BUCKETS, 1), np.float32))
    shares = np.array([(counts[name] + 0.5) / (counts[name] + 0.5).sum() for name in languages])
    table = codewords(len(languages))
    with_bit, without = (table.T > 0) @ shares, (table.T < 0) @ shares
    sides = (table.T > 0).sum(1, keepdims=True), (table.T < 0).sum(1, keepdims=True)
    weights = np.log((with_bit + 1e-12) / np.maximum(sides[0], 1)) - np.log((without + 1e-12) / np.maximum(sides[1], 1))
    if len(languages) == 1:
        weights[:] = 0
    return LanguageCodes(languages, table, weights.T.astype(np.float32))


def predict(docs: DataFrame, codes: LanguageCodes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous``; ``score`` is the winner's share of the loss-weighted vote."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*codes.languages, "und"], object)
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                grams, offsets = trigrams(part.column("text"))
                sizes = np.diff(offsets)
                margins = np.zeros((len(part), codes.weights.shape[1]))
                if len(grams):
                    full = np.flatnonzero(sizes)
                    margins[full] = np.add.reduceat(codes.weights[grams], offsets[:-1][full], axis=0)
                    margins[full] /= np.sqrt(sizes[full])[:, None]  # neighbouring trigrams overlap
                known = np.array(part.column("has_letter").to_pylist(), bool) & bool(codes.languages)
                if codes.languages:
                    loss = np.logaddexp(0, -margins[:, None, :] * codes.codewords[None]).sum(2)
                    vote = np.exp(loss.min(1, keepdims=True) - loss)
                    best, score = loss.argmin(1), vote.max(1) / vote.sum(1)
                else:
                    best, score = np.zeros(len(part), int), np.zeros(len(part))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                     pa.array(np.where(known, score, 0.0)), pa.array(~known | (score < SURE))],
                    names=["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
