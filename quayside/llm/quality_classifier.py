"""A quality score from compressed sizes: a text resembles whichever labelled texts help to compress it.

Two Zstandard dictionaries are built, from texts labelled good and from texts labelled bad.  Each
text is compressed with both; the difference of the sizes, relative to their sum, becomes a
probability through a logistic curve fitted on labelled texts that the dictionaries have not seen.

Dictionaries hold a few hundred kilobytes, so they are built from a bounded sample of labelled
rows: ``PER_LABEL`` rows of each label, and of a long text one passage of ``SAMPLE_CHARS`` characters
from anywhere in it.  The sample has both labels alike often, so the curve is moved to their shares among
all labelled rows: a score means the same however large the table is.  Every text is scored whole, and
repeated rows score alike.  An empty table gives an empty result.  Null and empty texts score as texts that compress alike with either dictionary.  If
one label is missing, or its texts are too few or too alike for a dictionary, all scores are the
share of good labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PER_LABEL = 3000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 110 * 1024
LEVEL = 3


class CompressionClassifier(NamedTuple):
    good: bytes
    bad: bytes
    weights: tuple[float, ...]  # of 1, the size difference and the compression ratio


def sample(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``per_label`` rows for each label, rows and passages chosen by hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).
    """
    chosen = [labels.filter(F.col("label") == label).select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
              for label in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    passages = F.ceil(F.char_length("text") / SAMPLE_CHARS)
    begin = F.pmod(F.xxhash64("doc_id", F.lit("passage")), passages) * SAMPLE_CHARS + 1
    rows = rows.filter("text != ''").select(F.substring("text", begin.cast("int"), F.lit(SAMPLE_CHARS)).alias("text"), "label")
    return sorted((r["text"], r["label"]) for r in rows.collect())


def good_share(labels: DataFrame) -> float | None:
    """The share of good labels among all rows of ``labels``; None without any."""
    return labels.agg(F.avg("label")).first()[0]


def _compressors(model: CompressionClassifier):
    import zstandard

    out = []
    for data in (model.good, model.bad):
        dictionary = zstandard.ZstdCompressionDict(data)
        dictionary.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))
    return out


def _features(texts: list[str | None], compressors) -> np.ndarray:
    rows = np.zeros((len(texts), 3))
    for k, text in enumerate(texts):
        data = (text or "").encode()
        good, bad = (len(c.compress(data)) for c in compressors)
        rows[k] = 1, 10 * (bad - good) / (good + bad), (good + bad) / (2 * len(data) + 40)
    return rows


def _odds(share: float) -> float:
    return float(np.log((share + 1e-3) / (1 - share + 1e-3)))


def fit(labelled: list[tuple[str, int]], share: float | None = None) -> CompressionClassifier:
    """Dictionaries from half of the sample, the curve from the other half.

    ``share`` is that of good labels among all labelled rows, by default the sample's own.
    """
    import zstandard

    if share is None:
        share = np.mean([label for _, label in labelled]) if labelled else 0.5
    constant = CompressionClassifier(b"", b"", (_odds(share), 0.0, 0.0))
    halves = labelled[::2], labelled[1::2]
    try:
        good, bad = (zstandard.train_dictionary(DICTIONARY_BYTES, [t.encode() for t, label in halves[0] if label == wanted]).as_bytes()
                     for wanted in (1, 0))
    except (zstandard.ZstdError, ValueError):  # too few texts
        return constant
    model = CompressionClassifier(good, bad, (0.0, 0.0, 0.0))
    x, y = _features([t for t, _ in halves[1]], _compressors(model)), np.array([label for _, label in halves[1]], float)
    if len(set(y)) < 2:
        return constant
    w = np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression with a small penalty
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * w)
    w[0] += _odds(share) - _odds(y.mean())
    return CompressionClassifier(good, bad, tuple(map(float, w)))


def score(docs: DataFrame, model: CompressionClassifier, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: the probability of the good label for every whole text."""
    kind = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _compressors(model) if model.good else None
        for batch in batches:
            texts = batch.column("text")
            if compressors is None:
                x = np.tile([1.0, 0.0, 0.0], (len(batch), 1))
            else:
                x = np.concatenate([_features(texts.slice(k, 500).to_pylist(), compressors) for k in range(0, len(batch), 500)]
                                   or [np.zeros((0, 3))])
            p = 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p)], names=["doc_id", "score"])

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, f"doc_id {kind}, score double")
