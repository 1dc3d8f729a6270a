"""Draws documents whose words look like those of a target corpus, with importance weights.

Features are single words and pairs of neighbouring words, hashed into ``BUCKETS`` buckets.  Each bucket
has a gain: the log ratio of its share among the target's features to its share among the corpus's.  A
document's weight is the mean gain of its features.  Gumbel noise derived from its id is added to the
weight, so that taking the highest scores samples without replacement in proportion to the weights.

The k-th highest score is found without sorting the corpus: random rows serve as pivots, one pass counts
the rows that precede each of them and those that equal it, and only the rows between two neighbouring
pivots go on.  Only the documents drawn are then sorted and ranked.

Null and empty texts have no features and weight 0.  Texts are worked through in pieces, so long ones need
no more memory.  Equal scores go to the smaller id, a null id first, and rows that are repeated with their
id are ranked one after another.  With an empty target every gain rests on the corpus alone.  Empty tables
give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import numbered
from quayside.session import work_folder
from quayside.sources.tables import table_stage

BUCKETS = 10_000
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20
#: Rows that divide the remaining ones in each round of the selection.
PIVOTS = 16
#: Only ASCII letters (in lower case), ASCII digits and everything beyond ASCII belong to words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and b <= 122 or b > 127 else 32 for b in range(256))


def _pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text in lists, none of which splits a word."""
    raw = (text or "").encode().translate(_WORD_BYTES)
    at = 0
    while at < len(raw):
        end = raw.find(b" ", at + PIECE_BYTES)
        end = len(raw) if end < 0 else end
        yield raw[at:end].split()
        at = end


def feature_buckets(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text its number of words, and the buckets of all words and pairs that end in it."""
    before: list[bytes] = []
    for words in _pieces(text):
        if not words:
            continue
        singles = list(map(crc32, before + words))
        pairs = map(crc32, [b" " + w for w in words[1 - len(before) :]], singles)  # the CRC goes on from the first word's
        yield len(words), np.array([*singles[len(before) :], *pairs], np.int64) % BUCKETS
        before = words[-1:]


def bucket_counts(rows: DataFrame, text: str = "text") -> DataFrame:
    """``bucket, n``: the features of all texts, repeats included, in each bucket that has any."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                for _, buckets in feature_buckets(value.as_py()):
                    found += np.bincount(buckets, minlength=BUCKETS)
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "n": found[seen]})

    return rows.select(text).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _counts(rows: DataFrame, text: str) -> list[int]:
    found = {r["bucket"]: r["n"] for r in bucket_counts(rows, text).collect()}  # BUCKETS rows at most
    return [found.get(b, 0) for b in range(BUCKETS)]


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares, in thousandths, rounded down."""
    all_corpus, all_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * float(all_corpus) / ((s + 1) * float(all_target))))
                     for s, t in zip(corpus, target)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = (np.zeros(len(batch), np.int64) for _ in range(3))
            for k, value in enumerate(batch.column(1)):
                for words, buckets in feature_buckets(value.as_py()):
                    n_words[k] += words
                    n_features[k] += len(buckets)
                    total[k] += gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), text)
    return rows.mapInArrow(weights, f"doc_id {rows.dtypes[0][1]}, n_words long, n_features long, weight long")


def with_noise(weighed: DataFrame, seed: int) -> DataFrame:
    """The rows with ``score``: the weight plus Gumbel noise in thousandths, fixed by the seed and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((h + 0.5) / F.lit(4294967296.0))))
    return weighed.withColumn("score", F.col("weight") + noise)


def kth_key(rows: DataFrame, k: int, stage) -> tuple | None:
    """The k-th smallest ``key`` (a struct, unlike in every row) of ``rows``, or None if k is 0.

    Each round counts the rows below every pivot and keeps those between the two pivots around the k-th.
    """
    kind = dict(rows.dtypes)["key"]
    rounds = 0
    while k > 0:
        chosen = rows.orderBy(F.xxhash64("key", F.lit(rounds))).limit(PIVOTS).collect()
        pivots = sorted((tuple(r["key"]) for r in chosen), key=lambda key: [(v is not None, v) for v in key])
        literal = [F.struct(*[F.lit(v) for v in pivot]).cast(kind) for pivot in pivots]
        counts = rows.agg(*[F.count_if(F.col("key") < p) for p in literal], *[F.count_if(F.col("key") == p) for p in literal]).first()
        below, equal = counts[: len(pivots)], counts[len(pivots) :]
        for pivot, fewer, same in zip(pivots, below, equal):
            if fewer < k <= fewer + same:
                return pivot
        inner = F.lit(True)
        last = max((i for i, fewer in enumerate(below) if fewer < k), default=None)
        if last is not None:
            inner &= F.col("key") > literal[last]
            k -= below[last] + equal[last]
        first = last + 1 if last is not None else 0
        if first < len(pivots):
            inner &= F.col("key") < literal[first]
        rows = stage(f"round-{rounds}", rows.filter(inner))
        rounds += 1
    return None


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with ``n_features, weight, score`` and, if it is drawn, its ``rank`` from 1.

    Drawn are ``percent`` of the documents with ``least_words`` words or more, rounded down.
    """
    stage = table_stage(work_folder(docs.sparkSession, "target-resampling"))
    gains = bucket_gains(_counts(docs, text), _counts(target, text))
    scored = with_noise(weigh(docs, gains, doc_id, text), seed).withColumn("row", F.monotonically_increasing_id())
    scored = stage("scored", scored.withColumn("key", F.struct((-F.col("score")).alias("score"), "doc_id", "row")))
    fit = F.col("n_words") >= least_words
    fitting = scored.filter(fit)
    last = kth_key(fitting.select("key"), fitting.count() * percent // 100, stage)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = fit & (F.col("key") <= F.struct(*[F.lit(v) for v in last]).cast(dict(scored.dtypes)["key"]))
    ranked = numbered(scored.filter(drawn).withColumn("all", F.lit(0)), ["key"], stage, "drawn", "all")
    return ranked.select(*columns, (F.col("index") + 1).alias("rank")).union(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("long")))
