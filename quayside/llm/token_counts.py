"""Token counts of a corpus under every context limit, from one exact length histogram.

Each text is encoded once and only its length is kept.  The histogram has one row per distinct
length, so its size depends on the longest text and not on the number of texts; suffix sums over
it answer totals, quantiles and truncated totals exactly.

Null and empty texts have length 0 and count as documents.  An empty table gives no rows.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import ensure_checkpoint_dir

#: How texts are cut before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths summed together before the running sums, so that no window holds the whole histogram.
LENGTHS_PER_BLOCK = 1024


def rank_file_encoding(path: str):
    """The byte-pair encoding of a ``.tiktoken`` rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def length_histogram(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many texts encode to each length."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_file_encoding(rank_file)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column(0)]
            found, times = np.unique(np.array(sizes, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times.astype(np.int64))],
                                             names=["n_tokens", "documents"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(lengths, "n_tokens long, documents long")
    ensure_checkpoint_dir(docs.sparkSession)
    # The texts are encoded once; all answers read this one small table.
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents")).checkpoint()


def context_limits(histogram: DataFrame) -> DataFrame:
    """The histogram with its suffix sums, one row per length taken as a context limit.

    ``documents_reaching`` and ``tokens_reaching`` cover texts of at least ``n_tokens`` tokens,
    ``truncated_tokens`` is what remains of the corpus when every text is cut at ``n_tokens``, and
    ``share_within`` is the share of texts that fit.
    """
    blocks = histogram.withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    sums = blocks.groupBy("block").agg(
        F.sum("documents").alias("block_documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).alias("block_tokens"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = sums.select(
        "block",
        F.coalesce(F.sum("block_documents").over(above), F.lit(0)).alias("documents_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_documents").over(everything).alias("all_documents"),
        F.sum("block_tokens").over(everything).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    reaching = blocks.join(carried, "block").select(
        "n_tokens", "documents", "all_documents", "all_tokens",
        (F.col("documents_above") + F.sum("documents").over(within)).alias("documents_reaching"),
        (F.col("tokens_above") + F.sum(F.col("documents") * F.col("n_tokens")).over(within)).alias("tokens_reaching"))
    return reaching.select(
        "n_tokens", "documents", "documents_reaching", "tokens_reaching",
        (F.col("all_tokens") - F.col("tokens_reaching")
         + F.col("n_tokens") * F.col("documents_reaching")).alias("truncated_tokens"),
        ((F.col("all_documents") - F.col("documents_reaching") + F.col("documents"))
         / F.col("all_documents")).alias("share_within"))


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit, documents_over, truncated_tokens`` for chosen limits, in one pass."""
    length, times = F.col("n_tokens"), F.col("documents")
    rows = [F.struct(
        F.lit(limit).cast("long").alias("context_limit"),
        F.coalesce(F.sum(F.when(length > limit, times)), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(times * F.least(length, F.lit(limit).cast("long"))), F.lit(0)).alias("truncated_tokens"))
        for limit in limits]
    return histogram.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def length_quantiles(limits: DataFrame, shares: list[float]) -> DataFrame:
    """``share, n_tokens``: the least length within which that share of texts fits (from ``context_limits``)."""
    rows = [F.struct(F.lit(float(share)).alias("share"),
                     F.min(F.when(F.col("share_within") >= share, F.col("n_tokens"))).alias("n_tokens"))
            for share in shares]
    return limits.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
