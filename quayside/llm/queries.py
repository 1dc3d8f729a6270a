"""The corpus operators applied to whole tables of a folder, with production settings.

Each function takes the session and a folder of Parquet tables.  ``documents`` has ``doc_id``,
``text``, ``lang`` and ``source``.  Where a model is learned, the documents to learn from are told
apart by the CRC-32 of ``doc_id`` as text (null: empty), and ``held_out`` marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    decontamination,
    hidden_markov,
    language_id,
    license_scan,
    merkle_manifest,
    multi_index,
    quality_classifier,
    quality_rules,
    sentencepiece_spans,
    sharding,
    similarity_join,
    target_resampling,
    token_counts,
)

SHARDS = 8
GOOD_FROM = 0.3


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, tokens and truncated totals of the corpus for every context limit."""
    histogram = token_counts.length_histogram(_documents(spark, folder), _tokenizer("byte_bpe_50k.tiktoken"))
    return token_counts.context_limits(histogram)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, ratios and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_documents(spark, folder), language="lang")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    docs = _documents(spark, folder)
    codes = language_id.fit(docs.filter(_remainder(3) != 1))
    return language_id.predict(docs, codes).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place, with equal texts together and shards of nearly equal bytes."""
    return sharding.shard_documents(_documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a hidden Markov model of nine tenths of them."""
    return hidden_markov.train_and_score(_documents(spark, folder), _remainder(10) != 0).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of documents that share 90 % of their three-word runs with one another."""
    return similarity_join.near_duplicates(_documents(spark, folder), words=3, percent=90)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in a document."""
    return license_scan.scan(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    known = labels.filter((_remainder(5) != 0) & F.col("label").isNotNull())
    model = quality_classifier.fit(quality_classifier.sample(docs, known), quality_classifier.good_share(known))
    return quality_classifier.score(docs, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return decontamination.find_leaks(_documents(spark, folder), items)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids, of the text decoded from them and of the source spans."""
    with open(_tokenizer("piece_bpe_32k.model"), "rb") as file:
        return sentencepiece_spans.round_trip_digests(_documents(spark, folder), file.read())


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the quarter drawn by it."""
    return target_resampling.resample(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return multi_index.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a Merkle tree by language, and whether the tree notices a wrong length in a seventh of them."""
    columns = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    return merkle_manifest.manifest(_documents(spark, folder), "lang", "doc_id", columns,
                                    {"n_chars": F.col("n_chars") + 1}, _remainder(7) == 0)
