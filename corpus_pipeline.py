"""Turns a folder's ``documents`` into clean, deduplicated, decontaminated token sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``.  The first stage numbers the rows it keeps in ``row``, and
later stages decide by that number: ``doc_id`` may be null or repeated, under one text or several.
All stages but the last return the columns of ``documents`` and ``row``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, language_id, quality_rules, sentencepiece_spans, similarity_join
from quayside.session import work_folder


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose numbers ``dropped`` has as its ``doc_id``."""
    return docs.join(dropped.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, numbered."""
    return docs.filter(quality_rules.judge(F.col("text"), language=F.col("lang"))["kept"]).withColumn("row", F.monotonically_increasing_id())


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised without doubt, learned from the documents' own labels."""
    found = language_id.predict(docs, language_id.fit(docs), doc_id="row")
    return _without(docs, found.filter("lang_pred = 'und' or ambiguous"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: that with the least id, null ids last."""
    found = similarity_join.near_duplicates(docs, words=5, percent=80, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    kept = docs.select("row", "doc_id").join(found, "row").groupBy("component_id").agg(F.min(order)["row"].alias("row"))
    return docs.join(kept, "row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, decontamination.find_leaks(docs, items, doc_id="row"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed SentencePiece ids and source offsets of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        encoded = sentencepiece_spans.encode(docs, file.read())
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_quality),
    ("language_id", keep_known_language),
    ("ngram_jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written to shared storage before the next begins."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
