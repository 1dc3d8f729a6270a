"""Joins documents whose word n-gram sets are similar by Jaccard, through a token-group matrix.

1. Documents with equal sets form a class; only one text of each class goes on, under a number of the class.
2. Minimum hashes of the sets, taken in bands, tell which documents may be similar.  Bands are set
   so that a pair at the threshold shares none with a probability below ``MISS``.
3. Each document belongs to the group of its most shared band.  It visits its own group and the
   groups of documents with which it shares any band.
4. The token-group matrix has a row per group: the union of its members' tokens, as ``MATRIX_BITS``
   bits that tokens are hashed to.  A bit that a visitor has and the union lacks is a token that no
   member has.  A visitor with too many of them to reach the threshold with any member is turned away
   before its text moves; for the others the group is opened and sets are compared exactly.
5. Links become components by star contraction; pairs are never written out.

Groups are cut into blocks of bounded size, and two blocks at a time meet in one task.  Texts that
are null or without words have an empty set and link with nothing.  A text of fewer words than the
n-gram is one token.  Repeated rows are copies of each other, and rows that repeat an id under
different texts are documents of their own.  Rows without an id take part as well.  Long texts are
taken whole: a document's set is the largest unit that one task holds at once.  They fill most bits
of the matrix, which then turns few of them away and still never one that has a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.components import components
from quayside.llm.words import mix, shingle_hashes, slices, word_hashes
from quayside.session import ensure_checkpoint_dir, work_folder

HASHES = 128
MISS = 1e-6
#: Columns of the token-group matrix, held as 64-bit integers.
MATRIX_BITS = 2048
#: Tokens of all documents of a block.
BLOCK_TOKENS = 500_000


def band_rows(percent: int) -> int:
    """The most hashes per band at which pairs at the threshold are still found."""
    alike, rows = percent / 100, 1
    while (1 - alike ** (rows + 1)) ** (HASHES // (rows + 1)) <= MISS:
        rows += 1
    return rows


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    runs, first = shingle_hashes(*word_hashes(texts), words)
    return [np.unique(runs[a:b]) for a, b in zip(first, first[1:])]


def _identity(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set."""
    return tuple(int(mix(tokens + np.uint64(seed)).sum(dtype=np.uint64).view(np.int64)) for seed in (1, 2))


def _bands(sets: list[np.ndarray], rows: int) -> np.ndarray:
    """One 64-bit key per set and band."""
    count = HASHES // rows
    out = np.zeros((len(sets), count), np.uint64)
    full = np.flatnonzero([len(s) for s in sets])
    if len(full):
        short = (np.concatenate([sets[k] for k in full]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(sets[k]) for k in full])[:-1]])
        factors = mix(np.arange(1, count * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
        for k, factor in enumerate(factors):
            lowest = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
            out[full, k // rows] = mix(out[full, k // rows] * np.uint64(31) + lowest + np.uint64(k + 1))
    return out.view(np.int64)


def _bits(sets: list[np.ndarray]) -> np.ndarray:
    """Each set's row of the matrix: the bits that its tokens are hashed to."""
    marked = np.zeros((len(sets), MATRIX_BITS), bool)
    for row, tokens in zip(marked, sets):
        row[tokens % np.uint64(MATRIX_BITS)] = True
    return np.packbits(marked, axis=1).view(np.int64)


def _lists(table: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)), pa.array(table.ravel()))


def sketch(docs: DataFrame, words: int, rows: int) -> DataFrame:
    """``doc_id, digest, n_shingles, id_a, id_b, bands, bits`` for each row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2 << 20):
                sets = _sets(part.column("text"), words)
                ids = [_identity(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), pa.array([len(s) for s in sets], pa.int64()), *(pa.array([i[k] for i in ids], pa.int64()) for k in (0, 1)),
                     _lists(_bands(sets, rows)), _lists(_bits(sets))],
                    names=["doc_id", "digest", "n_shingles", "id_a", "id_b", "bands", "bits"])

    return docs.mapInArrow(run, f"doc_id {kind}, digest string, n_shingles long, id_a long, id_b long, bands array<long>, bits array<long>")


def _written(table: DataFrame) -> DataFrame:
    """``table`` from shared storage.

    A count per key that is joined right after its aggregation ties the join to that aggregation's
    partitions, one task for all rows of a key.  Read from storage, Spark can split hot keys.
    """
    path = work_folder(table.sparkSession, "similarity-join")
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def visits(classes: DataFrame) -> DataFrame:
    """``node, visited, member``: the groups in which each class is compared.

    Of two classes with different groups, only the one with the lower group visits the other's.
    """
    keys = classes.select("node", F.explode("bands").alias("key"))
    shared = _written(keys.groupBy("key").agg(F.count("*").alias("times")).filter("times > 1"))
    keys = keys.join(shared, "key")
    homes = keys.groupBy("node").agg(F.max(F.struct("times", "key"))["key"].alias("home"))
    keys = keys.join(homes, "node").select("node", "key", "home").checkpoint()
    present = keys.select("key", F.col("home").alias("visited")).distinct()
    return (keys.join(present, "key").filter("visited >= home").select("node", "visited", (F.col("visited") == F.col("home")).alias("member"))
            .distinct())


def qualifying(visits: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The ``visits`` in which some member may be similar enough, with the visitor's ``n_shingles, copies, digest``."""
    parts = range(MATRIX_BITS // 64)
    went = visits.join(classes.select("node", "n_shingles", "copies", "digest", "bits"), "node")
    matrix = _written(went.filter("member").groupBy("visited").agg(
        F.min("n_shingles").alias("least"), *(F.bit_or(F.col("bits")[k]).alias(f"union_{k}") for k in parts)))
    lacking = sum((F.bit_count(F.col("bits")[k].bitwiseAND(F.bitwise_not(f"union_{k}"))) for k in parts), F.lit(0))
    return (went.join(matrix, "visited").filter(100 * (F.col("n_shingles") - lacking) >= percent * F.greatest("n_shingles", "least"))
            .select("node", "visited", "member", "n_shingles", "copies", "digest"))


def compare(sets: list[np.ndarray], member: np.ndarray, block: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The least linked row of each row's component and its number of linked documents.

    Rows are compared with members; where two blocks meet, only across them.
    """
    root, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)

    def find(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    own = np.split(codes, np.cumsum(sizes)[:-1])
    inside = np.flatnonzero(member)
    if not len(inside):
        return root, links
    held = np.concatenate([own[k] for k in inside])
    starts = np.concatenate([[0], np.cumsum(sizes[inside])[:-1]])
    union, marked = np.zeros(codes.max() + 1, bool), np.zeros(codes.max() + 1, bool)
    union[held] = True
    across = len(set(block.tolist())) > 1
    for k, tokens in enumerate(own):
        if 100 * np.count_nonzero(union[tokens]) < percent * sizes[k]:
            continue  # no member can be similar enough
        marked[tokens] = True
        common = np.add.reduceat(marked[held], starts, dtype=np.int64)
        marked[tokens] = False
        linked = 100 * common >= percent * (sizes[k] + sizes[inside] - common)
        linked &= (inside > k) if member[k] else (inside != k)
        if across:
            linked &= block[inside] != block[k]
        for other in inside[linked]:
            links[k] += copies[other]
            links[other] += copies[k]
            a, b = find(k), find(int(other))
            root[max(a, b)] = min(a, b)
    return np.array([find(k) for k in range(len(sets))]), links


def links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, other, links``: ties that connect each component, and parts of each class's number of linked documents."""
    went = qualifying(visits(classes).checkpoint(), classes, percent).checkpoint()
    blocks = _written(went.groupBy("visited").agg(F.ceil(F.sum("n_shingles") / BLOCK_TOKENS).cast("int").alias("blocks"),
                                                  F.count("*").alias("members")).filter("members > 1"))
    went = went.join(blocks, "visited").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = went.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "member", "copies", "digest", "block", "visited",
        F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    texts = docs.groupBy("digest").agg(F.first("text").alias("text"))  # copies go no further than their task

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = _sets(table.column("text").combine_chunks(), words)
        member, block, copies = (np.array(table.column(c).to_pylist()) for c in ("member", "block", "copies"))
        root, count = compare(sets, member, block, copies, percent)
        found = np.flatnonzero(count)
        nodes = table.column("node").to_numpy()
        return pa.table({"node": nodes[found], "other": nodes[root[found]], "links": count[found]})

    return met.join(texts, "digest").groupBy("visited", "first", "second").applyInArrow(run, "node long, other long, links long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for each row of ``docs``.

    Two documents link when their sets of ``words``-word runs share at least ``percent`` percent of
    their union.  ``component_id`` is the least ``doc_id`` reachable by links and ``n_links`` the
    number of other rows directly linked.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.md5(F.col(text)).alias("digest"))
    rows = sketch(docs, words, band_rows(percent)).checkpoint()
    classes = rows.filter("n_shingles > 0").groupBy("id_a", "id_b").agg(
        F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.min("n_shingles").alias("n_shingles"),
        F.min(F.struct("digest", "bands", "bits")).alias("text")).select(
        "id_a", "id_b", "least_id", "copies", "n_shingles", "text.*", F.monotonically_increasing_id().alias("node")).checkpoint()
    found = links(docs, classes, words, percent).checkpoint()
    tied = components(found.select("node", "other"))
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    names = _written(tied.join(classes.select("node", "least_id"), "node").groupBy("component").agg(F.min("least_id").alias("component_id")))
    classes = (classes.select("id_a", "id_b", "least_id", "copies", "node").join(tied, "node", "left").join(names, "component", "left")
               .join(degrees, "node", "left")
               .select("id_a", "id_b", F.coalesce("component_id", "least_id").alias("component_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return rows.drop("bands", "bits", "digest").join(classes, ["id_a", "id_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
