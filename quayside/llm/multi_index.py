"""Nearest neighbours through an inverted multi-index.

Vectors are cut in two halves, and k-means gives each half ``k`` centroids of its own.  Their pairs divide
the space into ``k * k`` cells, far more than one set of centroids of the same cost could.  A query visits
cells by the sum of its squared distances to the two centroids: a heap holds the next pair of each row of
the sorted distances, and cells are taken until they hold enough vectors.  All vectors of these cells are
then compared exactly.  How many are enough depends on the data: few where vectors form clusters, a large
share where they are spread evenly.  So ``TRIALS`` queries are first answered exactly, and the number is
set to the least that would have found the wanted share of their neighbours.

Every row is indexed.  Only the centroids are learned from a sample, of about ``SAMPLE`` vectors.  Equal
vectors are one entry with its smallest ids: as many as a result needs, and one more, since a query leaves
out its own id.  So the result is the same, and a vector that a third of all rows hold costs no more than
any other.  Neighbouring cells that share a centroid are tied into tiles, and a query meets a tile once, so
that few rows move; large tiles are compared in blocks.

Vectors that are null, zero, of another length than most, or that hold a null or a value that isn't finite
take no part, nor do null ids.  Ties go to the smaller id.  Rows repeated with their id count once; an id
with several vectors counts with each, and as a query it gets the nearest to any of them.  Fewer
candidates than asked for give fewer results, and an empty table none.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import work_folder
from quayside.sources.tables import table_stage

#: Vectors that the centroids are learned from, about; at most a few per cent more.
SAMPLE = 30_000
KMEANS_ROUNDS = 12
#: Entries that a cell should hold on average, and the most centroids of a half.
CELL_ENTRIES, MOST_CENTROIDS = 64, 1024
#: Queries that are answered exactly to find how many candidates are enough.
TRIALS = 100
#: Entries, and queries, of a tile that are compared in one task.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """True for vectors that have a place in the index."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all centroids."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1), 0)


def _closest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the centroid closest to each point."""
    return np.concatenate([_squares(points[at : at + BLOCK], centroids).argmin(1) for at in range(0, len(points), BLOCK)])


def kmeans(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """``k`` centroids (fewer if there are fewer different points), by Lloyd's rounds from random points."""
    if not points.shape[1]:
        return points[:1]
    points = np.unique(points, axis=0)
    rng = np.random.default_rng(seed)
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(KMEANS_ROUNDS):
        nearest = _closest(points, centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells by rising ``first[i] + second[j]``, until those visited hold ``wanted`` entries.

    ``sizes[i, j]`` are the entries of each cell; empty ones are passed over.
    """
    rows, columns = first.argsort(), second.argsort()
    first, second = first[rows], second[columns]
    heap, cells, found = [(first[0] + second[0], 0, 0)], [], 0
    while heap and found < wanted:
        _, i, j = heapq.heappop(heap)
        if size := int(sizes[rows[i], columns[j]]):
            cells.append(int(rows[i]) * len(columns) + int(columns[j]))
            found += size
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[i] + second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[i + 1] + second[0], i + 1, 0))
    return cells


def _entries(rows: DataFrame, most: int) -> DataFrame:
    """One row per different vector: ``entry`` (its digest), ``vector`` and its ``most`` smallest ``ids``."""
    smallest = F.dense_rank().over(Window.partitionBy("entry").orderBy("vec_id"))
    return rows.withColumn("place", smallest).filter(F.col("place") <= most).groupBy("entry").agg(
        F.first("vector").alias("vector"), F.collect_set("vec_id").alias("ids"))


def learn(entries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The centroids of both halves, from a sample chosen by the vectors' digests."""
    n = entries.count()
    sample = entries.filter(F.pmod(F.xxhash64("entry"), F.lit(1 << 30)) < int(min(1, SAMPLE / max(n, 1)) * (1 << 30)))
    k = int(np.clip(round((n / CELL_ENTRIES) ** 0.5), 1, MOST_CENTROIDS))
    left, right = halves(_matrix(sample.select("vector").toArrow()["vector"]))
    return kmeans(left, k), kmeans(right, k)


def _assign(entries: DataFrame, centroids: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The entries with their ``cell``."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                i, j = (_closest(half, c) for half, c in zip(halves(_matrix(batch["vector"])), centroids))
                yield batch.append_column("cell", pa.array(i * len(centroids[1]) + j, pa.int64()))

    return entries.mapInArrow(cells, ", ".join(f"{name} {kind}" for name, kind in [*entries.dtypes, ("cell", "long")]))


def enough_candidates(recall: float, asked: DataFrame, indexed: DataFrame, centroids: tuple[np.ndarray, np.ndarray],
                      sizes: np.ndarray, most: int) -> int:
    """The least number of candidates with which ``recall`` of the trial queries' neighbours are found."""
    trials = asked.orderBy(F.xxhash64("entry")).limit(TRIALS).select("vector").toArrow()["vector"]
    if not len(trials):
        return 0
    trials = _matrix(trials)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _squares(trials, _matrix(batch["vector"]))
            near = distances.argsort(1)[:, :most]
            yield pa.RecordBatch.from_pydict({
                "query": np.repeat(np.arange(len(trials)), near.shape[1]), "score": np.take_along_axis(distances, near, 1).ravel(),
                "cell": batch["cell"].to_numpy()[near.ravel()]})

    place = F.row_number().over(Window.partitionBy("query").orderBy("score"))
    found = indexed.select("vector", "cell").mapInArrow(compare, "query long, score double, cell long")
    needed = []
    first, second = (_squares(half, c) for half, c in zip(halves(trials), centroids))
    for r in found.withColumn("place", place).filter(F.col("place") <= most).collect():  # TRIALS * most rows at most
        way = first[r["query"]][:, None] + second[r["query"]]
        needed.append(int(sizes[way <= way.flat[r["cell"]]].sum()))
    return sorted(needed)[max(0, int(np.ceil(recall * len(needed))) - 1)]


def _visits(asked: DataFrame, centroids: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, candidates: int, width: int) -> DataFrame:
    """``query, vector, tile, cells``: the cells that a query visits in each tile of ``width`` cells."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [_squares(half, c) for half, c in zip(halves(_matrix(batch["vector"])), centroids)]
            rows, tiles, cells = [], [], []
            for k, (first, second) in enumerate(zip(*near)):
                found = np.sort(visited_cells(first, second, sizes, candidates))
                at, starts = np.unique(found // width, return_index=True)
                rows += [k] * len(at)
                tiles += at.tolist()
                cells += np.split(found, starts[1:])
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(rows, pa.int64())) for c in ("entry", "vector")), pa.array(tiles, pa.int64()),
                                              pa.array(cells, pa.list_(pa.int64()))], ["query", "vector", "tile", "cells"])

    return asked.mapInArrow(visit, f"query string, vector {dict(asked.dtypes)['vector']}, tile long, cells array<long>")


def _nearest_of_block(most: int):
    """Compares the queries of a block with its entries in the cells they visit; keeps each one's ``most`` nearest rows."""
    def compare(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out = {"query": [], "vec_id": [], "score": []}
        if len(queries) and len(entries):
            held, cell, ids = _matrix(entries["vector"]), entries["cell"].to_numpy(), entries["ids"].to_pylist()
            for name, at, cells in zip(queries["query"].to_pylist(), _matrix(queries["vector"]), queries["cells"].to_pylist()):
                here = np.flatnonzero(np.isin(cell, cells))
                row = np.sqrt(((held[here] - at) ** 2).sum(1))
                limit = np.partition(row, most - 1)[most - 1] if len(row) > most else np.inf
                near = sorted((float(row[e]), i) for e in np.flatnonzero(row <= limit) for i in ids[here[e]])[:most]
                out["query"] += [name] * len(near)
                out["vec_id"] += [i for _, i in near]
                out["score"] += [d for d, _ in near]
        return pa.table({"query": pa.array(out["query"], pa.string()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})
    return compare


def nearest(rows: DataFrame, is_query: Column, neighbours: int = 10, recall: float = 0.95,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows nearest to each row for which ``is_query`` holds.

    ``score`` is the Euclidean distance of the original vectors in double precision.  About ``recall`` of
    the true neighbours are found.
    """
    spark = rows.sparkSession
    stage = table_stage(work_folder(spark, "multi-index"))
    both = F.concat(*[F.hex(F.xxhash64(v)) for v in (F.col("vector"), F.reverse("vector"))])
    placed = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    placed = placed.filter(F.col("vec_id").isNotNull() & usable(F.col("vector")))
    lengths = placed.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    placed = placed.filter(F.size("vector") == lengths["size"]).withColumn("entry", both)
    most = neighbours + 1
    entries = stage("entries", _entries(placed, most))
    centroids = learn(entries)
    indexed = stage("indexed", _assign(entries, centroids))
    sizes = np.zeros((len(centroids[0]), len(centroids[1])), np.int64)
    for r in indexed.groupBy("cell").count().collect():  # MOST_CENTROIDS ** 2 rows at most
        sizes.flat[r["cell"]] = r["count"]

    asking = placed.filter("asks").select("entry", F.col("vec_id").alias("query_id")).distinct()
    asked = entries.join(asking, "entry", "left_semi").select("entry", "vector")
    enough = enough_candidates(recall, asked, indexed, centroids, sizes, most)
    groups = int(np.clip(sizes.sum() // (BLOCK * len(sizes)), 1, sizes.shape[1]))
    width = -(-sizes.shape[1] // groups)  # a tile's cells share their first centroid or the next one
    visits = stage("visits", _visits(asked, centroids, sizes, enough, width))
    # A tile's entries are cut into parts and its queries into turns; each part meets each turn.
    indexed = indexed.withColumn("tile", F.floor(F.col("cell") / width))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    loads = indexed.groupBy("tile").count().join(visits.groupBy("tile").agg(F.count("*").alias("queries")), "tile").select(
        "tile", blocks("count").alias("parts"), blocks("queries").alias("turns"))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    one = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    asked = visits.join(loads, "tile").select("query", "vector", "cells", "tile", each("parts").alias("part"), one("query", "turns").alias("turn"))
    held = indexed.join(loads, "tile").select("ids", "vector", "cell", "tile", one("entry", "parts").alias("part"), each("turns").alias("turn"))
    keys = ["tile", "part", "turn"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        _nearest_of_block(most), "query string, vec_id long, score double")
    order = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    found = found.withColumn("place", order).filter(F.col("place") <= most)
    lists = found.groupBy(F.col("query").alias("entry")).agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("near"))
    own = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return asking.join(lists, "entry").select("query_id", F.posexplode(own)).select(
        "query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score")
