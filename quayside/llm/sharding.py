"""Packing of indivisible groups into shards of one capacity, by best fit in decreasing size.

Groups (documents that must stay together) are sorted by size, and each enters the open shard with
the least room that still holds it; a new shard opens when none does.  Open shards are kept in a
balanced tree by their room.

Groups of one size are interchangeable, and a shard that is the tightest for one of them stays the
tightest until it is too full for the next.  So the driver packs only how many groups there are of
each size, and learns which places of a size lie in which shard; Spark numbers the groups within
their size and looks their places up.  Different sizes are few: ``d`` of them take at least
``d * d / 2`` bytes of text together.

Null texts count as empty and have size 1.  Repeated rows and equal texts are one group.  Groups of
equal size are placed in the order of their hash, rows within a shard by ``doc_id`` and then text.  An
empty table gives an empty result.  With a number of shards, a group larger than an even share sets
the capacity; with a given capacity, a larger group is an error.
"""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import numbered
from quayside.session import ensure_checkpoint_dir, work_folder
from quayside.sources.tables import table_stage


class RoomTree:
    """Open shards ordered by room: a treap, balanced by random priorities."""

    def __init__(self) -> None:
        self.root, self.priorities = None, random.Random(0)

    def add(self, room: int, shard: int) -> None:
        less, more = self._split(self.root, (room, shard))
        self.root = self._join(self._join(less, [self.priorities.random(), (room, shard), None, None]), more)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the ``(room, shard)`` with the least room of at least ``size``."""
        less, more = self._split(self.root, (size, -1))
        if more is None:
            self.root = less
            return None
        node = more
        while node[2]:
            node = node[2]
        _, rest = self._split(more, (node[1][0], node[1][1] + 1))
        self.root = self._join(less, rest)
        return node[1]

    def _split(self, node, key):
        """Trees of the entries below ``key`` and of the others."""
        if node is None:
            return None, None
        priority, entry, left, right = node
        if entry < key:
            less, more = self._split(right, key)
            return [priority, entry, left, less], more
        less, more = self._split(left, key)
        return less, [priority, entry, more, right]

    def _join(self, less, more):
        if less is None or more is None:
            return less or more
        if less[0] > more[0]:
            return [less[0], less[1], less[2], self._join(less[3], more)]
        return [more[0], more[1], self._join(less, more[2]), more[3]]


def best_fit_decreasing(groups: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Runs ``(size, first, last, shard)`` of the places that groups of each size take.

    ``groups`` has the number of groups of each size.  Places count from 0 within a size, shards
    from 0.  A size over ``capacity`` is an error.
    """
    rooms, shards, runs = RoomTree(), 0, []
    for size, number in sorted(groups.items(), reverse=True):
        if size > capacity:
            raise ValueError(f"a group of size {size} does not fit a shard of {capacity}")
        placed = 0
        while placed < number:
            found = rooms.take_tightest(size)
            if found is None:
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            entering = min(number - placed, room // size if size else number)
            runs.append((size, placed, placed + entering - 1, shard))
            placed += entering
            rooms.add(room - entering * size, shard)
    return runs


def even_shards(groups: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Best fit at the least capacity found for which ``shards`` suffice, so that they fill evenly."""
    total = sum(size * number for size, number in groups.items())
    least = max([-(-total // shards), *groups])
    slack = 0
    while True:
        runs = best_fit_decreasing(groups, least + slack)
        if all(shard < shards for *_, shard in runs):
            return runs
        slack = max(2 * slack, total // (shards * 4096), 1)


def assign_shards(rows: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``rows`` (with ``group`` long and ``size`` long) with ``shard``; equal groups share a shard.

    Either ``shards`` of nearly equal size are filled, or as few as best fit finds for ``capacity``.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either a number of shards or a capacity")
    session = rows.sparkSession
    groups = rows.groupBy("group").agg(F.sum("size").alias("group_size"))
    groups = numbered(groups, ["group"], table_stage(work_folder(session, "sharding")), "groups", "group_size")
    sizes = groups.groupBy("group_size").count().toArrow()
    counts = dict(zip(*(column.to_pylist() for column in sizes.columns)))
    runs = best_fit_decreasing(counts, capacity) if shards is None else even_shards(counts, shards)
    columns = list(zip(*runs)) or [()] * 4
    places = session.createDataFrame(pa.table({
        "group_size": pa.array(columns[0], pa.int64()), "first": pa.array(columns[1], pa.int64()),
        "last": pa.array(columns[2], pa.int64()), "shard": pa.array(columns[3], pa.int32())}))
    placed = groups.join(places, "group_size").filter(F.col("index").between(F.col("first"), F.col("last")))
    return rows.join(placed.select("group", "shard"), "group")


def shard_documents(docs: DataFrame, shards: int | None = None, capacity: int | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: equal texts share a shard, and slots count its rows from 0.

    Give a number of ``shards``, which then hold nearly equal bytes, or a ``capacity`` in bytes, for which few are opened.
    """
    session = docs.sparkSession
    ensure_checkpoint_dir(session)
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(content) + 1).cast("long").alias("size"),
                       F.crc32(content.cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("group"))
    rows = assign_shards(rows.checkpoint(), shards, capacity).drop("group").checkpoint()  # the texts are read once
    slots = numbered(rows, ["doc_id", "text_crc32"], table_stage(work_folder(session, "sharding")), "slots", "shard")
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("index").alias("slot"))
