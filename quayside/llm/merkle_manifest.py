"""A Merkle tree over a table, with a proof for each row and the root that each changed row would give.

Every row is a leaf.  The leaves of a group (say, a language) ascend by a key; neighbours are hashed in
pairs, level by level, until one digest remains, the group's subroot.  A last node without a neighbour
is hashed alone.  The subroots, by group, are hashed in the same way to the root.

Trees are cut into aligned blocks of ``2 ** LEVELS`` nodes, each built in one task as a persistent tree: to
change a leaf copies its ancestors and shares all other nodes.  Such a version continues above its block
along the block's own siblings, which are found in the same way one level of blocks higher.  So a task
never holds more than a block, however large a group is.

Null values have a digest of their own, so a null differs from an empty text.  Rows with equal keys follow
one another in any order if they are equal in all columns and by digest otherwise.  Rows whose key is null
come first, groups whose name is null as well.  An empty table gives an empty result.  Texts of any length
are hashed inside Spark and not moved.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import numbered
from quayside.session import work_folder
from quayside.sources.tables import table_stage

LEVELS = 9

_NODES = "tree string, index long, total long, digest string"
_STEPS = "tree string, index long, steps array<string>, digest string"
_PROOFS = "key {}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest_of(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Node(NamedTuple):
    """A node of a persistent tree.  Nodes are never changed, so versions share them."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def _parent(left: Node, right: Node | None = None) -> Node:
    return Node(digest_of(left.digest, right.digest) if right else digest_of(left.digest), left, right)


def build(digests: list[str], height: int) -> Node:
    """The tree of ``height`` levels above these leaves (``2 ** height`` at most)."""
    nodes = [Node(d) for d in digests]
    for _ in range(height):
        nodes = [_parent(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def replaced(node: Node, height: int, index: int, digest: str) -> Node:
    """A version of the tree with another leaf at ``index``: its ancestors are new, all other nodes shared."""
    if height == 0:
        return Node(digest)
    height -= 1
    if index >> height & 1:
        return _parent(node.left, replaced(node.right, height, index, digest))
    changed = replaced(node.left, height, index, digest)
    return _parent(changed, node.right)


def steps_to(node: Node, height: int, index: int) -> list[str]:
    """From the leaf at ``index`` upwards: ``<`` or ``>`` for the side of its sibling, then the sibling's digest.

    A node without a sibling has an empty step.
    """
    steps = []
    while height:
        height -= 1
        if index >> height & 1:
            steps.append("<" + node.left.digest)
            node = node.right
        else:
            steps.append(">" + node.right.digest if node.right else "")
            node = node.left
    return steps[::-1]


def climb(digest: str, steps: list[str]) -> str:
    """The digest at the top of ``steps`` above a node with ``digest``."""
    for step in steps:
        digest = digest_of(step[1:], digest) if step[:1] == "<" else digest_of(digest, step[1:])
    return digest


def _block_tree(nodes: pa.Table) -> tuple[Node, int, dict[str, list]]:
    """The tree over a block's nodes, its height, and the nodes in order."""
    rows = nodes.sort_by("index").to_pydict()
    height = min(rows["levels"][0], (rows["total"][0] - 1).bit_length())
    return build(rows["digest"], height), height, rows


def _top_of_block(nodes: pa.Table) -> pa.Table:
    top, _, rows = _block_tree(nodes)
    total = -(-rows["total"][0] // (1 << rows["levels"][0]))
    return pa.table({"tree": rows["tree"][:1], "index": rows["block"][:1], "total": [total], "digest": [top.digest]})


def _steps_of_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    top, height, rows = _block_tree(nodes)
    upper = above["steps"][0].as_py()
    steps = [steps_to(top, height, at) + upper for at in range(len(nodes))]
    return pa.table({"tree": rows["tree"], "index": rows["index"], "steps": pa.array(steps, pa.list_(pa.string())),
                     "digest": [above["digest"][0].as_py()] * len(nodes)})


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumns({"levels": F.lit(levels), "block": F.shiftright("index", levels)}).groupBy("tree", "block")


def _rise(leaves: DataFrame, levels: int, stage: Callable[[str, DataFrame], DataFrame], name: str) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of those' blocks and so on, to one node a tree."""
    out, total = [leaves], leaves.agg(F.max("total")).first()[0] or 0
    while total > 1 or len(out) == 1:
        tops = _blocks(out[-1].select("tree", "index", "total", "digest"), levels).applyInArrow(_top_of_block, _NODES)
        out.append(stage(f"{name}-{len(out)}", tops))
        total = -(-total // (1 << levels))
    return out


def _descend(nodes: list[DataFrame], levels: int) -> DataFrame:
    """``tree, index, steps, digest`` of the first of ``nodes``: the way up, and the digest at its end."""
    steps = nodes[-1].select("tree", "index", F.array().cast("array<string>").alias("steps"), "digest")
    for lower in nodes[-2::-1]:
        above = steps.withColumnRenamed("index", "block").groupBy("tree", "block")
        steps = _blocks(lower, levels).cogroup(above).applyInArrow(_steps_of_block, _STEPS)
    return steps


def _proofs_of_block(leaves: pa.Table, above: pa.Table) -> pa.Table:
    top, height, rows = _block_tree(leaves)
    (over,) = above.to_pylist()
    out = {name: [] for name in ("proof_sha256", "folded_root", "verified")}
    for at, changed in enumerate(rows["changed"]):
        version = top if changed is None else replaced(top, height, at, changed)
        steps = steps_to(top, height, at)
        folded = climb(version.digest, over["steps"])
        out["proof_sha256"].append(digest_of(*[step[1:] for step in steps + over["steps"]]))
        out["folded_root"].append(folded)
        out["verified"].append(folded == over["root"])
    same = {name: [over[name]] * len(leaves) for name in ("subroot", "root")}
    return pa.table({"key": leaves.sort_by("index")["key"], "leaf": rows["digest"], **same, **out})


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes before it, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(rows: DataFrame, group: str, key: str, columns: dict[str, Column], changes: dict[str, Column], changed: Column,
             levels: int = LEVELS) -> DataFrame:
    """One row per row of ``rows``: its ``key``, ``leaf``, its group's ``subroot``, the ``root`` and its proof.

    ``columns`` are the values that a leaf covers, in this order.  Where ``changed`` holds, ``changes``
    replaces some of them in a version of the tree; ``folded_root`` is the root of that version, and
    ``verified`` tells whether it equals ``root``.  Blocks have ``2 ** levels`` nodes.
    """
    stage = table_stage(work_folder(rows.sparkSession, "merkle-manifest"))
    other = leaf_digest(list((columns | changes).values()))
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("tree"), F.col(key).alias("key"),
                         leaf_digest(list(columns.values())).alias("digest"), F.when(changed, other).alias("changed"))
    nodes = _rise(numbered(leaves, ["key", "digest"], stage, "leaves", "tree"), levels, stage, "blocks")
    subroots = nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = numbered(subroots, ["name"], stage, "names", "tree")
    ways = _descend(_rise(subroots, levels, stage, "tops"), levels).withColumnRenamed("digest", "root")
    ends = subroots.join(ways, ["tree", "index"]).select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "steps", "root")
    above = _descend(nodes[1:], levels).select("tree", F.col("index").alias("block"), F.col("steps").alias("inner"))
    above = above.join(ends, "tree").select("tree", "block", F.concat("inner", "steps").alias("steps"), "subroot", "root")
    proofs = _PROOFS.format(rows.select(key).dtypes[0][1])
    out = _blocks(nodes[0], levels).cogroup(above.groupBy("tree", "block")).applyInArrow(_proofs_of_block, proofs)
    return out.withColumnRenamed("key", key)
