"""Proofs and roots equal those of trees built plainly from all leaves."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quayside.llm import merkle_manifest as mm


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, at):
    out = []
    for nodes in levels[:-1]:
        out.append((at % 2, nodes[at ^ 1] if at ^ 1 < len(nodes) else ""))
        at //= 2
    return out


def plain_proofs(rows, changed_ids):
    """``doc_id: (leaf, subroot, root, proof, folded root)`` of ``(doc_id, lang, size, text)`` rows."""
    cell = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda row: digest(*map(cell, row))
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels_above([leaf(r) for r in groups[name]]) for name in names}
    top = levels_above([trees[name][-1][0] for name in names])
    out = {}
    for g, name in enumerate(names):
        for at, (doc_id, lang, size, text) in enumerate(groups[name]):
            way = siblings(trees[name], at) + siblings(top, g)
            node = leaf((doc_id, lang, size + 1 if size is not None and doc_id in changed_ids else size, text))
            for on_left, other in way:
                node = digest(other, node) if on_left else digest(node, other)
            out[doc_id] = (trees[name][0][at], trees[name][-1][0], top[-1][0], digest(*[d for _, d in way]), node)
    return out


@pytest.mark.parametrize("n", [1, 2, 7, 70])
def test_equals_whole_trees(spark, n):
    langs = [None, "en", "en", "en", "é", "", "z"]
    rows = [(k * 3, langs[k % 7], None if k % 5 == 0 else k, [None, "", "text", "é" * 9][k % 4]) for k in range(n)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, size long, text string, tree string")
    columns = {c: F.col(c) for c in ("doc_id", "lang", "size", "text")}
    found = mm.manifest(table.repartition(3), "lang", "doc_id", columns, {"size": F.col("size") + 1}, F.col("doc_id") % 2 == 0,
                        levels=2).collect()  # several levels of blocks on few rows
    expected = plain_proofs(rows, {r[0] for r in rows if r[0] % 2 == 0})
    assert len(found) == n
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == expected[r.doc_id]
        assert r.verified == (r.folded_root == r.root)


def test_versions_share_untouched_nodes():
    tree = mm.build([digest(str(k)) for k in range(7)], 3)
    other = mm.replaced(tree, 3, 1, digest("new"))
    assert other.right is tree.right and other.left.right is tree.left.right and other.digest != tree.digest
    assert mm.replaced(other, 3, 1, digest("1")).digest == tree.digest


def test_repeated_rows_null_keys_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a", "x")] * 5 + [(None, "a", "y"), (None, None, None)], "doc_id long, lang string, text string")
    columns = {c: F.col(c) for c in table.columns}
    proofs = lambda t: mm.manifest(t, "lang", "doc_id", columns, {}, F.col("doc_id").isNotNull())
    rows = proofs(table).collect()
    assert len(rows) == 7 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    assert proofs(table.limit(0)).count() == 0
