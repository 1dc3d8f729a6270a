"""Null-key rules, repeated parents and empty parents for the reference checks."""

from quayside.operators import integrity as ig
from quayside.spec import BRANCH

CHILD = [("r1", "L1"), ("r2", None), ("r3", "L9"), ("r4", "l1"), ("r5", "L1"), ("r6", None)]


def frames(spark, parent_keys):
    child = spark.createDataFrame(CHILD, "id string, k string")
    parent = spark.createDataFrame([(k,) for k in parent_keys], "k string")
    return child, parent


def flags(df):
    return {r.id: r.matched for r in df.collect()}


def test_membership_null_matches_only_parent_null(spark):
    child, parent = frames(spark, ["L1", "L1", None])
    assert flags(ig.flag_matches(child, "k", parent, "k")) == {
        "r1": True, "r2": True, "r3": False, "r4": False, "r5": True, "r6": True}
    child, parent = frames(spark, ["L1", "L1"])
    out = ig.flag_matches(child, "k", parent, "k")
    assert out.count() == len(CHILD)
    assert flags(out) == {"r1": True, "r2": False, "r3": False, "r4": False, "r5": True,
                          "r6": False}


def test_load_join_drops_nulls_and_never_multiplies(spark):
    child, parent = frames(spark, ["L1", "L1", None])
    kept = sorted(r.id for r in ig.keep_matched(child, "k", parent, "k").collect())
    assert kept == ["r1", "r5"]


def test_foreign_key_ignores_null_children(spark):
    child, parent = frames(spark, ["L1", None])
    got = {r.child_key: r.n for r in ig.foreign_key_orphans(child, "k", parent, "k").collect()}
    assert got == {"L9": 1, "l1": 1}
    child, parent = frames(spark, [])
    got = {r.child_key: r.n for r in ig.foreign_key_orphans(child, "k", parent, "k").collect()}
    assert got == {"L1": 2, "L9": 1, "l1": 1}


def test_near_matches_fold_case_and_trailing_spaces(spark):
    child = spark.createDataFrame([("c",), ("C ",), (" C",), ("c",)], "k string")
    parent = spark.createDataFrame([("C",), ("c ",)], "k string")
    orphans = ig.foreign_key_orphans(child, "k", parent, "k")
    got = {r.child_key: (r.parent_key, r.n) for r in ig.near_matches(orphans, parent, "k").collect()}
    assert got == {"c": ("C", 2), "C ": ("C", 1)}


def test_primary_key_and_lengths(spark):
    rows = [("B1", "m", "a" * 100, "1"), ("B1", "m", "a" * 100 + "  ", "1"), (None, None, None, None),
            ("B2", "m", "a" * 101, "+" + "1" * 19), ("B3", None, " " + "a" * 100, None)]
    df = spark.createDataFrame(rows, "branch_id string, manager_id string, "
                                     "branch_address string, contact_no string")
    pk = {(r.key_value, r.reason): r.n
          for r in ig.primary_key_violations(df, "branch", "branch_id").collect()}
    assert pk == {("B1", "duplicate"): 2, (None, "null"): 1}
    lv = {r.column_name: (r.n, r.max_len) for r in ig.length_violations(df, BRANCH).collect()}
    assert lv["branch_address"] == (2, 101)
    assert lv["contact_no"] == (0, 20)
    assert lv["manager_id"] == (0, 1)
