"""Key, reference and length checks re-expressed as queries for violations.

Keys compare by exact text: case and spaces matter.  Three null-key rules
coexist and are kept apart on purpose:

* membership flags (``flag_matches``): a null child key matches only when the
  parent also holds a null key;
* the typed load (``keep_matched``): a null key never matches;
* a foreign key (``foreign_key_orphans``): a null child key never violates.

Large child tables are pre-aggregated by key before any join, so a hot key
(one ISBN carrying a tenth of all loans, say) becomes one row before it is
shuffled against the parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.util import count_where, per_column_rows, union_all
from quayside.spec import ForeignKey, TableSpec


# ---------------------------------------------------------------- primary keys

def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null or repeated key values: table_name, key_value, n, reason.

    One row for all null keys (reason ``null``) and one per value held by two
    or more rows (reason ``duplicate``).  Nothing is removed from ``df``.
    """
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n"))
    return (counts
            .where(F.col("key_value").isNull() | (F.col("n") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "n",
                    F.when(F.col("key_value").isNull(), F.lit("null"))
                    .otherwise(F.lit("duplicate")).alias("reason")))


def key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Exact distinct non-null key values against all rows (null keys included)."""
    return df.agg(F.count_distinct(F.col(key)).alias("n_unique"),
                  F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"),
        "n_unique", "n_rows")


def repeated_rows(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Exact repeats of whole rows, apart from keys that different rows share.

    Rows are counted by content before they meet by key, so neither a row nor a key
    that repeats a great many times gathers in one task.
    """
    different = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    by_key = different.groupBy(F.col(key).alias("_key")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col("n") > 1).alias("repeated"),
        F.max("n").alias("copies"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return by_key.agg(
        F.lit(table_name).alias("table_name"), total("n").alias("n_rows"), total("rows").alias("n_distinct_rows"),
        total("repeated").alias("n_repeated_rows"), (total("n") - total("rows")).alias("n_surplus_rows"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("max_copies"),
        F.count_if(F.col("_key").isNotNull() & (F.col("rows") > 1)).alias("n_conflicting_keys"))


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns that have values in common, with how many.

    All columns' values are counted in one pass and then meet by value.  A value has one
    row per column that holds it, so its pairs are bounded by the number of columns.
    Null, blank text and the word ``NULL`` are not values.
    """
    cells = union_all([df.select(F.lit(name).alias("table"), F.explode(F.map_from_arrays(
        F.array(*map(F.lit, df.columns)), F.array(*df.columns))).alias("column", "value")) for name, df in tables.items()])
    real = F.col("value").isNotNull() & (F.trim("value") != "") & (F.col("value") != "NULL")
    values = cells.where(real).groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = values.groupBy("table", "column").agg(F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_rows"))
    holders = values.groupBy("value").agg(F.collect_list(F.struct("table", "column")).alias("holders")).where(F.size("holders") > 1)
    pairs = (holders.select("holders", F.explode("holders").alias("child")).select("child", F.explode("holders").alias("parent"))
             .where("child != parent").groupBy("child", "parent").agg(F.count(F.lit(1)).alias("n_found")))
    side = lambda name: sizes.select(F.struct("table", "column").alias(name), F.col("n_values").alias(f"{name}_values"),
                                     F.col("n_rows").alias(f"{name}_rows"))
    return pairs.join(side("child"), "child").join(side("parent"), "parent").select(
        F.col("child.table").alias("child_table"), F.col("child.column").alias("child_column"),
        F.col("parent.table").alias("parent_table"), F.col("parent.column").alias("parent_column"),
        F.col("child_values").alias("n_values"), "n_found", F.col("parent_values").alias("n_parent_values"),
        F.col("parent_rows").alias("n_parent_rows"))


def approx_key_uniqueness(df: DataFrame, table_name: str, key: str,
                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys with an exact row count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.approx_count_distinct(F.col(key), rsd).cast("double").alias("approx_unique")
                  ).select(F.lit(table_name).alias("table_name"),
                           F.lit(key).alias("key_column"), "n_rows", "approx_unique")


def approx_key_uniqueness_all(keys: dict[str, tuple[DataFrame, str]],
                              rsd: float = 0.01) -> DataFrame:
    """:func:`approx_key_uniqueness` for several tables in one aggregate;
    ``keys`` maps a table name to (table, key column)."""
    long = union_all([df.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                F.col(key).cast("string").alias("_k"))
                      for name, (df, key) in keys.items()])
    stats = long.groupBy("table_name", "key_column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("_k", rsd).cast("double").alias("approx_unique"))
    spark = next(iter(keys.values()))[0].sparkSession
    names = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"))
        for name, (_, key) in keys.items()])))
    return names.join(stats, ["table_name", "key_column"], "left").select(
        "table_name", "key_column", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("approx_unique", F.lit(0.0)).alias("approx_unique"))


def duplicate_key_groups(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Repeated non-null keys split into exact repeats and conflicting versions.

    Rows are first collapsed to distinct whole rows (nulls group together),
    then counted per key; both steps combine map-side.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (versions.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("key_value"))
               .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")))
    return (per_key.where(F.col("n_rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), "key_value",
                    F.col("n_rows").cast("bigint").alias("n_rows"),
                    F.col("n_versions").cast("bigint").alias("n_versions"),
                    F.when(F.col("n_versions") == 1, F.lit("exact"))
                    .otherwise(F.lit("conflicting")).alias("kind")))


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: rows with a null key and rows whose non-null key repeats."""
    counts = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("n_null_keys"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & (F.col("n") >= 2), F.col("n"))),
                   F.lit(0)).alias("n_duplicate_key_rows"))


# ---------------------------------------------------------------- references

def parent_keys(parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null parent keys as column ``_pk``."""
    return parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()


def foreign_key_orphans(child: DataFrame, column: str, parent: DataFrame,
                        parent_column: str) -> DataFrame:
    """Non-null child values with no exactly equal parent key: child_key, n.

    The child is aggregated by value first (a hot value becomes one row),
    then anti-joined to the distinct parent keys.
    """
    child_counts = (child.where(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("child_key"))
                    .agg(F.count(F.lit(1)).alias("n")))
    keys = parent_keys(parent, parent_column)
    return child_counts.join(keys, child_counts["child_key"] == keys["_pk"], "left_anti")


def foreign_key_violations(tables: dict[str, DataFrame],
                           fks: tuple[tuple[str, ForeignKey], ...]) -> DataFrame:
    """All orphan values of all foreign keys: constraint_name, child_key, n."""
    return union_all([
        foreign_key_orphans(tables[child], fk.column, tables[fk.parent], fk.parent_column)
        .select(F.lit(fk.name).alias("constraint_name"), "child_key", "n")
        for child, fk in fks])


def foreign_key_summary(tables: dict[str, DataFrame],
                        fks: tuple[tuple[str, ForeignKey], ...]) -> DataFrame:
    """Per constraint: child rows, null child keys, orphan rows and orphan values.

    Each constraint contributes two one-row aggregates (child totals and
    orphan totals) that are summed by constraint name; every constraint
    appears even when it has no orphans.
    """
    zero = F.lit(0).cast("bigint")
    parts = []
    for child, fk in fks:
        parts.append(tables[child].agg(
            F.count(F.lit(1)).alias("n_child_rows"),
            count_where(F.col(fk.column).isNull()).alias("n_null_child"))
            .select(F.lit(fk.name).alias("constraint_name"), "n_child_rows", "n_null_child",
                    zero.alias("n_orphan_rows"), zero.alias("n_orphan_keys")))
        parts.append(foreign_key_orphans(tables[child], fk.column, tables[fk.parent],
                                         fk.parent_column)
                     .agg(F.coalesce(F.sum("n"), zero).cast("bigint").alias("n_orphan_rows"),
                          F.count(F.lit(1)).alias("n_orphan_keys"))
                     .select(F.lit(fk.name).alias("constraint_name"), zero.alias("n_child_rows"),
                             zero.alias("n_null_child"), "n_orphan_rows", "n_orphan_keys"))
    return (union_all(parts).groupBy("constraint_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in
                   ("n_child_rows", "n_null_child", "n_orphan_rows", "n_orphan_keys")]))


def near_matches(orphans: DataFrame, parent: DataFrame, parent_column: str) -> DataFrame:
    """Orphan values that equal a parent key once both are lower-cased and
    stripped of trailing spaces: child_key, parent_key (smallest by code
    point), n.  ``orphans`` has child_key and n."""
    def fold(c):
        return F.lower(F.rtrim(c))

    parents = (parent_keys(parent, parent_column)
               .groupBy(fold(F.col("_pk")).alias("_fold"))
               .agg(F.min("_pk").alias("parent_key")))
    o = orphans.withColumn("_fold", fold(F.col("child_key")))
    return o.join(parents, "_fold").select("child_key", "parent_key", "n")


def flag_matches(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                 flag: str = "matched") -> DataFrame:
    """Add a boolean ``flag``: does the child's value appear among the parent's?

    Membership semantics: equal text matches, and a null child value matches
    when the parent holds a null.  The child meets the plain parent in a semi
    join and an anti join: neither multiplies rows, and Spark can split the
    partition of a key that holds most of the child.
    """
    keys = parent.select(F.col(parent_column).alias("_pk"))
    same = child[column].eqNullSafe(keys["_pk"])
    return (child.join(keys, same, "left_semi").withColumn(flag, F.lit(True))
            .unionByName(child.join(keys, same, "left_anti").withColumn(flag, F.lit(False))))


def orphan_rows(child: DataFrame, column: str, parent: DataFrame,
                parent_column: str) -> DataFrame:
    """Whole child rows whose value is not among the parent's (membership
    semantics of :func:`flag_matches`); with the matched rows they partition
    the child exactly."""
    flagged = flag_matches(child, column, parent, parent_column, "_matched")
    return flagged.where(~F.col("_matched")).drop("_matched")


def orphan_keys(child: DataFrame, column: str, parent: DataFrame,
                parent_column: str) -> DataFrame:
    """The unmatched child values, one per orphan row (duplicates kept)."""
    return orphan_rows(child, column, parent, parent_column).select(column)


def keep_matched(child: DataFrame, column: str, parent: DataFrame,
                 parent_column: str) -> DataFrame:
    """Child rows whose non-null value equals some parent key (semi-join)."""
    keys = parent.select(F.col(parent_column).alias("_pk"))
    return child.join(keys, child[column] == keys["_pk"], "left_semi")


def match_counts(flagged: DataFrame, flag: str = "matched") -> DataFrame:
    """How many rows carry each flag value, most frequent first."""
    return (flagged.groupBy(F.col(flag).alias("matched"))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")))


def missing_reference_flags(child: DataFrame, fks: tuple[ForeignKey, ...],
                            tables: dict[str, DataFrame],
                            flag_names: dict[str, str]) -> DataFrame:
    """Flag each child row per foreign key: non-null value without a parent.

    Only the orphan values (usually few) are joined back to the child, so
    the large child table is never joined to a whole parent table.  Spark
    broadcasts an orphan set that turns out small.
    """
    out = child
    for fk in fks:
        orphans = (foreign_key_orphans(child, fk.column, tables[fk.parent], fk.parent_column)
                   .select(F.col("child_key").alias(f"_o_{fk.column}"))
                   .withColumn(f"_m_{fk.column}", F.lit(True)))
        out = out.join(orphans, out[fk.column] == orphans[f"_o_{fk.column}"], "left")
        out = out.withColumn(flag_names[fk.name],
                             F.coalesce(F.col(f"_m_{fk.column}"), F.lit(False))
                             ).drop(f"_o_{fk.column}", f"_m_{fk.column}")
    return out


# ---------------------------------------------------------------- lengths

def length_rtrim(c) -> F.Column:
    """Length in code points after removing trailing spaces only."""
    return F.length(F.rtrim(c))


def length_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per limited column: max_allowed, values over it, longest measured value."""
    rows = [F.struct(F.lit(spec.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                     F.lit(c.max_len).cast("int").alias("max_allowed"),
                     count_where(length_rtrim(F.col(c.name)) > c.max_len).alias("n"),
                     F.max(length_rtrim(F.col(c.name))).cast("int").alias("max_len"))
            for c in spec.limited_columns]
    return per_column_rows(df, rows)


def over_limit_any(spec: TableSpec):
    """True for a row holding at least one text value over its limit."""
    conds = [F.coalesce(length_rtrim(F.col(c.name)) > c.max_len, F.lit(False))
             for c in spec.limited_columns]
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out
