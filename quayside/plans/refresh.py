"""Full refresh of the typed tables with validation before publishing.

The six typed tables are rebuilt from the landing tables in parent-first
order and written to a new run folder.  Primary keys, foreign keys and
length limits are then validated on the written tables.  Only when every
check passes is the run appended to the publish log; otherwise the
previously published tables stay in place.  The report states what was
loaded, what was dropped (orphan returns) and what failed.

Every refresh reads its input anew into a new run folder.  A caller that names
the run can repeat it after a stop, which overwrites what the stopped run left.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import integrity as ig
from quayside.operators.util import count_where, union_all
from quayside.plans import publish as pb
from quayside.plans.loads import load_all
from quayside.session import work_folder
from quayside.sources.tables import read_landing
from quayside.spec import LIBRARY_TABLES, TableSpec

REPORT_COLUMNS = ("table_name", "n_in", "n_out", "n_dropped", "n_pk_violations",
                  "n_fk_violations", "n_length_violations", "published")


def write_run(loaded: dict[str, DataFrame], run: str,
              specs: tuple[TableSpec, ...]) -> None:
    """Write the typed tables to the run folder, parents first."""
    for spec in specs:
        loaded[spec.name].write.mode("overwrite").parquet(os.path.join(run, spec.name))


def validate_run(spark: SparkSession, landing: dict[str, DataFrame], run: str,
                 specs: tuple[TableSpec, ...]) -> DataFrame:
    """Violation counts per table, computed on the written run."""
    written = {s.name: spark.read.parquet(os.path.join(run, s.name)) for s in specs}
    zero = F.lit(0).cast("bigint")
    parts = []
    for spec in specs:
        df = written[spec.name]
        stats = df.agg(F.count(F.lit(1)).alias("n_out"),
                       count_where(ig.over_limit_any(spec)).alias("n_length_violations"))
        parts.append(stats.select(F.lit(spec.name).alias("table_name"), "n_out",
                                  zero.alias("n_pk_violations"), zero.alias("n_fk_violations"),
                                  "n_length_violations"))
        keys = ig.duplicate_key_rows(df, spec.key)
        parts.append(keys.select(F.lit(spec.name).alias("table_name"), zero.alias("n_out"),
                                 (F.col("n_null_keys") + F.col("n_duplicate_key_rows"))
                                 .cast("bigint").alias("n_pk_violations"),
                                 zero.alias("n_fk_violations"), zero.alias("n_length_violations")))
        if spec.foreign_keys:
            flags = {fk.name: f"_miss_{i}" for i, fk in enumerate(spec.foreign_keys)}
            flagged = ig.missing_reference_flags(df, spec.foreign_keys, written, flags)
            any_miss = F.lit(False)
            for f in flags.values():
                any_miss = any_miss | F.col(f)
            parts.append(flagged.agg(count_where(any_miss).alias("n_fk_violations")).select(
                F.lit(spec.name).alias("table_name"), zero.alias("n_out"),
                zero.alias("n_pk_violations"), "n_fk_violations",
                zero.alias("n_length_violations")))
        parts.append(landing[spec.name].agg(F.count(F.lit(1)).alias("n_in")).select(
            F.lit(spec.name).alias("table_name"), F.col("n_in").alias("_n_in")))
    counts = [p for p in parts if "_n_in" not in p.columns]
    n_in = union_all([p for p in parts if "_n_in" in p.columns])
    cols = ("n_out", "n_pk_violations", "n_fk_violations", "n_length_violations")
    summed = union_all(counts).groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols])
    return summed.join(n_in, "table_name").select(
        "table_name", F.col("_n_in").alias("n_in"), "n_out",
        (F.col("_n_in") - F.col("n_out")).alias("n_dropped"), "n_pk_violations",
        "n_fk_violations", "n_length_violations")


def refresh_to(spark: SparkSession, landing: dict[str, DataFrame], target: str,
               run_id: str | None = None,
               specs: tuple[TableSpec, ...] = LIBRARY_TABLES) -> DataFrame:
    """Rebuild, validate and (if clean) publish the typed tables under ``target``."""
    done = run_id is not None and pb.published_run(spark, target) == run_id
    run_id = run_id or pb.new_run_id()
    run = pb.run_folder(target, run_id)
    order = {s.name: i for i, s in enumerate(specs)}
    order_col = F.element_at(F.create_map(*[x for k, v in order.items()
                                            for x in (F.lit(k), F.lit(v))]), F.col("table_name"))
    if done:  # the caller resumes a run that was published after all
        checks = spark.read.parquet(os.path.join(run, "_validation"))
        return (checks.withColumn("published", F.lit(True)).orderBy(order_col)
                .select(*REPORT_COLUMNS))
    write_run(load_all(landing, specs), run, specs)
    checks = validate_run(spark, landing, run, specs)
    checks.write.mode("overwrite").parquet(os.path.join(run, "_validation"))
    checks = spark.read.parquet(os.path.join(run, "_validation"))
    bad = checks.agg(F.sum(F.col("n_pk_violations") + F.col("n_fk_violations")
                           + F.col("n_length_violations")).alias("bad")).first()["bad"]
    ok = bad == 0
    if ok:
        pb.publish(spark, target, run_id)
    return (checks.withColumn("published", F.lit(ok)).orderBy(order_col)
            .select(*REPORT_COLUMNS))


def refresh_all(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full refresh from the landing tables in ``folder``; returns the report."""
    target = target or work_folder(spark, "refresh")
    return refresh_to(spark, read_landing(spark, folder), target)
