"""Session construction and shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library relies on: adaptive execution (runtime
# coalescing, skew-join splitting, broadcast conversion from real sizes), UTC
# session time, and ANSI mode so that strict conversions raise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none (a laptop or a test), a fresh folder is
    created and registered.  A cluster must name one, since its executors cannot
    see each other's local folders.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not (sc.master or "local").startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="quayside-ckpt-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def work_folder(spark: SparkSession, name: str, unique: bool = True) -> str:
    """A folder for a job's outputs under the shared checkpoint root."""
    base = os.path.join(checkpoint_root(spark), "quayside-work", name)
    return os.path.join(base, uuid.uuid4().hex[:12]) if unique else base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable by resolving the shared folder."""
    checkpoint_root(spark)
