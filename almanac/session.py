"""Session settings and the shared working folder of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC wall clock, adaptive execution, Arrow batches,
# and JSON objects that may repeat a member (the last one counts).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "almanac", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store). Only a
    local-mode session without the setting gets a fresh temporary folder, which is
    then recorded as its checkpoint directory for the rest of the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="almanac-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job under the checkpoint root.

    With ``run_id`` None a new unique run folder is returned, so a run never
    touches the output of another.
    """
    run = run_id or uuid.uuid4().hex
    return f"{checkpoint_root(spark)}/almanac/{job}/{run}"


def stable_folder(spark: SparkSession, name: str) -> str:
    """A folder kept across runs (tables that later runs append to or read)."""
    return f"{checkpoint_root(spark)}/almanac/{name}"


def source_name(tables_dir: str) -> str:
    """A short stable name for an input location, for tables kept per source."""
    import hashlib

    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
