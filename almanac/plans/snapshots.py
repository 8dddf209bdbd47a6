"""Jobs over stored population snapshots: records, document checks, statistics
per snapshot and province, and the snapshot writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import population as P
from almanac.session import job_folder
from almanac.sinks.tables import write_table
from almanac.sources.tables import read_table


def _snapshots(spark, tables_dir):
    return read_table(spark, tables_dir, "api_snapshots")


def load_population_records(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Unwrap every snapshot into typed records; store the records table and the
    list of unreadable documents beside it. Returns the stored records."""
    snaps = _snapshots(spark, tables_dir)
    folder = target or job_folder(spark, "population_records")
    write_table(P.population_records(snaps), f"{folder}/records")
    write_table(P.snapshot_document_rejects(snaps), f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/records")


def snapshot_document_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_document_rejects(_snapshots(spark, tables_dir))


def snapshot_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_shapes(_snapshots(spark, tables_dir))


def snapshot_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_key_check(_snapshots(spark, tables_dir))


def snapshot_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_record_counts(_snapshots(spark, tables_dir))


def range_stats_per_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.range_stats_per_snapshot(_snapshots(spark, tables_dir))


def range_stats_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.range_stats_per_province(_snapshots(spark, tables_dir))


def population_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.population_revision_history(_snapshots(spark, tables_dir))


class SnapshotWriteError(RuntimeError):
    """At least one snapshot document could not be stored."""


def _envelopes(plan: DataFrame, key: str, source_url: str | None) -> DataFrame:
    from almanac.functions.time import iso_utc
    from almanac.sinks.documents import wrap_batches

    source = F.coalesce(F.col("source"), F.lit(source_url).cast("string")).alias("source")
    responses = plan.select(F.col(key).alias("object_key"), "body", source, iso_utc("fetched_at").alias("fetched_at"), "record_count")
    return responses.mapInArrow(wrap_batches, "object_key string, content binary")


def write_snapshots(spark: SparkSession, api_snapshots: DataFrame, root: str, work: str, source_url: str | None = None) -> dict:
    """Store every response as an envelope under its timestamped key, then
    overwrite each dataset's latest copy with its newest envelope.

    Returns the plan path, the status path and the number of failed writes.
    """
    from almanac.sinks.objects import write_objects

    plan_path = write_table(P.snapshot_write_plan(api_snapshots), f"{work}/plan")
    plan = spark.read.parquet(plan_path)
    write_table(write_objects(_envelopes(plan, "object_key", source_url), root), f"{work}/timestamped")
    write_table(write_objects(_envelopes(plan.where("is_latest"), "latest_key", source_url), root), f"{work}/latest")
    status = spark.read.parquet(f"{work}/timestamped").unionByName(spark.read.parquet(f"{work}/latest"))
    failures = status.where(~F.col("ok")).count()
    return {"plan": plan_path, "status": f"{work}", "failures": failures}


def population_snapshot_write(spark: SparkSession, tables_dir: str, target: str | None = None, source_url: str | None = None) -> DataFrame:
    """Write the envelopes and latest copies; returns snapshot_id, object_key, record_count, is_latest."""
    folder = target or job_folder(spark, "snapshot_write")
    result = write_snapshots(spark, _snapshots(spark, tables_dir), f"{folder}/objects", f"{folder}/work", source_url)
    if result["failures"]:
        raise SnapshotWriteError(f"{result['failures']} snapshot documents were not stored")
    return spark.read.parquet(result["plan"]).select("snapshot_id", "object_key", "record_count", "is_latest")


def latest_snapshot_per_dataset(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Each dataset's newest snapshot; its body overwrites the dataset's latest copy."""
    from almanac.sinks.objects import write_objects

    snaps = _snapshots(spark, tables_dir)
    folder = target or job_folder(spark, "latest_copies")
    latest_path = write_table(P.latest_snapshot_per_dataset(snaps), f"{folder}/work/latest")
    latest = spark.read.parquet(latest_path)
    bodies = snaps.join(latest.select("snapshot_id", "latest_key"), "snapshot_id").dropDuplicates(["snapshot_id"])
    status = write_objects(bodies.select(F.col("latest_key").alias("object_key"), F.encode("body", "UTF-8").alias("content")), f"{folder}/objects")
    write_table(status, f"{folder}/work/status")
    if spark.read.parquet(f"{folder}/work/status").where(~F.col("ok")).count():
        raise SnapshotWriteError("a latest copy was not stored")
    return latest


def stored_latest_population_stats(
    spark: SparkSession, tables_dir: str, target: str | None = None, lo: int = 2013, hi: int = 2018
) -> DataFrame:
    """The population statistics as the deployed report computes them: from the
    stored latest copy of the national dataset, read back as a whole document.

    Stores the envelopes and latest copies first (as ``population_snapshot_write``
    does), reads the stored latest copies back, keeps the national one, unwraps its
    records from the envelope and takes the range statistics over lo..hi.
    """
    from almanac.operators import reports as R
    from almanac.sources.documents import read_documents

    folder = target or job_folder(spark, "stored_latest_stats")
    result = write_snapshots(spark, _snapshots(spark, tables_dir), f"{folder}/objects", f"{folder}/work")
    if result["failures"]:
        raise SnapshotWriteError(f"{result['failures']} snapshot documents were not stored")
    docs = read_documents(spark, f"{folder}/objects", "*_latest.json")
    national = docs.where(F.col("object_key") == P.latest_key(F.lit(P.NATIONAL_DATASET))).select(
        F.xxhash64("object_key").alias("snapshot_id"),
        F.lit(P.NATIONAL_DATASET).alias("dataset"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        "body",
    )
    return R.range_stats(P.population_records(national), lo, hi)
