"""A store that keeps every version of an object, each as ``<object_key>/<version_id>``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.operators.versions import RETENTION_DAYS, version_retention
from almanac.sinks.objects import _filesystem, delete_objects
from almanac.sinks.tables import write_table

ship_with_tasks(__name__)


def version_key() -> Column:
    """Where a version is stored; a key never addresses the versions of another."""
    return F.concat_ws("/", "object_key", "version_id")


def stored_versions(versions: DataFrame, root: str) -> DataFrame:
    """version_id of those of ``versions`` (object_key, version_id) that the store holds, empty ones too."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, base = _filesystem(root)
        for batch in batches:
            files = filesystem.get_file_info([f"{base}/{key}" for key in batch["stored_key"].to_pylist()])
            yield batch.filter(pa.array([f.type == fs.FileType.File for f in files], pa.bool_())).select(["version_id"])

    return versions.select("version_id", version_key().alias("stored_key")).mapInArrow(found, "version_id string")


def remove_expired(versions: DataFrame, root: str, as_of, work: str, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Remove the versions from ``root`` that were superseded ``retention_days`` days before ``as_of``.

    ``versions`` is the store's record (object_key, version_id, written_at, size_bytes). Only
    single versions are removed and never the current one, so the live objects stay. Returns
    one row per object as the store holds it afterwards: object_key, kept, removed,
    freed_bytes, current_version and failed, the number of removals that didn't succeed.
    Versions gone before the run are neither kept nor removed by it.
    """
    spark = versions.sparkSession
    versions = versions.dropDuplicates(["version_id"])
    there = spark.read.parquet(write_table(stored_versions(versions, root), f"{work}/before"))
    expired = version_retention(versions, as_of, retention_days).select("version_id", "expired")
    known = versions.join(expired, "version_id").join(there.withColumn("there", F.lit(True)), "version_id", "left")
    known = spark.read.parquet(write_table(known.select("*", version_key().alias("stored_key")), f"{work}/versions"))
    write_table(delete_objects(known.where("expired and there").select("stored_key"), root, "stored_key"), f"{work}/removals")
    left = stored_versions(known, root).withColumn("left", F.lit(True))
    gone = F.col("there") & F.col("left").isNull()
    rows = known.join(left, "version_id", "left").groupBy("object_key").agg(
        F.count("left").alias("kept"),
        F.count_if(gone).alias("removed"),
        F.coalesce(F.sum(F.when(gone, F.col("size_bytes"))), F.lit(0)).alias("freed_bytes"),
        F.max_by("version_id", F.struct("written_at", "version_id")).alias("current_version"),
        F.count_if(F.col("expired") & F.col("left")).alias("failed"),
    )
    return spark.read.parquet(write_table(rows, f"{work}/objects"))
