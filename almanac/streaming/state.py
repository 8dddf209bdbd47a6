"""Stored state for micro-batch jobs: partition-wise upserts and versioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _exists(spark: SparkSession, path: str) -> bool:
    from almanac.sinks.objects import _filesystem
    from pyarrow import fs

    filesystem, base = _filesystem(path)
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


def _remove_own_folder(path: str) -> None:
    """Delete a staging folder this job created earlier in the same batch.

    The completion marker goes first, so a folder deleted in part never counts as complete.
    """
    from almanac.sinks.objects import _filesystem

    filesystem, base = _filesystem(path)
    for remove, target in ((filesystem.delete_file, f"{base}/_SUCCESS"), (filesystem.delete_dir, base)):
        try:
            remove(target)
        except FileNotFoundError:
            pass


def upsert_partitions(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    keys: list[str],
    partition_col: str,
    staging: str,
) -> list:
    """Merge ``batch`` into the parquet table at ``table`` by ``keys``.

    Only the partitions the batch touches are read and rewritten (dynamic
    partition overwrite). A stored row with the key of a batch row is replaced by
    it, so replaying a batch leaves the table unchanged. The merged partitions are
    staged first, because a partition cannot be read and overwritten by the same
    write. Returns the touched partition values (at most the number of partitions).

    ``staging`` names the batch. If a run stopped while it overwrote partitions, its
    complete staging folder still holds their rows, and the replay writes those again.
    """
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return []
    interrupted = _exists(spark, f"{staging}/_SUCCESS")
    if not interrupted:
        merged = batch
        if _exists(spark, table):
            stored = spark.read.parquet(table).where(F.col(partition_col).isin(touched))
            kept = stored.join(batch.select(*keys), keys, "left_anti")
            merged = kept.unionByName(batch)
        merged.write.mode("overwrite").parquet(staging)
    # Rebalancing on the partition column writes about one file per partition value
    # instead of one per task and value; adaptive execution still splits a value
    # that holds too many rows for one task.
    (
        spark.read.parquet(staging)
        .hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table)
    )
    if not interrupted:
        _remove_own_folder(staging)
    return touched


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:012d}"


def _versions(root: str) -> list[int]:
    from almanac.sinks.objects import _filesystem
    from pyarrow import fs

    filesystem, base = _filesystem(root)
    out = []
    for entry in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True)):
        if entry.type == fs.FileType.Directory and entry.base_name.startswith("v="):
            if filesystem.get_file_info(f"{entry.path}/_SUCCESS").type == fs.FileType.File:
                out.append(int(entry.base_name[2:]))
    return sorted(out)


def read_version_before(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """The newest complete version written by a batch before ``batch_id`` (empty if none)."""
    earlier = [v for v in _versions(root) if v < batch_id]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, earlier[-1]))


def read_latest_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    versions = _versions(root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    path = version_path(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records finished batches; a later call resumes after them.
    """
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: handler(batch, batch_id)).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()
