"""Stored object versions: retention of superseded versions, the live version of
each object now or at a past moment, and storage per directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETENTION_DAYS = 30


def _micros(ts) -> "F.Column":
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _with_expiry(object_versions: DataFrame, as_of: dt.datetime, retention_days: int) -> DataFrame:
    """All columns of the versions, with ``superseded_at`` and ``expired``."""
    w = Window.partitionBy("object_key").orderBy("written_at", "version_id")
    limit = F.lit(retention_days * 86_400 * 1_000_000).cast("long")
    expired = F.col("superseded_at").isNotNull() & (
        _micros("superseded_at") + limit <= _micros(F.lit(as_of).cast("timestamp"))
    )
    return object_versions.withColumn("superseded_at", F.lead("written_at").over(w)).withColumn("expired", expired)


def version_retention(object_versions: DataFrame, as_of: dt.datetime, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Every version with the time it was superseded (the next version's write
    time) and whether it has expired: superseded at least ``retention_days`` days
    before ``as_of``. The current version never expires."""
    flagged = _with_expiry(object_versions, as_of, retention_days)
    return flagged.select("object_key", "version_id", "written_at", "superseded_at", "expired")


def _last_version(versions: DataFrame, count: bool = False) -> DataFrame:
    order = F.struct("written_at", "version_id")
    aggs = [F.max_by(F.struct("version_id", "written_at", "size_bytes", "delete_marker"), order).alias("v")]
    if count:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    picked = versions.groupBy("object_key").agg(*aggs)
    cols = ["object_key", "v.version_id", "v.written_at", "v.size_bytes", "v.delete_marker"]
    return picked.select(*cols, *(["versions"] if count else []))


def current_object_versions(object_versions: DataFrame) -> DataFrame:
    """The live version of each object whose latest version is not a delete marker."""
    last = _last_version(object_versions, count=True)
    return last.where(~F.col("delete_marker")).select("object_key", "version_id", "written_at", "size_bytes", "versions")


def mirror_state_as_of(object_versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The version of each object that was live at ``as_of`` (absent when deleted or not yet written)."""
    before = object_versions.where(F.col("written_at") <= F.lit(as_of).cast("timestamp"))
    last = _last_version(before)
    return last.where(~F.col("delete_marker")).select("object_key", "version_id", "written_at", "size_bytes")


def directory_of_key(key: "F.Column") -> "F.Column":
    return F.regexp_extract(key, r"^(.*/)", 1)


def storage_by_directory(object_versions: DataFrame, as_of: dt.datetime, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Bytes per directory: live objects and bytes, retained and expired superseded bytes."""
    flagged = _with_expiry(object_versions, as_of, retention_days)
    current = F.col("superseded_at").isNull()
    live = current & ~F.col("delete_marker")
    size = F.col("size_bytes")
    zero = F.lit(0).cast("long")
    return flagged.groupBy(directory_of_key(F.col("object_key")).alias("directory")).agg(
        F.count_if(live).alias("live_objects"),
        F.coalesce(F.sum(F.when(live, size)), zero).alias("live_bytes"),
        F.coalesce(F.sum(F.when(~current & ~F.col("expired"), size)), zero).alias("retained_bytes"),
        F.coalesce(F.sum(F.when(F.col("expired"), size)), zero).alias("expired_bytes"),
    )


def storage_audit(manifest: DataFrame, object_versions: DataFrame) -> DataFrame:
    """Where the manifest and the stored objects disagree; no rows if they agree.

    ``missing``: a recorded file whose key has no version at all; ``deleted``: one whose
    current version is a delete marker; ``unrecorded``: a live object that no entry names.
    """
    last = _last_version(object_versions).select("object_key", "written_at", "delete_marker")
    recorded = manifest.select("object_key", "href", F.lit(True).alias("recorded"))
    both = recorded.join(last, "object_key", "full_outer")
    issue = (
        F.when(F.col("recorded").isNull(), F.when(~F.col("delete_marker"), "unrecorded"))
        .when(F.col("written_at").isNull(), "missing")
        .when(F.col("delete_marker"), "deleted")
    )
    found = both.select("object_key", "href", issue.alias("issue"), F.col("written_at").alias("last_written_at"))
    return found.where(F.col("issue").isNotNull())
