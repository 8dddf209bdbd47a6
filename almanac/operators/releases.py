"""Editions of the source's files, told apart by the hashes of their downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.mirror import fetch_ok


def file_release_history(past_fetches: DataFrame, file_fetches: DataFrame) -> DataFrame:
    """Each edition of every url: an unbroken run of successful downloads with equal hashes.

    Returns url, edition (from 1), content_md5, size_bytes, first_seen, last_seen, downloads
    and returned, true if the url had the same content in an earlier edition. Failed attempts
    don't break an edition. Contents are hashed where they are read and never shuffled.
    """
    kept = ["url", "fetched_at", "fetch_id", "content_md5", "size_bytes"]
    past = past_fetches.where((F.col("status") == 200) & F.col("content_md5").isNotNull()).select(*kept)
    now = file_fetches.where(fetch_ok(F.col("status"), F.col("content"))).select(
        "url", "fetched_at", "fetch_id", F.md5("content").alias("content_md5"), F.octet_length("content").cast("long").alias("size_bytes")
    )
    in_time = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    downloads = past.unionByName(now).withColumn("changed", ~F.lag("content_md5").over(in_time).eqNullSafe(F.col("content_md5")))
    numbered = downloads.withColumn("edition", F.count_if("changed").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    editions = numbered.groupBy("url", "edition", "content_md5").agg(
        F.min_by("size_bytes", F.struct("fetched_at", "fetch_id")).alias("size_bytes"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("downloads"),
    )
    same = Window.partitionBy("url", "content_md5").orderBy("edition")
    return editions.select(
        "url", "edition", "content_md5", "size_bytes", "first_seen", "last_seen", "downloads", (F.row_number().over(same) > 1).alias("returned")
    )
