"""Which stages of the daily ingest left a trace on each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.time import utc_date
from almanac.operators.messages import decode, distinct_messages
from almanac.operators.mirror import fetch_ok

# Stages in the order the ingest runs them, and the column that counts each.
STAGES = {"listing": "listings", "download": "files", "snapshot": "snapshots", "completion": "completions"}


def _per_day(events: DataFrame, moment: str, counted: Column, stage: str) -> DataFrame:
    """Distinct values of ``counted`` on each day, as rows (day, stage, n)."""
    days = events.select(utc_date(F.col(moment)).alias("day"), counted.alias("item")).distinct()
    return days.groupBy("day").agg(F.count("item").alias("n")).select("day", F.lit(stage).alias("stage"), "n")


def daily_run_audit(dir_listings: DataFrame, past_fetches: DataFrame, file_fetches: DataFrame, snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day what each stage of the ingest left, and the first stage that left nothing.

    Counts index pages read, files downloaded, national snapshots and completion events.
    Every day from the first to the last with any of these has a row.
    """
    past = past_fetches.where((F.col("status") == 200) & F.col("content_md5").isNotNull())
    downloads = past.select("url", "fetched_at").unionByName(file_fetches.where(fetch_ok(F.col("status"), F.col("content"))).select("url", "fetched_at"))
    done = decode(distinct_messages(messages)).where(F.col("kind") == "sync_complete")
    counts = (
        _per_day(dir_listings.where(F.col("status") == 200), "fetched_at", F.col("listing_id"), "listing")
        .union(_per_day(downloads, "fetched_at", F.col("url"), "download"))
        .union(_per_day(snapshots.where(F.col("dataset") == "population_data"), "fetched_at", F.col("snapshot_id"), "snapshot"))
        .union(_per_day(done, "sent_at", F.col("message_id"), "completion"))
    )
    span = counts.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    per_day = counts.groupBy("day").agg(*[F.sum(F.when(F.col("stage") == stage, F.col("n"))).alias(name) for stage, name in STAGES.items()])
    filled = days.join(per_day, "day", "left").fillna(0, list(STAGES.values()))
    stopped = F.coalesce(*[F.when(F.col(name) == 0, stage) for stage, name in STAGES.items()])
    return filled.select("day", *STAGES.values(), stopped.alias("stopped_at"))
