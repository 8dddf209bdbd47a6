"""Jobs over queue deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import messages as Q
from almanac.session import source_name, stable_folder
from almanac.sources.tables import read_table, stored_rows


def _q(spark, tables_dir):
    return read_table(spark, tables_dir, "queue_messages")


def distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.distinct_messages(_q(spark, tables_dir))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.message_decode(_q(spark, tables_dir))


def completion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.completion_events(_q(spark, tables_dir))


def notice_snapshot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.notice_snapshot_keys(_q(spark, tables_dir))


def message_kind_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.message_kind_counts_by_day(_q(spark, tables_dir))


def append_quarantine(spark: SparkSession, rows: DataFrame, quarantine: str) -> int:
    """Append rows for messages not yet in the quarantine table; a rerun adds nothing.

    Returns the number of rows appended.
    """
    existing = stored_rows(spark, quarantine, "message_id string")
    fresh = rows.join(existing, "message_id", "left_anti")
    staged = fresh.persist()
    try:
        n = staged.count()
        if n:
            staged.write.mode("append").parquet(quarantine)
    finally:
        staged.unpersist()
    return n


def dead_letter_quarantine(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Set aside invalid and over-delivered messages in the quarantine table and
    return this input's quarantined messages with their attempts so far."""
    rows = Q.dead_letters(_q(spark, tables_dir))
    path = quarantine or stable_folder(spark, f"quarantine/{source_name(tables_dir)}")
    append_quarantine(spark, rows, path)
    return rows.select("message_id", "body", "reason", "attempts")
