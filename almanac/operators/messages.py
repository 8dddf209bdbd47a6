"""Queue messages: at-least-once deliveries collapsed per message, bodies decoded
and classified, bad or over-delivered messages set aside.

Deliveries of one message share its body, so per-message facts are computed from
the body map-side and the shuffle carries small rows grouped by message_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.functions import json as J
from almanac.functions.time import parse_utc, utc_date

MAX_DELIVERIES = 3
SYNC_COMPLETE = "data_sync_complete"


def distinct_messages(queue_messages: DataFrame) -> DataFrame:
    """One row per message: sent_at, first and last receipt, distinct deliveries, body."""
    return queue_messages.groupBy("message_id").agg(
        F.min("sent_at").alias("sent_at"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count_distinct("receive_count").alias("deliveries"),
        F.max("body").alias("body"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add the decoded view of ``body`` (null stands for '{}'): kind, object_keys,
    population_key, bls_files, completed_at and valid (a JSON object)."""
    text = F.coalesce(F.col("body"), F.lit("{}"))
    doc = J.parse(text)
    valid = J.is_object_text(text, doc)
    records = J.get(doc, "$.Records", "array<variant>")
    is_sync = J.get(doc, "$.type") == F.lit(SYNC_COMPLETE)
    kind = (
        F.when(~valid, "invalid")
        .when(F.coalesce(F.size(records), F.lit(0)) > 0, "object_created")
        .when(F.coalesce(is_sync, F.lit(False)), "sync_complete")
        .when(J.get(doc, "$.Event", "variant").isNotNull(), "test")
        .otherwise("empty")
    )
    keys = F.filter(F.transform(records, lambda r: J.get(r, "$.s3.object.key")), lambda k: k.isNotNull())
    with_kind = messages.withColumn("_doc", doc).withColumn("valid", valid).withColumn("kind", kind)
    sync = F.col("kind") == "sync_complete"
    return with_kind.select(
        *messages.columns,
        "valid",
        "kind",
        F.when(F.col("kind") == "object_created", keys).otherwise(F.array().cast("array<string>")).alias("object_keys"),
        F.when(sync, J.get(F.col("_doc"), "$.population_key")).alias("population_key"),
        F.when(sync, J.get(F.col("_doc"), "$.bls_files", "long")).alias("bls_files"),
        F.when(sync, parse_utc(J.get(F.col("_doc"), "$.timestamp"))).alias("completed_at"),
    )


def message_decode(queue_messages: DataFrame) -> DataFrame:
    """Kind of every distinct message and the keys and sync facts its body carries."""
    return decode(distinct_messages(queue_messages)).select("message_id", "kind", "object_keys", "population_key", "bls_files")


def dead_letters(queue_messages: DataFrame, max_deliveries: int = MAX_DELIVERIES) -> DataFrame:
    """Messages to set aside: body not a JSON object ('invalid_body') or delivered
    ``max_deliveries`` times or more ('max_deliveries')."""
    per_message = queue_messages.groupBy("message_id").agg(
        F.max("receive_count").alias("attempts"), F.max("body").alias("body")
    )
    doc = J.parse("body")
    invalid = F.col("body").isNotNull() & ~J.is_object_text("body", doc)
    reason = F.when(invalid, "invalid_body").when(F.col("attempts") >= max_deliveries, "max_deliveries")
    return per_message.select("message_id", "body", reason.alias("reason"), "attempts").where(F.col("reason").isNotNull())


def completion_events(queue_messages: DataFrame) -> DataFrame:
    """Typed sync-completion notices, one per message."""
    decoded = decode(distinct_messages(queue_messages)).where(F.col("kind") != "invalid")
    text = F.coalesce(F.col("body"), F.lit("{}"))
    is_sync = J.get(J.parse(text), "$.type") == F.lit(SYNC_COMPLETE)
    doc = J.parse(text)
    return decoded.where(F.coalesce(is_sync, F.lit(False))).select(
        "message_id",
        parse_utc(J.get(doc, "$.timestamp")).alias("completed_at"),
        J.get(doc, "$.bls_files", "long").alias("bls_files"),
        J.get(doc, "$.population_key").alias("population_key"),
        "sent_at",
    )


def is_snapshot_key(key: "F.Column", prefix: str = "api-data/") -> "F.Column":
    """A timestamped snapshot object: under the prefix, '.json', not the latest copy."""
    return key.startswith(prefix) & key.endswith(".json") & ~key.endswith("_latest.json")


def notice_snapshot_keys(queue_messages: DataFrame) -> DataFrame:
    """Each announced timestamped snapshot key once, with its first receipt and notices."""
    decoded = decode(distinct_messages(queue_messages)).where(F.col("kind") == "object_created")
    keys = decoded.select("message_id", "first_received_at", F.explode("object_keys").alias("object_key"))
    return (
        keys.where(is_snapshot_key(F.col("object_key")))
        .groupBy("object_key")
        .agg(F.min("first_received_at").alias("first_received_at"), F.count_distinct("message_id").alias("notices"))
    )


def message_kind_counts_by_day(queue_messages: DataFrame) -> DataFrame:
    """Messages per UTC day of first receipt and kind."""
    decoded = decode(distinct_messages(queue_messages))
    return decoded.groupBy(utc_date("first_received_at").alias("day"), "kind").agg(F.count(F.lit(1)).alias("messages"))
