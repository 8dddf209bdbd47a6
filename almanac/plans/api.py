"""The API fetch: one request per call, a check of each reply, and stored snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions import json as J
from almanac.functions.text import md5_hex
from almanac.functions.time import iso_utc
from almanac.functions.urls import request_url
from almanac.operators.population import NATIONAL_DATASET, expected_snapshot_key, latest_key, newest_per_dataset
from almanac.sinks.documents import envelope_text
from almanac.sinks.objects import write_objects
from almanac.sinks.tables import write_table
from almanac.sources.http import FetchSettings, Opener, download


class ReplyWriteError(RuntimeError):
    """At least one good reply could not be stored."""


def population_request(address: str, dataset: Column) -> Column:
    """Request url for the yearly population of the nation, or of every state."""
    area = F.when(dataset == NATIONAL_DATASET, "Nation").otherwise("State")
    parameters = F.create_map(
        F.lit("cube"), F.lit("acs_yg_total_population_1"),
        F.lit("drilldowns"), F.concat(F.lit("Year,"), area),
        F.lit("locale"), F.lit("en"),
        F.lit("measures"), F.lit("Population"),
    )
    return request_url(F.lit(address), parameters)


def live_replies(calls: DataFrame, address: str, settings: FetchSettings | None = None, opener: Opener | None = None) -> DataFrame:
    """Send the request of each of ``calls`` (snapshot_id, dataset, fetched_at) to ``address``.

    Returns snapshot_id and reply, null where the request failed. Calls with equal requests
    share one. Store the result before use, since a repeated task would ask again.
    """
    asked = calls.select("snapshot_id", population_request(address, F.col("dataset")).alias("url"))
    fetched = download(asked, settings, opener).where("status = 200").select("url", F.decode("content", "UTF-8").alias("reply"))
    return asked.join(fetched, "url", "left").select("snapshot_id", "reply")


def store_replies(calls: DataFrame, replies: DataFrame, address: str, folder: str) -> DataFrame:
    """Check the reply to each of ``calls`` and store the good ones below ``folder``.

    A reply is good if it is one JSON value. It is stored as it was received, in an envelope
    under its timestamped key, and each dataset's newest one as its latest copy too.
    Returns one row per call, failed ones included: snapshot_id, request_url, ok, object_key,
    record_count, payload_md5 and is_latest.
    """
    spark = calls.sparkSession
    parsed = J.parse("reply")
    checked = calls.join(replies, "snapshot_id", "left").select(
        "snapshot_id", "dataset", "fetched_at", "reply",
        population_request(address, F.col("dataset")).alias("request_url"),
        F.coalesce(parsed.isNotNull(), F.lit(False)).alias("ok"),
        F.coalesce(F.size(J.get(parsed, "$.data", "array<variant>")), F.lit(0)).cast("long").alias("records"),
    )
    checked = spark.read.parquet(write_table(checked, f"{folder}/work/replies"))
    good = checked.where("ok")
    newest = newest_per_dataset(good.select("dataset", "snapshot_id", "fetched_at")).select("snapshot_id", F.lit(True).alias("newest"))
    text = envelope_text("reply", "request_url", iso_utc("fetched_at"), F.col("records"))
    documents = good.join(newest, "snapshot_id", "left").select("dataset", "fetched_at", "newest", F.encode(text, "UTF-8").alias("content"))
    timestamped = write_objects(documents.withColumn("object_key", expected_snapshot_key()), f"{folder}/objects")
    latest = write_objects(documents.where("newest").withColumn("object_key", latest_key()), f"{folder}/objects")
    status = [spark.read.parquet(write_table(s, f"{folder}/work/{name}")) for name, s in (("timestamped", timestamped), ("latest", latest))]
    if failed := status[0].unionByName(status[1]).where("not ok").count():
        raise ReplyWriteError(f"{failed} replies were not stored")
    when_ok = lambda c: F.when(F.col("ok"), c)
    return checked.join(newest, "snapshot_id", "left").select(
        "snapshot_id", "request_url", "ok",
        when_ok(expected_snapshot_key()).alias("object_key"),
        when_ok(F.col("records")).alias("record_count"),
        when_ok(md5_hex(F.encode("reply", "UTF-8"))).alias("payload_md5"),
        F.coalesce("newest", F.lit(False)).alias("is_latest"),
    )
