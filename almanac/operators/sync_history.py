"""The daily sync of each mirrored directory as a chain of manifest versions.

A run compares one day's index page and downloads with the version that the directory's run
before it stored, and yields the next version. A version has a row for every file the run
dealt with: its action, and whether the mirror holds the file afterwards (``recorded``). The
counts of any run can therefore be read from its version alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.text import md5_hex
from almanac.functions.time import utc_date
from almanac.operators.listings import full_key, page_file_links

VERSION_SCHEMA = (
    "base_url string, run_date date, url string, action string, recorded boolean, "
    "file_hash string, object_key string, synced_on date"
)
COUNTS = {"added": "add", "updated": "update", "deleted": "delete", "unchanged": "unchanged", "failed": "failed"}


def listed_by_day(dir_listings: DataFrame) -> DataFrame:
    """Files listed by each directory's last successful page of a day: base_url, run_date, url.

    A day whose last page lists no safe file has no rows, and so no run.
    """
    ok = dir_listings.where(F.col("status") == 200).withColumn("run_date", utc_date(F.col("fetched_at")))
    last = ok.groupBy("base_url", "run_date").agg(F.max(F.struct("fetched_at", "listing_id")).alias("last"))
    chosen = last.select("run_date", F.col("last.listing_id").alias("listing_id"))
    links = page_file_links(ok.join(chosen.select("listing_id"), "listing_id", "left_semi"))
    return links.join(chosen, "listing_id").select("base_url", "run_date", "url")


def hashes_by_day(past_fetches: DataFrame, file_fetches: DataFrame) -> DataFrame:
    """Per day and url the hash of its latest attempt, null if that failed: run_date, url, new_hash."""
    columns = ["url", "fetched_at", "fetch_id", "status", "content_md5"]
    attempts = past_fetches.select(columns).unionByName(file_fetches.withColumn("content_md5", md5_hex("content")).select(columns))
    hashed = F.when(F.col("status") == 200, F.col("content_md5"))
    latest = attempts.groupBy(utc_date(F.col("fetched_at")).alias("run_date"), "url").agg(
        F.max_by(F.struct(hashed.alias("new_hash")), F.struct("fetched_at", "fetch_id")).alias("latest")
    )
    return latest.select("run_date", "url", "latest.new_hash")


def numbered_runs(listed: DataFrame, last_runs: DataFrame) -> DataFrame:
    """The runs of ``listed`` after each directory's last stored one, counted from 1: base_url,
    run_date, run_no. ``last_runs`` has base_url and last_date."""
    runs = listed.select("base_url", "run_date").distinct().join(last_runs, "base_url", "left")
    due = runs.where(F.col("last_date").isNull() | (F.col("run_date") > F.col("last_date"))).drop("last_date")
    return due.withColumn("run_no", F.row_number().over(Window.partitionBy("base_url").orderBy("run_date")))


def next_versions(before: DataFrame, listed: DataFrame) -> DataFrame:
    """The version that follows ``before`` in each directory of ``listed``.

    ``listed`` (base_url, run_date, url, new_hash) holds one run of each directory, ``before``
    the versions their last runs stored. A file that fails keeps its entry as it was.
    """
    runs = listed.select("base_url", "run_date").distinct()
    entries = before.where("recorded").select("base_url", "url", "file_hash", "object_key", "synced_on", "recorded").join(runs, "base_url")
    both = listed.withColumn("listed", F.lit(True)).join(entries, ["base_url", "run_date", "url"], "full_outer")
    action = (
        F.when(F.col("listed").isNull(), "delete")
        .when(F.col("new_hash").isNull(), "failed")
        .when(F.col("recorded").isNull(), "add")
        .when(F.col("file_hash") == F.col("new_hash"), "unchanged")
        .otherwise("update")
    )
    decided = both.withColumn("action", action)
    stored = F.col("action").isin("add", "update")
    return decided.select(
        "base_url",
        "run_date",
        "url",
        "action",
        ((F.col("action") != "delete") & (stored | F.coalesce("recorded", F.lit(False)))).alias("recorded"),
        F.when(stored, F.col("new_hash")).otherwise(F.col("file_hash")).alias("file_hash"),
        F.coalesce("object_key", F.when(stored, full_key(F.col("url")))).alias("object_key"),
        F.when(stored, F.col("run_date")).otherwise(F.col("synced_on")).alias("synced_on"),
    )


def run_counts(versions: DataFrame) -> DataFrame:
    """Per stored run the files of each action and the manifest's size after it."""
    counts = [F.count_if(F.col("action") == action).alias(name) for name, action in COUNTS.items()]
    return versions.groupBy("base_url", "run_date").agg(*counts, F.count_if("recorded").alias("total_files"))
