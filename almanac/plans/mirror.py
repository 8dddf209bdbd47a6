"""Mirror jobs: index-page links, the sync decision, and the sync itself.

``incremental_mirror_sync`` and ``full_reload_mirror`` apply their decisions:
object contents are written under the mirror root, removed files are deleted, and
the manifest is replaced once, as a new version, after all object changes.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import listings as L
from almanac.operators import mirror as M
from almanac.operators import releases
from almanac.operators import sync_history as H
from almanac.session import job_folder
from almanac.sinks.manifest import latest_manifest_path, manifest_paths, read_latest_manifest, write_manifest_version
from almanac.sinks.objects import delete_objects, write_objects
from almanac.sinks.tables import write_table
from almanac.sources.tables import read_table

# Time recorded for entries this run adds or updates (the run after the stored fetches).
DEFAULT_RUN_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def extract_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listed_links(_t(spark, tables_dir, "dir_listings"))


def unsafe_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.unsafe_listing_links(_t(spark, tables_dir, "dir_listings"))


def mirror_object_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.mirror_object_keys(_t(spark, tables_dir, "dir_listings"))


def listing_changes_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_changes_over_time(_t(spark, tables_dir, "dir_listings"))


def listing_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.listing_fetch_health(_t(spark, tables_dir, "dir_listings"))


def content_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.content_hashes(_t(spark, tables_dir, "file_fetches"))


def latest_fetch_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.latest_fetch_outcome(_t(spark, tables_dir, "file_fetches"))


def file_release_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return releases.file_release_history(_t(spark, tables_dir, "past_fetches"), _t(spark, tables_dir, "file_fetches"))


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.new_files(_t(spark, tables_dir, "dir_listings"), _t(spark, tables_dir, "mirror_manifest"))


def changed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.changed_files(
        _t(spark, tables_dir, "dir_listings"), _t(spark, tables_dir, "mirror_manifest"), _t(spark, tables_dir, "file_fetches")
    )


def removed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.removed_files(_t(spark, tables_dir, "dir_listings"), _t(spark, tables_dir, "mirror_manifest"))


def _actions(spark, tables_dir) -> DataFrame:
    return M.sync_actions(
        _t(spark, tables_dir, "dir_listings"), _t(spark, tables_dir, "mirror_manifest"), _t(spark, tables_dir, "file_fetches")
    )


def sync_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action per url, without applying it: url, action, new_hash."""
    return _actions(spark, tables_dir).select("url", "action", "new_hash")


def manifest_merge(spark: SparkSession, tables_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return M.merge_manifest(_actions(spark, tables_dir), _t(spark, tables_dir, "mirror_manifest"), run_at)


def sync_counters(spark: SparkSession, tables_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    actions = _actions(spark, tables_dir)
    return M.sync_counters(actions, M.merge_manifest(actions, _t(spark, tables_dir, "mirror_manifest"), run_at))


def manifest_listing_reconciliation(spark: SparkSession, tables_dir: str, run_at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return M.reconcile(_t(spark, tables_dir, "dir_listings"), manifest_merge(spark, tables_dir, run_at))


class EmptyListingError(RuntimeError):
    """The current listings hold no file links; syncing would delete the whole mirror."""


def apply_sync(
    spark: SparkSession,
    dir_listings: DataFrame,
    manifest: DataFrame,
    file_fetches: DataFrame,
    mirror_root: str,
    manifest_root: str,
    work: str,
    run_at: dt.datetime,
    allow_empty: bool = False,
) -> dict:
    """Run one incremental sync and return paths and counters.

    1. decide every url's action and stage the decisions (one evaluation);
    2. write the contents of adds and updates under their object keys;
    3. delete the objects of removed files;
    4. turn failed writes into 'failed' and failed deletes into kept entries;
    5. write the merged manifest as a new version, last.
    """
    links = L.listed_links(dir_listings)
    if not allow_empty and links.limit(1).count() == 0:
        raise EmptyListingError("current listings hold no file links")
    staged = write_table(M.sync_actions(dir_listings, manifest, file_fetches), f"{work}/actions")
    actions = spark.read.parquet(staged)

    changed = actions.where(F.col("action").isin("add", "update"))
    outcome_key = F.when(F.col("action").isin("add", "failed") & F.col("object_key").isNull(), L.full_key(F.col("url"))).otherwise(F.col("object_key"))
    # Urls that lead to one key share its object, which holds the last url's content.
    shared = changed.select("url", "fetch_id", outcome_key.alias("object_key")).groupBy("object_key").agg(F.max_by("fetch_id", "url").alias("fetch_id"))
    to_write = shared.join(
        file_fetches.select("fetch_id", "content"), "fetch_id"
    )
    write_table(write_objects(to_write, mirror_root), f"{work}/written")
    live = actions.where(F.col("action") != "delete").select(outcome_key.alias("object_key"))
    to_delete = actions.where(F.col("action") == "delete").select("object_key").join(live, "object_key", "left_anti")
    write_table(delete_objects(to_delete, mirror_root), f"{work}/deleted")

    written = spark.read.parquet(f"{work}/written").withColumnRenamed("ok", "write_ok")
    deleted = spark.read.parquet(f"{work}/deleted").withColumnRenamed("ok", "delete_ok")
    settled = (
        actions.withColumn("target_key", outcome_key)
        .join(written.select(F.col("object_key").alias("target_key"), "write_ok").distinct(), "target_key", "left")
        .join(deleted.select(F.col("object_key").alias("target_key"), "delete_ok").distinct(), "target_key", "left")
    )
    final_action = (
        F.when(F.col("action").isin("add", "update") & ~F.coalesce(F.col("write_ok"), F.lit(False)), F.lit("failed"))
        .when((F.col("action") == "delete") & ~F.coalesce(F.col("delete_ok"), F.lit(True)), F.lit("failed"))
        .otherwise(F.col("action"))
    )
    settled = settled.withColumn("action", final_action).withColumn(
        "new_hash", F.when(F.col("action") == "failed", F.lit(None)).otherwise(F.col("new_hash"))
    ).drop("target_key", "write_ok", "delete_ok")
    settled_path = write_table(settled, f"{work}/settled")
    settled = spark.read.parquet(settled_path)
    merged = M.merge_manifest(settled, manifest, run_at)
    version = write_manifest_version(merged, manifest_root, run_at)
    counters = M.sync_counters(settled, spark.read.parquet(version)).first().asDict()
    return {"actions": settled_path, "manifest": version, "counters": counters}


def incremental_mirror_sync(
    spark: SparkSession, tables_dir: str, target: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Sync the mirror from this run's listings and downloads; returns url, action, new_hash.

    A mirror at ``target`` that was synced before continues from its own latest manifest;
    the stored manifest table is the starting point of a new one.
    """
    folder = target or job_folder(spark, "mirror_sync")
    started = latest_manifest_path(f"{folder}/manifest") is not None
    manifest = read_latest_manifest(spark, f"{folder}/manifest") if started else _t(spark, tables_dir, "mirror_manifest")
    result = apply_sync(
        spark,
        _t(spark, tables_dir, "dir_listings"),
        manifest,
        _t(spark, tables_dir, "file_fetches"),
        mirror_root=f"{folder}/objects",
        manifest_root=f"{folder}/manifest",
        work=f"{folder}/work",
        run_at=run_at,
    )
    return spark.read.parquet(result["actions"]).select("url", "action", "new_hash")


def apply_reload(
    spark: SparkSession, dir_listings: DataFrame, file_fetches: DataFrame, manifest: DataFrame,
    mirror_root: str, manifest_root: str, work: str, run_at: dt.datetime,
) -> dict:
    """Full reload: rewrite every listed file that downloaded, delete nothing,
    record the written hashes in a new manifest version; returns the written count."""
    plan_path = write_table(M.reload_plan(dir_listings, file_fetches), f"{work}/plan")
    plan = spark.read.parquet(plan_path)
    to_write = plan.where(F.col("written")).select("fetch_id", "object_key").join(file_fetches.select("fetch_id", "content"), "fetch_id")
    write_table(write_objects(to_write, mirror_root), f"{work}/written")
    status = spark.read.parquet(f"{work}/written").select("object_key", F.col("ok").alias("write_ok"))
    settled = plan.join(status.dropDuplicates(["object_key"]), "object_key", "left").select(
        "url", "object_key",
        (F.col("written") & F.coalesce(F.col("write_ok"), F.lit(False))).alias("written"),
        "content_hash",
    )
    settled = settled.withColumn("content_hash", F.when(F.col("written"), F.col("content_hash")))
    settled_path = write_table(settled, f"{work}/settled")
    settled = spark.read.parquet(settled_path)
    run_ts = F.lit(run_at).cast("timestamp")
    from almanac.sources.listings import url_path

    fresh = settled.where(F.col("written")).select(
        url_path(F.col("url")).alias("href"), "url", F.lit("N/A").alias("last_modified"),
        F.col("content_hash").alias("file_hash"), "object_key", run_ts.alias("synced_at"),
    )
    kept = manifest.join(fresh.select("url"), "url", "left_anti").select(*fresh.columns)
    version = write_manifest_version(fresh.unionByName(kept), manifest_root, run_at)
    count = settled.where(F.col("written")).count()
    return {"plan": settled_path, "manifest": version, "written": count}


def full_reload_mirror(
    spark: SparkSession, tables_dir: str, target: str | None = None, run_at: dt.datetime = DEFAULT_RUN_AT
) -> DataFrame:
    """Rewrite every listed file that downloads; returns url, object_key, written, content_hash."""
    folder = target or job_folder(spark, "mirror_reload")
    result = apply_reload(
        spark,
        _t(spark, tables_dir, "dir_listings"),
        _t(spark, tables_dir, "file_fetches"),
        _t(spark, tables_dir, "mirror_manifest"),
        mirror_root=f"{folder}/objects",
        manifest_root=f"{folder}/manifest",
        work=f"{folder}/work",
        run_at=run_at,
    )
    return spark.read.parquet(result["plan"])


def is_data_file(url: "F.Column") -> "F.Column":
    """A series data file: the last path segment contains '.data.'."""
    return F.regexp_extract(url, r"([^/]*)$", 1).contains(".data.")


def parse_fetched_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows of the data files this run downloaded (latest ok attempt per url)."""
    from almanac.sources.delimited import parse_data_files

    fetches = _t(spark, tables_dir, "file_fetches")
    latest = M.latest_fetch_outcome(fetches).where(F.col("ok") & is_data_file(F.col("url"))).select("fetch_id")
    files = fetches.join(latest, "fetch_id", "left_semi").select("url", "content")
    return parse_data_files(files)


def download_listed_files(
    spark: SparkSession, tables_dir: str, target: str | None = None, settings=None, opener=None
) -> DataFrame:
    """Download every safe file link of the current index pages, once per url.

    The fetch results (fetch_id, url, fetched_at, status, content, error) are
    stored once under the job folder and returned from there, so later steps never
    repeat the downloads.
    """
    from almanac.sources.http import download, with_fetch_ids

    folder = target or job_folder(spark, "downloads")
    links = L.listed_links(_t(spark, tables_dir, "dir_listings"))
    stored = write_table(with_fetch_ids(download(links, settings, opener)), f"{folder}/fetches")
    return spark.read.parquet(stored)


def sync_replay_over_listings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replay the incremental sync over every stored index-page fetch of each
    directory in time order, starting from the stored manifest; one row per fetch
    with its outcome, adds, deletes, kept files and the directory's manifest size after it.

    The page links are parsed once and stored, since the replay reads them twice.
    """
    folder = target or job_folder(spark, "sync_replay")
    listings = _t(spark, tables_dir, "dir_listings")
    ok_pages = listings.where(F.col("status") == 200).select("listing_id", "base_url", "fetched_at", "html")
    links = write_table(L.page_file_links(ok_pages).select("listing_id", "url"), f"{folder}/links")
    return M.replay_sync(
        listings.select("listing_id", "base_url", "fetched_at", "status"),
        spark.read.parquet(links),
        _t(spark, tables_dir, "mirror_manifest"),
    )


def load_code_lists(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Entries of the code lists this run downloaded, stored as one lookup table.

    Files that are neither data files nor code lists are stored beside it, under ``others``.
    """
    from almanac.sources.delimited import code_list_entries, is_code_list

    folder = target or job_folder(spark, "code_lists")
    fetches = _t(spark, tables_dir, "file_fetches")
    latest = M.latest_fetch_outcome(fetches).where(F.col("ok") & ~is_data_file(F.col("url"))).select("fetch_id")
    files = fetches.join(latest, "fetch_id", "left_semi").select("url", F.decode("content", "UTF-8").alias("text"))
    write_table(files.where(~is_code_list(F.col("text"))).select("url"), f"{folder}/others")
    return spark.read.parquet(write_table(code_list_entries(files.where(is_code_list(F.col("text")))), f"{folder}/entries"))


def stored_sync_versions(spark: SparkSession, root: str) -> DataFrame:
    """All complete manifest versions that ``apply_daily_syncs`` stored below ``root``."""
    paths = manifest_paths(root)
    return spark.read.schema(H.VERSION_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], H.VERSION_SCHEMA)


def apply_daily_syncs(spark: SparkSession, listed: DataFrame, root: str) -> int:
    """Run every sync that is due and store a manifest version for each; returns the steps taken.

    ``listed`` (base_url, run_date, url, new_hash) should be a stored table, as each step reads
    it. Runs of one directory follow each other, so a step takes the next run of all directories
    at once: a daily call needs one step, however many directories there are. A folder left
    without its success marker is ignored, and the runs in it are due again.
    """
    before = stored_sync_versions(spark, root)
    last_runs = before.groupBy("base_url").agg(F.max("run_date").alias("last_date"))
    runs = spark.read.parquet(write_table(H.numbered_runs(listed, last_runs), f"{root}/due/{uuid.uuid4().hex}"))
    steps = runs.agg(F.max("run_no")).first()[0] or 0
    before = before.join(last_runs.withColumnRenamed("last_date", "run_date"), ["base_url", "run_date"], "left_semi")
    for step in range(1, steps + 1):
        now = listed.join(runs.where(F.col("run_no") == step).drop("run_no"), ["base_url", "run_date"])
        path = write_manifest_version(H.next_versions(before, now), root, dt.datetime.now(dt.timezone.utc))
        before = spark.read.schema(H.VERSION_SCHEMA).parquet(path)
    return steps


def mirror_sync_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Actions and manifest size of each directory's daily sync, read from the stored versions.

    A history at ``target`` is continued: only days after its last run are synced.
    """
    folder = target or job_folder(spark, "sync_history")
    hashes = H.hashes_by_day(_t(spark, tables_dir, "past_fetches"), _t(spark, tables_dir, "file_fetches"))
    listed = H.listed_by_day(_t(spark, tables_dir, "dir_listings")).join(hashes, ["run_date", "url"], "left")
    stored = spark.read.parquet(write_table(listed, f"{folder}/listed/{uuid.uuid4().hex}"))
    apply_daily_syncs(spark, stored, f"{folder}/manifest")
    return H.run_counts(stored_sync_versions(spark, f"{folder}/manifest"))
