"""Incremental mirror of a directory of files, decided as one join.

Inputs: the safe links of the current index pages, the manifest (the mirror's
record of what it stored), and this run's download attempts. Every url in the
listing or in the manifest of a currently listed directory gets one action:

* add        listed, not recorded, downloaded
* update     listed, recorded, downloaded, hash differs (a missing hash counts as changed)
* unchanged  listed, recorded, downloaded, same hash
* failed     listed but the latest attempt failed or there was none
* delete     recorded but no longer listed (only when the directory's page lists files)

Hashes are computed map-side on the fetch table, so file contents never enter
the diff's shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.text import md5_hex
from almanac.operators.listings import MIRROR_PREFIX, full_key, listed_links, relative_key
from almanac.sources.listings import url_path

ACTIONS = ["add", "update", "unchanged", "failed", "delete"]


def directory_of(url: "F.Column") -> "F.Column":
    """The directory of a url: everything up to and including its last '/'."""
    return F.regexp_extract(url, r"^(.*/)", 1)


def fetch_ok(status: "F.Column", content: "F.Column") -> "F.Column":
    return (status == 200) & content.isNotNull()


def content_hashes(file_fetches: DataFrame) -> DataFrame:
    """MD5 and size of every successful download (map-only)."""
    ok = file_fetches.where(fetch_ok(F.col("status"), F.col("content")))
    return ok.select(
        "fetch_id", "url", md5_hex("content").alias("content_md5"), F.octet_length("content").cast("long").alias("size_bytes")
    )


def latest_fetch_outcome(file_fetches: DataFrame) -> DataFrame:
    """Per url its last attempt (greatest fetched_at, ties larger fetch_id): status,
    ok, content MD5 when ok, error. The hash is taken before the shuffle."""
    ok = fetch_ok(F.col("status"), F.col("content"))
    attempts = file_fetches.select(
        "url",
        "fetch_id",
        "fetched_at",
        "status",
        ok.alias("ok"),
        F.when(ok, md5_hex("content")).alias("content_md5"),
        "error",
    )
    latest = attempts.groupBy("url").agg(
        F.max_by(F.struct("fetch_id", "status", "ok", "content_md5", "error"), F.struct("fetched_at", "fetch_id")).alias("a")
    )
    return latest.select("url", "a.fetch_id", "a.status", "a.ok", "a.content_md5", "a.error")


def _listing_scope(dir_listings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(links, listed directories, directories whose page lists at least one file)."""
    from almanac.operators.listings import current_listings

    links = listed_links(dir_listings).dropDuplicates(["url"])
    listed_dirs = current_listings(dir_listings).select(F.col("base_url").alias("directory")).distinct()
    dirs_with_files = links.select(F.col("base_url").alias("directory")).distinct()
    return links, listed_dirs, dirs_with_files


def sync_actions(dir_listings: DataFrame, manifest: DataFrame, file_fetches: DataFrame) -> DataFrame:
    """The action of every url in scope, with the facts the later steps need.

    Columns: url, base_url, action, new_hash, listed, recorded, fetch_id, and the
    manifest entry (href, m_url, last_modified, file_hash, object_key, synced_at).
    Manifest rows of directories whose current page lists no files are kept as
    'unchanged': an empty listing never deletes.
    """
    links, listed_dirs, dirs_with_files = _listing_scope(dir_listings)
    outcome = latest_fetch_outcome(file_fetches)
    scoped = (
        manifest.withColumn("directory", directory_of(F.col("url")))
        .join(listed_dirs, "directory", "left_semi")
        .join(dirs_with_files.withColumn("has_files", F.lit(True)), "directory", "left")
    )
    left = links.select("url", "base_url", F.lit(True).alias("listed"))
    right = scoped.select(
        "url", "href", "last_modified", "file_hash", "object_key", "synced_at", "has_files", F.lit(True).alias("recorded")
    )
    joined = left.join(right, "url", "full_outer").join(outcome.select("url", "fetch_id", "ok", "content_md5"), "url", "left")
    listed = F.coalesce(F.col("listed"), F.lit(False))
    recorded = F.coalesce(F.col("recorded"), F.lit(False))
    ok = F.coalesce(F.col("ok"), F.lit(False))
    action = (
        F.when(listed & ~recorded, F.when(ok, "add").otherwise("failed"))
        .when(listed & recorded, F.when(~ok, "failed").when(F.col("file_hash") == F.col("content_md5"), "unchanged").otherwise("update"))
        .when(F.coalesce(F.col("has_files"), F.lit(False)), "delete")
        .otherwise("unchanged")
    )
    return joined.select(
        "url",
        "base_url",
        action.alias("action"),
        F.when(listed & ok, F.col("content_md5")).alias("new_hash"),
        listed.alias("listed"),
        recorded.alias("recorded"),
        F.when(listed & ok, F.col("fetch_id")).alias("fetch_id"),
        "href",
        "last_modified",
        "file_hash",
        "object_key",
        "synced_at",
    )


def new_files(dir_listings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files the manifest has never recorded (exact url comparison)."""
    links = listed_links(dir_listings).dropDuplicates(["url"])
    return links.join(manifest.select("url"), "url", "left_anti").select("base_url", "url")


def changed_files(dir_listings: DataFrame, manifest: DataFrame, file_fetches: DataFrame) -> DataFrame:
    """Listed, recorded files whose fresh download differs from the stored hash."""
    links = listed_links(dir_listings).select("url").dropDuplicates(["url"])
    outcome = latest_fetch_outcome(file_fetches).where(F.col("ok"))
    both = links.join(manifest.select("url", "file_hash"), "url").join(outcome.select("url", "content_md5"), "url")
    return both.where(~F.col("file_hash").eqNullSafe(F.col("content_md5"))).select(
        "url", F.col("file_hash").alias("old_hash"), F.col("content_md5").alias("new_hash")
    )


def removed_files(dir_listings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Recorded files of listed directories that the current page no longer lists.

    A directory without a current page, or whose page lists no files, removes nothing.
    """
    links, _, dirs_with_files = _listing_scope(dir_listings)
    scoped = manifest.withColumn("directory", directory_of(F.col("url"))).join(dirs_with_files, "directory", "left_semi")
    return scoped.join(links.select("url"), "url", "left_anti").select("url", "object_key")


def merge_manifest(actions: DataFrame, manifest: DataFrame, run_at: dt.datetime, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """The next manifest: adds inserted, updates take the new hash and run time,
    deletes dropped, failed and unchanged entries kept, out-of-scope rows untouched."""
    run_ts = F.lit(run_at).cast("timestamp")
    decided = actions.where(F.col("action").isin("add", "update", "unchanged", "failed") & (F.col("recorded") | (F.col("action") == "add")))
    is_add = F.col("action") == "add"
    is_update = F.col("action") == "update"
    merged_in_scope = decided.select(
        F.when(is_add, url_path(F.col("url"))).otherwise(F.col("href")).alias("href"),
        "url",
        F.when(is_add, F.lit("N/A")).otherwise(F.col("last_modified")).alias("last_modified"),
        F.when(is_add | is_update, F.col("new_hash")).otherwise(F.col("file_hash")).alias("file_hash"),
        F.when(is_add, full_key(F.col("url"), prefix)).otherwise(F.col("object_key")).alias("object_key"),
        F.when(is_add | is_update, run_ts).otherwise(F.col("synced_at")).alias("synced_at"),
    )
    untouched = manifest.join(actions.where(F.col("recorded")).select("url"), "url", "left_anti").select(
        "href", "url", "last_modified", "file_hash", "object_key", "synced_at"
    )
    return merged_in_scope.unionByName(untouched)


def sync_counters(actions: DataFrame, merged: DataFrame) -> DataFrame:
    """One row: urls per action and the size of the merged manifest."""
    counts = actions.agg(*[F.count_if(F.col("action") == a).alias(n) for a, n in [
        ("add", "added"), ("update", "updated"), ("delete", "deleted"), ("unchanged", "unchanged"), ("failed", "failed")
    ]])
    total = merged.agg(F.count(F.lit(1)).alias("total"))
    return counts.unionByName(total, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["added", "updated", "deleted", "unchanged", "failed", "total"]]
    )


def reconcile(dir_listings: DataFrame, merged: DataFrame) -> DataFrame:
    """Urls of listed directories in exactly one of listing and merged manifest:
    'missing' (listed, not recorded) or 'extra' (recorded, not listed)."""
    links, listed_dirs, _ = _listing_scope(dir_listings)
    recorded = merged.withColumn("directory", directory_of(F.col("url"))).join(listed_dirs, "directory", "left_semi")
    both = links.select("url", F.lit(True).alias("listed")).join(
        recorded.select("url", F.lit(True).alias("recorded")), "url", "full_outer"
    )
    issue = F.when(F.col("recorded").isNull(), "missing").when(F.col("listed").isNull(), "extra")
    return both.select("url", issue.alias("issue")).where(F.col("issue").isNotNull())


def reload_plan(dir_listings: DataFrame, file_fetches: DataFrame, prefix: str = MIRROR_PREFIX) -> DataFrame:
    """Full reload: every listed url, written when its latest attempt succeeded,
    under the relative key layout. Of files that share a key, only that of the smallest url
    is written, so none overwrites another. Columns: url, object_key, written,
    content_hash, fetch_id."""
    links = listed_links(dir_listings).dropDuplicates(["url"])
    outcome = latest_fetch_outcome(file_fetches)
    joined = links.join(outcome.select("url", "fetch_id", "ok", "content_md5"), "url", "left")
    keyed = joined.withColumn("object_key", relative_key(F.col("url"), F.col("base_url"), prefix))
    taken_by = F.min(F.when(F.col("ok"), F.col("url"))).over(Window.partitionBy("object_key"))
    ok = F.coalesce(F.col("ok") & (F.col("url") == F.col("taken_by")), F.lit(False))
    return keyed.withColumn("taken_by", taken_by).select(
        "url",
        "object_key",
        ok.alias("written"),
        F.when(ok, F.col("content_md5")).alias("content_hash"),
        F.when(ok, F.col("fetch_id")).alias("fetch_id"),
    )


def replay_sync(fetches: DataFrame, page_links: DataFrame, manifest: DataFrame) -> DataFrame:
    """Replay the incremental sync over every stored index-page fetch, in time order
    per directory, starting from ``manifest`` and carrying it from run to run.

    Historical runs have no stored downloads, so every listed file is taken as
    downloaded: a run adds the files its page lists that the mirror lacks, deletes
    the recorded files the page no longer lists, and keeps the rest. A failed
    fetch (status other than 200) or a page that lists no files changes nothing.

    Because only runs that change something matter, the manifest before a
    syncing run is the link set of the previous syncing run of its directory
    (or the starting manifest's entries for that directory). Each run's links are
    therefore compared with the previous syncing run's links by one equi-join on
    (base_url, sync_no, url), never by iterating over runs.

    Inputs: ``fetches`` (listing_id, base_url, fetched_at, status), one row per
    index-page fetch; ``page_links`` (listing_id, url), the distinct safe file
    links of successful pages; ``manifest`` with at least ``url``.

    One row per fetch: base_url, listing_id, fetched_at, status, outcome
    ('synced', 'listing_failed', 'no_files'), added, deleted, kept, manifest_files
    (the directory's entries after the run).
    """
    # Windows run over fetch metadata only (one small row per index-page fetch).
    by_dir = Window.partitionBy("base_url").orderBy("fetched_at", "listing_id")
    with_files = page_links.select("listing_id").distinct().withColumn("has_files", F.lit(True))
    runs = (
        fetches.select("listing_id", "base_url", "fetched_at", "status")
        .join(with_files, "listing_id", "left")
        .withColumn("syncs", (F.col("status") == 200) & F.coalesce(F.col("has_files"), F.lit(False)))
        .withColumn("run_no", F.row_number().over(by_dir))
    )
    syncing = runs.where(F.col("syncs")).select(
        "listing_id", "base_url", F.row_number().over(by_dir).alias("sync_no")
    )
    current = page_links.select("listing_id", "url").join(syncing, "listing_id").select(
        "base_url", "sync_no", "url", F.lit(True).alias("here")
    )
    directories = fetches.select("base_url").distinct()
    starting = (
        manifest.select("url")
        .dropDuplicates(["url"])
        .select(directory_of(F.col("url")).alias("base_url"), "url")
        .join(directories, "base_url", "left_semi")
    )
    before = current.select("base_url", (F.col("sync_no") + 1).alias("sync_no"), "url").unionByName(
        starting.select("base_url", F.lit(1).alias("sync_no"), "url")
    ).withColumn("before", F.lit(True))
    compared = current.join(before, ["base_url", "sync_no", "url"], "full_outer")
    per_sync = compared.groupBy("base_url", "sync_no").agg(
        F.count_if(F.col("here") & F.col("before").isNull()).alias("added"),
        F.count_if(F.col("here").isNull() & F.col("before")).alias("deleted"),
        F.count_if(F.col("here") & F.col("before")).alias("kept"),
    )
    per_run = syncing.join(per_sync, ["base_url", "sync_no"]).select("listing_id", "added", "deleted", "kept")
    starting_files = starting.groupBy("base_url").agg(F.count(F.lit(1)).alias("starting_files"))

    upto = by_dir.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = runs.join(per_run, "listing_id", "left").join(starting_files, "base_url", "left")
    after = F.when(F.col("syncs"), F.col("added") + F.col("kept"))
    outcome = F.when(F.col("syncs"), "synced").when(F.col("status") != 200, "listing_failed").otherwise("no_files")
    return joined.select(
        "base_url",
        "listing_id",
        "fetched_at",
        "status",
        outcome.alias("outcome"),
        F.coalesce(F.col("added"), F.lit(0)).alias("added"),
        F.coalesce(F.col("deleted"), F.lit(0)).alias("deleted"),
        F.coalesce(F.col("kept"), F.lit(0)).alias("kept"),
        F.coalesce(F.last(after, ignorenulls=True).over(upto), F.col("starting_files"), F.lit(0)).alias("manifest_files"),
    )
