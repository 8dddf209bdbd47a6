"""The sync replay against a plain loop, the downloader with a stand-in opener, and
the ingest run's stage order."""

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.operators import listings as L
from almanac.operators import mirror as M
from almanac.plans import ingest, mirror
from almanac.sources.http import FetchSettings, download, fetch_all, fetch_one, with_fetch_ids
from almanac.sources.tables import read_table
from duck import tables_dir

# The stand-in opener below runs in the Python workers.
ship_with_tasks(__name__)


def replay_by_loop(fetches, links_by_listing, manifest_urls):
    """Carry a set of urls per directory through the fetches, one run at a time."""
    state = defaultdict(set)
    for url in manifest_urls:
        state[url.rsplit("/", 1)[0] + "/"].add(url)
    out = {}
    for f in sorted(fetches, key=lambda f: (f["base_url"], f["fetched_at"], f["listing_id"])):
        d = f["base_url"]
        links = links_by_listing.get(f["listing_id"], set()) if f["status"] == 200 else set()
        if f["status"] != 200 or not links:
            outcome = "listing_failed" if f["status"] != 200 else "no_files"
            out[f["listing_id"]] = (outcome, 0, 0, 0, len(state[d]))
            continue
        before = state[d]
        out[f["listing_id"]] = ("synced", len(links - before), len(before - links), len(links & before), len(links))
        state[d] = set(links)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_loop(spark, scale, workdir):
    folder = tables_dir(scale)
    got = {
        r.listing_id: (r.outcome, r.added, r.deleted, r.kept, r.manifest_files)
        for r in mirror.sync_replay_over_listings(spark, folder, target=workdir).collect()
    }
    listings = read_table(spark, folder, "dir_listings")
    fetches = [r.asDict() for r in listings.select("listing_id", "base_url", "fetched_at", "status").collect()]
    pages = listings.where("status = 200")
    links = defaultdict(set)
    for r in L.page_file_links(pages).select("listing_id", "url").collect():
        links[r.listing_id].add(r.url)
    manifest = [r.url for r in read_table(spark, folder, "mirror_manifest").select("url").collect()]
    directories = {f["base_url"] for f in fetches}
    manifest = [u for u in manifest if u.rsplit("/", 1)[0] + "/" in directories]
    assert got == replay_by_loop(fetches, links, manifest)


def test_replay_hand_made(spark):
    base = "https://files.example.test/d/"
    fetches = spark.createDataFrame(
        [
            (1, base, dt.datetime(2024, 1, 1), 200),
            (2, base, dt.datetime(2024, 1, 2), 503),
            (3, base, dt.datetime(2024, 1, 3), 200),  # page without file links
            (4, base, dt.datetime(2024, 1, 4), 200),
            (5, "https://files.example.test/e/", dt.datetime(2024, 1, 1), 403),
        ],
        "listing_id long, base_url string, fetched_at timestamp, status int",
    )
    links = spark.createDataFrame(
        [(1, base + "a"), (1, base + "b"), (4, base + "b"), (4, base + "c")], "listing_id long, url string"
    )
    manifest = spark.createDataFrame([(base + "a",), (base + "z",), ("https://files.example.test/e/x",)], "url string")
    got = {r.listing_id: (r.outcome, r.added, r.deleted, r.kept, r.manifest_files) for r in M.replay_sync(fetches, links, manifest).collect()}
    assert got == {
        1: ("synced", 1, 1, 1, 2),
        2: ("listing_failed", 0, 0, 0, 2),
        3: ("no_files", 0, 0, 0, 2),
        4: ("synced", 1, 1, 1, 2),
        5: ("listing_failed", 0, 0, 0, 1),
    }


class StandIn:
    """A made-up server for the test: url -> (status, body)."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, url, headers, timeout_s, max_bytes):
        assert headers["User-Agent"] == "test-agent" and headers["From"] == "ops@example.org"
        status, body = self.answers.get(url, (404, None))
        if body is None:
            return status, None, f"HTTP {status}"
        if len(body) > max_bytes:
            return status, None, "too large"
        return status, body, None


def test_fetch_one_retries_transient_failures():
    calls = []

    def flaky(url, headers, timeout_s, max_bytes):
        calls.append(url)
        return (503, None, "busy") if len(calls) < 2 else (200, b"ok", None)

    settings = FetchSettings(backoff_s=0.0, retries=2)
    _, status, content, error = fetch_one("https://files.example.test/a", settings, flaky)
    assert (status, content, error, len(calls)) == (200, b"ok", None, 2)

    calls.clear()
    _, status, content, _ = fetch_one("https://files.example.test/gone", settings, lambda *a: (calls.append(1) or (404, None, "missing")))
    assert (status, content, len(calls)) == (404, None, 1)

    _, status, content, error = fetch_one("file:///etc/passwd", settings, flaky)
    assert (status, content) == (0, None) and error.startswith("refused")


def test_failed_urls_wait_together(monkeypatch):
    waits = []
    monkeypatch.setattr("almanac.sources.http.time.sleep", waits.append)
    urls = [f"https://files.example.test/{i}" for i in range(30)]
    found = fetch_all(urls, FetchSettings(retries=2, backoff_s=0.5), lambda *a: (0, None, "no route"))
    assert waits == [0.5, 1.0] and [r[1:] for r in found] == [(0, None, "no route")] * 30


def test_download_one_row_per_distinct_url(spark):
    base = "https://files.example.test/d/"
    answers = {base + "a": (200, b"alpha"), base + "b": (200, b""), base + "big": (200, b"x" * 100)}
    urls = spark.createDataFrame([(base + "a",), (base + "a",), (base + "b",), (base + "missing",), (base + "big",), (None,)], "url string")
    settings = FetchSettings(user_agent="test-agent", contact="ops@example.org", max_bytes=50, backoff_s=0.0)
    got = {r.url: (r.status, r.content, r.error is None) for r in with_fetch_ids(download(urls, settings, StandIn(answers), tasks=3)).collect()}
    assert got == {
        base + "a": (200, bytearray(b"alpha"), True),
        base + "b": (200, bytearray(b""), True),
        base + "missing": (404, None, False),
        base + "big": (200, None, False),
    }


def test_download_listed_files_offline(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    answers = {}
    got = mirror.download_listed_files(
        spark, folder, target=workdir, settings=FetchSettings(user_agent="test-agent", contact="ops@example.org", backoff_s=0.0), opener=StandIn(answers)
    )
    listed = L.listed_links(read_table(spark, folder, "dir_listings")).select("url").distinct()
    assert got.count() == listed.count()
    assert got.select("fetch_id").distinct().count() == got.count()
    assert got.where(F.col("status") != 404).count() == 0


def test_ingest_run_writes_event_after_both_stages(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    row = ingest.ingest_run(spark, folder, target=workdir).first()
    assert (row.mirror_status, row.snapshot_status, row.event_status, row.error) == ("ok", "ok", "ok", None)
    counters = mirror.sync_counters(spark, folder).first()
    assert (row.files_added, row.files_updated, row.files_deleted) == (counters.added, counters.updated, counters.deleted)
    event = json.loads(spark.read.text(row.event_path).first().value)
    assert event["type"] == "data_sync_complete"
    assert event["bls_files"] == counters.added + counters.updated
    assert event["population_key"] == row.population_key
    assert row.population_key.startswith("api-data/population_data_")


def test_ingest_stage_error_stops_later_stages(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    no_pages = read_table(spark, folder, "dir_listings").where("status <> 200")
    status = ingest.run_ingest(
        spark, no_pages, read_table(spark, folder, "mirror_manifest"), read_table(spark, folder, "file_fetches"),
        read_table(spark, folder, "api_snapshots"), workdir, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),
    )
    assert status["mirror_status"] == "error" and "EmptyListingError" in status["error"]
    assert (status["snapshot_status"], status["event_status"]) == ("skipped", "skipped")
    assert not os.path.exists(os.path.join(workdir, "events"))
