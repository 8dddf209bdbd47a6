"""The API fetch, removal of expired versions, code lists and odd pages, on rows made up for the test."""

import datetime as dt
import hashlib
import json
from pathlib import Path

from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.functions import json as J
from almanac.plans import api, mirror
from almanac.sinks.documents import payload_of
from almanac.sinks.objects import write_objects
from almanac.sinks.versions import remove_expired, stored_versions, version_key
from almanac.sources.http import FetchSettings
from almanac.sources.listings import anchor_hrefs

ship_with_tasks(__name__)

NATION = '{"data": [{"Year": 2014, "Population": 1.50e3}, {"Year": 2014}],  "x": "ü"}'


def answer(url, headers, timeout_s, max_bytes):
    """A made-up API: states get a broken reply, and unknown addresses none."""
    if "nowhere" in url:
        return 0, None, "no route"
    return 200, (NATION if "Year%2CNation" in url else '{"data": [').encode(), None


def test_api_fetch_stores_good_replies_as_received(spark, workdir):
    at = dt.datetime(2024, 3, 1, 12)
    rows = [(1, "population_data", at), (2, "population_data", at), (3, "acs_population_0001", at)]
    calls = spark.createDataFrame(rows, "snapshot_id bigint, dataset string, fetched_at timestamp")
    address = "https://api.example.test/data"
    replies = api.live_replies(calls, address, FetchSettings(retries=0), answer)
    found = {r["snapshot_id"]: r for r in api.store_replies(calls, replies, address, workdir).collect()}
    key = "api-data/population_data_20240301_120000.json"
    md5 = hashlib.md5(NATION.encode()).hexdigest()
    assert found[1]["request_url"] == f"{address}?cube=acs_yg_total_population_1&drilldowns=Year%2CNation&locale=en&measures=Population"
    assert [tuple(found[i])[2:] for i in (1, 2, 3)] == [(True, key, 2, md5, False), (True, key, 2, md5, True), (False, None, None, None, False)]
    stored = {p.name: p.read_text() for p in Path(workdir, "objects/api-data").iterdir()}
    assert set(stored) == {"population_data_20240301_120000.json", "population_data_latest.json"}
    assert all(payload_of(text) == NATION and json.loads(text)["metadata"]["record_count"] == 2 for text in stored.values())
    none = api.live_replies(calls, "https://nowhere.example.test", FetchSettings(retries=0), answer)
    assert [r["reply"] for r in none.collect()] == [None] * 3


def test_expired_versions_are_removed_once(spark, workdir):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    rows = [("a/x", "1", day(0), 5, False), ("a/x", "2", day(1), 7, False), ("a/x", "3", day(90), 9, False), ("a", "4", day(0), 3, False), ("a", "5", day(1), 0, True)]
    versions = spark.createDataFrame(rows, "object_key string, version_id string, written_at timestamp, size_bytes bigint, delete_marker boolean")
    root = f"{workdir}/store"
    write_objects(versions.select(version_key().alias("object_key"), F.lit(b"").alias("content")), root).collect()
    as_of = day(100).replace(tzinfo=dt.timezone.utc)
    first = {tuple(r) for r in remove_expired(versions, root, as_of, f"{workdir}/first").collect()}
    assert first == {("a/x", 2, 1, 5, "3", 0), ("a", 1, 1, 3, "5", 0)}
    assert {r[0] for r in stored_versions(versions, root).collect()} == {"2", "3", "5"}
    again = {tuple(r) for r in remove_expired(versions, root, as_of, f"{workdir}/again").collect()}
    assert again == {("a/x", 2, 0, 0, "3", 0), ("a", 1, 0, 0, "5", 0)}


def test_code_lists(spark, workdir):
    base, at = "https://files.example.test/pr/", dt.datetime(2024, 1, 1)
    texts = {"pr.sector": "code\tname\r\n03\t Farm \tA\t\tB\r\n\r\n04", "pr.txt": "only words\nx\ty", "pr.data.0.Current": "a\tb\nc\td", "pr.none": ""}
    rows = [(i, base + name, at, 200, text.encode(), None) for i, (name, text) in enumerate(texts.items())]
    spark.createDataFrame(rows, "fetch_id bigint, url string, fetched_at timestamp, status int, content binary, error string").write.parquet(f"{workdir}/file_fetches.parquet")
    found = {tuple(r)[1:5] + (tuple(r["more"]),) for r in mirror.load_code_lists(spark, workdir, f"{workdir}/out").collect()}
    assert found == {(2, "sector", "03", "Farm", ("A", None, "B")), (4, "sector", "04", None, ())}
    assert {r["url"] for r in spark.read.parquet(f"{workdir}/out/others").collect()} == {base + "pr.txt", base + "pr.none"}


def test_unknown_marked_sections_do_not_end_a_page():
    assert anchor_hrefs('<a href="a.txt">a</a><![foo[x]]><a href="b.txt">b</a><![') == ["a.txt", "b.txt"]


def test_true_is_no_number(spark):
    doc = J.parse(F.lit('{"a": true, "b": "7.0", "c": 7.5, "d": 0, "e": false}'))
    row = spark.range(1).select(*(J.whole_number(doc, f"$.{k}", "int").alias(k) for k in "abcde")).first()
    assert tuple(row) == (None, 7, None, 0, None)


def test_urls_that_share_a_key(spark, workdir):
    base, at = "https://files.example.test/d/", dt.datetime(2024, 12, 31)
    page = '<a href="x.txt">x</a><a href="x.txt?v=2">x</a>'
    listings = spark.createDataFrame([(1, base, at, 200, page)], "listing_id bigint, base_url string, fetched_at timestamp, status int, html string")
    fetches = spark.createDataFrame(
        [(1, base + "x.txt", at, 200, b"one", None), (2, base + "x.txt?v=2", at, 200, b"two", None)],
        "fetch_id bigint, url string, fetched_at timestamp, status int, content binary, error string",
    )
    recorded = [("/d/x.txt", base + "x.txt?v=1", "N/A", "0" * 32, "bls-data/d/x.txt", at)]
    manifest = spark.createDataFrame(recorded, "href string, url string, last_modified string, file_hash string, object_key string, synced_at timestamp")
    done = mirror.apply_sync(spark, listings, manifest, fetches, f"{workdir}/objects", f"{workdir}/manifest", f"{workdir}/work", at)
    actions = {(r["url"], r["action"]) for r in spark.read.parquet(done["actions"]).collect()}
    assert actions == {(base + "x.txt", "add"), (base + "x.txt?v=2", "add"), (base + "x.txt?v=1", "delete")}
    assert spark.read.parquet(done["actions"]).count() == 3
    assert [p.read_bytes() for p in Path(workdir, "objects").rglob("*.txt")] == [b"two"]
