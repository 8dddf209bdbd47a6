"""Daily syncs as stored manifest versions, on pages made up for the test and on the stored tables."""

import datetime as dt
import hashlib

import pytest

from almanac.operators import sync_history as H
from almanac.plans import mirror

LISTED = "base_url string, run_date date, url string, new_hash string"


def day(n):
    return dt.date(2024, 3, n)


def counts(frame):
    return {(r["base_url"], r["run_date"]): tuple(r)[2:] for r in H.run_counts(frame).collect()}


def test_each_run_starts_from_the_version_before(spark, workdir):
    first = [
        ("d/", day(1), "d/a", "1"), ("d/", day(1), "d/b", "1"), ("d/", day(1), "d/c", None),
        ("d/", day(3), "d/a", "2"), ("d/", day(3), "d/b", None), ("d/", day(3), "d/c", "1"),
        ("e/", day(2), "e/a", "1"),
    ]
    assert mirror.apply_daily_syncs(spark, spark.createDataFrame(first, LISTED), workdir) == 2
    known = {("d/", day(1)): (2, 0, 0, 0, 1, 2), ("d/", day(3)): (1, 1, 0, 0, 1, 3), ("e/", day(2)): (1, 0, 0, 0, 0, 1)}
    assert counts(mirror.stored_sync_versions(spark, workdir)) == known

    # The failed file kept its entry, so the same bytes are unchanged a day later.
    later = [*first, ("d/", day(4), "d/b", "1"), ("d/", day(4), "d/d", None)]
    assert mirror.apply_daily_syncs(spark, spark.createDataFrame(later, LISTED), workdir) == 1
    assert counts(mirror.stored_sync_versions(spark, workdir)) == known | {("d/", day(4)): (0, 0, 2, 1, 1, 1)}
    assert mirror.apply_daily_syncs(spark, spark.createDataFrame(later, LISTED), workdir) == 0
    assert mirror.apply_daily_syncs(spark, spark.createDataFrame([], LISTED), f"{workdir}/none") == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_a_plain_replay(spark, data_dir, scale, workdir):
    folder = f"{data_dir}/{scale}"
    rows = lambda name: [r.asDict() for r in mirror._t(spark, folder, name).collect()]
    attempts = {}
    for r in rows("past_fetches") + rows("file_fetches"):
        found = r["content_md5"] if "content_md5" in r else r["content"] is not None and hashlib.md5(r["content"]).hexdigest()
        key, order = (r["fetched_at"].date(), r["url"]), (r["fetched_at"], r["fetch_id"])
        if key not in attempts or order > attempts[key][0]:
            attempts[key] = order, found if r["status"] == 200 and found else None
    pages = {}
    for r in sorted((r for r in rows("dir_listings") if r["status"] == 200), key=lambda r: (r["fetched_at"], r["listing_id"])):
        pages[r["base_url"], r["fetched_at"].date()] = r["listing_id"]
    links = {}
    listings = mirror._t(spark, folder, "dir_listings")
    for r in mirror.L.page_file_links(listings.where("status = 200")).collect():
        links.setdefault(r["listing_id"], set()).add(r["url"])

    held, expected = {}, {}
    for (base, date), listing in sorted(pages.items()):
        if listing not in links:
            continue
        entries, n = held.setdefault(base, {}), dict.fromkeys(H.COUNTS, 0)
        for url in links[listing]:
            new = attempts.get((date, url), (None, None))[1]
            n["failed" if not new else "added" if url not in entries else "unchanged" if entries[url] == new else "updated"] += 1
            if new:
                entries[url] = new
        for url in entries.keys() - links[listing]:
            n["deleted"] += 1
            del entries[url]
        expected[base, date] = (*n.values(), len(entries))
    found = {(r["base_url"], r["run_date"]): tuple(r)[2:] for r in mirror.mirror_sync_history(spark, folder, workdir).collect()}
    assert len(found) > 3 and found == expected
