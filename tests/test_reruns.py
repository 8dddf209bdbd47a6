"""Jobs that run twice, links that can't be resolved, and files that share a key.

All pages, downloads and messages here are made up for the tests.
"""

import datetime as dt

import pytest

from almanac.operators import mirror as M
from almanac.operators.listings import listed_links, unsafe_listing_links
from almanac.plans.mirror import apply_reload, incremental_mirror_sync
from almanac.sources.tables import SCHEMAS
from almanac.streaming import state as stored_state
from almanac.streaming.jobs import ReportsOnArrival

NOW = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)


def listings(spark, pages):
    rows = [(i, base, NOW, 200, html) for i, (base, html) in enumerate(pages)]
    return spark.createDataFrame(rows, SCHEMAS["dir_listings"])


def test_malformed_link_is_reported_and_the_others_are_kept(spark):
    page = listings(spark, [("http://files.example/a/", "<A HREF='x.txt'>x</A><a href=http://[bad/y.txt>y</a><a href=z.txt>z</a>")])
    assert sorted(r["url"] for r in listed_links(page).collect()) == ["http://files.example/a/x.txt", "http://files.example/a/z.txt"]
    assert [r["href"] for r in unsafe_listing_links(page).collect()] == ["http://[bad/y.txt"]


def test_files_with_one_key_do_not_overwrite_each_other(spark, workdir):
    page = listings(spark, [(f"http://files.example/{d}/", "<a href=README.txt>r</a>") for d in "ab"])
    fetches = spark.createDataFrame(
        [(i, f"http://files.example/{d}/README.txt", NOW, 200, d.encode(), None) for i, d in enumerate("ab")], SCHEMAS["file_fetches"]
    )
    manifest = spark.createDataFrame([], SCHEMAS["mirror_manifest"])
    done = apply_reload(spark, page, fetches, manifest, f"{workdir}/objects", f"{workdir}/manifest", f"{workdir}/work", NOW)
    plan = {r["url"][-12:-11]: r["written"] for r in spark.read.parquet(done["plan"]).collect()}
    assert plan == {"a": True, "b": False} and done["written"] == 1
    assert spark.read.parquet(done["manifest"]).count() == 1


def test_second_sync_finds_nothing_to_do(spark, data_dir, workdir):
    first = {r["action"] for r in incremental_mirror_sync(spark, f"{data_dir}/sf0.001", workdir).collect()}
    second = {r["action"] for r in incremental_mirror_sync(spark, f"{data_dir}/sf0.001", workdir).collect()}
    assert "add" in first and not second & {"add", "update", "delete"}


def test_replayed_batch_leaves_reports_unchanged(spark, workdir):
    reports = ReportsOnArrival(spark, workdir, lambda: spark.createDataFrame([(1.5,)], "mean double"))

    def batch(*messages):
        return spark.createDataFrame([(i, 1, body) for i, body in messages], "message_id string, receive_count int, body string")

    def state():
        tables = {t: spark.read.parquet(f"{workdir}/{t}") for t in ("statuses", "quarantine", "bundles")}
        return {t: sorted(map(str, df.select(*sorted(df.columns)).collect())) for t, df in tables.items()}

    reports(batch(("a", "{}"), ("b", "{x")), 0)
    reports(batch(("c", "{}"), ("a", "{}")), 1)
    before = state()
    assert [len(x) for x in before.values()] == [3, 1, 2]
    reports(batch(("c", "{}"), ("a", "{}")), 1)
    assert state() == before


def test_bundles_of_a_batch_share_their_files(spark, workdir):
    reports = ReportsOnArrival(spark, workdir, lambda: spark.createDataFrame([(1.5,)], "mean double"))
    reports(spark.range(40).selectExpr("string(id) message_id", "1 receive_count", "'{}' body"), 0)
    assert spark.read.parquet(f"{workdir}/bundles").select("run_id").distinct().count() == 40
    assert len(spark.read.parquet(f"{workdir}/bundles").inputFiles()) < 40


def test_replay_restores_rows_lost_while_partitions_were_overwritten(spark, workdir, monkeypatch):
    table = f"{workdir}/table"

    def rows(*values):
        return spark.createDataFrame(list(values), "id int, value string, bucket int")

    def upsert(batch, number):
        stored_state.upsert_partitions(spark, batch, table, ["id"], "bucket", f"{workdir}/staging/batch={number}")

    def stop(path):
        raise InterruptedError(path)

    upsert(rows((1, "old", 0), (2, "old", 0), (3, "old", 1)), 0)
    with monkeypatch.context() as patched:
        patched.setattr(stored_state, "_remove_own_folder", stop)
        with pytest.raises(InterruptedError):
            upsert(rows((2, "new", 0)), 1)
    # What a stop between removing and replacing a partition leaves behind.
    rows((3, "old", 1)).write.mode("overwrite").partitionBy("bucket").parquet(table)
    upsert(rows((2, "new", 0)), 1)
    upsert(rows((4, "new", 0)), 2)
    found = sorted((r["id"], r["value"]) for r in spark.read.parquet(table).collect())
    assert found == [(1, "old"), (2, "new"), (3, "old"), (4, "new")]


def test_latest_attempt_counts(spark):
    url = "http://files.example/a/x.txt"
    rows = [(1, url, NOW, 200, b"old", None), (2, url, NOW + dt.timedelta(seconds=1), 500, None, "HTTP 500")]
    assert [r["ok"] for r in M.latest_fetch_outcome(spark.createDataFrame(rows, SCHEMAS["file_fetches"])).collect()] == [False]
