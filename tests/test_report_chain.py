"""Files read by many tasks, and report runs that completion events start.

All files, pages, replies and events here are made up for the tests.
"""

import datetime as dt
from pathlib import Path

import pytest

from almanac.plans import chain
from almanac.sinks.tables import write_table
from almanac.sources.delimited import stored_data_rows
from almanac.sources.lines import read_lines
from almanac.sources.tables import SCHEMAS
from almanac.streaming.report_runs import ReportRuns, read_event_stream
from almanac.streaming.state import run_to_end

NOW = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)


def test_lines_are_numbered_over_splits(spark, workdir):
    files = {
        "a/long+name 1.txt": "".join(f"line {i}\r\n" for i in range(300)),
        "b/short.txt": "only",
        "b/blank lines.txt": "\n\nx\n",
        "empty.txt": "",
    }
    for name, text in files.items():
        path = Path(workdir) / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    try:
        lines = read_lines(spark, workdir)
        assert spark.read.text(f"{workdir}/a").rdd.getNumPartitions() > 10
        found = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    split = {name: text.replace("\r\n", "\n").removesuffix("\n").split("\n") for name, text in files.items() if text}
    assert found == sorted((name, i, line, lines[0]) for name, lines in split.items() for i, line in enumerate(lines, 1))


def test_stored_data_rows_follow_their_own_header(spark, workdir):
    (Path(workdir) / "x.data.1").write_bytes(b"year\tseries_id \tvalue\r\n2001\tS1  \t 1.5\r\n\r\n2002\tS2\r\n")
    (Path(workdir) / "x.series").write_bytes(b"series_id\tyear\nS3\t2003\n")
    rows = sorted(tuple(r) for r in stored_data_rows(spark, workdir).collect())
    assert rows == [("x.data.1", 2, "S1", 2001, None, 1.5, None), ("x.data.1", 4, "S2", 2002, None, None, None)]


def deliver(folder, name, text):
    (Path(folder) / "events").mkdir(exist_ok=True)
    (Path(folder) / "events" / f"{name}.json").write_text(text)


def test_each_event_starts_one_run_and_failures_are_set_aside(spark, workdir):
    started = []

    def run(event_id, body):
        started.append(body)
        if body == "bad" or (body == "late" and started.count("late") < 3):
            raise ValueError(body)

    def stream():
        runs = ReportRuns(spark, f"{workdir}/runs", run)
        run_to_end(read_event_stream(spark, f"{workdir}/events"), runs, f"{workdir}/checkpoint")
        return runs

    deliver(workdir, "1", "good")
    stream()
    deliver(workdir, "2", "good")
    deliver(workdir, "3", "bad")
    deliver(workdir, "4", "late")
    runs = stream()
    assert sorted(started) == ["bad"] * 3 + ["good"] + ["late"] * 3
    assert [(r["body"], r["attempts"], r["error"]) for r in runs.set_aside().collect()] == [("bad", 3, "ValueError: bad")]
    stream()
    assert len(started) == 7


def test_attempts_go_on_counting_after_a_stop(spark, workdir):
    started = []

    def run(event_id, body):
        started.append(body)
        if len(started) == 2:
            raise KeyboardInterrupt
        raise ValueError(body)

    runs = ReportRuns(spark, workdir, run)
    batch = spark.createDataFrame([("x",)], "body string")
    with pytest.raises(KeyboardInterrupt):
        runs(batch, 0)
    runs(batch, 0)
    assert [r["attempt"] for r in runs.attempts().orderBy("attempt").collect()] == [1, 2, 3] and runs.set_aside().count() == 1


def tables(spark, folder, reply='{"data": [{"Year": 2001, "Population": 5}, {"Year": 2001, "Population": 7}]}'):
    base = "http://files.example/a/"
    data = b"series_id\tyear\tperiod\tvalue\nS1\t2001\tQ01\t2.0\nS1\t2002\tQ01\t1.5\nS1\t2002\tQ02\t0.4\nS1\t2003\tM01\t9\n"
    other = b"series_id\tyear\tperiod\tvalue\nS1\t2002\tQ01\t3\n\t2002\tQ01\t8\nS2\t1999\tq01\t3\n"
    page = "<a href=x.data.1>x</a><a href=y.data.2>y</a><a href=z.data.3>z</a>"
    fetched = [(base + "x.data.1", 200, data), (base + "y.data.2", 200, other), (base + "z.data.3", 500, None), (base + "unlisted.data.4", 200, data)]
    rows = {
        "dir_listings": [(1, base, NOW, 200, page)],
        "file_fetches": [(i, url, NOW, status, content, None) for i, (url, status, content) in enumerate(fetched)],
        "api_snapshots": [
            (1, "population_data", "api-data/population_data_1.json", NOW, NOW, reply),
            (1, "population_data", "api-data/population_data_1.json", NOW, NOW, reply),
            (2, "population_data", "api-data/population_data_2.json", NOW + dt.timedelta(1), NOW, "{cut off"),
        ],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return base


def test_chain_from_pages_to_reports(spark, workdir):
    base = tables(spark, f"{workdir}/tables")
    expected = [(base + "x.data.1", "S1", 2001, 2.0, 7), (base + "y.data.2", "S1", 2002, 3.0, None)]
    for _ in range(2):
        found = chain.ingest_to_reports(spark, f"{workdir}/tables", f"{workdir}/job")
        assert sorted(tuple(r) for r in found.collect()) == expected
    assert spark.read.parquet(f"{workdir}/job/runs/attempts").count() == 1
    (run,) = (Path(workdir) / "job" / "reports").iterdir()
    assert {"population_stats", "series_population", "best_years"} <= {p.name for p in run.iterdir()}
    assert (Path(workdir) / "job/replies/api-data/population_data_2.json").read_text() == "{cut off"


def test_stored_lines_are_cut_once(spark, workdir, monkeypatch):
    plans = {}

    def write(df, path, *args):
        plans[path.rsplit("/", 1)[1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write_table(df, path, *args)

    tables(spark, f"{workdir}/tables")
    monkeypatch.setattr(chain, "write_table", write)
    assert chain.ingest_to_reports(spark, f"{workdir}/tables", f"{workdir}/job").count() == 2
    assert plans["series"].count("AS fields") == 1 and "array_position" not in "".join(x for x in plans["series"].splitlines() if "Filter" in x)


def test_no_event_after_a_failed_stage(spark, workdir, monkeypatch):
    tables(spark, f"{workdir}/tables")
    (Path(workdir) / "job").mkdir()
    (Path(workdir) / "job" / "replies").write_text("a file where the folder for replies should be")
    with pytest.raises(chain.IngestError):
        chain.ingest_to_reports(spark, f"{workdir}/tables", f"{workdir}/job")
    assert not (Path(workdir) / "job" / "events").exists()
