"""Jobs whose tasks hold a bounded share of the data. All rows and documents are made up for the tests."""

import json
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from almanac.operators import series, series_patterns
from almanac.sinks.documents import wrap_batches
from almanac.sinks.objects import write_batch
from almanac.sources.tables import SCHEMAS
from almanac.streaming.jobs import SeriesTableUpsert


def test_objects_are_written_without_copies(workdir):
    contents = pa.array([b"x" * (1 << 20)] * 16 + [None, b""])
    tracemalloc.start()
    status = write_batch(workdir, [f"a/{i}" for i in range(18)], contents)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1 << 20
    assert status["bytes"].to_pylist() == [1 << 20] * 16 + [None, 0]
    assert (Path(workdir) / "a/3").read_bytes() == b"x" * (1 << 20)


def test_large_batches_are_wrapped_in_parts():
    rows = [{"object_key": f"k{i}", "body": '{"data": [1.50]}', "source": None, "fetched_at": "2024", "record_count": 1} for i in range(120)]
    parts = list(wrap_batches(iter([pa.RecordBatch.from_pylist(rows)])))
    assert len(parts) > 1 and [k for p in parts for k in p["object_key"].to_pylist()] == [r["object_key"] for r in rows]
    assert json.loads(parts[0]["content"][0].as_py())["data"] == {"data": [1.5]}


def merges_before_shuffle(df) -> bool:
    """Whether a task merges the lines it reads before they are dealt out by line."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lowest = plan[plan.rindex("Exchange") :]
    return "line_no" in lowest and "HashAggregate" in lowest


@pytest.fixture()
def lines(spark):
    rows = [("S1", "2001", f"Q0{q}", "1.5", None, "f", q) for q in (1, 4)]
    return spark.createDataFrame(rows * 2, SCHEMAS["observations"])


def test_lines_are_dealt_out_before_copies_merge(lines):
    table = series.series_rows(lines)
    assert not merges_before_shuffle(table) and table.count() == 2


def test_gaps_deal_lines_out_first(lines):
    gaps = series_patterns.series_gaps(lines)
    assert not merges_before_shuffle(gaps) and [r["missing"] for r in gaps.collect()] == [2]


def test_labelled_lines_are_dealt_out_first(spark, lines):
    codes = spark.createDataFrame([("Q01", "Q1", "1st quarter")], SCHEMAS["period_codes"])
    labels = series.period_labels(lines, codes.hint("merge"))
    assert not merges_before_shuffle(series.series_rows(lines, ["period"]))
    assert sorted((r["period"], r["period_name"]) for r in labels.collect()) == [("Q01", "1st quarter"), ("Q04", None)]


def test_upserted_lines_are_dealt_out_first(spark, lines, workdir):
    rows, _ = SeriesTableUpsert(spark, f"{workdir}/table", f"{workdir}/staging").merge(lines, 0)
    assert not merges_before_shuffle(rows.unpersist()) and spark.read.parquet(f"{workdir}/table").count() == 2


@pytest.fixture()
def many_lines(spark, monkeypatch):
    """60 lines, each delivered twice, where a task is to merge 4."""
    monkeypatch.setattr(series, "LINES_PER_TASK", 4)
    rows = [("S1", str(2000 + i), "Q01", "1.5", None, "f", i) for i in range(60)]
    return spark.createDataFrame(rows * 2, SCHEMAS["observations"])


def test_upserts_use_more_tasks_for_more_lines(spark, many_lines, workdir):
    rows, _ = SeriesTableUpsert(spark, f"{workdir}/table", f"{workdir}/staging").merge(many_lines, 0)
    assert rows.unpersist().rdd.getNumPartitions() == 30 and spark.read.parquet(f"{workdir}/table").count() == 60


def test_labels_use_more_tasks_for_more_lines(spark, many_lines):
    codes = spark.createDataFrame([("Q01", "Q1", "1st quarter")], SCHEMAS["period_codes"])
    labels = series.period_labels(many_lines, codes)
    assert labels.rdd.getNumPartitions() == 30 and labels.where("period_name = '1st quarter'").count() == 60


def test_gaps_use_more_tasks_for_more_lines(many_lines):
    gaps = series_patterns.series_gaps(many_lines)
    assert gaps.rdd.getNumPartitions() == 30
    assert [(r["first_year"], r["missing"]) for r in gaps.where("first_year = 2000 and first_period = 'Q02'").collect()] == [(2000, 3)]


def test_lines_are_written_as_they_are_read(lines):
    # Beyond 200 partitions a task would hold all lines of its split before it writes them.
    assert series.dealt_out(lines, 400_000_000, "line_no").rdd.getNumPartitions() == 200
