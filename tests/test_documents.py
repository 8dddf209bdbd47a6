"""Stored documents read back whole, and the statistics from the stored latest copy."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almanac.operators import population as P
from almanac.operators import reports as R
from almanac.plans import snapshots
from almanac.sources.documents import read_documents
from duck import tables_dir


def test_documents_are_read_whole_with_keys_below_the_root(spark, workdir):
    root = Path(workdir) / "objects"
    (root / "api-data" / "deep").mkdir(parents=True)
    (root / "api-data" / "a_latest.json").write_text('{\n  "data": [\n    1,\n    2\n  ]\n}\n')
    (root / "api-data" / "deep" / "b.json").write_text("[]")
    (root / "api-data" / "notes.txt").write_text("not a document")
    got = {r["object_key"]: r["body"] for r in read_documents(spark, str(root)).collect()}
    assert got == {
        "api-data/a_latest.json": '{\n  "data": [\n    1,\n    2\n  ]\n}\n',
        "api-data/deep/b.json": "[]",
    }
    latest = read_documents(spark, f"{root}/", "*_latest.json").collect()
    assert [r["object_key"] for r in latest] == ["api-data/a_latest.json"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stats_from_stored_latest_copy_equal_stats_of_its_snapshot(spark, workdir, scale):
    folder = tables_dir(scale)
    got = snapshots.stored_latest_population_stats(spark, folder, target=f"{workdir}/{scale}").collect()

    snaps = spark.read.parquet(f"{folder}/api_snapshots.parquet")
    newest = P.snapshot_write_plan(snaps).where(F.col("is_latest") & (F.col("dataset") == P.NATIONAL_DATASET))
    records = P.population_records(snaps).join(newest.select("snapshot_id"), "snapshot_id", "left_semi")
    expected = R.range_stats(records, 2013, 2018).collect()

    assert len(got) == len(expected) == 1
    g, e = got[0].asDict(), expected[0].asDict()
    assert g["years_analyzed"] == e["years_analyzed"] and g["n_records"] == e["n_records"]
    for c in ("mean_population", "std_population"):
        assert (g[c] is None and e[c] is None) or g[c] == pytest.approx(e[c], rel=1e-12)
