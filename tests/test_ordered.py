"""The sliced running maximum equals a plain scan in order."""

import random

import pytest
from pyspark.sql import functions as F

from almanac.operators.ordered import running_max


def brute_force(rows):
    best, out = None, {}
    for t, k, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None and (best is None or v > best):
            best = v
        out[k] = best
    return out


@pytest.mark.parametrize("slices", [1, 3, 7])
def test_running_max_matches_scan(spark, workdir, slices):
    rng = random.Random(slices)
    # Many rows share a time so slices split inside a tie; a third of values are null.
    rows = [(rng.randint(0, 20), k, None if rng.random() < 0.33 else rng.randint(-50, 50)) for k in range(400)]
    df = spark.createDataFrame(rows, "t int, k int, v int")
    got = running_max(df, ["t", "k"], F.col("v"), "best", f"{workdir}/slices", slices=slices)
    assert got.columns == ["t", "k", "v", "best"]
    result = {r["k"]: r["best"] for r in got.collect()}
    assert result == brute_force(rows)


def test_running_max_of_structs_and_empty_input(spark, workdir):
    rows = [(1, 1, "b"), (2, 2, None), (3, 3, "a"), (3, 4, "c")]
    df = spark.createDataFrame(rows, "t int, k int, s string")
    value = F.when(F.col("s").isNotNull(), F.struct(F.col("s"), F.col("k")))
    got = {r["k"]: r["best"] for r in running_max(df, ["t", "k"], value, "best", f"{workdir}/a", slices=2).collect()}
    assert [got[k]["s"] if got[k] else None for k in (1, 2, 3, 4)] == ["b", "b", "b", "c"]
    empty = running_max(df.where(F.lit(False)), ["t", "k"], F.col("k"), "best", f"{workdir}/b")
    assert empty.count() == 0
