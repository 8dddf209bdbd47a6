"""Vector codes against plain Python that compares every part with every entry."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from almanac.llm import queries
from almanac.llm.vector_codes import Codebook, compress_vectors, decoded_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def nearest(x, book):
    distances = [sum((int(a) - int(b)) ** 2 for a, b in zip(x, entry, strict=True)) for entry in book]
    return distances.index(min(distances)), min(distances)


def expected(rows, parts=4, entries=256, rounds=4):
    """(vec_id, code, error) of each row and the codebooks' digest."""
    kept = [(i, np.floor(np.array(v, np.float64) * 1024).astype(int).reshape(parts, -1)) for i, v, *_ in rows if v is not None and np.isfinite(np.array(v, float)).all()]
    books = [[x[k].tolist() for _, x in sorted(kept, key=lambda r: r[0])[:entries]] for k in range(parts)]
    for _ in range(rounds):
        for k, book in enumerate(books):
            members = {}
            for _, x in kept:
                members.setdefault(nearest(x[k], book)[0], []).append(x[k])
            for entry, own in members.items():
                book[entry] = [sum(map(int, column)) // len(own) for column in zip(*own, strict=True)]
    found = [(i, [nearest(x[k], books[k]) for k in range(parts)]) for i, x in kept]
    numbers = ",".join(str(v) for book in books for entry in book for v in entry)
    return {(i, "".join(f"{e:02x}" for e, _ in f), sum(d for _, d in f)) for i, f in found}, hashlib.sha256(numbers.encode()).hexdigest()


def test_grid_finds_the_same_entry_as_a_full_comparison():
    rng = np.random.default_rng(3)
    book = rng.integers(-300, 300, (200, 4))
    book[150] = book[20]  # a tie
    points = np.concatenate([rng.integers(-400, 400, (500, 4)), book[[150, 20]], np.repeat(rng.integers(-40, 40, (3, 4)), 50, axis=0)])
    index, least = Codebook(book).nearest(points)
    distances = ((points[:, None] - book) ** 2).sum(axis=2)
    assert index.tolist() == distances.argmin(axis=1).tolist()
    assert least.tolist() == distances.min(axis=1).tolist()
    assert Codebook(book).undominated(points // 32).mean() < 0.5  # the grid does save comparisons
    with pytest.raises(ValueError, match="components"):
        Codebook(book).nearest(np.full((1, 4), 1 << 60))


def test_query_on_small_rows(spark, workdir):
    rng = np.random.default_rng(5)
    rows = [(i * 3, rng.normal(size=8).round(2).tolist(), [None, 1, 2][i % 3], "a column of the caller") for i in range(400)]
    rows += [(5000 + i, rows[7][1], None, None) for i in range(30)]  # many copies of one vector
    rows += [(1, None, 1, None), (2, [None] * 8, 1, None), (4, [float("nan")] * 8, 1, None), (5, [float("-inf")] * 8, 2, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{workdir}/embeddings.parquet")
    found = queries.vector_codes(spark, workdir).collect()
    codes, digest = expected(rows)
    assert {(r["vec_id"], r["code"], r["error"]) for r in found} == codes
    assert {r["codebooks_sha256"] for r in found} == {digest}
    label = {r[0]: r[2] for r in rows}
    for r in found:
        assert r["label_error"] == sum(x["error"] for x in found if label[x["vec_id"]] == label[r["vec_id"]])


def test_odd_tables(spark):
    rows = [(3, [0.5, -0.5], 1, ""), (3, [0.5, -0.5], 1, ""), (None, [1.0, 1.0], 1, ""), (9, [1.0], 1, ""), (8, [], None, "")]
    coded, codebooks = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r["vec_id"] or 0, bytes(r["code"]), r["error"]) for r in coded.collect()) == [(0, b"\2\2", 0), (3, b"\0\0", 0), (3, b"\0\0", 0)]
    assert codebooks.tolist() == [[[512], [512], [1024]], [[-512], [-512], [1024]]]
    near = coded.where("vec_id = 3").select(decoded_vectors(F.col("code"), codebooks).alias("v")).first()["v"]
    assert np.allclose(near, [0.5, -0.5], atol=1 / 1024)
    empty, _ = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == []
