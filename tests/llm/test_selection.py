"""Duplicates, shards and mixing, against plain Python over small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from almanac.llm import chunk_recipes, queries
from almanac.llm.balanced_shards import balanced_shards
from almanac.llm.source_mix import mix_sources, repeat_by_mix, source_targets

LOWER = str.maketrans(chunk_recipes.UPPER, chunk_recipes.LOWER)


def expected_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def found_duplicates(df):
    return {tuple(r)[:5] for r in df.collect()}


def test_exact_duplicates(documents):
    long = "Had lo he gave. " * 4000
    rows = [(1, "Ab"), (2, "aB"), (3, "ÀB"), (4, "àb"), (5, None), (6, ""), (7, " "), (8, long), (9, long.upper()), (10, long + "x"), (11, "İ"), (12, "i̇")]
    assert found_duplicates(chunk_recipes.exact_duplicates(documents(rows))) == expected_duplicates(rows)
    assert sorted(r["doc_id"] for r in chunk_recipes.drop_exact_duplicates(documents(rows)).collect()) == [2, 3, 4, 6, 7, 9, 10, 11, 12]
    assert chunk_recipes.exact_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_exact_duplicates_of_stored_documents(spark, data_dir, scale):
    rows = [(r["doc_id"], r["text"]) for r in queries.documents(spark, f"{data_dir}/{scale}").collect()]
    assert found_duplicates(queries.exact_copies(spark, f"{data_dir}/{scale}")) == expected_duplicates(rows)


def test_chunks_that_share_an_identifier_are_told_apart(documents, monkeypatch):
    monkeypatch.setattr(chunk_recipes.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    rows = [(1, "one"), (2, "two"), (3, "one")]
    assert found_duplicates(chunk_recipes.exact_duplicates(documents(rows))) == expected_duplicates(rows)


def test_shards_are_contiguous_and_balanced(documents):
    rows = [(i * 2, "é" * (i * 37 % 500)) for i in range(400)] + [(801, None), (801, None), (3, "x" * 3000)]
    found = sorted(balanced_shards(documents(rows), 7).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert [r["doc_id"] for r in found] == sorted(i for i, _ in rows)
    texts, sizes = dict(rows), Counter()
    for r in found:
        text = texts[r["doc_id"]]
        assert r["slot"] == sum(x["shard"] == r["shard"] and x["slot"] < r["slot"] for x in found)
        assert (r["size"], r["text_crc32"]) == (16 + len((text or "").encode()), None if text is None else zlib.crc32(text.encode()))
        sizes[r["shard"]] += r["size"]
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) - min(sizes.values()) <= 2 * 3016
    assert balanced_shards(documents([]), 7).collect() == []


def test_targets_share_what_full_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 20, None: 400, "é": 0}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size bigint"), [1, 2, 3], 3)
    targets = {r["source"]: r["target"] for r in found.collect()}
    weights = {"a": 1, "b": 2, "c": 3, "é": 1, None: 2}
    limit, wanted, full = {s: 3 * n for s, n in sizes.items()}, {}, {}
    while any(wanted.get(s, 1e9) > limit[s] for s in sizes if s not in full):
        full |= {s: limit[s] for s in sizes if s not in full and s in wanted and wanted[s] > limit[s]}
        rest = [s for s in sizes if s not in full]
        wanted = {s: (sum(sizes.values()) - sum(full.values())) * weights[s] / sum(weights[x] for x in rest) for s in rest}
    assert targets == pytest.approx(full | wanted)


def test_mix_comes_near_its_targets(documents):
    rows = [(i, "w " * (i * 7919 % 90 + (i % 50 == 0) * 400), None, [None, "a", "b", "c", "a", "a"][i % 6]) for i in range(6000)]
    docs = documents(rows)
    found = mix_sources(docs, [1, 2, 3]).collect()
    assert sorted(found) == sorted(mix_sources(docs.repartition(5), [1, 2, 3]).collect())
    taken, source_of = Counter(), {r[0]: r[3] for r in rows}
    for r in found:
        assert r["size"] == len(re.findall(r"\S+", rows[r["doc_id"]][1])) and r["source"] == source_of[r["doc_id"]]
        assert r["taken"] == r["size"] * r["copies"] and abs(r["copies"] - r["target"] / r["source_size"]) < 1
        taken[r["source"]] += r["taken"]
    assert len(found) == len(rows) and all(abs(taken[r["source"]] - r["target"]) <= 490 for r in found)
    copies = Counter(r["doc_id"] for r in repeat_by_mix(docs, [1, 2, 3]).collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in found if r["copies"]})


def test_mix_of_odd_tables(documents):
    assert mix_sources(documents([]), [1, 2, 3]).collect() == []
    assert [r["taken"] for r in mix_sources(documents([(1, None), (2, ""), (2, "")]), [1, 2, 3]).collect()] == [0, 0, 0]
