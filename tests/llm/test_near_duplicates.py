"""The similarity join against all pairs by brute force."""

import random
import re

from almanac.llm.components import connected_components
from almanac.llm.near_duplicates import drop_near_duplicates, near_duplicates, prefix_length


def brute_force(rows, similarity=0.8):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])} for i in sets}
    classes = {}
    for i in sorted(sets):
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        classes[i] = min(reached)
    return {i: (classes[i], len(links[i])) for i in sets}


def result(df):
    return {r["doc_id"]: (r["class_id"], r["n_links"]) for r in df.collect()}


def test_matches_brute_force(documents):
    # Made-up texts: random words, each text copied with more and more words changed.
    rng, rows = random.Random(5), []
    for _ in range(25):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([3, 30, 150, 600]))]
        for _ in range(rng.randrange(1, 8)):
            rows.append((len(rows), " ".join(words)))
            for _ in range(max(1, len(words) // 120)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    rows += [(1000, rows[5][1]), (1001, None), (1002, ""), (1003, " "), (1004, "one"), (1005, "one"), (1006, "a b " * 20000), (1007, "a b " * 9000)]
    expected = brute_force(rows)
    assert result(near_duplicates(documents(rows))) == expected
    assert {r["doc_id"] for r in drop_near_duplicates(documents(rows)).collect()} == {i for i, (c, _) in expected.items() if i == c}


def test_groups_over_several_blocks(documents, monkeypatch):
    from almanac.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 4000)
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(60)]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_more_blocks_than_documents(documents, monkeypatch):
    from almanac.llm import near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_SHINGLES", 150)
    rows = []
    for group in range(20):
        words = [f"g{group}w{i}" for i in range(200)]
        rows += [(len(rows) + i, " ".join([*words[:i], "x", *words[i + 1 :]])) for i in range(2 + group % 2)]
    assert result(near_duplicates(documents(rows))) == brute_force(rows)


def test_empty_table(documents):
    assert near_duplicates(documents([])).collect() == []


def test_prefix_is_shortened_until_the_recall_is_met():
    assert prefix_length(0.8, 0.999) == 8
    assert prefix_length(0.5, 0.999) < prefix_length(0.7, 0.999) < 8


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_repeated_rows_count_once_each(documents, monkeypatch):
    from almanac.llm import near_duplicates as module

    words = [f"w{i}" for i in range(100)]
    near = " ".join([*words, "end"])
    rows = [(1, " ".join(words)), (2, near), (2, near), (2, "quite another text of one row"), (None, "x"), (None, None)]
    for size in (module.BLOCK_SHINGLES, 150):
        monkeypatch.setattr(module, "BLOCK_SHINGLES", size)
        found = sorted((r["doc_id"] or 0, r["class_id"] or 0, r["n_links"]) for r in near_duplicates(documents(rows)).collect())
        assert found == [(0, 0, 0), (0, 0, 0), (1, 1, 2), (2, 1, 2), (2, 1, 2), (2, 2, 0)]
