"""Collocations against plain Python counts."""

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from almanac.llm import collocations as module
from almanac.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, longest=3, first=2000):
    """lang, rank, phrase, a, l, r, n, score for rows of (text, lang)."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        n, found = sum(v for p, v in f.items() if len(p) == 1), []
        candidates = {p: v for p, v in f.items() if len(p) > 1 and v >= 10}
        inner = defaultdict(int)
        for p, v in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inner[p[i : i + k]] = max(inner[p[i : i + k]], v)
        for p, a in candidates.items():
            if 100 * inner[p] < 50 * a:
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:first], 1):
            out.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_on_stored_documents(spark, data_dir, scale):
    rows = [(r["text"], r["lang"]) for r in queries.documents(spark, f"{data_dir}/{scale}").collect()]
    found = {tuple(r) for r in queries.phrase_collocations(spark, f"{data_dir}/{scale}").collect()}
    assert len(found) > 100 and found == expected(rows)


@pytest.mark.parametrize("bits", [1 << 26, 64])
def test_small_and_odd_texts(spark, documents, monkeypatch, bits):
    """A full table of frequent phrases costs time but no phrase."""
    monkeypatch.setattr(module, "TABLE_BITS", bits)
    texts = ["New  York\tcity, new york. NEW york city hall", "a a a a", None, "", "?", " \t", "À à À à", "x\x0by x y", "new\x1cyork z z"]
    rows = [(i, t, lang) for i, t in enumerate(texts * 12) for lang in ("en", None, "und")]
    rows.append((99, "of the " * 60_000, "en"))
    docs = documents([(*r, None) for r in rows]).withColumnRenamed("source", "phrase")
    found = module.top_collocations(module.collocations(docs, longest=4), 2000)
    assert {tuple(r) for r in found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()} == expected([r[1:] for r in rows], 4)
    assert module.collocations(documents([])).collect() == []


def test_slices_of_a_batch_with_long_texts(spark, documents):
    rows = [(i, "Ab cD. " * n, "en") for i, n in enumerate([3, 700_000, 1, 700_000, 5, 2])]
    found = module.collocations(documents([(*r, None) for r in rows]).coalesce(1)).collect()
    assert [(r["phrase"], r["a"]) for r in found] == [("ab cd", 1_400_011)]


def test_counts_of_a_slice_move_in_few_rows():
    """However many different phrases a slice has, one row holds a whole group of them."""
    texts = [" ".join(f"w{i * k % 9973}" for i in range(9000)) + ". End, end" for k in (1, 2, 2, 3)]
    langs = ["en", "en", "de", "en"]
    for length in (1, 2, 3):
        packed = [module._counted(pa.array(langs[a:b]), pa.array(texts[a:b]), length, None) for a, b in ((0, 2), (2, 4))]
        assert all(len(p) <= module.GROUPS + 1 for p in packed)
        table, found, wanted = pa.Table.from_batches(packed), {}, Counter()
        for part in set(table["part"].to_pylist()):
            group = table.filter(pc.equal(table["part"], part))
            found |= {(r["lang"], r["phrase"]): r["n"] for r in module._summed(group, 2).to_pylist()}
        for text, lang in zip(texts, langs, strict=True):
            for piece in re.split("[.,]", text.lower()):
                words = piece.split()
                wanted.update((lang, " ".join(words[i : i + length])) for i in range(len(words) - length + 1))
                wanted[lang, ""] += len(words) if length == 1 else 0
        assert found == {k: n for k, n in wanted.items() if n >= 2}


def test_no_task_orders_all_phrases_of_a_language(spark):
    rows = [("en", f"a b{i}", 10 + i % 7, i % 50) for i in range(1000)]
    best = module.top_collocations(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 30)
    found = [(r["score"], r["a"], r["phrase"]) for r in best.orderBy("rank").collect()]
    assert found == [(s, a, p) for _, p, a, s in sorted(rows, key=lambda r: (-r[3], -r[2], r[1]))[:30]]
    assert best._jdf.queryExecution().optimizedPlan().toString().count("Window [row_number()") == 2
