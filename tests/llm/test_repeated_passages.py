"""Removed passages against a brute-force search over all windows."""

import hashlib
import random
import re

from almanac.llm.repeated_passages import repeated_passages


def brute_force(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for k in range(len(own) - window + 1):
            if first[tuple(own[k : k + window])] < i:
                gone |= set(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(own) if k not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def result(df):
    rows = df.collect()
    assert all(sum(s["to"] - s["from"] for s in r["removed"]) == r["n_removed"] for r in rows)
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}


def test_matches_brute_force(documents):
    # Made-up texts: random words with passages, copies and repeated words planted in them.
    rng = random.Random(3)
    prose = lambda n: [rng.choice("ab cd éü ef gh ij kl mn op".split()) + str(rng.randrange(40)) for _ in range(n)]
    passage, rows = prose(70), []
    for i in range(60):
        own = prose(rng.choice([0, 3, 49, 50, 51, 200]))
        if i % 3 == 0:
            cut = rng.randrange(len(own) + 1)
            own[cut:cut] = passage[rng.randrange(15) :]
        if i % 7 == 0:
            own += ["same"] * rng.choice([40, 60, 120])
        rows.append((i * 3, rng.choice([" ", "\n", "\t  "]).join(own)))
    rows += [(500, rows[12][1]), (501, rows[12][1]), (502, ""), (503, None), (504, " \n "), (505, "x" * 40000), (506, "w " * 30000)]
    rng.shuffle(rows)
    assert result(repeated_passages(documents(rows))) == brute_force(rows, 50)


def test_shorter_windows(documents):
    rows = [(1, "a b c d e f g h"), (2, "x c d e f g y"), (3, "c d e f"), (4, "A B C D E F G H")]
    assert result(repeated_passages(documents(rows), 5)) == brute_force(rows, 5)


def test_empty_table(documents):
    assert repeated_passages(documents([])).collect() == []


def test_repeated_rows_and_ids(documents):
    own, other = "a b c d e f g h", "p q r s t u v w"
    rows = [(1, own), (2, "x c d e f g y"), (2, "x c d e f g y"), (2, "z q r s t u z"), (2, other), (3, other), (None, own)]
    found = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in repeated_passages(documents(rows), 5).collect())
    assert found == [(0, 8, 0), (1, 8, 0), (2, 7, 0), (2, 7, 5), (2, 7, 5), (2, 8, 0), (3, 8, 8)]
