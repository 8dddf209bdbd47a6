"""Licence findings: phrases against a plain scan, and the rules on sentences made up for the test."""

import re

import pytest

from almanac.llm import queries
from almanac.llm.licenses import PHRASES, find_licenses, license_rules

RULES = license_rules()


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_of_stored_documents(spark, data_dir, scale):
    texts = {r["doc_id"]: r["text"] for r in queries.documents(spark, f"{data_dir}/{scale}").collect()}
    found = queries.licenses(spark, f"{data_dir}/{scale}").collect()
    assert len(found) >= len(texts)
    for r in found:
        assert tuple(r)[1:6] == expected(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and (r["score"] > 0) == bool(r["labels"])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
        ("under CC BY-NC-SA 4.0", ["cc-by-nc-sa", "cc-by"]),
        ("https://creativecommons.org/licenses/by-nd/4.0/", ["cc-by-nd"]),
        ("the GNU Lesser General Public License v2.1", ["lgpl-2.1", "gpl"]),
        ("the GNU General Public License, version 3", ["gpl-3.0", "gpl"]),
        ("Released under the MIT License", ["mit"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
        ("MPL? Mozilla Public License 1.1 or later; Expat License", ["mpl-1.1", "mit"]),
        ("Er kam mit Lizenz und Apache Hubschraubern", []),
        ("driving license required, copyright law explained", []),
        ("ccc by all rights reserve d", []),
        ("", []),
        (None, []),
    ],
)
def test_rules(text, labels):
    assert [rule.label for _, _, rule in find_licenses(text, RULES)[1]] == labels


def test_repeats_in_a_very_long_text():
    text = "É Cc-By all RIGHTS reserved. " * 50_000
    n, found = find_licenses(text, RULES)
    assert (n, len(found)) == (300_000, 150_000)  # "cc by" is a name and a phrase
    assert expected(text)[1] == sum(rule.kind == "phrase" for *_, rule in found) == 100_000
    assert max(word for word, _, rule in found if rule.kind == "phrase") == expected(text)[3]
