"""Licences that texts name or quote, by ordered rules.

Texts are brought to lower-case words with single spaces first. Every rule has a keyword,
and its pattern runs only over texts that hold it. Rules come in kinds, from a machine-read
tag down to a bare name; a finding that lies within one of the same or a stronger kind goes,
so that "licensed under the Apache License, version 2.0" counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

# Label, keyword, and the names by which texts call the licence ("v" stands for a version mark).
NAMES = [
    ("0bsd", "bsd", r"(?:0bsd|bsd zero clause|zero clause bsd)"),
    ("afl-3.0", "academic free", r"academic free license(?: v3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: v3)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?v3)?(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)? v1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)? v2(?: 0)?"),
    ("apache-2.0", "asl", r"asl v2(?: 0)?"),
    ("artistic-2.0", "artistic license", r"artistic license(?: v2(?: 0)?)?"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause) bsd|bsd 4 clause"),
    ("bsl-1.0", "boost software", r"boost software license(?: v1(?: 0)?)?"),
    ("busl-1.1", "business source", r"business source license(?: v1 1)?"),
    ("cc0-1.0", "cc0", r"(?:creative commons )?cc0(?: v1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: v[1-4] [05])?"),
    ("cc-by", "commons attribution", r"creative commons attribution(?: v[1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: v[1-4](?: [05])?)?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial(?: v[1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: v[1-4](?: [05])?)?"),
    ("cc-by-nc-nd", "noderiv", r"creative commons attribution noncommercial noderiv(?:ative)?s(?: v[1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: v[1-4](?: [05])?)?"),
    ("cc-by-nc-sa", "sharealike", r"creative commons attribution noncommercial sharealike(?: v[1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: v[1-4](?: [05])?)?"),
    ("cc-by-nd", "noderiv", r"creative commons attribution noderiv(?:ative)?s(?: v[1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: v[1-4](?: [05])?)?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution share ?alike(?: v[1-4] [05])?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: v1(?: 0)?)?"),
    ("cecill-2.1", "cecill", r"cecill(?: license)?(?: v2(?: 1)?)?"),
    ("cpl-1.0", "common public", r"common public license(?: v1(?: 0)?)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: v2(?: 0)?)?"),
    ("elastic-2.0", "elastic license", r"elastic license(?: v2(?: 0)?)?"),
    ("epl-1.0", "eclipse public", r"eclipse public license v1(?: 0)?"),
    ("epl-2.0", "eclipse public", r"eclipse public license v2(?: 0)?"),
    ("eupl-1.2", "european union public", r"european union public licen[cs]e(?: v1 2)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: v1(?: [1-3])?)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public license v2(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public license v3(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v3(?: 0)?"),
    ("isc", "isc license", r"isc license"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public license v2(?: 1)?"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public license v3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v2(?: 1)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v3(?: 0)?"),
    ("lppl-1.3c", "latex project", r"latex project public license(?: v1 3c?)?"),
    ("mit", "mit license", r"mit license"),
    ("mit", "expat license", r"expat license"),
    ("mpl-1.1", "mozilla public", r"mozilla public license v1 1"),
    ("mpl-2.0", "mozilla public", r"mozilla public license(?: v2(?: 0)?)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("odbl-1.0", "open database", r"open database license(?: v1(?: 0)?)?"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: v1 1)?"),
    ("osl-3.0", "open software", r"open software license(?: v3(?: 0)?)?"),
    ("pddl-1.0", "public domain dedication", r"public domain dedication and license"),
    ("postgresql", "postgresql license", r"postgresql license"),
    ("psf-2.0", "python software", r"python software foundation license(?: v2)?"),
    ("sspl-1.0", "server side public", r"server side public license(?: v1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v1 0)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
]

# Sentences of the licences themselves, and links to them.
SENTENCES = [
    ("agpl-3.0", "affero", r"remote network interaction use with the gnu general public license"),
    ("apache-2.0", "apache org", r"(?:www )?apache org licenses license 2 0"),
    ("apache-2.0", "as is basis", r"distributed on an as is basis without warranties or conditions of any kind"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsl-1.0", "machine executable", r"machine executable object code generated by a source language processor"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by [1-4] [05]"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa [1-4] [05]"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("gpl", "free software foundation", r"redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license v2 0"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("zlib", "plainly marked", r"altered source versions must be plainly marked as such"),
    ("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in|in ?to) the public domain"),
]

# Phrases that always count, wherever they stand, and their labels.
PHRASES = [("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved")]

GRANT = r"(?:licensed|released|distributed|available|published|provided|covered|offered) under (?:the )?(?:terms (?:and conditions )?of )?(?:an? |the )?"

# Kinds from strong to weak, each with the confidence of its findings.
CONFIDENCE = {"tag": 1.0, "sentence": 0.95, "grant": 0.9, "name": 0.6, "phrase": 0.5}
KINDS = list(CONFIDENCE)


class Rule(NamedTuple):
    label: str
    kind: str
    keyword: bytes
    pattern: re.Pattern


def _rule(label: str, kind: str, keyword: str, pattern: str) -> Rule:
    version = pattern.replace(" v", " (?:version |v ?)?").replace(" ?v", " ?(?:version |v)?")
    return Rule(label, kind, keyword.encode(), re.compile(rf"(?<![^ ])(?:{version})(?![^ ])".encode()))


def license_rules() -> list[Rule]:
    """All rules in order: tags, sentences, grants, bare names, then the phrases."""
    tags = {label: re.sub("[^0-9a-z]", " ", label) for label, _, _ in NAMES}
    return [
        *(_rule(label, "tag", "spdx", rf"spdx license identifier {words}(?: only| or later)?") for label, words in tags.items()),
        *(_rule(label, "sentence", keyword, pattern) for label, keyword, pattern in SENTENCES),
        *(_rule(label, "grant", keyword, rf"{GRANT}(?:{name})(?: licen[cs]e)?") for label, keyword, name in NAMES),
        *(_rule(label, "name", keyword, name) for label, keyword, name in NAMES),
        *(_rule(label, "phrase", phrase, phrase) for phrase, label in PHRASES),
    ]


# ASCII letters in lower case; other ASCII characters than letters and digits as spaces.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def find_licenses(text: str | None, rules: list[Rule]) -> tuple[int, list[tuple[int, int, Rule]]]:
    """Number of words, and (first word, number of words, rule) of each finding in order."""
    plain = re.sub(rb"  +", b" ", (text or "").encode().translate(PLAIN)).strip()
    holds = {keyword: keyword in plain for keyword in {r.keyword for r in rules}}
    found = [(m.start(), -m.end(), order, rule) for order, rule in enumerate(rules) if holds[rule.keyword] for m in rule.pattern.finditer(plain)]
    kept, reach, word, at = [], [0] * len(KINDS), 0, 0
    for start, end, _, rule in sorted(found, key=lambda f: f[:3]):
        kind = KINDS.index(rule.kind)
        if rule.kind == "phrase" or max(reach[: kind + 1]) < -end:
            word, at = word + plain.count(b" ", at, start), start
            kept.append((word, plain.count(b" ", start, -end) + 1, rule))
        reach[kind] = max(reach[kind], -end)
    return plain.count(b" ") + 1 if plain else 0, kept


FINDINGS = pa.struct(
    [
        ("n_words", pa.int64()),
        ("found", pa.list_(pa.struct([("label", pa.string()), ("kind", pa.string()), ("word", pa.int64()), ("length", pa.int64()), ("score", pa.float64())]))),
    ]
)


def license_findings(text: Column) -> Column:
    """Licences in each text as a struct: its number of words and the findings in order.

    A finding has the label, the kind of rule, the first word (from 0), the number of words
    and a score from 0 to 1. Words are runs of ASCII letters, digits and all characters
    beyond ASCII. The phrases of ``PHRASES`` are always reported, each place; other findings
    only if no finding of the same or a stronger kind holds them. Null counts as empty.
    """

    @F.arrow_udf("struct<n_words:bigint,found:array<struct<label:string,kind:string,word:bigint,length:bigint,score:double>>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rules = license_rules()
        for batch in batches:
            rows = []
            for value in batch:
                n, found = find_licenses(value.as_py(), rules)
                rows.append((n, [(r.label, r.kind, word, length, CONFIDENCE[r.kind]) for word, length, r in found]))
            names = [f.name for f in FINDINGS.field("found").type.value_type]
            yield pa.array([{"n_words": n, "found": [dict(zip(names, f, strict=True)) for f in found]} for n, found in rows], FINDINGS)

    return find(text)
