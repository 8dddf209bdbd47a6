"""Language of texts and of the spans within them.

The scripts of a word's letters narrow the languages it can be in; letter-trigram
frequencies score the word in each of them; and the best sequence of languages, with a
penalty for every switch, labels the words of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.words import slices, text_bytes

ship_with_tasks(__name__)

UNDETERMINED = "und"

# First code points of the script ranges told apart; a range ends where the next begins.
SCRIPTS = {
    "latin": 0x0000, "greek": 0x0370, "cyrillic": 0x0400, "armenian": 0x0530, "hebrew": 0x0590, "arabic": 0x0600,
    "indic": 0x0900, "thai": 0x0E00, "tibetan": 0x0F00, "georgian": 0x10A0, "hangul jamo": 0x1100, "ethiopic": 0x1200,
    "khmer": 0x1780, "latin extended": 0x1E00, "greek extended": 0x1F00, "kana": 0x3040, "han": 0x3400, "hangul": 0xAC00, "other": 0xD7B0,
}

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
# A language can use a script that makes up this share of its letters in the sample.
SCRIPT_SHARE = 0.01


class LanguageModel(NamedTuple):
    languages: list[str]
    trigrams: np.ndarray  # log frequency by trigram bucket and language
    scripts: np.ndarray  # by script and language: can the language use it?


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its lower-case letter, 0 for all that is no letter; its script."""
    lower = np.zeros(0x110000, np.uint32)
    for first, last in ((0, 0xD800), (0xE000, 0x323B0)):
        for c in range(first, last):
            if chr(c).isalpha():
                lower[c] = ord(chr(c).lower()[0])
    script = np.searchsorted(list(SCRIPTS.values()), np.arange(0x110000), "right").astype(np.uint8) - 1
    names = list(SCRIPTS)
    script[script == names.index("latin extended")] = names.index("latin")
    script[script == names.index("greek extended")] = names.index("greek")
    return lower, script


class _Letters(NamedTuple):
    bucket: np.ndarray  # trigram bucket at each code point
    starts: np.ndarray  # first letter of each word
    ends: np.ndarray
    script: np.ndarray  # of each word's first letter
    first: np.ndarray  # index of each text's first word, and the number of words


def _words(texts: pa.Array, lower: np.ndarray, script: np.ndarray) -> _Letters:
    data, offsets = text_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # each text's first code point
    low = lower[points]
    inside = low > 0
    edge = np.zeros(len(low) + 1, bool)
    edge[heads] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    before, after = np.roll(low, 1), np.roll(low, -1)
    before[starts], after[ends - 1] = 0, 0
    mix = (before * np.uint32(0x85EBCA6B)) ^ (low * np.uint32(0xC2B2AE35)) ^ (after * np.uint32(0x27D4EB2F))
    bucket = ((mix * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int32)
    return _Letters(bucket, starts, ends, script[points[starts]] if len(starts) else starts, np.searchsorted(starts, heads))


def train_languages(labelled: DataFrame, max_texts: int = 20_000) -> LanguageModel:
    """Count letter trigrams and scripts per language over ``labelled`` (text, lang).

    At most about ``max_texts`` rows are read, chosen by a hash of their text; rows without
    text or language teach nothing. The model holds one number per bucket and language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_texts / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower, script = _letters()
        for batch in batches:
            for part in slices(batch, "text"):
                words = _words(part["text"], lower, script)
                names = part["lang"].dictionary_encode()
                of_text = names.indices.to_numpy(zero_copy_only=False)
                of_word = np.repeat(of_text, np.diff(words.first))
                grams = words.ends - words.starts
                at = np.arange(grams.sum()) + np.repeat(words.starts - np.concatenate([[0], np.cumsum(grams)[:-1]]), grams)
                kinds = BUCKETS + len(SCRIPTS)
                seen = np.bincount(
                    np.concatenate([np.repeat(of_word, grams) * kinds + words.bucket[at], of_word * kinds + BUCKETS + words.script]).astype(np.int64)
                )
                some = np.flatnonzero(seen)
                lang = names.dictionary.take(pa.array(some // kinds))
                yield pa.RecordBatch.from_arrays([lang, pa.array((some % kinds).astype(np.int32)), pa.array(seen[some])], ["lang", "feature", "n"])

    counts = chosen.mapInArrow(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    index = {name: i for i, name in enumerate(names)}
    table[counts["feature"].to_numpy(), [index[x] for x in counts["lang"].to_pylist()]] = counts["n"].to_numpy()
    grams, scripts = table[:BUCKETS] + 0.1, table[BUCKETS:]
    return LanguageModel(names, np.log(grams / grams.sum(0)).astype(np.float32), scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(0)))


def _best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path of its text, all texts step by step."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin, length = first[:-1][order], counts[order]
    active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")  # texts longer than each step
    came_from = np.zeros(scores.shape, np.uint8)
    total = np.zeros((len(length), scores.shape[1]), np.float32)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for step, n in enumerate(active):
        rows, now = begin[:n] + step, total[:n]
        best = now.argmax(1)
        switched = now[np.arange(n), best][:, None] - penalty
        came_from[rows] = np.where(now >= switched, own, best[:, None])
        total[:n] = np.maximum(now, switched) + scores[rows]
    path = np.zeros(len(scores), np.uint8)
    state = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = begin[:n] + step
        path[rows] = state[:n]
        state[:n] = came_from[rows, state[:n]]
    return path


RESULT = "struct<lang:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"


def detect_languages(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Language of each text as a struct: lang, score and spans.

    ``lang`` is the language that holds most letters, ``score`` its share of them, and
    ``spans`` the stretches of one language in order, as character positions of their first
    letter and of the end of their last word. Letters of a script that no language uses lower
    the score: they count in the whole but for no language, so a text in such a script alone
    gets some language with score 0. A text that is null or has no letter is
    ``und`` with score 0 and no spans, as is every text if the model has no language.
    """
    languages = pa.array([*model.languages, UNDETERMINED])

    @F.arrow_udf(RESULT)
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lower, script = _letters()
        # A script that no language uses leaves all of them as candidates.
        barred = np.where(model.scripts | ~model.scripts.any(1, keepdims=True), 0, -1e6).astype(np.float32)
        for batch in batches:
            done = [one(part["text"], lower, script, barred) for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text")]
            yield pa.concat_arrays(done) if done else pa.array([], type=SPANNED)

    def one(texts: pa.Array, lower: np.ndarray, script: np.ndarray, barred: np.ndarray) -> pa.Array:
        words, n, k = _words(texts, lower, script), len(texts), len(model.languages)
        if not k or not len(words.starts):
            none = pa.ListArray.from_arrays(np.zeros(n + 1, np.int32), pa.array([], type=SPANNED.field("spans").type.value_type))
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * n), pa.array(np.zeros(n)), none], fields=list(SPANNED))
        # Rows of the trigram table are summed over each word, a few million letters at most.
        scores = np.empty((len(words.starts), k), np.float32)
        gaps = np.stack([words.starts, words.ends], 1).ravel()
        for lang in range(k):
            column = np.append(model.trigrams[:, lang][words.bucket], np.float32(0))
            scores[:, lang] = np.add.reduceat(column, gaps)[::2]
        path = _best_path(scores + barred[words.script], words.first, penalty)
        of_text = np.repeat(np.arange(n), np.diff(words.first))
        length = words.ends - words.starts
        letters = np.bincount(of_text * k + path, length, n * k).reshape(n, k)
        known = np.bincount(of_text * k + path, length * model.scripts.any(1)[words.script], n * k).reshape(n, k)
        whole = letters.sum(1)
        lang = np.where(whole > 0, np.where(known.any(1), known.argmax(1), letters.argmax(1)), k)
        score = known.max(1) / np.maximum(1, whole)
        opens = np.ones(len(path), bool)
        opens[1:] = (path[1:] != path[:-1]) | (of_text[1:] != of_text[:-1])
        head = np.flatnonzero(opens)
        tail = np.append(head[1:], len(path)) - 1
        zero = _starts(texts)[of_text[head]]
        spans = pa.StructArray.from_arrays(
            [pa.array((words.starts[head] - zero).astype(np.int32)), pa.array((words.ends[tail] - zero).astype(np.int32)), languages.take(pa.array(path[head]))],
            fields=list(SPANNED.field("spans").type.value_type),
        )
        lists = pa.ListArray.from_arrays(np.searchsorted(head, words.first).astype(np.int32), spans)
        return pa.StructArray.from_arrays([languages.take(pa.array(lang)), pa.array(score), lists], fields=list(SPANNED))

    return detect(text)


def _starts(texts: pa.Array) -> np.ndarray:
    """Position of each text's first character in all characters together."""
    data, offsets = text_bytes(texts)
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets[:-1]]


SPANNED = pa.struct(
    [
        ("lang", pa.string()),
        ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))),
    ]
)
