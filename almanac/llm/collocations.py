"""Phrases whose words stand together more often than their parts would suggest.

Phrases are counted length by length. Each task counts slices of text by word number, and a
phrase of n words is counted only where both phrases of n - 1 words in it may be frequent.
That is looked up in a bit table of fixed size: it never misses a frequent phrase, and
once it fills up, more phrases are counted than needed but none is lost.

Most phrases are rare, so the counts of a slice outnumber the frequent phrases many times.
They move packed, one row for each group of phrases with similar hashes, and each group is
summed in one go.

The counts then meet as sorted streams. In prefix order a phrase stands beside the phrase
without its last word, in suffix order beside the one without its first; sort-merge joins
walk both in step and carry the counts of all left and right parts, and of extensions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.staging import staged
from almanac.llm.words import BASE, mixed, slices, split_words, text_bytes

ship_with_tasks(__name__)

PIECE_ENDS, SPACES = tuple(b".,;:!?\n\x0b\x0c\r"), (9, 32)
UNDETERMINED = "und"
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# Bits of the table of frequent phrases (8 MB).
TABLE_BITS = 1 << 26

# Groups in which counts are summed. One holds about 60 KB of counts for each GB of text.
GROUPS = 1 << 10


def _phrase_hashes(langs: np.ndarray, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """64-bit hash of the phrase of ``length`` words at each of ``at``."""
    hashes = langs
    for k in range(length):
        hashes = mixed(hashes * np.uint64(BASE) + words[at + k])
    return hashes


def _places(langs: np.ndarray, words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Bit of the phrase of ``length`` words at each of ``at``."""
    return _phrase_hashes(langs, words, at, length) % np.uint64(TABLE_BITS)


def _language_codes(langs: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(x.encode()) for x in langs.to_pylist()], np.uint64)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal keys as equal numbers from 0, and how many there are."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy(), len(encoded.dictionary)


def _cells(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``data`` between neighbouring ``edges``, without copying them."""
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).cast(pa.binary())


PACKED = "part int, phrases binary, sizes binary, counts binary"


def _packed(phrases: pa.Array, counts: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """One row for each of ``groups``, which are in order, with its phrases and their counts."""
    edges = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
    data, heads = text_bytes(phrases)
    numbers = [_cells(x.astype(np.uint32).view(np.uint8), edges * 4) for x in (np.diff(heads), counts)]
    return pa.RecordBatch.from_arrays([pa.array(groups[edges[:-1]].astype(np.int32)), _cells(data, heads[edges]), *numbers], ["part", "phrases", "sizes", "counts"])


def _summed(packed: pa.Table, least: int) -> pa.Table:
    """The phrases of a group that stand ``least`` times in all, and the totals of languages."""
    data, sizes, counts = (b"".join(packed[name].to_pylist()) for name in ("phrases", "sizes", "counts"))
    heads = np.concatenate([[0], np.cumsum(np.frombuffer(sizes, np.uint32), dtype=np.int64)])
    encoded = pa.LargeStringArray.from_buffers(len(heads) - 1, pa.py_buffer(heads), pa.py_buffer(data)).dictionary_encode()
    # Sums of whole numbers below 2 ** 53 are exact.
    n = np.bincount(encoded.indices.to_numpy(), np.frombuffer(counts, np.uint32)).astype(np.int64)
    total = pc.starts_with(encoded.dictionary, "\n").to_numpy(zero_copy_only=False)
    kept = np.flatnonzero((n >= least) | total)
    named = pc.split_pattern(encoded.dictionary.take(pa.array(kept)), "\n", max_splits=1).flatten().cast(pa.string())
    return pa.table({"lang": named[1::2], "phrase": named[::2], "n": n[kept]})


def _counted(langs: pa.Array, texts: pa.Array, length: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    """Packed counts of the phrases of ``length`` words in the texts, and for single words each
    language's total. A phrase is followed by a line end, which none contains, and its language."""
    data, heads = text_bytes(texts)
    lower = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(heads), pa.py_buffer(LOWER[data]))
    words = split_words(lower, (*PIECE_ENDS, *SPACES))
    sizes = words.ends - words.starts
    table = np.zeros(256, bool)
    table[list(PIECE_ENDS)] = True
    of_text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    piece = np.searchsorted(np.flatnonzero(table[words.data]), words.starts)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts] = 1
    inside[words.ends] -= 1  # no two words end at the same place
    letters = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    column = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters)))
    column = column.dictionary_encode()
    ids, spelled = column.indices.to_numpy(), column.dictionary
    encoded = langs.cast(pa.large_string()).dictionary_encode()
    lang, codes = encoded.indices.to_numpy()[of_text], _language_codes(encoded.dictionary)

    at = np.arange(max(0, len(ids) - length + 1))
    last = at + length - 1
    at = at[(of_text[at] == of_text[last]) & (piece[at] == piece[last])]
    if frequent is not None:
        for shift in (0, 1):
            bits = _places(codes[lang[at]], words.hashes, at + shift, length - 1)
            at = at[(frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1]
    key, top = lang[at].astype(np.int64), len(encoded.dictionary)
    for k in range(length):
        if top * max(1, len(spelled)) >= 1 << 62:
            key, top = _numbered(key)
            key = key.astype(np.int64)
        key, top = key * len(spelled) + ids[at + k], top * len(spelled)
    number, distinct = _numbered(key)
    one, n = np.zeros(distinct, np.int64), np.bincount(number, minlength=distinct)
    one[number] = at
    group = (_phrase_hashes(codes[lang[one]], words.hashes, one, length) >> np.uint64(32)).astype(np.int64) % GROUPS
    order = np.argsort(group.astype(np.uint16), kind="stable")
    one, n, group = one[order], n[order], group[order]
    phrases = pc.binary_join_element_wise(*[spelled.take(pa.array(ids[one + k])) for k in range(length)], pa.scalar(" ", pa.large_string()))
    phrases = pc.binary_join_element_wise(phrases, encoded.dictionary.take(pa.array(lang[one])), pa.scalar("\n", pa.large_string()))
    if length == 1:
        totals = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), encoded.dictionary, pa.scalar("\n", pa.large_string()))
        phrases, group = pa.concat_arrays([phrases, totals]), np.append(group, np.full(len(totals), GROUPS))
        n = np.append(n, np.bincount(lang, minlength=len(totals)))
    return _packed(phrases, n, group)


def count_phrases(docs: DataFrame, length: int, least: int, frequent: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``length`` words that stand ``least`` times in ``docs`` (lang, text).

    Returns lang, phrase and n. With a length of 1, the empty phrase has each language's
    number of words. ``frequent`` is the table of the phrases one word shorter.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield _counted(part["lang"], part["text"], length, frequent)

    def total(packed: pa.Table) -> pa.Table:
        return _summed(packed, least)

    counted = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text").mapInArrow(count, PACKED)
    return counted.groupBy("part").applyInArrow(total, "lang string, phrase string, n bigint")


def phrase_table(phrases: DataFrame, length: int) -> np.ndarray:
    """A table with the bits of all ``phrases`` set; its size doesn't grow with them."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch["phrase"], (32,)).hashes
            places = _places(_language_codes(batch["lang"]), words, np.arange(len(batch)) * length, length)
            yield pa.RecordBatch.from_arrays([pa.array((places >> np.uint64(5)).astype(np.int64)), pa.array(1 << (places & np.uint64(31)).astype(np.int64))], ["at", "bits"])

    found = phrases.where("phrase <> ''").select("lang", "phrase").mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 32, "<u4")
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def _number(column: Column | str) -> Column:
    return F.col(column).cast("decimal(15,0)") if isinstance(column, str) else column.cast("decimal(15,0)")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: float = 0.5) -> DataFrame:
    """Score every phrase of 2 to ``longest`` words in ``docs`` (lang, text), language by language.

    Texts are lower-cased (A-Z only) and cut into pieces at punctuation and line ends; no
    phrase crosses a piece. A phrase needs ``least`` places. Its score is the lowest, over
    the ways to cut it in two, of 1,000,000 a² / (l r), rounded down: a, l and r count the
    places of the phrase and of both parts. A phrase goes if one longer phrase around it
    has at least the share ``covered`` of its places. Null texts are empty, null languages
    count as "und", repeated rows count each, and other columns are ignored.

    Returns lang, phrase, a, l, r, n (words of the language) and score.
    """
    levels, frequent = [], None
    for length in range(1, longest + 1):
        levels.append(staged(count_phrases(docs, length, least, frequent), f"phrases-of-{length}"))
        frequent = phrase_table(levels[-1], length) if length < longest else None
    none = F.array().cast("array<bigint>")
    shorter = levels[0].where("phrase <> ''").select("lang", "phrase", "n", none.alias("lefts"), none.alias("rights"))
    head, tail = F.regexp_replace("phrase", " [^ ]*$", ""), F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    scored = []
    for level in levels[1:]:
        before = shorter.select("lang", F.col("phrase").alias("head"), F.concat("lefts", F.array("n")).alias("lefts"))
        after = shorter.select("lang", F.col("phrase").alias("tail"), F.concat(F.array("n"), "rights").alias("rights"))
        in_order = level.select("lang", "phrase", "n", head.alias("head"), tail.alias("tail"))
        joined = in_order.join(before.hint("merge"), ["lang", "head"]).join(after.hint("merge"), ["lang", "tail"])
        shorter = staged(joined.select("lang", "phrase", "n", "lefts", "rights", "head", "tail"), "phrase-parts")
        scored.append(shorter)
    phrases = reduce(DataFrame.unionByName, scored)
    # The longest phrase around another is never more frequent than one with a single word more.
    around = phrases.select("lang", F.explode(F.array("head", "tail")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = phrases.join(around.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("n") * covered, F.lit(True)))
    score = lambda l, r: F.call_function("div", _number("n") * _number("n") * F.lit(1_000_000).cast("decimal(7,0)"), _number(l) * _number(r))
    cuts = F.transform(F.arrays_zip("lefts", "rights"), lambda x, k: F.struct(score(x["lefts"], x["rights"]).alias("score"), k.alias("k"), x["lefts"].alias("l"), x["rights"].alias("r")))
    totals = levels[0].where("phrase = ''").select("lang", F.col("n").alias("words"))
    return left.withColumn("cut", F.array_min(cuts)).join(totals, "lang").select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")


def top_collocations(found: DataFrame, first: int) -> DataFrame:
    """The ``first`` phrases of each language by score, then places, then spelling, with their rank.

    The best of each language are among the best of its parts, so no task orders all phrases
    of a common language.
    """

    def best(rows: DataFrame, *parts: Column) -> DataFrame:
        order = Window.partitionBy("lang", *parts).orderBy(F.desc("score"), F.desc("a"), "phrase")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)

    return best(best(found, F.pmod(F.xxhash64("phrase"), F.lit(64))))
