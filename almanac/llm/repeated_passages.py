"""Passages that an earlier document already holds.

A window is a fixed number of consecutive words. Every window of every document gets a
Rabin-Karp hash; windows whose hash occurs in several documents are counted in Spark, and
those that a document with a smaller doc_id also has are merged into the longest intervals
to remove.

Most windows occur once. To leave them at home, each window is first represented by its
anchor, the five-word shingle with the smallest hash inside it: equal windows have equal
anchors, and some twenty neighbouring windows share one. Only windows whose anchor occurs
in several documents take part in the count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.staging import staged
from almanac.llm.words import Words, compressed, decompressed, shingles, slices, sliding_minimum, split_words, window_hashes

ship_with_tasks(__name__)

ANCHOR_WORDS = 5


def _anchors(words: Words, window: int) -> np.ndarray:
    """The anchor of each window, in the order of ``window_hashes``."""
    grams, first = shingles(words, ANCHOR_WORDS)
    if len(grams) < window:
        grams = np.concatenate([grams, np.zeros(window, np.uint64)])
    width = window - ANCHOR_WORDS + 1
    n = np.maximum(0, np.diff(words.first) - window + 1)
    at = np.arange(n.sum()) + np.repeat(first[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
    return sliding_minimum(grams, width)[at]


def _kept_digest(words: Words, text: int, kept: np.ndarray | None = None) -> str:
    """SHA-256 of a text's kept words, joined by one space."""
    rows = slice(words.first[text], words.first[text + 1])
    starts, ends = words.starts[rows], words.ends[rows]
    if kept is not None:
        starts, ends = starts[kept], ends[kept]
    if not len(starts):
        return hashlib.sha256(b"").hexdigest()
    # Each word goes with the byte after it, which becomes the space.
    lengths = ends - starts + 1
    heads = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(heads[-1]) + np.repeat(starts - heads[:-1], lengths)
    joined = words.data[np.minimum(at, len(words.data) - 1)]
    joined[heads[1:] - 1] = 32
    return hashlib.sha256(joined[:-1].tobytes()).hexdigest()


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words of each row of ``docs`` (doc_id, text) that repeat an earlier document.

    A word is removed if a window of ``window`` words covers it that also starts in a
    document with a smaller doc_id. Returns doc_id, n_words, n_removed, removed (the longest
    runs of removed words, as from and to positions) and kept_sha256 (of the kept words
    joined by one space). Null and empty texts have no words; texts shorter than a window
    stay whole, as do rows without doc_id. Rows that repeat a doc_id give a row each and don't
    count as each other's earlier document.
    Windows are judged on the input, so a word can go though its earlier twin goes as well.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                anchors = _anchors(words, window)
                n = np.maximum(0, np.diff(words.first) - window + 1)
                own = [np.unique(x).view(np.int64) for x in np.split(anchors, np.cumsum(n)[:-1])]
                digests = [_kept_digest(words, i) for i in range(len(part))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_id"], pa.array(np.diff(words.first)), pa.array(digests), pa.array(own, pa.list_(pa.int64()))],
                    ["doc_id", "text_id", "n_words", "words_sha256", "anchors"],
                )

    # Tells apart the texts of rows that share a doc_id.
    text_id = F.xxhash64("text").alias("text_id")
    row = ["doc_id", "text_id"]
    outlines = staged(
        docs.select("doc_id", text_id, "text").mapInArrow(outline, "doc_id bigint, text_id bigint, n_words bigint, words_sha256 string, anchors array<bigint>"),
        "passage-outlines",
    )
    # All copies of a text but the first repeat it whole, so only the first is compared.
    firsts = staged(
        outlines.groupBy("words_sha256").agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("text_id", "anchors"), "doc_id").alias("first")).select(
            "words_sha256", "first_id", "first.*"
        ),
        "passage-firsts",
    )
    anchors = firsts.select(F.col("first_id").alias("doc_id"), "text_id", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    suspects = anchors.join(staged(shared, "shared-anchors"), "anchor").groupBy(*row).agg(F.collect_list("anchor").alias("anchors"))

    def suspect_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in decompressed(batch, "packed"):
                words = split_words(texts)
                high, low, first = window_hashes(words, window)
                anchors = _anchors(words, window).view(np.int64)
                marked = np.zeros(len(anchors), bool)
                for i, wanted in enumerate(part["anchors"]):
                    rows = slice(first[i], first[i + 1])
                    marked[rows] = np.isin(anchors[rows], wanted.values.to_numpy())
                at = np.flatnonzero(marked)
                text = np.searchsorted(first, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        *[part[c].take(pa.array(text)) for c in row],
                        pa.array((at - first[text]).astype(np.int32)),
                        pa.array(high[at].view(np.int64)),
                        pa.array(low[at].view(np.int64)),
                    ],
                    [*row, "start", "high", "low"],
                )

    packed = docs.select("doc_id", text_id, compressed(F.col("text")).alias("packed"))
    windows = staged(
        packed.join(suspects, row).mapInArrow(suspect_windows, "doc_id bigint, text_id bigint, start int, high bigint, low bigint"), "passage-windows"
    )
    counted = windows.groupBy("high", "low").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    repeated = staged(counted.where("first_id < last_id").drop("last_id"), "repeated-windows")
    starts = windows.join(repeated, ["high", "low"]).where("doc_id > first_id").groupBy(*row).agg(F.collect_list("start").alias("starts"))

    def removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in decompressed(batch, "packed"):
                words = split_words(texts)
                n_removed, removed, digests = [], [], []
                for i, starts in enumerate(part["starts"]):
                    starts = starts.values.to_numpy()
                    edges = np.zeros(words.first[i + 1] - words.first[i] + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    kept = np.cumsum(edges)[:-1] == 0
                    turns = np.flatnonzero(np.diff(np.concatenate([[True], kept, [True]]).astype(np.int8)))
                    removed.append([{"from": a, "to": b} for a, b in turns.reshape(-1, 2).tolist()])
                    n_removed.append(int((~kept).sum()))
                    digests.append(_kept_digest(words, i, kept))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_id"], pa.array(n_removed, pa.int64()), pa.array(removed, SPANS), pa.array(digests)],
                    [*row, "some_removed", "spans", "some_sha256"],
                )

    changed = packed.join(starts, row).mapInArrow(
        removals, "doc_id bigint, text_id bigint, some_removed bigint, spans array<struct<from:bigint,to:bigint>>, some_sha256 string"
    )
    whole = (F.col("doc_id") > F.col("first_id")) & (F.col("n_words") >= window)
    all_words = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("n_words").alias("to")))
    return (
        outlines.drop("anchors", "text_id")
        .join(firsts.drop("anchors"), "words_sha256")
        .join(staged(changed, "passage-removals").dropDuplicates(row), row, "left")
        .select(
            "doc_id",
            "n_words",
            F.when(whole, F.col("n_words")).otherwise(F.coalesce("some_removed", F.lit(0))).alias("n_removed"),
            F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("some_sha256", "words_sha256")).alias("kept_sha256"),
            F.when(whole, all_words).otherwise(F.coalesce("spans", F.expr("array()").cast("array<struct<from:bigint,to:bigint>>"))).alias("removed"),
        )
    )


SPANS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
