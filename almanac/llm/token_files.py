"""Token ids of documents in Parquet files made for selective reads.

One row holds one document, in doc_id order over all files. The ids are a list column with
dictionary encoding, the other columns are delta-encoded numbers, row groups and pages have
a set size, and Parquet's page index lets a reader skip to the documents it wants or read
their metadata without the ids.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.words import Words, slices, split_words

ship_with_tasks(__name__)

# Text that goes into one file; its tokens take about half as many bytes.
FILE_TEXT_BYTES = 64 << 20

WRITER = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}


class WordTokens:
    """Token ids of words, each distinct word encoded once.

    No token of the vocabulary crosses white space, so the ids of a text are those of its
    words. If the vocabulary marks word ends, it does so after every run of letters and of
    punctuation. Words are told apart by a 64-bit hash.
    """

    def __init__(self, tokenizer, end_id: int):
        self.tokenizer = tokenizer
        special = next((t for t in tokenizer.get_added_tokens_decoder().items() if t[1].special), None)
        self.break_id, self.break_text = (special[0], special[1].content) if special else (None, None)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self.closing = np.zeros(tokenizer.get_vocab_size(), bool)  # tokens that end a run of letters or punctuation
        if suffix:
            self.closing[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.array([end_id], np.int32)

    def _encode_joined(self, words: list[str], some: list[int], separator: str) -> Iterator[tuple[list[int], np.ndarray]]:
        """Ids of ``some`` of the words, many at a time in one text."""
        groups = [some[at : at + 256] for at in range(0, len(some), 256)]
        for at in range(0, len(groups), 64):
            joined = [separator.join(words[i] for i in group) for group in groups[at : at + 64]]
            encoded = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
            for group, found in zip(groups[at : at + 64], encoded, strict=True):
                yield group, np.array(found.ids, np.int32)

    @staticmethod
    def _runs(word: str) -> int:
        """1 for letters, 2 for letters with punctuation after them, 0 for any other word."""
        stem = word.rstrip(string.punctuation)
        return (1 if stem == word else 2) if stem.isalpha() else 0

    def _encode(self, words: list[str]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """The order in which the words were encoded, their ids, and how many each has."""
        order, ids, lengths, others = [], [], [], []
        runs_of = [self._runs(w) for w in words] if self.closing.any() else []
        for runs in (1, 2):
            for group, found in self._encode_joined(words, [i for i, n in enumerate(runs_of) if n == runs], " "):
                ends = np.flatnonzero(self.closing[found]) + 1
                # Each run has a closing token at least, so with as many as runs each has one.
                if len(ends) == runs * len(group):
                    order += group
                    ids.append(found)
                    lengths.append(np.diff(ends[runs - 1 :: runs], prepend=0))
                else:
                    others += group
        done = {*order, *others}
        others += [i for i in range(len(words)) if i not in done]
        plain = [i for i in others if self.break_text and self.break_text not in words[i]]
        for group, found in self._encode_joined(words, plain, self.break_text):
            breaks = np.flatnonzero(found == self.break_id)
            order += group
            ids.append(np.delete(found, breaks))
            lengths.append(np.diff(breaks, prepend=-1, append=len(found)) - 1)
        done = {*order}
        for i in others:
            if i not in done:
                order.append(i)
                ids.append(np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.int32))
                lengths.append(np.array([len(ids[-1])]))
        return order, np.concatenate(ids), np.concatenate(lengths)

    def learn(self, words: Words) -> None:
        hashes, where = np.unique(words.hashes, return_index=True)
        at = np.searchsorted(self.hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == hashes[inside]
        hashes, where = hashes[~known], where[~known]
        if not len(hashes):
            return
        raw = words.data.tobytes()
        new = [raw[a:b].decode() for a, b in zip(words.starts[where].tolist(), words.ends[where].tolist(), strict=True)]
        encoded, ids, lengths = self._encode(new)
        starts = len(self.ids) + np.cumsum(lengths) - lengths
        self.ids = np.concatenate([self.ids, ids])
        order = np.argsort(merged := np.concatenate([self.hashes, hashes[encoded]]), kind="stable")
        self.hashes = merged[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, the end id after each, and where each text's ids begin."""
        words = split_words(texts)
        self.learn(words)
        at = np.searchsorted(self.hashes, words.hashes)
        starts = np.insert(self.starts[at], words.first[1:], 0)
        lengths = np.insert(self.lengths[at], words.first[1:], 1)
        heads = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(heads[-1]) + np.repeat(starts - heads[:-1], lengths)]
        return ids, heads[words.first + np.arange(len(words.first))]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to a new folder ``path``.

    ``end_id`` follows the ids of each document. Null and empty texts hold only that. Null
    doc_ids come first, and rows that repeat a doc_id follow each other. Columns: doc_id,
    tokens, n_tokens, part (number of the file) and part_start (ids before it in its file).
    """
    vocabulary = Path(tokenizer_file).read_text()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use all cores already
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        known, part, before = WordTokens(tokenizer, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", 2 << 20):
                ids, heads = known.encode(rows["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.ListArray.from_arrays(heads.astype(np.int32), pa.array(ids)),
                        pa.array(np.diff(heads)),
                        pa.array(np.full(len(rows), part, np.int32)),
                        pa.array(heads[:-1] + before),
                    ],
                    ["doc_id", "tokens", "n_tokens", "part", "part_start"],
                )
                before += int(heads[-1])

    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ordered = docs.select("doc_id", "text").repartitionByRange(1 + size // FILE_TEXT_BYTES, "doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id bigint, tokens array<int>, n_tokens bigint, part int, part_start bigint")
    encoded.write.options(**WRITER).parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """The documents in ``path``: doc_id, start (ids of all documents before it), n_tokens
    and tokens. Columns that aren't selected aren't read."""
    files = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per file.
    return files.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def ids_checksum(tokens):
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zlib

        for batch in batches:
            ids, heads = batch.values.to_numpy().astype("<u4"), batch.offsets.to_numpy()
            yield pa.array([zlib.crc32(ids[a:b]) for a, b in zip(heads[:-1], heads[1:], strict=True)], pa.int64())

    return checksum(tokens)
