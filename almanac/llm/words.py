"""Words of whole Arrow text columns and their hashes, computed with numpy.

The functions work on the UTF-8 bytes of many texts at once, so the cost per word is a
few machine operations and memory follows the size of the batch given.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

# White space that separates words: tab to carriage return, and space.
SPACES = (9, 10, 11, 12, 13, 32)

# Bytes hashed at once, and the longest word they may hold. Sums modulo 2 ** 64 can agree for
# different words from about 1,000 bytes up, so longer words get a digest of their own.
BLOCK, LONG = 1 << 18, 128

_rng = np.random.default_rng(20240607)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    hashes: np.ndarray  # 64-bit hash of each word
    first: np.ndarray  # index of each text's first word, and the number of words


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset at which each begins; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts hold about ``limit`` bytes, one row at least."""
    lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    row = 0
    while row < len(batch):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1, modulo 2 ** 64."""
    out = np.full(max(n, 1), base & (2**64 - 1), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


UP, DOWN = powers(BASE, BLOCK + LONG), powers(BASE_INVERSE, BLOCK + LONG)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each range of ``data``; ranges are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    long = ends - starts > LONG
    for row in np.flatnonzero(long):
        word = data[starts[row] : ends[row]].tobytes()
        out[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    rows = np.flatnonzero(~long)
    starts, ends, row = starts[rows], ends[rows], 0
    while row < len(rows):
        at = starts[row]
        stop = max(row + 1, int(np.searchsorted(ends, at + BLOCK, "right")))
        block = data[at : ends[stop - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(BYTE_CODES[block] * DOWN[: len(block)], out=sums[1:])
        a, b = starts[row:stop] - at, ends[row:stop] - at
        out[rows[row:stop]] = mixed((sums[b] - sums[a]) * UP[a] + (b - a).astype(np.uint64))
        row = stop
    return out


def split_words(texts: pa.Array, separators: tuple[int, ...] = SPACES) -> Words:
    """The words of each text: the longest runs of bytes that are no ``separators``."""
    data, offsets = text_bytes(texts)
    table = np.zeros(256, bool)
    table[list(separators)] = True
    inside = ~table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, range_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words of each text, and the index of each
    text's first shingle. A text with fewer words, but any, has one shingle of them all."""
    counts = np.diff(words.first)
    n = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.repeat(words.first[1:], n)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(length, np.uint64)])
    for k in range(length):
        out = out * np.uint64(BASE) + np.where(at + k < last, padded[at + k], np.uint64(0))
    return mixed(out), first


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two Rabin-Karp hashes of each ``length`` consecutive words of a text, and the index
    of each text's first window. Texts with fewer words have none."""
    n = len(words.hashes)
    first = np.concatenate([[0], np.cumsum(np.maximum(0, np.diff(words.first) - length + 1))])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], np.diff(first))
    out = []
    for base in (BASE, BASE * 5 & (2**64 - 1)):
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words.hashes * powers(pow(base, -1, 1 << 64), n), out=sums[1:])
        out.append(mixed((sums[at + length] - sums[at]) * powers(base, n + 1)[at]))
    return out[0], out[1], first


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive numbers."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if width > reach else x


def compressed(column):
    """A Spark column of texts as zstd bytes, for text that has to move."""
    from pyspark.sql import functions as F

    @F.arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import zstandard

        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.array([None if t is None else packer.compress(t.encode()) for t in batch.to_pylist()], pa.binary())

    return pack(column)


def decompressed(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of ``batch`` with the texts that ``compressed`` packed, about ``limit`` bytes each."""
    import zstandard

    unpacker = zstandard.ZstdDecompressor()
    texts, size, row = [], 0, 0
    for end, packed in enumerate(batch[column].to_pylist(), 1):
        texts.append(None if packed is None else unpacker.decompress(packed).decode())
        size += len(packed or b"") * 2
        if size >= limit or end == len(batch):
            yield batch.slice(row, end - row), pa.array(texts, pa.large_string())
            texts, size, row = [], 0, end
