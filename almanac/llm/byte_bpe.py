"""Byte-level BPE encoding that reuses chunks shared by documents, and decoding.

A rolling hash over the bytes of a text cuts it into chunks wherever the same bytes stand,
so documents with common passages have common chunks. A chunk that stands in several places
is encoded once, with one of the texts that hold it. Near a cut the tokens of a chunk can
differ from those of the whole text; the text between the last word end before a cut and the
first one after it is therefore encoded again. At a word end followed by white space both
encodings agree: no token crosses it, whatever stands around it. A chunk without such a place
is joined to its neighbours first.

Chunks are compared by digest before any text moves. Those that stand in several places are
found in the texts by a bit table of fixed size, and only they move on their own. Each distinct
text then moves once and meets the ids of its common chunks; whatever lies between them is
encoded in one piece, and the ids of the whole text are never stored on the way.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks
from almanac.llm.staging import staged
from almanac.llm.words import BASE, BASE_INVERSE, BYTE_CODES, mixed, powers, slices, text_bytes

ship_with_tasks(__name__)

# How the vocabulary splits text before merging, and its one special token.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}

# A cut depends on this many bytes before it; one place in CHUNK_BYTES is one.
# Most texts have 1 to 2 KB, and must have several chunks to share some with others.
SEEN_BYTES, CHUNK_BYTES = 16, 512

# Bits of the table of chunks that stand in several places (8 MB). Once it fills up, more chunks
# move than needed, but none is missed.
TABLE_BITS = 1 << 26

ASCII_WORD = np.array([chr(c).isalnum() and c < 128 for c in range(256)])


def load_encoding(ranks: bytes):
    """The encoder of a rank file: one base64 token and its rank on each line."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Places in ``data`` (UTF-8 bytes) after which a chunk ends, by content alone."""
    cuts, block = [], 1 << 18
    up, down = powers(BASE, block + SEEN_BYTES), powers(BASE_INVERSE, block + SEEN_BYTES)
    for at in range(0, len(data), block):
        part = data[at : at + block + SEEN_BYTES - 1]
        if len(part) < SEEN_BYTES:
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_CODES[part] * down[: len(part)], out=sums[1:])
        hashes = mixed((sums[SEEN_BYTES:] - sums[:-SEEN_BYTES]) * up[: len(part) - SEEN_BYTES + 1])
        cuts.append(np.flatnonzero(hashes % np.uint64(CHUNK_BYTES) == 0) + at + SEEN_BYTES)
    places = np.concatenate([np.zeros(0, np.int64), *cuts])
    starts = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return starts[np.searchsorted(starts, places)]  # never within a character


def text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The chunks of each text in order; an empty text has one empty chunk."""
    data, offsets = text_bytes(texts)
    cuts = chunk_cuts(data)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        # A cut that the text before helped to make isn't one of this text.
        own = cuts[np.searchsorted(cuts, a + SEEN_BYTES) : np.searchsorted(cuts, b)]
        edges = [a, *np.unique(own), b]
        yield [data[x:y].tobytes() for x, y in zip(edges[:-1], edges[1:], strict=True)]


def agreed_range(chunk: bytes) -> tuple[int, int] | None:
    """The first and last word end before white space in ``chunk``; None without any."""
    data = np.frombuffer(chunk, np.uint8)
    ends = np.flatnonzero(ASCII_WORD[data[:-1]] & ((data[1:] == 32) | (data[1:] == 10))) + 1
    return (int(ends[0]), int(ends[-1])) if len(ends) else None


def _key(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def chunk_table(keys: DataFrame) -> np.ndarray:
    """A table with the bits of all ``keys`` (chunk_key) set; its size doesn't grow with them."""
    bits = keys.select((F.conv(F.hex(F.substring("chunk_key", 1, 4)), 16, 10).cast("long") % TABLE_BITS).alias("bit"))
    found = bits.groupBy(F.shiftright("bit", 3).alias("at")).agg(F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("bits")).toArrow()
    table = np.zeros(TABLE_BITS // 8, np.uint8)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def in_table(key: bytes, table: np.ndarray) -> bool:
    """Whether the chunk with this key may stand in several places."""
    bit = int.from_bytes(key[:4], "big") % TABLE_BITS
    return bool(table[bit >> 3] >> (bit & 7) & 1)


def joined_ids(text: bytes, known: dict[int, np.ndarray], encode: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """The ids of ``text``, where those in the agreed range of some chunks are ``known`` by place."""
    if not known:
        return encode(text)
    [chunks] = text_chunks(pa.array([text.decode()], pa.large_string()))
    parts, begin, at = [], 0, 0
    for place, chunk in enumerate(chunks):
        if place in known:
            a, b = agreed_range(chunk)
            parts += [encode(text[begin : at + a]), known[place]]
            begin = at + b
        at += len(chunk)
    return np.concatenate([*parts, encode(text[begin:])])


NAMES = ["text_key", "doc_id", "copies", "ids"]


def encode_texts(docs: DataFrame, ranks: str) -> tuple[DataFrame, DataFrame]:
    """Encode the texts of ``docs`` (doc_id, text) with the vocabulary in the file ``ranks``.

    Returns two tables: the rows (doc_id, text_key), one for each input row, and the distinct
    texts (text_key, doc_id: the smallest that has it, copies, ids). Null counts as empty, an
    empty text has no ids, and rows that repeat a doc_id are encoded each by its own text.
    The special token's string in a text becomes the special token.
    """
    vocabulary = Path(ranks).read_bytes()

    def recipes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                chunks = list(text_chunks(part["text"]))
                texts = pa.array([_key(b"".join(x)) for x in chunks], pa.binary())
                keys = pa.array([[_key(c) for c in x] for x in chunks], pa.list_(pa.binary()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], texts, keys], ["doc_id", "text_key", "chunk_keys"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text of a task once, however many rows have it."""
        import zstandard

        packer, sent = zstandard.ZstdCompressor(level=6), set()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                new = {_key(text): text for text in map(str.encode, part["text"].to_pylist())}
                new = {key: packer.compress(text) for key, text in new.items() if key not in sent}
                sent |= new.keys()
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.binary()), pa.array(new.values(), pa.binary())], ["text_key", "packed"])

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk of a task once, if it may stand in several places."""
        import zstandard

        packer, sent = zstandard.ZstdCompressor(level=6), set()
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                new = {_key(c): c for chunks in text_chunks(part["text"]) for c in chunks}
                new = {key: packer.compress(c) for key, c in new.items() if in_table(key, table) and key not in sent}
                sent |= new.keys()
                yield pa.RecordBatch.from_arrays([pa.array(new, pa.binary()), pa.array(new.values(), pa.binary())], ["chunk_key", "packed"])

    def encoder() -> Callable[[bytes], np.ndarray]:
        encoding = load_encoding(vocabulary)
        return lambda text: np.array(encoding.encode(text.decode(), allowed_special="all"), np.uint16)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids in the agreed range of each chunk that has one."""
        import zstandard

        encode, packer, unpacker = encoder(), zstandard.ZstdCompressor(level=6), zstandard.ZstdDecompressor()
        for batch in batches:
            out = {}
            for key, packed in zip(batch["chunk_key"].to_pylist(), batch["packed"].to_pylist(), strict=True):
                chunk = unpacker.decompress(packed)
                if found := agreed_range(chunk):
                    out[key] = packer.compress(encode(chunk[slice(*found)]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary()), pa.array(out.values(), pa.binary())], ["chunk_key", "ids"])

    def encode_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each text when it first comes, after the rows that name it and its known chunks."""
        import zstandard

        encode, unpacker = encoder(), zstandard.ZstdDecompressor()

        def result(done: list[tuple]) -> pa.RecordBatch:
            keys, docs, copies, ids = zip(*done, strict=True)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)]), pa.array(np.concatenate(ids).astype(np.int32)))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(docs, pa.int64()), pa.array(copies), lists], NAMES)

        named, known, done, size = None, {}, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["copies"] is not None:
                    named, known = (row["text_key"], row["doc_id"], row["copies"]), {}
                elif row["packed"] is None:
                    known[row["place"]] = np.frombuffer(unpacker.decompress(row["ids"]), np.uint16)
                elif named:
                    done.append((*named, joined_ids(unpacker.decompress(row["packed"]), known, encode)))
                    named, size = None, size + len(done[-1][-1])
                    if size > 1 << 20:
                        yield result(done)
                        done, size = [], 0
        if done:
            yield result(done)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = staged(texts.mapInArrow(recipes, "doc_id bigint, text_key binary, chunk_keys array<binary>"), "text-recipes")
    distinct = staged(
        rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("chunk_keys").alias("chunk_keys")), "distinct-texts"
    )
    named = distinct.drop("chunk_keys")
    places = distinct.select("text_key", F.posexplode("chunk_keys").alias("place", "chunk_key"))
    common = places.groupBy("chunk_key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    shared = staged(places.join(common, "chunk_key"), "shared-chunks")
    keys = shared.select("chunk_key").distinct()
    table = chunk_table(keys)

    picked = texts.select("text").mapInArrow(pick, "chunk_key binary, packed binary")
    chunks = picked.join(keys, "chunk_key", "left_semi").groupBy("chunk_key").agg(F.first("packed").alias("packed"))
    known = shared.join(staged(chunks.mapInArrow(encode_chunks, "chunk_key binary, ids binary"), "chunk-ids"), "chunk_key").drop("chunk_key")

    moved = texts.select("text").mapInArrow(pack, "text_key binary, packed binary")
    together = named.unionByName(known, allowMissingColumns=True).unionByName(moved, allowMissingColumns=True).repartition("text_key")
    ordered = together.sortWithinPartitions("text_key", F.col("packed").isNotNull(), F.col("copies").isNull())
    return rows.drop("chunk_keys"), ordered.mapInArrow(encode_whole, "text_key binary, doc_id bigint, copies bigint, ids array<int>")


def decode_ids(ids: Column, ranks: str) -> Column:
    """The text of each list of token ids; null for null. Bytes that are no UTF-8 become
    replacement characters."""
    vocabulary = Path(ranks).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(vocabulary)
        tokens = [encoding.decode_single_token_bytes(i) if i < encoding.n_vocab else b"" for i in range(encoding.n_vocab)]
        lengths = np.array([len(t) for t in tokens])
        starts, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)

        def texts(lists: pa.Array) -> pa.Array:
            ids, heads = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            data = table[np.arange(ends[-1]) + np.repeat(starts[ids] - ends[:-1], lengths[ids])].tobytes()
            edges = ends[heads]
            found = [data[a:b].decode("utf-8", "replace") for a, b in zip(edges[:-1], edges[1:], strict=True)]
            return pa.array(found, pa.string(), mask=np.asarray(lists.is_null()))

        for batch in batches:
            parts = [texts(batch.slice(at, 200)) for at in range(0, len(batch), 200)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decode(ids)
