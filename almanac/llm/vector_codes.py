"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Vectors are cut into equal parts, and every part position has a codebook that a few rounds
of k-means fit to all vectors. Components are whole numbers, so that sums, distances and
ties are exact and the result doesn't depend on how Spark deals out the rows.

The nearest entry is found through a grid. The first vector in a grid cell decides which
entries can be nearest anywhere in it: an entry goes if even the cell's closest corner is
farther from it than the farthest corner is from another entry. What is left is kept for
the cell, and only those entries are compared with each vector in it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

# Whole steps within 1.0 of a component.
STEPS = 1024

# Width of a grid cell in steps, cells kept per codebook and task, and vectors compared at once.
CELL, KEPT_CELLS, SLICE = 32, 100_000, 1024


class Codebook:
    """Nearest entries of one part position."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries.astype(np.int64)
        self.cells: dict[bytes, bytes] = {}
        # Largest component whose squared distance to any other, added up, is a 64-bit number.
        self.limit = math.isqrt((1 << 62) // max(1, entries.shape[1])) // 2

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries can be nearest to a point in it."""
        least = np.zeros((len(cells), len(self.entries)), np.int64)
        most = np.zeros_like(least)
        for axis in range(cells.shape[1]):
            places, at = np.unique(cells[:, axis], return_inverse=True)
            first = self.entries[:, axis] - places[:, None] * CELL  # from the cell's first side
            last = first - (CELL - 1)
            least += (np.maximum(0, np.maximum(-first, last)) ** 2)[at]
            most += (np.maximum(np.abs(first), np.abs(last)) ** 2)[at]
        return least <= most.min(axis=1, keepdims=True)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry to each part, the lower one of a tie, and its squared distance."""
        if len(parts) and np.abs(parts).max() > self.limit:
            raise ValueError(f"vector components must lie within {self.limit / STEPS:g} of 0")
        cells = parts // CELL
        keys = [cell.tobytes() for cell in cells]
        new = {key: row for row, key in enumerate(keys) if key not in self.cells}
        if len(self.cells) + len(new) > KEPT_CELLS:
            self.cells, new = {}, {key: row for row, key in enumerate(keys)}
        if new:
            self.cells |= zip(new, map(bytes, np.packbits(self.undominated(cells[list(new.values())]), axis=1)), strict=True)
        possible = np.frombuffer(b"".join(self.cells[key] for key in keys), np.uint8).reshape(len(parts), -1)
        row, entry = np.nonzero(np.unpackbits(possible, axis=1, count=len(self.entries)))
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, np.searchsorted(row, np.arange(len(parts)))) if len(parts) else distance
        ties = np.flatnonzero(distance == least[row])[::-1]
        found = np.zeros(len(parts), np.int64)
        found[row[ties]] = entry[ties]  # the last one written is the lowest
        return found, least


def whole_components(vector: Column) -> Column:
    """floor(1024 * x) of each component x; null for a vector that is null or holds a null,
    NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * STEPS)))


def _slices(vectors: pa.Array, codebooks: np.ndarray) -> Iterator[np.ndarray]:
    """The vectors as arrays (vector, part position, component)."""
    parts, _, width = codebooks.shape
    for at in range(0, len(vectors), SLICE):
        part = vectors.slice(at, SLICE)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), parts, width)


def train_codebooks(vectors: DataFrame, order: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part position, entry, component) for the column ``components`` of ``vectors``.

    They start as the vectors that come first by ``order``. Each round assigns all parts to
    their nearest entry and moves each entry to the floor of their mean; an entry without
    parts stays. Only the entries and one sum for each of them reach the driver. All vectors
    need the same number of components, a multiple of ``parts``.
    """
    first = vectors.orderBy(F.col(order).asc_nulls_last(), "components").select("components").limit(entries).collect()
    start = np.array([r["components"] for r in first], np.int64).reshape(len(first), len(first[0][0]) if first else 0)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    width = start.shape[1] // parts
    codebooks = start.reshape(len(first), parts, width).transpose(1, 0, 2)

    def sums(codebooks: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = [Codebook(c) for c in codebooks]
            total, count = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
            for batch in batches:
                for vectors in _slices(batch["components"], codebooks):
                    for k, codebook in enumerate(index):
                        found, _ = codebook.nearest(vectors[:, k])
                        np.add.at(total[k], found, vectors[:, k])
                        count[k] += np.bincount(found, minlength=count.shape[1])
            part, entry = np.nonzero(count)
            lists = pa.array(list(total[part, entry]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), lists], ["part", "entry", "n", "total"])

        return add_up

    for _ in range(rounds if width and len(first) else 0):
        of_tasks = vectors.select("components").mapInArrow(sums(codebooks), "part bigint, entry bigint, n bigint, total array<bigint>")
        added = of_tasks.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
        codebooks = codebooks.copy()
        for r in added.collect():
            codebooks[r["part"], r["entry"]] = np.array(r["total"], np.int64) // r["n"]
    return codebooks


def vector_codes(components: Column, codebooks: np.ndarray) -> Column:
    """Code and error of each vector of whole components, as a struct.

    ``code`` holds the index of the nearest entry of each part as one byte, ``error`` the
    squared distances to them added up.
    """
    result = pa.struct([("code", pa.binary()), ("error", pa.int64())])

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = [Codebook(c) for c in codebooks]
        for batch in batches:
            codes, errors = [], [np.zeros(0, np.int64)]
            for vectors in _slices(batch, codebooks):
                found = [codebook.nearest(vectors[:, k]) for k, codebook in enumerate(index)]
                codes += map(bytes, np.stack([f[0] for f in found], axis=1).astype(np.uint8))
                errors.append(sum(f[1] for f in found))
            yield pa.StructArray.from_arrays([pa.array(codes, pa.binary()), pa.array(np.concatenate(errors))], fields=list(result))

    return encode(components)


def decoded_vectors(code: Column, codebooks: np.ndarray) -> Column:
    """The vector that each code stands for: its entries in part order, as numbers."""

    @F.arrow_udf("array<double>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part = np.arange(len(codebooks))
        for batch in batches:
            codes = [None if c is None else np.frombuffer(c, np.uint8) for c in batch.to_pylist()]
            # The middle of the step that floor() took each component down to.
            yield pa.array([None if c is None else (codebooks[part, c].ravel() + 0.5) / STEPS for c in codes], pa.list_(pa.float64()))

    return decode(code)


def codebooks_sha256(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to ``vectors`` (vec_id, embedding, label) and encode every vector.

    Returns the rows (vec_id, label, code, error) and the codebooks. Vectors that are null or
    hold a null, NaN or infinite component are left out, as are those with another length
    than the vector of the smallest vec_id. Rows that repeat a vec_id are encoded each.
    """
    from almanac.llm.staging import staged

    if not 0 < entries <= 256:
        raise ValueError("an entry's index must fit in one byte")
    whole = vectors.select("vec_id", "label", whole_components(F.col("embedding")).alias("components")).where("components is not null")
    whole = staged(whole, "vector-components")
    length = whole.agg(F.min_by(F.size("components"), F.struct(F.col("vec_id").isNull(), "vec_id", "components"))).first()[0]
    alike = whole.where(F.size("components") == F.lit(length))
    codebooks = train_codebooks(alike, "vec_id", parts, entries, rounds)
    coded = alike.select("vec_id", "label", vector_codes(F.col("components"), codebooks).alias("found"))
    return staged(coded.select("vec_id", "label", "found.*"), "vector-codes"), codebooks
