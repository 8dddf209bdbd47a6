"""Nearest neighbours by cosine from randomly rotated one-bit codes.

All vectors are scaled to length one and turned by the same random rotation. The index
keeps one bit per dimension, the sign, and one number that corrects for what the signs
leave out. From both follows an estimate of the cosine with a query and a bound of its
error; only vectors whose bound reaches the best ones found are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac._shipping import ship_with_tasks

ship_with_tasks(__name__)

INDEX_BLOCK, QUERY_BLOCK = 8192, 512

# Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 3.0


def rotation(dimension: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def _codes(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each one's inner product with its signs."""
    turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def _search(ids, vectors, codes, own, query_ids, queries, turn, k) -> list[np.ndarray]:
    """The ``k`` nearest of one index block for each query: query, vector and cosine."""
    dimension = vectors.shape[1]
    units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    estimate = (units @ turn).astype(np.float32) @ signs.T / (np.sqrt(dimension) * own).astype(np.float32)
    error = (CONFIDENCE * np.sqrt(np.maximum(0, 1 - own**2) / own**2 / max(1, dimension - 1))).astype(np.float32)
    estimate[query_ids[:, None] == ids[None, :]] = -np.inf
    surest = estimate - error
    # Rows that share an id are one neighbour, so their bounds can't stand for k different ones.
    bounded = len(ids) > k and len(np.unique(ids)) == len(ids)
    reach = np.partition(surest, -k, axis=1)[:, -k] if bounded else np.full(len(queries), -np.inf)
    out = []
    lengths = np.linalg.norm(vectors, axis=1)
    for i, query in enumerate(queries):
        near = np.flatnonzero((estimate[i] + error >= reach[i]) & (estimate[i] > -np.inf))
        cosine = vectors[near] @ query / (lengths[near] * np.linalg.norm(query))
        order = np.lexsort((ids[near], -cosine))
        best = order[np.sort(np.unique(ids[near][order], return_index=True)[1])[:k]]
        out.append((np.full(len(best), query_ids[i]), ids[near][best], cosine[best]))
    return [np.concatenate(x) for x in zip(*out, strict=True)]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) for each row with ``is_query``.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the original vectors in
    double precision; ties go to the smaller vec_id. A query isn't its own neighbour. Null
    and zero vectors, those with a null or non-finite component, and those of another length
    than most take no part. With fewer than ``k`` other rows, all of them are returned. Rows
    that share a vec_id are one query or neighbour, with the best score of their vectors.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite & F.exists("embedding", lambda x: x != 0))
    dimension = sound.agg(F.mode(F.size("embedding"))).first()[0] or 1
    sound = sound.where(F.size("embedding") == dimension)
    turn = rotation(dimension)

    def blocks(size: int, with_codes: bool):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), size):
                    part = batch.slice(at, size)
                    own = _matrix(part["embedding"])
                    found = [np.asarray(part["vec_id"]).astype(np.int64), own]
                    found += _codes(own, turn) if with_codes else []
                    yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in found], ["ids", "vectors", "codes", "own"][: len(found)])

        return pack

    index = sound.select("vec_id", "embedding").mapInArrow(blocks(INDEX_BLOCK, True), "ids binary, vectors binary, codes binary, own binary")
    queries = sound.where(is_query).select("vec_id", "embedding")
    queries = queries.coalesce(1 + queries.count() // (8 * QUERY_BLOCK)).mapInArrow(blocks(QUERY_BLOCK, False), "query_ids binary, queries binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _search(
                    np.frombuffer(row["ids"], np.int64),
                    np.frombuffer(row["vectors"]).reshape(-1, dimension),
                    np.frombuffer(row["codes"], np.uint8).reshape(-1, (dimension + 7) // 8),
                    np.frombuffer(row["own"]),
                    np.frombuffer(row["query_ids"], np.int64),
                    np.frombuffer(row["queries"]).reshape(-1, dimension),
                    turn,
                    k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    # Every block of queries meets every block of the index: two short tables of packed rows.
    found = index.crossJoin(queries).mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
